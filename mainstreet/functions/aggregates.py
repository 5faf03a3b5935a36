"""Aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide


def widen_for_sum(rating_col: str) -> Column:
    """Cast a rating column to a wider decimal, as its sum would otherwise overflow at 10^11."""
    return col(rating_col).cast("decimal(8, 2)")


def exact_mean(column: Column | str) -> Column:
    """Return the mean of the non-null integers or decimals as a double, or null if there are none.

    Dividing an exact sum once gives a deterministic result regardless of partitioning, and avoids
    the precision loss of ``avg`` on decimals.
    """
    return try_divide(F.sum(column).cast("double"), count(column))


def sum_or_zero(column: Column | str) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(column), lit(0))
