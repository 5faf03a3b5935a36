"""Key and value constraints. Parquet does not enforce them, so each is a query for violations."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from mainstreet.operators.ranking import top_per_group
from mainstreet.operators.skew import skew_join
from mainstreet.sources.scratch import materialize


class ConstraintError(RuntimeError):
    """Raised when rows violate a constraint that a job requires."""


def any_null(key: Sequence[str]) -> Column:
    """Return a condition that is true if any key column is null."""
    return expr(" OR ".join(f"{name} IS NULL" for name in key))


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys that contain a null or are duplicated, with ``row_count`` and ``problem``."""
    violation_type = when(any_null(key), "null_key").when(
        col("row_count") > 1, "duplicate"
    )
    counts_df = df.groupBy(*key).agg(count("*").alias("row_count"))
    return counts_df.withColumn("problem", violation_type).filter("problem IS NOT NULL")


def orphans(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return each non-null foreign key with no parent as ``missing_value``, with its ``row_count``.

    Aggregating before the join reduces each hot key to one row, which avoids skew.
    """
    counts_df = (
        child.filter(f"{column} IS NOT NULL")
        .groupBy(col(column).alias("missing_value"))
        .agg(count("*").alias("row_count"))
    )
    parent_keys_df = parent.select(col(parent_column).alias("missing_value"))
    return counts_df.join(parent_keys_df, "missing_value", "left_anti")


def require_parents(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> None:
    """Raise ``ConstraintError`` if the child table has any orphaned rows."""
    first_orphan = orphans(child, column, parent, parent_column).first()
    if first_orphan:
        raise ConstraintError(
            f"{column} {first_orphan.missing_value!r} has no parent row"
        )


def missing_parents(
    batch: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return the batch's distinct non-null ``column`` values that are missing from the parent.

    The parent is first filtered to the batch's keys. As long as those are small enough to
    broadcast, the parent is scanned without a shuffle, regardless of its size.
    """
    keys_df = materialize(batch.select(column).dropna().distinct(), "batch-values")
    matched_df = parent.select(col(parent_column).alias(column)).join(
        keys_df, column, "left_semi"
    )
    return materialize(keys_df.join(matched_df, column, "left_anti"), "missing-values")


def count_orphans_per_batch(
    child: DataFrame, batch_column: str, missing_df: DataFrame
) -> DataFrame:
    """Count ``batch_rows`` and ``orphan_rows`` for each value of ``batch_column``.

    ``missing_df`` has a single child column, containing the distinct values with no parent row.
    """
    (column,) = missing_df.columns
    orphan_keys_df = missing_df.withColumn("_orphan", lit(True))
    flagged_df = skew_join(
        child.select(batch_column, column), orphan_keys_df, [column], "left"
    )
    return flagged_df.groupBy(batch_column).agg(
        count("*").alias("batch_rows"), count_if("_orphan").alias("orphan_rows")
    )


def find_invalid_lengths(df: DataFrame, column: str, length: int) -> DataFrame:
    """Return rows where ``column`` is null or not exactly ``length`` code points long."""
    return df.filter(~F.length(column).eqNullSafe(length))


def find_disallowed_values(
    df: DataFrame, column: str, allowed_values: Iterable[str]
) -> DataFrame:
    """Return rows where ``column`` is null or not in ``allowed_values``."""
    return df.filter(isnull(column) | ~col(column).isin(list(allowed_values)))


def count_rule_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Count ``checked_rows`` and ``failed_rows`` for each named SQL ``rule`` in a single scan.

    As with a check constraint, a row whose condition evaluates to null neither passes nor fails.
    """
    rule_counts = [
        struct(
            lit(name).alias("rule"),
            expr(f"count({condition}) AS checked_rows"),
            expr(f"count_if(NOT ({condition})) AS failed_rows"),
        )
        for name, condition in rules.items()
    ]
    return df.agg(array(*rule_counts).alias("tallies")).select(inline("tallies"))


def split_by_primary_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column]
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate ``df`` by primary key, returning the valid rows and the rejected rows.

    Keeps the first row by ``order_by`` for each non-null key. Rejected rows are found by joining
    on row ID instead of the key, so heavily duplicated keys do not cause skew.
    """
    indexed_df = materialize(
        df.withColumn("_row", monotonically_increasing_id()), "numbered"
    )
    deduped_df = top_per_group(
        indexed_df.filter(~any_null(key)), key, order_by, 1
    ).drop("position")
    valid_df = materialize(deduped_df, "kept")
    return valid_df.drop("_row"), indexed_df.join(valid_df, "_row", "left_anti").drop(
        "_row"
    )
