"""Ranking and limit operators that never shuffle an entire table or group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc_nulls_last,
    expr,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from mainstreet.sources.scratch import materialize

NUMBERS_PER_BLOCK = 100_000


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their 1-based ``position``.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``count``
    rows per input partition.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("position", position).filter(f"position <= {count}")


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the top row per key, ordered by the ``by`` columns descending with nulls last."""
    return top_per_group(rows, keys, [desc_nulls_last(name) for name in by], 1).drop(
        "position"
    )


def with_running_total(
    rows: DataFrame,
    order_by: Sequence[Column],
    weight: Column,
    name: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name``: the inclusive running total of integer ``weight`` in ``order_by`` order.

    The total restarts for each group of ``keys``. Rows are evenly range-partitioned, so a large
    group spans many tasks. Each partition computes a local total and adds an offset from preceding
    partitions. Only a partition's first group can have an offset, so the broadcast has at most one
    row per partition.
    """
    ranged_df = rows.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(ranged_df, "ranges").withColumn(
        "_part", struct("_range", *keys)
    )
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned_df.groupBy("_part", "_range", *keys)
        .agg(F.sum(weight).alias("_total"))
        .select("_part", F.sum("_total").over(offset_window).alias("_carry"))
        .filter("_carry IS NOT NULL")
    )
    running_window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.join(broadcast(offsets), "_part", "left")
        .withColumn(name, zeroifnull("_carry") + F.sum(weight).over(running_window))
        .drop("_part", "_range", "_carry")
    )


def replicate_rows(rows: DataFrame, count: str, name: str) -> DataFrame:
    """Replicate each row by its ``count`` column, numbering the copies from 1 in column ``name``.

    Copies are generated in blocks, so a very large count is split across arrays and tasks.
    """
    block_size = NUMBERS_PER_BLOCK
    blocks = rows.filter(f"{count} > 0").selectExpr(
        "*", f"explode(sequence(1L, {count}, {block_size}L)) AS _first"
    )
    copy_number_sql = f"explode(sequence(_first, least(_first + {block_size - 1}, {count}))) AS {name}"
    return (
        blocks.repartition(*blocks.columns)
        .selectExpr("*", copy_number_sql)
        .drop("_first")
    )


def take_ordered(rows: DataFrame, order_by: Sequence[Column], count: int) -> DataFrame:
    """Return the rows of ``orderBy(*order_by).limit(count)`` for a count too large for one task."""
    row_counts = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    cumulative_counts = with_running_total(
        row_counts, order_by, col("_copies"), "_reached"
    )
    capped_counts = cumulative_counts.withColumn(
        "_kept", expr(f"least(_copies, {count} - _reached + _copies)")
    )
    return replicate_rows(capped_counts, "_kept", "_copy").select(*rows.columns)
