"""Nest child tables as array columns on their parent rows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    collect_list,
    flatten,
    format_string,
    sort_array,
)

from mainstreet.operators.skew import (
    SHARD_COLUMN,
    HotKeys,
    fits_broadcast,
    rows_per_task,
)

# Spark's size limit for a single row.
MAX_ROW_BYTES = 2_000_000_000


def _wrap_in_struct(rows: DataFrame, key: str, name: str) -> DataFrame:
    (value_col,) = rows.drop(key).columns
    # Wrap values in a struct so that collect_list does not drop nulls.
    size_sql = f"8L + zeroifnull(octet_length(string({value_col}))) AS _bytes"
    return rows.selectExpr(key, f"struct({value_col} AS value) AS {name}", size_sql)


def nest_children(
    parent: DataFrame, key: str, children: Mapping[str, DataFrame]
) -> DataFrame:
    """Add one array column per child table to the parent rows.

    ``children`` maps each array name to a table of ``key`` and one value column. The array holds
    the sorted values of all matching rows, including duplicates and nulls, or is null if no rows
    match. The child tables are unioned and aggregated together to avoid join fan-out.

    Orphan rows are dropped before aggregation. Hot keys are salted into shards that are aggregated
    in parallel and then concatenated. If a key's values would exceed the row size limit, the job
    fails before concatenating them and reports the key.
    """
    wrapped_dfs = (_wrap_in_struct(rows, key, name) for name, rows in children.items())
    child_rows = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), wrapped_dfs
    )
    child_rows = child_rows.filter(f"{key} IS NOT NULL")
    parent_keys = parent.select(key)
    group_keys = [key]
    if not fits_broadcast(child_rows):
        hot_keys = HotKeys(child_rows, [key], rows_per_task(parent.sparkSession))
        if hot_keys.found:
            child_rows = hot_keys.scatter(child_rows)
            parent_keys = hot_keys.replicate(parent_keys)
            group_keys = [key, SHARD_COLUMN]
    shard_arrays = (collect_list(name)["value"].alias(name) for name in children)
    shards = (
        child_rows.join(parent_keys, group_keys, "left_semi")
        .groupBy(*group_keys)
        .agg(*shard_arrays, F.sum("_bytes").alias("_bytes"))
    )
    within_size_limit = F.sum("_bytes").over(Window.partitionBy(key)) <= MAX_ROW_BYTES
    error_message = format_string(f"the rows of {key} %s do not fit one document", key)
    merged_arrays = (
        sort_array(flatten(collect_list(name))).alias(name) for name in children
    )
    aggregated = (
        shards.withColumn("_fits", within_size_limit)
        .filter(assert_true("_fits", error_message).isNull())
        .groupBy(key)
        .agg(*merged_arrays)
        .selectExpr(
            key, *(f"IF(size({name}) > 0, {name}, NULL) AS {name}" for name in children)
        )
    )
    return parent.join(aggregated, key, "left").select(*parent.columns, *children)
