"""Helpers for building, sizing and caching DataFrames, and for running jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
BYTES_PER_TASK_SETTING = "spark.mainstreet.bytesPerTask"
DEFAULT_BYTES_PER_TASK = 128 << 20
# Per-row memory overhead in a sort or aggregation, excluding field data.
ROW_OVERHEAD_BYTES = 48


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union ``dfs``, prepending a ``label_col`` column that identifies each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from driver-side rows via Arrow, so reading it needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def estimate_plan_bytes(rows: DataFrame) -> int:
    """Return Catalyst's size estimate, which is based on file sizes and triggers no job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_uncompressed_bytes(rows: DataFrame) -> int:
    """Estimate the sort memory for ``rows`` with one scan. The size on disk can be far smaller."""
    renamed = rows.toDF(*(f"c{i}" for i in range(len(rows.columns))))
    length_exprs = (
        f"zeroifnull(octet_length(string({name})))"
        for name, dtype in renamed.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    )
    row_size_expr = " + ".join(
        [f"{ROW_OVERHEAD_BYTES + 8 * len(rows.columns)}L", *length_exprs]
    )
    return renamed.selectExpr(f"zeroifnull(sum({row_size_expr}))").first()[0]


def compute_task_count(spark: SparkSession, uncompressed_bytes: int) -> int:
    """Return the number of tasks needed to stay within the bytes-per-task limit."""
    bytes_per_task = int(
        spark.conf.get(BYTES_PER_TASK_SETTING, str(DEFAULT_BYTES_PER_TASK))
    )
    return uncompressed_bytes // bytes_per_task + 1


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size config such as ``10m`` in bytes, or -1 if it is negative (disabled)."""
    value = spark.conf.get(key)
    if value.startswith("-"):
        return -1
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(value)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Input larger than one scan partition is already parallel and is not shuffled.
    """
    spark = rows.sparkSession
    if estimate_plan_bytes(rows) > get_conf_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    ):
        return rows
    return rows.repartition(spark.sparkContext.defaultParallelism)


def fits_cache(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is at most one scan partition per core."""
    spark = rows.sparkSession
    bytes_per_core = get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    return (
        estimate_plan_bytes(rows)
        <= bytes_per_core * spark.sparkContext.defaultParallelism
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` inside a ``with`` block. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run the independent Spark jobs of ``func(item)`` concurrently and return results by item."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Each call gets its own copy of the caller's job group, scheduler pool and scratch scope.
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def run_in_parallel(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent steps concurrently and wait for all of them."""
    parallel_map(spark, lambda step: step(), steps)
