"""Input table and scratch store helpers for the named queries."""

from pyspark.sql import DataFrame, SparkSession

from mainstreet.sources.scratch import scratch_path
from mainstreet.sources.store import Store

# Batch name used when loading the feed_lines table.
DELIVERY_TABLE = "feed_lines"


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``."""
    return [Store(spark, data_dir).read(name) for name in names]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from ``data_dir``."""
    return Store(spark, data_dir).read(name)


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pending batch of feed lines from ``data_dir``."""
    return read_table(spark, data_dir, "feed_lines")


def create_empty_store(spark: SparkSession) -> Store:
    """Create a scratch store with no tables."""
    return Store(spark, scratch_path(spark, "store"))


def create_working_copy(spark: SparkSession, data_dir: str) -> Store:
    """Create a scratch store based on the tables in ``data_dir``, leaving them unchanged."""
    return Store(spark, scratch_path(spark, "store"), base=Store(spark, data_dir))
