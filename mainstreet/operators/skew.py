"""Skew-resistant joins and aggregations for data with hot keys.

Adaptive query execution (AQE) splits a skewed join only when both inputs come directly from a
shuffle and nothing downstream relies on its partitioning. These joins have no such requirement.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from mainstreet.frames import (
    estimate_plan_bytes,
    get_conf_bytes,
    compute_task_count,
    estimate_uncompressed_bytes,
)
from mainstreet.sources.scratch import materialize

ROWS_PER_TASK_SETTING = "spark.mainstreet.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 2_000_000
# Caps the size of the hot key broadcast. Any key beyond this limit holds under 0.01% of the
# rows and is joined without salting.
MAX_HOT_KEYS = 10_000
SAMPLED_ROWS_PER_TASK = 1_000
SMALLEST_SHARD_ROWS = 100

SHARD_COLUMN = "_shard"


def rows_per_task(spark: SparkSession) -> int:
    """Return the configured number of rows that one task should process for a single key."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def avg_rows_per_partition(rows: DataFrame) -> int:
    """Return the mean row count per shuffle partition of the materialized ``rows``, clamped."""
    spark = rows.sparkSession
    average = rows.count() // int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(max(average, SMALLEST_SHARD_ROWS), rows_per_task(spark))


def _estimate_partition_count(spark: SparkSession, uncompressed_bytes: int) -> int:
    """Return 1 if the data fits in one task, otherwise enough partitions for it and all cores."""
    num_tasks = compute_task_count(spark, uncompressed_bytes)
    return (
        num_tasks
        if num_tasks == 1
        else max(num_tasks, spark.sparkContext.defaultParallelism)
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is within the session's broadcast threshold."""
    threshold = get_conf_bytes(
        rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    return estimate_plan_bytes(rows) <= threshold


class HotKeys:
    """Detects keys with more than ``shard_rows`` rows and salts them across shards.

    Key frequencies are estimated from a sample. They only affect partitioning, never whether a
    row is kept. The shard ID is written to ``shard_col``.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        shard_rows: int,
        shard_col: str = SHARD_COLUMN,
    ):
        self._keys = keys
        self._shard = shard_col
        fraction = min(1.0, SAMPLED_ROWS_PER_TASK / shard_rows)
        # Struct equality is null-safe, so skewed null keys are salted like any other hot key.
        hot_keys_df = (
            rows.select(struct(*keys).alias("_hot_key"))
            .sample(fraction=fraction, seed=0)
            .groupBy("_hot_key")
            .agg(ceil(count("*") / (fraction * shard_rows)).alias("_shards"))
            .filter("_shards > 1")
            .orderBy(desc("_shards"))
            .limit(MAX_HOT_KEYS)
        )
        self._hottest = materialize(hot_keys_df, "hot-keys")

    @cached_property
    def found(self) -> bool:
        """Whether any hot keys were detected."""
        return not self._hottest.isEmpty()

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into non-hot-key rows and hot-key rows without a shuffle."""
        hot_keys_df = broadcast(self._hottest)
        join_condition = struct(*self._keys) == hot_keys_df["_hot_key"]
        return rows.join(hot_keys_df, join_condition, "left_anti"), rows.join(
            hot_keys_df, join_condition, "left_semi"
        )

    def _with_shard_count(self, rows: DataFrame) -> DataFrame:
        join_condition = struct(*self._keys) == col("_hot_key")
        joined_df = rows.join(broadcast(self._hottest), join_condition, "left")
        return joined_df.drop("_hot_key").fillna({"_shards": 1})

    def scatter(self, rows: DataFrame, flag: str | None = None) -> DataFrame:
        """Assign each row to one shard of its key. The salt is deterministic across task retries.

        If ``flag`` is set, add a boolean column of that name that marks hot keys.
        """
        # Include the input partition ID in the salt so that exact duplicates are spread too.
        salt = xxhash64(spark_partition_id(), "*")
        with_counts_df = self._with_shard_count(rows)
        if flag:
            with_counts_df = with_counts_df.withColumn(flag, col("_shards") > 1)
        return with_counts_df.withColumn(self._shard, pmod(salt, col("_shards"))).drop(
            "_shards"
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to every shard of its key."""
        shard_ids = explode(expr("sequence(0, _shards - 1)"))
        return (
            self._with_shard_count(rows)
            .withColumn(self._shard, shard_ids)
            .drop("_shards")
        )


def reduce_in_bounded_partitions(
    rows: DataFrame,
    keys: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    like: DataFrame | None = None,
) -> DataFrame:
    """Apply ``reduce_fn``, which returns few rows per key, in partitions of bounded size.

    By default, Spark holds all groups of an input split regardless of its compression ratio, then
    shuffles them to a fixed number of partitions. Here, non-hot keys are first repartitioned by
    data size. The few hot keys are reduced map-side, before any shuffle.

    ``rows`` is sized and sampled, so it should be cheap to rescan. Otherwise, pass a materialized
    superset of it as ``like``.
    """
    like = rows if like is None else like
    # An aggregation holds its groups twice, as partial and as final results.
    num_partitions = _estimate_partition_count(
        rows.sparkSession, 2 * estimate_uncompressed_bytes(like)
    )
    if num_partitions == 1:
        return reduce_fn(rows)
    hot_keys = HotKeys(
        like, keys, max(like.count() // num_partitions, SMALLEST_SHARD_ROWS)
    )
    if not hot_keys.found:
        return reduce_fn(rows.repartition(num_partitions, *keys))
    non_hot_df, hot_df = hot_keys.split(rows)
    return reduce_fn(non_hot_df.repartition(num_partitions, *keys)).unionByName(
        reduce_fn(hot_df)
    )


def distinct_in_bounded_partitions(rows: DataFrame) -> DataFrame:
    """Deduplicate ``rows`` using ``reduce_in_bounded_partitions``."""
    return reduce_in_bounded_partitions(rows, rows.columns, lambda df: df.distinct())


class SkewedSide:
    """The large, skewed side of one or more many-to-one joins.

    As a context manager, it is repartitioned and cached on the first shuffle join, so later joins
    in a loop shuffle only the lookup side. See ``skew_join`` for ``like``. Keys with more than
    ``shard_rows`` rows (by default, the session's rows per task) are salted.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        like: DataFrame | None = None,
        shard_rows: int | None = None,
    ):
        self._shard_rows = shard_rows or rows_per_task(rows.sparkSession)
        self._rows = rows
        self._like = rows if like is None else like
        self._keys = list(keys)
        self._reused = False
        self._cache: DataFrame | None = None

    def __enter__(self) -> "SkewedSide":
        self._reused = True
        return self

    def __exit__(self, *_exc_info) -> None:
        if self._cache is not None:
            self._cache.unpersist()

    @cached_property
    def _hot(self) -> HotKeys:
        keys = [key for key in self._keys if key in self._like.columns]
        return HotKeys(self._like, keys, self._shard_rows)

    def join(
        self, lookup_df: DataFrame, how: str = "inner", in_shares: bool = False
    ) -> DataFrame:
        """Join ``lookup_df`` (few rows per key) with an inner, left, left_semi or left_anti join."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a {how} join would repeat the unmatched rows of a split key"
            )
        rows, keys = self._rows, self._keys
        if fits_broadcast(lookup_df):
            return rows.join(broadcast(lookup_df), keys, how)
        if fits_broadcast(rows) and not in_shares:
            return rows.join(lookup_df, keys, how)
        if self._hot.found:
            rows = self._hot.scatter(rows)
            lookup_df = self._hot.replicate(lookup_df)
            keys = [*keys, SHARD_COLUMN]
        if in_shares:
            total_bytes = estimate_uncompressed_bytes(
                self._rows
            ) + estimate_uncompressed_bytes(lookup_df)
            num_partitions = _estimate_partition_count(rows.sparkSession, total_bytes)
            if num_partitions > 1:
                rows = rows.repartition(num_partitions, *keys)
                lookup_df = lookup_df.repartition(num_partitions, *keys)
        if self._reused:
            if self._cache is None:
                self._cache = (
                    rows.repartition(*keys).sortWithinPartitions(*keys).persist()
                )
            rows = self._cache
        return rows.join(lookup_df, keys, how).drop(SHARD_COLUMN)


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    in_shares: bool = False,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to ``lookup_df``.

    If either side is within the broadcast threshold, this is a plain join. Otherwise, the hot keys
    of ``rows`` are salted and the matching ``lookup_df`` rows are replicated to each shard.
    Detecting hot keys takes an extra scan of the key columns. If ``rows`` is expensive to compute,
    pass the materialized source of some or all of its keys as ``like`` to scan that instead.

    If ``in_shares`` is set, both sides are repartitioned based on their estimated size.
    """
    return SkewedSide(rows, keys, like).join(lookup_df, how, in_shares)


def grid_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames when either side may have hot keys.

    Each side is salted on its own shard column and replicated across the other's, so each matching
    pair of rows is joined in exactly one grid cell.
    """
    if fits_broadcast(left) or fits_broadcast(right):
        return left.join(right, list(keys))
    shard_rows = rows_per_task(left.sparkSession)
    shard_cols = ("_left_shard", "_right_shard")
    left_hot_keys = HotKeys(left, keys, shard_rows, shard_cols[0])
    right_hot_keys = HotKeys(right, keys, shard_rows, shard_cols[1])
    salted_left_df = right_hot_keys.replicate(left_hot_keys.scatter(left))
    salted_right_df = left_hot_keys.replicate(right_hot_keys.scatter(right))
    return salted_left_df.join(salted_right_df, [*keys, *shard_cols]).drop(*shard_cols)
