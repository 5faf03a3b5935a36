"""Joins that avoid shuffling a large table when few of its rows match.

Small key sets are broadcast directly. Larger ones are broadcast as a Bloom filter, which drops
nearly all non-matching rows during the scan; only the rest are shuffled for the exact join. The
filter is a table of 64-bit blocks, so Spark builds it by aggregation and applies it with a join.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    call_function,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from mainstreet.functions.aggregates import sum_or_zero
from mainstreet.operators.skew import fits_broadcast, rows_per_task, skew_join
from mainstreet.sources.scratch import materialize

# Caps the broadcast size, at 16 bytes per block.
MAX_BLOCKS = 1 << 21
# The false positive rate is about 1 in 200 at 4 keys per block, and over a third at 24. Beyond
# that, the filter is not worth broadcasting.
KEYS_PER_BLOCK, MAX_KEYS_PER_BLOCK = 4, 24
BITS_PER_KEY = 4


def _block_and_mask(keys: Sequence[str], blocks: int) -> tuple[Column, Column]:
    digest = xxhash64(*keys)
    mask = lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        offset = shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), offset))
    return shiftrightunsigned(digest, 6 * BITS_PER_KEY) % blocks, mask


def _block_count(key_count: int) -> int:
    return min(math.ceil((key_count + 1) / KEYS_PER_BLOCK), MAX_BLOCKS)


def _blocks(wanted: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    block, mask = _block_and_mask(keys, count)
    return wanted.groupBy(block.alias("_block")).agg(bit_or(mask).alias("_bits"))


class ScanStats(NamedTuple):
    """Statistics from one scan with the filter ``screen``, reused by joins to avoid rescanning."""

    screen: "Screen"
    row_count: int
    has_match: bool
    # Upper bound on the row count of any key that passes the filter, including false positives.
    largest_group: int


class Screen:
    """A Bloom filter of the materialized keys ``wanted``, built once and reused if ``shared``."""

    def __init__(self, wanted: DataFrame, shared: bool = False):
        self.wanted = wanted
        key_count = wanted.count()
        self._count = _block_count(key_count)
        self._blocks = None
        if key_count <= MAX_BLOCKS * MAX_KEYS_PER_BLOCK:
            blocks = _blocks(wanted, wanted.columns, self._count)
            self._blocks = broadcast(
                materialize(blocks, "key-filter") if shared else blocks
            )

    def _passes(self, rows: DataFrame, keys: Sequence[str]) -> Column:
        """Return the join condition between ``rows`` and the filter blocks."""
        if self.wanted.toDF(*keys).dtypes != rows.select(*keys).dtypes:
            raise TypeError(
                f"keys of other types hash differently: {self.wanted.dtypes}"
            )
        block, mask = _block_and_mask(keys, self._count)
        return (block == col("_block")) & (col("_bits").bitwiseAND(mask) == mask)

    def split(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those whose ``keys`` pass the filter and those it rejects."""
        blocks = self._blocks
        condition = self._passes(rows, keys)
        if blocks is None:
            return rows, rows.limit(0)
        return rows.join(blocks, condition, "left_semi"), rows.join(
            blocks, condition, "left_anti"
        )

    def census(self, rows: DataFrame, counted: str = "true") -> ScanStats:
        """Scan ``rows`` for the filter's keys and count rows matching the predicate ``counted``.

        Each task shuffles one row per passing key and one for all other keys, which avoids skew.
        Null keys never match.
        """
        keys = self.wanted.columns
        key = struct(*keys)
        condition = self._passes(rows, keys)
        if self._blocks is not None:
            rows = rows.join(self._blocks, condition, "left")
            key = when(isnotnull("_bits"), key)
        scanned_df = rows.select(key.alias("key"), expr(counted).alias("is_counted"))
        non_null_df = self.wanted.filter(
            " AND ".join(f"{name} IS NOT NULL" for name in keys)
        )
        lookup_df = non_null_df.select(
            struct(*keys).alias("key"), lit(True).alias("is_wanted")
        )
        key_counts_df = (
            scanned_df.unionByName(lookup_df, allowMissingColumns=True)
            .groupBy("key")
            .agg(
                count_if("is_counted").alias("counted"),
                count_if(isnull("is_wanted")).alias("size"),
                bool_or("is_wanted").alias("is_wanted"),
            )
        )
        totals_df = key_counts_df.agg(
            sum_or_zero("counted"),
            expr("count_if(is_wanted AND size > 0) > 0"),
            expr("zeroifnull(max(size) FILTER (WHERE key IS NOT NULL))"),
        )
        return ScanStats(self, *totals_df.first())


class _ExactKeyFilter(Screen):
    """A filter with no false positives, for distinct keys small enough to broadcast directly."""

    def __init__(self, wanted: DataFrame):
        self.wanted = wanted

    def split(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        keys_df = self.wanted.toDF(*keys)
        return semi_join(rows, keys_df, keys), anti_join(rows, keys_df, keys)

    def census(self, rows: DataFrame, counted: str = "true") -> ScanStats:
        lookup_df = broadcast(self.wanted.withColumn("_wanted", lit(True)))
        joined_df = rows.join(lookup_df, self.wanted.columns, "left")
        row_count, matches = joined_df.selectExpr(
            f"count_if({counted})", "count(_wanted)"
        ).first()
        return ScanStats(self, row_count, matches > 0, matches)


def build_shared_filter(wanted: DataFrame) -> Screen:
    """Build a reusable key filter from ``wanted``, which must be materialized and distinct."""
    return (
        _ExactKeyFilter(wanted)
        if fits_broadcast(wanted)
        else Screen(wanted, shared=True)
    )


def _split_by_key_filter(
    rows: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    stats: ScanStats | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that pass a filter of the keys in ``wanted`` and the rest."""
    key_filter = stats.screen if stats else Screen(wanted.select(*keys))
    return key_filter.split(rows, keys)


class DuplicateFilter:
    """A materialized Bloom filter of the duplicate values in the single column of ``digests_df``.

    Different digests imply different values, so shuffling only digests proves most values unique.
    A saturated filter identifies fewer unique values, but never marks a duplicate as unique.
    """

    def __init__(self, digests_df: DataFrame):
        counts_df = digests_df.toDF("digest").groupBy("digest").count()
        duplicates_df = materialize(
            counts_df.filter("count > 1").select("digest"), "repeated-digests"
        )
        self._count = _block_count(duplicates_df.count())
        self._blocks = materialize(
            _blocks(duplicates_df, ["digest"], self._count), "repeat-filter"
        )

    def mark(self, rows: DataFrame, digest: Column, name: str) -> DataFrame:
        """Add a boolean column ``name`` that is true only if the row's ``digest`` is unique."""
        block, mask = _block_and_mask(["_digest"], self._count)
        hashed_df = rows.withColumn("_digest", digest)
        joined_df = hashed_df.join(
            broadcast(self._blocks), block == col("_block"), "left"
        )
        is_unique = zeroifnull("_bits").bitwiseAND(mask) != mask
        return joined_df.withColumn(name, is_unique).drop("_digest", "_block", "_bits")


def prefilter(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter ``rows`` to the ``keys`` in ``wanted`` without a shuffle, allowing false positives.

    ``wanted`` should be materialized because it is sized and then read. Key types must match.
    """
    if fits_broadcast(wanted.select(*keys)):
        return semi_join(rows, wanted, keys)
    return _split_by_key_filter(rows, wanted, keys)[0]


def bloom_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    stats: ScanStats | None = None,
) -> DataFrame:
    """Run ``skew_join`` on a materialized ``lookup_df``, shuffling only rows that pass its filter.

    Left and anti joins read ``rows`` a second time for the rejected rows. If ``stats`` comes from
    a scan covering ``rows`` for the keys of ``lookup_df``, the join reuses its filter and samples
    ``rows`` for hot keys only if there are any.
    """
    if fits_broadcast(lookup_df):
        return skew_join(rows, lookup_df, keys, how)
    candidates_df, rejected_df = _split_by_key_filter(rows, lookup_df, keys, stats)
    if stats and stats.largest_group <= rows_per_task(rows.sparkSession):
        joined_df = candidates_df.join(lookup_df, list(keys), how)
    else:
        joined_df = skew_join(candidates_df, lookup_df, keys, how)
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(rejected_df, allowMissingColumns=True)


def semi_join(
    rows: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    stats: ScanStats | None = None,
) -> DataFrame:
    """Run an exact semi join of ``rows`` with the materialized ``wanted``. Nulls never match."""
    if stats and not stats.has_match:
        return rows.limit(0)
    return bloom_join(rows, wanted.select(*keys), keys, "left_semi", stats)


def anti_join(
    rows: DataFrame,
    excluded_df: DataFrame,
    keys: Sequence[str],
    stats: ScanStats | None = None,
) -> DataFrame:
    """Return the ``rows`` with no match in ``excluded_df``, the complement of ``semi_join``."""
    return bloom_join(rows, excluded_df.select(*keys), keys, "left_anti", stats)
