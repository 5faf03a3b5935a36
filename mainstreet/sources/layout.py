"""Sorted copies of a table that use data skipping in place of an index.

Each file and page covers a narrow range of the sort column, so a filter on that column can skip
most of them using Parquet min/max statistics.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, xxhash64

from mainstreet.frames import compute_task_count, estimate_uncompressed_bytes
from mainstreet.sources.files import write_once
from mainstreet.sources.scratch import materialize

TARGET_FILE_BYTES = 256 << 20
MIN_FILES = 8
# Small pages allow finer-grained data skipping.
PAGE_ROWS = 2_000
# Maximum number of values to push down to a scan as individual equality predicates.
MAX_PUSHED_VALUES = 512
MAX_PUSHED_RANGES = 256


def _write_sorted(
    rows: DataFrame, path: str, by: Sequence[str], **options: object
) -> DataFrame:
    options |= {"compression": "zstd", "parquet.page.row.count.limit": PAGE_ROWS}
    writer = rows.sortWithinPartitions(*by).write.options(**options)
    write_once(rows.sparkSession, path, writer.parquet)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_clustered(
    rows: DataFrame, path: str, by: Sequence[str], min_files: int = MIN_FILES
) -> DataFrame:
    """Write ``rows`` sorted on the ``by`` columns unless ``path`` exists, then read it back.

    Each file is sorted by one task, so files are sized by their in-memory footprint. Size
    estimation and range sampling add two scans of ``rows``, so it should be cheap to recompute.
    """
    file_count = max(
        min_files,
        compute_task_count(rows.sparkSession, estimate_uncompressed_bytes(rows)),
    )
    # Salt the range key so that a hot key or a heavily duplicated row can span several files.
    salted_df = rows.withColumn("_tie", xxhash64(spark_partition_id(), "*"))
    return _write_sorted(
        salted_df.repartitionByRange(file_count, *by, "_tie").drop("_tie"), path, by
    )


def write_for_lookup(
    rows: DataFrame, path: str, by: Sequence[str], expected_bytes: int
) -> DataFrame:
    """Like ``write_clustered``, but for point lookups on ``by[0]``. Evaluates ``rows`` only once.

    Rows are hash-bucketed into sorted files, with Bloom filters to skip files that lack a key.
    Input partitions are divided into groups, each with one task's share of the uncompressed
    ``expected_bytes`` and its own ``MIN_FILES`` files. A key therefore maps to one in every
    ``MIN_FILES`` files and cannot overload a task, even if all rows share it.
    """
    num_groups = compute_task_count(rows.sparkSession, expected_bytes)
    file_id = spark_partition_id() % num_groups * MIN_FILES + pmod(
        F.hash(by[0]), lit(MIN_FILES)
    )
    bucketed_df = rows.withColumn("_file", file_id).repartitionById(
        num_groups * MIN_FILES, "_file"
    )
    bucketed_df = bucketed_df.drop("_file")
    return _write_sorted(
        bucketed_df, path, by, **{f"parquet.bloom.filter.enabled#{by[0]}": True}
    )


def _equals_any(column: str, values: Sequence) -> Column:
    """Build an OR of equalities, since Parquet page skipping uses only an IN list's min and max."""
    if len(values) < 2:
        return col(column).isin(values)
    mid = len(values) // 2
    return _equals_any(column, values[:mid]) | _equals_any(column, values[mid:])


def look_up(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``rows`` with ``keys_df`` on all columns of ``keys_df``.

    If ``rows`` is stored sorted by the first join key and few of its values are requested, the
    scan reads only the matching pages. Otherwise it reads more data but returns the same result.
    """
    keys_df, first_key = materialize(keys_df.distinct(), "wanted"), keys_df.columns[0]
    values = [
        value
        for (value,) in keys_df.select(first_key).distinct().take(MAX_PUSHED_VALUES + 1)
    ]
    if len(values) <= MAX_PUSHED_VALUES:
        rows = rows.filter(_equals_any(first_key, values))
    return rows.join(keys_df, keys_df.columns, "left_semi").select(*rows.columns)


def _covering_ranges(values: np.ndarray) -> list[tuple[int, int]]:
    """Cover sorted ``values`` with up to ``MAX_PUSHED_RANGES`` ranges, split at the widest gaps."""
    gaps = np.diff(values) - 1
    split_indices = np.sort(np.argsort(-gaps, kind="stable")[: MAX_PUSHED_RANGES - 1])
    split_indices = split_indices[gaps[split_indices] > 0]
    # A large predicate adds per-row cost, so split only if that skips at least half the range.
    if 2 * gaps[split_indices].sum() < values[-1] - values[0]:
        split_indices = split_indices[:0]
    return list(
        zip(
            values[[0, *(split_indices + 1)]].tolist(),
            values[[*split_indices, -1]].tolist(),
        )
    )


def _range_predicate_sql(column: str, ranges: Sequence[tuple[int, int]]) -> str:
    """Build a binary search predicate for Parquet pushdown. Each row evaluates only one branch."""
    if len(ranges) == 1:
        return f"{column} >= {ranges[0][0]} AND {column} <= {ranges[0][1]}"
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    return (
        f"({column} <= {lower[-1][1]} AND {_range_predicate_sql(column, lower)}"
        f" OR {column} >= {upper[0][0]} AND {_range_predicate_sql(column, upper)})"
    )


def prefilter_by_values(rows: DataFrame, column: str, values: np.ndarray) -> DataFrame:
    """Filter the integer ``column`` to ranges covering ``values``. May return false positives.

    If ``rows`` is stored sorted by the column, the scan skips pages between the ranges. This works
    well both for a few scattered values and for many densely clustered ones.
    """
    if not len(values):
        return rows.limit(0)
    return rows.filter(
        _range_predicate_sql(
            column, _covering_ranges(np.unique(values).astype(np.int64))
        )
    )
