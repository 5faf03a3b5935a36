"""Compact the small batches of a table or collection into fewer files without changing the data.

New files are staged and verified against the originals by row count and checksum, then a single
rename supersedes the old batches. An interrupted compaction therefore never loses or duplicates
rows. The table retains the old batch names, so appending one of them again is a no-op.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.types import BooleanType

from mainstreet.frames import estimate_plan_bytes, parallel_map, create_local_df
from mainstreet.operators.comparing import verify_copy
from mainstreet.schema import BIGINT, TABLES, TEXT, columns
from mainstreet.sources import files
from mainstreet.sources.collection_folder import PARTITION_BYTES, CollectionFolder
from mainstreet.sources.layout import TARGET_FILE_BYTES
from mainstreet.sources.store import Batch, Store, Table

# The tables that every load appends to.
LOADED_TABLES = (*TABLES, "quarantine")
ROWS_PER_FILE = 500_000
# Target fill ratio per file, which leaves headroom for uneven partition sizes.
FILL = 0.75
# Maximum number of batch folders a read opens in a table maintained by ``limit_batches``.
MAX_BATCHES = 16

REPORT = columns(
    table_name=TEXT, rewritten=BooleanType(), files_before=BIGINT, files_after=BIGINT
)

# Writes a DataFrame to a path.
Writer = Callable[[DataFrame, str], object]


class BatchStats(NamedTuple):
    """File and row counts for one batch."""

    files: int
    rows: int = 0
    largest_file_rows: int = 0

    def is_compact(self, rows_per_file: int, spare_files: int = 0) -> bool:
        """Check that files fit the row limit and all but ``spare_files`` average at least 50% full."""
        meets_min_fill = (self.files - spare_files) * rows_per_file <= 2 * self.rows
        return (
            self.files > 0
            and meets_min_fill
            and self.largest_file_rows <= rows_per_file
        )


def count_rows_per_file(scan_df: DataFrame) -> DataFrame:
    """Return ``(path, row_count)`` for each non-empty file in a table scan."""
    by_file = scan_df.groupBy(col("_metadata.file_path").alias("path"))
    return by_file.agg(count("*").alias("row_count"))


def file_count(table: Table, batches: Sequence[Batch] | None = None) -> int:
    """Count the data files in ``batches``, or in the whole table by default."""
    batches = table.current() if batches is None else batches
    return sum(
        len(files.list_names(table.spark, batch.path, "[!_.]*")) for batch in batches
    )


def _compute_batch_stats(table: Table, batches: Sequence[Batch]) -> list[BatchStats]:
    scan_df = table.spark.read.schema("_any int").parquet(
        *(batch.path for batch in batches)
    )
    by_folder = count_rows_per_file(scan_df).groupBy(expr("split_part(path, '/', -2)"))
    folder_stats = by_folder.agg(F.sum("row_count"), F.max("row_count")).collect()
    counts_by_folder = {folder: counts for folder, *counts in folder_stats}
    return [
        BatchStats(
            file_count(table, [batch]),
            *counts_by_folder.get(batch.path.rpartition("/")[2], ()),
        )
        for batch in batches
    ]


class BatchStatsCache:
    """Cache batch statistics across a job's steps. Batches are immutable, so one scan suffices."""

    def __init__(self):
        self._known: dict[Batch, BatchStats] = {}

    def of(self, table: Table, batches: Sequence[Batch]) -> list[BatchStats]:
        """Return the statistics for each of ``batches``, computing any that are not cached."""
        if uncached := [batch for batch in batches if batch not in self._known]:
            self._known.update(
                zip(uncached, _compute_batch_stats(table, uncached), strict=True)
            )
        return [self._known[batch] for batch in batches]


def _rewrite_from(table: Table, start: Batch, writer: Writer) -> None:
    batches = [batch for batch in table.current() if batch.number >= start.number]
    df = table.with_all_columns(batches).read_or_empty(batches)

    def write_and_verify(path: str) -> None:
        if not df.columns:
            files.make_folder(table.spark, path)
            return
        writer(df, path)
        verify_copy(df, table.spark.read.schema(df.schema).parquet(path))

    table.compact(batches, write_and_verify)


def compact_table(
    table: Table,
    rows_per_file: int = ROWS_PER_FILE,
    measured: BatchStatsCache | None = None,
) -> bool:
    """Compact a table into files of at most ``rows_per_file`` rows.

    All but one file end up at least half full on average. Leading batches that are already compact
    are skipped, so regular compaction only rewrites newly appended data. Planning reuses any batch
    statistics cached in ``measured``. Returns whether anything was rewritten.
    """
    batches = table.current()
    batch_stats = (measured or BatchStatsCache()).of(table, batches)
    while batch_stats and batch_stats[0].is_compact(
        rows_per_file, spare_files=int(len(batch_stats) == 1)
    ):
        batches, batch_stats = batches[1:], batch_stats[1:]
    if len(batches) < 2 and not any(stats.files for stats in batch_stats):
        return False
    row_count = sum(stats.rows for stats in batch_stats)
    num_partitions = max(math.ceil(row_count / math.ceil(FILL * rows_per_file)), 1)

    def write_repartitioned(rows: DataFrame, path: str) -> None:
        rows.repartition(num_partitions).write.option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(path)

    _rewrite_from(table, batches[0], write_repartitioned)
    return True


def compact_store(
    store: Store,
    rows_per_file: int = ROWS_PER_FILE,
    tables: Iterable[str] = LOADED_TABLES,
    measured: BatchStatsCache | None = None,
) -> DataFrame:
    """Compact the store's own ``tables`` in parallel; return one ``REPORT`` row per table."""

    def compact_and_report(name: str) -> tuple:
        table = store.table(name)
        files_before = file_count(table)
        return (
            name,
            compact_table(table, rows_per_file, measured),
            files_before,
            file_count(table),
        )

    return create_local_df(
        store.spark,
        parallel_map(store.spark, compact_and_report, tables).values(),
        REPORT,
    )


def _write_coalesced(rows: DataFrame, path: str) -> None:
    rows.coalesce(estimate_plan_bytes(rows) // TARGET_FILE_BYTES + 1).write.parquet(
        path
    )


def _find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the index of the first batch that is no larger than all later batches combined."""
    candidates = (i for i in range(MAX_BATCHES) if sizes[i] <= sum(sizes[i + 1 :]))
    return next(candidates, MAX_BATCHES - 1)


def limit_batches(table: Table, writer: Writer = _write_coalesced) -> bool:
    """Merge the latest batches once there are more than ``MAX_BATCHES``; return whether it did.

    Intended for streaming jobs to call after each append. An older batch is skipped while it is
    larger than all later ones combined, so a row is rewritten about once each time the table doubles.
    """
    batches = table.current()
    if len(batches) <= MAX_BATCHES:
        return False
    sizes = [files.get_size_bytes(table.spark, batch.path) for batch in batches]
    _rewrite_from(table, batches[_find_compaction_start(sizes)], writer)
    return True


def limit_store_batches(store: Store, tables: Iterable[str] = LOADED_TABLES) -> None:
    """Apply ``limit_batches`` to each of the store's own ``tables``."""
    parallel_map(store.spark, lambda name: limit_batches(store.table(name)), tables)


def limit_collection_batches(collection: CollectionFolder) -> bool:
    """Merge a collection's appended batches once they exceed ``MAX_BATCHES``; return whether it did.

    The smallest batches are merged into one. If they total at least ``PARTITION_BYTES``, they become
    plain files of about that size instead, which are never merged again and which erasure rewrites
    individually.
    """
    collection.finish()
    batches = collection.batches()
    if len(batches) <= MAX_BATCHES:
        return False
    sizes = {
        batch: files.get_size_bytes(collection.spark, f"{collection.path}/{batch}")
        for batch in batches
    }
    batches.sort(key=sizes.get, reverse=True)
    batches_to_merge = batches[
        _find_compaction_start([sizes[batch] for batch in batches]) :
    ]
    documents_df = collection.read(batches_to_merge)
    num_full_files = sum(map(sizes.get, batches_to_merge)) // PARTITION_BYTES
    coalesced_df = documents_df.coalesce(max(num_full_files, 1))
    check = partial(verify_copy, documents_df)
    collection.revise(
        batches_to_merge, coalesced_df, as_batch=not num_full_files, check=check
    )
    return True
