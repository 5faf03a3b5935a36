"""Queries that run store maintenance jobs, each on a working copy."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from mainstreet.frames import parallel_map, create_local_df
from mainstreet.jobs import compaction, consolidation, erasure, load, publish, recovery
from mainstreet.operators.comparing import compute_row_totals
from mainstreet.plans._workspace import (
    DELIVERY_TABLE,
    create_empty_store,
    feed_lines,
    create_working_copy,
)
from mainstreet.schema import BIGINT, FEED_NAMES, TABLES, TEXT, columns
from mainstreet.sources.json_lines import GZIP
from mainstreet.sources.scratch import scratch_path
from mainstreet.sources.store import Batch, Store

INACTIVE_SINCE = datetime(2016, 1, 1)

_TABLE_FIGURES = columns(
    stage=TEXT,
    table_name=TEXT,
    row_count=BIGINT,
    distinct_row_count=BIGINT,
    file_count=BIGINT,
    largest_file_rows=BIGINT,
)


def _file_stats(batch_stats: Sequence[compaction.BatchStats]) -> tuple[int, int]:
    largest_file_rows = max(
        (stats.largest_file_rows for stats in batch_stats), default=0
    )
    return sum(stats.files for stats in batch_stats), largest_file_rows


def _collect_table_stats(
    store: Store, stage: str, measured: compaction.BatchStatsCache
) -> list[tuple]:
    def collect_stats(name: str) -> tuple:
        table = store.table(name)
        file_stats = _file_stats(measured.of(table, table.current()))
        return stage, name, *compute_row_totals(table.read()).first(), *file_stats

    return list(parallel_map(store.spark, collect_stats, TABLES).values())


def _collect_stats_around_replay(
    store: Store,
    compacted: Mapping[str, Sequence[Batch]],
    measured: compaction.BatchStatsCache,
) -> list[tuple]:
    """Collect table statistics from before and after a replay.

    A replay only appends to the ``compacted`` batches, so a single read covers both stages.
    """

    def collect_stats(name: str) -> tuple[tuple, tuple]:
        table = store.table(name)
        batches_before = compacted[name]
        batches_after = table.current()
        added_df = table.read_or_empty(
            [batch for batch in batches_after if batch not in batches_before]
        )
        rows_before, distinct_before, distinct_after = compute_row_totals(
            table.read_or_empty(batches_before), added_df
        ).first()
        batch_stats = measured.of(table, batches_after)
        rows_after = sum(stats.rows for stats in batch_stats)
        return (
            (
                "compacted",
                name,
                rows_before,
                distinct_before,
                *_file_stats(measured.of(table, batches_before)),
            ),
            ("replayed", name, rows_after, distinct_after, *_file_stats(batch_stats)),
        )

    stats_before, stats_after = zip(
        *parallel_map(store.spark, collect_stats, TABLES).values(), strict=True
    )
    return [*stats_before, *stats_after]


def compact_appended_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all but the last day, compact, then replay all days; return table stats per stage."""
    lines = feed_lines(spark, data_dir).filter(col("feed").isin(*FEED_NAMES))
    store = create_working_copy(spark, data_dir)
    day = expr("string(date(received_at))")
    parallel_map(spark, store.copy_from_base, TABLES)
    (last_day,) = lines.selectExpr("string(date(max(received_at)))").first()
    load.load_backlog(lines.filter(day != last_day), store, day)
    stats_cache = compaction.BatchStatsCache()
    table_stats = _collect_table_stats(store, "appended", stats_cache)
    compaction.compact_store(store, measured=stats_cache)
    compacted = {name: store.table(name).current() for name in TABLES}
    load.load_backlog(lines, store, day)
    table_stats += _collect_stats_around_replay(store, compacted, stats_cache)
    return create_local_df(spark, table_stats, _TABLE_FIGURES)


def consolidate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate business listings and count the rows for each canonical business ID."""
    return consolidation.consolidate(Store(spark, data_dir), create_empty_store(spark))


def erase_inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase users last active before 2016 and count affected records per table and collection."""
    store = create_working_copy(spark, data_dir)
    export_dir = scratch_path(spark, "export")
    publish_dir = scratch_path(spark, "collections")
    collections = erasure.USER_COLLECTIONS
    publish.export(store, export_dir, collections, GZIP)
    publish.publish(
        spark, export_dir, publish_dir, collections=collections, compression=GZIP
    )
    return erasure.erase_users(
        erasure.find_inactive_users(store, INACTIVE_SINCE), store, publish_dir
    )


def recover_quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery, run recovery twice, and return the status of each quarantined line."""
    store = create_empty_store(spark)
    load.load_delivery(feed_lines(spark, data_dir), store, DELIVERY_TABLE)
    count_columns = ["values_cleared", "tokens_dropped", "rows_added"]
    recovered_df = recovery.recover(store).union(recovery.recover(store))
    unrecovered_df = (
        load.quarantine(store)
        .read()
        .selectExpr("line_id", "feed", "reason", "0L", "0L", "0L")
    )
    return (
        recovered_df.selectExpr(
            "line_id", "feed", "'recovered' AS status", *count_columns
        )
        .union(unrecovered_df)
        .withColumn("store_rows", lit(load.count_stored_rows(store)).cast(BIGINT))
    )
