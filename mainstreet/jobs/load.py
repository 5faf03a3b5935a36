"""Append a delivery of feed lines to the tables of a store.

Each table stores a delivery as one named batch, so loads are idempotent: a rerun, after a crash or
by mistake, adds only what is still missing. Keys are not validated here; see ``jobs.audit``.
A feed is parsed once for all its tables and the quarantine, and skipped if they all have the batch.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, lit

from mainstreet.frames import parallel_map, run_in_parallel, union_all
from mainstreet.operators import feeds
from mainstreet.operators.feeds import FEEDS, Feed
from mainstreet.operators.skew import skew_join
from mainstreet.schema import BIGINT, TABLES, TEXT, columns, extend_schema
from mainstreet.sources import files
from mainstreet.sources.store import Store, Table

QUARANTINE_SCHEMA = extend_schema(feeds.BAD_LINES, delivery=TEXT)
FILE_LOG_SCHEMA = columns(
    feed=TEXT,
    file_name=TEXT,
    line_count=BIGINT,
    bad_line_count=BIGINT,
    first_bad_line_id=BIGINT,
    status=TEXT,
    rows_loaded=BIGINT,
)


def quarantine(store: Store) -> Table:
    """Return the quarantine table: raw bad lines with their delivery, file and rejection reason."""
    return store.table("quarantine", QUARANTINE_SCHEMA)


def quarantine_lines(
    parsed: Iterable[DataFrame], store: Store, delivery: str, batch: str
) -> None:
    """Append the bad lines of the ``parsed`` feeds to the quarantine table as one batch."""
    bad_lines_df = union_all(map(feeds.bad_lines, parsed))
    quarantine(store).append(bad_lines_df.withColumn("delivery", lit(delivery)), batch)


def traced(store: Store, table_name: str) -> Table:
    """Return a table with the ``file_name`` lineage column that loads with ``trace`` populate."""
    return store.table(table_name, extend_schema(TABLES[table_name], file_name=TEXT))


def batch_name(delivery: str, feed: Feed) -> str:
    """Return the batch name for one feed of a delivery."""
    return f"{delivery}.{feed.name}"


def count_stored_rows(store: Store) -> int:
    """Return the total row count across all eight of the store's own tables."""
    return union_all(
        store.table(name).read_or_empty().select() for name in TABLES
    ).count()


def _is_loaded(store: Store, tables: Sequence[str], batch: str) -> bool:
    return all(
        table.has(batch) for table in (quarantine(store), *map(store.table, tables))
    )


def load_feed(
    lines: DataFrame,
    feed: Feed,
    store: Store,
    delivery: str,
    tables: Sequence[str] | None = None,
    trace: bool = False,
    batch: str | None = None,
) -> None:
    """Quarantine a feed's bad lines and append the rest to its tables, or to ``tables`` only.

    A delivery that is loaded over several calls needs a distinct ``batch`` name for each.
    """
    batch, tables = batch_name(batch or delivery, feed), (
        feed.tables if tables is None else tables
    )
    if _is_loaded(store, tables, batch):
        return
    with feeds.materialize_parsed_feed(lines, feed) as parsed:

        def append_to_table(name: str) -> None:
            table = store.copy_from_base(name)
            target = traced(store, name) if trace else table
            target.append(
                feeds.table_rows(parsed, feed, name, keep=["file_name"]), batch
            )

        quarantine_task = partial(quarantine_lines, [parsed], store, delivery, batch)
        run_in_parallel(
            store.spark,
            quarantine_task,
            *(partial(append_to_table, name) for name in tables),
        )


def load_delivery(
    lines: DataFrame,
    store: Store,
    delivery: str,
    trace: bool = False,
    iso_times: bool = False,
    batch: str | None = None,
) -> None:
    """Load all five feeds in parallel. ``iso_times`` also accepts ISO timestamps; see ``Feed``."""

    def process_feed(feed: Feed) -> None:
        configured_feed = replace(feed, iso_times=iso_times)
        load_feed(lines, configured_feed, store, delivery, trace=trace, batch=batch)

    parallel_map(store.spark, process_feed, FEEDS)


def load_backlog(lines: DataFrame, store: Store, delivery: Column) -> None:
    """Load many deliveries in one pass, each as the batch that ``load_delivery`` would append.

    ``delivery`` derives a line's delivery name from its feed, file or arrival time. Lines of
    deliveries that are already loaded are not parsed.
    """
    delivery_names = sorted(
        name for (name,) in lines.select(delivery).distinct().collect()
    )

    def process_feed(feed: Feed) -> None:
        pending = [
            name
            for name in delivery_names
            if not _is_loaded(store, feed.tables, batch_name(name, feed))
        ]
        if not pending:
            return
        batch_col = concat(delivery, lit(batch_name("", feed)))
        with feeds.materialize_parsed_feed(
            lines.filter(delivery.isin(pending)), feed
        ) as parsed:
            labeled_df = parsed.withColumns({"delivery": delivery, "batch": batch_col})
            rows_by_table = {quarantine(store): labeled_df.filter("reason IS NOT NULL")}
            for name in feed.tables:
                rows_by_table[store.copy_from_base(name)] = feeds.table_rows(
                    labeled_df, feed, name, ["batch"]
                )
            for table, df in rows_by_table.items():
                table.append_each(
                    df, col("batch"), [batch_name(name, feed) for name in pending]
                )

    parallel_map(store.spark, process_feed, FEEDS)


def validate_delivery(lines: DataFrame, store: Store, delivery: str) -> DataFrame:
    """Quarantine and return the bad lines of all feeds without loading the valid ones."""
    quarantine_lines(
        (feeds.parse_feed(lines, feed) for feed in FEEDS), store, delivery, delivery
    )
    return quarantine(store).read_batch(delivery)


def list_completed_feeds(store: Store, delivery: str) -> list[str]:
    """List the feeds of a delivery that ``load_in_steps`` has marked as fully loaded."""
    return files.list_names(store.spark, f"{store.root}/_finished/{delivery}")


def load_in_steps(lines: DataFrame, store: Store, delivery: str) -> Iterator[str]:
    """Load the feeds sequentially, yielding each table's name after this call has written to it.

    The caller may stop after any table, for example on a timeout. The next call skips completed
    feeds without reading them and resumes the partially loaded one.
    """
    completed_feeds = list_completed_feeds(store, delivery)
    for feed in FEEDS:
        if feed.name in completed_feeds:
            continue
        batch = batch_name(delivery, feed)
        with feeds.materialize_parsed_feed(lines, feed) as parsed:
            quarantine_lines([parsed], store, delivery, batch)
            for name in feed.tables:
                if store.copy_from_base(name).append(
                    feeds.table_rows(parsed, feed, name), batch
                ):
                    yield name
        files.make_folder(store.spark, f"{store.root}/_finished/{delivery}/{feed.name}")


def _compute_file_statuses(parsed: DataFrame, feed: Feed) -> DataFrame:
    file_stats_df = parsed.groupBy("feed", "file_name").agg(
        count("*").alias("line_count"),
        count("reason").alias("bad_line_count"),
        expr("min(line_id) FILTER (WHERE reason IS NOT NULL) AS first_bad_line_id"),
        F.sum(feeds.rows_per_line(feed)).alias("rows_offered"),
    )
    return file_stats_df.selectExpr(
        "*",
        "IF(bad_line_count = 0, 'loaded', 'refused') AS status",
        "IF(bad_line_count = 0, rows_offered, 0) AS rows_loaded",
    )


def load_whole_files(
    lines: DataFrame, store: Store, delivery: str, iso_times: bool = False
) -> DataFrame:
    """Load each file in full, or reject it if it has any bad line. Return the file log.

    File statuses are written to the ``file_log`` table before any rows are loaded.
    """
    file_log = store.table("file_log", FILE_LOG_SCHEMA)

    def process_feed(feed: Feed) -> DataFrame:
        batch = batch_name(delivery, feed)
        if file_log.has(batch) and _is_loaded(store, feed.tables, batch):
            return file_log.read_batch(batch)
        with feeds.materialize_parsed_feed(
            lines, replace(feed, iso_times=iso_times)
        ) as parsed:
            file_log.append(_compute_file_statuses(parsed, feed), batch)
            quarantine_lines([parsed], store, delivery, batch)
            statuses_df = file_log.read_batch(batch)
            rejected_files_df = statuses_df.filter("status = 'refused'").select(
                "file_name"
            )
            accepted_df = skew_join(
                parsed, rejected_files_df, ["file_name"], "left_anti"
            )
            for name in feed.tables:
                store.copy_from_base(name).append(
                    feeds.table_rows(accepted_df, feed, name), batch
                )
        return statuses_df

    return union_all(parallel_map(store.spark, process_feed, FEEDS).values())
