"""Append a delivery file by file, rejecting any file that would violate a primary key.

Files are applied in arrival order. A whole file is rejected if any of its keys contains a null, is
duplicated within the file, or already exists in the table or an earlier accepted file. Invalid lines
are quarantined without rejecting the file, and existing rows are kept even if they violate a key.
Existing keys are looked up in each table's ``KeyIndex``, so a small delivery reads few of them.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull, isnull, lit, when
from pyspark.sql.types import BooleanType

from mainstreet.frames import parallel_map, union_all
from mainstreet.jobs.key_index import KeyIndex
from mainstreet.jobs.load import quarantine_lines
from mainstreet.operators import feeds
from mainstreet.operators.constraints import any_null
from mainstreet.operators.feeds import FEEDS, Feed
from mainstreet.operators.skew import skew_join
from mainstreet.schema import BIGINT, PRIMARY_KEYS, TABLES, TEXT, columns
from mainstreet.sources.scratch import materialize, scratch_scope
from mainstreet.sources.store import Store, Table

VIOLATION_TYPES = ("null_key", "existing_key", "repeated_key")
FILE_RESULT_SCHEMA = columns(
    feed=TEXT,
    file_name=TEXT,
    batch_rows=BIGINT,
    **{f"{violation}_rows": BIGINT for violation in VIOLATION_TYPES},
    accepted=BooleanType(),
)

_FILE_COLUMNS = ["feed", "file_name"]
_KEY_COLUMNS = ["table_name", "key_1", "key_2"]


def refused_keys(store: Store) -> Table:
    """Return the table of each rejected file's invalid keys as strings, by table and ``problem``."""
    schema = columns(
        **dict.fromkeys([*_FILE_COLUMNS, *_KEY_COLUMNS, "problem"], TEXT),
        row_count=BIGINT,
    )
    return store.table("refused_keys", schema)


def _get_incoming_keys(df: DataFrame, table: str, store: Store) -> DataFrame:
    """Return each file's key values for ``table``, with ``row_count`` and an ``is_stored`` flag.

    Keys are compared in their native types and only then cast to strings, so that keys from all
    tables can be validated together.
    """
    key_columns = list(PRIMARY_KEYS[table])
    key_counts_df = df.groupBy(*key_columns, *_FILE_COLUMNS).agg(
        count("*").alias("row_count")
    )
    incoming_df = materialize(key_counts_df, "offered-keys")
    existing_df = (
        KeyIndex(store, table).existing(incoming_df).withColumn("is_stored", lit(True))
    )
    first_key, second_key = (*key_columns, "''")[:2]
    return incoming_df.join(existing_df, key_columns, "left").select(
        lit(table).alias("table_name"),
        expr(f"string({first_key}) AS key_1"),
        expr(f"string({second_key}) AS key_2"),
        any_null(key_columns).alias("has_null"),
        isnotnull("is_stored").alias("is_stored"),
        "row_count",
        *_FILE_COLUMNS,
    )


def _resolve_key_conflicts(candidates_df: DataFrame) -> DataFrame:
    """Resolve key conflicts between files in ``arrival`` order; return the accepted files' keys.

    Each iteration accepts the files that arrived first for all their keys and drops the files that
    conflict with them. The iteration count is at most half the length of the longest conflict chain.
    """
    accepted_dfs = [candidates_df.limit(0)]
    while not candidates_df.isEmpty():
        first_arrivals_df = candidates_df.groupBy(*_KEY_COLUMNS).agg(
            F.min("arrival").alias("first")
        )
        blocked_files_df = (
            skew_join(candidates_df, first_arrivals_df, _KEY_COLUMNS)
            .filter("arrival > first")
            .select(*_FILE_COLUMNS)
            .distinct()
        )
        accepted_dfs.append(
            materialize(
                skew_join(candidates_df, blocked_files_df, _FILE_COLUMNS, "left_anti"),
                "won-keys",
            )
        )
        resolved_files_df = (
            skew_join(
                candidates_df, accepted_dfs[-1].select(*_KEY_COLUMNS), _KEY_COLUMNS
            )
            .select(*_FILE_COLUMNS)
            .distinct()
        )
        candidates_df = materialize(
            skew_join(candidates_df, resolved_files_df, _FILE_COLUMNS, "left_anti"),
            "claimed-keys",
        )
    return union_all(accepted_dfs)


def _find_key_violations(
    parsed_feeds: dict[Feed, DataFrame], arrivals_df: DataFrame, store: Store
) -> DataFrame:
    """Return each file's invalid key values with their ``problem`` and ``row_count``."""
    table_dfs = {
        table: feeds.table_rows(lines_df, feed, table, keep=_FILE_COLUMNS)
        for feed, lines_df in parsed_feeds.items()
        for table in feed.tables
        if table in PRIMARY_KEYS
    }
    keys_by_table = parallel_map(
        store.spark,
        lambda name: _get_incoming_keys(table_dfs[name], name, store),
        table_dfs,
    )
    incoming_df = materialize(union_all(keys_by_table.values()), "looked-up-keys")
    file_keys_df = materialize(
        skew_join(incoming_df, arrivals_df, _FILE_COLUMNS), "marked-keys"
    )
    files_per_key_df = incoming_df.filter("NOT has_null").groupBy(*_KEY_COLUMNS).count()

    # Arrival order only matters for keys shared by multiple otherwise valid files.
    invalid_files_df = (
        file_keys_df.filter("has_null OR is_stored OR row_count > 1")
        .select(*_FILE_COLUMNS)
        .distinct()
    )
    shared_keys_df = materialize(files_per_key_df.filter("count > 1"), "shared-keys")
    conflicts_df = skew_join(file_keys_df, shared_keys_df, _KEY_COLUMNS, "left_semi")
    candidates_df = skew_join(
        conflicts_df,
        materialize(invalid_files_df, "files"),
        _FILE_COLUMNS,
        "left_anti",
        like=file_keys_df,
    )
    accepted_keys_df = _resolve_key_conflicts(
        materialize(candidates_df, "claimed-keys")
    )
    violation_expr = """CASE WHEN has_null THEN 'null_key'
        WHEN is_stored OR taken_at < arrival THEN 'existing_key'
        WHEN row_count > 1 THEN 'repeated_key' END AS problem"""
    joined_df = skew_join(
        file_keys_df,
        accepted_keys_df.selectExpr(*_KEY_COLUMNS, "arrival AS taken_at"),
        _KEY_COLUMNS,
        "left",
    )
    return joined_df.selectExpr("*", violation_expr).filter("problem IS NOT NULL")


def _aggregate_file_stats(lines: DataFrame, feed: Feed) -> DataFrame:
    return lines.groupBy(*_FILE_COLUMNS).agg(
        expr("struct(min(received_at), min(line_id), feed, file_name) AS arrival"),
        F.sum(when(isnull("reason"), feeds.rows_per_line(feed))).alias("batch_rows"),
    )


def _validate_files(
    parsed_feeds: dict[Feed, DataFrame], store: Store, batch: str
) -> DataFrame:
    file_stats_df = materialize(
        union_all(
            _aggregate_file_stats(parsed_feeds[feed], feed) for feed in parsed_feeds
        ),
        "files",
    )
    refused_keys(store).append(
        _find_key_violations(parsed_feeds, file_stats_df.drop("batch_rows"), store),
        batch,
    )
    sum_exprs = (
        expr(
            f"sum(row_count) FILTER (WHERE problem = '{violation}') AS {violation}_rows"
        )
        for violation in VIOLATION_TYPES
    )
    violation_counts_df = (
        refused_keys(store).read_batch(batch).groupBy(*_FILE_COLUMNS).agg(*sum_exprs)
    )
    results_df = file_stats_df.join(
        violation_counts_df.withColumn("accepted", lit(False)), _FILE_COLUMNS, "left"
    )
    return results_df.fillna(0).fillna({"accepted": True})


def append_keyed(lines: DataFrame, store: Store, delivery: str) -> DataFrame:
    """Append the files that satisfy all primary keys; return a ``FILE_RESULT_SCHEMA`` row per file.

    Validation results are written to ``keyed_file_log`` before any rows are loaded, so an
    interrupted run resumes with the same results and rerunning a completed one is a no-op.
    """
    file_log = store.table("keyed_file_log", FILE_RESULT_SCHEMA)
    batch = f"keyed.{delivery}"
    if all(store.table(name).has(batch) for name in TABLES):
        return file_log.read_batch(batch)
    parallel_map(store.spark, store.copy_from_base, TABLES)
    with scratch_scope(), ExitStack() as stack:
        parsed_feeds = {
            feed: stack.enter_context(feeds.materialize_parsed_feed(lines, feed))
            for feed in FEEDS
        }
        quarantine_lines(parsed_feeds.values(), store, delivery, batch)
        if not file_log.has(batch):
            file_log.append(_validate_files(parsed_feeds, store, batch), batch)
        rejected_files_df = (
            file_log.read_batch(batch).filter("NOT accepted").select(*_FILE_COLUMNS)
        )

        def append_feed(feed: Feed) -> None:
            accepted_df = skew_join(
                parsed_feeds[feed], rejected_files_df, _FILE_COLUMNS, "left_anti"
            )
            for name in feed.tables:
                store.table(name).append(
                    feeds.table_rows(accepted_df, feed, name), batch
                )

        parallel_map(store.spark, append_feed, FEEDS)
    return file_log.read_batch(batch)
