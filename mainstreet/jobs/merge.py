"""Merge a delivery into stored tables that may already contain some of its records.

Merges are idempotent. A delivery reapplied under the same name is skipped table by table, which
also resumes an interrupted run; under another name it produces the same rows.
"""

from functools import partial

from pyspark.sql import DataFrame

from mainstreet.frames import parallel_map
from mainstreet.jobs.key_index import KeyIndex, find_missing_parent_keys
from mainstreet.jobs.load import batch_name, quarantine_lines
from mainstreet.operators import feeds
from mainstreet.operators.constraints import count_orphans_per_batch
from mainstreet.operators.feeds import Feed
from mainstreet.operators.ranking import greatest_per_key
from mainstreet.operators.skew import (
    distinct_in_bounded_partitions,
    reduce_in_bounded_partitions,
    skew_join,
)
from mainstreet.schema import PRIMARY_KEYS, TABLES, TEXT, ForeignKey, extend_schema
from mainstreet.sources.scratch import materialize, scratch_scope
from mainstreet.sources.store import Store

# Vote counts only increase, so the stored version of a review that sorts highest is the latest.
STORED_REVIEW_ORDER = (
    "useful",
    "funny",
    "cool",
    "review_date",
    "stars",
    "review_text",
    "business_id",
    "user_id",
)


def upsert(lines: DataFrame, feed: Feed, store: Store, delivery: str) -> DataFrame:
    """Upsert the business or user feed into its tables and return the upserted ids.

    The latest valid line for each id inserts or replaces its whole row, and replaces all its rows
    in the child tables. Bad lines and lines without an id are ignored.
    """
    with feeds.materialize_parsed_feed(lines, feed) as parsed:
        return _upsert(parsed, feed, store, delivery)


def _upsert(parsed: DataFrame, feed: Feed, store: Store, delivery: str) -> DataFrame:
    (key,) = PRIMARY_KEYS[feed.tables[0]]
    select_latest = partial(feeds.latest_lines, key=key)
    latest_df = materialize(
        reduce_in_bounded_partitions(parsed, [key], select_latest), "latest-lines"
    )
    incoming_keys_df = latest_df.select(key)

    def merge_table(name: str) -> None:
        unchanged_df = skew_join(
            store.read(name), incoming_keys_df, [key], "left_anti", in_shares=True
        )
        merged_df = unchanged_df.unionByName(feeds.table_rows(latest_df, feed, name))
        store.table(name).replace(merged_df, f"merge.{delivery}")

    parallel_map(store.spark, merge_table, feed.tables)
    return incoming_keys_df


def merge_reviews(lines: DataFrame, store: Store, delivery: str) -> DataFrame:
    """Merge reviews, keeping one row per review id; return the table with each row's ``origin``.

    The latest incoming version takes precedence over all stored ones. Rows without an id are
    dropped.
    """
    with feeds.materialize_parsed_feed(lines, feeds.REVIEW) as parsed:
        return _merge_reviews(parsed, feeds.REVIEW, store, delivery)


def _merge_reviews(
    parsed: DataFrame, feed: Feed, store: Store, delivery: str
) -> DataFrame:
    table = store.table("review", extend_schema(TABLES["review"], origin=TEXT))
    batch = f"merge.{delivery}"
    if not table.has(batch):
        incoming_df = feeds.table_rows(parsed, feed, "review", keep=feeds.LINE_ORDER)
        versions_df = store.read("review").unionByName(
            incoming_df, allowMissingColumns=True
        )
        key_cols = ["review_id"]
        order_cols = [*feeds.LINE_ORDER, *STORED_REVIEW_ORDER]
        select_latest = partial(greatest_per_key, keys=key_cols, by=order_cols)
        latest_df = reduce_in_bounded_partitions(
            versions_df.filter("review_id IS NOT NULL"), key_cols, select_latest
        )
        origin_expr = "IF(line_id IS NULL, 'stored', 'feed') AS origin"
        table.replace(latest_df.selectExpr("*", origin_expr), batch)
    return table.read()


def merge_checkins(lines: DataFrame, store: Store, delivery: str) -> DataFrame:
    """Append new check-ins, deduplicated by business and time, and return the added rows.

    A table with rows from any other source is first rewritten without duplicates and nulls. After
    that, a delivery reads only the stored keys for the days it covers and writes only new rows.
    """
    with feeds.materialize_parsed_feed(lines, feeds.CHECKIN) as parsed:
        return _merge_checkins(parsed, feeds.CHECKIN, store, delivery)


def _merge_checkins(
    parsed: DataFrame, feed: Feed, store: Store, delivery: str
) -> DataFrame:
    table = store.table("checkin")
    batch = f"merge.{delivery}"
    if not table.has(batch):
        batches = table.batches()
        if not batches or not all(name.startswith("merge.") for name in batches):
            table.replace(
                distinct_in_bounded_partitions(store.read("checkin").dropna()),
                f"{batch}.keyed",
            )
        checkins_df = feeds.table_rows(parsed, feed, "checkin")
        table.append(KeyIndex(store, "checkin").unseen(checkins_df), batch)
    return table.read_batch(batch)


def _append_tips(parsed: DataFrame, feed: Feed, store: Store, delivery: str) -> None:
    store.copy_from_base("tip").append(
        feeds.table_rows(parsed, feed, "tip"), f"merge.{delivery}"
    )


_MERGES = {
    feeds.BUSINESS: _upsert,
    feeds.USER: _upsert,
    feeds.REVIEW: _merge_reviews,
    feeds.CHECKIN: _merge_checkins,
    feeds.TIP: _append_tips,
}


def merge_delivery(lines: DataFrame, store: Store, delivery: str) -> None:
    """Merge all five feeds and quarantine their bad lines, parsing each line once.

    Tips have no id, so they are appended: only the delivery name guards against duplicates.
    """

    def merge_feed(feed: Feed) -> None:
        with feeds.materialize_parsed_feed(lines, feed) as parsed:
            quarantine_lines(
                [parsed], store, delivery, batch_name(f"merge.{delivery}", feed)
            )
            _MERGES[feed](parsed, feed, store, delivery)

    with scratch_scope():
        parallel_map(store.spark, merge_feed, _MERGES)


def append_checked(
    lines: DataFrame, feed: Feed, foreign_key: ForeignKey, store: Store, delivery: str
) -> DataFrame:
    """Append each file's rows only if they all satisfy ``foreign_key``; return the file statuses.

    Existing rows are not checked, and bad lines are skipped without rejecting their file. The
    result has ``file_name``, ``batch_rows``, ``orphan_rows`` and ``accepted``.
    """
    with feeds.materialize_parsed_feed(lines, feed) as parsed:
        incoming_df = feeds.table_rows(
            parsed, feed, foreign_key.table, keep=["file_name"]
        )
        counts_df = count_orphans_per_batch(
            incoming_df,
            "file_name",
            find_missing_parent_keys(incoming_df, foreign_key, store),
        )
        all_files_df = (
            parsed.select("file_name").distinct().join(counts_df, "file_name", "left")
        )
        statuses_df = materialize(
            all_files_df.fillna(0).selectExpr("*", "orphan_rows = 0 AS accepted"),
            "verdicts",
        )
        rejected_files_df = statuses_df.filter("NOT accepted").select("file_name")
        accepted_df = skew_join(
            incoming_df, rejected_files_df, ["file_name"], "left_anti"
        )
        store.copy_from_base(foreign_key.table).append(
            accepted_df, f"checked.{delivery}"
        )
    return statuses_df
