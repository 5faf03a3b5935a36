"""Queries that apply the delivery to a working copy of the stored tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from mainstreet.frames import union_with_label
from mainstreet.jobs import keyed_load, load, merge
from mainstreet.operators import feeds
from mainstreet.operators.comparing import count_column_changes, count_rows_per_key
from mainstreet.plans._workspace import (
    DELIVERY_TABLE,
    create_empty_store,
    feed_lines,
    read_table,
    create_working_copy,
)
from mainstreet.schema import CHECKIN_BUSINESS, PRIMARY_KEYS, TABLES


def append_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the existing tips to a new table, append the incoming tips, and return the result."""
    store = create_empty_store(spark)
    store.table("tip").append(read_table(spark, data_dir, "tip"), "stored")
    load.load_feed(feed_lines(spark, data_dir), feeds.TIP, store, DELIVERY_TABLE)
    return store.read("tip")


def append_checkins_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append check-in files that pass the business foreign key check; return per-file status."""
    store = create_working_copy(spark, data_dir)
    lines = feed_lines(spark, data_dir)
    statuses = merge.append_checked(
        lines, feeds.CHECKIN, CHECKIN_BUSINESS, store, DELIVERY_TABLE
    )
    return statuses.withColumn(
        "table_rows", lit(store.read("checkin").count()).cast("bigint")
    )


def append_keyed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming files that have no primary key violations; return per-file status."""
    lines = feed_lines(spark, data_dir)
    store = create_working_copy(spark, data_dir)
    return keyed_load.append_keyed(lines, store, DELIVERY_TABLE)


def _upsert(
    spark: SparkSession,
    data_dir: str,
    feed: feeds.Feed,
    child_counts: Mapping[str, str],
) -> DataFrame:
    store = create_working_copy(spark, data_dir)
    parent_table = feed.tables[0]
    (key,) = PRIMARY_KEYS[parent_table]
    sources = {"was_stored": store.read(parent_table)}
    sources["was_delivered"] = merge.upsert(
        feed_lines(spark, data_dir), feed, store, DELIVERY_TABLE
    )
    sources |= {
        alias: store.read(child_table) for alias, child_table in child_counts.items()
    }
    action = "IF(was_delivered > 0, IF(was_stored > 0, 'replaced', 'inserted'), 'kept') AS action"
    with_counts = store.read(parent_table).join(count_rows_per_key(sources, key), key)
    return with_counts.selectExpr(*TABLES[parent_table].names, *child_counts, action)


def upsert_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed and return every business with its category count and merge action."""
    return _upsert(
        spark, data_dir, feeds.BUSINESS, {"category_count": "business_category"}
    )


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed and return every user with their child row counts and merge action."""
    child_counts = {"friend_rows": "user_friend", "elite_rows": "user_elite"}
    return _upsert(spark, data_dir, feeds.USER, child_counts)


def merge_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new, redelivered and updated reviews; return each review's current row and origin."""
    return merge.merge_reviews(
        feed_lines(spark, data_dir),
        create_working_copy(spark, data_dir),
        DELIVERY_TABLE,
    )


def merge_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed and count the distinct and newly inserted check-ins per business."""
    store = create_working_copy(spark, data_dir)
    inserted = merge.merge_checkins(feed_lines(spark, data_dir), store, DELIVERY_TABLE)
    insert_flags = inserted.selectExpr("business_id", "true AS added")
    return (
        store.read("checkin")
        .unionByName(insert_flags, allowMissingColumns=True)
        .groupBy("business_id")
        .agg(
            count("checkin_date").alias("checkin_count"),
            count("added").alias("added_count"),
            F.min("checkin_date").alias("first_checkin"),
            F.max("checkin_date").alias("last_checkin"),
        )
    )


def merge_whole_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full merge job and count each table's rows before and after."""
    store = create_working_copy(spark, data_dir)
    before = {name: store.read(name) for name in TABLES}
    merge.merge_delivery(feed_lines(spark, data_dir), store, DELIVERY_TABLE)

    # Use a global aggregate so that an empty table still produces a row.
    def count_rows(name: str) -> DataFrame:
        phases = {"rows_before": before[name], "rows_after": store.read(name)}
        count_exprs = (f"count_if(phase = '{phase}') AS {phase}" for phase in phases)
        return union_with_label(phases, "phase").selectExpr(*count_exprs)

    return union_with_label({name: count_rows(name) for name in TABLES}, "table_name")


def preview_delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the existing businesses and users that a merge would change.

    A merge replaces whole rows, so a field missing from the feed is reported as cleared.
    """

    def count_changes(feed: feeds.Feed) -> DataFrame:
        (key,) = PRIMARY_KEYS[feed.tables[0]]
        latest = feeds.latest_lines(
            feeds.parse_feed(feed_lines(spark, data_dir), feed), key
        )
        return count_column_changes(
            read_table(spark, data_dir, feed.tables[0]), latest, key
        )

    previews = {
        feed.tables[0]: count_changes(feed) for feed in (feeds.BUSINESS, feeds.USER)
    }
    return union_with_label(previews, "table_name")
