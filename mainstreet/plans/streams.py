"""Queries that stream a whole table in micro-batches, restarting the stream after each batch.

Each query returns the stream's persisted output once all input has been processed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from mainstreet.frames import union_with_label
from mainstreet.jobs import load, publish
from mainstreet.plans._workspace import (
    create_empty_store,
    read_table,
    create_working_copy,
)
from mainstreet.schema import TABLES
from mainstreet.sources.store import Store
from mainstreet.streaming import reports, tables
from mainstreet.streaming.runner import StreamJob, backfill


def _run_stream_job(
    spark: SparkSession,
    data_dir: str,
    job: StreamJob,
    source: str,
    without: Sequence[str] = (),
) -> Store:
    store = create_working_copy(spark, data_dir)
    backfill(job, read_table(spark, data_dir, source).drop(*without), store)
    return store


def stream_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows written from each feed file to each table and to the quarantine."""
    store = create_empty_store(spark)
    backfill(tables.load_feeds, read_table(spark, data_dir, "feed_lines"), store)
    targets = {name: load.traced(store, name) for name in TABLES}
    targets["quarantine"] = load.quarantine(store)
    outputs = {
        name: table.read_or_empty().select("file_name")
        for name, table in targets.items()
    }
    by_file_and_target = union_with_label(outputs, "target").groupBy(
        "file_name", "target"
    )
    return by_file_and_target.agg(count("*").alias("row_count"))


def stream_business_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the business feed and return every business's latest version and source line ID."""
    store = _run_stream_job(spark, data_dir, tables.upsert_businesses, "feed_lines")
    current_df = tables.CURRENT_BUSINESS.read(store)
    return current_df.selectExpr(*TABLES["business"].names, "line_id AS source_line_id")


def stream_publish_checked_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every tip with its status: published, or rejected for an unknown business or user."""
    store = _run_stream_job(spark, data_dir, tables.publish_checked_tips, "tip")
    published_df = publish.TIP.read(spark, tables.collections_folder(store))
    rejected_df = tables.refused_tips(store).read_or_empty()
    return published_df.withColumn("status", lit("published")).unionByName(rejected_df)


def stream_unique_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate check-ins by business and timestamp."""
    store = create_empty_store(spark)
    backfill(
        tables.append_unique_checkins, read_table(spark, data_dir, "checkin"), store
    )
    return store.table("checkin").read_or_empty()


def stream_votes_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vote totals and means per star rating."""
    store = _run_stream_job(
        spark, data_dir, reports.track_votes, "review", without=["review_text"]
    )
    return reports.VOTES_BY_STARS.read(store)


def stream_holiday_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count check-ins per business and holiday, excluding unknown businesses."""
    store = _run_stream_job(spark, data_dir, reports.track_holidays, "checkin")
    enriched_df = reports.HOLIDAY_COUNTS.read(store).join(
        store.read("business"), "business_id"
    )
    return enriched_df.select(
        "business_id", "holiday", "name", "state", "checkin_count"
    )


def stream_daily_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time and late review counts and the mean on-time rating per review date."""
    store = _run_stream_job(spark, data_dir, reports.track_daily_reviews, "feed_lines")
    return reports.DAILY_REVIEWS.read(store)


def stream_category_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current support counts per city segment and category for restaurants in the feed."""
    store = _run_stream_job(
        spark, data_dir, reports.track_category_support, "feed_lines"
    )
    support_df = reports.CATEGORY_SUPPORT.read(store).filter("support_count > 0")
    return support_df.selectExpr(
        "segment",
        "category",
        "support_count",
        "support_count >= min_support AS is_frequent",
    )
