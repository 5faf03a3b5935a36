"""Queries that load, validate and profile the raw delivery."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last, explode

from mainstreet.frames import union_with_label
from mainstreet.jobs import load
from mainstreet.jobs.ingest import ingest
from mainstreet.operators import feeds, questions
from mainstreet.operators.comparing import compute_row_totals
from mainstreet.operators.ranking import take_ordered
from mainstreet.plans._workspace import DELIVERY_TABLE, create_empty_store, feed_lines
from mainstreet.schema import TABLES
from mainstreet.sources.feed_files import read_feed_files, write_feed_files
from mainstreet.sources.scratch import scratch_path


def _unpack_delivery(spark: SparkSession, data_dir: str) -> str:
    delivery_dir = scratch_path(spark, "delivery")
    write_feed_files(feed_lines(spark, data_dir), delivery_dir)
    return delivery_dir


def _load_table(
    spark: SparkSession, data_dir: str, feed: feeds.Feed, table: str
) -> DataFrame:
    store = create_empty_store(spark)
    load.load_feed(
        feed_lines(spark, data_dir), feed, store, DELIVERY_TABLE, tables=[table]
    )
    return store.read(table)


def load_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one typed row per valid line of the business feed."""
    return _load_table(spark, data_dir, feeds.BUSINESS, "business")


def load_business_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per entry in each incoming business's category list."""
    return _load_table(spark, data_dir, feeds.BUSINESS, "business_category")


def load_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one typed row per valid line of the user feed."""
    return _load_table(spark, data_dir, feeds.USER, "user_table")


def load_user_elite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per elite year of each incoming user."""
    return _load_table(spark, data_dir, feeds.USER, "user_elite")


def load_user_friend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one directed edge per entry in each incoming user's friend list."""
    return _load_table(spark, data_dir, feeds.USER, "user_friend")


def load_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one typed row per valid line of the tip feed."""
    return _load_table(spark, data_dir, feeds.TIP, "tip")


def load_checkin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the check-in feed, exploding its comma-separated timestamps into one row each."""
    return _load_table(spark, data_dir, feeds.CHECKIN, "checkin")


def load_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one typed row per valid line of the review feed."""
    return _load_table(spark, data_dir, feeds.REVIEW, "review")


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected lines of all five feeds, with the reason and any invalid fields."""
    rejected = load.validate_delivery(
        feed_lines(spark, data_dir), create_empty_store(spark), DELIVERY_TABLE
    )
    return rejected.select("line_id", "feed", "file_name", "reason", "bad_keys")


def feed_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the top-level keys observed in each feed, by JSON type."""
    return feeds.profile_json_keys(feed_lines(spark, data_dir))


def load_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ingest job on the incoming files and return row counts for each stage.

    Orphan counts are returned only for check-ins; see the job's report for the other tables.
    """
    input_dir = _unpack_delivery(spark, data_dir)
    summary = ingest(spark, input_dir, scratch_path(spark, "ingest"), DELIVERY_TABLE)
    return summary.filter("stage != 'orphans' OR name = 'checkin'")


def load_files_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load or reject each incoming file in full and return its load status."""
    lines = read_feed_files(spark, _unpack_delivery(spark, data_dir))
    return load.load_whole_files(lines, create_empty_store(spark), DELIVERY_TABLE)


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load during the user feed, rerun it twice, and return row counts per table."""
    lines = feed_lines(spark, data_dir)
    store = create_empty_store(spark)
    with closing(load.load_in_steps(lines, store, DELIVERY_TABLE)) as load_steps:
        for table in load_steps:
            if table == "user_table":
                break
    for _ in range(2):
        list(load.load_in_steps(lines, store, DELIVERY_TABLE))
    return union_with_label(
        {name: compute_row_totals(store.read(name)) for name in TABLES}, "table_name"
    )


def feed_to_category_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank (category, state) pairs by mean rating directly from the raw business feed.

    Only the latest line per business is used. It includes the categories, so no join is needed.
    """
    parsed = feeds.parse_feed(feed_lines(spark, data_dir), feeds.BUSINESS)
    popular = questions.filter_popular_businesses(
        feeds.latest_lines(parsed, "business_id")
    )
    return questions.rank_categories(
        popular.withColumn("category", explode("category"))
    )


def cap_checkins_to_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest N incoming check-ins, where N is the feed's valid line count."""
    with feeds.materialize_parsed_feed(
        feed_lines(spark, data_dir), feeds.CHECKIN
    ) as parsed:
        line_count = feeds.filter_valid_lines(parsed).count()
        order = [asc("checkin_date"), asc_nulls_last("business_id")]
        return take_ordered(
            feeds.table_rows(parsed, feeds.CHECKIN, "checkin"), order, line_count
        )
