"""Approximate queries that run in bounded memory with documented error bounds."""

from pyspark.sql import DataFrame, SparkSession

from mainstreet.frames import union_with_label
from mainstreet.functions.arrays import join_sorted
from mainstreet.operators import sketches
from mainstreet.operators.questions import VOTE_COLUMNS
from mainstreet.plans._workspace import read_table, read_tables
from mainstreet.schema import TABLES
from mainstreet.sources.store import Store


def approx_city_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers in each city, per year and overall."""
    return sketches.estimate_city_reviewers(
        *read_tables(spark, data_dir, "review", "business")
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and approximate distinct counts for every column of the eight tables."""
    store = Store(spark, data_dir)
    profiles = {name: sketches.profile_columns(store.discover(name)) for name in TABLES}
    return union_with_label(profiles, "table_name")


def approx_review_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of each vote count and of the text length, per rating."""
    measures = {vote: vote for vote in VOTE_COLUMNS} | {"length": "length(review_text)"}
    review = read_table(spark, data_dir, "review")
    return sketches.estimate_quantiles(review, "stars", measures, [50, 90, 99])


def approx_busiest_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which businesses account for at least 0.1% of all check-ins."""
    heavy_hitters = sketches.heavy_hitters(
        read_table(spark, data_dir, "checkin"), "business_id"
    )
    return heavy_hitters.withColumnRenamed("count", "checkin_estimate")


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate category itemsets with at least 1% support, to tune thresholds for exact mining."""
    categories = read_table(spark, data_dir, "business_category").dropna()
    members = categories.selectExpr("business_id AS basket", "trim(category) AS item")
    return sketches.estimate_frequent_itemsets(members).withColumn(
        "items", join_sorted("items")
    )
