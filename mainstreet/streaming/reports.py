"""Streaming jobs that incrementally maintain report tables.

Each job takes an input stream and a target store, and returns a writer for ``runner.start``.
Late data is never dropped, so no job uses a watermark; state holds one entry per report row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    count_if,
    expr,
    inline,
    lit,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType, DateType

from mainstreet.frames import union_all
from mainstreet.functions.aggregates import exact_mean, widen_for_sum
from mainstreet.functions.text import contains_any
from mainstreet.operators import feeds, holidays, questions
from mainstreet.operators.cohort import DEFAULT_COHORT_CONFIG, CohortConfig
from mainstreet.schema import BIGINT, DOUBLE, INTEGER, RATING, TEXT, TIME, columns
from mainstreet.sources.scratch import materialize
from mainstreet.sources.store import Store
from mainstreet.streaming.keyed import BATCH_NUMBER, KeyedTable
from mainstreet.streaming.runner import for_each_batch

LATE_AFTER_HOURS = 168

VOTES_BY_STARS = KeyedTable(
    "votes_by_stars",
    columns(
        stars=RATING,
        **{f"avg_{vote}": DOUBLE for vote in questions.VOTE_COLUMNS},
        **{f"sum_{vote}": BIGINT for vote in questions.VOTE_COLUMNS},
        review_count=BIGINT,
        batch_number=BIGINT,
    ),
    keys=["stars"],
)
HOLIDAY_COUNTS = KeyedTable(
    "holiday_counts",
    columns(business_id=TEXT, holiday=TEXT, checkin_count=BIGINT, batch_number=BIGINT),
    keys=["business_id", "holiday"],
)
DAILY_REVIEWS = KeyedTable(
    "daily_reviews",
    columns(
        review_day=DateType(),
        on_time_count=BIGINT,
        late_count=BIGINT,
        avg_stars=DOUBLE,
        batch_number=BIGINT,
    ),
    keys=["review_day"],
)
CATEGORY_SUPPORT = KeyedTable(
    "category_support",
    columns(
        segment=TEXT,
        min_support=INTEGER,
        category=TEXT,
        support_count=BIGINT,
        batch_number=BIGINT,
    ),
    keys=["segment", "min_support", "category"],
)
# The version of each business currently counted in CATEGORY_SUPPORT.
COUNTED_BUSINESSES = KeyedTable(
    "counted_businesses",
    columns(
        business_id=TEXT,
        received_at=TIME,
        line_id=BIGINT,
        city=TEXT,
        category=ArrayType(TEXT),
    ),
    keys=["business_id"],
    version=feeds.LINE_ORDER,
)


def track_votes(reviews: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain vote totals and averages per star rating in ``VOTES_BY_STARS``."""
    return VOTES_BY_STARS.follow(store, questions.votes_by_stars(reviews))


def track_holidays(checkins: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain ``HOLIDAY_COUNTS`` for all ids, so late-arriving businesses keep their check-ins."""
    return HOLIDAY_COUNTS.follow(store, holidays.holiday_counts(checkins))


def track_daily_reviews(lines: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain ``DAILY_REVIEWS`` by review date.

    Late records are counted separately and excluded from the average rating.
    """
    parsed_df = feeds.parse_feed(lines, feeds.REVIEW)
    is_late = expr(f"received_at > review_date + INTERVAL {LATE_AFTER_HOURS} HOURS")
    daily_df = (
        feeds.filter_valid_lines(parsed_df)
        .filter("review_date IS NOT NULL")
        .groupBy(to_date("review_date").alias("review_day"))
        .agg(
            count_if(~is_late).alias("on_time_count"),
            count_if(is_late).alias("late_count"),
            exact_mean(when(~is_late, widen_for_sum("stars"))).alias("avg_stars"),
        )
    )
    return DAILY_REVIEWS.follow(store, daily_df)


def _business_changelog(batch_df: DataFrame, store: Store) -> DataFrame:
    """Return new business versions with ``sign`` 1 and the versions they supersede with -1."""
    latest_df = materialize(feeds.latest_lines(batch_df, "business_id"), "latest-lines")
    version_expr = f"struct({', '.join(COUNTED_BUSINESSES.schema.names)})"
    existing_df = COUNTED_BUSINESSES.read(store, only=latest_df)
    return (
        latest_df.selectExpr("business_id", f"{version_expr} AS new")
        .join(
            existing_df.selectExpr("business_id", f"{version_expr} AS old"),
            "business_id",
            "left",
        )
        .filter(
            "old IS NULL OR (new.received_at, new.line_id) > (old.received_at, old.line_id)"
        )
        .selectExpr("explode(map(1L, new, -1L, old)) AS (sign, version)")
        .filter("version IS NOT NULL")
        .select("version.*", "sign")
    )


def _support_deltas(changelog_df: DataFrame, study: CohortConfig) -> DataFrame:
    return (
        changelog_df.filter(contains_any("city", study.cities))
        .filter(array_contains("category", study.anchor))
        .select(inline(study.segments_of("city")), "category", "sign")
        .selectExpr(
            "segment", "min_support", "explode(array_distinct(category))", "sign"
        )
        .toDF(*CATEGORY_SUPPORT.keys, "support_count")
    )


def track_category_support(
    lines: DataFrame, store: Store, study: CohortConfig = DEFAULT_COHORT_CONFIG
) -> DataStreamWriter:
    """Maintain business counts per segment and category in ``CATEGORY_SUPPORT``.

    Only the latest version of a business is counted; an update retracts the previous version.
    """

    def process_batch(batch_df: DataFrame, batch_name: str, batch_id: int) -> None:
        changelog_df = materialize(
            _business_changelog(batch_df, store), "business-versions"
        )
        deltas_df = _support_deltas(changelog_df, study)
        counts_df = (
            union_all([deltas_df, CATEGORY_SUPPORT.read(store, only=deltas_df)])
            .groupBy(*CATEGORY_SUPPORT.keys)
            .agg(
                F.sum("support_count").alias("support_count"),
                lit(batch_id).alias(BATCH_NUMBER),
            )
        )
        # The counts depend on the previously stored versions, so they must be written first.
        CATEGORY_SUPPORT.merge(store, counts_df, batch_name)
        COUNTED_BUSINESSES.merge(store, changelog_df.filter("sign = 1"), batch_name)

    parsed_df = feeds.parse_feed(lines, feeds.BUSINESS)
    return for_each_batch(parsed_df, store, CATEGORY_SUPPORT.name, process_batch)
