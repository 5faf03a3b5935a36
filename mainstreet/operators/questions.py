"""The five standard analytical queries.

Reviews, check-ins and elite years are aggregated or deduplicated before joining, so even a business
or user with a third of all rows does not skew the join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_first, expr, lit

from mainstreet.functions.aggregates import exact_mean, widen_for_sum
from mainstreet.functions.text import contains_any
from mainstreet.operators.holidays import (
    DEFAULT_CALENDAR,
    HolidayCalendar,
    holiday_counts,
)
from mainstreet.operators.skew import skew_join

# Case-sensitive substrings that mark a review as positive.
KEYWORDS = ("love", "like")
# A business is popular if it has more reviews than this.
POPULAR_REVIEW_THRESHOLD = 500
VOTE_COLUMNS = ("funny", "useful", "cool")


def count_businesses_by_city(business: DataFrame, matches: DataFrame) -> DataFrame:
    """Count the businesses per city whose ID appears in ``matches``, highest count first."""
    matched_ids = (
        matches.select("business_id").distinct().withColumn("mentioned", lit(True))
    )
    return (
        business.join(matched_ids, "business_id", "left")
        .groupBy("city")
        .agg(count("mentioned").alias("business_count"))
        .orderBy(desc("business_count"), "city")
    )


def keyword_businesses_by_city(
    business: DataFrame, review: DataFrame, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Count the businesses per city with a review containing a keyword (0 if there are none)."""
    return count_businesses_by_city(
        business, review.filter(contains_any("review_text", keywords))
    )


def holiday_checkins(
    business: DataFrame,
    checkin: DataFrame,
    calendar: HolidayCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Count check-ins per business and holiday, highest count first.

    Businesses with the same name remain separate rows.
    """
    return (
        holiday_counts(checkin, calendar)
        .join(business, "business_id")
        # Most counts are 1, so also sort by ID to avoid skewed range partitions.
        .orderBy(desc("checkin_count"), "business_id")
        .select("name", "state", "checkin_count", "holiday")
    )


def filter_popular_businesses(
    business: DataFrame, above: int = POPULAR_REVIEW_THRESHOLD
) -> DataFrame:
    """Return the businesses with more than ``above`` reviews."""
    return business.filter(col("review_count") > above)


def rank_categories(listings: DataFrame) -> DataFrame:
    """Return the mean ``stars`` per category and state, in descending order with nulls first."""
    return (
        listings.groupBy("category", "state")
        .agg(exact_mean(widen_for_sum("stars")).alias("avg_stars"))
        .orderBy(desc_nulls_first("avg_stars"), "category", "state")
    )


def category_state_rating(
    business: DataFrame,
    business_category: DataFrame,
    above: int = POPULAR_REVIEW_THRESHOLD,
    trim: bool = True,
) -> DataFrame:
    """Return the mean rating of popular businesses per category and state, highest first.

    If ``trim`` is true, leading and trailing spaces are removed from categories before grouping.
    """
    ratings = filter_popular_businesses(business, above).select(
        "business_id", "state", "stars"
    )
    listings = skew_join(business_category, ratings, ["business_id"])
    if trim:
        listings = listings.withColumn("category", F.trim("category"))
    return rank_categories(listings)


def years_to_elite(user_table: DataFrame, user_elite: DataFrame) -> DataFrame:
    """Return one row with the mean number of calendar years from sign-up to first elite year."""
    first_elite = user_elite.groupBy("user_id").agg(F.min("elite").alias("first_year"))
    years_elapsed = expr("bigint(first_year) - year(member_since)")
    return user_table.join(first_elite, "user_id").agg(
        exact_mean(years_elapsed).alias("avg_years")
    )


def votes_by_stars(review: DataFrame) -> DataFrame:
    """Return each vote type's mean and sum, and the review count, per star rating.

    Also supports streaming DataFrames.
    """
    return review.groupBy("stars").agg(
        *(exact_mean(vote).alias(f"avg_{vote}") for vote in VOTE_COLUMNS),
        *(F.sum(vote).alias(f"sum_{vote}") for vote in VOTE_COLUMNS),
        count("review_id").alias("review_count"),
    )
