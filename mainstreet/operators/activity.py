"""Reports on user activity by business, category and time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    inline,
    length,
    lit,
    struct,
    year,
    zeroifnull,
)

from mainstreet.frames import union_all
from mainstreet.functions.aggregates import exact_mean, sum_or_zero, widen_for_sum
from mainstreet.operators.holidays import DEFAULT_CALENDAR, HolidayCalendar, checkin_day
from mainstreet.operators.listings import get_distinct_categories
from mainstreet.operators.skew import grid_join, skew_join
from mainstreet.sources.scratch import materialize


def summarize_business_activity(
    business: DataFrame, review: DataFrame, tip: DataFrame, checkin: DataFrame
) -> DataFrame:
    """Return review, tip and check-in metrics and the latest activity time for each business."""
    review_stats = review.groupBy("business_id").agg(
        count("*").alias("review_rows"),
        count_distinct("user_id").alias("reviewer_count"),
        exact_mean(widen_for_sum("stars")).alias("avg_review_stars"),
        F.max("review_date").alias("last_review"),
    )
    tip_stats = tip.groupBy("business_id").agg(
        count("*").alias("tip_rows"), F.max("tip_date").alias("last_tip")
    )
    checkin_stats = checkin.groupBy("business_id").agg(
        count("*").alias("checkin_rows"), F.max("checkin_date").alias("last_checkin")
    )
    count_cols = ("review_rows", "tip_rows", "checkin_rows", "reviewer_count")
    return (
        business.join(review_stats, "business_id", "left")
        .join(tip_stats, "business_id", "left")
        .join(checkin_stats, "business_id", "left")
        .select(
            "business_id",
            *(zeroifnull(name).alias(name) for name in count_cols),
            "avg_review_stars",
            greatest("last_review", "last_tip", "last_checkin").alias("last_activity"),
        )
    )


def compute_holiday_uplift(
    checkin: DataFrame,
    business_category: DataFrame,
    calendar: HolidayCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return the ratio of mean holiday to mean daily check-ins for each category and holiday."""
    first_day, last_day = calendar.span
    day = checkin_day(checkin)
    labels = {
        f"holiday_{index}": label for index, label in enumerate(calendar.holidays)
    }
    per_business = (
        checkin.filter(day.between(first_day, last_day))
        .select("business_id", calendar.holiday_of(day).alias("holiday"))
        .groupBy("business_id")
        .agg(
            count("*").alias("total"),
            *(
                count_if(col("holiday") == label).alias(name)
                for name, label in labels.items()
            ),
        )
    )
    holiday_structs = [
        struct(lit(label).alias("holiday"), F.sum(name).alias("holiday_checkins"))
        for name, label in labels.items()
    ]
    holiday_avg = col("holiday_checkins") / len(calendar.years)
    daily_avg = col("total_checkins") / ((last_day - first_day).days + 1)
    return (
        per_business.join(get_distinct_categories(business_category), "business_id")
        .groupBy("category")
        .agg(
            array(*holiday_structs).alias("holidays"),
            F.sum("total").alias("total_checkins"),
        )
        .select("category", inline("holidays"), "total_checkins")
        .withColumn("uplift", holiday_avg / daily_avg)
    )


def compare_elite_reviews(review: DataFrame, user_elite: DataFrame) -> DataFrame:
    """Return the mean stars, useful votes and review length by year and elite status."""
    measures = {
        "stars": widen_for_sum("stars"),
        "useful": "useful",
        "length": length("review_text"),
    }
    per_user = (
        review.filter("review_date IS NOT NULL")
        .groupBy("user_id", year("review_date").alias("review_year"))
        .agg(
            count("*").alias("rows"),
            *(F.sum(value).alias(f"sum_{name}") for name, value in measures.items()),
            *(count(value).alias(f"count_{name}") for name, value in measures.items()),
        )
    )
    elite = user_elite.selectExpr(
        "user_id", "elite AS review_year", "true AS is_elite"
    ).distinct()
    mean_exprs = [
        f"try_divide(double(sum(sum_{m})), sum(count_{m})) AS avg_{m}" for m in measures
    ]
    return (
        per_user.join(elite, ["user_id", "review_year"], "left")
        .fillna({"is_elite": False})
        .groupBy("review_year", "is_elite")
        .agg(F.sum("rows").alias("review_rows"), *map(expr, mean_exprs))
    )


def count_reviewers_after_friends(
    review: DataFrame, user_friend: DataFrame
) -> DataFrame:
    """Count each business's reviewers and how many first reviewed it after a friend they list.

    Each friendship edge is expanded with the businesses of whichever user reviewed fewer, then
    joined to the other user's reviews. The cost for a user with many friends and many reviews is
    therefore their sum rather than their product, and a business's reviewers are never self-joined.
    """
    first_reviews = materialize(
        review.dropna(subset=["business_id", "user_id", "review_date"])
        .groupBy("user_id", "business_id")
        .agg(F.min("review_date").alias("first_time")),
        "first-reviews",
    )
    business_counts = materialize(
        first_reviews.groupBy("user_id").agg(count("*").alias("reach")), "reach"
    )
    edges = skew_join(
        user_friend.filter("user_id != friend"), business_counts, ["user_id"]
    )
    edges = skew_join(
        edges,
        business_counts.toDF("friend", "friend_reach"),
        ["friend"],
        like=user_friend,
    )
    oriented_edges = materialize(
        edges.selectExpr(
            "IF(reach <= friend_reach, user_id, friend) AS walker",
            "IF(reach <= friend_reach, friend, user_id) AS other",
            "reach <= friend_reach AS walker_lists",
        ).distinct(),
        "friend-walks",
    )
    co_reviews = grid_join(
        oriented_edges,
        first_reviews.toDF("walker", "business_id", "walker_time"),
        ["walker"],
    )
    # Each (user, business) key occurs at most once per edge, so the edges identify the hot users.
    other_reviews = first_reviews.toDF("other", "business_id", "other_time")
    co_reviews = skew_join(
        co_reviews, other_reviews, ["other", "business_id"], like=oriented_edges
    )
    reviewers_after_friend = (
        co_reviews.filter(
            "IF(walker_lists, other_time < walker_time, walker_time < other_time)"
        )
        .selectExpr("business_id", "IF(walker_lists, walker, other) AS user_id")
        .distinct()
    )
    indicator_dfs = [
        first_reviews.selectExpr("business_id", "1 AS reviewed", "0 AS followed"),
        reviewers_after_friend.selectExpr(
            "business_id", "0 AS reviewed", "1 AS followed"
        ),
    ]
    return (
        union_all(indicator_dfs)
        .groupBy("business_id")
        .agg(
            sum_or_zero("reviewed").alias("reviewer_count"),
            sum_or_zero("followed").alias("after_friend_count"),
        )
    )
