"""Standard analysis queries, additional reports, and data layouts optimized for their filters."""

from pyspark.sql import DataFrame, SparkSession

from mainstreet.jobs import analysis
from mainstreet.operators import activity, holidays, listings, questions, word_index
from mainstreet.plans._workspace import read_table, read_tables
from mainstreet.sources.scratch import scratch_path
from mainstreet.sources.store import Store


def keyword_businesses_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the businesses in each city with a review containing "love" or "like"."""
    return questions.keyword_businesses_by_city(
        *read_tables(spark, data_dir, "business", "review")
    )


def holiday_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each business's check-ins on three holidays, summed over 2016 to 2018."""
    return questions.holiday_checkins(
        *read_tables(spark, data_dir, "business", "checkin")
    )


def category_state_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank category-state pairs by the mean rating of businesses with more than 500 reviews."""
    tables = read_tables(spark, data_dir, "business", "business_category")
    return questions.category_state_rating(*tables)


def category_state_rating_as_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank category-state pairs without trimming spaces from category names."""
    tables = read_tables(spark, data_dir, "business", "business_category")
    return questions.category_state_rating(*tables, trim=False)


def years_to_elite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of years from sign-up to a user's first elite year."""
    return questions.years_to_elite(
        *read_tables(spark, data_dir, "user_table", "user_elite")
    )


def votes_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate funny, useful and cool review votes by star rating."""
    return questions.votes_by_stars(read_table(spark, data_dir, "review"))


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis job and summarize each result before and after layout optimization."""
    return analysis.analyze(Store(spark, data_dir), scratch_path(spark, "analysis"))


def cluster_checkins_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write check-ins clustered by date and read back the holiday check-ins."""
    checkin_df = read_table(spark, data_dir, "checkin")
    clustered_df = analysis.lay_out_checkins(
        checkin_df, scratch_path(spark, "checkin-by-date")
    )
    return holidays.filter_holiday_checkins(clustered_df).select(*checkin_df.columns)


def cluster_business_by_review_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write businesses clustered by review count and read back the popular ones."""
    business_df = read_table(spark, data_dir, "business")
    clustered_df = analysis.lay_out_businesses(
        business_df, scratch_path(spark, "business-by-reviews")
    )
    return questions.filter_popular_businesses(clustered_df)


def review_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inverted index of reviews and use it to count reviews and businesses per word."""
    review_df = read_table(spark, data_dir, "review")
    return word_index.summarize_vocabulary(
        analysis.build_word_index(review_df, scratch_path(spark, "words"))
    )


def keyword_businesses_from_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inverted index and run the keyword query against it instead of the review text."""
    business_df, review_df = read_tables(spark, data_dir, "business", "review")
    index_df = analysis.build_word_index(review_df, scratch_path(spark, "words"))
    vocabulary_df = analysis.build_word_list(index_df, scratch_path(spark, "word-list"))
    return questions.count_businesses_by_city(
        business_df, word_index.search(index_df, vocabulary_df)
    )


def business_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reviews, tips, check-ins and latest activity in one row per business."""
    tables = read_tables(spark, data_dir, "business", "review", "tip", "checkin")
    return activity.summarize_business_activity(*tables)


def top_businesses_by_city_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated businesses for each city and category."""
    return listings.get_top_rated_businesses(
        *read_tables(spark, data_dir, "business", "business_category")
    )


def holiday_uplift_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute check-in uplift over an average day for each category and holiday."""
    return activity.compute_holiday_uplift(
        *read_tables(spark, data_dir, "checkin", "business_category")
    )


def elite_review_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each year's reviews by that year's elite users with all other reviews."""
    return activity.compare_elite_reviews(
        *read_tables(spark, data_dir, "review", "user_elite")
    )


def friend_reviewed_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who reviewed each business after one of their friends did."""
    return activity.count_reviewers_after_friends(
        *read_tables(spark, data_dir, "review", "user_friend")
    )
