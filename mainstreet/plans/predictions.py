"""Queries that train a model on historical data and apply it to unseen data."""

from pyspark.sql import DataFrame, SparkSession

from mainstreet.functions.aggregates import exact_mean, widen_for_sum
from mainstreet.models.elite import EliteModel, with_elite_label
from mainstreet.models.rating_bias import RatingBiasModel
from mainstreet.models.recommender import Recommender
from mainstreet.models.rhythms import RhythmModel, build_hourly_profiles
from mainstreet.models.text_rating import TextRatingModel
from mainstreet.plans._workspace import read_table, read_tables
from mainstreet.sources.scratch import materialize

# Train/test cutoffs: models train only on reviews and sign-ups before these years.
FIRST_HELD_OUT_REVIEW_YEAR = 2018
FIRST_HELD_OUT_SIGN_UP_YEAR = 2016


def _split_reviews_by_date(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    review = read_table(spark, data_dir, "review")
    is_train = f"year(review_date) < {FIRST_HELD_OUT_REVIEW_YEAR}"
    return review.filter(is_train), review.filter(f"NOT {is_train}")


def predict_stars_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out review's actual rating and the rating predicted from its text."""
    train_df, test_df = _split_reviews_by_date(spark, data_dir)
    examples = test_df.select("review_id", "stars", "review_text")
    examples = examples.dropna(subset=["stars", "review_text"])
    return TextRatingModel.fit(train_df).predict(examples).drop("review_text")


def predict_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual mean rating and predicted rating for each held-out user-business pair."""
    train_df, test_df = _split_reviews_by_date(spark, data_dir)
    ratings = test_df.dropna(subset=["user_id", "business_id", "stars"])
    actual_stars = exact_mean(widen_for_sum("stars")).alias("actual_stars")
    pairs = ratings.groupBy("user_id", "business_id").agg(actual_stars)
    return RatingBiasModel.fit(train_df).predict(pairs)


def recommend_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each user in the training set the top ten businesses they have not reviewed."""
    train_df, _ = _split_reviews_by_date(spark, data_dir)
    return Recommender.fit(train_df).recommend(10)


def predict_elite_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each held-out user is to be elite, training on earlier sign-ups."""
    users = with_elite_label(*read_tables(spark, data_dir, "user_table", "user_elite"))
    is_train = f"coalesce(year(member_since) < {FIRST_HELD_OUT_SIGN_UP_YEAR}, false)"
    scored = EliteModel.fit(users.filter(is_train)).score(
        users.filter(f"NOT {is_train}")
    )
    return scored.select("user_id", "is_elite", "elite_score")


def checkin_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group businesses with enough check-ins into six clusters by hourly check-in profile.

    Return each business's peak hour and cluster.
    """
    profiles = materialize(
        build_hourly_profiles(read_table(spark, data_dir, "checkin")), "profiles"
    )
    return RhythmModel.fit(profiles).assign(profiles).drop("shares")
