"""Predict a review's rating from its text using ridge regression on hashed unigrams and bigrams."""

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, lower

from mainstreet.frames import cached, repartition_if_small
from mainstreet.functions.text import words
from mainstreet.models.scale import NEUTRAL_STARS, clamp_stars

NUM_FEATURES = 1 << 18

# Include bigrams as well as unigrams, so that "not good" differs from "good".
_TERMS_SQL = """concat(
    _words, transform(_words, (word, place) -> concat_ws(' ', word, get(_words, place + 1), ''))
)"""


def _with_features(reviews: DataFrame) -> DataFrame:
    terms = repartition_if_small(reviews).withColumn(
        "_words", words(lower("review_text"))
    )
    terms = terms.withColumn("_terms", expr(f"coalesce({_TERMS_SQL}, array())"))
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="_present", numFeatures=NUM_FEATURES, binary=True
    )
    normalizer = Normalizer(inputCol="_present", outputCol="features")
    return normalizer.transform(hashing_tf.transform(terms)).select(
        *reviews.columns, "features"
    )


@dataclass(frozen=True)
class TextRatingModel:
    """Linear model with one weight per hash bucket, so its size is independent of the vocabulary."""

    regression: LinearRegressionModel | None

    @classmethod
    def fit(
        cls, reviews: DataFrame, reg_param: float = 2.0, max_iter: int = 10
    ) -> "TextRatingModel":
        """Train on ``review_text`` and ``stars``. With no data, fall back to ``NEUTRAL_STARS``."""
        training_df = reviews.selectExpr(
            "review_text", "double(stars) AS label"
        ).dropna()
        if training_df.isEmpty():
            return cls(None)
        estimator = LinearRegression(
            solver="l-bfgs", regParam=reg_param, maxIter=max_iter
        )
        with cached(_with_features(training_df).drop("review_text")) as features:
            return cls(estimator.fit(features))

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Add ``predicted_stars``, computed only from each row's ``review_text``."""
        if self.regression is None:
            return reviews.withColumn("predicted_stars", lit(NEUTRAL_STARS))
        scored = self.regression.transform(_with_features(reviews))
        return scored.select(
            *reviews.columns, clamp_stars("prediction").alias("predicted_stars")
        )
