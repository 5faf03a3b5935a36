"""Predict whether a user is elite using logistic regression on profile statistics."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from mainstreet.frames import cached
from mainstreet.models.scale import NEUTRAL_STARS

COUNT_COLUMNS = ("review_count", "useful", "funny", "cool", "fans")


def with_elite_label(user_table: DataFrame, user_elite: DataFrame) -> DataFrame:
    """Add ``is_elite``, which is true for users who were elite in any year."""
    elite = user_elite.filter("elite IS NOT NULL").selectExpr(
        "user_id", "true AS is_elite"
    )
    return user_table.join(elite.distinct(), "user_id", "left").fillna(
        {"is_elite": False}
    )


def _with_features(users: DataFrame) -> DataFrame:
    # Log-transform the long-tailed counts, and add a missing-value indicator for each input.
    centered_stars = f"zeroifnull(average_stars - {NEUTRAL_STARS})"
    features = [
        *(f"log1p(greatest({name}, 0))" for name in COUNT_COLUMNS),
        *(f"{name} IS NULL" for name in (*COUNT_COLUMNS, "average_stars")),
        centered_stars,
        f"pow({centered_stars}, 2)",
    ]
    feature_array = expr(
        f"array({', '.join(f'double({feature})' for feature in features)})"
    )
    return users.withColumn("features", array_to_vector(feature_array))


@dataclass(frozen=True)
class EliteModel:
    """Elite user classifier. Falls back to ``base_rate`` if either class is absent in training."""

    regression: LogisticRegressionModel | None
    base_rate: float

    @classmethod
    def fit(
        cls, users: DataFrame, reg_param: float = 0.01, max_iter: int = 20
    ) -> "EliteModel":
        """Train a classifier for ``is_elite`` on ``COUNT_COLUMNS`` and ``average_stars``."""
        training_df = _with_features(users).selectExpr(
            "features", "double(is_elite) AS label"
        )
        with cached(training_df):
            (base_rate,) = training_df.selectExpr("zeroifnull(avg(label))").first()
            estimator = LogisticRegression(
                regParam=reg_param, maxIter=max_iter, tol=1e-4
            )
            return cls(
                estimator.fit(training_df) if 0 < base_rate < 1 else None, base_rate
            )

    def score(self, users: DataFrame) -> DataFrame:
        """Add ``elite_score``, the predicted probability that the user is elite."""
        if self.regression is None:
            return users.withColumn("elite_score", lit(self.base_rate))
        scored = self.regression.transform(_with_features(users))
        return scored.select(
            *users.columns, vector_to_array("probability")[1].alias("elite_score")
        )
