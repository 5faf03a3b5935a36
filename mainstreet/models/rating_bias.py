"""Predict a user's rating of a business as the global mean plus user and business biases.

Most users have written only a few reviews. That is too sparse for latent factors, but enough for
a bias regularised towards zero (Koren, Bell and Volinsky, 2009).
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from mainstreet.models.scale import NEUTRAL_STARS, clamp_stars
from mainstreet.operators.skew import SkewedSide, skew_join
from mainstreet.sources.scratch import materialize


@dataclass(frozen=True)
class RatingBiasModel:
    """Baseline predictor with ``(business_id, bias)`` and ``(user_id, bias)`` tables of any size."""

    mean: float
    business_bias: DataFrame
    user_bias: DataFrame

    @classmethod
    def fit(
        cls, reviews: DataFrame, damping: float = 3.0, passes: int = 2
    ) -> "RatingBiasModel":
        """Fit the biases alternately. ``damping`` is a pseudo-count of zero-residual ratings."""
        pairs = materialize(
            reviews.dropna(subset=["user_id", "business_id", "stars"])
            .groupBy("user_id", "business_id")
            .agg(expr("sum(double(stars)) AS stars"), count("*").alias("ratings")),
            "rated-pairs",
        )
        (mean,) = pairs.selectExpr(
            f"coalesce(sum(stars) / sum(ratings), {NEUTRAL_STARS}D)"
        ).first()
        residual_sum = f"sum(stars - ratings * ({mean}D + bias))"
        bias = expr(f"{residual_sum} / (sum(ratings) + {damping}D) AS bias")

        def solve_bias(key: str, with_other_bias: DataFrame) -> DataFrame:
            return materialize(with_other_bias.groupBy(key).agg(bias), "bias")

        by_user = SkewedSide(pairs, ["user_id"])
        by_business = SkewedSide(pairs, ["business_id"])
        business_bias = solve_bias("business_id", pairs.withColumn("bias", lit(0.0)))
        user_bias = solve_bias("user_id", by_business.join(business_bias))
        for _ in range(passes - 1):
            business_bias = solve_bias("business_id", by_user.join(user_bias))
            user_bias = solve_bias("user_id", by_business.join(business_bias))
        return cls(mean, business_bias, user_bias)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_stars``. Users and businesses unseen in training get zero bias."""
        joined = pairs
        for key, bias in (
            ("business_id", self.business_bias),
            ("user_id", self.user_bias),
        ):
            joined = skew_join(joined, bias.toDF(key, f"{key}_bias"), [key], "left")
        stars = expr(
            f"{self.mean}D + zeroifnull(business_id_bias) + zeroifnull(user_id_bias)"
        )
        return joined.select(
            *pairs.columns, clamp_stars(stars).alias("predicted_stars")
        )
