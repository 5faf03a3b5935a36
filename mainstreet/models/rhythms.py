"""Cluster businesses by their hourly check-in distribution using k-means."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from mainstreet.frames import parallel_map


def build_hourly_profiles(checkin: DataFrame, min_checkins: int = 20) -> DataFrame:
    """Return each business's check-in count, ``peak_hour`` and 24 hourly ``shares``.

    Businesses with fewer than ``min_checkins`` check-ins are excluded.
    """
    hourly_counts = ", ".join(f"count_if(hour = {hour})" for hour in range(24))
    return (
        checkin.dropna(subset=["business_id", "checkin_date"])
        .selectExpr("business_id", "hour(checkin_date) AS hour")
        .groupBy("business_id")
        .agg(
            count("*").alias("checkin_count"), expr(f"array({hourly_counts}) AS counts")
        )
        .filter(f"checkin_count >= {min_checkins}")
        .selectExpr(
            "business_id",
            "checkin_count",
            "int(array_position(counts, array_max(counts)) - 1) AS peak_hour",
            "transform(counts, visits -> visits / checkin_count) AS shares",
        )
    )


def _with_features(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("features", array_to_vector("shares"))


@dataclass(frozen=True)
class RhythmModel:
    """K-means model that assigns all rows to cluster 0 if fit on fewer than two distinct profiles."""

    centres: KMeansModel | None

    @classmethod
    def fit(
        cls, profiles: DataFrame, num_clusters: int = 6, num_runs: int = 3
    ) -> "RhythmModel":
        """Keep the lowest-cost model of ``num_runs`` fits, as one can hit a poor local optimum."""
        if not profiles.selectExpr("min(shares) != max(shares)").first()[0]:
            return cls(None)
        features = _with_features(profiles).select("features")

        def fit_kmeans(seed: int) -> KMeansModel:
            return KMeans(
                k=num_clusters, seed=seed, tol=1e-3, predictionCol="cluster"
            ).fit(features)

        models = parallel_map(profiles.sparkSession, fit_kmeans, range(num_runs))
        return cls(min(models.values(), key=lambda model: model.summary.trainingCost))

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add ``cluster``, the index of the nearest centroid."""
        if self.centres is None:
            return profiles.withColumn("cluster", lit(0))
        return self.centres.transform(_with_features(profiles)).drop("features")
