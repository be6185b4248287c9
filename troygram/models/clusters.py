"""Clustering of series by quote frequency and volatility."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troygram.functions.pricing import relative_difference
from troygram.operators.closes import with_previous_close
from troygram.runtime import materialize


class Clusters(NamedTuple):
    """Cluster centres (unscaled, ascending) and the standard deviation that scales each feature."""

    centres: list[tuple[float, ...]]
    deviations: dict[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], k: int, seed: int = 0
    ) -> "Clusters":
        """Fit up to ``k`` centres with k-means on the standardised features.

        The input is scanned several times.
        """
        moments = df.selectExpr(
            *(
                f"struct(avg({x}), IF(min({x}) < max({x}), stddev_pop({x}), 1))"
                for x in features
            )
        ).first()
        means, stddevs = zip(*moments)
        if None in means:
            return cls([(0.0,) * len(features)], dict.fromkeys(features, 1.0))

        scaled = (
            (F.col(x) - mean) / stddev for x, (mean, stddev) in zip(features, moments)
        )
        feature_vectors = df.select(array_to_vector(F.array(*scaled)).alias("features"))
        scaled_centres = (
            KMeans(k=k, seed=seed, maxIter=100, tol=1e-3)
            .fit(feature_vectors)
            .clusterCenters()
        )
        centres = sorted(
            tuple((centre * stddevs + means).tolist()) for centre in scaled_centres
        )
        return cls(centres, dict(zip(features, stddevs)))

    def nearest(self) -> Column:
        """Return the zero-based index of the centre nearest to each row."""

        def squared_distance(centre: tuple[float, ...]) -> Column:
            dimensions = zip(self.deviations.items(), centre)
            return sum(
                ((F.col(x) - value) / stddev) ** 2 for (x, stddev), value in dimensions
            )

        distances = F.array(*map(squared_distance, self.centres))
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def series_profiles(closes: DataFrame, min_closes: int = 30) -> DataFrame:
    """Compute each series' coverage (fraction of days with a close) and median absolute return."""
    span_days = F.datediff(F.max("price_date"), F.min("price_date")) + 1
    return (
        with_previous_close(closes)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_closes"),
            (F.count("*") / span_days).alias("coverage"),
            F.median(relative_difference("close_usd", "prev_close")).alias(
                "typical_move"
            ),
        )
        .where(F.col("n_closes") >= min_closes)
        .drop("n_closes")
    )


def cluster_series(closes: DataFrame, k: int = 4, min_closes: int = 30) -> DataFrame:
    """Assign each series' profile to a cluster. Clusters are numbered by ascending coverage."""
    profiles = materialize(series_profiles(closes, min_closes), "profiles")
    clusters = Clusters.fit(profiles, ["coverage", "typical_move"], k)
    return profiles.withColumn("cluster_no", clusters.nearest())
