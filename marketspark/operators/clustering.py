"""K-means with a custom distance function, converged centroids and no empty clusters.

Spark ML finds good centroids quickly, but only for Euclidean distance, and it may leave a cluster
empty. Its result is therefore used to initialize a few more iterations of Lloyd's algorithm, each
a single aggregation that returns one row per cluster.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    first,
    inline,
    lit,
    max_by,
    sqrt,
    struct,
    transform,
)

from marketspark.functions.values import alias_columns, weighted_mean

Point = tuple[float, ...]
Distance = Callable[[Sequence[Column], Sequence[Column]], Column]

_MAX_ITERATIONS = 200


def euclidean(a: Sequence[Column], b: Sequence[Column]) -> Column:
    return sqrt(sum((x - y) * (x - y) for x, y in zip(a, b)))


def points_to_literal(points: Sequence[Point]) -> Column:
    return lit([list(point) for point in points]).cast("array<array<double>>")


class ClusteringResult(NamedTuple):
    """Fitted clusters in descending order of total weight."""

    centres: list[Point]
    # The exact mean of each cluster's points, which is within the tolerance of its centroid.
    means: list[Point]
    # The weighted sum of squared distances from the points to their centroids.
    cost: float


@dataclass(frozen=True)
class Clustering:
    """K-means clustering of ``points``, which is read many times and should be materialized."""

    points: DataFrame
    coordinates: Sequence[str]
    weight: str | None = None
    distance: Distance = euclidean
    # A centroid has converged when it is within this distance of the mean of its points.
    tolerance: float = 1e-3

    def fit(
        self, k: int, *, embedding: Sequence[Column] = (), seed: int = 0
    ) -> ClusteringResult:
        """Fit ``k`` centroids, or one per distinct point if there are fewer than ``k``.

        ``embedding`` gives coordinates in which Euclidean distance approximates ``distance``.
        """
        if self.points.isEmpty():
            return ClusteringResult([], [], 0.0)
        features = array_to_vector(F.array(*(embedding or self.coordinates)))
        training_data = self.points.withColumns(
            {"_vector": features, "_weight": self._weight()}
        )
        estimator = KMeans(
            featuresCol="_vector", weightCol="_weight", k=k, seed=seed, maxIter=100
        )
        predictions = estimator.fit(training_data).transform(training_data)
        means = (
            predictions.groupBy("prediction").agg(self._mean().alias("mean")).collect()
        )
        return self.settle([tuple(cluster.mean) for cluster in sorted(means)], k)

    def settle(self, centroids: Sequence[Point], k: int) -> ClusteringResult:
        """Run Lloyd's algorithm to convergence, splitting clusters to reach ``k`` if possible."""
        for _ in range(_MAX_ITERATIONS):
            clusters = self._clusters(centroids)
            means = [tuple(cluster.mean) for cluster in clusters]
            splittable = [cluster for cluster in clusters if cluster.is_divisible]
            if len(clusters) < k and splittable:
                highest_cost_cluster = max(splittable, key=lambda cluster: cluster.cost)
                centroids = [*means, tuple(highest_cost_cluster.outermost)]
            elif any(cluster.drift > self.tolerance for cluster in clusters):
                centroids = means
            else:
                final_centroids = [tuple(cluster.centre) for cluster in clusters]
                return ClusteringResult(
                    final_centroids, means, sum(cluster.cost for cluster in clusters)
                )
        raise RuntimeError(f"the centres did not settle in {_MAX_ITERATIONS} steps")

    def cost(self, centroids: Sequence[Point]) -> float:
        return sum(cluster.cost for cluster in self._clusters(centroids))

    def assign(self, centroids: Sequence[Point]) -> DataFrame:
        """Add each point's nearest ``centre``, the ``distance`` to it and a 1-based ``cluster``."""
        point = [col(name) for name in self.coordinates]

        def build_candidate(centroid: Column, index: Column) -> Column:
            distance = self.distance(point, self._axes(centroid))
            return struct(
                *alias_columns(distance=distance, centre=centroid, cluster=index + 1)
            )

        nearest = array_min(transform(points_to_literal(centroids), build_candidate))
        return self.points.select("*", inline(F.array(nearest)))

    def _clusters(self, centroids: Sequence[Point]) -> list[Row]:
        """Collect one summary row per non-empty cluster, in descending order of total weight."""
        point = F.array(*self.coordinates)
        summaries = (
            self.assign(centroids)
            .groupBy("cluster")
            .agg(
                first("centre").alias("centre"),
                self._mean().alias("mean"),
                F.sum(self._weight()).alias("weight"),
                F.sum(self._weight() * col("distance") ** 2).alias("cost"),
                (F.min(point) < F.max(point)).alias("is_divisible"),
                max_by(point, struct("distance", point)).alias("outermost"),
            )
        )
        centroid_shift = self.distance(
            self._axes(col("mean")), self._axes(col("centre"))
        )
        clusters = summaries.withColumn("drift", centroid_shift).collect()
        return sorted(clusters, key=lambda cluster: (-cluster.weight, cluster.cluster))

    def _axes(self, array: Column) -> list[Column]:
        return [array[axis] for axis in range(len(self.coordinates))]

    def _weight(self) -> Column:
        return col(self.weight).cast("double") if self.weight else lit(1.0)

    def _mean(self) -> Column:
        return F.array(
            *[weighted_mean(name, self._weight()) for name in self.coordinates]
        )
