"""Cluster customers into compact delivery regions with k-means.

Customers share the coordinates of their zip prefix, so k-means runs on distinct locations weighted by customer
count. Centroids are initialized from a coarse grid whose size depends only on the territory's extent. This
makes restarts cheap, reduces the iterations needed on the full dataset, and keeps the result deterministic
regardless of input order and partitioning.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, count, expr

from marketmart.gold.dimensions import members
from marketmart.rules import BoundingBox
from marketmart.sources.scratch import materialize
from marketmart.sources.tables import Tables

NUM_RESTARTS = 10
GRID_ITERATIONS = 20
SEED = 0

# K-means has converged when every centroid is within this distance of its customers' mean location.
TOLERANCE_DEGREES = 0.05


def assign_delivery_regions(
    silver: Tables, num_regions: int = 8, territory: BoundingBox = BoundingBox()
) -> DataFrame:
    """Assign each customer in the territory a ``region``, from 1 to ``num_regions``, and that region's centroid."""
    locations = members(
        silver, "customer", ["customer_latitude", "customer_longitude"]
    ).toDF("customer_id", "lat", "lng")
    customers = materialize(
        locations.filter(territory.contains(col("lat"), col("lng")))
    )
    centroids = find_centroids(
        materialize(customers.groupBy("lat", "lng").agg(count("*").alias("weight"))),
        num_regions,
    )
    return customers.select(
        "customer_id", _nearest_centroid(centroids or [(0.0, 0.0)]).alias("nearest")
    ).select(
        "customer_id",
        "nearest.region",
        "nearest.centre_latitude",
        "nearest.centre_longitude",
    )


def find_centroids(locations: DataFrame, k: int) -> list[tuple[float, float]]:
    """Compute ``k`` centroids from distinct ``lat``, ``lng`` rows with a ``weight`` column.

    No cluster is empty. Fewer than ``k`` centroids are returned only if there are fewer than ``k`` locations.
    """
    centroids = _init_centroids_from_grid(locations, k)
    while centroids:
        clusters = (
            locations.groupBy(_nearest_centroid(centroids)["region"].alias("region"))
            .agg(
                expr("sum(weight) AS weight"),
                expr(
                    "array(sum(lat * weight) / sum(weight), sum(lng * weight) / sum(weight)) AS mean"
                ),
                expr(
                    "array_distinct(array(min(array(lat, lng)), max(array(lat, lng)))) AS extremes"
                ),
            )
            .collect()
        )
        active_centroids = {row.region: centroids[row.region - 1] for row in clusters}
        splittable = [row for row in clusters if len(row.extremes) > 1]
        if len(active_centroids) < k and splittable:
            # A cluster is missing or empty, so split the largest one, using two of its locations as centroids.
            largest = max(splittable, key=lambda row: (row.weight, row.region))
            del active_centroids[largest.region]
            centroids = sorted(
                [*active_centroids.values(), *map(tuple, largest.extremes)]
            )
        elif all(
            np.linalg.norm(np.subtract(row.mean, active_centroids[row.region]))
            <= TOLERANCE_DEGREES
            for row in clusters
        ):
            return sorted(active_centroids.values())
        else:
            # Round to remove floating-point differences caused by summation order.
            centroids = sorted(
                (round(row.mean[0], 8), round(row.mean[1], 8)) for row in clusters
            )
    return []


def _nearest_centroid(centroids: list[tuple[float, float]]) -> Column:
    candidates = [
        expr(
            f"struct(pow(lat - {lat!r}D, 2) + pow(lng - {lng!r}D, 2) AS distance, {region} AS region,"
            f" {lat!r}D AS centre_latitude, {lng!r}D AS centre_longitude)"
        )
        for region, (lat, lng) in enumerate(centroids, start=1)
    ]
    return array_min(array(*candidates))


def _init_centroids_from_grid(
    locations: DataFrame, k: int
) -> list[tuple[float, float]]:
    """Pick the best of several k-means++ runs on a one-degree grid (under 2,000 cells for the default territory)."""
    cells = np.array(
        sorted(
            locations.groupBy(F.round("lat"), F.round("lng")).sum("weight").collect()
        )
    )
    if not len(cells):
        return []
    rng = np.random.default_rng(SEED)
    runs = [
        _run_weighted_kmeans(cells[:, :2], cells[:, 2], min(k, len(cells)), rng)
        for _ in range(NUM_RESTARTS)
    ]
    _, best_centroids = min(runs, key=lambda run: run[0])
    return sorted(map(tuple, best_centroids.tolist()))


def _run_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once and return the weighted sum of squared distances and the centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = np.empty((0, 2)), weights
    for _ in range(k):
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    for _ in range(GRID_ITERATIONS):
        labels = squared_distances(centroids).argmin(axis=1)
        for cluster in np.unique(labels):
            centroids[cluster] = np.average(
                points[labels == cluster], axis=0, weights=weights[labels == cluster]
            )
    return weights @ squared_distances(centroids).min(axis=1), centroids
