"""Deterministic k-means (Lloyd's algorithm) for geographic locations, with caller-supplied initial centroids."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, count, lit, struct, transform, when


class Site(NamedTuple):
    lon: float
    lat: float


def compute_centroids(
    locations: DataFrame, group_key: Column, *extra_aggs: Column
) -> list[Row]:
    """Return each group's mean `lon` and `lat` weighted by `weight`, total weight (`points`) and row count (`places`).

    Results are collected to the driver, so the number of groups must be small. Sums use decimals so that
    the means are independent of row order.
    """

    def weighted_mean(axis: str) -> Column:
        weighted_sum = F.sum(col(axis).cast("decimal(15,12)") * col("weight")).cast(
            "double"
        )
        return (
            when(count("*") == 1, F.min(axis))
            .otherwise(weighted_sum / F.sum("weight"))
            .alias(axis)
        )

    size_aggs = [F.sum("weight").alias("points"), count("*").alias("places")]
    centroids = locations.groupBy(group_key.alias("group")).agg(
        weighted_mean("lon"), weighted_mean("lat"), *size_aggs, *extra_aggs
    )
    return sorted(centroids.collect())


def fit_kmeans(
    locations: DataFrame, sites: list[Site], k: int, lon_scale: float, tolerance: float
) -> list[tuple[Site, int]]:
    """Run k-means from the initial `sites` until each is within `tolerance` of its cluster's centroid.

    Returns `k` sorted sites with their total weights, or one per location if there are fewer than `k`. Missing or
    empty clusters are reseeded at the locations farthest from their sites. The total squared distance never increases.
    """
    nearest = array_min(
        transform(
            "sites",
            lambda site, index: struct(
                (
                    (lon_scale * (col("lon") - site[0])) ** 2
                    + (col("lat") - site[1]) ** 2
                ).alias("cost"),
                index.alias("number"),
            ),
        )
    )
    farthest = F.max(struct("nearest.cost", "lon", "lat")).alias("farthest")
    while sites:
        sites = sorted(set(sites))
        assignments = locations.withColumn(
            "sites", lit([list(site) for site in sites])
        ).withColumn("nearest", nearest)
        clusters = compute_centroids(assignments, col("nearest.number"), farthest)
        centroids = [Site(cluster.lon, cluster.lat) for cluster in clusters]
        seed_candidates = sorted(
            (cluster.farthest for cluster in clusters if cluster.places > 1),
            reverse=True,
        )
        new_sites = [
            Site(location.lon, location.lat)
            for location in seed_candidates[: k - len(clusters)]
        ]
        converged = len(centroids) == len(sites) and all(
            math.dist(site, centroid) <= (tolerance if cluster.places > 1 else 0)
            for site, centroid, cluster in zip(sites, centroids, clusters)
        )
        if converged and not new_sites:
            return [(site, cluster.points) for site, cluster in zip(sites, clusters)]
        sites = centroids + new_sites
    return []
