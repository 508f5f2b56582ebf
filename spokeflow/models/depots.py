"""Select depot sites near the locations where bikes run out of charge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, least, lit, size

from spokeflow.fleet.districts import find_stranded_bikes, build_zone_index
from spokeflow.operators.kmeans import Site, compute_centroids, fit_kmeans
from spokeflow.sources.sinks import create_local_df
from spokeflow.sources.workspace import materialize_with_metrics


def select_depot_sites(
    reports: DataFrame,
    zones: DataFrame,
    grid_cols: int = 4,
    grid_rows: int = 2,
    lon_scale: float = 0.76,
    tolerance_degrees: float = 0.00009,
) -> DataFrame:
    """Cluster stranded bikes in the service area into `grid_cols * grid_rows` sites, with a point count for each.

    K-means is initialised from a uniform grid over the demand, so the result is never worse than that grid.
    `lon_scale` is the length of a degree of longitude relative to a degree of latitude.
    """
    demand = (
        build_zone_index(zones, "service_area")
        .locate(find_stranded_bikes(reports))
        .filter(size("zone_ids") > 0)
    )
    locations, bbox = materialize_with_metrics(
        demand.groupBy("lon", "lat").agg(count("*").alias("weight")),
        west=F.min("lon"),
        east=F.max("lon"),
        south=F.min("lat"),
        north=F.max("lat"),
    )

    def bin_index(
        axis: str, low: float | None, high: float | None, num_bins: int
    ) -> Column:
        if low == high:
            return lit(0)
        return least(
            floor((col(axis) - low) / (high - low) * num_bins), lit(num_bins - 1)
        )

    cell = bin_index(
        "lon", bbox["west"], bbox["east"], grid_cols
    ) * grid_rows + bin_index("lat", bbox["south"], bbox["north"], grid_rows)
    initial_sites = [
        Site(centroid.lon, centroid.lat)
        for centroid in compute_centroids(locations, cell)
    ]
    clusters = fit_kmeans(
        locations, initial_sites, grid_cols * grid_rows, lon_scale, tolerance_degrees
    )
    rows = [
        (site_no, *site, num_points)
        for site_no, (site, num_points) in enumerate(clusters, 1)
    ]
    return create_local_df(
        reports.sparkSession, rows, "site_no int, lon double, lat double, points bigint"
    )
