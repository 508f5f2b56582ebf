"""Analyse ride flows between tiles: steady-state fleet distribution, service regions and rebalancing moves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    pmod,
    shiftleft,
    shiftright,
    when,
)

from spokeflow.fleet.usage import explode_ride_endpoints
from spokeflow.functions.columns import ColumnOrName
from spokeflow.functions.geo import tile_x, tile_y
from spokeflow.operators.communities import detect_communities
from spokeflow.operators.markov import stationary_distribution
from spokeflow.operators.transport import solve_transport
from spokeflow.sources.workspace import materialize
from spokeflow.telemetry.tracks import rides

FLOW_ZOOM = 15


def _node_id(point: Column) -> Column:
    return shiftleft(tile_x(point.lon, FLOW_ZOOM).cast("bigint"), FLOW_ZOOM) + tile_y(
        point.lat, FLOW_ZOOM
    )


def _node_x(node: ColumnOrName) -> Column:
    return shiftright(node, FLOW_ZOOM).cast("int")


def _node_y(node: ColumnOrName) -> Column:
    return pmod(node, lit(2**FLOW_ZOOM)).cast("int")


def build_ride_graph(reports: DataFrame) -> DataFrame:
    """Return directed edges from `source` tile to `target` tile, with the ride count as `weight`."""
    endpoints = [
        _node_id(col("first")).alias("source"),
        _node_id(col("last")).alias("target"),
    ]
    return materialize(
        rides(reports).groupBy(*endpoints).agg(count("*").alias("weight"))
    )


def steady_state_fleet_shares(edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return each tile's long-run share of the fleet, assuming that only riders move bikes."""
    departures = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("departures")
    )
    shares = stationary_distribution(edges, damping).join(departures, "node", "left")
    return shares.fillna(0).select(
        _node_x("node").alias("x"), _node_y("node").alias("y"), "departures", "share"
    )


def service_regions(edges: DataFrame, min_staying: float = 0.6) -> DataFrame:
    """Return each tile's region, labelled by its minimum tile ID, and the region's share of internal rides.

    Standard modularity splits a compact city into regions so small that most rides leave them. Merging therefore
    continues until at least `min_staying` of all rides, and half of each region's rides, start and end in the same
    region. Regions are never merged into a single one.
    """
    regions = materialize(detect_communities(edges, min_staying, min_each=0.5))
    sizes = regions.groupBy("community").agg(count("*").alias("region_tiles"))
    return regions.join(
        sizes.join(_region_traffic(edges, regions), "community", "left"), "community"
    ).select(
        _node_x("node").alias("x"),
        _node_y("node").alias("y"),
        _node_x("community").alias("region_x"),
        _node_y("community").alias("region_y"),
        "region_tiles",
        coalesce("region_rides", lit(0)).alias("region_rides"),
        (col("staying") / col("region_rides")).alias("share_staying"),
    )


def _region_traffic(edges: DataFrame, regions: DataFrame) -> DataFrame:
    """Count the rides that start in each region (`region_rides`) and those that also end there (`staying`)."""
    labelled_edges = edges.join(regions.toDF("source", "community"), "source").join(
        regions.toDF("target", "reached"), "target"
    )
    internal_weight = when(col("community") == col("reached"), col("weight")).otherwise(
        0
    )
    return labelled_edges.groupBy("community").agg(
        F.sum("weight").alias("region_rides"), F.sum(internal_weight).alias("staying")
    )


def plan_rebalancing_moves(reports: DataFrame, approx_ratio: float = 1.1) -> DataFrame:
    """Plan bike moves from surplus tiles to deficit tiles, within `approx_ratio` times the minimum total distance."""
    balances = (
        explode_ride_endpoints(rides(reports), FLOW_ZOOM)
        .groupBy("x", "y")
        .agg(F.sum("change").alias("net"))
    )
    return solve_transport(balances, approx_ratio).withColumnsRenamed(
        {"amount": "bikes", "distance": "tile_distance"}
    )
