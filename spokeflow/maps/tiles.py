"""Grid layers: tile pyramid, geohash cells, heatmap, point samples and HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    left,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from spokeflow.functions.columns import is_finite
from spokeflow.functions.geo import (
    MAX_ZOOM,
    geohash,
    geohash_cell,
    interleave_bits,
    tile_xy,
    parent_tile_index,
)
from spokeflow.maps.documents import filter_valid_positions, with_position
from spokeflow.operators.ranking import top_n_per_group
from spokeflow.operators.sequences import with_neighbours
from spokeflow.sources.workspace import materialize_with_metrics

_HEAT_KERNEL = {-1: 1, 0: 2, 1: 1}


def explode_zoom_levels(max_zoom_tiles: DataFrame) -> DataFrame:
    """Explode each `MAX_ZOOM` row into one row per zoom level `z`, with `x` and `y` of the enclosing tile."""
    levels_up = MAX_ZOOM - col("z")
    exploded = max_zoom_tiles.withColumn("z", explode(sequence(lit(0), lit(MAX_ZOOM))))
    return exploded.withColumns(
        {"x": parent_tile_index("x", levels_up), "y": parent_tile_index("y", levels_up)}
    )


def tile_pyramid(documents: DataFrame) -> DataFrame:
    """Compute report count, exact distinct bikes and mean battery per tile at every zoom level.

    Distinct counts are not additive across zoom levels, but first visits are. With a bike's visits sorted in
    Z-order, a visit is the first in its tile at exactly the levels where its tile differs from the previous visit's.
    One pass therefore finds the minimum zoom at which each visit counts, which avoids shuffling bikes once per level.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("reports", "charge", "batteries")]
    visits = (
        with_position(documents)
        .filter(is_finite("lon") & is_finite("lat"))
        .groupBy("bike_num", *tile_xy("lon", "lat", MAX_ZOOM))
        .agg(
            count("*").alias("reports"),
            F.sum("battery").alias("charge"),
            count("battery").alias("batteries"),
        )
        .withColumn("code", interleave_bits("x", "y"))
    )
    visits = with_neighbours(
        visits, ["bike_num"], "code", shiftright("code", 16), ["code"], before=-1
    )
    xor_bit_length = length(F.bin(col("code").bitwiseXOR(col("before.code"))))
    min_zoom = coalesce(MAX_ZOOM - shiftright(xor_bit_length - 1, 1), lit(0))
    max_zoom_tiles = visits.groupBy("x", "y", min_zoom.alias("counts_from")).agg(
        *sum_exprs, count("bike_num").alias("bikes")
    )
    return (
        explode_zoom_levels(max_zoom_tiles)
        .groupBy("z", "x", "y")
        .agg(
            F.sum("reports").alias("reports"),
            F.sum(
                when(col("z") >= col("counts_from"), col("bikes")).otherwise(0)
            ).alias("bikes"),
            try_divide(F.sum("charge"), F.sum("batteries")).alias("mean_battery"),
        )
    )


def adaptive_tiles(documents: DataFrame, split_factor: int = 200) -> DataFrame:
    """Return the leaves of a quadtree that splits any tile holding more than 1/`split_factor` of all reports."""
    points = filter_valid_positions(documents).select(
        "bike_num", *tile_xy("lon", "lat", MAX_ZOOM)
    )
    max_zoom_tiles, metrics = materialize_with_metrics(
        points.groupBy("x", "y").count(), reports=F.sum("count")
    )
    tile_counts = (
        explode_zoom_levels(max_zoom_tiles)
        .groupBy("z", "x", "y")
        .agg(F.sum("count").alias("reports"))
    )
    # Safe to collect: each level's counts sum to the total, so fewer than `split_factor` tiles per level are split.
    split_tiles = tile_counts.filter(
        (col("z") < MAX_ZOOM)
        & (col("reports") * split_factor > (metrics["reports"] or 0))
    )
    split_keys_by_zoom = (
        split_tiles.groupBy("z")
        .agg(collect_list(_tile_key(col("x"), col("y"))))
        .collect()
    )
    # A split tile's parent is also split, so a point's zoom equals the number of split tiles that contain it.
    zoom = lit(0)
    for z, keys in sorted(split_keys_by_zoom):
        ancestor_key = _tile_key(
            shiftright("x", MAX_ZOOM - z), shiftright("y", MAX_ZOOM - z)
        )
        zoom = zoom + ancestor_key.isin(sorted(keys)).cast("int")
    levels_up = MAX_ZOOM - col("z")
    return (
        points.withColumn("z", zoom)
        .groupBy(
            "z",
            parent_tile_index("x", levels_up).alias("x"),
            parent_tile_index("y", levels_up).alias("y"),
        )
        .agg(count("*").alias("reports"), count_distinct("bike_num").alias("bikes"))
    )


def _tile_key(x: Column, y: Column) -> Column:
    return shiftleft(x.cast("bigint"), MAX_ZOOM) + y


def geohash_cells(
    documents: DataFrame, lengths: tuple[int, ...] = (5, 6, 7)
) -> DataFrame:
    """Compute report count, distinct bikes and report centroid per geohash cell, for each geohash length."""
    cell_x, cell_y = geohash_cell("lon", "lat", max(lengths))
    visits = (
        filter_valid_positions(documents)
        .groupBy(cell_x.alias("column"), cell_y.alias("row"), "bike_num")
        .agg(
            count("*").alias("reports"),
            F.sum("lon").alias("lon"),
            F.sum("lat").alias("lat"),
        )
        .withColumn("longest", geohash("column", "row", max(lengths)))
        .withColumn("cell_length", explode(lit(list(lengths))))
    )
    return visits.groupBy(
        left("longest", "cell_length").alias("geohash"), "cell_length"
    ).agg(
        F.sum("reports").alias("reports"),
        count_distinct("bike_num").alias("bikes"),
        (F.sum("lon") / F.sum("reports")).alias("centre_lon"),
        (F.sum("lat") / F.sum("reports")).alias("centre_lat"),
    )


def heat_layer(documents: DataFrame, zoom: int = 17) -> DataFrame:
    """Count bike-days per tile and smooth with a 3x3 kernel. An over-reporting tracker counts once per tile and day."""
    visits = filter_valid_positions(documents).filter("bike_num IS NOT NULL")
    tiles = (
        visits.select(*tile_xy("lon", "lat", zoom), "bike_num", "index_name")
        .distinct()
        .groupBy("x", "y")
        .count()
    )
    kernel = [
        struct(
            lit(dx).alias("dx"),
            lit(dy).alias("dy"),
            lit(x_weight * y_weight).alias("weight"),
        )
        for dx, x_weight in _HEAT_KERNEL.items()
        for dy, y_weight in _HEAT_KERNEL.items()
    ]
    return (
        tiles.select("*", inline(array(*kernel)))
        .groupBy((col("x") + col("dx")).alias("x"), (col("y") + col("dy")).alias("y"))
        .agg(
            F.sum(
                when((col("dx") == 0) & (col("dy") == 0), col("count")).otherwise(0)
            ).alias("bike_days"),
            (
                F.sum(col("count") * col("weight")) / sum(_HEAT_KERNEL.values()) ** 2
            ).alias("heat"),
        )
        .filter(col("x").between(0, 2**zoom - 1) & col("y").between(0, 2**zoom - 1))
    )


def sample_points(
    documents: DataFrame, zoom: int = 14, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` documents per tile. `weight` is the number of documents each one represents.

    Sampling orders by a hash of the document ID, so it is deterministic across reruns and task retries.
    """
    points = filter_valid_positions(documents).select(
        *tile_xy("lon", "lat", zoom), "document_id", "lat", "lon"
    )
    hash_order = [xxhash64(lit(seed), "document_id"), "document_id"]
    weight = count("*") / least(count("*"), lit(sample_size))
    weights = points.groupBy("x", "y").agg(weight.alias("weight"))
    sampled = top_n_per_group(
        points, ["x", "y"], hash_order, sample_size, "draw_no"
    ).join(weights, ["x", "y"])
    return sampled.select("x", "y", "draw_no", "document_id", "lat", "lon", "weight")


def tile_sketches(
    documents: DataFrame, zoom: int = 14, precision: int = 14
) -> DataFrame:
    """Compute the report count and a HyperLogLog sketch of bikes (at most 8 KB by default) per index and tile."""
    # Hash first, because the sketch would ignore an empty bike number.
    sketch = hll_sketch_agg(xxhash64("bike_num"), precision)
    visits = filter_valid_positions(documents).filter("bike_num IS NOT NULL")
    return visits.groupBy("index_name", *tile_xy("lon", "lat", zoom)).agg(
        count("*").alias("reports"), sketch.alias("sketch")
    )


def estimate_tile_bikes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct bikes per index and tile from the sketches, plus a per-tile rollup under the index 'all'."""
    rollup = sketches.groupBy("x", "y").agg(
        F.sum("reports").alias("reports"), hll_union_agg("sketch").alias("sketch")
    )
    combined = sketches.unionByName(rollup.withColumn("index_name", lit("all")))
    return combined.select(
        "index_name", "x", "y", "reports", hll_sketch_estimate("sketch").alias("bikes")
    )
