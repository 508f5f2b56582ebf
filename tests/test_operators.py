"""Compare distributed operators with brute-force implementations on skewed and edge-case inputs."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import groupby, permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, min_by

from spokeflow.functions.geo import geohash, geohash_cell, tile_xy
from spokeflow.operators.communities import detect_communities
from spokeflow.operators.components import connected_components
from spokeflow.operators.kmeans import Site, fit_kmeans
from spokeflow.operators.markov import stationary_distribution
from spokeflow.operators.ranking import exact_median, with_row_number
from spokeflow.operators.sequences import (
    Sessionizer,
    StepAggregate,
    longest_gaps,
    with_bounded_neighbour,
    with_neighbours,
)
from spokeflow.operators.spatial import (
    join_within_radius,
    nearest_point_candidates,
    with_nearest_candidates,
)
from spokeflow.operators.transport import solve_transport
from tests.brute_force import min_transport_cost, haversine_m, walk_shares
from tests.builders import records

EDGE_SCHEMA = "source long, target long, weight long"


@pytest.fixture(scope="module")
def sequences():
    """Sorted `(t, v)` pairs per key: one dense hot key, and sparse keys with single-row or empty chunks."""
    rng = random.Random(1)
    sizes = {"hot": 400, "sparse": 25, "pair": 2, "single": 1}
    return {
        key: [
            (t, rng.choice([0, 0, 0, 1, 5]))
            for t in sorted(rng.sample(range(-300, 300), size))
        ]
        for key, size in sizes.items()
    }


@pytest.fixture(scope="module")
def sequence_rows(spark, sequences):
    flat_rows = [(key, *row) for key, rows in sequences.items() for row in rows]
    return spark.createDataFrame(flat_rows, "key string, t long, v long")


@pytest.mark.parametrize("width", [1, 4, 50])
def test_neighbours_match_unchunked_window(sequences, sequence_rows, width):
    offsets = dict(back=-2, previous=-1, ahead=2)
    result = with_neighbours(
        sequence_rows, ["key"], "t", floor(col("t") / width), ["t"], **offsets
    )
    expected = [
        (
            key,
            t,
            *[
                rows[i + n][0] if 0 <= i + n < len(rows) else None
                for n in offsets.values()
            ],
        )
        for key, rows in sequences.items()
        for i, (t, _) in enumerate(rows)
    ]
    rows = result.select("key", "t", "back.t", "previous.t", "ahead.t").collect()
    assert Counter(map(tuple, rows)) == Counter(expected)
    has_odd_gap = (col("ahead.t") - col("previous.t")) % 2 == 1
    filtered_df = with_neighbours(
        sequence_rows,
        ["key"],
        "t",
        floor(col("t") / width),
        ["t"],
        has_odd_gap,
        **offsets,
    )
    assert sorted(filtered_df.collect()) == sorted(result.filter(has_odd_gap).collect())


@pytest.mark.parametrize(("width", "reach"), [(4, 3), (4, -4), (50, -20), (5, 30)])
def test_bounded_neighbour_is_null_beyond_max_gap(
    sequences, sequence_rows, width, reach
):
    expected = []
    for key, rows in sequences.items():
        times = sorted((t for t, _ in rows), reverse=reach < 0)
        for t, neighbour_t in zip(times, [*times[1:], math.inf]):
            expected.append(
                (key, t, neighbour_t if abs(neighbour_t - t) <= abs(reach) else None)
            )
    result = with_bounded_neighbour(
        sequence_rows, "key", "t", width, reach, [], "near"
    ).select("key", "t", "near.t")
    assert Counter(map(tuple, result.collect())) == Counter(expected)


@pytest.mark.parametrize("width", [3, 1000])
def test_longest_gaps_within_and_between_chunks(sequences, sequence_rows, width):
    times = {key: [t for t, _ in rows] for key, rows in sequences.items()}
    expected = {
        (key, values[-1], max(np.diff(values).tolist(), default=None))
        for key, values in times.items()
    }
    assert (
        set(
            map(
                tuple,
                longest_gaps(
                    sequence_rows.union(sequence_rows), "key", "t", width
                ).collect(),
            )
        )
        == expected
    )


@pytest.mark.parametrize("width", [1, 4, 50])
def test_sessionizer_matches_sequential_scan(sequences, sequence_rows, width):
    gap_aggs = {
        agg: StepAggregate(agg, lambda a, b: b.t - a.t) for agg in ("sum", "min", "max")
    }
    sessionizer = Sessionizer("key", "t", ["v"], lambda a, b: a.v == b.v, gap_aggs)
    result = sessionizer.find(
        sequence_rows, floor(col("t") / width), col("points") != 2
    )
    expected = []
    for key, rows in sequences.items():
        sessions = [
            [t for t, _ in group] for _, group in groupby(rows, lambda row: row[1])
        ]
        for times, next_times in zip(sessions, [*sessions[1:], [None]]):
            gaps = np.diff(times).tolist()
            gap_stats = [agg(gaps) if gaps else None for agg in (sum, min, max)]
            expected += [
                (key, times[0], times[-1], len(times), next_times[0], *gap_stats)
            ] * (len(times) != 2)
    rows = result.select(
        "key", "first.t", "last.t", "points", "following", *gap_aggs
    ).collect()
    assert Counter(map(tuple, rows)) == Counter(expected)


@pytest.mark.parametrize("value", ["t", "v"])
def test_median_is_exact(sequences, sequence_rows, value):
    expected = {
        key: statistics.median(row["tv".index(value)] for row in rows)
        for key, rows in sequences.items()
    }
    assert (
        dict(exact_median(sequence_rows, ["key"], value, bucket_bits=2).collect())
        == expected
    )


def test_row_numbers_match_sort_order(sequences, sequence_rows):
    result = with_row_number(sequence_rows, ["key"], col("v"), ["t"], "place").select(
        "key", "place", "t"
    )
    expected = [
        (key, row_number, t)
        for key, rows in sequences.items()
        for row_number, (t, _) in enumerate(sorted(rows, key=lambda row: row[::-1]), 1)
    ]
    assert sorted(map(tuple, result.collect())) == sorted(expected)


def test_known_tiles_and_geohashes(spark):
    expected = {
        (-5.6, 42.6): ("ezs42", "ezs42e", 1, 1),
        (10.40744, 57.64911): ("u4pru", "u4pruy", 2, 1),
        (180.0, 90.0): ("zzzzz", "zzzzzz", 3, 0),
        (-1e-300, 0.0): ("ebpbp", "ebpbpb", 2, 2),
    }
    points = spark.createDataFrame(list(expected), "lon double, lat double")
    hashes = [geohash(*geohash_cell("lon", "lat", length), length) for length in (5, 6)]
    result = [
        tuple(row)
        for row in points.select(*hashes, *tile_xy("lon", "lat", 2)).collect()
    ]
    assert result == list(expected.values())


@pytest.fixture(scope="module")
def globe(spark):
    """Points and sites worldwide, with dense clusters at a pole, at the antimeridian and in one town."""
    rng = random.Random(2)

    def sample_locations(count: int) -> list[tuple]:
        samplers = [
            lambda: (rng.uniform(-180, 180), rng.uniform(-90, 90)),
            lambda: (rng.uniform(-180, 180), rng.uniform(89.99, 90)),
            lambda: (
                rng.choice([-1, 1]) * rng.uniform(179.99, 180),
                rng.uniform(0, 0.01),
            ),
            lambda: (rng.gauss(-3.7, 0.01), rng.gauss(40.4, 0.01)),
        ]
        return [(i, *rng.choice(samplers)()) for i in range(count)]

    points = sample_locations(400)
    sites = sample_locations(120)
    distances = {
        (p, s): haversine_m(lon, lat, *site)
        for p, lon, lat in points
        for s, *site in sites
    }
    return (
        spark.createDataFrame(points, "point int, lon double, lat double"),
        spark.createDataFrame(sites, "site int, centre_lon double, centre_lat double"),
        distances,
    )


@pytest.mark.parametrize("radius", [400, 3_000_000, math.inf])
def test_radius_join_matches_filtered_cross_join(globe, radius):
    points, sites, distances = globe
    result = sorted(
        map(
            tuple,
            join_within_radius(points, sites, radius).select("point", "site").collect(),
        )
    )
    assert result == sorted(
        pair for pair, distance in distances.items() if distance <= radius
    )


def test_candidate_pruning_retains_nearest_site(globe):
    points, sites, distances = globe
    candidates = with_nearest_candidates(points, sites)
    nearest = {
        point: min(range(120), key=lambda site: distances[point, site])
        for point in range(400)
    }
    assert (
        dict(candidates.groupBy("point").agg(min_by("site", "distance_m")).collect())
        == nearest
    )
    assert candidates.count() < len(distances) / 10


def test_candidate_pruning_retains_k_nearest_points_per_centre(spark):
    rng = random.Random(3)
    town_points = [
        (i, rng.gauss(-3.7, 0.03), rng.gauss(40.4, 0.03), 0) for i in range(3000)
    ]
    centre_coords = [
        (-3.7, 40.4),
        (-3.3, 40.4),
        (2.3, 48.9),
        (150.0, -30.0),
        (0.0, 90.0),
    ]
    points = spark.createDataFrame(
        [*town_points, (-1, 0.0, 1.0, 1)], "point int, lon double, lat double, hour int"
    )
    rows = [
        (centre_id, *coords, 0) for centre_id, coords in enumerate(centre_coords)
    ] + [(9, 100.0, 0.0, 1), (10, 0.0, 1.0, 2)]
    centres = spark.createDataFrame(
        rows, "centre int, centre_lon double, centre_lat double, hour int"
    )
    candidates = defaultdict(set)
    for row in nearest_point_candidates(
        centres, "centre", points, 5, ["hour"], col("point") % 2 == 0
    ).collect():
        candidates[row.centre].add(row.point)
    for centre_id, coords in enumerate(centre_coords):
        nearest = sorted(
            town_points[::2], key=lambda point: haversine_m(*coords, *point[1:3])
        )[:5]
        assert {point[0] for point in nearest} <= candidates[centre_id] and len(
            candidates[centre_id]
        ) < 150
    assert candidates[9] == {-1} and not candidates[10]


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = random.Random(3).sample(range(1000, 1600), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(10, 90)),
        (1, 2),
        (2, 3),
        (3, 1),
        (1, 3),
        (5, 5),
    ]
    expected = (
        {node: 1000 for node in range(1001, 1600)}
        | {node: 10 for node in range(11, 90)}
        | {2: 1, 3: 1}
    )
    roots = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert sorted(map(tuple, roots.collect())) == sorted(expected.items())


def test_stationary_distribution_handles_dangling_nodes_and_low_weight_edges(spark):
    rng = random.Random(4)
    edges = Counter(
        {
            (node, node // 10 * 10 + rng.randrange(10)): 20
            for node in range(28)
            for _ in range(2)
        }
    )
    edges.update({(3, 15): 1, (12, 27): 2, (21, 40): 1, (50, 50): 1})
    edges_df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in edges.items()], EDGE_SCHEMA
    )
    result = dict(stationary_distribution(edges_df).collect())
    assert result == pytest.approx(walk_shares(edges), rel=1e-5)


def test_stationary_distribution_meets_tolerance_on_slow_mixing_chain(spark):
    edges = Counter({(node, node + 1): 1 for node in range(150)}) + Counter(
        {(150, 149): 1, (200, 201): 1}
    )
    edges_df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in edges.items()], EDGE_SCHEMA
    )
    assert dict(
        stationary_distribution(edges_df, tolerance=1e-4).collect()
    ) == pytest.approx(walk_shares(edges), rel=1e-4)


def test_graph_never_collapses_into_single_community(spark):
    edges_df = spark.createDataFrame(
        [(0, leaf, 1) for leaf in range(1, 7)], EDGE_SCHEMA
    )
    assert (
        len(set(dict(detect_communities(edges_df, min_staying=1.0).collect()).values()))
        > 1
    )


def test_each_clique_forms_one_community(spark):
    cliques = [range(0, 6), range(6, 12), range(12, 20)]
    edges = [(a, b, 3) for clique in cliques for a, b in permutations(clique, 2)]
    edges += [(5, 6, 1), (11, 12, 1), (30, 30, 4)]
    edges_df = spark.createDataFrame(edges, EDGE_SCHEMA)
    result = dict(detect_communities(edges_df).collect())
    assert result == {node: clique[0] for clique in cliques for node in clique} | {
        30: 30
    }


def test_community_with_low_internal_weight_share_is_merged(spark):
    cliques = [range(0, 4), range(4, 8)]
    edges = [(a, b, 10) for clique in cliques for a, b in permutations(clique, 2)]
    edges += [(3, 4, 1), (9, 9, 6), *((9, node, 1) for node in range(7))]
    edges_df = spark.createDataFrame(edges, EDGE_SCHEMA)
    assert [
        dict(detect_communities(edges_df, min_each=share).collect())[9]
        for share in (0.4, 0.5)
    ] == [9, 0]


def compute_plan_cost(spark, net_flows: dict[tuple, int], **solver_options) -> float:
    balances = spark.createDataFrame(
        [(*cell, net) for cell, net in net_flows.items()], "x int, y int, net long"
    )
    net_shipped: dict[tuple, int] = defaultdict(int)
    moves = records(solve_transport(balances, **solver_options))
    for move in moves:
        assert (
            move["amount"] > 0
            and net_flows[move["from_x"], move["from_y"]]
            > 0
            > net_flows[move["to_x"], move["to_y"]]
        )
        net_shipped[move["from_x"], move["from_y"]] += move["amount"]
        net_shipped[move["to_x"], move["to_y"]] -= move["amount"]
    assert net_shipped == {cell: net for cell, net in net_flows.items() if net}
    return sum(move["amount"] * move["distance"] for move in moves)


@pytest.mark.parametrize("seed", [1, 2])
def test_transport_plan_is_optimal(spark, seed):
    cells = random.Random(seed).sample([(x, y) for x in range(9) for y in range(9)], 10)
    net_flows = dict(zip(cells, [3, 2, 1, 1, -1, -1, -2, -2, -1, 0]))
    supply, demand = (
        [cell for cell, net in net_flows.items() for _ in range(sign * net)]
        for sign in (1, -1)
    )
    min_cost = min(
        sum(map(math.dist, supply, assignment)) for assignment in permutations(demand)
    )
    assert compute_plan_cost(spark, net_flows) == pytest.approx(min_cost)


def sloping_grid(chance: random.Random) -> dict[tuple, int]:
    return {
        (x, y): chance.randint(-9, 9) + (2 if x < 10 else -2)
        for x in range(20)
        for y in range(15)
    }


def far_towns(chance: random.Random) -> dict[tuple, int]:
    """Generate net flows for a dense town, a sparse line and two outliers, with a large surplus in one cell."""
    town = [(4090 + x, 8188 + y) for x in range(9) for y in range(9)]
    line = [(4200 + 3 * step, 8200) for step in range(40)]
    outliers = [(5, 30_000), (20_000, 7)]
    return (
        {cell: chance.randint(-20, 20) for cell in town + line}
        | dict(zip(outliers, (1, -1)))
        | {town[40]: 300}
    )


@pytest.mark.parametrize(("layout", "part_size"), [(sloping_grid, 80), (far_towns, 32)])
def test_partitioned_transport_plan_is_near_optimal(spark, layout, part_size):
    net_flows = layout(random.Random(5))
    net_flows[next(iter(net_flows))] -= sum(net_flows.values())
    assert compute_plan_cost(
        spark, net_flows, part_size=part_size
    ) <= 1.1 * min_transport_cost(net_flows)


def test_kmeans_adds_centroids_up_to_k_or_distinct_point_count(spark):
    rows = [(0.1, 0.3, 3), (0.1, 0.3000001, 1), (5.0, 5.0, 2)]
    points = spark.createDataFrame(rows, "lon double, lat double, weight long")
    initial_centroids = [Site(1.0, 1.0), Site(90.0, 90.0)]
    assert fit_kmeans(points, initial_centroids, 8, 0.76, 1e-4) == [
        ((0.1, 0.3), 3),
        ((0.1, 0.3000001), 1),
        ((5.0, 5.0), 2),
    ]
    assert [
        weight for _, weight in fit_kmeans(points, initial_centroids, 2, 0.76, 1e-4)
    ] == [4, 2]
