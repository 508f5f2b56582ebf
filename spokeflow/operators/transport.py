"""Approximate solver for the transportation problem on a grid, with a proven optimality bound.

Any subset of moves is itself a balanced subproblem, so a plan is improved by partitioning it into small groups
of nearby moves, solving them in parallel, and repartitioning. The solver stops once cell prices prove, by linear
programming duality, that the plan's cost is within the bound of the optimum.
"""

from __future__ import annotations

import math
from itertools import count, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    hypot,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from spokeflow.functions.columns import floor_div
from spokeflow.functions.geo import interleave_bits
from spokeflow.operators.ranking import with_row_number, with_running_totals
from spokeflow.operators.workers import register_pickle_by_value
from spokeflow.sources.workspace import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)

_MOVE_SCHEMA = "from_x int, from_y int, to_x int, to_y int, amount long"
_FROM = ["from_x", "from_y"]
_TO = ["to_x", "to_y"]
_ENDPOINT_COLUMNS = [*_FROM, *_TO]

_PRICE_STEPS = 6
_LEVELS_PER_STEP = 3
# Senders whose offer is within this many cells of a receiver's best stay candidates while prices converge.
_OFFER_TOLERANCE = 2.0
_STALL_RATIO = 0.999
_MAX_STALLED_ITERATIONS = 12


class BoundNotProvenError(ArithmeticError):
    """Raised when the plan stops improving before the dual prices prove it is within the bound."""


def solve_transport(
    balances: DataFrame,
    bound: float = 1.1,
    part_size: int = 192,
    max_part_size: int = 1536,
) -> DataFrame:
    """Return moves, with `amount` and Euclidean `distance`, that balance the `net` of every cell (`x`, `y`).

    `net` must sum to zero and coordinates must be non-negative. The total cost (amount times distance) is at
    most `bound` times the optimum. Partitions hold `part_size` moves and double in size only when a full
    iteration stalls without proving the bound. They never exceed `max_part_size`: if too many iterations
    stall at that size, this raises `BoundNotProvenError`.
    """
    register_pickle_by_value(__name__)
    cells, metrics = materialize_with_metrics(
        balances.where("net != 0"),
        cells=F.count("*"),
        units=F.sum(F.abs("net")),
        differing=(bit_or("x") - bit_and("x")).bitwiseOR(bit_or("y") - bit_and("y")),
    )
    moves = _build_initial_plan(
        cells, part_size * (metrics["units"] or 1) // (metrics["cells"] or 1)
    )
    if not metrics["cells"]:
        return moves.withColumn("distance", _distance())
    levels = [*range(metrics["differing"].bit_length(), 0, -_LEVELS_PER_STEP), 0]
    routes = _find_candidate_offers(
        cells, cells.where("net > 0").withColumn("price", lit(0.0)), levels
    ).select(*_ENDPOINT_COLUMNS)
    from_x, from_y, to_x, to_y = map(col, _ENDPOINT_COLUMNS)
    sort_coords = [(from_x + to_x, from_y + to_y), (from_x, from_y), (to_x, to_y)]
    checkpointer = IterationCheckpointer(balances.sparkSession, "transport")
    cost = math.inf
    lower_bound = 0.0
    stalled_iterations = 0
    for iteration in count():
        previous_cost = cost
        for pass_index, (x, y) in enumerate(sort_coords):
            # Shift the Z-order curve so that partition boundaries change between passes.
            shift = 5 * (len(sort_coords) * iteration + pass_index)
            improved_moves = _solve_partitions(
                _partition_moves(
                    moves, interleave_bits(x + shift, y + shift), part_size
                )
            )
            moves, metrics = checkpointer.store(
                improved_moves, cost=F.sum(col("amount") * col("distance"))
            )
        cost = metrics["cost"]
        senders = _compute_sender_prices(cells, moves, routes, iteration + 1)
        offers = materialize(_find_candidate_offers(cells, senders, levels))
        lower_bound = max(lower_bound, _dual_lower_bound(senders, offers))
        if cost <= bound * lower_bound * (1 + 1e-9):
            return moves
        routes = materialize(routes.union(offers.select(*_ENDPOINT_COLUMNS)).distinct())
        if cost > _STALL_RATIO * previous_cost:
            stalled_iterations += part_size >= max_part_size
            part_size = min(2 * part_size, max_part_size)
        if stalled_iterations == _MAX_STALLED_ITERATIONS:
            raise BoundNotProvenError(
                f"the plan costs {cost:.1f}, and only {lower_bound:.1f} is proven to be needed"
            )


def _distance() -> Column:
    return hypot(col("to_x") - col("from_x"), col("to_y") - col("from_y"))


def _build_initial_plan(cells: DataFrame, chunk_size: int) -> DataFrame:
    """Build a feasible plan by matching cumulative supply and demand in Z-order, in chunks of `chunk_size` units."""
    amount = F.abs("net")
    encoded_cells = cells.withColumns(
        {"sends": col("net") > 0, "code": interleave_bits("x", "y")}
    )
    running_totals = with_running_totals(
        encoded_cells, ["sends"], shiftright("code", 16), ["code"], until=amount
    )
    start = col("until") - amount
    chunk_ids = explode(
        sequence(floor_div(start, chunk_size), floor_div(col("until") - 1, chunk_size))
    )
    intervals = running_totals.withColumn("stretch", chunk_ids).withColumn(
        "at", greatest(start, col("stretch") * chunk_size)
    )
    chunk_window = Window.partitionBy("stretch").orderBy("at")
    sender, receiver = (
        F.max(when(side, struct("until", "x", "y"))).over(chunk_window)
        for side in (col("sends"), ~col("sends"))
    )
    matches = intervals.select(
        "at", "stretch", sender.alias("sender"), receiver.alias("receiver")
    ).distinct()
    end = least("sender.until", "receiver.until", (col("stretch") + 1) * chunk_size)
    return matches.select(
        "sender.x", "sender.y", "receiver.x", "receiver.y", end - col("at")
    ).toDF(*_ENDPOINT_COLUMNS, "amount")


def _compute_sender_prices(
    cells: DataFrame, moves: DataFrame, routes: DataFrame, num_sweeps: int
) -> DataFrame:
    """Compute each sender's dual `price` by Bellman-Ford relaxation over the current moves and known `routes`.

    Any prices give a valid lower bound, and converged prices give a tight one.
    """
    candidate_routes = routes.union(moves.select(*_ENDPOINT_COLUMNS)).select(
        *_TO, struct(*_FROM).alias("rival"), _distance().alias("way")
    )
    residual_edges = materialize(
        moves.join(candidate_routes, _TO)
        .groupBy("rival", struct(*_FROM).alias("sender"))
        .agg(F.min(col("way") - col("distance")).alias("extra"))
    )
    prices = residual_edges.select("sender", lit(0.0).alias("price")).distinct()
    checkpointer = IterationCheckpointer(cells.sparkSession, "prices")
    for _ in range(num_sweeps):
        for _ in range(_PRICE_STEPS):
            priced_edges = residual_edges.join(prices.toDF("rival", "price"), "rival")
            prices = priced_edges.groupBy("sender").agg(
                F.min(col("price") + col("extra")).alias("price")
            )
        prices, _ = checkpointer.store(prices)
    return cells.join(
        prices.select("sender.*", "price").toDF("x", "y", "price"), ["x", "y"]
    )


def _find_candidate_offers(
    cells: DataFrame, senders: DataFrame, levels: list[int]
) -> DataFrame:
    """Return each receiver and its `net` with the senders whose `offer` (price plus distance) is at or near the lowest.

    In a coarse-to-fine search, each block of receivers keeps the senders whose offer at its midpoint is within
    one diagonal of the lowest. This avoids joining distant senders to individual receivers.
    """

    def block_at_level(level: int, name: str) -> Column:
        return array(shiftright("x", level), shiftright("y", level)).alias(name)

    receivers = cells.where("net < 0")
    child_block = col("inner")
    offers = senders.select(
        col("x").alias("from_x"),
        col("y").alias("from_y"),
        "price",
        block_at_level(levels[0], "outer"),
    )
    for parent_level, level in pairwise(levels):
        blocks = receivers.groupBy(
            block_at_level(parent_level, "outer"), block_at_level(level, "inner")
        ).agg(F.sum("net").alias("net"))
        half_width = (2**level - 1) / 2
        midpoint_distance = hypot(
            *(
                child_block[axis] * 2**level + half_width - col(name)
                for axis, name in enumerate(_FROM)
            )
        )
        max_offer = (
            F.min("offer").over(Window.partitionBy(child_block))
            + math.sqrt(8) * half_width
            + _OFFER_TOLERANCE
        )
        offers = (
            offers.select(*_FROM, "price", "outer")
            # All senders share the top-level block, so broadcast its children (at most 64).
            .join(broadcast(blocks) if parent_level == levels[0] else blocks, "outer")
            .withColumn("offer", col("price") + midpoint_distance)
            .withColumn("reach", max_offer)
            .where("offer <= reach")
            .withColumn("outer", child_block)
        )
    return offers.select(
        *_FROM,
        child_block[0].alias("to_x"),
        child_block[1].alias("to_y"),
        "net",
        "offer",
    )


def _dual_lower_bound(senders: DataFrame, offers: DataFrame) -> float:
    """Return the dual objective, a lower bound on any plan's cost, pricing each receiver at its lowest offer."""
    receivers = offers.groupBy(*_TO, "net").agg(F.min("offer").alias("price"))
    cell_prices = receivers.select("net", "price").union(senders.select("net", "price"))
    return cell_prices.agg(F.sum(-col("net") * col("price"))).first()[0]


def _partition_moves(moves: DataFrame, sort_key: Column, part_size: int) -> DataFrame:
    """Range-partition moves by `sort_key` and explode each into a supply row and a demand row."""
    ranked_moves = with_row_number(
        moves.withColumn("code", sort_key),
        [],
        shiftright("code", 16),
        ["code", *_ENDPOINT_COLUMNS],
        "place",
    )
    endpoints = expr(
        "inline(array(named_struct('x', from_x, 'y', from_y, 'net', amount),"
        " named_struct('x', to_x, 'y', to_y, 'net', -amount)))"
    )
    return ranked_moves.select(floor_div("place", part_size).alias("part"), endpoints)


def _solve_partitions(endpoints: DataFrame) -> DataFrame:
    moves = endpoints.groupBy("part").applyInPandas(_solve_partition, _MOVE_SCHEMA)
    return (
        moves.groupBy(*_ENDPOINT_COLUMNS)
        .agg(F.sum("amount").alias("amount"))
        .withColumn("distance", _distance())
    )


def _solve_partition(part: pd.DataFrame) -> pd.DataFrame:
    cells = part.groupby(["x", "y"], as_index=False)["net"].sum()
    senders = cells[cells.net > 0].to_numpy(np.int64)
    receivers = cells[cells.net < 0].to_numpy(np.int64)
    offsets = senders[:, None, :2] - receivers[None, :, :2]
    flow = min_cost_flow(
        np.hypot(offsets[..., 0], offsets[..., 1]), senders[:, 2], -receivers[:, 2]
    )
    sender_idx, receiver_idx = np.nonzero(flow)
    moves = np.column_stack(
        [
            senders[sender_idx, :2],
            receivers[receiver_idx, :2],
            flow[sender_idx, receiver_idx],
        ]
    )
    return pd.DataFrame(moves, columns=[*_ENDPOINT_COLUMNS, "amount"])


def min_cost_flow(
    cost: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Compute the minimum-cost flow from each sender to each receiver using successive shortest paths."""
    flow = np.zeros(cost.shape, np.int64)
    supply = supply.copy()
    demand = demand.copy()
    reduced_cost = cost.copy()
    for sender in range(len(supply)):
        while supply[sender]:
            forward_edges, backward_edges = _shortest_path(
                reduced_cost, flow, demand, sender
            )
            receiver = forward_edges[0][1]
            amount = min(
                supply[sender],
                demand[receiver],
                *(flow[edge] for edge in backward_edges),
            )
            for edge in forward_edges:
                flow[edge] += amount
            for edge in backward_edges:
                flow[edge] -= amount
            supply[sender] -= amount
            demand[receiver] -= amount
    return flow


def _shortest_path(
    reduced_cost: np.ndarray, flow: np.ndarray, demand: np.ndarray, source: int
) -> tuple[list, list]:
    """Find the shortest augmenting path from `source` to a receiver with unmet demand, using Dijkstra's algorithm.

    The path may pass through a saturated receiver via a backward edge to one of its senders. Returns the
    forward edges (flow increases) and backward edges (flow decreases), ordered from the end of the path.
    Updates `reduced_cost` in place so that it stays non-negative and is zero along the path.
    """
    distance = reduced_cost[source].copy()
    predecessor = np.full(len(demand), source)
    visited = np.zeros(len(demand), bool)
    sender_predecessor: dict[int, int | None] = {source: None}
    while not demand[nearest := np.where(visited, np.inf, distance).argmin()]:
        visited[nearest] = True
        for sender in np.flatnonzero(flow[:, nearest]):
            if sender not in sender_predecessor:
                sender_predecessor[sender] = nearest
                new_distance = distance[nearest] + reduced_cost[sender]
                is_shorter = (new_distance < distance) & ~visited
                distance[is_shorter], predecessor[is_shorter] = (
                    new_distance[is_shorter],
                    sender,
                )
    for sender, receiver in sender_predecessor.items():
        reduced_cost[sender] -= distance[nearest] - (
            0 if receiver is None else distance[receiver]
        )
    reduced_cost[:, visited] += distance[nearest] - distance[visited]

    forward_edges = [(predecessor[nearest], nearest)]
    backward_edges = []
    while (receiver := sender_predecessor[forward_edges[-1][0]]) is not None:
        backward_edges.append((forward_edges[-1][0], receiver))
        forward_edges.append((predecessor[receiver], receiver))
    return forward_edges, backward_edges
