"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

from spokeflow.operators.transport import min_cost_flow


def haversine_m(lon1: float, lat1: float, lon2: float, lat2: float) -> float:
    sin_half_dlon = math.sin(math.radians(lon2 - lon1) / 2)
    sin_half_dlat = math.sin(math.radians(lat2 - lat1) / 2)
    cos_lat_product = math.cos(math.radians(lat1)) * math.cos(math.radians(lat2))
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2))
    )


def walk_shares(edges: Counter, damping: float = 0.85) -> dict:
    """Compute PageRank as the stationary distribution of the dense transition matrix."""
    nodes = sorted({node for edge in edges for node in edge})
    counts = np.array([[edges[a, b] for b in nodes] for a in nodes], float)
    counts[counts.sum(axis=1) == 0] = 1
    transition_matrix = damping * counts / counts.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transition_matrix, 1024)[0]))


def douglas_peucker(points: list[tuple], tolerance: float) -> list[int]:
    """Return the indices of the points retained by recursive Douglas-Peucker simplification."""

    def distance_to_segment(index: int, first: int, last: int) -> float:
        (px, py), (ax, ay), (bx, by) = points[index], points[first], points[last]
        dx, dy = bx - ax, by - ay
        projection = (
            min(1, max(0, ((px - ax) * dx + (py - ay) * dy) / (dx * dx + dy * dy)))
            if dx or dy
            else 0
        )
        return math.hypot(px - ax - projection * dx, py - ay - projection * dy)

    def simplify_range(first: int, last: int) -> list[int]:
        farthest = max(
            range(first + 1, last),
            key=lambda index: distance_to_segment(index, first, last),
            default=None,
        )
        if farthest is None or distance_to_segment(farthest, first, last) <= tolerance:
            return []
        return [
            *simplify_range(first, farthest),
            farthest,
            *simplify_range(farthest, last),
        ]

    return sorted({0, *simplify_range(0, len(points) - 1), len(points) - 1})


def has_negative_cycle(moves: list[tuple]) -> bool:
    """Use Bellman-Ford to check whether rerouting (origin, destination) moves would reduce their total distance."""
    origins, destinations = (
        sorted({move[endpoint] for move in moves}) for endpoint in (0, 1)
    )
    cost = np.array([[math.dist(a, b) for b in destinations] for a in origins])
    has_flow = np.array([[(a, b) in set(moves) for b in destinations] for a in origins])
    origin_dist = np.zeros(len(origins))
    destination_dist = np.zeros(len(destinations))
    for _ in range(len(origins) + len(destinations) + 1):
        previous_total = origin_dist.sum() + destination_dist.sum()
        destination_dist = np.minimum(
            destination_dist, (origin_dist[:, None] + cost).min(axis=0)
        )
        origin_dist = np.minimum(
            origin_dist, np.where(has_flow, destination_dist - cost, np.inf).min(axis=1)
        )
    return previous_total - origin_dist.sum() - destination_dist.sum() > 1e-6


def min_transport_cost(net_supply: dict[tuple, int]) -> float:
    """Compute the exact minimum cost from the full cost matrix, verified by an independent negative-cycle check."""
    sources, sinks = (
        [cell for cell, net in net_supply.items() if sign * net > 0] for sign in (1, -1)
    )
    cost = np.array([[math.dist(a, b) for b in sinks] for a in sources])
    flow = min_cost_flow(
        cost,
        *(
            np.array([abs(net_supply[cell]) for cell in cells])
            for cells in (sources, sinks)
        ),
    )
    assert not has_negative_cycle(
        [(sources[a], sinks[b]) for a, b in zip(*np.nonzero(flow))]
    )
    return float((flow * cost).sum())
