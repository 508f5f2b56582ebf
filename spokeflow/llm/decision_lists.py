"""Decision lists learned by sequential covering, with rule growing and pruning from Cohen's RIPPER (1995)."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

Table = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping):
        """Evaluate the condition on a mapping of either NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping):
        return reduce(
            lambda left, right: left & right,
            (condition.holds(features) for condition in self.conditions),
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(rules: list[Rule], features: Mapping[str, Column]) -> Column:
    """Build a single CASE expression that returns the text of the first matching rule, or null if none matches."""
    case_expr = F
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr if rules else lit(None).cast("string")


def learn_rules(
    table: Table,
    is_positive: np.ndarray,
    max_rules: int = 16,
    max_conditions: int = 4,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> list[Rule]:
    """Learn rules that predict `is_positive`. Each rule is learned from the rows that no earlier rule covers.

    Two thirds of each class form the growing set, and the rest form the pruning set. Learning stops at the first
    rule that covers fewer than `min_support` positives or has precision below `min_precision`.
    """
    rules = []
    uncovered = np.ones(len(is_positive), bool)
    while len(rules) < max_rules and (is_positive & uncovered).any():
        prune_mask = np.zeros_like(uncovered)
        for class_mask in (uncovered & is_positive, uncovered & ~is_positive):
            prune_mask[np.flatnonzero(class_mask)[2::3]] = True
        conditions = _grow_rule(
            table, is_positive, uncovered & ~prune_mask, max_conditions
        )
        if not conditions:
            break
        rule = _prune_rule(conditions, table, is_positive, prune_mask)
        covered = rule.holds(table) & uncovered
        if (covered & is_positive).sum() < max(
            min_support, min_precision * covered.sum()
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return rules


def _grow_rule(
    table: Table, is_positive: np.ndarray, grow_mask: np.ndarray, max_conditions: int
) -> list[Condition]:
    """Greedily add the highest-gain condition until no negative row is covered. Ties go to the earlier feature."""
    conditions = []
    while len(conditions) < max_conditions and (grow_mask & ~is_positive).any():
        splits = [
            split
            for name, values in table.items()
            for split in _find_best_splits(
                name, values[grow_mask], is_positive[grow_mask]
            )
        ]
        gain, condition = max(splits, key=lambda split: split[0], default=(0.0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        grow_mask = grow_mask & condition.holds(table)
    return conditions


def _find_best_splits(
    feature: str, values: np.ndarray, is_positive: np.ndarray
) -> list[tuple[float, Condition]]:
    """Return the split with the highest FOIL gain in each direction. Thresholds lie midway between adjacent values."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    cum_positives = np.cumsum(is_positive[order])
    split_indices = np.flatnonzero(values[1:] > values[:-1])
    if not split_indices.size or not cum_positives[-1]:
        return []
    best_splits = []
    for above in (True, False):
        true_positives = (
            cum_positives[-1] - cum_positives[split_indices]
            if above
            else cum_positives[split_indices]
        )
        num_covered = len(values) - split_indices - 1 if above else split_indices + 1
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1)
            / num_covered
            / (cum_positives[-1] / len(values))
        )
        best_index = split_indices[gains.argmax()]
        best_splits.append(
            (
                gains.max(),
                Condition(
                    feature,
                    above,
                    float(values[best_index] + values[best_index + 1]) / 2,
                ),
            )
        )
    return best_splits


def _prune_rule(
    conditions: list[Condition],
    table: Table,
    is_positive: np.ndarray,
    prune_mask: np.ndarray,
) -> Rule:
    """Return the shortest prefix with the best smoothed precision on the pruning set, if that set has positives."""
    prefixes = [
        _merge_conditions(conditions[:length])
        for length in range(1, len(conditions) + 1)
    ]
    if not (prune_mask & is_positive).any():
        return prefixes[-1]

    def smoothed_precision(rule: Rule) -> float:
        covered = rule.holds(table) & prune_mask
        return ((covered & is_positive).sum() + 1) / (covered.sum() + 2)

    return max(prefixes, key=smoothed_precision)


def _merge_conditions(conditions: list[Condition]) -> Rule:
    """Deduplicate conditions by feature and direction, keeping the last because it is the tightest bound."""
    return Rule(
        tuple(
            {
                (condition.feature, condition.above): condition
                for condition in conditions
            }.values()
        )
    )
