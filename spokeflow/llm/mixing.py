"""Mix sources to target weights by entropy balancing (Hainmueller 2012).

The mix uses the sampling rates closest to 1 in word-weighted relative entropy that give each source its target
word count and preserve the means of selected corpus features (`traits`), by default log document length. The
solution is an exponential tilt, `min(cap, exp(source intercept + features . slopes))`. The intercepts and slopes
are found by Newton's method on the convex dual, with one Spark aggregation per step.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from spokeflow.llm.texts import WORD_PATTERN
from spokeflow.operators.ranking import with_row_number
from spokeflow.sources.workspace import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)

MAX_SOURCES = 100_000

# Feature balance is a soft constraint, since exact balance may be infeasible together with the targets.
_SLOPE_PENALTY = 0.01
_TOLERANCE = 1e-6
_MAX_STEPS = 100
# Floating-point error can stall progress near the solution, but cannot explain a residual this large.
_MAX_ACCEPTABLE_RESIDUAL = 1e-3
_DOCUMENTS_PER_BUCKET = 4096

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]


class ConvergenceError(ArithmeticError):
    """Raised when Newton's method fails to find rates that meet the targets."""


def log_length(size: Column) -> list[Column]:
    return [log1p(size)]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    cap: int = 3,
    traits: Callable[[Column], Sequence[Column]] = log_length,
) -> DataFrame:
    """Return `doc_id`, `source`, `size` (in words), `source_size`, `target`, `rate`, `copies` and `taken` per row.

    A total of `budget` times the corpus word count is allocated by `weights`; see `compute_capped_targets`.
    `weights` may be a function, which receives the sources in code point order with null last. Sources without a
    weight get a target of 0. `traits` takes the size column and returns the features whose word-weighted means
    should be preserved. Features may reference any column of `docs`, and nulls count as 0.

    `copies` is the rate rounded up or down, never above `cap`, so that each source is close to its target.
    Rounding is randomized by a hash of ID and size, so reruns are deterministic. Texts without words get no copies.
    Only one row per source is collected to the driver. Raises `ConvergenceError` if no suitable rates are found.
    """
    size = _size()
    features = {
        f"trait{i}": feature.cast("double") for i, feature in enumerate(traits(size))
    }
    feature_names = list(features)
    feature_cols = [
        coalesce(value, lit(0.0)).alias(name) for name, value in features.items()
    ]
    doc_features = materialize(
        docs.select("doc_id", "source", size.alias("size"), *feature_cols)
    )
    cells = materialize(
        doc_features.groupBy("source", *feature_names).agg(
            F.sum("size").alias("words"), count("*").alias("rows")
        )
    )

    source_totals = (
        cells.groupBy("source").agg(F.sum("words"), F.sum("rows")).take(MAX_SOURCES + 1)
    )
    if len(source_totals) > MAX_SOURCES:
        raise ValueError(f"a mix can have at most {MAX_SOURCES} sources")
    source_totals.sort(key=lambda row: (row[0] is None, row[0] or ""))
    sizes = {source: word_count for source, word_count, _ in source_totals}
    targets = compute_capped_targets(
        sizes, weights(list(sizes)) if callable(weights) else weights, budget, cap
    )

    standardised = _standardise_features(cells, feature_names)
    intercepts, slopes = _solve_dual(cells, standardised, sizes, targets, cap)
    bucket_counts = [
        math.ceil(row_count / _DOCUMENTS_PER_BUCKET)
        for _, _, row_count in source_totals
    ]
    enriched = _with_source_values(
        doc_features,
        list(sizes),
        source_size=list(sizes.values()),
        target=list(targets.values()),
        term=intercepts,
        lots=bucket_counts,
    )
    doc_rates = enriched.select(
        "doc_id",
        "source",
        "size",
        col("source_size").cast("long"),
        "target",
        least(exp(_linear_predictor(standardised, slopes)), lit(float(cap))).alias(
            "rate"
        ),
        pmod(xxhash64("doc_id"), col("lots").cast("long")).alias("lot"),
        ((pmod(xxhash64("doc_id", "size"), lit(2**40)) + 0.5) / 2**40).alias("draw"),
    )
    return _with_copy_counts(doc_rates).withColumn("taken", col("size") * col("copies"))


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of `docs` by the plan's `copies` for its `doc_id`, preserving all columns.

    Rows with a duplicate or null ID are disambiguated by source and size. Rows that also match on these split
    their copies evenly, so every source gets exactly its planned word count.
    """
    rows = docs.select(col("doc_id").alias("id"), struct("*").alias("row"))
    copies_by_id, metrics = materialize_with_metrics(
        plan.groupBy("doc_id").agg(
            when(F.min("copies") == F.max("copies"), F.max("copies")).alias("copies")
        ),
        unclear=count_if(col("copies").isNull()),
    )
    same_id = col("id").eqNullSafe(col("doc_id"))
    with_copies = rows.join(
        broadcast_if_small(copies_by_id.filter("copies > 0")), same_id
    ).select("row", "copies")
    if metrics["unclear"]:
        ambiguous_rows = rows.join(
            broadcast_if_small(copies_by_id.filter("copies IS NULL")),
            same_id,
            "left_semi",
        )
        with_copies = with_copies.union(_distribute_copies(ambiguous_rows, plan))
    return with_copies.select("row", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )


def _size(text: str = "text") -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def _distribute_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    grouped_plan = plan.groupBy(struct("doc_id", "source", "size").alias("kind"))
    planned_totals = grouped_plan.agg(
        F.sum("copies").alias("total"), count("*").alias("alike")
    )
    join_key = struct("row.doc_id", "row.source", _size("row.text").alias("size"))
    text_hash = xxhash64("row.text")
    numbered = with_row_number(
        rows.withColumn("kind", join_key),
        ["kind"],
        shiftright(text_hash, 56),
        [text_hash],
        "place",
    )
    copies = expr("CAST((total + place - 1) div alike AS INT)").alias("copies")
    return (
        numbered.join(planned_totals, "kind").select("row", copies).filter("copies > 0")
    )


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    cap: int,
) -> dict[Source, float]:
    """Allocate the budget by weight, limiting each source to `cap` times its size and redistributing the excess."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    words_left = Fraction(budget) * sum(sizes.values())
    weight_left = sum(positive_weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        target = min(
            words_left * positive_weights[source] / weight_left, cap * sizes[source]
        )
        targets[source] = float(target)
        words_left = words_left - target
        weight_left = weight_left - positive_weights[source]
    return targets


def _standardise_features(cells: DataFrame, feature_names: list[str]) -> list[Column]:
    """Scale features to word-weighted mean 0 and variance 1. Constant features become 0."""

    def weighted_mean(value: Column) -> Column:
        return coalesce(
            try_divide(F.sum(value * col("words")), F.sum("words")), lit(0.0)
        )

    moments = cells.select(
        *(
            struct(weighted_mean(col(name)), weighted_mean(col(name) ** 2))
            for name in feature_names
        )
    ).first()
    stats = (
        [
            (mean, math.sqrt(max(mean_square - mean**2, 0)))
            for mean, mean_square in moments
        ]
        if feature_names
        else []
    )
    return [
        (col(name) - mean) * (1 / stddev if stddev > 1e-6 * (1 + abs(mean)) else 0.0)
        for name, (mean, stddev) in zip(feature_names, stats)
    ]


def _with_source_values(
    df: DataFrame, sources: list[Source], **values: Sequence[float]
) -> DataFrame:
    """Join per-source numeric columns onto `df`. `MAX_SOURCES` bounds the size of the broadcast lookup table."""
    arrays = {name: np.asarray(column, float) for name, column in values.items()}
    lookup = df.sparkSession.createDataFrame(
        pa.table({"named": pa.array(sources, pa.string()), **arrays})
    )
    return df.join(broadcast(lookup), col("source").eqNullSafe(col("named"))).drop(
        "named"
    )


def _linear_predictor(traits: list[Column], slopes: np.ndarray) -> Column:
    return sum(
        (feature * float(slope) for feature, slope in zip(traits, slopes)), col("term")
    )


def _solve_dual(
    cells: DataFrame,
    traits: list[Column],
    sizes: Mapping[Source, int],
    targets: Mapping[Source, float],
    cap: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve for the source intercepts and feature slopes by Newton's method with a backtracking line search.

    Sources whose target is 0 or at the cap have an infinite intercept, which is not updated.
    """
    sources, num_features = list(sizes), len(traits)
    size = np.array(list(sizes.values()), float)
    target = np.array(list(targets.values()), float)
    free = (target > 0) & (target < cap * size)
    intercepts, slopes = np.where(target > 0, np.inf, -np.inf), np.zeros(num_features)
    intercepts[free] = np.log(target[free] / size[free])
    if not free.any() or not traits:
        return intercepts, slopes
    penalty = _SLOPE_PENALTY * target.sum()

    def evaluate(
        intercepts: np.ndarray, slopes: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        integral, moments, hessians = _aggregate_dual_terms(
            cells, sources, intercepts, _linear_predictor(traits, slopes), traits, cap
        )
        slope_grad = moments[:, 1:].sum(0) + penalty * slopes
        fixed_term = moments[~free, 1:].sum(0) @ slopes
        objective = (
            integral[free].sum()
            + fixed_term
            - target[free] @ intercepts[free]
            + penalty * slopes @ slopes / 2
        )
        return objective, moments[free, 0] - target[free], slope_grad, hessians[free]

    def max_residual() -> float:
        return max(
            np.abs(intercept_grad / target[free]).max(),
            np.abs(slope_grad).max() / target.sum(),
        )

    objective, intercept_grad, slope_grad, hessians = evaluate(intercepts, slopes)
    for _ in range(_MAX_STEPS):
        if max_residual() < _TOLERANCE:
            break
        # The intercept block of the Hessian is diagonal, so only its Schur complement system in the slopes is solved.
        diagonal = hessians[:, 0, 0] + 1e-3 * np.abs(intercept_grad) + 1e-12
        cross = hessians[:, 0, 1:]
        schur = (
            hessians[:, 1:, 1:].sum(0)
            + penalty * np.eye(num_features)
            - cross.T @ (cross / diagonal[:, None])
        )
        slope_step = np.linalg.solve(
            schur, cross.T @ (intercept_grad / diagonal) - slope_grad
        )
        intercept_step = np.zeros(len(sources))
        intercept_step[free] = -(intercept_grad + cross @ slope_step) / diagonal
        step_size = min(
            1, 2 / max(np.abs(intercept_step).max(), np.abs(slope_step).max())
        )
        while (
            trial := evaluate(
                intercepts + step_size * intercept_step, slopes + step_size * slope_step
            )
        )[0] > objective:
            if (step_size := step_size / 2) < 1e-6:
                break
        if trial[0] > objective:
            break
        intercepts, slopes = (
            intercepts + step_size * intercept_step,
            slopes + step_size * slope_step,
        )
        objective, intercept_grad, slope_grad, hessians = trial
    if not max_residual() < _MAX_ACCEPTABLE_RESIDUAL:
        raise ConvergenceError(f"the rates still miss a target by {max_residual():.2%}")
    return intercepts, slopes


def _aggregate_dual_terms(
    cells: DataFrame,
    sources: list[Source],
    intercepts: np.ndarray,
    log_rate: Column,
    traits: list[Column],
    cap: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word-weighted sums per source of the rate's integral and its first and second moments in (1, *traits)."""
    rate = least(exp(log_rate), lit(float(cap)))
    log_excess = greatest(log_rate - math.log(cap), lit(0.0))
    derivative = when(log_excess > 0, 0.0).otherwise(rate)
    regressors = [lit(1.0), *traits]
    summands = [
        rate + cap * log_excess,
        *(rate * x for x in regressors),
        *(derivative * a * b for a in regressors for b in regressors),
    ]
    rows = (
        _with_source_values(cells, sources, number=range(len(sources)), term=intercepts)
        .groupBy("number")
        .agg(*(F.sum(col("words") * summand) for summand in summands))
        .collect()
    )
    sums = np.array(sorted(rows))
    return (
        sums[:, 1],
        sums[:, 2 : 2 + len(regressors)],
        sums[:, 2 + len(regressors) :].reshape(-1, len(regressors), len(regressors)),
    )


def _with_copy_counts(doc_rates: DataFrame) -> DataFrame:
    """Round rates to copy counts within buckets of a few thousand documents, to avoid skew from large sources."""
    output_fields = [
        field for field in doc_rates.schema if field.name not in ("lot", "draw")
    ]
    schema = ", ".join(
        [
            *(
                f"{field.name} {field.dataType.simpleString()}"
                for field in output_fields
            ),
            "copies int",
        ]
    )

    def round_bucket(bucket: pa.Table) -> pa.Table:
        # Rates come from floating-point sums, so their last digits may differ between runs.
        rate = bucket["rate"].to_numpy().round(6)
        copies = round_rates(rate, bucket["size"].to_numpy(), bucket["draw"].to_numpy())
        bucket = bucket.set_column(
            bucket.schema.get_field_index("rate"), "rate", pa.array(rate)
        )
        return bucket.drop_columns(["lot", "draw"]).append_column(
            "copies", pa.array(copies, pa.int32())
        )

    return doc_rates.groupBy("source", "lot").applyInArrow(round_bucket, schema)


def round_rates(rate: np.ndarray, size: np.ndarray, uniform: np.ndarray) -> np.ndarray:
    """Round each rate up or down, keeping the sampled word count within half a document of its expected value.

    Documents are ordered by Pareto sampling, so the probability of rounding up is roughly the fractional part of
    the rate. Each document is rounded up if it fits in the remaining word budget.
    """
    copies = np.floor(rate) * (size > 0)
    fraction = (rate - copies) * (size > 0)
    candidates = np.flatnonzero(fraction > 0)
    odds_ratio = (
        uniform[candidates]
        / (1 - uniform[candidates])
        * (1 - fraction[candidates])
        / fraction[candidates]
    )
    words_left = round(math.fsum(fraction * size))
    skipped = []
    for row in candidates[np.argsort(odds_ratio)]:
        if size[row] <= words_left:
            copies[row] += 1
            words_left -= size[row]
        else:
            skipped.append(row)
    if (
        skipped
        and size[smallest := min(skipped, key=size.__getitem__)] < 2 * words_left
    ):
        copies[smallest] += 1
    return copies.astype(np.int32)
