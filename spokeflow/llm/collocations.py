"""Collocation mining: find phrases that occur far more often than their parts would co-occur by chance."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    log2,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from spokeflow.llm.phrase_counts import count_frequent_phrases
from spokeflow.operators.ranking import with_row_number, top_n_per_group
from spokeflow.operators.skew import NUM_SALTS, salted_join
from spokeflow.sources.workspace import IterationCheckpointer, materialize

_BANDS_PER_DOUBLING = 8


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    limit: int = 2000,
    coverage_percent: int = 100,
) -> DataFrame:
    """Return each language's top `limit` collocations in `text`. See `count_frequent_phrases` and `rank_phrases`."""
    return rank_phrases(
        count_frequent_phrases(docs, min_count, max_words), limit, coverage_percent
    )


def rank_phrases(
    counts: DataFrame, limit: int, coverage_percent: int = 100
) -> DataFrame:
    """Return `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` and `score` for the top phrases of two or more words.

    `a` is the phrase count and `n` is the language's total word count. Each two-way split, with part counts `l` and
    `r`, scores floor(1000 a n / (l r)) in exact arithmetic. The lowest-scoring split is used, with ties going to the
    first. Phrases are ranked by that score, then by `a`, then in byte order.

    A phrase is excluded if a longer phrase contains it and has at least `coverage_percent` of its count.
    `left_extensions` and `right_extensions` count the distinct words that extend it to a frequent phrase on each side.
    """
    keyed_df = counts.select(struct("lang", "phrase").alias("key"), "count")
    counts, metrics = IterationCheckpointer(counts.sparkSession, "phrases").store(
        keyed_df, count=count("*")
    )
    candidates = counts.select(
        "key", col("count").alias("a"), split("key.phrase", " ").alias("words")
    )
    candidates = candidates.filter("size(words) > 1")
    is_covered = 100 * col("most_extended") >= coverage_percent * col("a")
    scored_df = (
        _find_weakest_splits(candidates, counts)
        .join(_find_extensions(candidates), "key", "left")
        .filter(~coalesce(is_covered, lit(False)))
        .select(
            "key.*", "a", "l", "r", "n", "score", "left_extensions", "right_extensions"
        )
        .fillna(0)
    )
    # Avoid sorting a whole language in one task: take the top N per salt, then number those rows by score band.
    salt = pmod(
        xxhash64("phrase"),
        lit(NUM_SALTS + math.isqrt(metrics["count"] // max(limit, 1))),
    )
    sort_keys = [desc("score"), desc("a"), "phrase"]
    score_band = -floor(_BANDS_PER_DOUBLING * log2(col("score") + 1))
    top_per_salt_df = materialize(
        top_n_per_group(
            scored_df.withColumn("lot", salt), ["lang", "lot"], sort_keys, limit, "rank"
        )
    )
    ranked_df = with_row_number(
        top_per_salt_df, ["lang"], score_band, sort_keys, "rank"
    ).filter(col("rank") <= limit)
    return ranked_df.select("lang", col("rank").cast("long"), *scored_df.columns[1:])


def _subphrase_key(start: Column | int, length: Column | int) -> Column:
    """Return the (`lang`, `phrase`) join key for a slice of a candidate's words."""
    return struct(
        "key.lang", array_join(F.slice("words", start, length), " ").alias("phrase")
    )


def _find_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Find each phrase's lowest-scoring split. The single lookup join is salted because common words cause skew."""
    num_words = size("words")
    split_pos = col("cut")
    # A positive position selects the words before the split, a negative one the words after it, and 0 the empty phrase.
    part_key = when(split_pos >= 0, _subphrase_key(1, split_pos)).otherwise(
        _subphrase_key(1 - split_pos, num_words)
    )
    parts_df = candidates.select(
        "*", explode(sequence(1 - num_words, num_words - 1)).alias("cut")
    )
    parts_df = parts_df.select("key", "a", "cut", part_key.alias("part"))
    count_map = col("count_of")
    part_counts_df = (
        salted_join(parts_df, counts.toDF("part", "count"), "part", "key")
        .groupBy("key", "a")
        .agg(
            map_from_entries(collect_list(struct("cut", "count"))).alias("count_of"),
            F.max("cut").alias("cuts"),
        )
    )

    def score_split(pos: Column) -> Column:
        a, n, left, right = (
            value.cast("decimal(19, 0)")
            for value in (col("a"), count_map[0], count_map[pos], count_map[-pos])
        )
        score = call_function("div", a * n * 1000, left * right)
        return struct(
            score.alias("score"),
            pos.alias("cut"),
            count_map[pos].alias("l"),
            count_map[-pos].alias("r"),
        )

    weakest_split = array_min(transform(sequence(lit(1), "cuts"), score_split))
    return part_counts_df.withColumn("weakest", weakest_split).select(
        "key", "a", count_map[0].alias("n"), "weakest.*"
    )


def _find_extensions(candidates: DataFrame) -> DataFrame:
    """Aggregate each phrase's one-word extensions. These suffice, as extending a phrase never raises its count."""
    sub_length = size("words") - 1
    subphrases_df = candidates.select(
        "a",
        posexplode(
            array(_subphrase_key(2, sub_length), _subphrase_key(1, sub_length))
        ).alias("side", "key"),
    )
    return subphrases_df.groupBy("key").agg(
        F.max("a").alias("most_extended"),
        count_if(col("side") == 0).alias("left_extensions"),
        count_if(col("side") == 1).alias("right_extensions"),
    )
