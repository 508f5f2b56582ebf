"""Test the duplicate prefilter, and compare the filter audit with applying the filters sequentially."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import col, length

from spokeflow.llm.filter_audit import audit_filter_orders, count_filter_failures
from spokeflow.llm.repeats import DuplicateFilter, text_hash, with_duplicate_flags
from tests.llm.corpus import make_clean_rows, documents, make_edge_case_rows

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize(("max_bytes", "most_suspects"), [(2**20, 2200), (4096, 6000)])
def test_prefilter_prunes_most_unique_texts_and_flags_are_exact_at_any_size(
    spark, max_bytes, most_suspects
):
    docs = spark.range(51_000).select(
        col("id").alias("doc_id"), (col("id") % 50_000).cast("string").alias("text")
    )
    hashed_df = docs.select("doc_id", text_hash("text").alias("hash"))
    duplicate_filter = DuplicateFilter(hashed_df, 51_000, max_bytes)
    assert (
        2000
        < duplicate_filter.probe(hashed_df).filter("may_repeat").count()
        < most_suspects
    )
    duplicates_df = with_duplicate_flags(hashed_df, docs, duplicate_filter).filter(
        "is_duplicate"
    )
    assert sorted(row.doc_id for row in duplicates_df.collect()) == list(
        range(50_000, 51_000)
    )


def test_audit_matches_sequential_filtering_in_every_order(spark):
    rows = make_clean_rows(60) + make_edge_case_rows()
    rows += [(100 + i, row[1], None, None) for i, row in enumerate(rows[::7])]
    rows += [rows[1], (None, *rows[2][1:])]
    labels = [(i, i % 2, None if i % 3 else 1) for i in range(0, 110, 5)] + [
        (0, 1, 0),
        (999, 1, 1),
    ]
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} for column in (1, 2)
    )
    rows_with_id = [row for row in rows if row[0] is not None]
    filters = {
        "L": lambda row: row[1] is not None and len(row[1]) < 500,
        "K": lambda row: "ka" in (row[1] or ""),
        "D": lambda row: row in rows_with_id
        and any(o[0] < row[0] and (o[1] or "") == (row[1] or "") for o in rows_with_id),
    }
    expected, shapley = {}, Counter()
    for lang in {row[2] for row in rows}:
        doc_failures = [
            (row[0], {name for name, fails in filters.items() if fails(row)})
            for row in rows
            if row[2] == lang
        ]
        for order in permutations(filters):
            remaining = doc_failures
            for step, name in enumerate(order, 1):
                removed_ids, remaining = [
                    doc_id for doc_id, failed in remaining if name in failed
                ], [doc for doc in remaining if name not in doc[1]]
                failure_sets = [failed for _, failed in doc_failures if name in failed]
                removed_by_label = [
                    sum(doc_id in ids for doc_id in removed_ids)
                    for ids in (good_ids, toxic_ids)
                ]
                counts = (
                    len(remaining),
                    len(removed_ids),
                    len(failure_sets) - len(removed_ids),
                    failure_sets.count({name}),
                    *removed_by_label,
                )
                expected[lang, "".join(order), step] = counts
                shapley[lang, name] += len(removed_ids)
    failure_conditions = {"L": length("text") < 500, "K": col("text").contains("ka")}
    counts = count_filter_failures(
        documents(spark, rows),
        failure_conditions,
        col("lang"),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    actual = {row[:3]: row[3:] for row in audit_filter_orders(counts, "LKD").collect()}
    assert actual == {
        key: (*counts, shapley[key[0], key[1][key[2] - 1]])
        for key, counts in expected.items()
    }


def test_empty_input_returns_no_rows_and_duplicate_filter_codes_raise(spark):
    counts = count_filter_failures(
        documents(spark, []), {}, col("lang"), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert audit_filter_orders(counts, "E").collect() == []
    with pytest.raises(ValueError, match="letter of its own"):
        audit_filter_orders(counts, "EE")
