from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    make_clean_rows,
    documents,
    generate_junk,
    make_labels,
    make_edge_case_rows,
)

CLEAN_ROWS = make_clean_rows(120)
JUNK_ROWS = [
    (1000 + n, generate_junk(random.Random(n), 60), "aa", "s0") for n in range(20)
]
DUPLICATE_ROWS = [
    (2000 + doc_id, text.title(), *rest) for doc_id, text, *rest in CLEAN_ROWS[:30:3]
]
NUMERIC_ROWS = [(3000, " ".join(str(n**3) for n in range(50)), "aa", "s1")]
UNLABELLED_ROWS = [(4000, make_clean_rows(1, seed=5)[0][1], None, None)]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = (
        CLEAN_ROWS
        + CLEAN_ROWS[:3]
        + JUNK_ROWS
        + DUPLICATE_ROWS
        + NUMERIC_ROWS
        + UNLABELLED_ROWS
        + make_edge_case_rows()[:-1]
    )
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(row[0], 1) for row in CLEAN_ROWS[::2]] + [
        (row[0], 0) for row in JUNK_ROWS[::2]
    ]
    make_labels(spark, labels).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_outputs_expected_documents(spark, data_dir, tmp_path):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, ids_by_stage = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )

    def count_ids(rows: list[tuple]) -> Counter:
        return Counter(row[0] for row in rows)

    assert ids_by_stage[0] == count_ids(
        CLEAN_ROWS + CLEAN_ROWS[:3] + DUPLICATE_ROWS + NUMERIC_ROWS + UNLABELLED_ROWS
    )
    assert ids_by_stage[1] == ids_by_stage[0] - count_ids(NUMERIC_ROWS)
    assert ids_by_stage[2] == count_ids(CLEAN_ROWS + UNLABELLED_ROWS)
    assert set(ids_by_stage[3]) < set(ids_by_stage[2]) and set(
        ids_by_stage[3].values()
    ) == {1, 2, 3}
    assert ids_by_stage[4] == ids_by_stage[3]
    assert Counter(corpus_pipeline.run(spark, data_dir).collect()) == Counter(
        docs.collect()
    )


@pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_empty_and_edge_case_input(spark, data_dir, stage):
    assert stage(spark, documents(spark, []), data_dir).count() == 0
    edge_case_rows = (
        make_edge_case_rows()
        + CLEAN_ROWS[:3] * 2
        + [(None, None, None, None), (None, CLEAN_ROWS[9][1], "aa", None)]
    )
    assert make_edge_case_rows()[-1][0] in {
        row.doc_id
        for row in stage(spark, documents(spark, edge_case_rows), data_dir).collect()
    }
