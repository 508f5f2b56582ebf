"""Compare corpus queries with their SQL equivalents on the sample and edge-case tables."""

from __future__ import annotations

import duckdb
import pytest

from spokeflow.llm import queries, queries_sql
from tests.comparison import assert_tables_equal

SQL_BY_QUERY = {
    queries.top_collocations: queries_sql.COLLOCATIONS_SQL,
    queries.minhash_classes: queries_sql.JACCARD_CLASSES_SQL,
    queries.filter_interactions: queries_sql.FILTER_ORDERS_SQL,
}


@pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for name in ("documents", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert expected.num_rows > 0
    assert_tables_equal(query(spark, data_dir).toArrow(), expected)
