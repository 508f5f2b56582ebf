from __future__ import annotations

from collections import Counter

import pytest

from spokeflow.operators.components import connected_components
from spokeflow.operators.skew import salted_join


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    edge_cases = [(1, 1), (1, 1), (1, None), (None, 2), (7, 3)]
    skewed_df = spark.createDataFrame(
        [(0, row_id) for row_id in range(300)] + edge_cases, "key long, id long"
    )
    lookup_df = spark.createDataFrame(
        [(0, "hot"), (1, None), (None, "null"), (9, "unused")], "key long, value string"
    )
    salted_df = salted_join(skewed_df, lookup_df, "key", "id", how)
    unsalted_df = skewed_df.join(lookup_df, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert Counter(salted_df.collect()) == Counter(unsalted_df.collect())


def test_star_graph_centered_on_largest_node_is_one_component(spark):
    components_df = connected_components(
        spark.range(500).selectExpr("id AS a", "500L AS b")
    )
    assert sorted(components_df.collect()) == [(node, 0) for node in range(1, 501)]
