"""Compare named queries with their reference SQL on sample and edge-case tables, and test empty inputs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from spokeflow.plans import fleet, maps
from spokeflow.plans.catalogue import discover_queries
from tests import awkward
from tests.comparison import assert_tables_equal, run_sql
from tests.statements import SQL_BY_QUERY

QUERY_CASES = [
    (query, tables)
    for tables in ("sample_dir", "awkward_dir")
    for query in SQL_BY_QUERY
]
QUERY_CASES[QUERY_CASES.index((fleet.service_coverage, "awkward_dir"))] = (
    fleet.service_coverage,
    "awkward_town_dir",
)


@pytest.fixture(scope="session")
def awkward_town_dir(tmp_path_factory) -> str:
    """Edge-case tables without the polar service area, whose tiles the reference SQL would cross join with every hour."""
    tables = awkward.generate_tables(seed=1)
    zones = [
        zone
        for zone in tables["map_zones"]
        if all(point["lat"] != 90 for point in zone["boundary"] or ())
    ]
    return awkward.write_tables(
        tmp_path_factory.mktemp("town"), tables | {"map_zones": zones}
    )


@pytest.fixture(scope="module")
def results(spark, request):
    """Futures for the selected queries, run four at a time because planning dominates runtime on small tables."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["query"], case["tables"]): pool.submit(
                run_query, case["query"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("query", "tables"),
    QUERY_CASES,
    ids=lambda value: getattr(value, "__name__", value),
)
def test_query_matches_reference_sql(spark, results, request, query, tables):
    # One ULP of a projected coordinate is about 2 nanometres, which exceeds the comparison tolerance for ride distances.
    rounding_session = spark if query is maps.ride_traffic_map else None
    expected = run_sql(
        SQL_BY_QUERY[query], request.getfixturevalue(tables), rounding_session
    )
    assert expected.num_rows > 0
    assert_tables_equal(results[query, tables].result(), expected)


@pytest.mark.parametrize(
    "query", discover_queries().values(), ids=lambda query: query.__name__
)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_query_returns_no_rows_for_empty_tables(results, query, tables):
    assert results[query, tables].result().num_rows == 0
