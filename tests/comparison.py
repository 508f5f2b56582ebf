"""Compare Spark job output with DuckDB reference results computed from the same tables."""

from __future__ import annotations

import json
import math
import os

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spokeflow.sources.tables import SCHEMAS, table_path

JSON_COLUMNS = {"stage_json", "feature"}


def _register_spark_function(
    connection: duckdb.DuckDBPyConnection, spark: SparkSession, name: str
) -> None:
    def evaluate_in_spark(values):
        return (
            spark.createDataFrame(pa.table({"x": values}))
            .selectExpr(f"{name}(x)")
            .toArrow()
            .column(0)
        )

    connection.create_function(
        f"spark_{name}", evaluate_in_spark, ["DOUBLE"], "DOUBLE", type="arrow"
    )
    connection.execute(f"CREATE MACRO {name}(x) AS spark_{name}(x)")


def run_sql(sql: str, data_dir: str, spark: SparkSession | None = None) -> pa.Table:
    """Run `sql` in DuckDB. If given, `spark` evaluates `tan`, `cos` and `ln`, whose last bit is platform-dependent."""
    with duckdb.connect() as connection:
        for name in ("tan", "cos", "ln") if spark else ():
            _register_spark_function(connection, spark, name)
        for name in SCHEMAS:
            path = table_path(data_dir, name)
            if os.path.exists(path):
                file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        return connection.sql(sql).to_arrow_table()


def _normalize_rows(table: pa.Table) -> list[tuple]:
    """Return rows in a deterministic order, with naive UTC timestamps and normalized JSON formatting."""
    columns = []
    for name, column in zip(table.column_names, table.columns):
        values = (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()
        columns.append(
            [json.dumps(json.loads(text)) for text in values]
            if name in JSON_COLUMNS
            else values
        )

    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
        ]

    return sorted(zip(*columns), key=sort_key)


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _normalize_type(data_type: pa.DataType) -> str:
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    actual_rows = _normalize_rows(actual)
    expected_rows = _normalize_rows(expected)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not all(map(_values_match, *pair))
    ]
    assert (
        not mismatches
    ), f"{len(actual_rows)} rows for {len(expected_rows)}; first difference: {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    assert_tables_equal(result.toArrow(), run_sql(sql, data_dir))
