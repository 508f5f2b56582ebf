"""Jobs and reports, each a function that takes a SparkSession and a data directory and returns a DataFrame.

The data directory contains the tables listed in `spokeflow.sources.tables`. Streaming jobs process
all available input, write to a new directory under `spark.checkpoint.dir`, and return their output.
The `*_sql` modules define equivalent DuckDB queries that the tests use as a reference.
"""
