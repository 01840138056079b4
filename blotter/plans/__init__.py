"""Predefined jobs over a data directory. Each takes `(spark, data_dir)` and returns its result as a DataFrame.

Jobs that write data also take an `output` directory, which defaults to a new one in the shared workspace.
Most modules have a companion `_sql` module with equivalent DuckDB queries that the tests use as a reference.
"""
