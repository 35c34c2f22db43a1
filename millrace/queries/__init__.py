"""Preconfigured queries that run each job against a directory of input tables.

Each query takes ``(spark, data_dir)``, where the directory contains ``NAME.parquet`` for each
table in :data:`millrace.schemas.INPUT_TABLES`. It runs the real job, including streams and
restarts, in a fresh workspace and returns the job's output. The inputs are never modified.

Where the expected result can be specified exactly, a DuckDB reference query is stored in
``NAME.sql`` next to the query's module. The tests compare the two results.
"""
