"""Batch jobs: each takes a SparkSession and a source data directory, and returns a DataFrame.

Jobs that write output also take a ``target`` directory. The ``*_sql`` modules hold DuckDB SQL
reference implementations of the corresponding jobs, which the tests compare against.
"""
