"""Predefined jobs over the telecom service's tables.

Each job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that
write tables, models or reports also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module holds DuckDB SQL reference queries for the module
of the same base name, which the tests use to verify the Spark results.
"""
