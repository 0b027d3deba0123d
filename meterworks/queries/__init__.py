"""Predefined queries that run each job against a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that persist data write to
a new directory under ``spark.checkpoint.dir`` and return the output read back from it.
Each module has a companion ``*_sql`` module with the equivalent DuckDB SQL, used by the tests.
"""
