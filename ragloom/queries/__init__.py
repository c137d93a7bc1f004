"""Predefined queries that run each job against a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Jobs write to a fresh scratch warehouse, so the
input directory is never modified. The ``*_sql`` modules provide reference implementations in DuckDB SQL.
"""
