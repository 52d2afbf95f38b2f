"""Predefined queries over a folder of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write
files use a new folder under ``spark.checkpoint.dir``. The ``*_sql`` modules provide reference
implementations in plain DuckDB SQL, and the tests check that both give the same results.
"""
