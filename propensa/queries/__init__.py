"""Predefined queries that run the library on a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Where the result can be expressed
in plain SQL, a reference query named ``<QUERY>_SQL`` follows the function. It runs in DuckDB over
views named after the tables, and the tests check that both return the same result.
"""
