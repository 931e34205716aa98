"""Predefined analyses, one module per domain.

A function that takes ``(spark, data_dir)`` is a query: it loads its inputs from a directory of Parquet tables and
returns the result. The other functions take DataFrames and are shared with the runnable jobs. If a query can be
expressed in SQL, the matching ``_sql`` module contains the DuckDB equivalent, and the tests compare their results.
"""
