"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A query runs one job on the directory's tables, writes its outputs under the shared checkpoint
directory, and returns the result. Streaming jobs process all available data and then stop. Where a
query can be expressed in SQL, the equivalent DuckDB statement is defined as ``<QUERY>_SQL``.
"""
