"""Batch jobs and reports on the card tables.

A report is a function ``(spark, data_dir) -> DataFrame``, where ``data_dir`` holds the input tables
as ``<name>.parquet``. Reports that can be expressed in SQL have a DuckDB reference query in the
corresponding ``*_sql`` module, and the tests compare the two results.
"""
