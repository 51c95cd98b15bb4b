"""Batch analyses that do not persist any tables.

Functions that take DataFrames contain the transformation logic. Functions that take
``(spark, data_dir)`` are query entry points over a directory of archived Parquet tables.
"""
