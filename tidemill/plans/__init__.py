"""Batch jobs, one module per subject area.

Each module defines DataFrame transformations, followed by queries that take ``(spark, folder)`` and apply them to
the Parquet tables in that folder. A companion ``*_sql`` module provides DuckDB SQL equivalents of the exact queries.
"""
