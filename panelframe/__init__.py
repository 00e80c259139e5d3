"""Spark-native analytics for panel data: measures by entity and period.

Operators are plain functions from DataFrames to DataFrames, grouped by
purpose: ``sources`` (readers, payload parsing, sinks), ``operators``
(staging, enrichment, statistics, checks), ``plans`` (composed models,
studies and reports), ``streaming`` (incremental ingest) and ``functions``
(column expressions).
"""
