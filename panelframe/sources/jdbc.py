"""Parallel reads of the raw panel from a relational database.

The read is split into ``num_partitions`` ranges of the partition column;
the bounds only set the range stride, they do not filter rows, so rows
outside [lower, upper] land in the first or last range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    column: str = "year",
    lower: int = 2000,
    upper: int = 2023,
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    return spark.read.jdbc(
        url=url,
        table=table,
        column=column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=num_partitions,
        properties=properties or {},
    )
