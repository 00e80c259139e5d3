"""Readers for the Parquet tables of an indicator warehouse folder.

Each table is one Parquet file or folder named ``<name>.parquet`` under a
root path.  Readers select only the columns the operators use, so the scan's
``ReadSchema`` stays narrow and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe import presets
from panelframe.functions.columns import nan_to_null


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_raw_panel(spark: SparkSession, root: str) -> DataFrame:
    """The raw wide panel with NaN measures turned into NULL."""
    raw = read_table(spark, root, "economic_indicators")
    return clean_raw_panel(raw)


def clean_raw_panel(raw: DataFrame) -> DataFrame:
    return raw.select(
        "country_code",
        "country_name",
        "year",
        *[nan_to_null(m).alias(m) for m in presets.RAW_MEASURES],
    )


def read_cohort_codes(spark: SparkSession, root: str, cohort: str = presets.FOCUS_COHORT) -> DataFrame:
    """Distinct area codes listed under one cohort."""
    return cohort_codes(read_table(spark, root, "cohort_members"), cohort)


def cohort_codes(members: DataFrame, cohort: str = presets.FOCUS_COHORT) -> DataFrame:
    return members.where(F.col("cohort") == cohort).select("area_code").distinct()


def read_observations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "observations")


def read_areas(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "areas")
