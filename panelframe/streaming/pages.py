"""Continuous ingest of fetched pages into the wide panel.

Pages arrive as files of (page_id, request, fetched_at, status, body).  Each
micro-batch parses its good pages; records of the five core measures with a
value compete per (area, year, indicator), and the record on the latest
fetch wins (ties by the larger page id).  The winner per key is kept as a
stateful streaming aggregate and merged into a long current-values table;
the wide panel is that table pivoted by indicator.  Bad pages give no
records, so they never stop the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe import presets
from panelframe.sources.api_pages import page_records
from panelframe.sources.sinks import read_current, table_folder
from panelframe.sources.tables import read_table, table_path
from panelframe.streaming.current_values import file_stream, latest_per_key, merge_batch_into

PAGE_KEYS = ["country_code", "year", "indicator"]
PAGE_ORDER = ["fetched_at", "page_id"]
PAGE_PAYLOAD = ["value", "country_name"]


def page_values(pages: DataFrame, indicators: DataFrame) -> DataFrame:
    """Core-measure records with a value and an area code, with their page's fetch time."""
    recs = page_records(pages, keep=("page_id", "fetched_at"))
    names = F.broadcast(indicators.select("indicator_code", F.col("indicator_name").alias("_indicator")))
    joined = recs.join(names, recs["indicator.id"] == F.col("indicator_code"))
    rows = joined.select(
        F.col("country.id").alias("country_code"),
        F.col("country.value").alias("country_name"),
        F.expr("try_cast(date as int)").alias("year"),
        F.col("_indicator").alias("indicator"),
        F.col("value").cast("double").alias("value"),
        "fetched_at",
        "page_id",
    )
    return rows.where(
        F.col("country_code").isNotNull()
        & F.col("year").isNotNull()
        & F.col("value").isNotNull()
        & F.col("indicator").isin(presets.CORE_INDICATORS)
    )


def wide_panel(current: DataFrame) -> DataFrame:
    """Pivot the long current-values table to one row per (area, year)."""
    wide = current.groupBy("country_code", "year").pivot("indicator", presets.CORE_INDICATORS).agg(F.first("value"))
    names = current.groupBy("country_code").agg(F.max("country_name").alias("country_name"))
    return wide.join(names, "country_code", "left").select("country_code", "country_name", "year", *presets.CORE_INDICATORS)


def stream_ingest_pages(
    spark: SparkSession,
    pages_dir: str,
    indicators: DataFrame,
    table_root: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Upsert newly fetched pages into the panel; resumable through ``checkpoint``.

    ``pages_dir`` is the folder the fetcher writes page files to; only files
    matching ``file_glob`` are read.
    """
    pages = file_stream(spark, pages_dir, file_glob, max_files_per_trigger)
    winners = latest_per_key(page_values(pages, indicators), PAGE_KEYS, PAGE_ORDER, PAGE_PAYLOAD)
    query = (
        winners.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge_batch_into(table_root, PAGE_KEYS, PAGE_ORDER, PAGE_PAYLOAD))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return wide_panel(read_current(spark, table_root))


def run_stream_ingest_pages(spark: SparkSession, root: str) -> DataFrame:
    folder = table_folder(spark, "stream_pages", root)
    return stream_ingest_pages(
        spark, table_path(root, "api_pages"), read_table(spark, root, "indicators"), f"{folder}/current", f"{folder}/checkpoint"
    )
