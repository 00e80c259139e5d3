"""Repair of the raw panel's area codes, and its comparison with the feed."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe import presets
from panelframe.operators.order_stats import exact_quantiles
from panelframe.operators.staging import stage_panel, to_long
from panelframe.sources.releases import PART, ReleaseFolder
from panelframe.sources.sinks import table_folder
from panelframe.sources.tables import read_areas, read_observations, read_raw_panel, read_table
from panelframe.streaming.current_values import OBS_KEYS, OBS_ORDER, OBS_PAYLOAD, latest_per_key, usable_observations

log = logging.getLogger(__name__)

REPAIRED, QUARANTINE, DIFFERENCES = "repaired_panel", "quarantined_rows", "source_differences"
VALUE_KEYS = ["country_code", "year", "measure"]


def _folded(text: str) -> Column:
    """Text without outer spaces and case; in upper case, since some letters have two lower-case forms."""
    return F.upper(F.trim(text))


def match_areas(pairs: DataFrame, areas: DataFrame) -> DataFrame:
    """The area of each (country_code, country_name), by the first rule that leads to exactly one.

    Rules: the code as it stands ('exact'), the code without outer spaces and case
    ('normalised'), and the name without them ('name').  Adds ``area_code`` and ``match``,
    NULL and 'none' where no rule decides.
    """
    out, found = pairs, []
    rules = [("exact", F.col("country_code"), F.col("area_code")), ("normalised", _folded("country_code"), _folded("area_code")), ("name", _folded("country_name"), _folded("area_name"))]
    for rule, given, catalogued in rules:
        unique = areas.where(catalogued.isNotNull()).groupBy(catalogued.alias(f"_{rule}_key")).agg(F.min("area_code").alias(f"_{rule}"), F.max("area_code").alias("_last"))
        unique = unique.where(F.col(f"_{rule}") == F.col("_last")).drop("_last")
        out = out.join(unique, given == F.col(f"_{rule}_key"), "left")
        found.append(F.col(f"_{rule}"))
    match = F.when(found[0].isNotNull(), "exact").when(found[1].isNotNull(), "normalised").when(found[2].isNotNull(), "name").otherwise("none")
    return out.select(*pairs.columns, F.coalesce(*found).alias("area_code"), match.alias("match"))


def repair_area_codes(raw: DataFrame, areas: DataFrame, tables: ReleaseFolder) -> DataFrame:
    """Place every row of the raw panel in the area catalogue, and publish the result as two tables.

    ``repaired_panel`` has the placed rows with the catalogue's code as ``country_code`` and the
    code as loaded in ``loaded_code``; ``quarantined_rows`` has the others.  Both switch together.
    Codes are matched once for each code and name.  Returns every row as loaded, with ``area_code``
    and ``match``, and logs the number of rows for each match.
    """
    measures = presets.RAW_MEASURES
    matched = match_areas(raw.select("country_code", "country_name").distinct(), areas).select(F.struct("country_code", "country_name").alias("pair"), "area_code", "match")
    same = F.col("country_code").eqNullSafe(F.col("pair.country_code")) & F.col("country_name").eqNullSafe(F.col("pair.country_name"))
    rows = raw.join(matched, same).select(
        F.coalesce("area_code", "country_code").alias("country_code"), "country_name", "year", *measures, F.col("country_code").alias("loaded_code"), "match",
        F.when(F.col("area_code").isNull(), 0).otherwise(1).alias(PART),
    )
    written = tables.write_parts(rows, REPAIRED)
    tables.publish({(name, 0): written[part] for part, name in enumerate((QUARANTINE, REPAIRED)) if part in written})
    found = [tables.spark.read.schema(rows.drop(PART).schema).parquet(f"{tables.folder}/{path}") for path in written.values()]
    placed = found[0].unionByName(found[1]) if len(found) == 2 else (found or [rows.drop(PART)])[0]
    counts = {r["match"]: r["count"] for r in placed.groupBy("match").count().collect()}  # four rows
    log.info("rows by match: %s", counts)
    return placed.select(F.col("loaded_code").alias("country_code"), "country_name", "year", *measures, F.when(F.col("match") != "none", F.col("country_code")).alias("area_code"), "match")


def compare_sources(staged: DataFrame, current: DataFrame) -> DataFrame:
    """Values of the panel and of the feed side by side, by area, year and measure (in the feed's names)."""
    names = {staged_name: raw_name for raw_name, staged_name in presets.STAGED_NAMES.items()}
    panel = to_long(staged.withColumnsRenamed(names), ["country_code", "year"], presets.RAW_MEASURES, value="panel_value")
    feed = current.where(F.col("indicator").isin(presets.RAW_MEASURES)).select("country_code", "year", F.col("indicator").alias("measure"), F.col("value").alias("feed_value"))
    return panel.join(feed, VALUE_KEYS, "full")


def reconcile_sources(staged: DataFrame, current: DataFrame, tables: ReleaseFolder, tolerance: float = 0.01) -> DataFrame:
    """Per measure and year, how many values the panel and the feed share, lack or state differently.

    Values differ if they are more than ``tolerance`` apart, the precision of the load.  Every
    differing or one-sided value is published as the table ``source_differences``.
    ``median_diff_pct`` is the exact median difference in percent of the feed's values.
    """
    panel, feed = F.col("panel_value"), F.col("feed_value")
    differs = F.coalesce(F.abs(panel - feed) > tolerance, F.lit(False))
    notable = (panel.isNull() | feed.isNull() | differs).cast("int").alias(PART)
    written = tables.write_parts(compare_sources(staged, current).select(*VALUE_KEYS, "panel_value", "feed_value", notable), DIFFERENCES)
    if 1 in written:
        tables.publish({(DIFFERENCES, 0): written[1]})
    schema = "country_code string, year int, measure string, panel_value double, feed_value double"
    pairs = tables.spark.read.schema(schema).parquet(*[f"{tables.folder}/{p}" for p in written.values()]) if written else tables.spark.createDataFrame([], schema)
    counts = pairs.groupBy("measure", "year").agg(
        F.count_if(panel.isNotNull() & feed.isNotNull()).alias("n_both"),
        F.count_if(feed.isNull()).alias("n_panel_only"),
        F.count_if(panel.isNull()).alias("n_feed_only"),
        F.count_if(differs).alias("n_differing"),
    )
    gaps = pairs.where(feed != 0).select("measure", "year", (F.abs(panel - feed) / F.abs(feed) * 100).alias("gap"))
    medians = exact_quantiles(gaps, ["measure", "year"], "gap", [0.5], ["median_diff_pct"]).drop("n")
    return counts.join(medians, ["measure", "year"], "left")


def run_repair_area_codes(spark: SparkSession, root: str) -> DataFrame:
    """Repair the codes of the raw panel under ``root``; see ``repair_area_codes``."""
    raw = read_table(spark, root, "economic_indicators").select("country_code", "country_name", "year", *presets.RAW_MEASURES)
    return repair_area_codes(raw, read_areas(spark, root), ReleaseFolder(spark, table_folder(spark, "repair", root)))


def run_reconcile_sources(spark: SparkSession, root: str) -> DataFrame:
    """Compare the raw panel under ``root`` with its feed; see ``reconcile_sources``."""
    current = latest_per_key(usable_observations(read_observations(spark, root)), OBS_KEYS, OBS_ORDER, OBS_PAYLOAD)
    return reconcile_sources(stage_panel(read_raw_panel(spark, root)), current, ReleaseFolder(spark, table_folder(spark, "reconciliation", root)))
