"""A full release from the landed feed: panel, models, marts and checks, published together."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelframe.operators import quality as Q
from panelframe.operators.staging import stage_panel
from panelframe.plans import models
from panelframe.plans.checks import declared_checks
from panelframe.sources.releases import ReleaseFolder
from panelframe.sources.sinks import table_folder
from panelframe.sources.tables import clean_raw_panel, cohort_codes, read_areas, read_observations, read_table
from panelframe.streaming.current_values import OBS_KEYS, OBS_ORDER, OBS_PAYLOAD, latest_per_key, usable_observations
from panelframe.streaming.history import panel_of_values

log = logging.getLogger(__name__)

PANEL, ENRICHED, SUMMARY, TREND, COMPARISON, CHECKS = "economic_indicators", "enriched_panel", "entity_summary", "global_trend", "cohort_comparison", "check_results"


class EmptyPanelError(ValueError):
    """The feed has no usable value, so nothing was replaced."""


def publish_release(tables: ReleaseFolder, observations: DataFrame, areas: DataFrame, members: DataFrame) -> DataFrame:
    """Rebuild the panel from the feed's current values, build and check all models, and publish them at once.

    Every table is written and read back before any becomes current, so readers see the
    old release until the new one is whole.  An empty panel, or one that reads back with
    another number of rows, stops the release.  A failing check is logged as a warning and
    stops nothing; its result is part of the release.  Returns the published area summary.
    """
    spark, written = tables.spark, {}

    def stored(df: DataFrame, name: str) -> DataFrame:
        written[name, 0] = path = tables.write(df, name)
        return spark.read.parquet(f"{tables.folder}/{path}")

    current = latest_per_key(usable_observations(observations), OBS_KEYS, OBS_ORDER, OBS_PAYLOAD)
    sent = Observation()
    landed = stored(panel_of_values(current, areas).observe(sent, F.count(F.lit(1)).alias("rows")), PANEL)
    rows = landed.count()
    if not rows:
        raise EmptyPanelError("the feed has no value of a core measure; the published release stays as it is")
    if rows != sent.get["rows"]:
        raise ValueError(f"the panel was written with {sent.get['rows']} rows but has {rows} on reading back")

    raw = clean_raw_panel(landed)
    staged = stage_panel(raw)
    enriched = stored(models.enrich_panel(staged, cohort_codes(members), enforce="keys"), ENRICHED)
    summary = stored(models.entity_summary(enriched), SUMMARY)
    trend = stored(models.global_trend(enriched), TREND)
    stored(models.cohort_comparison(enriched), COMPARISON)
    results = stored(Q.run_checks(declared_checks(raw, staged, enriched, summary, trend, areas)), CHECKS)
    tables.publish(written)
    overall = results.where(F.col("check_name") == "overall").select("status", "failures").first()
    log.log(logging.INFO if overall["status"] == "pass" else logging.WARNING, "release of %s rows: checks %s (%s failing)", rows, overall["status"], overall["failures"])
    return tables.read(SUMMARY)[SUMMARY]


def run_publish_release(spark: SparkSession, root: str) -> DataFrame:
    """Publish a release from the feed under ``root`` and return its area summary."""
    tables = ReleaseFolder(spark, table_folder(spark, "release", root))
    return publish_release(tables, read_observations(spark, root), read_areas(spark, root), read_table(spark, root, "cohort_members"))
