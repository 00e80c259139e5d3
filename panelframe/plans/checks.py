"""The declared data checks of the panel's models, and the model build that runs them.

Checks run on the raw, staged, enriched and mart tables.  ``build_models``
materializes the models once (as table files under a run folder), then runs
every check over the written tables, so each model is computed exactly once
however many checks read it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe import presets
from panelframe.operators import quality as Q
from panelframe.operators.contracts import ENRICHED_V1, ENRICHED_V2, contract_report, enforce_contract
from panelframe.operators.staging import stage_panel
from panelframe.plans import models
from panelframe.sources.sinks import job_folder, write_parquet
from panelframe.sources.tables import read_areas, read_cohort_codes, read_observations, read_raw_panel, read_table

log = logging.getLogger(__name__)

YEAR_RANGE = (presets.PANEL_FIRST_YEAR, presets.PANEL_LAST_YEAR)
LAST_YEAR_RANGE = (2020, 2024)


def null_violations(raw: DataFrame) -> DataFrame:
    return Q.not_null_violations(raw, ["country_code", "year"], ["country_code", "country_name", "year"])


def duplicate_keys(raw: DataFrame) -> DataFrame:
    return Q.duplicate_keys(raw, ["country_code", "year"])


def accepted_code_violations(staged: DataFrame, areas: DataFrame) -> DataFrame:
    accepted = areas.where(~F.col("is_aggregate"))
    return Q.accepted_values_violations(staged, "country_code", accepted, "area_code").select("country_code", "year")


def range_violations(raw: DataFrame, enriched: DataFrame, summary: DataFrame) -> DataFrame:
    carry = ["country_code", "year"]
    parts = [
        Q.range_violations(raw, "year", YEAR_RANGE[0], YEAR_RANGE[1], "year_range", carry),
        Q.range_violations(raw, "gdp_current_usd", 0, None, "gdp_positive", carry, strictly_above=True),
        Q.range_violations(enriched, "economic_health_score", 0, 100, "score_range", carry),
        Q.range_violations(
            summary.withColumn("year", F.lit(None).cast("int")), "last_year", LAST_YEAR_RANGE[0], LAST_YEAR_RANGE[1], "last_year_range", carry
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_ratio_check(raw: DataFrame) -> DataFrame:
    return Q.distinct_ratio(raw, "country_code", 0.03, 0.15)


def freshness_check(summary: DataFrame) -> DataFrame:
    return Q.max_between(summary, "last_year", LAST_YEAR_RANGE[0], LAST_YEAR_RANGE[1], "max_last_year")


def orphan_codes(raw: DataFrame, observations: DataFrame, members: DataFrame, areas: DataFrame) -> DataFrame:
    return Q.orphan_codes(
        {
            "economic_indicators": raw.select(F.col("country_code").alias("code")),
            "observations": observations.select(F.col("country.id").alias("code")),
            "cohort_members": members.select(F.col("area_code").alias("code")),
        },
        areas,
    )


def custom_assertions(enriched: DataFrame) -> DataFrame:
    score = F.col("economic_health_score")
    return Q.assertion_violations(
        enriched,
        {
            "health_score_bounds": (score < 0) | (score > 100),
            "cohort_gdp_not_null": F.col("is_cohort") & F.col("gdp_usd").isNull(),
        },
        ["country_code", "year"],
    )


def contract_check(enriched: DataFrame) -> DataFrame:
    return contract_report(enriched, ENRICHED_V2)


def declared_checks(
    raw: DataFrame, staged: DataFrame, enriched: DataFrame, summary: DataFrame, trend: DataFrame, areas: DataFrame
) -> list[Q.Check | Q.RowChecks]:
    """All checks of the models; those of single rows share one scan per table."""
    c = F.col
    score = c("economic_health_score")
    dup_codes = summary.groupBy("country_code").count().where(c("count") > 1)
    trend_years = trend.select(c("year").alias("last_year")).distinct()
    year_dups = trend.where(c("year").isNotNull()).groupBy("year").count().where(c("count") > 1)
    return [
        Q.RowChecks(raw, {
            "source_code_not_null": c("country_code").isNull(),
            "source_year_not_null": c("year").isNull(),
            "source_year_range": ~c("year").between(*YEAR_RANGE),
            "source_gdp_positive": c("gdp_current_usd") <= 0,
        }),
        Q.RowChecks(staged, {"staged_not_null": c("country_code").isNull() | c("year").isNull() | c("gdp_usd").isNull()}),
        Q.RowChecks(enriched, {
            "score_bounds": ~score.between(0, 100),
            "cohort_gdp_not_null": c("is_cohort") & c("gdp_usd").isNull(),
        }),
        Q.RowChecks(summary, {
            "summary_latest_score_not_null": c("latest_health_score").isNull(),
            "summary_tier_accepted": ~F.coalesce(c("performance_tier").isin(Q.accepted_tiers()), F.lit(False)),
            "summary_last_year_range": ~c("last_year").between(*LAST_YEAR_RANGE),
        }),
        Q.Check("staged_code_accepted", "error", accepted_code_violations(staged, areas)),
        Q.Check("summary_code_unique", "error", dup_codes),
        Q.Check("summary_last_year_in_trend", "error", summary.where(c("last_year").isNotNull()).join(trend_years, "last_year", "left_anti")),
        Q.Check("trend_year_unique_not_null", "error", trend.where(c("year").isNull()).select("year").unionByName(year_dups.select("year"))),
        Q.Check("source_code_distinct_ratio", "warn", distinct_ratio_check(raw)),
        Q.Check("summary_freshness", "warn", freshness_check(summary)),
    ]


def checks_from_tables(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw_panel(spark, root)
    staged = stage_panel(raw)
    enriched = models.enrich_panel(staged, read_cohort_codes(spark, root))
    summary = models.entity_summary(enriched)
    trend = models.global_trend(enriched)
    return Q.run_checks(declared_checks(raw, staged, enriched, summary, trend, read_areas(spark, root)))


def build_models(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Build staged, enriched (both versions) and mart tables, then run every check.

    The staged panel is published as the temp view ``stg_economic_indicators``;
    the enriched panel, summary, trend and cohort comparison are written as
    Parquet tables.  The version 2 contract is enforced on the enriched
    panel: a wrong column, a repeated key or a NULL code, year or flag stops
    the build.  Rows without a name are counted in a report beside it.  A failing check never stops the others;
    the overall status is logged as the build's alert.
    """
    folder = folder or job_folder(spark, "models")
    raw = read_raw_panel(spark, root)
    staged = stage_panel(raw)
    write_parquet(staged, f"{folder}/stg_economic_indicators")
    staged_t = spark.read.parquet(f"{folder}/stg_economic_indicators")
    staged_t.createOrReplaceTempView("stg_economic_indicators")

    enriched = models.enrich_panel(staged_t, read_cohort_codes(spark, root), version=2, enforce="keys")
    write_parquet(enriched, f"{folder}/int_country_metrics_v2")
    enriched_t = spark.read.parquet(f"{folder}/int_country_metrics_v2")
    write_parquet(enforce_contract(enriched_t.drop("gdp_per_capita_growth_pct"), ENRICHED_V1, data_checks=False), f"{folder}/int_country_metrics_v1")
    write_parquet(contract_report(enriched_t, ENRICHED_V2), f"{folder}/int_country_metrics_v2_contract")

    write_parquet(models.entity_summary(enriched_t), f"{folder}/mart_country_summary")
    write_parquet(models.global_trend(enriched_t), f"{folder}/mart_global_trend")
    write_parquet(models.cohort_comparison(enriched_t), f"{folder}/mart_cohort_comparison")
    summary_t = spark.read.parquet(f"{folder}/mart_country_summary")
    trend_t = spark.read.parquet(f"{folder}/mart_global_trend")

    results = Q.run_checks(declared_checks(raw, staged_t, enriched_t, summary_t, trend_t, read_areas(spark, root)))
    write_parquet(results, f"{folder}/check_results")
    results_t = spark.read.parquet(f"{folder}/check_results")
    overall = results_t.where(F.col("check_name") == "overall").select("status", "failures").first()
    if overall is not None and overall["status"] != "pass":
        log.warning("model build checks: %s (%s failing checks)", overall["status"], overall["failures"])
    else:
        log.info("model build checks: pass")
    return results_t


# ---------------------------------------------------------------------------
# Jobs over a warehouse root


def run_null_violations(spark: SparkSession, root: str) -> DataFrame:
    return null_violations(read_raw_panel(spark, root))


def run_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_keys(read_table(spark, root, "economic_indicators"))


def run_accepted_code_violations(spark: SparkSession, root: str) -> DataFrame:
    return accepted_code_violations(stage_panel(read_raw_panel(spark, root)), read_areas(spark, root))


def run_range_violations(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw_panel(spark, root)
    enriched = models.enriched_from_tables(spark, root)
    return range_violations(raw, enriched, models.entity_summary(enriched))


def run_distinct_ratio_check(spark: SparkSession, root: str) -> DataFrame:
    return distinct_ratio_check(read_raw_panel(spark, root))


def run_freshness_check(spark: SparkSession, root: str) -> DataFrame:
    return freshness_check(models.run_entity_summary(spark, root))


def run_orphan_codes(spark: SparkSession, root: str) -> DataFrame:
    return orphan_codes(
        read_raw_panel(spark, root),
        read_observations(spark, root),
        read_table(spark, root, "cohort_members"),
        read_areas(spark, root),
    )


def run_custom_assertions(spark: SparkSession, root: str) -> DataFrame:
    return custom_assertions(models.enriched_from_tables(spark, root))


def run_contract_check(spark: SparkSession, root: str) -> DataFrame:
    return contract_check(models.enriched_from_tables(spark, root))


def run_run_checks(spark: SparkSession, root: str) -> DataFrame:
    return checks_from_tables(spark, root)


def run_build_models(spark: SparkSession, root: str) -> DataFrame:
    return build_models(spark, root)
