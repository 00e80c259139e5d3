"""Named measures and metrics over the marts, as aggregate columns.

A measure is a named aggregate ``Column``; a metric is a measure evaluated
at some grain.  Ratio metrics divide after grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe import presets
from panelframe.plans import models
from panelframe.sources.tables import read_areas

HIGH = presets.TIER_LABELS[0]


def entity_measure_columns() -> dict[str, Column]:
    cohort = F.col("is_cohort")
    return {
        "total_gdp_usd": F.sum("avg_gdp_usd"),
        "avg_gdp_usd": F.avg("avg_gdp_usd"),
        "avg_gdp_per_capita_usd": F.avg("avg_gdp_per_capita_usd"),
        "avg_inflation_pct": F.avg("avg_inflation_pct"),
        "avg_unemployment_pct": F.avg("avg_unemployment_pct"),
        "avg_latest_health_score": F.avg("latest_health_score"),
        "country_count": F.count_distinct("country_code").cast("bigint"),
        "high_performer_count": F.count_if(F.col("performance_tier") == HIGH).cast("bigint"),
        "cohort_health_score_sum": F.sum(F.when(cohort, F.col("latest_health_score"))),
        "cohort_country_count": F.count_if(cohort).cast("bigint"),
    }


def evaluate(df: DataFrame, available: dict[str, Column], by: Sequence[str], measures: Sequence[str] | None, where: Column | None) -> DataFrame:
    """The named measures (all by default) per value of the dimensions ``by``, on the rows that meet ``where``."""
    rows = df if where is None else df.where(where)
    return rows.groupBy(*by).agg(*[available[n].alias(n) for n in measures or available])


def entity_measures(
    summary: DataFrame, by: Sequence[str] = ("is_cohort", "performance_tier"), measures: Sequence[str] | None = None, where: Column | None = None
) -> DataFrame:
    """Measures over areas; any column of the summary can be a dimension."""
    return evaluate(summary, entity_measure_columns(), by, measures, where)


def period_measure_columns() -> dict[str, Column]:
    return {
        "world_gdp_usd": F.sum("world_gdp_usd"),
        "world_population": F.sum("world_population"),
        "avg_global_inflation_pct": F.avg("avg_inflation_pct"),
        "avg_global_health_score": F.avg("avg_health_score"),
        "avg_gdp_growth_pct": F.avg("world_gdp_growth_pct"),
    }


def period_measures(
    trend: DataFrame, by: Sequence[str] = ("report_year",), measures: Sequence[str] | None = None, where: Column | None = None
) -> DataFrame:
    """Measures over years; ``report_year`` is the first day of the year."""
    dated = trend.withColumn("report_year", F.make_date(F.col("year"), F.lit(1), F.lit(1)))
    return evaluate(dated, period_measure_columns(), by, measures, where)


def named_metrics(trend: DataFrame, summary: DataFrame) -> DataFrame:
    """The four simple metrics at their coarsest grain, one row each."""
    def metric(name: str, agg) -> DataFrame:
        return agg.select(F.lit(name).alias("metric"), F.col("v").cast("double").alias("value"))

    return (
        metric("total_world_gdp", trend.agg(F.sum("world_gdp_usd").alias("v")))
        .unionByName(metric("avg_global_inflation", trend.agg(F.avg("avg_inflation_pct").alias("v"))))
        .unionByName(metric("high_performer_count", summary.agg(F.count_if(F.col("performance_tier") == HIGH).alias("v"))))
        .unionByName(metric("gdp_growth_yoy", trend.agg(F.avg("world_gdp_growth_pct").alias("v"))))
    )


def cohort_health_ratio(summary: DataFrame, by=("performance_tier",)) -> DataFrame:
    """Cohort score sum over the number of cohort areas, divided after grouping."""
    cohort = F.col("is_cohort")
    num = F.sum(F.when(cohort, F.col("latest_health_score")))
    den = F.count_distinct(F.when(cohort, F.col("country_code")))
    return summary.groupBy(*by).agg(F.try_divide(num, den.cast("double")).alias("cohort_avg_health_score"))


def area_metric_columns() -> dict[str, Column]:
    """The named metrics that aggregate areas."""
    cohort = F.col("is_cohort")
    return {
        "total_world_gdp": F.sum("avg_gdp_usd"),
        "avg_global_inflation": F.avg("avg_inflation_pct"),
        "high_performer_count": F.count_if(F.col("performance_tier") == HIGH).cast("double"),
        "cohort_avg_health_score": F.try_divide(F.sum(F.when(cohort, F.col("latest_health_score"))), F.count_if(cohort).cast("double")),
    }


AREA_DIMENSIONS = ("is_cohort", "performance_tier", "region", "income_group")


def _sliced(df: DataFrame, available: dict[str, Column], dimensions: Sequence[str], metrics: Sequence[str] | None, where: Column | None) -> DataFrame:
    """Each metric over all rows and over each dimension's values, from one pass over ``df``."""
    slices = [F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("dimension_value"))]
    slices += [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("dimension_value")) for d in dimensions]
    sliced = df.where(F.lit(True) if where is None else where).select("*", F.inline(F.array(*slices)))
    chosen = [m for m in available if metrics is None or m in metrics]
    values = sliced.groupBy("dimension", "dimension_value").agg(*[available[m].alias(m) for m in chosen])
    return values.unpivot(["dimension", "dimension_value"], chosen, "metric", "value").select("metric", "dimension", "dimension_value", "value")


def metrics_by_dimension(
    summary: DataFrame, trend: DataFrame, areas: DataFrame, metrics: Sequence[str] | None = None, dimensions: Sequence[str] | None = None,
    area_filter: Column | None = None, year_filter: Column | None = None,
) -> DataFrame:
    """The named metrics over all rows and over every dimension they can be sliced by.

    ``metrics`` and ``dimensions`` choose some of them; the total is always there.
    ``area_filter`` is a condition on the summary's columns, ``region`` and ``income_group``,
    ``year_filter`` one on the trend's.  Areas without a dimension's value form one slice.
    """
    def wanted(names: Sequence[str]) -> list[str]:
        return [n for n in names if dimensions is None or n in dimensions]

    known = {*area_metric_columns(), "gdp_growth_yoy"}
    unknown = {*(metrics or ())} - known | {*(dimensions or ())} - {*AREA_DIMENSIONS, "report_year", "all"}
    if unknown:
        raise ValueError(f"unknown metrics or dimensions: {sorted(unknown)}")
    placed = summary.join(areas.select(F.col("area_code").alias("country_code"), "region", "income_group"), "country_code", "left")
    dated = trend.withColumn("report_year", F.make_date(F.col("year"), F.lit(1), F.lit(1)))
    parts = []
    if metrics is None or {*metrics} & {*area_metric_columns()}:
        parts.append(_sliced(placed, area_metric_columns(), wanted(AREA_DIMENSIONS), metrics, area_filter))
    if metrics is None or "gdp_growth_yoy" in metrics:
        parts.append(_sliced(dated, {"gdp_growth_yoy": F.avg("world_gdp_growth_pct")}, wanted(["report_year"]), metrics, year_filter))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def run_metrics_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    """All named metrics over all their dimensions."""
    enriched = models.enriched_from_tables(spark, root)
    return metrics_by_dimension(models.entity_summary(enriched), models.global_trend(enriched), read_areas(spark, root))


def run_entity_measures(spark: SparkSession, root: str) -> DataFrame:
    return entity_measures(models.run_entity_summary(spark, root))


def run_period_measures(spark: SparkSession, root: str) -> DataFrame:
    return period_measures(models.run_global_trend(spark, root))


def run_named_metrics(spark: SparkSession, root: str) -> DataFrame:
    enriched = models.enriched_from_tables(spark, root)
    return named_metrics(models.global_trend(enriched), models.entity_summary(enriched))


def run_cohort_health_ratio(spark: SparkSession, root: str) -> DataFrame:
    return cohort_health_ratio(models.run_entity_summary(spark, root))
