"""The SQL-model layer: staged panel, enriched panel, marts and analyses.

Each model is a plain function from DataFrames to a DataFrame, so models
compose into one lazy plan and Catalyst optimizes across them.  The
``run_*`` functions read the tables under a warehouse root and return the
model, for callers who start from files.

Shuffle structure of the chain, as planned by Spark:

* staging: exact-repeat removal (hash of the whole row) and the per-key
  aggregation (hash of code and year, with partial aggregation);
* enrichment: the cohort join and the series window share one hash
  partitioning on the code (the cohort list is broadcast when small);
* entity marts aggregate per code on the enriched partitioning; the latest
  period is a scalar subquery, computed once;
* period marts aggregate per year; the few resulting rows are then small
  enough for an unpartitioned window (one row per year).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe import presets
from panelframe.functions.columns import growth_regime, round_half_up, safe_div
from panelframe.operators.contracts import ENRICHED_V1, ENRICHED_V2, enforce_contract
from panelframe.operators.enrich import (
    flag_cohort,
    growth,
    performance_tier,
    running_count,
    series_window,
    weighted_health_score,
)
from panelframe.operators.order_stats import rank_many, rank_within
from panelframe.operators.staging import stage_panel
from panelframe.sources.tables import read_cohort_codes, read_raw_panel


# ---------------------------------------------------------------------------
# Enriched panel


def enrich_panel(staged: DataFrame, focus_codes: DataFrame, version: int = 2, enforce: str = "schema") -> DataFrame:
    """Growth, per-capita growth (version 2), the weighted score and the cohort flag.

    The result is checked against the version's contract.  ``enforce``:
    ``"schema"`` checks columns and types at once (the default: staging keeps
    keys whose loads all lack a name, so the NOT NULL name clause is reported
    by ``contract_report`` instead of failing the job); ``"keys"`` also fails
    on a NULL code, year or flag or a repeated key while the data is computed;
    ``"full"`` fails on a NULL name too; ``"none"`` skips the check.  The key check reuses the series
    window: a repeated (code, year) shows as a previous row with the same year.
    """
    flagged = flag_cohort(staged, focus_codes)
    w = series_window()
    cols = [
        "country_code",
        "country_name",
        "year",
        *presets.STAGED_MEASURES,
        growth("gdp_usd").alias("gdp_growth_pct"),
    ]
    if version >= 2:
        cols.append(growth("gdp_per_capita_usd").alias("gdp_per_capita_growth_pct"))
    cols += [weighted_health_score().alias("economic_health_score"), "is_cohort"]
    key_repeated = F.lag("year").over(w) == F.col("year")
    out = flagged.select(*cols, key_repeated.alias("_key_repeated"))
    contract = ENRICHED_V2 if version >= 2 else ENRICHED_V1
    if enforce == "none":
        return out.drop("_key_repeated")
    if enforce == "schema":
        enforce_contract(out.drop("_key_repeated"), contract, data_checks=False)
        return out.select(*contract.column_names)
    return enforce_contract(out, contract, "_key_repeated", reported=("country_name",) if enforce == "keys" else ())


def enriched_from_tables(spark: SparkSession, root: str, version: int = 2, enforce: str = "schema") -> DataFrame:
    staged = stage_panel(read_raw_panel(spark, root))
    return enrich_panel(staged, read_cohort_codes(spark, root), version=version, enforce=enforce)


# ---------------------------------------------------------------------------
# Entity summary


def entity_summary(enriched: DataFrame, cuts: tuple[float, float, float] = presets.LATEST_TIER_CUTS) -> DataFrame:
    """History and latest-year values per area, with tier and GDP-per-capita rank.

    "Latest" is the global maximum year: an area without a row in that year
    gets NULL latest values, the tier 'Needs Attention' and the last rank.
    The latest values come from conditional aggregates in the same grouping,
    so no join back to the panel is needed.  The rank over all areas is
    computed from counts of its distinct values.
    """
    with_latest = enriched.withColumn("_latest", enriched.agg(F.max("year")).scalar())
    is_latest = F.col("year") == F.col("_latest")

    def latest(c: str):
        return F.max(F.when(is_latest, F.col(c)))

    agg = with_latest.groupBy("country_code").agg(
        F.min("country_name").alias("country_name"),
        F.max("is_cohort").alias("is_cohort"),
        F.count(F.lit(1)).alias("years_reported"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        round_half_up(F.avg("gdp_usd"), 2).alias("avg_gdp_usd"),
        round_half_up(F.avg("gdp_per_capita_usd"), 2).alias("avg_gdp_per_capita_usd"),
        round_half_up(F.avg("inflation_pct"), 2).alias("avg_inflation_pct"),
        round_half_up(F.avg("unemployment_pct"), 2).alias("avg_unemployment_pct"),
        round_half_up(F.avg("population"), 0).alias("avg_population"),
        round_half_up(F.avg("gdp_growth_pct"), 2).alias("avg_gdp_growth_pct"),
        round_half_up(F.avg("economic_health_score"), 1).alias("avg_health_score"),
        latest("gdp_usd").alias("latest_gdp_usd"),
        latest("gdp_per_capita_usd").alias("latest_gdp_per_capita_usd"),
        latest("inflation_pct").alias("latest_inflation_pct"),
        latest("unemployment_pct").alias("latest_unemployment_pct"),
        latest("population").alias("latest_population"),
        latest("gdp_growth_pct").alias("latest_gdp_growth_pct"),
        latest("economic_health_score").alias("latest_health_score"),
    )
    tiered = agg.withColumn("performance_tier", performance_tier("latest_health_score", cuts))
    return rank_within(tiered, [], "latest_gdp_per_capita_usd", "rank_gdp_per_capita", descending=True)


# ---------------------------------------------------------------------------
# World trend


def global_trend(enriched: DataFrame) -> DataFrame:
    """World totals and averages per year, with growth of the rounded world GDP.

    The enriched panel has one row per (code, year), so counting codes per
    year counts distinct codes without a distinct aggregation.
    """
    per_year = enriched.groupBy("year").agg(
        F.count("country_code").alias("countries_count"),
        round_half_up(F.sum("gdp_usd"), 2).alias("world_gdp_usd"),
        round_half_up(F.avg("gdp_per_capita_usd"), 2).alias("avg_gdp_per_capita_usd"),
        round_half_up(F.avg("inflation_pct"), 2).alias("avg_inflation_pct"),
        round_half_up(F.min("inflation_pct"), 2).alias("min_inflation_pct"),
        round_half_up(F.max("inflation_pct"), 2).alias("max_inflation_pct"),
        round_half_up(F.avg("unemployment_pct"), 2).alias("avg_unemployment_pct"),
        round_half_up(F.sum("population"), 0).alias("world_population"),
        round_half_up(F.avg("economic_health_score"), 1).alias("avg_health_score"),
    )
    return per_year.withColumn("world_gdp_growth_pct", growth("world_gdp_usd", entity=[]))


def trend_regimes(trend: DataFrame) -> DataFrame:
    """Growth regime per year and the running count of contraction years."""
    return trend.select(
        "year",
        round_half_up(F.col("world_gdp_usd") / F.lit(1e12), 2).alias("world_gdp_trillion_usd"),
        "world_gdp_growth_pct",
        "avg_health_score",
        "countries_count",
        growth_regime("world_gdp_growth_pct").alias("growth_regime"),
        running_count(F.col("world_gdp_growth_pct") < 0).alias("cumulative_contractions"),
    )


# ---------------------------------------------------------------------------
# Cohort comparison


def cohort_benchmark(enriched: DataFrame) -> DataFrame:
    """Per year, mean performance of the areas outside the cohort."""
    return (
        enriched.where(~F.col("is_cohort"))
        .groupBy("year")
        .agg(
            round_half_up(F.avg("gdp_per_capita_usd"), 2).alias("benchmark_gdp_per_capita"),
            round_half_up(F.avg("inflation_pct"), 2).alias("benchmark_inflation_pct"),
            round_half_up(F.avg("unemployment_pct"), 2).alias("benchmark_unemployment_pct"),
            round_half_up(F.avg("economic_health_score"), 1).alias("benchmark_health_score"),
        )
    )


def cohort_comparison(enriched: DataFrame) -> DataFrame:
    """Cohort rows with ranks inside the cohort, gaps to the benchmark and convergence.

    The benchmark has one row per year, a size bounded by the calendar, so
    it is broadcast to the cohort rows.  Ranks within the year are computed
    from counts of distinct values (``rank_many``), so a year's rows are never
    gathered into one task.
    """
    bench = cohort_benchmark(enriched)
    cohort = enriched.where(F.col("is_cohort")).select(
        "country_code",
        "country_name",
        "year",
        *presets.STAGED_MEASURES,
        "gdp_growth_pct",
        "gdp_per_capita_growth_pct",
        "economic_health_score",
    )
    ranked = rank_many(
        cohort,
        ["year"],
        [
            ("rank_gdp_per_capita", "gdp_per_capita_usd", True),
            ("rank_health_score", "economic_health_score", True),
            ("rank_inflation", "inflation_pct", False),
            ("rank_unemployment", "unemployment_pct", False),
        ],
        method="dense",
    )
    joined = ranked.join(F.broadcast(bench), "year", "left")
    gaps = joined.select(
        *ranked.columns,
        round_half_up(F.col("gdp_per_capita_usd") - F.col("benchmark_gdp_per_capita"), 2).alias("gap_gdp_per_capita"),
        round_half_up(F.col("inflation_pct") - F.col("benchmark_inflation_pct"), 2).alias("gap_inflation"),
        round_half_up(F.col("unemployment_pct") - F.col("benchmark_unemployment_pct"), 2).alias("gap_unemployment"),
        round_half_up(F.col("economic_health_score") - F.col("benchmark_health_score"), 1).alias("gap_health_score"),
        "benchmark_gdp_per_capita",
        "benchmark_inflation_pct",
        "benchmark_unemployment_pct",
        "benchmark_health_score",
    )
    prev_gap = F.lag("gap_health_score").over(series_window())
    return gaps.withColumn("is_converging", F.coalesce(F.col("gap_health_score") > prev_gap, F.lit(False)))


def cohort_improvement(enriched: DataFrame, early=(2000, 2004), late=(2019, 2023)) -> DataFrame:
    """Change of each cohort area's mean score between two year windows."""
    score = F.col("economic_health_score")
    early_mean = F.avg(F.when(F.col("year").between(*early), score))
    late_mean = F.avg(F.when(F.col("year").between(*late), score))
    return (
        enriched.where(F.col("is_cohort"))
        .groupBy("country_code")
        .agg(
            F.min("country_name").alias("country_name"),
            round_half_up(early_mean, 1).alias(f"avg_score_{early[0]}_{early[1]}"),
            round_half_up(late_mean, 1).alias(f"avg_score_{late[0]}_{late[1]}"),
            round_half_up(late_mean - early_mean, 1).alias("score_improvement"),
        )
    )


# ---------------------------------------------------------------------------
# Presentation tables over the summary


def performance_snapshot(summary: DataFrame) -> DataFrame:
    return summary.select(
        "country_code",
        "country_name",
        "is_cohort",
        "performance_tier",
        "rank_gdp_per_capita",
        "latest_health_score",
        round_half_up("latest_gdp_per_capita_usd", 0).alias("latest_gdp_pc_usd"),
        round_half_up("latest_inflation_pct", 1).alias("latest_inflation_pct"),
        round_half_up("latest_unemployment_pct", 1).alias("latest_unemployment_pct"),
        round_half_up("avg_gdp_per_capita_usd", 0).alias("avg_gdp_pc_usd"),
        round_half_up("avg_inflation_pct", 1).alias("avg_inflation_pct"),
        round_half_up("avg_unemployment_pct", 1).alias("avg_unemployment_pct"),
        "avg_health_score",
        "years_reported",
    )


def tier_tradeoffs(summary: DataFrame, max_inflation: float = 4.0, max_unemployment: float = 7.0) -> DataFrame:
    """Per tier: size, mean rates, income and score, and the dual-mandate test."""
    infl = F.avg("avg_inflation_pct")
    unemp = F.avg("avg_unemployment_pct")
    return summary.groupBy("performance_tier").agg(
        F.count(F.lit(1)).alias("countries_in_tier"),
        round_half_up(infl, 2).alias("tier_avg_inflation"),
        round_half_up(unemp, 2).alias("tier_avg_unemployment"),
        round_half_up(F.avg("avg_gdp_per_capita_usd"), 0).alias("tier_avg_gdp_pc"),
        round_half_up(F.avg("latest_health_score"), 1).alias("tier_avg_latest_score"),
        F.coalesce((infl < max_inflation) & (unemp < max_unemployment), F.lit(False)).alias("achieves_dual_mandate"),
    )


def sigma_band_outliers(enriched: DataFrame, threshold: float = 2.0, band3: float = 3.0) -> DataFrame:
    """Rows whose score lies beyond ``threshold`` panel standard deviations.

    The panel mean and deviation are a scalar subquery, computed once;
    the test uses the unrounded z.
    """
    stats = enriched.agg(
        F.struct(F.avg("economic_health_score").alias("m"), F.stddev_samp("economic_health_score").alias("s"))
    ).scalar()
    scored = enriched.withColumn("_st", stats).withColumn("_m", F.col("_st.m")).withColumn("_s", F.col("_st.s"))
    scored = scored.withColumn("_z", safe_div(F.col("economic_health_score") - F.col("_m"), F.col("_s")))
    return scored.where(F.abs("_z") > threshold).select(
        "country_code",
        "country_name",
        "year",
        round_half_up("economic_health_score", 1).alias("health_score"),
        round_half_up("_m", 1).alias("panel_mean"),
        round_half_up("_s", 1).alias("panel_stddev"),
        round_half_up("_z", 2).alias("z_score"),
        F.when(F.abs("_z") > band3, "3σ outlier").otherwise("2σ outlier").alias("sigma_band"),
    )


# ---------------------------------------------------------------------------
# Jobs over a warehouse root


def run_stage_panel(spark: SparkSession, root: str) -> DataFrame:
    return stage_panel(read_raw_panel(spark, root))


def run_enrich_panel(spark: SparkSession, root: str) -> DataFrame:
    return enriched_from_tables(spark, root, version=2, enforce="keys")


def run_enrich_panel_v1(spark: SparkSession, root: str) -> DataFrame:
    return enriched_from_tables(spark, root, version=1, enforce="keys")


def run_entity_summary(spark: SparkSession, root: str) -> DataFrame:
    return entity_summary(enriched_from_tables(spark, root))


def run_global_trend(spark: SparkSession, root: str) -> DataFrame:
    return global_trend(enriched_from_tables(spark, root))


def run_cohort_benchmark(spark: SparkSession, root: str) -> DataFrame:
    return cohort_benchmark(enriched_from_tables(spark, root))


def run_cohort_comparison(spark: SparkSession, root: str) -> DataFrame:
    return cohort_comparison(enriched_from_tables(spark, root))


def run_cohort_improvement(spark: SparkSession, root: str) -> DataFrame:
    return cohort_improvement(enriched_from_tables(spark, root))


def run_performance_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return performance_snapshot(run_entity_summary(spark, root))


def run_trend_regimes(spark: SparkSession, root: str) -> DataFrame:
    return trend_regimes(run_global_trend(spark, root))


def run_tier_tradeoffs(spark: SparkSession, root: str) -> DataFrame:
    return tier_tradeoffs(run_entity_summary(spark, root))


def run_sigma_band_outliers(spark: SparkSession, root: str) -> DataFrame:
    return sigma_band_outliers(enriched_from_tables(spark, root))
