"""How areas develop: completed series, slumps, growth by region, peers, relationships and forecasts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe import presets
from panelframe.functions.columns import round_half_up
from panelframe.operators import peers, series, trends
from panelframe.operators.correlation import column_pairs, correlation_p, linear_fit
from panelframe.operators.staging import stage_panel
from panelframe.plans import models
from panelframe.sources.releases import ReleaseFolder
from panelframe.sources.sinks import table_folder
from panelframe.sources.tables import read_areas, read_raw_panel

log = logging.getLogger(__name__)

PROFILE = ["avg_gdp_per_capita_usd", "avg_inflation_pct", "avg_unemployment_pct", "avg_health_score"]
FORECAST_MODEL = "gdp_per_capita_trends"
#: Forecasts are judged on the panel's last three years.
HOLDOUT_CUT = presets.PANEL_LAST_YEAR - trends.HORIZON
LEAST_YEARS = 5


def matched_peers(summary: DataFrame, areas: DataFrame, k: int = 5) -> DataFrame:
    """For each cohort area, the ``k`` areas outside the cohort with the closest standardised profile.

    Areas that lack a part of the profile, or aren't in the catalogue, take no part.
    """
    known = summary.join(areas.select(F.col("area_code").alias("country_code")), "country_code", "left_semi").dropna(subset=PROFILE)
    profiles = peers.standardised(known.select(F.col("country_code").alias("code"), "is_cohort", F.col("avg_health_score").alias("score"), *PROFILE), PROFILE)
    found = peers.nearest(profiles.where("is_cohort"), profiles.where(~F.col("is_cohort")), PROFILE, k)
    own = profiles.select(F.col("code").alias("seeker"), F.col("score").alias("own_score"))
    other = profiles.select(F.col("code").alias("found"), F.col("score").alias("peer_score"))
    return found.join(own, "seeker").join(other, "found").select(
        F.col("seeker").alias("country_code"), F.col("rank").alias("peer_rank"), F.col("found").alias("peer_code"), "distance",
        (F.col("own_score") - F.col("peer_score")).alias("score_gap"),
    )


def relationships_by_group(staged: DataFrame, measures: list[str] = presets.CORRELATION_MEASURES) -> DataFrame:
    """Correlation and least-squares line of every pair of measures, within each area and within each year."""
    groups = [F.struct(F.lit(g).alias("grouping"), F.col(g).cast("string").alias("group_value")) for g in ("country_code", "year")]
    fits = linear_fit(staged.select(*measures, F.inline(F.array(*groups))), column_pairs(measures), by=["grouping", "group_value"])
    varies = F.col("sxx") > 0
    r = F.when(varies & (F.col("syy") > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("sxy") / (F.sqrt("sxx") * F.sqrt("syy")))))
    return fits.withColumn("r", r).select(
        "grouping", "group_value", F.col("x").alias("measure_x"), F.col("y").alias("measure_y"), "n", "r",
        F.when(varies, F.col("slope")).alias("slope"), F.when(varies, F.col("intercept")).alias("intercept"),
        round_half_up(correlation_p(F.col("r"), F.col("n")), 6).alias("p_value"),
    )


def forecast_gdp_per_capita(staged: DataFrame, tables: ReleaseFolder) -> DataFrame:
    """GDP per capita of each area for the three years after the panel, and for its last three as a test.

    The model is saved as the table ``gdp_per_capita_trends``; ``trends.forecast`` reads it to
    forecast again.  The mean relative error on the held-out years is logged beside that of
    repeating each area's last value.
    """
    value = F.col("gdp_per_capita_usd")
    known = staged.where(F.col("year").between(presets.PANEL_FIRST_YEAR, presets.PANEL_LAST_YEAR) & (value > 0)).select("country_code", "year", value.alias("value"))
    path = tables.write(trends.forecast_model(known, [HOLDOUT_CUT, presets.PANEL_LAST_YEAR]), FORECAST_MODEL)
    tables.publish({(FORECAST_MODEL, 0): path})
    model = tables.read(FORECAST_MODEL)[FORECAST_MODEL]
    held = model.where((F.col("cut") == HOLDOUT_CUT) & (F.col("n") >= LEAST_YEARS))
    both = [trends.forecast(model, cut).withColumn("kind", F.lit(kind)) for cut, kind in ((HOLDOUT_CUT, "holdout"), (presets.PANEL_LAST_YEAR, "forecast"))]
    wanted = both[0].unionByName(both[1]).join(held.select("country_code", F.exp("last_level").alias("plain")), "country_code")
    out = wanted.join(known, ["country_code", "year"], "left")

    def error(guess: str):
        return F.avg(F.when(F.col("kind") == "holdout", F.abs(F.col(guess) - F.col("value")) / F.col("value")))

    errors = out.agg(error("predicted"), error("plain")).first()
    log.info("mean relative error on held-out years: %s, of the last value: %s", *errors)
    return out.select("country_code", "year", "kind", F.col("value").alias("actual"), "predicted")


def _staged(spark: SparkSession, root: str) -> DataFrame:
    return stage_panel(read_raw_panel(spark, root))


def run_balanced_panel(spark: SparkSession, root: str) -> DataFrame:
    """Every area and year of the panel's span, with gaps inside series filled."""
    return series.balanced_panel(_staged(spark, root))


def run_slump_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Every spell of an area's GDP below its earlier peak."""
    return series.slump_episodes(_staged(spark, root))


def run_growth_decomposition(spark: SparkSession, root: str) -> DataFrame:
    """World growth by region, split into continuing, entering and leaving areas."""
    return series.growth_decomposition(_staged(spark, root), read_areas(spark, root))


def run_matched_peers(spark: SparkSession, root: str) -> DataFrame:
    """The five closest areas outside the cohort for each cohort area."""
    return matched_peers(models.run_entity_summary(spark, root), read_areas(spark, root))


def run_relationships_by_group(spark: SparkSession, root: str) -> DataFrame:
    """How the panel's measures go together within areas and within years."""
    return relationships_by_group(_staged(spark, root))


def run_forecast_gdp_per_capita(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts and held-out tests of every area's GDP per capita."""
    return forecast_gdp_per_capita(_staged(spark, root), ReleaseFolder(spark, table_folder(spark, "forecast", root)))
