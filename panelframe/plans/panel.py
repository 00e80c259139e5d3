"""Jobs that stage, reshape and profile the panel and the landed observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe import presets
from panelframe.operators.staging import (
    clean_observations,
    entity_year_matrix,
    pivot_observations,
    select_entities,
    stage_panel,
    unpivot_panel,
)
from panelframe.sources.tables import read_observations, read_raw_panel, read_table


def approx_indicator_quantiles(cleaned: DataFrame, rel_error: float = 0.001) -> DataFrame:
    """Approximate quartiles and median per indicator at ``rel_error`` rank error.

    ``percentile_approx`` builds a quantile sketch per task and merges the
    sketches, so an indicator with most of the rows still spreads over every
    task.
    """
    accuracy = int(round(1.0 / rel_error))
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    agg = cleaned.groupBy("indicator").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "indicator",
        F.col("n").cast("bigint").alias("n"),
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )


def distinct_entities(staged: DataFrame) -> DataFrame:
    return staged.agg(
        F.count_distinct("country_code").cast("bigint").alias("n_codes"),
        F.count_distinct("country_name").cast("bigint").alias("n_names"),
    )


def entity_series(staged: DataFrame, members: DataFrame, cohort: str = presets.PEER_COHORT) -> DataFrame:
    listed = members.where(F.col("cohort") == cohort)
    return select_entities(staged, listed).select("country_code", "year", *presets.STAGED_MEASURES)


def revision_report(observations: DataFrame) -> DataFrame:
    """How often and by how much the feed revised values, per indicator and area.

    A key (area, indicator, year) is revised when its usable records carry
    more than one distinct value.  The revision is the latest value (by load
    time, then record id) minus the first.  Both steps are grouped
    aggregates with map-side combining, so an area that is re-published in
    every batch still spreads over many tasks.
    """
    from panelframe.streaming.current_values import usable_observations

    usable = usable_observations(observations)
    order = F.struct("loaded_at", "record_id")
    per_key = usable.groupBy("country_code", "indicator", "year").agg(
        F.count_distinct("record_id").alias("n_records"),
        F.count_distinct("value").alias("n_values"),
        F.min_by("value", order).alias("first_value"),
        F.max_by("value", order).alias("latest_value"),
    )
    change = F.col("latest_value") - F.col("first_value")
    revised = F.col("n_values") > 1
    return per_key.groupBy("indicator", "country_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_keys"),
        F.sum("n_records").cast("bigint").alias("n_records"),
        F.count_if(revised).cast("bigint").alias("n_revised_keys"),
        F.max(F.when(revised, F.abs(change))).alias("max_abs_revision"),
        F.avg(F.when(revised, F.abs(change))).alias("mean_abs_revision"),
        F.avg(F.when(revised & (F.col("first_value") != 0), F.abs(change) / F.abs("first_value") * 100.0)).alias("mean_abs_revision_pct"),
    )


def run_revision_report(spark: SparkSession, root: str) -> DataFrame:
    return revision_report(read_observations(spark, root))


def run_clean_observations(spark: SparkSession, root: str) -> DataFrame:
    return clean_observations(read_observations(spark, root))


def run_pivot_observations(spark: SparkSession, root: str) -> DataFrame:
    return pivot_observations(clean_observations(read_observations(spark, root)))


def run_approx_indicator_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_indicator_quantiles(clean_observations(read_observations(spark, root)))


def run_unpivot_panel(spark: SparkSession, root: str) -> DataFrame:
    return unpivot_panel(stage_panel(read_raw_panel(spark, root)))


def run_entity_year_matrix(spark: SparkSession, root: str) -> DataFrame:
    return entity_year_matrix(stage_panel(read_raw_panel(spark, root)))


def run_distinct_entities(spark: SparkSession, root: str) -> DataFrame:
    return distinct_entities(stage_panel(read_raw_panel(spark, root)))


def run_entity_series(spark: SparkSession, root: str) -> DataFrame:
    return entity_series(stage_panel(read_raw_panel(spark, root)), read_table(spark, root, "cohort_members"))
