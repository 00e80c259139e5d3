"""Jobs of the learned models and the end-to-end batch run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.operators import ml
from panelframe.plans import batch
from panelframe.sources.sinks import job_folder, write_csv, write_parquet


def split_rows(rolling: DataFrame) -> DataFrame:
    return ml.train_test_split(ml.model_rows(rolling))


def run_cluster_entities(spark: SparkSession, root: str) -> DataFrame:
    return ml.cluster_entities(ml.entity_features(batch.rolling_from_tables(spark, root)))


def run_cluster_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Member count and mean raw features of each k-means cluster of areas."""
    return ml.cluster_profiles(run_cluster_entities(spark, root))


def run_train_test_split(spark: SparkSession, root: str) -> DataFrame:
    return split_rows(batch.rolling_from_tables(spark, root)).select("country_code", "year", "split")


def _ridge(spark: SparkSession, root: str):
    rows = split_rows(batch.rolling_from_tables(spark, root))
    model = ml.fit_ridge(rows.where(F.col("split") == "train"))
    return rows, model


def run_fit_ridge(spark: SparkSession, root: str) -> DataFrame:
    _, model = _ridge(spark, root)
    return ml.ridge_terms(spark, model)


def run_ridge_predictions(spark: SparkSession, root: str) -> DataFrame:
    rows, model = _ridge(spark, root)
    return ml.ridge_predictions(rows.where(F.col("split") == "test"), model)


def run_ridge_evaluation(spark: SparkSession, root: str) -> DataFrame:
    rows, model = _ridge(spark, root)
    return ml.regression_metrics(ml.ridge_predictions(rows.where(F.col("split") == "test"), model))


def batch_analysis(spark: SparkSession, root: str, out: str | None = None) -> tuple[DataFrame, str]:
    """Stage, enrich, build marts, export, analyse and learn, in one run.

    The enriched panel is written once, partitioned by year, and every later
    output reads it back, so the staging and enrichment shuffles run once and
    the lineage of later steps starts from the written table.  Returns the
    enriched panel as read back and the run folder.
    """
    folder = out or job_folder(spark, "batch_analysis")
    rolling = batch.rolling_from_tables(spark, root, ranked=True)
    write_parquet(rolling, f"{folder}/enriched", partition_by=["year"])
    enriched = spark.read.parquet(f"{folder}/enriched").select(*rolling.columns)

    write_parquet(batch.entity_summary_average(enriched), f"{folder}/marts/entity_summary_average")
    write_parquet(batch.global_trend_basic(enriched), f"{folder}/marts/global_trend_basic")

    analyses = {
        "vs_period_benchmark": batch.vs_period_benchmark(enriched),
        "zscore_outliers_by_year": batch.zscore_outliers_by_year(enriched),
        "iqr_outliers_approx": batch.iqr_outliers_approx(enriched),
        "decade_comparison": batch.decade_comparison(enriched),
        "cohort_vs_rest": batch.cohort_vs_rest(enriched),
        "ranking_stability": batch.ranking_stability(enriched),
    }
    for name, df in analyses.items():
        write_csv(df, f"{folder}/analysis/{name}")

    clustered = ml.cluster_entities(ml.entity_features(enriched))
    write_csv(clustered, f"{folder}/ml/cluster_entities")
    rows = split_rows(enriched)
    model = ml.fit_ridge(rows.where(F.col("split") == "train"))
    predictions = ml.ridge_predictions(rows.where(F.col("split") == "test"), model)
    write_csv(ml.ridge_terms(spark, model), f"{folder}/ml/ridge_coefficients")
    write_csv(predictions, f"{folder}/ml/ridge_predictions")
    write_csv(ml.regression_metrics(predictions), f"{folder}/ml/ridge_evaluation")
    write_csv(batch.feature_importance(enriched), f"{folder}/ml/feature_importance")
    return enriched, folder


def run_batch_analysis(spark: SparkSession, root: str) -> DataFrame:
    enriched, _ = batch_analysis(spark, root)
    return enriched
