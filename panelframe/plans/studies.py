"""Statistical studies of the staged panel: descriptive, variability, correlation,
control charts and capability.

Each study reshapes the staged panel to long (entity, period, measure, value)
rows once and runs its statistics over all measures together.  Study jobs
that produce several tables write the side tables under a run folder and
return the headline table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe import presets
from panelframe.operators import capability as K
from panelframe.operators import correlation as C
from panelframe.operators import spc
from panelframe.operators import stats as S
from panelframe.operators.enrich import filled_pct_change
from panelframe.operators.staging import entity_year_matrix, select_entities, stage_panel, to_long, to_matrix
from panelframe.sources.sinks import job_folder, write_parquet
from panelframe.sources.tables import read_cohort_codes, read_raw_panel

FIT_PAIRS = [("gdp_per_capita_usd", "unemployment_pct"), ("gdp_per_capita_usd", "inflation_pct")]
KDE_2D_PAIRS = [
    ("gdp_per_capita_usd", "inflation_pct"),
    ("gdp_per_capita_usd", "unemployment_pct"),
    ("inflation_pct", "unemployment_pct"),
]


def staged(spark: SparkSession, root: str) -> DataFrame:
    return stage_panel(read_raw_panel(spark, root))


def long_panel(staged_df: DataFrame, measures) -> DataFrame:
    return to_long(staged_df, ["country_code", "year"], measures)


# ---------------------------------------------------------------------------
# Descriptive


def describe_measures(staged_df: DataFrame, measures=presets.DESCRIPTIVE_MEASURES) -> DataFrame:
    return S.describe(long_panel(staged_df, measures))


def histogram_bins(staged_df: DataFrame, measures=presets.DESCRIPTIVE_MEASURES, bins: int = 30) -> DataFrame:
    return S.histogram(long_panel(staged_df, measures), bins)


def kde_density(staged_df: DataFrame, measures=presets.DESCRIPTIVE_MEASURES, points: int = 200) -> DataFrame:
    return S.kde(long_panel(staged_df, measures), points)


def qq_normal(staged_df: DataFrame, measures=presets.DESCRIPTIVE_MEASURES) -> DataFrame:
    return S.qq_normal(long_panel(staged_df, measures))


def normality_test(staged_df: DataFrame, measures=presets.DESCRIPTIVE_MEASURES) -> DataFrame:
    return S.normality_test(long_panel(staged_df, measures))


def kde_2d(staged_df: DataFrame, pairs=KDE_2D_PAIRS, grid: int = 20) -> DataFrame:
    """Bivariate density per area for each measure pair, on the area's complete years."""
    parts = []
    for x, y in pairs:
        rows = staged_df.select("country_code", F.lit(x).alias("x_measure"), F.lit(y).alias("y_measure"), F.col(x).alias("x"), F.col(y).alias("y"))
        parts.append(rows)
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    return S.kde_2d(allrows, ["country_code", "x_measure", "y_measure"], "x", "y", grid)


def descriptive_study(staged_df: DataFrame, folder: str, measures=presets.DESCRIPTIVE_MEASURES) -> DataFrame:
    """Summary table with a normality verdict per measure; histograms, densities and Q-Q data as side tables."""
    write_parquet(histogram_bins(staged_df, measures), f"{folder}/histogram_bins")
    write_parquet(kde_density(staged_df, measures), f"{folder}/kde_density")
    write_parquet(qq_normal(staged_df, measures), f"{folder}/qq_normal")
    summary = describe_measures(staged_df, measures)
    verdict = normality_test(staged_df, measures).select("measure", "jb", F.col("p_value").alias("normality_p"), "verdict")
    return summary.join(verdict, "measure", "left")


# ---------------------------------------------------------------------------
# Variability


def box_stats(staged_df: DataFrame, measures=presets.CONTROL_MEASURES) -> DataFrame:
    return S.box_stats(long_panel(staged_df, measures))


def outlier_flags(staged_df: DataFrame, measures=presets.CONTROL_MEASURES) -> DataFrame:
    return S.outlier_flags(long_panel(staged_df, measures))


def coefficient_of_variation(staged_df: DataFrame, measures=presets.CONTROL_MEASURES) -> DataFrame:
    return S.coefficient_of_variation(long_panel(staged_df, measures))


def entities_by_median(staged_df: DataFrame, measures=presets.CONTROL_MEASURES) -> DataFrame:
    return S.entities_by_median(long_panel(staged_df, measures))


def variation_matrix(staged_df: DataFrame, measures=presets.CONTROL_MEASURES) -> DataFrame:
    """Area-by-measure CV matrix, 0 where the CV is undefined, one row per staged area."""
    cv = coefficient_of_variation(staged_df, measures)
    wide = to_matrix(cv, "country_code", "measure", "cv_pct", measures, prefix="cv_")
    codes = staged_df.select("country_code").distinct()
    out = codes.join(wide, "country_code", "left")
    return out.fillna(0.0, subset=[f"cv_{m}" for m in measures]).select("country_code", *[f"cv_{m}" for m in measures])


def variability_study(staged_df: DataFrame, folder: str, measures=presets.CONTROL_MEASURES) -> DataFrame:
    write_parquet(box_stats(staged_df, measures), f"{folder}/box_stats")
    write_parquet(entities_by_median(staged_df, measures), f"{folder}/entities_by_median")
    write_parquet(outlier_flags(staged_df, measures), f"{folder}/outlier_flags")
    return variation_matrix(staged_df, measures)


# ---------------------------------------------------------------------------
# Correlation


def correlation_matrix(staged_df: DataFrame, cols=presets.CORRELATION_MEASURES) -> DataFrame:
    return C.correlation_matrix(staged_df, cols)


def correlation_matrix_log(staged_df: DataFrame, cols=presets.CORRELATION_MEASURES, log_cols=presets.LOG_SCALED_MEASURES) -> DataFrame:
    return C.correlation_matrix(staged_df, cols, log_cols)


def correlation_significance(staged_df: DataFrame, cols=presets.CORRELATION_MEASURES) -> DataFrame:
    return C.correlation_significance(staged_df, cols)


def linear_fit(staged_df: DataFrame, pairs=FIT_PAIRS) -> DataFrame:
    fits = C.fit_statistics(C.linear_fit(staged_df, pairs))
    return fits.select("x", "y", "n", "slope", "intercept", "r", "r2", "p_value", "stderr")


def fit_band(staged_df: DataFrame, pairs=FIT_PAIRS, points: int = 100) -> DataFrame:
    return C.fit_band(C.linear_fit(staged_df, pairs), points)


def correlation_study(staged_df: DataFrame, folder: str) -> DataFrame:
    write_parquet(correlation_matrix(staged_df), f"{folder}/correlation_matrix")
    write_parquet(correlation_matrix_log(staged_df), f"{folder}/correlation_matrix_log")
    write_parquet(linear_fit(staged_df), f"{folder}/linear_fit")
    write_parquet(fit_band(staged_df), f"{folder}/fit_band")
    return correlation_significance(staged_df)


# ---------------------------------------------------------------------------
# Control charts


def entity_series(staged_df: DataFrame, measures=presets.CONTROL_MEASURES) -> DataFrame:
    return spc.series(long_panel(staged_df, measures), ["country_code", "measure"], "year", "value", 2)


def imr_chart(staged_df: DataFrame, measures=presets.CONTROL_MEASURES) -> DataFrame:
    keys = ["country_code", "measure"]
    out = spc.imr(entity_series(staged_df, measures), keys, "year", "value")
    return out.select(*keys, "year", F.col("value").alias("x"), "mr", "centre", "sigma", "ucl", "lcl", "mr_ucl", "x_out", "mr_out", "n_out")


def nelson_rules(staged_df: DataFrame, measures=presets.CONTROL_MEASURES) -> DataFrame:
    keys = ["country_code", "measure"]
    charted = spc.imr(entity_series(staged_df, measures), keys, "year", "value")
    out = spc.nelson(charted, keys, "year", "value")
    return out.select(*keys, "year", F.col("value").alias("x"), "rule1", "rule2", "rule3", "any_rule", "n_flagged")


def ewma_chart(staged_df: DataFrame, measures=presets.CONTROL_MEASURES) -> DataFrame:
    keys = ["country_code", "measure"]
    out = spc.ewma(entity_series(staged_df, measures), keys, "year", "value")
    return out.select(*keys, "year", F.col("value").alias("x"), "z", "ucl", "lcl", "out")


def control_bands(staged_df: DataFrame, measures=presets.CONTROL_MEASURES) -> DataFrame:
    return spc.control_bands(long_panel(staged_df, measures))


def period_mean_series(staged_df: DataFrame, measures=presets.CONTROL_MEASURES) -> DataFrame:
    return S.period_means(long_panel(staged_df, measures))


def ewma_flat(staged_df: DataFrame, measures=presets.CONTROL_MEASURES) -> DataFrame:
    pms = period_mean_series(staged_df, measures)
    out = spc.ewma(pms, ["measure"], "year", "mean_value", limits="flat")
    return out.select("measure", "year", F.col("mean_value").alias("x"), "z", "ucl", "lcl", "out")


def control_chart_study(staged_df: DataFrame, measures=presets.CONTROL_MEASURES) -> DataFrame:
    """IMR, Nelson and EWMA charts on each measure's yearly cross-area mean series."""
    pms = spc.series(period_mean_series(staged_df, measures), ["measure"], "year", "mean_value", 2)
    charted = spc.imr(pms, ["measure"], "year", "mean_value")
    ruled = spc.nelson(charted, ["measure"], "year", "mean_value")
    smoothed = spc.ewma(ruled, ["measure"], "year", "mean_value", prefix="ewma_")
    return smoothed.select(
        "measure",
        "year",
        F.col("mean_value").alias("x"),
        "mr",
        "centre",
        "ucl",
        "lcl",
        "mr_ucl",
        "x_out",
        "rule1",
        "rule2",
        "rule3",
        "z",
        "ewma_ucl",
        "ewma_lcl",
        "ewma_out",
    )


def pct_change_measures(staged_df: DataFrame, measures=presets.CONTROL_MEASURES) -> DataFrame:
    """Year-over-year percent change per area of each measure, gaps carried forward."""
    return filled_pct_change(staged_df, measures)


# ---------------------------------------------------------------------------
# Capability


def capability_indices(staged_df: DataFrame, specs: DataFrame) -> DataFrame:
    return K.capability(long_panel(staged_df, list(presets.CAPABILITY_SPECS)), specs)


def sigma_scorecard(staged_df: DataFrame, specs: DataFrame) -> DataFrame:
    return K.sigma_scorecard(long_panel(staged_df, list(presets.CAPABILITY_SPECS)), staged_df, specs)


def capability_curve(staged_df: DataFrame, specs: DataFrame, points: int = 400) -> DataFrame:
    long = long_panel(staged_df, list(presets.CAPABILITY_SPECS))
    return K.capability_curve(long, K.capability(long, specs), points)


def capability_dashboard(staged_df: DataFrame, focus_codes: DataFrame, specs: DataFrame, folder: str) -> DataFrame:
    """The nine panels' tables: cohort series, year and variation matrices, box statistics,
    capability, correlation significance and matrix, flat EWMA and the scorecard.

    Writes each panel's table under ``folder`` and returns the capability table.
    """
    measures = list(presets.CAPABILITY_SPECS)
    cohort_series = select_entities(staged_df, focus_codes).select("country_code", "year", *measures)
    write_parquet(cohort_series, f"{folder}/cohort_series")
    write_parquet(entity_year_matrix(staged_df), f"{folder}/entity_year_matrix")
    write_parquet(variation_matrix(staged_df, measures), f"{folder}/variation_matrix")
    write_parquet(box_stats(staged_df, measures), f"{folder}/box_stats")
    write_parquet(correlation_significance(staged_df, ["gdp_per_capita_usd", *measures[1:], "population"]), f"{folder}/correlation_significance")
    write_parquet(correlation_matrix(staged_df, ["gdp_per_capita_usd", "gdp_usd", *measures[1:]]), f"{folder}/correlation_matrix")
    write_parquet(fit_band(staged_df), f"{folder}/fit_band")
    write_parquet(ewma_flat(staged_df, measures), f"{folder}/ewma_flat")
    write_parquet(sigma_scorecard(staged_df, specs), f"{folder}/sigma_scorecard")
    write_parquet(pct_change_measures(staged_df, measures), f"{folder}/pct_change_measures")
    return capability_indices(staged_df, specs)


# ---------------------------------------------------------------------------
# Jobs over a warehouse root


def run_describe_measures(spark, root):
    return describe_measures(staged(spark, root))


def run_histogram_bins(spark, root):
    return histogram_bins(staged(spark, root))


def run_kde_density(spark, root):
    return kde_density(staged(spark, root))


def run_kde_2d(spark, root):
    return kde_2d(staged(spark, root))


def run_qq_normal(spark, root):
    return qq_normal(staged(spark, root))


def run_normality_test(spark, root):
    return normality_test(staged(spark, root))


def run_descriptive_study(spark, root):
    return descriptive_study(staged(spark, root), job_folder(spark, "descriptive_study"))


def run_box_stats(spark, root):
    return box_stats(staged(spark, root))


def run_outlier_flags(spark, root):
    return outlier_flags(staged(spark, root))


def run_coefficient_of_variation(spark, root):
    return coefficient_of_variation(staged(spark, root))


def run_entities_by_median(spark, root):
    return entities_by_median(staged(spark, root))


def run_variability_study(spark, root):
    return variability_study(staged(spark, root), job_folder(spark, "variability_study"))


def run_correlation_matrix(spark, root):
    return correlation_matrix(staged(spark, root))


def run_correlation_matrix_log(spark, root):
    return correlation_matrix_log(staged(spark, root))


def run_correlation_significance(spark, root):
    return correlation_significance(staged(spark, root))


def run_linear_fit(spark, root):
    return linear_fit(staged(spark, root))


def run_fit_band(spark, root):
    return fit_band(staged(spark, root))


def run_correlation_study(spark, root):
    return correlation_study(staged(spark, root), job_folder(spark, "correlation_study"))


def run_imr_chart(spark, root):
    return imr_chart(staged(spark, root))


def run_nelson_rules(spark, root):
    return nelson_rules(staged(spark, root))


def run_ewma_chart(spark, root):
    return ewma_chart(staged(spark, root))


def run_ewma_flat(spark, root):
    return ewma_flat(staged(spark, root))


def run_control_bands(spark, root):
    return control_bands(staged(spark, root))


def run_period_mean_series(spark, root):
    return period_mean_series(staged(spark, root))


def run_control_chart_study(spark, root):
    return control_chart_study(staged(spark, root))


def run_pct_change_measures(spark, root):
    return pct_change_measures(staged(spark, root))


def run_capability_indices(spark, root):
    return capability_indices(staged(spark, root), K.spec_table(spark))


def run_sigma_scorecard(spark, root):
    return sigma_scorecard(staged(spark, root), K.spec_table(spark))


def run_capability_curve(spark, root):
    return capability_curve(staged(spark, root), K.spec_table(spark))


def run_capability_dashboard(spark, root):
    return capability_dashboard(staged(spark, root), read_cohort_codes(spark, root), K.spec_table(spark), job_folder(spark, "capability_dashboard"))
