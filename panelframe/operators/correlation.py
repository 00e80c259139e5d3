"""Correlation and least-squares fits, each as one aggregation over all pairs.

Pearson r is ``Sxy / sqrt(Sxx * Syy)`` from Spark's ``regr_*`` aggregates,
which skip a row when either value is NULL and return NULL (instead of
failing) when a column is constant.  The Student t tail and quantile run on
the aggregated rows only: one row per pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelframe.functions.columns import log_scale
from panelframe.functions.distributions import t_quantile, t_two_sided_p


def pair_r(x: str, y: str) -> Column:
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def column_pairs(cols: Sequence[str]) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]


def correlation_matrix(df: DataFrame, cols: Sequence[str], log_cols: Sequence[str] = (), by: Sequence[str] = ()) -> DataFrame:
    """Pearson r per pair (upper triangle) on rows complete in all columns, for each group of ``by``."""
    complete = df.dropna(subset=list(cols))
    scaled = complete.select(*by, *[(log_scale(c) if c in log_cols else F.col(c)).cast("double").alias(c) for c in cols])
    pairs = column_pairs(list(cols))
    agg = scaled.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), *[pair_r(a, b).alias(f"{a}__{b}") for a, b in pairs])
    rows = F.array(*[F.struct(F.lit(a).alias("measure_x"), F.lit(b).alias("measure_y"), F.col(f"{a}__{b}").alias("r")) for a, b in pairs])
    out = agg.select(*by, F.col("n").cast("bigint").alias("n"), F.inline(rows))
    r = F.when(F.col("n") >= 2, F.col("r"))
    return out.select(*by, "measure_x", "measure_y", "n", r.alias("r"))


def stars(p: Column) -> Column:
    return F.when(p < 0.001, "***").when(p < 0.01, "**").when(p < 0.05, "*").otherwise(F.lit(""))


def t_statistic(r: Column, n: Column) -> Column:
    return r * F.sqrt(F.try_divide(F.greatest(n.cast("double") - 2, F.lit(0.0)), F.greatest(F.lit(1.0) - r * r, F.lit(0.0))))


def correlation_p(r: Column, n: Column) -> Column:
    """Two-sided p of the correlation's t test; 0 when |r| = 1, NULL when undefined."""
    p = t_two_sided_p(F.coalesce(t_statistic(r, n), F.lit(0.0)), F.greatest(n - 2, F.lit(1)))
    return F.when(r.isNull() | (n < 3), F.lit(None).cast("double")).when(F.abs(r) >= 1.0, F.lit(0.0)).otherwise(p)


def correlation_significance(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    m = correlation_matrix(df, cols, by=by)
    p = correlation_p(F.col("r"), F.col("n"))
    with_p = m.withColumn("p_value", p)
    return with_p.withColumn("stars", F.when(F.col("p_value").isNull(), F.lit("")).otherwise(stars(F.col("p_value"))))


def linear_fit(df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = ()) -> DataFrame:
    """OLS of y on x per pair over the rows where both are present, for each group of ``by``."""
    aggs = []
    for x, y in pairs:
        k = f"{x}__{y}"
        aggs += [
            F.regr_count(y, x).alias(f"n_{k}"),
            F.regr_slope(y, x).alias(f"slope_{k}"),
            F.regr_intercept(y, x).alias(f"icpt_{k}"),
            F.regr_sxx(y, x).alias(f"sxx_{k}"),
            F.regr_syy(y, x).alias(f"syy_{k}"),
            F.regr_sxy(y, x).alias(f"sxy_{k}"),
            F.regr_avgx(y, x).alias(f"xbar_{k}"),
            F.min(F.when(F.col(y).isNotNull(), F.col(x))).alias(f"xmin_{k}"),
            F.max(F.when(F.col(y).isNotNull(), F.col(x))).alias(f"xmax_{k}"),
        ]
    agg = df.groupBy(*by).agg(*aggs)
    rows = []
    for x, y in pairs:
        k = f"{x}__{y}"
        rows.append(
            F.struct(
                F.lit(x).alias("x"),
                F.lit(y).alias("y"),
                F.col(f"n_{k}").cast("bigint").alias("n"),
                F.col(f"slope_{k}").alias("slope"),
                F.col(f"icpt_{k}").alias("intercept"),
                F.col(f"sxx_{k}").alias("sxx"),
                F.col(f"syy_{k}").alias("syy"),
                F.col(f"sxy_{k}").alias("sxy"),
                F.col(f"xbar_{k}").alias("xbar"),
                F.col(f"xmin_{k}").alias("xmin"),
                F.col(f"xmax_{k}").alias("xmax"),
            )
        )
    return agg.select(*by, F.inline(F.array(*rows)))


def fit_statistics(fits: DataFrame) -> DataFrame:
    """r, R squared, p and the slope's standard error from the fit aggregates."""
    ok = (F.col("n") >= 3) & (F.col("sxx") > 0)
    r = F.when(ok, F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))))
    n = F.col("n")
    stderr = F.sqrt(F.try_divide(F.greatest(F.lit(0.0), F.lit(1.0) - F.col("r") * F.col("r")) * F.col("syy"), (n.cast("double") - 2) * F.col("sxx")))
    return (
        fits.withColumn("slope", F.when(ok, F.col("slope")))
        .withColumn("intercept", F.when(ok, F.col("intercept")))
        .withColumn("r", r)
        .withColumn("r2", F.col("r") * F.col("r"))
        .withColumn("p_value", correlation_p(F.col("r"), n))
        .withColumn("stderr", F.when(ok, stderr))
    )


def fit_band(fits: DataFrame, points: int = 100, level: float = 0.95) -> DataFrame:
    """Fitted line with the analytic confidence band of the mean on an even grid."""
    ok = fits.where((F.col("n") >= 3) & (F.col("sxx") > 0))
    sse = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    base = ok.select(
        F.col("x").alias("x_col"),
        F.col("y").alias("y_col"),
        "n",
        "slope",
        "intercept",
        "xbar",
        "sxx",
        "xmin",
        "xmax",
        F.sqrt(sse / (F.col("n").cast("double") - 2)).alias("_s"),
        t_quantile(F.lit(1 - (1 - level) / 2), F.col("n") - 2).alias("_q"),
    )
    grid = base.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    xv = F.col("xmin") + F.col("point").cast("double") * (F.col("xmax") - F.col("xmin")) / F.lit(float(points - 1))
    fitted = F.col("intercept") + F.col("slope") * F.col("x")
    half = F.col("_q") * F.col("_s") * F.sqrt(F.lit(1.0) / F.col("n") + (F.col("x") - F.col("xbar")) ** 2 / F.col("sxx"))
    return (
        grid.withColumn("x", xv)
        .withColumn("fitted", fitted)
        .withColumn("_half", half)
        .select(
            "x_col",
            "y_col",
            F.col("point").cast("int").alias("point"),
            "x",
            "fitted",
            (F.col("fitted") - F.col("_half")).alias("lower"),
            (F.col("fitted") + F.col("_half")).alias("upper"),
        )
    )
