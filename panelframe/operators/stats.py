"""Distribution statistics over long (group, value) rows.

Inputs are long frames with a ``measure`` column (see ``to_long``) and
optional entity keys.  Every operator handles all measures and groups in
one job.  Panel-wide order statistics use ``exact_quantiles`` (distributed
positions); per-entity groups, whose size is bounded by the number of
periods, use the built-in ``percentile`` aggregate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelframe.functions.distributions import norm_cdf, norm_ppf
from panelframe.operators.order_stats import exact_quantiles, positions, rank_within

#: Bandwidths from a value at which its Gaussian kernel falls below rounding.
KERNEL_REACH = 8.5


def describe(long: DataFrame, groups: Sequence[str] = ("measure",), value: str = "value") -> DataFrame:
    """Count, mean, exact median, sample sd, extremes, corrected skewness and kurtosis.

    Spark's ``skewness`` and ``kurtosis`` are the population moments g1 and
    g2; the bias corrections give G1 and G2 as a statistics package reports.
    """
    g = list(groups)
    v = F.col(value)
    moments = long.where(v.isNotNull()).groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("sd"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.var_pop(v).alias("_m2"),
        F.skewness(v).alias("_g1"),
        F.kurtosis(v).alias("_g2"),
    )
    medians = exact_quantiles(long, g, value, [0.5], ["median"]).drop("n")
    n = F.col("n").cast("double")
    ok = F.col("_m2") > 0
    skew = F.when((F.col("n") >= 3) & ok, F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when((F.col("n") >= 4) & ok, ((n + 1) * F.col("_g2") + 6) * (n - 1) / ((n - 2) * (n - 3)))
    joined = moments.join(F.broadcast(medians), g, "left")
    return joined.select(
        *g,
        F.col("n").cast("bigint").alias("n"),
        "mean",
        "median",
        "sd",
        "min",
        "max",
        skew.alias("skewness"),
        kurt.alias("kurtosis"),
        (F.col("mean") - 3 * F.col("sd")).alias("minus_3sd"),
        (F.col("mean") - F.col("sd")).alias("minus_1sd"),
        (F.col("mean") + F.col("sd")).alias("plus_1sd"),
        (F.col("mean") + 3 * F.col("sd")).alias("plus_3sd"),
    )


def histogram(long: DataFrame, bins: int = 30, groups: Sequence[str] = ("measure",), value: str = "value") -> DataFrame:
    """Equal-width bin counts from min to max; the last bin also holds the max.

    Bin edges are ``min + i * w``; a value is placed by division and then
    nudged to the neighbouring bin when float rounding put it on the wrong
    side of an edge, so counts follow the stated edges exactly.  Empty bins
    come from a grid built from the per-group extremes.
    """
    g = list(groups)
    v = F.col(value)
    vals = long.where(v.isNotNull())
    ext = vals.groupBy(*g).agg(F.min(v).alias("_min"), F.max(v).alias("_max"))
    w = (F.col("_max") - F.col("_min")) / F.lit(float(bins))
    joined = vals.join(F.broadcast(ext), g)
    raw_bin = F.least(F.floor(F.try_divide(v - F.col("_min"), w)).cast("int") + 1, F.lit(bins))
    raw_bin = F.coalesce(F.greatest(raw_bin, F.lit(1)), F.lit(1))

    def lower_of(b: Column) -> Column:
        return F.col("_min") + (b - 1).cast("double") * w

    def upper_of(b: Column) -> Column:
        return F.col("_min") + b.cast("double") * w

    b0 = F.col("_b0")
    fixed = (
        F.when(F.col("_max") == F.col("_min"), F.lit(1))
        .when((b0 > 1) & (v < lower_of(b0)), b0 - 1)
        .when((b0 < bins) & (v >= upper_of(b0)), b0 + 1)
        .otherwise(b0)
    )
    counts = joined.withColumn("_b0", raw_bin).withColumn("bin", fixed).groupBy(*g, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ext.select(
        *g,
        "_min",
        "_max",
        F.explode(F.when(F.col("_max") == F.col("_min"), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"),
    )
    width = (F.col("_max") - F.col("_min")) / F.lit(float(bins))
    grid = grid.select(
        *g,
        "bin",
        F.when(F.col("_max") == F.col("_min"), F.col("_min")).otherwise(F.col("_min") + (F.col("bin") - 1).cast("double") * width).alias("lower"),
        F.when(F.col("_max") == F.col("_min"), F.col("_min"))
        .when(F.col("bin") == bins, F.col("_max"))
        .otherwise(F.col("_min") + F.col("bin").cast("double") * width)
        .alias("upper"),
    )
    return grid.join(counts, [*g, "bin"], "left").select(
        *g, F.col("bin").cast("int").alias("bin"), "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def kde(long: DataFrame, points: int = 200, cut: float = 3.0, groups: Sequence[str] = ("measure",), value: str = "value") -> DataFrame:
    """Gaussian kernel density on an even grid, bandwidth ``s * n^(-1/5)``.

    Equal values are counted once with a weight first; each distinct value
    then adds its kernel at the grid points within ``KERNEL_REACH`` bandwidths,
    beyond which it is below rounding, and the per-task partial sums are
    combined by point, so the shuffle carries groups x points rows.
    """
    g = list(groups)
    v = F.col(value)
    vals = long.where(v.isNotNull())
    st = vals.groupBy(*g).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp(v).alias("_s"), F.min(v).alias("_min"), F.max(v).alias("_max")
    ).where((F.col("_n") >= 2) & (F.col("_s") > 0))
    st = st.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    st = st.withColumn("_lo", F.col("_min") - cut * F.col("_h")).withColumn("_step", ((F.col("_max") + cut * F.col("_h")) - F.col("_lo")) / F.lit(float(points - 1)))
    weighted = vals.groupBy(*g, value).agg(F.count(F.lit(1)).alias("_w"))
    joined = weighted.join(F.broadcast(st), g)
    reach = F.lit(KERNEL_REACH) * F.col("_h")
    first = F.greatest(F.lit(0), F.ceil((v - reach - F.col("_lo")) / F.col("_step")).cast("int"))
    last = F.least(F.lit(points - 1), F.floor((v + reach - F.col("_lo")) / F.col("_step")).cast("int"))
    exploded = joined.select(*g, value, "_w", "_h", "_lo", "_step", F.explode(F.when(first <= last, F.sequence(first, last))).alias("point"))
    x = F.col("_lo") + F.col("point").cast("double") * F.col("_step")
    u = (x - v) / F.col("_h")
    sums = exploded.groupBy(*g, "point").agg(F.sum(F.col("_w") * F.exp(F.lit(-0.5) * u * u)).alias("_sum"))
    grid = st.select(*g, "_n", "_h", "_lo", "_step", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    return grid.join(sums, [*g, "point"], "left").select(
        *g,
        "point",
        x.alias("x"),
        (F.coalesce("_sum", F.lit(0.0)) / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )


def lattice_columns(points: DataFrame, g: Sequence[str], x: str, y: str, grid: int) -> DataFrame:
    """Kernel sums of ``kde_2d``: one row per group and lattice column, with the sums of its points in ``_sums``."""
    columns = points.select("*", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("gx"))
    dx = F.col("_x0") + F.col("gx").cast("double") * F.col("_xs") - F.col(x)

    def kernel(gy: int) -> Column:
        dy = F.col("_y0") + F.lit(float(gy)) * F.col("_ys") - F.col(y)
        q = (F.col("_d") * dx * dx - F.lit(2.0) * F.col("_b") * dx * dy + F.col("_a") * dy * dy) / F.col("_det")
        return F.exp(F.lit(-0.5) * q)

    return columns.groupBy(*g, "gx").agg(
        F.array(*[F.sum(kernel(gy)) for gy in range(grid)]).alias("_sums"),
        *[F.first(c).alias(c) for c in ("_n", "_det", "_x0", "_xs", "_y0", "_ys")],
    )


def kde_2d(pairs: DataFrame, groups: Sequence[str], x: str = "x", y: str = "y", grid: int = 20, cut: float = 3.0) -> DataFrame:
    """Bivariate Gaussian density per group on a ``grid`` x ``grid`` lattice.

    The kernel covariance is the sample covariance times ``n^(-1/3)``.  Groups
    with a singular covariance give no rows.  Work per group is its rows
    times the lattice size.  One row sums a whole column of the lattice, so
    keys are held ``grid`` times a group instead of once for every point.
    """
    g = list(groups)
    pts = pairs.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    st = pts.groupBy(*g).agg(
        F.count(F.lit(1)).alias("_n"),
        F.var_samp(x).alias("_vx"),
        F.var_samp(y).alias("_vy"),
        F.covar_samp(x, y).alias("_cxy"),
        F.min(x).alias("_xmin"),
        F.max(x).alias("_xmax"),
        F.min(y).alias("_ymin"),
        F.max(y).alias("_ymax"),
    )
    f = F.pow(F.col("_n").cast("double"), F.lit(-1.0 / 3.0))
    st = st.select(*g, "_n", "_xmin", "_xmax", "_ymin", "_ymax", (F.col("_vx") * f).alias("_a"), (F.col("_vy") * f).alias("_d"), (F.col("_cxy") * f).alias("_b"))
    st = st.withColumn("_det", F.col("_a") * F.col("_d") - F.col("_b") * F.col("_b")).where(F.col("_det") > 0)
    st = (
        st.withColumn("_x0", F.col("_xmin") - cut * F.sqrt("_a"))
        .withColumn("_xs", (F.col("_xmax") + cut * F.sqrt("_a") - F.col("_x0")) / F.lit(float(grid - 1)))
        .withColumn("_y0", F.col("_ymin") - cut * F.sqrt("_d"))
        .withColumn("_ys", (F.col("_ymax") + cut * F.sqrt("_d") - F.col("_y0")) / F.lit(float(grid - 1)))
    )
    sums = lattice_columns(pts.join(st, g), g, x, y, grid)
    return sums.select("*", F.posexplode("_sums").alias("gy", "_sum")).select(
        *g,
        F.col("gx").cast("int").alias("gx"),
        F.col("gy").cast("int").alias("gy"),
        (F.col("_x0") + F.col("gx").cast("double") * F.col("_xs")).alias("x"),
        (F.col("_y0") + F.col("gy").cast("double") * F.col("_ys")).alias("y"),
        (F.col("_sum") / (F.col("_n") * F.lit(2 * math.pi) * F.sqrt("_det"))).alias("density"),
    )


def qq_normal(long: DataFrame, groups: Sequence[str] = ("measure",), value: str = "value") -> DataFrame:
    """Sorted values against normal quantiles of Filliben-type plotting positions, with the fit."""
    g = list(groups)
    pos = positions(long.select(*g, value), g, value, out="i")
    counts = long.where(F.col(value).isNotNull()).groupBy(*g).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    joined = pos.join(F.broadcast(counts), g)
    n = F.col("_n").cast("double")
    i = F.col("i").cast("double")
    last = F.pow(F.lit(0.5), F.lit(1.0) / n)
    m = F.when(F.col("i") == F.col("_n"), last).when(F.col("i") == 1, F.lit(1.0) - last).otherwise((i - 0.3175) / (n + 0.365))
    scored = joined.select(*g, F.col("i").cast("bigint").alias("i"), norm_ppf(m).alias("theoretical"), F.col(value).alias("sample"))
    fit = scored.groupBy(*g).agg(
        F.regr_slope("sample", "theoretical").alias("slope"),
        F.regr_intercept("sample", "theoretical").alias("intercept"),
        F.pow(F.try_divide(F.regr_sxy("sample", "theoretical"), F.sqrt(F.regr_sxx("sample", "theoretical") * F.regr_syy("sample", "theoretical"))), 2).alias("r2"),
    )
    return scored.join(F.broadcast(fit), g).select(*g, "i", "theoretical", "sample", "slope", "intercept", "r2")


def normality_test(long: DataFrame, groups: Sequence[str] = ("measure",), value: str = "value", alpha: float = 0.05) -> DataFrame:
    """Jarque-Bera test per group over every row.

    ``jb = n/6 (skewness^2 + excess kurtosis^2 / 4)`` follows a chi-squared
    distribution with two degrees of freedom for normal data, whose tail is
    ``exp(-jb/2)``.  Groups without spread have no verdict.
    """
    x = F.col(value).cast("double")
    moments = long.where(x.isNotNull()).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_pop(x).alias("_sd"), F.skewness(x).alias("skewness"), F.kurtosis(x).alias("excess_kurtosis")
    )
    spread = F.col("_sd") > 0
    jb = F.col("n") / 6.0 * (F.pow("skewness", F.lit(2.0)) + F.pow("excess_kurtosis", F.lit(2.0)) / 4.0)
    tested = moments.withColumn("jb", F.when(spread, jb)).withColumn("p_value", F.exp(-F.col("jb") / 2.0))
    verdict = F.when(F.col("p_value") > alpha, "Normal").when(F.col("p_value").isNotNull(), "Non-Normal")
    return tested.select(*groups, "n", "skewness", "excess_kurtosis", "jb", "p_value", verdict.alias("verdict"))


# ---------------------------------------------------------------------------
# Per-entity spread


def box_stats(long: DataFrame, entity: str = "country_code", groups: Sequence[str] = ("measure",), value: str = "value") -> DataFrame:
    """Quartiles, whiskers, flier count per (entity, measure) and the panel mean line.

    Each (entity, measure) group holds one value per period, so the exact
    ``percentile`` aggregate and the value list stay bounded.
    """
    g = list(groups)
    v = F.col(value)
    vals = long.where(v.isNotNull())
    per = vals.groupBy(entity, *g).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(v, [0.25, 0.5, 0.75]).alias("_q"),
        F.collect_list(v).alias("_vals"),
    )
    q1, med, q3 = F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]
    stats = per.select(entity, *g, "n", q1.alias("q1"), med.alias("median"), q3.alias("q3"), "_vals").withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    stats = stats.select(
        "*",
        F.array_min(F.filter("_vals", lambda x: x >= lo)).alias("whisker_low"),
        F.array_max(F.filter("_vals", lambda x: x <= hi)).alias("whisker_high"),
    )
    stats = stats.withColumn(
        "n_fliers", F.size(F.filter("_vals", lambda x: (x < F.col("whisker_low")) | (x > F.col("whisker_high")))).cast("bigint")
    )
    means = vals.groupBy(*g).agg(F.avg(v).alias("panel_mean"))
    return stats.join(F.broadcast(means), g).select(
        entity, *g, F.col("n").cast("bigint").alias("n"), "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "n_fliers", "panel_mean"
    )


def outlier_flags(long: DataFrame, groups: Sequence[str] = ("measure",), value: str = "value") -> DataFrame:
    """Interquartile and three-sigma fences per measure and the values beyond each."""
    g = list(groups)
    v = F.col(value)
    vals = long.where(v.isNotNull())
    q = exact_quantiles(vals, g, value, [0.25, 0.75], ["q1", "q3"])
    m = vals.groupBy(*g).agg(F.avg(v).alias("_mean"), F.stddev_samp(v).alias("_sd"))
    fences = q.join(m, g).select(
        *g,
        "n",
        "q1",
        "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lower_iqr"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("upper_iqr"),
        (F.col("_mean") - 3 * F.col("_sd")).alias("lower_3s"),
        (F.col("_mean") + 3 * F.col("_sd")).alias("upper_3s"),
    )
    flagged = vals.join(F.broadcast(fences), g)
    counts = flagged.groupBy(*g).agg(
        F.count_if((v < F.col("lower_iqr")) | (v > F.col("upper_iqr"))).cast("bigint").alias("n_iqr_outliers"),
        F.count_if((v < F.col("lower_3s")) | (v > F.col("upper_3s"))).cast("bigint").alias("n_3sigma_outliers"),
    )
    return fences.join(counts, g).select(
        *g,
        F.col("n").cast("bigint").alias("n"),
        "q1",
        "q3",
        "lower_iqr",
        "upper_iqr",
        "lower_3s",
        "upper_3s",
        "n_iqr_outliers",
        "n_3sigma_outliers",
        (F.col("n_iqr_outliers").cast("double") / F.col("n").cast("double") * 100.0).alias("iqr_outlier_pct"),
    )


def coefficient_of_variation(long: DataFrame, entity: str = "country_code", groups: Sequence[str] = ("measure",), value: str = "value") -> DataFrame:
    """``sd / |mean| * 100`` where more than 2 values exist and the mean is not 0."""
    g = list(groups)
    v = F.col(value)
    per = long.where(v.isNotNull()).groupBy(entity, *g).agg(F.count(F.lit(1)).alias("n"), F.avg(v).alias("_m"), F.stddev_samp(v).alias("_s"))
    kept = per.where((F.col("n") > 2) & (F.col("_m") != 0))
    return kept.select(entity, *g, F.col("n").cast("bigint").alias("n"), (F.col("_s") / F.abs("_m") * 100.0).alias("cv_pct"))


def entities_by_median(long: DataFrame, entity: str = "country_code", groups: Sequence[str] = ("measure",), value: str = "value") -> DataFrame:
    """Entities of each measure numbered by ascending median, ties by entity code.

    Medians are per entity (bounded groups); the numbering ranges over all
    entities of a measure and is computed by range partitioning.
    """
    g = list(groups)
    med = long.where(F.col(value).isNotNull()).groupBy(*g, entity).agg(F.median(value).alias("median"))
    return rank_within(med, g, "median", "position", method="row", tie_breakers=[entity]).select(*g, entity, "median", "position")


def period_means(long: DataFrame, period: str = "year", groups: Sequence[str] = ("measure",), value: str = "value") -> DataFrame:
    """Unweighted mean across entities per period, with the number of values."""
    g = list(groups)
    v = F.col(value)
    return long.where(v.isNotNull()).groupBy(*g, period).agg(F.avg(v).alias("mean_value"), F.count(F.lit(1)).cast("bigint").alias("n"))


def normal_tail_prob(z: Column) -> Column:
    """Upper-tail probability of the standard normal."""
    return norm_cdf(-z)
