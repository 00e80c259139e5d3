"""Statistical process control over keyed series.

A series is the rows of one key ordered by period.  Every statistic is a
window over the key, so a series is processed in one task; series here are
one value per period, which bounds their length by the calendar.  Nelson
runs are found by window sums over fixed row frames and then spread back
over the run with a forward-looking frame, so no per-row Python is needed.
"""

from __future__ import annotations

import math

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelframe import presets


def _windows(keys: Sequence[str], order: str):
    part = Window.partitionBy(*keys) if keys else Window.partitionBy()
    ordered = part.orderBy(order)
    whole = part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return part, ordered, whole


def series(df: DataFrame, keys: Sequence[str], order: str, value: str, min_points: int = 2) -> DataFrame:
    """Non-null points of each series with at least ``min_points`` of them."""
    _, _, whole = _windows(keys, order)
    pts = df.where(F.col(value).isNotNull())
    return pts.withColumn("_npts", F.count(F.lit(1)).over(whole)).where(F.col("_npts") >= min_points).drop("_npts")


def imr(df: DataFrame, keys: Sequence[str], order: str, value: str, d2: float = presets.D2_CONSTANT, d4: float = presets.D4_CONSTANT) -> DataFrame:
    """Individuals and moving-range chart columns for every point of every series."""
    _, ordered, whole = _windows(keys, order)
    x = F.col(value)
    step = df.withColumn("mr", F.abs(x - F.lag(x).over(ordered)))
    step = step.withColumn("centre", F.avg(x).over(whole)).withColumn("_mrbar", F.avg("mr").over(whole))
    step = (
        step.withColumn("sigma", F.col("_mrbar") / F.lit(d2))
        .withColumn("ucl", F.col("centre") + 3 * F.col("sigma"))
        .withColumn("lcl", F.col("centre") - 3 * F.col("sigma"))
        .withColumn("mr_ucl", F.lit(d4) * F.col("_mrbar"))
    )
    step = step.withColumn("x_out", (x > F.col("ucl")) | (x < F.col("lcl"))).withColumn(
        "mr_out", F.coalesce(F.col("mr") > F.col("mr_ucl"), F.lit(False))
    )
    return step.withColumn("n_out", F.count_if(F.col("x_out")).over(whole).cast("bigint")).drop("_mrbar")


def nelson(df: DataFrame, keys: Sequence[str], order: str, value: str, run_side: int = 9, run_trend: int = 6) -> DataFrame:
    """Rules 1-3 over columns ``centre``, ``ucl`` and ``lcl`` (from ``imr``).

    Rule 2: ``run_side`` points strictly on one side of the centre.  Rule 3:
    ``run_trend`` points whose successive differences all share one strict
    sign.  A point on the centre or a tie breaks a run.  Every point of a
    qualifying run is flagged.
    """
    _, ordered, whole = _windows(keys, order)
    x = F.col(value)
    side = F.signum(x - F.col("centre"))
    back_side = ordered.rowsBetween(-(run_side - 1), 0)
    fwd_side = ordered.rowsBetween(0, run_side - 1)
    n_diff = run_trend - 1
    back_trend = ordered.rowsBetween(-(n_diff - 1), 0)
    fwd_trend = ordered.rowsBetween(0, n_diff)
    out = df.withColumn("_side", side).withColumn("_diff", F.signum(x - F.lag(x).over(ordered)))
    out = out.withColumn(
        "_end2",
        (F.abs(F.sum("_side").over(back_side)) == run_side) & (F.count("_side").over(back_side) == run_side),
    ).withColumn(
        "_end3",
        (F.abs(F.sum("_diff").over(back_trend)) == n_diff) & (F.count("_diff").over(back_trend) == n_diff),
    )
    out = out.withColumn("rule1", (x > F.col("ucl")) | (x < F.col("lcl")))
    out = out.withColumn("rule2", F.coalesce(F.max(F.col("_end2").cast("int")).over(fwd_side) == 1, F.lit(False)))
    out = out.withColumn("rule3", F.coalesce(F.max(F.col("_end3").cast("int")).over(fwd_trend) == 1, F.lit(False)))
    out = out.withColumn("any_rule", F.col("rule1") | F.col("rule2") | F.col("rule3"))
    return out.withColumn("n_flagged", F.count_if(F.col("any_rule")).over(whole).cast("bigint")).drop("_side", "_diff", "_end2", "_end3")


def ewma(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    lam: float = 0.2,
    L: float = 3.0,
    limits: str = "varying",
    prefix: str = "",
) -> DataFrame:
    """EWMA with ``z_0`` equal to the series mean, so the first value is not used.

    ``z_t = lam x_t + (1 - lam) z_(t-1)`` has the closed form
    ``z_t = r^t mu + lam sum_{1<=j<=t} r^(t-j) x_j`` with ``r = 1 - lam``; the
    sum runs over the last terms whose weight a double can tell from 0, so
    series may have any length.  ``limits='varying'`` uses the
    sample sd and time-varying limits; ``'flat'`` uses constant
    ``mu +/- L sd`` with the population sd.  Limit and flag columns are
    named ``{prefix}ucl``, ``{prefix}lcl`` and ``{prefix}out``.
    """
    _, ordered, whole = _windows(keys, order)
    r = 1.0 - lam
    x = F.col(value)
    terms = math.ceil(math.log(1e-18) / math.log(r)) if 0 < r < 1 else 0
    recent = ordered.rowsBetween(-terms, Window.currentRow)
    out = df.withColumn("_t", (F.row_number().over(ordered) - 1).cast("double"))
    out = out.withColumn("_mu", F.avg(x).over(whole))
    sd = F.stddev_samp(x) if limits == "varying" else F.stddev_pop(x)
    out = out.withColumn("_sd", sd.over(whole))
    term = F.coalesce(F.when(F.col("_t") >= 1, x.cast("double")), F.lit(0.0))
    out = out.withColumn("_s", F.collect_list(term).over(recent))
    total = F.aggregate("_s", F.lit(0.0), lambda s, v: s * F.lit(r) + v)
    out = out.withColumn("z", F.pow(F.lit(r), F.col("_t")) * F.col("_mu") + F.lit(lam) * total)
    if limits == "varying":
        width = F.lit(L) * F.col("_sd") * F.sqrt(F.lit(lam / (2 - lam)) * (F.lit(1.0) - F.pow(F.lit(r), F.lit(2.0) * (F.col("_t") + 1))))
    else:
        width = F.lit(L) * F.col("_sd")
    ucl, lcl = f"{prefix}ucl", f"{prefix}lcl"
    out = out.withColumn(ucl, F.col("_mu") + width).withColumn(lcl, F.col("_mu") - width)
    out = out.withColumn(f"{prefix}out", (F.col("z") > F.col(ucl)) | (F.col("z") < F.col(lcl)))
    return out.drop("_t", "_mu", "_sd", "_s")


def control_bands(long: DataFrame, entity: str = "country_code", groups: Sequence[str] = ("measure",), value: str = "value") -> DataFrame:
    """Per-entity mean +/- 1 and 3 population sd, beside global mean +/- 3 sample sd."""
    g = list(groups)
    v = F.col(value)
    vals = long.where(v.isNotNull())
    per = vals.groupBy(entity, *g).agg(F.avg(v).alias("mean"), F.stddev_pop(v).alias("sd_pop"))
    glob = vals.groupBy(*g).agg(F.avg(v).alias("global_mean"), F.stddev_samp(v).alias("_gsd"))
    joined = per.join(F.broadcast(glob), g)
    return joined.select(
        entity,
        *g,
        "mean",
        "sd_pop",
        (F.col("mean") - F.col("sd_pop")).alias("band1_low"),
        (F.col("mean") + F.col("sd_pop")).alias("band1_high"),
        (F.col("mean") - 3 * F.col("sd_pop")).alias("band3_low"),
        (F.col("mean") + 3 * F.col("sd_pop")).alias("band3_high"),
        "global_mean",
        (F.col("global_mean") - 3 * F.col("_gsd")).alias("global_low"),
        (F.col("global_mean") + 3 * F.col("_gsd")).alias("global_high"),
    )
