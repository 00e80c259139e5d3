"""Process capability of measures against specification limits.

Specifications are a tiny table (one row per measure), broadcast to the
aggregated statistics.  Defects per million use the normal tails written as
column expressions, so nothing leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe import presets
from panelframe.functions.columns import clip, round_half_up
from panelframe.functions.distributions import norm_cdf, norm_pdf


def spec_table(spark: SparkSession, specs: dict[str, tuple[float, float, float]] = presets.CAPABILITY_SPECS) -> DataFrame:
    rows = [(m, float(lsl), float(usl), float(t)) for m, (lsl, usl, t) in specs.items()]
    return spark.createDataFrame(rows, "measure string, lsl double, usl double, target double")


def _indices(mu: str, s: str):
    usl, lsl = F.col("usl"), F.col("lsl")
    cpu = (usl - F.col(mu)) / (3 * F.col(s))
    cpl = (F.col(mu) - lsl) / (3 * F.col(s))
    return cpu, cpl


def capability_grade(cpk_col):
    rounded = round_half_up(cpk_col, 2)
    return F.when(rounded >= 1.33, "green").when(rounded >= 1.0, "orange").otherwise("red")


def capability(long: DataFrame, specs: DataFrame, groups: Sequence[str] = ("measure",), value: str = "value") -> DataFrame:
    """Cp, CPU, CPL, Cpk, sigma level, DPMO and grade per measure (sample sd)."""
    g = list(groups)
    v = F.col(value)
    st = long.where(v.isNotNull()).groupBy(*g).agg(F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd"))
    st = st.where(F.col("sd") > 0)
    joined = st.join(F.broadcast(specs), "measure")
    cpu, cpl = _indices("mean", "sd")
    out = joined.select(
        *g,
        "lsl",
        "usl",
        "target",
        F.col("n").cast("bigint").alias("n"),
        "mean",
        "sd",
        ((F.col("usl") - F.col("lsl")) / (6 * F.col("sd"))).alias("cp"),
        cpu.alias("cpu"),
        cpl.alias("cpl"),
    )
    out = out.withColumn("cpk", F.least("cpu", "cpl")).withColumn("sigma_level", 3 * F.col("cpk"))
    above = norm_cdf(-((F.col("usl") - F.col("mean")) / F.col("sd")))
    below = norm_cdf((F.col("lsl") - F.col("mean")) / F.col("sd"))
    out = out.withColumn("dpmo", F.lit(1e6) * (above + below))
    return out.withColumn("grade", capability_grade(F.col("cpk")))


def sigma_scorecard(
    long: DataFrame,
    entities: DataFrame,
    specs: DataFrame,
    entity: str = "country_code",
    value: str = "value",
    min_n: int = 5,
    display=(-1.0, 6.0),
    spec_measures=tuple(presets.CAPABILITY_SPECS),
) -> DataFrame:
    """Sigma level per (entity, spec measure), NULL below ``min_n`` values or at sd 0.

    Every entity gets a row for every spec measure: each entity row is
    expanded over the (few) measure names and joined to the broadcast spec
    table by measure.
    """
    v = F.col(value)
    st = long.where(v.isNotNull()).groupBy(entity, "measure").agg(F.count(F.lit(1)).alias("n"), F.avg(v).alias("_mu"), F.stddev_samp(v).alias("_s"))
    measures = F.array(*[F.lit(m) for m in spec_measures])
    grid = entities.select(entity).distinct().select(entity, F.explode(measures).alias("measure"))
    grid = grid.join(F.broadcast(specs.select("measure", "lsl", "usl")), "measure")
    joined = grid.join(st, [entity, "measure"], "left")
    cpu, cpl = _indices("_mu", "_s")
    level = F.when((F.coalesce(F.col("n"), F.lit(0)) >= min_n) & (F.col("_s") > 0), round_half_up(3 * F.least(cpu, cpl), 2))
    out = joined.select(entity, "measure", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), level.alias("sigma_level"))
    return out.withColumn("sigma_display", clip("sigma_level", display[0], display[1]))


def capability_curve(long: DataFrame, cap: DataFrame, points: int = 400, value: str = "value") -> DataFrame:
    """Fitted normal density on a grid spanning the data and the spec limits."""
    v = F.col(value)
    ext = long.where(v.isNotNull()).groupBy("measure").agg(F.min(v).alias("_min"), F.max(v).alias("_max"))
    base = cap.select("measure", "mean", "sd", "lsl", "usl").join(ext, "measure")
    base = base.withColumn("_lo", F.least(F.col("_min"), F.col("lsl") - 0.1 * F.abs("lsl"))).withColumn(
        "_hi", F.greatest(F.col("_max"), F.col("usl") + 0.1 * F.abs("usl"))
    )
    grid = base.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("_lo") + F.col("point").cast("double") * (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1))
    grid = grid.withColumn("x", x)
    zone = F.when(F.col("x") < F.col("lsl"), "below").when(F.col("x") > F.col("usl"), "above").otherwise("within")
    return grid.select("measure", F.col("point").cast("int").alias("point"), "x", norm_pdf("x", F.col("mean"), F.col("sd")).alias("pdf"), zone.alias("zone"))
