"""Forecasts of yearly series from their own trend, with held-out years to judge them by.

The model has one row for each area and cut-off year: the straight line through the
logarithms of its values up to that year, and its last value.  A forecast lies between
the line's continuation and the last value carried on at the line's slope; where it lies
is the weight that would have forecast the last known years best.  A saved model gives
forecasts for any later year without the panel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelframe.functions.columns import round_half_up

WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)
HORIZON = 3


def fit_trends(series: DataFrame, cuts: list[int]) -> DataFrame:
    """Trend of each area's positive values (country_code, year, value) up to each cut-off year.

    Every area and cut-off with a value has a row.  One value alone has slope 0.
    """
    level = F.log("value")
    rows = series.select("country_code", "year", level.alias("level"), F.explode(F.array(*map(F.lit, cuts))).alias("cut")).where("year <= cut")
    x = F.col("year") - F.col("cut")
    fitted = rows.groupBy("country_code", "cut").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("year", "level")).alias("last"), F.regr_slope("level", x).alias("slope"), F.regr_intercept("level", x).alias("line"),
    )
    last = F.col("last.level")
    return fitted.select(
        "country_code", "cut", "n", F.col("last.year").alias("last_year"), last.alias("last_level"),
        F.coalesce("slope", F.lit(0.0)).alias("slope"), F.coalesce("line", last).alias("line"),
    )


def _forecast(weight: Column) -> Column:
    on_line = F.col("line") + F.col("slope") * (F.col("year") - F.col("cut"))
    from_last = F.col("last_level") + F.col("slope") * (F.col("year") - F.col("last_year"))
    return F.exp(weight * on_line + (1 - weight) * from_last)


def choose_weights(trends: DataFrame, series: DataFrame, horizon: int = HORIZON) -> dict[int, float]:
    """For each cut-off year, the weight with the smallest mean relative error over the years after it."""
    known = trends.join(series, "country_code").where((F.col("year") > F.col("cut")) & (F.col("year") <= F.col("cut") + horizon))
    errors = [F.avg(F.abs(_forecast(F.lit(w)) / F.col("value") - 1)).alias(str(i)) for i, w in enumerate(WEIGHTS)]
    return {r["cut"]: min(zip(r[1:], WEIGHTS))[1] for r in known.groupBy("cut").agg(*errors).collect()}  # a row for each cut-off


def forecast_model(series: DataFrame, cuts: list[int], horizon: int = HORIZON) -> DataFrame:
    """Trends up to each cut-off year, each with the weight that suited the years just before it."""
    trends = fit_trends(series, sorted({*cuts, *(c - horizon for c in cuts)}))
    weights = choose_weights(trends.where(F.col("cut").isin([c - horizon for c in cuts])), series, horizon)
    weight = F.coalesce(*[F.when(F.col("cut") == c, weights.get(c - horizon, 1.0)) for c in cuts])
    return trends.where(F.col("cut").isin(cuts)).withColumn("weight", weight)


def forecast(model: DataFrame, cut: int, horizon: int = HORIZON) -> DataFrame:
    """Forecasts (country_code, year, predicted) for the years after a cut-off year of a model."""
    years = model.where(F.col("cut") == cut).withColumn("year", F.explode(F.sequence(F.lit(cut + 1), F.lit(cut + horizon))))
    # rounded, so that the order in which sums were added can't show
    return years.select("country_code", "year", F.greatest(round_half_up(_forecast(F.col("weight")), 4), F.lit(1e-4)).alias("predicted"))
