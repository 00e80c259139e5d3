"""Per-row enrichment: growth, rolling means, scores, cohort flags and ranks.

Series operators use a window partitioned by the entity and ordered by the
period.  After staging there is one row per entity and period, so each
window partition holds at most one row per period and stays small however
large the panel grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelframe import presets
from panelframe.functions.columns import col, pct_change, round_half_up


def series_window(entity: str | Sequence[str] = "country_code", period: str = "year"):
    keys = [entity] if isinstance(entity, str) else list(entity)
    if not keys:
        return Window.orderBy(period)
    return Window.partitionBy(*keys).orderBy(period)


def growth(value: str, entity: str | Sequence[str] = "country_code", period: str = "year", digits: int | None = 2) -> Column:
    """Percent change against the previous row of the series (not year - 1).

    NULL on the first row, when either value is NULL, or when the base is 0.
    """
    prev = F.lag(value).over(series_window(entity, period))
    g = pct_change(F.col(value), prev)
    return round_half_up(g, digits) if digits is not None else g


def rolling_mean(value: str, rows: int = 3, entity: str = "country_code", period: str = "year", digits: int | None = 2) -> Column:
    """Mean of this row and up to ``rows - 1`` earlier rows of the series."""
    w = series_window(entity, period).rowsBetween(-(rows - 1), 0)
    m = F.avg(value).over(w)
    return round_half_up(m, digits) if digits is not None else m


def rank_in_period(value: str, period: str = "year", descending: bool = True) -> Column:
    """Rank within the period, ties sharing the lowest rank with gaps, NULLs last."""
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    return F.rank().over(Window.partitionBy(period).orderBy(order)).cast("bigint")


def running_count(predicate: Column, order: str = "year", partition: Sequence[str] = ()) -> Column:
    """Number of rows so far (this one included) where the predicate holds."""
    w = Window.partitionBy(*partition).orderBy(order) if partition else Window.orderBy(order)
    w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.count(F.when(predicate, 1)).over(w).cast("bigint")


def weighted_health_score(gdp_per_capita="gdp_per_capita_usd", inflation="inflation_pct", unemployment="unemployment_pct") -> Column:
    """Score out of 100: income (50), price stability (25) and jobs (25).

    Missing inflation is taken as 5 and missing unemployment as 10.  ``least``
    skips NULL, so a missing GDP per capita earns the full 50 points.
    """
    pc, infl, unemp = col(gdp_per_capita), col(inflation), col(unemployment)
    income = F.least(pc / F.lit(80000.0) * F.lit(50.0), F.lit(50.0))
    prices = F.greatest(F.lit(25.0) - F.abs(F.coalesce(infl, F.lit(5.0)) - F.lit(2.0)) * F.lit(2.0), F.lit(0.0))
    jobs = F.greatest(F.lit(25.0) - F.coalesce(unemp, F.lit(10.0)) * F.lit(2.0), F.lit(0.0))
    return round_half_up(income + prices + jobs, 1)


def linear_health_score(gdp_per_capita="gdp_per_capita", inflation="inflation", unemployment="unemployment_rate") -> Column:
    """Score of the batch module: income up to 40, each rate up to 30.

    ``least`` and ``greatest`` skip NULL: a missing GDP per capita earns 40
    and a missing rate 0; deflation can lift the total above 100.
    """
    pc, infl, unemp = col(gdp_per_capita), col(inflation), col(unemployment)
    income = F.least(pc / F.lit(500.0), F.lit(40.0))
    prices = F.greatest(F.lit(0.0), F.lit(30.0) - F.lit(2.0) * infl)
    jobs = F.greatest(F.lit(0.0), F.lit(30.0) - F.lit(2.0) * unemp)
    return round_half_up(income + prices + jobs, 1)


def flag_cohort(df: DataFrame, codes: DataFrame, key: str = "country_code", code_col: str = "area_code", flag: str = "is_cohort") -> DataFrame:
    """Add a boolean membership flag from a list of codes; NULL keys are false.

    ``codes`` is made distinct first, so repeated list rows never duplicate
    panel rows.  The list is joined by key; adaptive execution broadcasts it
    when its measured size is small and shuffles it otherwise.
    """
    listed = codes.select(F.col(code_col).alias(key)).distinct().withColumn("_member", F.lit(True))
    joined = df.join(listed, key, "left")
    out_cols = [c if c != key else key for c in df.columns]
    return joined.select(*out_cols, F.coalesce(F.col("_member"), F.lit(False)).alias(flag))


def performance_tier(score: str | Column, cuts: tuple[float, float, float] = presets.LATEST_TIER_CUTS) -> Column:
    from panelframe.functions.columns import tier

    return tier(score, cuts, presets.TIER_LABELS)


def filled_pct_change(
    df: DataFrame,
    measures: Sequence[str],
    entity: str = "country_code",
    period: str = "year",
    suffix: str = "_pct_change",
) -> DataFrame:
    """Unrounded percent change of each measure against the previous row of its series,
    after carrying the last known value forward over gaps.

    A NULL takes the series' last earlier non-null value (leading NULLs stay
    NULL); the change is NULL on a series' first row, when either filled value
    is NULL, or when the previous filled value is 0.  Both steps share one
    partitioning by entity, so the plan has a single shuffle.
    """
    w = series_window(entity, period)
    filled = df.select(
        entity,
        period,
        *[F.last(m, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(m) for m in measures],
    )
    return filled.select(
        entity,
        period,
        *[pct_change(F.col(m), F.lag(m).over(w)).alias(f"{m}{suffix}") for m in measures],
    )
