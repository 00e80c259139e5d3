"""Staging and reshaping of the indicator panel.

The raw panel has no key: an area and year can be loaded several times, and
whole rows repeat.  Staging drops exact repeats, then collapses each
(code, year) to one row.  The exact-repeat removal shuffles on the whole row,
so a hot key with many distinct rows still spreads over many tasks; the
per-key aggregation then runs with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelframe import presets
from panelframe.functions.columns import round_half_even_scaled, round_half_up

# A decimal number in plain or scientific notation with an optional sign.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A date that is a bare four-digit year, white space allowed around it.
YEAR_PATTERN = r"^\s*([0-9]{4})\s*$"


def stage_panel(raw: DataFrame) -> DataFrame:
    """One row per (country_code, year) with the staged measure names.

    ``raw`` must already carry NULL for NaN (see ``clean_raw_panel``).  Rows
    without code, year or GDP are dropped; every other row is kept, whatever
    its year or GDP sign.  Measures are the mean of the key's non-null values.
    """
    kept = raw.where(
        F.col("country_code").isNotNull() & F.col("year").isNotNull() & F.col("gdp_current_usd").isNotNull()
    ).dropDuplicates()
    return kept.groupBy("country_code", "year").agg(
        F.min("country_name").alias("country_name"),
        *[F.avg(src).alias(dst) for src, dst in presets.STAGED_NAMES.items()],
    ).select("country_code", "country_name", "year", *presets.STAGED_MEASURES)


def stage_panel_bounded(
    raw: DataFrame,
    first_year: int = presets.PANEL_FIRST_YEAR,
    last_year: int = presets.PANEL_LAST_YEAR,
) -> DataFrame:
    """The batch module's staged panel: a year window, title-cased names, rounded measures."""
    kept = raw.where(
        F.col("country_code").isNotNull()
        & F.col("gdp_current_usd").isNotNull()
        & F.col("year").between(first_year, last_year)
    ).dropDuplicates()
    agg = kept.groupBy("country_code", "year").agg(
        F.min("country_name").alias("_name"),
        *[F.avg(src).alias(dst) for src, dst in presets.BOUNDED_NAMES.items()],
    )
    return agg.select(
        F.initcap("_name").alias("country"),
        "country_code",
        "year",
        round_half_up("gdp", 2).alias("gdp"),
        round_half_up("gdp_per_capita", 2).alias("gdp_per_capita"),
        round_half_up("inflation", 2).alias("inflation"),
        round_half_up("unemployment_rate", 2).alias("unemployment_rate"),
        round_half_up("population", 0).cast("bigint").alias("population"),
    )


def parse_year(date: str | Column) -> Column:
    """The year of a date text that is exactly four digits after trimming, else NULL."""
    d = F.col(date) if isinstance(date, str) else date
    digits = F.regexp_extract(d, YEAR_PATTERN, 1)
    return F.when(d.rlike(YEAR_PATTERN), digits.cast("int"))


def parse_number(value: str | Column) -> Column:
    """A numeric text in plain or scientific notation as a double, else NULL."""
    v = F.col(value) if isinstance(value, str) else value
    t = F.trim(v)
    return F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))


def clean_observations(observations: DataFrame) -> DataFrame:
    """Typed long rows (code, name, year, value, indicator) of usable records.

    A record is usable when its date is a four-digit year and its value a
    number.  Repeats and revisions are all kept.
    """
    typed = observations.select(
        F.col("country.id").alias("country_code"),
        F.col("country.value").alias("country_name"),
        parse_year("date").alias("year"),
        parse_number("value").alias("value"),
        F.col("indicator_name").alias("indicator"),
    )
    return typed.where(F.col("year").isNotNull() & F.col("value").isNotNull())


def pivot_observations(
    cleaned: DataFrame,
    indicators: Sequence[str] = presets.CORE_INDICATORS,
    digits: int = 2,
) -> DataFrame:
    """Long observations to one wide row per (code, name, year).

    Repeated observations are averaged, then rounded ties-to-even on the
    scaled value.  The pivot values are explicit, so the output schema never
    depends on the data and Spark plans one aggregation with no extra job.
    """
    rows = cleaned.where(
        F.col("country_code").isNotNull()
        & F.col("country_name").isNotNull()
        & F.col("indicator").isin(list(indicators))
    )
    wide = rows.groupBy("country_code", "country_name", "year").pivot("indicator", list(indicators)).agg(F.avg("value"))
    return wide.select(
        "country_code",
        "country_name",
        "year",
        *[round_half_even_scaled(F.col(i), digits).alias(i) for i in indicators],
    )


def to_long(df: DataFrame, ids: Sequence[str], measures: Sequence[str], name: str = "measure", value: str = "value") -> DataFrame:
    """Wide to long, one row per id and non-null measure."""
    casted = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in measures])
    return casted.unpivot(list(ids), list(measures), name, value).where(F.col(value).isNotNull())


def unpivot_panel(staged: DataFrame, measures: Sequence[str] = presets.STAGED_MEASURES) -> DataFrame:
    return to_long(staged, ["country_code", "year"], measures)


def to_matrix(
    df: DataFrame,
    row: str,
    column: str,
    value: str,
    column_values: Sequence,
    prefix: str = "",
    fill: float | None = None,
) -> DataFrame:
    """Row-by-column matrix of means, with an explicit column list."""
    wide = df.groupBy(row).pivot(column, list(column_values)).agg(F.avg(value))
    cols = [F.col(f"`{v}`").alias(f"{prefix}{v}") for v in column_values]
    out = wide.select(row, *cols)
    if fill is not None:
        out = out.fillna(fill, subset=[f"{prefix}{v}" for v in column_values])
    return out


def entity_year_matrix(
    staged: DataFrame,
    value: str = "gdp_per_capita_usd",
    first_year: int = presets.PANEL_FIRST_YEAR,
    last_year: int = presets.PANEL_LAST_YEAR,
) -> DataFrame:
    return to_matrix(staged, "country_code", "year", value, list(range(first_year, last_year + 1)), prefix="y")


def select_entities(df: DataFrame, members: DataFrame, key: str = "country_code", member_key: str = "area_code") -> DataFrame:
    """Rows whose key is on a member list, through a semi join (no duplicates from the list)."""
    listed = members.select(F.col(member_key).alias(key)).distinct()
    return df.join(listed, key, "left_semi")


def since_period(df: DataFrame, start: int | str | None = presets.PANEL_FIRST_YEAR, period: str = "year") -> DataFrame:
    """Rows with ``period >= start``; an unset or empty start means 2000."""
    if start is None or (isinstance(start, str) and start.strip() == ""):
        start = presets.PANEL_FIRST_YEAR
    return df.where(F.col(period) >= F.lit(int(start)))
