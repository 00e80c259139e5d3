"""Operators on each area's yearly series: completed series, and spells below an earlier peak."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelframe import presets


def balanced_panel(
    staged: DataFrame,
    measures: Sequence[str] = presets.STAGED_MEASURES,
    first_year: int = presets.PANEL_FIRST_YEAR,
    last_year: int = presets.PANEL_LAST_YEAR,
) -> DataFrame:
    """One row for each area, year and measure, with gaps inside a series filled on a straight line.

    ``status`` is 'observed' (the value is unchanged), 'interpolated' (between the nearest
    years that have the measure) or 'missing' (before the first or after the last of them).
    A year without a row and a row without the measure are the same.  An area's rows meet in
    one task, which then holds one row for each year.
    """
    rows = staged.where(F.col("year").between(first_year, last_year))
    known = rows.groupBy("country_code").agg(F.map_from_entries(F.collect_list(F.struct("year", F.struct(*measures)))).alias("known"))
    grid = known.select("country_code", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"), "known")
    series = grid.select("country_code", "year", F.try_element_at("known", "year").alias("own")).select("country_code", "year", "own.*")
    order = Window.partitionBy("country_code").orderBy("year")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    filled = []
    for m in measures:
        point = F.when(F.col(m).isNotNull(), F.struct("year", F.col(m).alias("x")))
        filled.append(F.struct(F.lit(m).alias("measure"), F.col(m).alias("x"), F.last(point, True).over(before).alias("a"), F.first(point, True).over(after).alias("b")).alias(m))
    long = series.select("country_code", "year", *filled).select("country_code", "year", F.explode(F.array(*measures)).alias("p"))
    a, b = F.col("p.a"), F.col("p.b")
    line = a["x"] + (b["x"] - a["x"]) * (F.col("year") - a["year"]) / (b["year"] - a["year"])
    status = F.when(F.col("p.x").isNotNull(), "observed").when(line.isNotNull(), "interpolated").otherwise("missing")
    return long.select("country_code", "year", "p.measure", F.coalesce("p.x", line).alias("value"), status.alias("status"))


def slump_episodes(staged: DataFrame, value: str = "gdp_usd") -> DataFrame:
    """Every unbroken run of an area's years below its highest earlier value.

    Years without a row are passed over, and a value equal to the peak is not below it.
    Each row that isn't below the peak sets it, so an episode is what follows such a row
    until the next one; ``recovery_year`` is that next one's year, NULL while the spell lasts.
    """
    rows = staged.where(F.col(value) > 0).select("country_code", "year", F.col(value).alias("x"))
    order = Window.partitionBy("country_code").orderBy("year")
    peak = F.max("x").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = rows.withColumn("below", F.coalesce(F.col("x") < peak, F.lit(False)))
    numbered = marked.withColumn("run", F.count_if(~F.col("below")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy("country_code", "run").agg(
        F.min("year").alias("peak_year"),
        F.max("x").alias("peak"),
        F.min(F.when(F.col("below"), F.struct("x", "year"))).alias("trough"),
    )
    recovery = F.lead("peak_year").over(Window.partitionBy("country_code").orderBy("run"))
    return runs.withColumn("recovery_year", recovery).where(F.col("trough").isNotNull()).select(
        "country_code",
        "peak_year",
        F.col("peak").alias(f"peak_{value}"),
        F.col("trough.year").alias("trough_year"),
        F.col("trough.x").alias(f"trough_{value}"),
        ((F.col("trough.x") - F.col("peak")) / F.col("peak") * 100).alias("depth_pct"),
        "recovery_year",
        (F.col("recovery_year") - F.col("peak_year")).alias("years_to_recover"),
    )


def growth_decomposition(staged: DataFrame, areas: DataFrame) -> DataFrame:
    """Each year's change of the world GDP total, by region: growth of areas in both years, entries and exits.

    The base is the panel's previous year, even across missing ones.  The shares are percent
    of the base year's world total, and NULL if that is 0.  Codes without a region form one.
    """
    years = staged.select("year").distinct()  # bounded by the calendar
    following = years.select("year", F.lead("year").over(Window.orderBy("year")).alias("next"))
    rows = staged.select("country_code", "year", "gdp_usd").join(F.broadcast(following), "year")
    sides = rows.select("country_code", F.explode(F.array(
        F.struct("year", F.col("gdp_usd").alias("now"), F.lit(None).cast("double").alias("base")),
        F.struct(F.col("next").alias("year"), F.lit(None).cast("double").alias("now"), F.col("gdp_usd").alias("base")),
    )).alias("side")).select("country_code", "side.*")
    changes = sides.where(F.col("year").isNotNull()).groupBy("country_code", "year").agg(F.max("now").alias("now"), F.max("base").alias("base"))
    placed = changes.join(areas.select(F.col("area_code").alias("country_code"), "region"), "country_code", "left")
    both, entered, left = (F.col(a).isNotNull() & F.col(b).isNotNull() if b else F.col(a).isNull() for a, b in (("now", "base"), ("base", None), ("now", None)))

    def total(group, amount):
        return F.coalesce(F.sum(F.when(group, amount)), F.lit(0.0))

    by_region = placed.groupBy("year", "region").agg(
        F.count_if(both).alias("areas_both"), F.count_if(entered).alias("areas_entered"), F.count_if(left).alias("areas_left"),
        total(both, F.col("now") - F.col("base")).alias("same"), total(entered, F.col("now")).alias("entry"), total(left, -F.col("base")).alias("exit"),
        total(F.col("base").isNotNull(), F.col("base")).alias("base"),
    )
    world = F.sum("base").over(Window.partitionBy("year"))  # one row for each region
    share = {c: F.when(F.col("world") != 0, F.col(c) / F.col("world") * 100) for c in ("same", "entry", "exit")}
    first = years.agg(F.min("year")).scalar()
    return by_region.withColumn("world", world).withColumn("first", first).where(F.col("year") > F.col("first")).select(
        "year", "region", "areas_both", "areas_entered", "areas_left",
        share["same"].alias("same_area_pp"), share["entry"].alias("entry_pp"), share["exit"].alias("exit_pp"),
        (share["same"] + share["entry"] + share["exit"]).alias("total_pp"),
    )
