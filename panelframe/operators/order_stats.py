"""Exact ranks, positions and quantiles without gathering a group into one task.

Rows are first counted per (group, value), so ties and NULLs collapse by
partial aggregation.  The distinct values are numbered in two steps: each
falls into a band of near values, cumulative counts run within the band, and
the bands' totals give every band its offset in the group.  Bands follow a
fixed monotone function of the value, so the plan stays lazy and needs no
sampling.  Numbers go back to the rows by a join on the value.

For groups whose size is bounded by design (one area's years, say), the
built-in ``percentile`` and ``median`` aggregates are simpler and are used
instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bands per doubling of a value's size.
BANDS = 16.0


def _band(value: Column) -> Column:
    return F.signum(value) * F.floor(F.log2(F.lit(1.0) + F.abs(value)) * BANDS)


def numbered_values(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Per (group, value): ``_n`` rows, ``_before`` rows and ``_values_before`` distinct values below it.

    Values sort ascending as doubles, NULL last.
    """
    g = list(groups)
    counts = df.groupBy(*g, F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_n")).withColumn("_band", _band(F.col("_v")))
    bands = counts.groupBy(*g, "_band").agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    earlier = Window.partitionBy(*g).orderBy(F.col("_band").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = bands.select(
        *[F.col(c).alias(f"_o_{c}") for c in g],
        F.col("_band").alias("_o_band"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_row_offset"),
        F.coalesce(F.sum("_distinct").over(earlier), F.lit(0)).alias("_value_offset"),
    )
    same = F.col("_band").eqNullSafe(F.col("_o_band"))
    for c in g:
        same = same & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    below = Window.partitionBy(*g, "_band").orderBy(F.col("_v").asc_nulls_last())
    inside = counts.withColumns(
        {
            "_sum": F.coalesce(F.sum("_n").over(below.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
            "_row": F.row_number().over(below) - 1,
        }
    )
    return inside.join(offsets, same).select(
        *g, "_v", "_n", (F.col("_row_offset") + F.col("_sum")).alias("_before"), (F.col("_value_offset") + F.col("_row")).alias("_values_before")
    )


def positions(df: DataFrame, groups: Sequence[str], value: str, out: str = "pos") -> DataFrame:
    """The non-NULL values of each group and their 1-based ascending positions; ties get consecutive ones."""
    numbered = numbered_values(df.where(F.col(value).isNotNull()), groups, value)
    places = F.explode(F.sequence(F.col("_before") + 1, F.col("_before") + F.col("_n")))
    return numbered.select(*groups, F.col("_v").alias(value), places.alias(out))


def group_counts(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    return df.where(F.col(value).isNotNull()).groupBy(*groups).agg(F.count(F.lit(1)).alias("n"))


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Linearly interpolated quantiles at position ``(n - 1) p`` per group.

    Returns one row per group with ``n`` and a column per probability.
    """
    g = list(groups)
    names = list(names) if names else [f"q{int(round(p * 100))}" for p in probs]
    numbered = numbered_values(df.where(F.col(value).isNotNull()), g, value)
    sized = numbered.join(
        group_counts(df, g, value).select(*[F.col(c).alias(f"_c_{c}") for c in g], "n"),
        [F.col(c).eqNullSafe(F.col(f"_c_{c}")) for c in g] or F.lit(True),
    )
    aggs = []
    for name, p in zip(names, probs):
        at = (F.col("n") - 1) * F.lit(float(p))
        low, high = F.floor(at), F.least(F.floor(at) + 1, F.col("n") - 1)
        part = at - low
        holds = [(F.col("_before") <= k) & (k < F.col("_before") + F.col("_n")) for k in (low, high)]
        weight = F.when(holds[0], F.lit(1.0) - part).otherwise(0.0) + F.when(holds[1], part).otherwise(0.0)
        aggs.append(F.sum(F.when(holds[0] | holds[1], weight * F.col("_v"))).alias(name))
    return sized.groupBy(*g, "n").agg(*aggs)


def _with_rank(df: DataFrame, numbers: DataFrame, groups: Sequence[str], key: Column, rank: Column, out: str) -> DataFrame:
    r = numbers.select(*[F.col(c).alias(f"_r_{c}") for c in groups], F.col("_v").alias("_r_v"), rank.cast("bigint").alias(out))
    same = key.eqNullSafe(F.col("_r_v"))
    for c in groups:
        same = same & F.col(c).eqNullSafe(F.col(f"_r_{c}"))
    return df.join(r, same).drop("_r_v", *[f"_r_{c}" for c in groups])


def rank_many(
    df: DataFrame, groups: Sequence[str], ranks: Sequence[tuple[str, str, bool]], method: str = "rank"
) -> DataFrame:
    """Several ranks of one table: ``ranks`` lists (out, value, descending); NULLs rank last.

    ``method`` is ``"rank"`` (ties share the lowest rank, gaps after) or ``"dense"`` (no gaps).
    """
    g = list(groups)
    out = df
    for name, value, descending in ranks:
        v = F.col(value).cast("double")
        v = -v if descending else v
        numbers = numbered_values(df.select(*g, v.alias("_k")), g, "_k")
        out = _with_rank(out, numbers, g, v, F.col("_values_before" if method == "dense" else "_before") + 1, name)
    return out.select(*df.columns, *[name for name, _, _ in ranks])


def rank_within(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    out: str,
    descending: bool = False,
    method: str = "rank",
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add a rank of ``value`` within each group, NULLs last.

    ``method`` is that of ``rank_many`` or ``"row"``: consecutive numbers, ties ordered by ``tie_breakers``.
    """
    if method != "row":
        return rank_many(df, groups, [(out, value, descending)], method)
    ranked = rank_many(df, groups, [("_first", value, descending)])
    ties = Window.partitionBy(*groups, "_first").orderBy(*tie_breakers)
    return ranked.withColumn(out, (F.col("_first") + F.row_number().over(ties) - 1).cast("bigint")).select(*df.columns, out)
