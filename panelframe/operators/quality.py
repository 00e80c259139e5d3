"""Data checks: each returns its violating rows, and ``run_checks`` reports statuses.

Every check is a distributed filter, anti join or grouped count.  The status
table is a union of one-row counts in a single plan, so the report is one
query and no driver-side loop over data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelframe import presets


def not_null_violations(df: DataFrame, columns: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """One row per (row, column) where the column is NULL; ``rule`` names the column."""
    rules = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return df.select(F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"), *carry)


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring in more than one row, with row and distinct-row counts.

    Whole rows are counted first (partial aggregation on the full row), then
    per key, so a hot key spreads over many tasks in the first step.
    """
    k = list(keys)
    cond = F.lit(True)
    for c in k:
        cond = cond & F.col(c).isNotNull()
    present = df.where(cond)
    whole = present.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = whole.groupBy(*k).agg(F.sum("_copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_distinct"))
    return per_key.where(F.col("n_rows") > 1)


def accepted_values_violations(df: DataFrame, column: str, accepted: DataFrame, accepted_column: str) -> DataFrame:
    """Rows whose value is not in the accepted list (exact comparison), by anti join."""
    values = accepted.select(F.col(accepted_column).alias(column)).distinct()
    return df.where(F.col(column).isNotNull()).join(values, column, "left_anti")


def range_violations(df: DataFrame, column: str, lo: float | None, hi: float | None, rule: str, carry: Sequence[str], strictly_above: bool = False) -> DataFrame:
    """Rows with a non-null value outside [lo, hi] (or not above ``lo`` when ``strictly_above``)."""
    v = F.col(column)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | ((v <= lo) if strictly_above else (v < lo))
    if hi is not None:
        bad = bad | (v > hi)
    return df.where(v.isNotNull() & bad).select(F.lit(rule).alias("rule"), *carry, v.cast("double").alias("value"))


def distinct_ratio(df: DataFrame, column: str, lo: float = 0.03, hi: float = 0.15) -> DataFrame:
    """Distinct over non-null count of a column, 'pass' inside [lo, hi], else 'warn'."""
    agg = df.agg(F.count(column).alias("n_values"), F.count_distinct(column).alias("n_distinct"))
    ratio = F.try_divide(F.col("n_distinct").cast("double"), F.col("n_values").cast("double"))
    return agg.select(
        F.col("n_values").cast("bigint").alias("n_values"),
        F.col("n_distinct").cast("bigint").alias("n_distinct"),
        ratio.alias("ratio"),
        F.when(ratio.between(lo, hi), "pass").otherwise("warn").alias("status"),
    )


def max_between(df: DataFrame, column: str, lo: int, hi: int, out: str) -> DataFrame:
    m = F.max(column)
    return df.agg(m.alias(out)).select(out, F.when(F.col(out).between(lo, hi), "pass").otherwise("warn").alias("status"))


def orphan_codes(sources: dict[str, DataFrame], catalogue: DataFrame, key: str = "area_code") -> DataFrame:
    """Per source, codes absent from the catalogue with the number of rows using them.

    Each source is first reduced to one row per code (partial aggregation),
    then anti-joined with the catalogue.
    """
    known = catalogue.select(F.col(key).alias("code")).distinct()
    parts = []
    for name, df in sources.items():
        counts = df.where(F.col("code").isNotNull()).groupBy("code").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
        parts.append(counts.join(known, "code", "left_anti").select(F.lit(name).alias("source"), "code", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assertion_violations(df: DataFrame, assertions: dict[str, Column], carry: Sequence[str]) -> DataFrame:
    """One row per (row, assertion) where the assertion's failure predicate holds."""
    names = F.array(*[F.when(F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in assertions.items()])
    return df.select(F.explode(F.filter(names, lambda r: r.isNotNull())).alias("assertion"), *carry)


# ---------------------------------------------------------------------------
# Status report


@dataclass(frozen=True)
class Check:
    name: str
    severity: str  # 'error' or 'warn'
    failures: DataFrame  # rows that fail (error) or a one-row frame whose 'status' is 'warn'


@dataclass(frozen=True)
class RowChecks:
    """Error checks of single rows of one table: the predicate of a failing row by check name."""

    table: DataFrame
    failing: dict[str, Column]


def failures_count(check: Check | RowChecks) -> DataFrame:
    """Name, severity and number of failures of a check, or of all row checks of a table in one scan."""
    if isinstance(check, RowChecks):
        counts = check.table.agg(*[F.count_if(bad).cast("bigint").alias(name) for name, bad in check.failing.items()])
        rows = [F.struct(F.lit(n).alias("check_name"), F.lit("error").alias("severity"), F.col(n).alias("failures")) for n in check.failing]
        return counts.select(F.inline(F.array(*rows)))
    if check.severity == "warn":
        n = F.count_if(F.col("status") == "warn")
    else:
        n = F.count(F.lit(1))
    return check.failures.agg(n.cast("bigint").alias("failures")).select(
        F.lit(check.name).alias("check_name"), F.lit(check.severity).alias("severity"), "failures"
    )


def run_checks(checks: Sequence[Check | RowChecks]) -> DataFrame:
    """One row per check (severity, failures, status) and a final 'overall' row.

    Overall is 'fail' if an error check fails, else 'warn' if a warn check
    does, else 'pass'; its failures count the failing checks.  All counts are
    one plan (a union of one-row aggregates), so subtrees the checks share,
    such as staging, are computed once.
    """
    rows = failures_count(checks[0])
    for c in checks[1:]:
        rows = rows.unionByName(failures_count(c))
    failing = F.col("failures") > 0
    overall = rows.agg(
        F.count_if(failing).cast("bigint").alias("failures"),
        F.max(F.when(failing & (F.col("severity") == "error"), 2).when(failing, 1).otherwise(0)).alias("_level"),
    ).select(
        F.lit("overall").alias("check_name"),
        F.lit(None).cast("string").alias("severity"),
        "failures",
        F.when(F.col("_level") == 2, "fail").when(F.col("_level") == 1, "warn").otherwise("pass").alias("status"),
    )
    word = F.when(F.col("severity") == "error", "fail").otherwise("warn")
    per_check = rows.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise(word))
    return per_check.unionByName(overall)


def accepted_tiers() -> list[str]:
    return list(presets.TIER_LABELS)
