"""Column helpers shared by the operators.

Everything here returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation and runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def null_double() -> Column:
    return F.lit(None).cast("double")


def let(value: Column, body) -> Column:
    """Bind ``value`` to a lambda variable and evaluate ``body(variable)``.

    A value used several times in a formula is then computed once per row,
    and the expression tree grows linearly instead of repeating the value's
    whole subtree at every use.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """Treat a floating NaN as missing, as the panel's loaders do."""
    return F.nanvl(col(c), null_double())


def round_half_up(c: str | Column, digits: int) -> Column:
    """Round half away from zero, also where float arithmetic left a tie a few bits short.

    The last bits of a sum depend on its order, which varies with
    partitioning, so 568.875 may arrive as 568.8749999999995.  The value is
    first moved away from zero by that much, and never by more than a
    thousandth of the last place kept, so no digit is lost at any size.
    """
    x = col(c)
    slack = F.least(F.abs(x) * F.lit(2e-15), F.lit(10.0 ** -(digits + 3)))
    return F.round(x + F.signum(x) * slack, digits)


def round_half_even_scaled(c: str | Column, digits: int) -> Column:
    """Round the scaled float to the nearest integer, ties to even.

    This is the rounding of a float frame (``x * 10**d`` rounded with
    ``rint``), so 8.345 becomes 8.35 while ``bround`` would give 8.34.
    """
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def pct_change(current: str | Column, previous: str | Column) -> Column:
    """``(current - previous) / previous * 100``; NULL when the base is 0 or NULL."""
    cur, prev = col(current), col(previous)
    return F.try_divide(cur - prev, prev) * F.lit(100.0)


def safe_div(num: str | Column, den: str | Column) -> Column:
    return F.try_divide(col(num), col(den))


def tier(score: str | Column, cuts: tuple[float, float, float], labels: tuple[str, str, str, str]) -> Column:
    """Map a score to one of four labels by descending cut points.

    A NULL score falls through to the last label.
    """
    s = col(score)
    return (
        F.when(s >= cuts[0], labels[0])
        .when(s >= cuts[1], labels[1])
        .when(s >= cuts[2], labels[2])
        .otherwise(labels[3])
    )


def growth_regime(growth: str | Column) -> Column:
    """Label a growth rate; a NULL growth falls through to the top label."""
    g = col(growth)
    return (
        F.when(g < 0, "Contraction")
        .when(g < 2.0, "Slow Growth")
        .when(g < 5.0, "Moderate Growth")
        .otherwise("Strong Growth")
    )


def log_scale(c: str | Column) -> Column:
    """``ln(1 + max(x, 0))``, keeping NULL."""
    x = col(c)
    return F.log1p(F.when(x < 0, F.lit(0.0)).otherwise(x))


def clip(c: str | Column, lo: float, hi: float) -> Column:
    x = col(c)
    return F.when(x < lo, F.lit(float(lo))).when(x > hi, F.lit(float(hi))).otherwise(x)
