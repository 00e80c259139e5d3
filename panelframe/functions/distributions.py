"""Normal and Student t distribution functions as Spark columns.

Spark SQL has no ``erf``, so the standard normal distribution function is
written from the rational approximations of W. J. Cody, "Rational Chebyshev
approximations for the error function" (Math. Comp. 23, 1969), and its inverse
from P. J. Acklam's rational approximation refined by one Halley step, which
is accurate to about 1e-15.  The Student t tail needs the regularized
incomplete beta function; it is evaluated with a continued fraction in a
vectorized pandas UDF and only ever runs on aggregated rows (one per pair or
fit), never per data row.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from panelframe.functions.columns import col, let

SQRT2 = math.sqrt(2.0)
INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def norm_pdf(x, mu=0.0, sigma=1.0) -> Column:
    """Normal density with mean ``mu`` and standard deviation ``sigma``."""
    mu_c = col(mu) if isinstance(mu, (str, Column)) else F.lit(float(mu))
    s_c = col(sigma) if isinstance(sigma, (str, Column)) else F.lit(float(sigma))
    z = (col(x) - mu_c) / s_c
    return F.exp(F.lit(-0.5) * z * z) * F.lit(INV_SQRT_2PI) / s_c


def _poly(x: Column, coeffs) -> Column:
    acc = F.lit(float(coeffs[-1]))
    for c in reversed(coeffs[:-1]):
        acc = acc * x + F.lit(float(c))
    return acc


# Cody (1969) coefficients for erf on |x| <= 0.46875 (erf = x * P(x^2) / Q(x^2)).
_A = [3.16112374387056560e00, 1.13864154151050156e02, 3.77485237685302021e02,
      3.20937758913846947e03, 1.85777706184603153e-1]
_B = [2.36012909523441209e01, 2.44024637934444173e02, 1.28261652607737228e03,
      2.84423683343917062e03]
# erfc on 0.46875 < |x| <= 4.
_C = [5.64188496988670089e-1, 8.88314979438837594e00, 6.61191906371416295e01,
      2.98635138197400131e02, 8.81952221241769090e02, 1.71204761263407058e03,
      2.05107837782607147e03, 1.23033935479799725e03, 2.15311535474403846e-8]
_D = [1.57449261107098347e01, 1.17693950891312499e02, 5.37181101862009858e02,
      1.62138957456669019e03, 3.29079923573345963e03, 4.36261909014324716e03,
      3.43936767414372164e03, 1.23033935480374942e03]
# erfc on |x| > 4.
_P = [3.05326634961232344e-1, 3.60344899949804439e-1, 1.25781726111229246e-1,
      1.60837851487422766e-2, 6.58749161529837803e-4, 1.63153871373020978e-2]
_Q = [2.56852019228982242e00, 1.87295284992346725e00, 5.27905102951428412e-1,
      6.05183413124413191e-2, 2.33520497626869185e-3]
_SQRPI = 5.6418958354775628695e-1


def _erf_small(y: Column) -> Column:
    # x * (A4 z^4 + A0 z^3 + A1 z^2 + A2 z + A3) / (z^4 + B0 z^3 + B1 z^2 + B2 z + B3)
    z = y * y
    xnum = F.lit(_A[4]) * z
    xden = z
    for i in range(3):
        xnum = (xnum + F.lit(_A[i])) * z
        xden = (xden + F.lit(_B[i])) * z
    return y * (xnum + F.lit(_A[3])) / (xden + F.lit(_B[3]))


def _erfc_mid(y: Column) -> Column:
    xnum = F.lit(_C[8]) * y
    xden = y
    for i in range(7):
        xnum = (xnum + F.lit(_C[i])) * y
        xden = (xden + F.lit(_D[i])) * y
    r = (xnum + F.lit(_C[7])) / (xden + F.lit(_D[7]))
    return r * F.exp(-y * y)


def _erfc_large(y: Column) -> Column:
    z = F.lit(1.0) / (y * y)
    xnum = F.lit(_P[5]) * z
    xden = z
    for i in range(4):
        xnum = (xnum + F.lit(_P[i])) * z
        xden = (xden + F.lit(_Q[i])) * z
    r = z * (xnum + F.lit(_P[4])) / (xden + F.lit(_Q[4]))
    r = (F.lit(_SQRPI) - r) / y
    return r * F.exp(-y * y)


def _erfc_pos(y: Column) -> Column:
    """erfc(y) for y >= 0."""
    return (
        F.when(y <= 0.46875, F.lit(1.0) - _erf_small(y))
        .when(y <= 4.0, _erfc_mid(y))
        .when(y < 27.0, _erfc_large(y))
        .otherwise(F.lit(0.0))
    )


def norm_cdf(x) -> Column:
    """Standard normal distribution function Phi(x); NULL stays NULL.

    For negative x the lower tail is ``erfc(|x|/sqrt2)/2`` directly, so small
    tail probabilities keep their relative accuracy.
    """
    xc = col(x) if isinstance(x, (str, Column)) else F.lit(float(x))

    def body(v: Column) -> Column:
        def tail(half: Column) -> Column:
            return F.when(v < 0, half).otherwise(F.lit(1.0) - half)

        return let(F.lit(0.5) * let(F.abs(v) / F.lit(SQRT2), _erfc_pos), tail)

    return F.when(xc.isNotNull(), let(xc.cast("double"), body))


# Acklam's rational approximation to the normal quantile.
_IA = [-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
       1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00]
_IB = [-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
       6.680131188771972e01, -1.328068155288572e01]
_IC = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
       -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00]
_ID = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00,
       3.754408661907416e00]
_PLOW = 0.02425


def _horner(x: Column, coeffs) -> Column:
    acc = F.lit(coeffs[0])
    for c in coeffs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def norm_ppf(p) -> Column:
    """Standard normal quantile for 0 < p < 1 (NULL outside)."""
    pc = col(p) if isinstance(p, (str, Column)) else F.lit(float(p))

    def first_guess(q: Column) -> Column:
        q_low = F.sqrt(F.lit(-2.0) * F.log(q))
        low = _horner(q_low, _IC) / (_horner(q_low, _ID) * q_low + F.lit(1.0))
        q_high = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - q))
        high = -_horner(q_high, _IC) / (_horner(q_high, _ID) * q_high + F.lit(1.0))
        mid = let(q - F.lit(0.5), lambda c: let(c * c, lambda r: _horner(r, _IA) * c / (_horner(r, _IB) * r + F.lit(1.0))))
        return F.when(q < _PLOW, low).when(q > 1 - _PLOW, high).otherwise(mid)

    def refine(q: Column) -> Column:
        # One Halley step: e = Phi(x) - p, u = e * sqrt(2 pi) * exp(x^2 / 2).
        def step(x0: Column) -> Column:
            u = (norm_cdf(x0) - q) * F.lit(math.sqrt(2.0 * math.pi)) * F.exp(x0 * x0 / F.lit(2.0))
            return let(u, lambda uu: x0 - uu / (F.lit(1.0) + x0 * uu / F.lit(2.0)))

        return let(first_guess(q), step)

    inside = (pc > 0) & (pc < 1)
    return F.when(inside, let(F.when(inside, pc.cast("double")).otherwise(F.lit(0.5)), refine))


# ---------------------------------------------------------------------------
# Student t, through the regularized incomplete beta function.


def _betacf(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Continued fraction for the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab = a + b
    qap = a + 1.0
    qam = a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h = h * d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        delta = d * c
        h = h * delta
        if np.all(np.abs(delta - 1.0) < 3e-16):
            break
    return h


def _lgamma(v: np.ndarray) -> np.ndarray:
    return np.vectorize(math.lgamma, otypes=[float])(v)


def regularized_beta(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """I_x(a, b) for arrays, with 0 <= x <= 1."""
    a = np.asarray(a, dtype=float)
    b = np.asarray(b, dtype=float)
    x = np.asarray(x, dtype=float)
    out = np.full(x.shape, np.nan)
    ok = np.isfinite(a) & np.isfinite(b) & np.isfinite(x) & (a > 0) & (b > 0)
    out[ok & (x <= 0)] = 0.0
    out[ok & (x >= 1)] = 1.0
    inner = ok & (x > 0) & (x < 1)
    if inner.any():
        ai, bi, xi = a[inner], b[inner], x[inner]
        lbt = _lgamma(ai + bi) - _lgamma(ai) - _lgamma(bi) + ai * np.log(xi) + bi * np.log1p(-xi)
        bt = np.exp(lbt)
        direct = xi < (ai + 1.0) / (ai + bi + 2.0)
        res = np.empty_like(xi)
        if direct.any():
            res[direct] = bt[direct] * _betacf(ai[direct], bi[direct], xi[direct]) / ai[direct]
        if (~direct).any():
            nd = ~direct
            res[nd] = 1.0 - bt[nd] * _betacf(bi[nd], ai[nd], 1.0 - xi[nd]) / bi[nd]
        out[inner] = res
    return out


def t_two_sided_p_np(t: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Two-sided tail probability of Student's t: I_{v/(v+t^2)}(v/2, 1/2)."""
    t = np.asarray(t, dtype=float)
    dof = np.asarray(dof, dtype=float)
    with np.errstate(divide="ignore", invalid="ignore"):
        x = dof / (dof + t * t)
    x = np.where(np.isinf(t), 0.0, x)
    return regularized_beta(dof / 2.0, np.full_like(dof, 0.5), x)


def t_quantile_np(p: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Quantile of Student's t for upper probabilities p in (0.5, 1), by bisection on the tail."""
    p = np.asarray(p, dtype=float)
    dof = np.asarray(dof, dtype=float)
    target = 2.0 * (1.0 - p)  # two-sided tail at the quantile
    lo = np.zeros_like(p)
    hi = np.full_like(p, 1.0)
    # grow the bracket until the tail at hi is below the target
    for _ in range(200):
        tail = t_two_sided_p_np(hi, dof)
        grow = tail > target
        if not grow.any():
            break
        hi = np.where(grow, hi * 2.0, hi)
    for _ in range(200):
        mid = (lo + hi) / 2.0
        tail = t_two_sided_p_np(mid, dof)
        above = tail > target
        lo = np.where(above, mid, lo)
        hi = np.where(above, hi, mid)
    return (lo + hi) / 2.0


@pandas_udf(DoubleType())
def _t_two_sided_p(t: pd.Series, dof: pd.Series) -> pd.Series:
    tv = t.to_numpy(dtype=float, na_value=np.nan)
    dv = dof.to_numpy(dtype=float, na_value=np.nan)
    res = t_two_sided_p_np(tv, dv)
    return pd.Series(res).where(~(np.isnan(tv) | np.isnan(dv)))


@pandas_udf(DoubleType())
def _t_quantile(p: pd.Series, dof: pd.Series) -> pd.Series:
    pv = p.to_numpy(dtype=float, na_value=np.nan)
    dv = dof.to_numpy(dtype=float, na_value=np.nan)
    res = t_quantile_np(pv, dv)
    return pd.Series(res).where(~(np.isnan(pv) | np.isnan(dv)))


def t_two_sided_p(t, dof) -> Column:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom.

    Use only on aggregated rows; it runs in a vectorized pandas UDF.
    """
    return _t_two_sided_p(col(t).cast("double"), col(dof).cast("double"))


def t_quantile(p, dof) -> Column:
    """Quantile of Student's t (for p > 0.5), on aggregated rows only."""
    pc = col(p) if isinstance(p, (str, Column)) else F.lit(float(p))
    return _t_quantile(pc.cast("double"), col(dof).cast("double"))
