"""Densities, bands and scorecards compared with plain NumPy computations."""

from __future__ import annotations

import numpy as np

from panelframe.operators import capability, correlation, spc, stats


def _normal_density(x, mean, sd):
    return np.exp(-0.5 * ((x - mean) / sd) ** 2) / (sd * np.sqrt(2 * np.pi))


def test_density_of_pairs(spark):
    r = np.random.default_rng(3)
    x = r.normal(5, 2, 12)
    y = 0.5 * x + r.normal(0, 1, 12)
    rows = [("a", float(u), float(v)) for u, v in zip(x, y)] + [("a", None, 1.0), ("flat", 1.0, 1.0), ("flat", 2.0, 2.0)]
    got = stats.kde_2d(spark.createDataFrame(rows, "k string, x double, y double"), ["k"], grid=6).collect()
    assert len(got) == 36 and {g["k"] for g in got} == {"a"}
    kernel = np.cov(x, y) * len(x) ** (-1 / 3)
    inverse, scale = np.linalg.inv(kernel), 2 * np.pi * np.sqrt(np.linalg.det(kernel)) * len(x)
    for g in got:
        away = np.c_[g["x"] - x, g["y"] - y]
        assert np.isclose(g["density"], np.exp(-0.5 * np.einsum("ni,ij,nj->n", away, inverse, away)).sum() / scale)
    assert np.isclose(min(g["x"] for g in got), x.min() - 3 * np.sqrt(kernel[0, 0]))
    assert np.isclose(max(g["y"] for g in got), y.max() + 3 * np.sqrt(kernel[1, 1]))


def test_density_of_pairs_holds_one_row_for_each_lattice_column(spark, monkeypatch):
    held, sums = [], stats.lattice_columns
    monkeypatch.setattr(stats, "lattice_columns", lambda *a: held.append(sums(*a)) or held[-1])
    table = spark.createDataFrame([(k, float(i), float(i * i)) for k in "ab" for i in range(5)], "k string, x double, y double")
    assert stats.kde_2d(table, ["k"], grid=7).count() == 2 * 7 * 7
    assert [len(r["_sums"]) for r in held[0].collect()] == [7] * (2 * 7)


def test_confidence_band_of_a_line(spark):
    x, y = np.array([1.0, 2, 3, 4, 6]), np.array([2.0, 3, 5, 4, 8])
    table = spark.createDataFrame([*zip(x.tolist(), y.tolist()), (9.0, None)], "x double, y double")
    got = correlation.fit_band(correlation.linear_fit(table, [("x", "y")]), points=5).orderBy("point").collect()
    slope, intercept = np.polyfit(x, y, 1)
    at = np.linspace(1, 6, 5)
    error = np.sqrt(((y - slope * x - intercept) ** 2).sum() / 3)
    half = 3.182446 * error * np.sqrt(1 / 5 + (at - x.mean()) ** 2 / ((x - x.mean()) ** 2).sum())  # t quantile at 3 degrees of freedom
    assert np.allclose([g["x"] for g in got], at)
    assert np.allclose([g["lower"] for g in got], slope * at + intercept - half, atol=1e-4)
    assert np.allclose([g["upper"] for g in got], slope * at + intercept + half, atol=1e-4)


def test_capability_curve_and_scorecard(spark):
    specs = capability.spec_table(spark, {"m": (0.0, 10.0, 5.0)})
    values = {"a": [3.0, 4, 5, 6, 8], "few": [5.0, 6], "same": [5.0] * 6}
    rows = [(k, "m", float(v)) for k, vs in values.items() for v in vs] + [("a", "m", None)]
    table = spark.createDataFrame(rows, "country_code string, measure string, value double")
    areas = spark.createDataFrame([(k,) for k in [*values, "none", "a"]], "country_code string")
    card = {g["country_code"]: g for g in capability.sigma_scorecard(table, areas, specs, spec_measures=("m",)).collect()}
    mean, sd = np.mean(values["a"]), np.std(values["a"], ddof=1)
    assert {k: g["n"] for k, g in card.items()} == {"a": 5, "few": 2, "same": 6, "none": 0}
    assert card["a"]["sigma_level"] == round(min(10 - mean, mean) / sd, 2)
    assert card["few"]["sigma_level"] is card["same"]["sigma_level"] is card["none"]["sigma_level"] is None

    one = table.where("country_code = 'a'")
    curve = capability.capability_curve(one, capability.capability(one, specs), points=12).orderBy("point").collect()
    x = np.linspace(0, 11, 12)
    assert np.allclose([g["x"] for g in curve], x)
    assert np.allclose([g["pdf"] for g in curve], _normal_density(x, mean, sd))
    assert [g["zone"] for g in curve] == ["within"] * 11 + ["above"]


def test_smoothed_chart_with_flat_limits(spark):
    x = np.array([1.0, 1, 1, 1, 1, 9, 9, 9])
    table = spark.createDataFrame([("a", i, float(v)) for i, v in enumerate(x)], "k string, t int, v double")
    got = spc.ewma(table, ["k"], "t", "v", lam=0.5, L=0.8, limits="flat").orderBy("t").collect()
    smooth = [x.mean()]
    for v in x[1:]:
        smooth.append(0.5 * v + 0.5 * smooth[-1])
    low, high = x.mean() - 0.8 * x.std(), x.mean() + 0.8 * x.std()
    assert np.allclose([g["z"] for g in got], smooth)
    assert np.allclose([(g["lcl"], g["ucl"]) for g in got], (low, high))
    assert [g["out"] for g in got] == [not low <= z <= high for z in smooth] and any(g["out"] for g in got)
