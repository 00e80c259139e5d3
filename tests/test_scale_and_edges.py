"""Ranks, rounding, series and fits on ties, NULLs, large values and constant columns."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelframe.functions.columns import round_half_up
from panelframe.operators import correlation, spc, stats
from panelframe.operators.order_stats import exact_quantiles, positions, rank_many, rank_within
from panelframe.plans import metrics, models


def test_ranks_with_mostly_null_and_tied_values(spark):
    r = random.Random(1)
    rows = [(i, i % 3, None if r.random() < 0.6 else 1.5 if r.random() < 0.75 else r.uniform(-9, 9)) for i in range(3000)]
    table = spark.createDataFrame(rows, "id int, g int, v double")
    got = rank_many(table, ["g"], [("up", "v", False), ("down", "v", True)])
    dense = rank_within(table, ["g"], "v", "dense", descending=True, method="dense")
    up = {x["id"]: (x["up"], x["down"]) for x in got.collect()}
    level = {x["id"]: x["dense"] for x in dense.collect()}
    for g in range(3):
        own = [v for _, h, v in rows if h == g and v is not None]
        for i, h, v in rows:
            if h != g:
                continue
            want = (1 + sum(x < v for x in own), 1 + sum(x > v for x in own)) if v is not None else (len(own) + 1,) * 2
            assert up[i] == want
            assert level[i] == (1 + len({x for x in own if x > v}) if v is not None else len(set(own)) + 1)


def test_positions_and_quantiles_match_numpy(spark):
    r = random.Random(2)
    values = [r.choice([0.0, 0.1, -3.0, r.gauss(0, 1e6)]) for _ in range(997)]
    table = spark.createDataFrame([("m", v) for v in values] + [("m", None)], "m string, v double")
    got = sorted((x["i"], x["v"]) for x in positions(table, ["m"], "v", out="i").collect())
    assert got == list(enumerate(sorted(values), 1))
    row = exact_quantiles(table, ["m"], "v", [0.25, 0.5, 0.9], ["a", "b", "c"]).first()
    assert np.allclose([row["a"], row["b"], row["c"]], np.quantile(values, [0.25, 0.5, 0.9]))


@pytest.mark.parametrize("value, want", [(29221186955012.43, 29221186955012.43), (568.8749999999995, 568.88), (-0.125, -0.13), (1.004, 1.0), (None, None)])
def test_rounding_keeps_places_at_any_size(spark, value, want):
    table = spark.createDataFrame([(value,)], "v double")
    assert table.select(round_half_up("v", 2)).first()[0] == want


def test_ewma_of_a_long_series(spark):
    values = [math.sin(i / 7) + 2 for i in range(10_000)]
    table = spark.createDataFrame([("a", i, v) for i, v in enumerate(values)], "k string, t int, v double")
    got = [r["z"] for r in spc.ewma(table, ["k"], "t", "v").orderBy("t").collect()]
    z = [sum(values) / len(values)]
    for v in values[1:]:
        z.append(0.2 * v + 0.8 * z[-1])
    assert np.allclose(got, z, atol=1e-9)


def test_perfect_and_tiny_correlations(spark):
    line = spark.createDataFrame([(float(i), 2.0 * i + 1) for i in range(10)], "x double, y double")
    row = correlation.correlation_significance(line, ["x", "y"]).first()
    assert row["r"] == pytest.approx(1.0) and row["p_value"] == pytest.approx(0.0, abs=1e-12)
    two = correlation.correlation_significance(line.limit(2), ["x", "y"]).first()
    assert two["n"] == 2 and two["p_value"] is None
    fit = correlation.fit_statistics(correlation.linear_fit(line, [("x", "y")])).first()
    assert fit["slope"] == pytest.approx(2.0) and fit["stderr"] == pytest.approx(0.0, abs=1e-6)
    assert correlation.fit_statistics(correlation.linear_fit(line.limit(2), [("x", "y")])).first()["p_value"] is None


def test_density_equals_the_full_kernel_sum_across_a_gap(spark):
    values = np.r_[np.linspace(0, 1, 400), 1000.0]
    long = spark.createDataFrame([("m", float(v)) for v in values], "measure string, value double")
    rows = sorted(stats.kde(long).collect(), key=lambda r: r["point"])
    h = values.std(ddof=1) * len(values) ** -0.2
    x = np.linspace(values.min() - 3 * h, values.max() + 3 * h, 200)
    full = np.exp(-0.5 * ((x[:, None] - values) / h) ** 2).sum(axis=1) / (len(values) * h * np.sqrt(2 * np.pi))
    assert np.allclose([r["x"] for r in rows], x)
    assert np.abs(np.array([r["density"] for r in rows]) - full).max() <= 1e-9 * full.max()


def test_correlation_and_fit_per_group(spark):
    rows = [("up", float(i), 2.0 * i + 1) for i in range(5)] + [("down", float(i), -3.0 * i) for i in range(5)]
    df = spark.createDataFrame(rows, "side string, x double, y double")
    r = {row["side"]: row["r"] for row in correlation.correlation_matrix(df, ["x", "y"], by=["side"]).collect()}
    slope = {row["side"]: row["slope"] for row in correlation.linear_fit(df, [("x", "y")], by=["side"]).collect()}
    assert r == pytest.approx({"up": 1.0, "down": -1.0})
    assert slope == pytest.approx({"up": 2.0, "down": -3.0})


def test_measures_by_dimension_with_choice_and_filter(spark):
    trend = spark.createDataFrame([(2020, 10.0), (2021, 20.0), (2022, 40.0)], "year int, world_gdp_usd double")
    got = metrics.period_measures(trend, by=[], measures=["world_gdp_usd"], where=F.col("year") > 2020).collect()
    assert [r.asDict() for r in got] == [{"world_gdp_usd": 60.0}]


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("bad", [("AA", None), (None, 2020), ("AA", 2021)])
def test_enriched_panel_refuses_null_and_repeated_keys(spark, version, bad):
    columns = "country_code string, country_name string, year int, gdp_usd double, gdp_per_capita_usd double, inflation_pct double, unemployment_pct double, population double"
    rest = (1.0, 1.0, 1.0, 1.0, 1.0)
    codes = spark.createDataFrame([("AA",)], "area_code string")
    good = [("AA", None, 2021, *rest)]  # a missing name is only reported
    assert models.enrich_panel(spark.createDataFrame(good, columns), codes, version, "keys").count() == 1
    broken = spark.createDataFrame([*good, (bad[0], "A", bad[1], *rest)], columns)
    with pytest.raises(Exception, match="NULL in|repeated primary key"):
        models.enrich_panel(broken, codes, version, "keys").collect()
