"""Operators on small hand-built inputs whose answers are known from the formulas."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from panelframe.functions.distributions import norm_cdf, norm_ppf, t_two_sided_p_np, t_quantile_np
from panelframe.operators import capability as K
from panelframe.operators import spc
from panelframe.operators import stats as S
from panelframe.operators.staging import stage_panel
from panelframe.plans import models

CONTROL = [10, 11, 12, 13, 14, 15, 14, 15, 14, 15, 14, 15, 14, 15, 30, 9, 8, 9, 8, 9]

RAW_COLS = "country_code string, country_name string, year int, gdp_current_usd double, gdp_per_capita_usd double, inflation_annual_pct double, unemployment_pct double, population_total double"

# Edge panel: AA and BB form the cohort; values are made up to exercise NULL handling.
EDGE = [
    ("AA", "AA", 2020, 100.0, 8000.0, 2.0, 5.0, 10.0),
    ("AA", "AA", 2021, 110.0, 8800.0, 4.0, 6.0, 10.0),
    ("AA", "AA", 2023, 99.0, 16000.0, None, None, 10.0),
    ("BB", "BB", 2020, 0.0, 1600.0, 40.0, 20.0, 10.0),
    ("BB", "BB", 2021, 50.0, 3200.0, -1.0, 12.5, 10.0),
    ("BB", "BB", 2023, None, 3200.0, 3.0, 9.0, 10.0),
    ("CC", "CC", 2020, 1000.0, 96000.0, 2.0, 0.0, 10.0),
    ("CC", "CC", 2021, 1030.0, None, 3.0, 4.0, 10.0),
    ("CC", "CC", 2023, 1133.0, 64000.0, 2.5, 3.0, 10.0),
]


@pytest.fixture(scope="module")
def edge(spark):
    raw = spark.createDataFrame(EDGE, RAW_COLS)
    codes = spark.createDataFrame([("AA",), ("BB",), ("BB",)], "area_code string")
    return models.enrich_panel(stage_panel(raw), codes)


def by_key(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_edge_scores_and_growth(edge):
    rows = by_key(edge.collect(), "country_code", "year")
    assert ("BB", 2023) not in rows  # staging drops a row without GDP
    assert rows[("AA", 2020)]["economic_health_score"] == 45.0
    assert rows[("AA", 2021)]["economic_health_score"] == 39.5
    assert rows[("AA", 2023)]["economic_health_score"] == 34.0
    assert rows[("BB", 2020)]["economic_health_score"] == 1.0
    assert rows[("BB", 2021)]["economic_health_score"] == 21.0
    assert rows[("CC", 2020)]["economic_health_score"] == 100.0
    assert rows[("CC", 2021)]["economic_health_score"] == 90.0
    assert rows[("CC", 2023)]["economic_health_score"] == 83.0
    assert rows[("AA", 2021)]["gdp_growth_pct"] == 10.0
    assert rows[("AA", 2023)]["gdp_growth_pct"] == -10.0
    assert rows[("BB", 2021)]["gdp_growth_pct"] is None  # zero base
    assert rows[("CC", 2023)]["gdp_growth_pct"] == 10.0
    assert rows[("AA", 2020)]["is_cohort"] and not rows[("CC", 2020)]["is_cohort"]


def test_edge_linear_score(spark):
    from panelframe.operators.enrich import linear_health_score

    df = spark.createDataFrame(
        [(8000.0, 2.0, 5.0), (16000.0, None, None), (1600.0, 40.0, 20.0), (3200.0, -1.0, 12.5), (None, 3.0, 4.0)],
        "gdp_per_capita double, inflation double, unemployment_rate double",
    )
    got = [r[0] for r in df.select(linear_health_score()).collect()]
    assert got == [62.0, 32.0, 3.2, 43.4, 86.0]


def test_edge_summary(edge):
    rows = by_key(models.entity_summary(edge).collect(), "country_code")
    assert rows[("CC",)]["performance_tier"] == "High Performer" and rows[("CC",)]["rank_gdp_per_capita"] == 1
    assert rows[("AA",)]["performance_tier"] == "Developing" and rows[("AA",)]["rank_gdp_per_capita"] == 2
    assert rows[("BB",)]["performance_tier"] == "Needs Attention" and rows[("BB",)]["rank_gdp_per_capita"] == 3
    assert rows[("BB",)]["latest_gdp_usd"] is None


def test_edge_trend_and_regimes(edge):
    trend = models.global_trend(edge)
    rows = by_key(models.trend_regimes(trend).collect(), "year")
    totals = {r["year"]: r["world_gdp_usd"] for r in trend.collect()}
    assert totals == {2020: 1100.0, 2021: 1190.0, 2023: 1232.0}
    assert rows[(2020,)]["world_gdp_growth_pct"] is None
    assert rows[(2021,)]["world_gdp_growth_pct"] == 8.18
    assert rows[(2023,)]["world_gdp_growth_pct"] == 3.53
    assert [rows[(y,)]["growth_regime"] for y in (2020, 2021, 2023)] == ["Strong Growth", "Strong Growth", "Moderate Growth"]


def test_edge_convergence(edge):
    rows = by_key(models.cohort_comparison(edge).where("country_code = 'AA'").collect(), "year")
    assert [rows[(y,)]["gap_health_score"] for y in (2020, 2021, 2023)] == [-55.0, -50.5, -49.0]
    assert [rows[(y,)]["is_converging"] for y in (2020, 2021, 2023)] == [False, True, True]


@pytest.fixture(scope="module")
def control(spark):
    rows = [("s", t, float(x)) for t, x in enumerate(CONTROL)]
    return spark.createDataFrame(rows, "k string, t int, x double")


def test_imr_chart(control):
    rows = sorted(spc.imr(control, ["k"], "t", "x").collect(), key=lambda r: r["t"])
    r0 = rows[0]
    assert r0["centre"] == pytest.approx(13.2)
    assert r0["sigma"] == pytest.approx(2.472938, abs=1e-6)
    assert r0["ucl"] == pytest.approx(20.618813, abs=1e-6)
    assert r0["lcl"] == pytest.approx(5.781187, abs=1e-6)
    assert r0["mr_ucl"] == pytest.approx(9.113211, abs=1e-6)
    assert [r["t"] for r in rows if r["mr_out"]] == [14, 15]
    assert [r["t"] for r in rows if r["x_out"]] == [14]
    assert r0["mr"] is None and r0["n_out"] == 1


def test_nelson_rules(control):
    charted = spc.imr(control, ["k"], "t", "x")
    rows = sorted(spc.nelson(charted, ["k"], "t", "x").collect(), key=lambda r: r["t"])
    assert [r["t"] for r in rows if r["rule1"]] == [14]
    assert [r["t"] for r in rows if r["rule2"]] == list(range(4, 15))
    assert [r["t"] for r in rows if r["rule3"]] == list(range(0, 6))
    assert rows[0]["n_flagged"] == len({*range(0, 6), *range(4, 15)})


def test_nelson_tie_breaks_trend(spark):
    # 1 2 3 3 4 5 6: the tie ends the first rise, so no run of six points.
    df = spark.createDataFrame([("s", t, float(x)) for t, x in enumerate([1, 2, 3, 3, 4, 5, 6])], "k string, t int, x double")
    rows = spc.nelson(spc.imr(df, ["k"], "t", "x"), ["k"], "t", "x").collect()
    assert not any(r["rule3"] for r in rows)


def test_ewma_chart(control):
    rows = sorted(spc.ewma(control, ["k"], "t", "x").collect(), key=lambda r: r["t"])
    assert [round(r["z"], 6) for r in rows[:3]] == [13.2, 12.76, 12.608]
    assert rows[14]["z"] == pytest.approx(17.483885, abs=1e-6)
    assert rows[19]["z"] == pytest.approx(11.5176, abs=1e-6)
    assert rows[0]["ucl"] == pytest.approx(16.038384, abs=1e-6)
    assert not any(r["out"] for r in rows)


def test_ewma_matches_recurrence_on_long_series(spark):
    import random

    rng = random.Random(7)
    xs = [rng.gauss(10, 2) for _ in range(300)]
    df = spark.createDataFrame([("s", t, x) for t, x in enumerate(xs)], "k string, t int, x double")
    got = [r["z"] for r in sorted(spc.ewma(df, ["k"], "t", "x").collect(), key=lambda r: r["t"])]
    z = sum(xs) / len(xs)
    want = [z]
    for x in xs[1:]:
        z = 0.2 * x + 0.8 * z
        want.append(z)
    assert got == pytest.approx(want, rel=1e-9)


@pytest.fixture(scope="module")
def five(spark):
    return spark.createDataFrame([("m", "a", float(v)) for v in (1, 2, 3, 4, 10)], "measure string, country_code string, value double")


def test_describe_five_values(five):
    r = S.describe(five).collect()[0]
    assert r["sd"] == pytest.approx(3.535534, abs=1e-6)
    assert r["skewness"] == pytest.approx(1.697056, abs=1e-6)
    assert r["kurtosis"] == pytest.approx(3.152, abs=1e-6)
    assert r["median"] == 3.0


def test_cv_five_values(five):
    r = S.coefficient_of_variation(five).collect()[0]
    assert r["cv_pct"] == pytest.approx(88.388348, abs=1e-6)


def test_capability_five_values(spark, five):
    specs = spark.createDataFrame([("m", 0.0, 15.0, 5.0)], "measure string, lsl double, usl double, target double")
    r = K.capability(five, specs).collect()[0]
    assert r["cp"] == pytest.approx(0.707107, abs=1e-6)
    assert r["cpu"] == pytest.approx(1.037090, abs=1e-6)
    assert r["cpk"] == pytest.approx(0.377124, abs=1e-6)
    assert r["sigma_level"] == pytest.approx(1.131371, abs=1e-6)
    assert r["dpmo"] == pytest.approx(129880.94, abs=0.01)
    assert r["grade"] == "red" and r["cpk"] <= r["cp"]


def test_constant_and_single_rows_give_no_capability(spark):
    long = spark.createDataFrame([("m", "a", 2.0), ("m", "a", 2.0), ("n", "a", 1.0)], "measure string, country_code string, value double")
    specs = spark.createDataFrame([("m", 0.0, 5.0, 1.0), ("n", 0.0, 5.0, 1.0)], "measure string, lsl double, usl double, target double")
    assert K.capability(long, specs).count() == 0


def test_normal_functions_against_python(spark):
    from statistics import NormalDist

    nd = NormalDist()
    xs = [-9.0, -5.0, -1.3, -0.2, 0.0, 0.3, 0.46875, 0.9, 2.5, 4.0, 6.0]
    ps = [1e-10, 1e-4, 0.02, 0.3, 0.5, 0.7, 0.98, 0.9999, 1 - 1e-10]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(norm_cdf("x")).collect()]
    for x, g in zip(xs, got):
        assert g == pytest.approx(0.5 * math.erfc(-x / math.sqrt(2.0)), rel=1e-12, abs=1e-300)
    dp = spark.createDataFrame([(p,) for p in ps], "p double")
    gotq = [r[0] for r in dp.select(norm_ppf("p")).collect()]
    for p, g in zip(ps, gotq):
        assert g == pytest.approx(nd.inv_cdf(p), rel=1e-9, abs=1e-12)


def test_student_t_tail_and_quantile():
    # Published table values: t(0.975; 10) = 2.228139, t(0.975; 2) = 4.302653; Cauchy tail at 1 is 0.5.
    assert t_quantile_np([0.975], [10])[0] == pytest.approx(2.228139, abs=1e-6)
    assert t_quantile_np([0.975], [2])[0] == pytest.approx(4.302653, abs=1e-6)
    assert t_two_sided_p_np([1.0], [1])[0] == pytest.approx(0.5, abs=1e-12)
    assert t_two_sided_p_np([2.228139], [10])[0] == pytest.approx(0.05, abs=1e-6)


def test_normality_uses_every_row(spark):
    skewed = [("skewed", float(i % 100 == 0)) for i in range(20_000)]
    flat = [("flat", 1.0)] * 10
    rows = {r["measure"]: r for r in S.normality_test(spark.createDataFrame(skewed + flat, "measure string, value double")).collect()}
    assert rows["skewed"]["n"] == 20_000 and rows["skewed"]["verdict"] == "Non-Normal"
    assert rows["flat"]["verdict"] is None


def test_normality_of_normal_quantiles(spark):
    from statistics import NormalDist

    values = [("m", NormalDist(5, 2).inv_cdf((i + 0.5) / 4000)) for i in range(4000)]
    row = S.normality_test(spark.createDataFrame(values, "measure string, value double")).first()
    assert row["verdict"] == "Normal" and abs(row["skewness"]) < 1e-9


def test_histogram_counts_sum_and_last_bin(spark):
    vals = [0.0, 0.1, 1.0, 2.9, 3.0]
    long = spark.createDataFrame([("m", "a", v) for v in vals], "measure string, country_code string, value double")
    rows = sorted(S.histogram(long, bins=3).collect(), key=lambda r: r["bin"])
    assert [r["count"] for r in rows] == [2, 1, 2]
    assert sum(r["count"] for r in rows) == len(vals)
    const = spark.createDataFrame([("m", "a", 5.0), ("m", "b", 5.0)], "measure string, country_code string, value double")
    rows = S.histogram(const, bins=30).collect()
    assert len(rows) == 1 and rows[0]["count"] == 2 and rows[0]["lower"] == rows[0]["upper"] == 5.0


def test_exact_quantiles_match_numpy(spark):
    import numpy as np

    from panelframe.operators.order_stats import exact_quantiles

    rng = np.random.default_rng(3)
    data = [("a", float(v)) for v in rng.normal(size=501)] + [("b", float(v)) for v in rng.integers(0, 5, size=40)]
    df = spark.createDataFrame(data, "g string, v double").repartition(7)
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], ["q1", "q2", "q3"]).collect()}
    for g in ("a", "b"):
        vals = np.array([v for k, v in data if k == g])
        for name, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
            assert got[g][name] == pytest.approx(float(np.quantile(vals, p)), abs=1e-12)
        assert got[g]["n"] == len(vals)


def test_positions_are_a_permutation(spark):
    from panelframe.operators.order_stats import positions

    df = spark.createDataFrame([("g", float(v % 13)) for v in range(200)], "g string, v double").repartition(9)
    rows = positions(df, ["g"], "v").collect()
    pos = sorted(r["pos"] for r in rows)
    assert pos == list(range(1, 201))
    ordered = [r["v"] for r in sorted(rows, key=lambda r: r["pos"])]
    assert ordered == sorted(ordered)


def test_qq_positions_and_fit(spark):
    vals = [3.0, 1.0, 2.0, 5.0, 4.0]
    long = spark.createDataFrame([("m", "a", v) for v in vals], "measure string, country_code string, value double")
    rows = sorted(S.qq_normal(long).collect(), key=lambda r: r["i"])
    assert [r["sample"] for r in rows] == sorted(vals)
    n = 5
    last = 0.5 ** (1 / n)
    from statistics import NormalDist

    want = [NormalDist().inv_cdf(m) for m in [1 - last, (2 - 0.3175) / (n + 0.365), (3 - 0.3175) / (n + 0.365), (4 - 0.3175) / (n + 0.365), last]]
    assert [r["theoretical"] for r in rows] == pytest.approx(want, abs=1e-9)
    assert rows[0]["r2"] == pytest.approx(rows[-1]["r2"]) and 0.9 < rows[0]["r2"] <= 1.0


def test_kde_integrates_to_one(spark):
    long = spark.createDataFrame([("m", "a", float(v)) for v in (1, 2, 2.5, 4, 7)], "measure string, country_code string, value double")
    rows = sorted(S.kde(long, points=200).collect(), key=lambda r: r["point"])
    step = rows[1]["x"] - rows[0]["x"]
    area = sum(r["density"] for r in rows) * step
    assert area == pytest.approx(1.0, abs=0.01)


def test_results_survive_repartition(spark, sf_mid):
    base = models.run_entity_summary(spark, sf_mid)
    a = sorted(map(tuple, base.collect()), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(map(tuple, models.run_entity_summary(spark, sf_mid).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_round_half_up_on_float_ties(spark):
    from panelframe.functions.columns import round_half_up

    df = spark.createDataFrame([(1.005,), (568.8749999999995,), (-2.675,), (0.125,), (1e17,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_up("x", 2)).collect()]
    assert got == [1.01, 568.88, -2.68, 0.13, 1e17, None]
    assert math.isfinite(got[0])
