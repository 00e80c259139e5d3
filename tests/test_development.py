"""Development of areas against plain loops.  All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from panelframe import presets
from panelframe.operators import peers, series, trends
from panelframe.plans import development, metrics, repair
from panelframe.sources.releases import ReleaseFolder

STAGED = "country_code string, country_name string, year int, gdp_usd double, gdp_per_capita_usd double, inflation_pct double, unemployment_pct double, population double"
AREAS = "area_code string, area_name string, region string, income_group string, is_aggregate boolean"


def _staged_rows(seed=1, areas=12):
    r = random.Random(seed)
    return [
        (f"A{a}", None, y, float(r.randrange(-1, 9)), *[r.choice([None, float(r.randrange(1, 6))]) for _ in range(4)])
        for a in range(areas) for y in range(1998, 2026) if y != 2010 and r.random() < 0.7
    ]


@pytest.fixture(scope="module")
def rows():
    return _staged_rows()


@pytest.fixture(scope="module")
def staged(spark, rows):
    return spark.createDataFrame(rows, STAGED).repartition(3).cache()


def test_balanced_panel_fills_gaps_inside_series_only(staged, rows):
    found = {(r["country_code"], r["year"], r["measure"]): (r["value"], r["status"]) for r in series.balanced_panel(staged).collect()}
    codes = {r[0] for r in rows if 2000 <= r[2] <= 2023}
    assert len(found) == 120 * len(codes)
    for code in codes:
        for i, m in enumerate(presets.STAGED_MEASURES, 3):
            known = {r[2]: r[i] for r in rows if r[0] == code and 2000 <= r[2] <= 2023 and r[i] is not None}
            for y in range(2000, 2024):
                value, status = found[code, y, m]
                a, b = max((k for k in known if k < y), default=None), min((k for k in known if k > y), default=None)
                if y in known:
                    assert (value, status) == (known[y], "observed")
                elif a and b:
                    assert status == "interpolated" and value == pytest.approx(known[a] + (known[b] - known[a]) * (y - a) / (b - a))
                else:
                    assert (value, status) == (None, "missing")


def test_slumps_match_a_loop_over_each_area(staged, rows):
    expected = []
    for code in {r[0] for r in rows}:
        points = sorted((r[2], r[3]) for r in rows if r[0] == code and r[3] > 0)
        top, spell = None, []
        for year, x in [*points, (None, float("inf"))]:
            if top is not None and x < top[1]:
                spell.append((x, year))
                continue
            if spell:
                low = min(spell)
                expected.append((code, top[0], top[1], low[1], low[0], (low[0] - top[1]) / top[1] * 100, year, year and year - top[0]))
            top, spell = (year, x), []
    found = sorted(tuple(r) for r in series.slump_episodes(staged).collect())
    assert found == sorted(expected)
    assert any(r[6] is None for r in found)


def test_growth_by_region_adds_up_to_the_world(spark, staged, rows):
    region = {f"A{i}": ["North", "South", None][i % 3] for i in range(10)}
    areas = spark.createDataFrame([(c, c, g, None, False) for c, g in region.items()], AREAS)
    gdp = {(r[0], r[2]): r[3] for r in rows}
    years = sorted({y for _, y in gdp})
    expected = {}
    for base, year in zip(years, years[1:]):
        world = sum(v for (_, y), v in gdp.items() if y == base)
        groups = defaultdict(lambda: [0, 0, 0, 0.0, 0.0, 0.0])
        for code in {c for c, y in gdp if y in (base, year)}:
            g, a, b = groups[region.get(code)], gdp.get((code, base)), gdp.get((code, year))
            kind = 0 if a is not None and b is not None else 1 if a is None else 2
            g[kind] += 1
            g[3 + kind] += [(b or 0) - (a or 0), b, -(a or 0)][kind]
        expected |= {(year, k): (*g[:3], *[v / world * 100 for v in g[3:]], sum(g[3:]) / world * 100) for k, g in groups.items()}
    found = {(r[0], r[1]): tuple(r)[2:] for r in series.growth_decomposition(staged, areas).collect()}
    assert set(found) == set(expected)
    assert all(found[k] == pytest.approx(expected[k], abs=1e-9) for k in expected)


def test_growth_is_unknown_after_a_base_year_without_output(spark):
    rows = [("A1", None, 2000, 0.0, None, None, None, None), ("A1", None, 2001, 5.0, None, None, None, None)]
    found = series.growth_decomposition(spark.createDataFrame(rows, STAGED), spark.createDataFrame([], AREAS)).collect()
    assert [tuple(r) for r in found] == [(2001, None, 1, 0, 0, None, None, None, None)]


@pytest.mark.parametrize("block_rows", [5, 2000])
def test_nearest_areas_equal_a_full_comparison(spark, monkeypatch, block_rows):
    monkeypatch.setattr(peers, "BLOCK_ROWS", block_rows)
    r = np.random.default_rng(1)
    places = np.round(r.normal(size=(300, 2)) ** 3, 1)
    places[:60] = places[0]  # a third of one group in one place
    codes = [f"c{i:03}" for i in r.permutation(300)]
    df = spark.createDataFrame([(c, *map(float, p)) for c, p in zip(codes, places)], "code string, x double, y double")
    seekers, others = df.where("code < 'c100'"), df.where("code >= 'c100'")
    found = {(f["seeker"], f["rank"]): (f["found"], f["distance"]) for f in peers.nearest(seekers, others, ["x", "y"], 5).collect()}
    at = dict(zip(codes, places))
    for code in (c for c in codes if c < "c100"):
        best = sorted((float(np.sqrt(((at[o] - at[code]) ** 2).sum())), o) for o in codes if o >= "c100")[:5]
        assert [found[code, i] for i in range(1, 6)] == [(o, d) for d, o in best]
    few = peers.nearest(seekers.limit(2), others.limit(3), ["x", "y"], 5)
    assert few.count() == 6 and peers.nearest(seekers, others.where("false"), ["x", "y"], 5).count() == 0


def test_standard_scores_ignore_constant_features(spark):
    df = spark.createDataFrame([("a", 1.0, 7.0), ("b", 3.0, 7.0)], "code string, x double, y double")
    found = {r["code"]: (r["x"], r["y"]) for r in peers.standardised(df, ["x", "y"]).collect()}
    assert found == {"a": (pytest.approx(-(0.5**0.5)), 0.0), "b": (pytest.approx(0.5**0.5), 0.0)}


def test_relationships_match_numpy(staged, rows):
    found = {(r["grouping"], r["group_value"], r["measure_x"], r["measure_y"]): r for r in development.relationships_by_group(staged).collect()}
    assert len(found) == 10 * (len({r[0] for r in rows}) + len({r[2] for r in rows}))
    column = {m: i for i, m in enumerate(presets.STAGED_MEASURES, 3)}
    for (grouping, value, x, y), r in found.items():
        own = [q for q in rows if str(q[0 if grouping == "country_code" else 2]) == value]
        xs, ys = np.array([(q[column[x]], q[column[y]]) for q in own if q[column[x]] is not None and q[column[y]] is not None]).reshape(-1, 2).T
        assert r["n"] == len(xs)
        if len(set(xs)) < 2:
            assert r["slope"] is None and r["r"] is None and r["p_value"] is None
            continue
        assert (r["slope"], r["intercept"]) == pytest.approx(tuple(np.polyfit(xs, ys, 1)), abs=1e-9)
        if len(set(ys)) < 2:
            assert r["r"] is None
        else:
            assert r["r"] == pytest.approx(np.corrcoef(xs, ys)[0, 1], abs=1e-12)
            assert (r["p_value"] is None) == (len(xs) < 3)


def test_forecasts_beat_the_last_value_and_come_again_from_the_saved_model(spark, tmp_path):
    r = np.random.default_rng(3)
    rows = [(f"A{a}", None, y, 1.0, float(1000 * (a + 1) * np.exp((0.02 + 0.002 * a) * (y - 2000) + r.normal() * 0.03)), None, None, None) for a in range(20) for y in range(2000, 2024) if (a + y) % 7]
    rows += [("short", None, y, 1.0, 5.0, None, None, None) for y in range(2018, 2024)] + [("old", None, y, 1.0, 5.0, None, None, None) for y in range(2000, 2005)]
    tables = ReleaseFolder(spark, str(tmp_path / "forecast"))
    staged = spark.createDataFrame(rows, STAGED).repartition(4)
    found = development.forecast_gdp_per_capita(staged, tables).toPandas()
    assert set(found["country_code"]) == {*(f"A{a}" for a in range(20)), "old"}
    assert (found.groupby("country_code").size() == 6).all() and (found["predicted"] > 0).all()
    held = found[(found["kind"] == "holdout") & found["actual"].notna()]
    last = {r[0]: r[4] for r in sorted(rows, key=lambda r: r[2]) if r[2] <= 2020}
    plain = (abs(held["country_code"].map(last) - held["actual"]) / held["actual"]).mean()
    assert (abs(held["predicted"] - held["actual"]) / held["actual"]).mean() < 0.75 * plain
    # held-out forecasts don't see the years they are judged on
    changed = spark.createDataFrame([(*q[:4], q[4] * (9 if q[2] > 2020 else 1), *q[5:]) for q in rows], STAGED)
    again = development.forecast_gdp_per_capita(changed, ReleaseFolder(spark, str(tmp_path / "other"))).toPandas()
    keys = ["country_code", "year"]
    both = held.merge(again, on=keys)
    assert (both["predicted_x"] == both["predicted_y"]).all()
    model = tables.read(development.FORECAST_MODEL)[development.FORECAST_MODEL]
    later = trends.forecast(model, 2023, 5).toPandas().merge(found, on=keys)
    assert len(later) == 63 and (later["predicted_x"] == later["predicted_y"]).all()


def test_metrics_slice_by_every_dimension(spark):
    summary = spark.createDataFrame(
        [("a", True, "High Performer", 10.0, 2.0, 80.0), ("b", True, "Developing", None, 4.0, None), ("c", False, "High Performer", 5.0, None, 90.0)],
        "country_code string, is_cohort boolean, performance_tier string, avg_gdp_usd double, avg_inflation_pct double, latest_health_score double",
    )
    trend = spark.createDataFrame([(2012, None), (2013, 3.0), (2014, 5.0)], "year int, world_gdp_growth_pct double")
    areas = spark.createDataFrame([("a", "", "North", "Low", False), ("b", "", None, "Low", False)], AREAS)
    found = {tuple(r)[:3]: r["value"] for r in metrics.metrics_by_dimension(summary, trend, areas).collect()}
    assert found["total_world_gdp", "all", "all"] == 15 and found["total_world_gdp", "region", None] == 5
    assert found["high_performer_count", "is_cohort", "true"] == 1 and found["cohort_avg_health_score", "all", "all"] == 40
    assert found["cohort_avg_health_score", "is_cohort", "false"] is None and found["avg_global_inflation", "income_group", "Low"] == 3
    assert found["gdp_growth_yoy", "all", "all"] == 4 and found["gdp_growth_yoy", "report_year", "2012-01-01"] is None
    some = metrics.metrics_by_dimension(summary, trend, areas, ["total_world_gdp"], ["region"], area_filter=summary["is_cohort"]).collect()
    assert {tuple(r) for r in some} == {("total_world_gdp", "all", "all", 10.0), ("total_world_gdp", "region", "North", 10.0), ("total_world_gdp", "region", None, None)}
    with pytest.raises(ValueError):
        metrics.metrics_by_dimension(summary, trend, areas, ["unheard_of"])


def test_codes_are_placed_by_the_first_rule_with_one_area(spark, tmp_path):
    areas = [("AB1", "Été"), ("ab2", "Twin"), ("AB2", "Twin"), ("AB3", "Straße"), ("XY", " Ete ")]
    cases = {
        ("AB1", "Twin"): ("AB1", "exact"), (" ab1 ", None): ("AB1", "normalised"), ("AB2", None): ("AB2", "exact"),
        ("Ab2", "ÉTÉ "): ("AB1", "name"), ("Ab2", "twin"): (None, "none"), (None, "STRASSE"): ("AB3", "name"),
        (None, " eTE"): ("XY", "name"), (None, None): (None, "none"), ("??", "nowhere"): (None, "none"),
    }
    columns = "country_code string, country_name string, year int, " + ", ".join(f"{m} double" for m in presets.RAW_MEASURES)
    raw = spark.createDataFrame([(*k, 2001, float("nan"), None, 1.0, 2.0, 3.0) for k in [*cases, ("AB1", "Twin")]], columns)
    tables = ReleaseFolder(spark, str(tmp_path / "repair"))
    found = repair.repair_area_codes(raw, spark.createDataFrame([(c, n, None, None, False) for c, n in areas], AREAS), tables).collect()
    assert len(found) == len(cases) + 1
    assert {(r["country_code"], r["country_name"]): (r["area_code"], r["match"]) for r in found} == cases
    assert all(np.isnan(r["gdp_current_usd"]) for r in found)
    saved = tables.read(repair.REPAIRED, repair.QUARANTINE)
    assert {r["country_code"] for r in saved[repair.REPAIRED].collect()} == {"AB1", "AB2", "AB3", "XY"}
    assert saved[repair.QUARANTINE].count() == 3


def test_sources_are_compared_value_by_value(spark, tmp_path):
    panel = [("a", None, 2001, 10.0, None, 1.0, None, None), ("b", None, 2001, 10.0, None, 2.0, None, None), ("c", None, 2001, 5.0, None, None, None, None), ("d", None, 2001, 9.0, None, None, None, None)]
    feed = [("a", "gdp_current_usd", 2001, 10.005), ("b", "gdp_current_usd", 2001, 8.0), ("d", "gdp_current_usd", 2001, 0.0), ("e", "gdp_current_usd", 2001, 1.0), ("a", "other", 2001, 1.0), ("A", "inflation_annual_pct", 2001, 1.0)]
    tables = ReleaseFolder(spark, str(tmp_path / "r"))
    found = repair.reconcile_sources(spark.createDataFrame(panel, STAGED), spark.createDataFrame(feed, "country_code string, indicator string, year int, value double"), tables)
    rows = {r["measure"]: tuple(r)[2:] for r in found.collect()}
    assert rows["gdp_current_usd"][:4] == (3, 1, 1, 2)
    assert rows["gdp_current_usd"][4] == pytest.approx((0.005 / 10.005 * 100 + 25) / 2)
    assert rows["inflation_annual_pct"] == (0, 2, 1, 0, None)
    listed = tables.read(repair.DIFFERENCES)[repair.DIFFERENCES].collect()
    assert sorted((r["country_code"], r["measure"][:3]) for r in listed) == [("A", "inf"), ("a", "inf"), ("b", "gdp"), ("b", "inf"), ("c", "gdp"), ("d", "gdp"), ("e", "gdp")]
