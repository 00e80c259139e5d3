"""History of published values and releases from the feed.  All records are made up for the tests."""

from __future__ import annotations

import os
import random
import subprocess
import sys
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from panelframe import presets
from panelframe.plans import models, release
from panelframe.sources.releases import ReleaseFolder
from panelframe.streaming import history
from panelframe.streaming.current_values import upsert_latest_observations

RECORDS = "record_id long, indicator_name string, country struct<id:string,value:string>, date string, value string, loaded_at timestamp_ntz"
START = datetime(2024, 1, 1)


def _records(seed: int, n: int, first_id: int = 0):
    r = random.Random(seed)
    rows = []
    for i in range(first_id, first_id + n):
        code = r.choice(["A1", "B2", "b2", None])
        rows.append((i, r.choice(["gdp_current_usd", "population_total"]), (code, code), r.choice(["2001", " 2002", "2003Q1"]), r.choice(["1", "2.5", "1e3", ".."]), START + timedelta(days=r.randrange(6))))
    return rows + r.sample(rows, n // 5)  # some are delivered twice


def _spans(rows):
    best: dict = {}
    for record_id, indicator, (code, _), date, value, loaded in rows:
        if code and date.strip().isdigit() and value != "..":
            key = (code, indicator, int(date), loaded)
            best[key] = max(best.get(key, (-1, 0.0)), (record_id, float(value)))
    keys = sorted(best)
    following = {a: b[3] for a, b in zip(keys, keys[1:]) if a[:3] == b[:3]}
    return sorted((*k, following.get(k), best[k][1], best[k][0]) for k in keys)


def _rows(df):
    return sorted((tuple(r) for r in df.select(*history.COLUMNS).collect()), key=lambda r: r[:4])


def test_runs_in_any_order_give_the_spans_of_one_build(spark, tmp_path):
    batches = [_records(1, 60), _records(2, 40, 60), _records(3, 30, 100)]
    tables = ReleaseFolder(spark, str(tmp_path / "history"))
    seen = []
    for batch in (batches[1], batches[0], batches[2]):
        seen += batch
        found = history.update_history(tables, spark.createDataFrame(batch, RECORDS), buckets=4)
        assert _rows(found) == _spans(seen)
    before = tables.entries()
    assert _rows(history.update_history(tables, spark.createDataFrame(seen, RECORDS), buckets=4)) == _spans(seen)
    assert tables.entries() == before  # nothing was written again

    now = {tuple(r) for r in history.values_as_of(found).select("country_code", "indicator", "year", "value", "record_id").collect()}
    current = upsert_latest_observations(spark, spark.createDataFrame(seen, RECORDS), str(tmp_path / "current"))
    assert now == {tuple(r) for r in current.select("country_code", "indicator", "year", "value", "record_id").collect()}
    day = START + timedelta(days=2)
    then = {tuple(r) for r in history.values_as_of(found, day).select("country_code", "indicator", "year", "record_id").collect()}
    assert then == {(*s[:3], s[6]) for s in _spans(seen) if s[3] <= day and (s[4] is None or s[4] > day)}


def test_new_records_rewrite_only_their_parts(spark, tmp_path):
    tables = ReleaseFolder(spark, str(tmp_path / "history"))
    history.update_history(tables, spark.createDataFrame(_records(1, 200), RECORDS), buckets=8)
    before = tables.entries()
    late = [(999, "gdp_current_usd", ("A1", "A1"), "2001", "7", START - timedelta(days=9))]
    history.update_history(tables, spark.createDataFrame(late, RECORDS), buckets=8)
    assert len(before) > 1
    assert sum(path != before.get(part) for part, path in tables.entries().items()) == 1


def test_a_feed_without_usable_records_has_no_history(spark, tmp_path):
    rows = [(1, "gdp_current_usd", ("A1", "A1"), "n.a.", "1", START)]
    assert history.update_history(ReleaseFolder(spark, str(tmp_path / "h")), spark.createDataFrame(rows, RECORDS)).count() == 0


SESSION = """
import sys
from pyspark.sql import SparkSession
from panelframe.streaming.history import run_observation_history
from panelframe.sources.releases import ReleaseFolder
from panelframe.sources.sinks import table_folder
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").config("spark.sql.warehouse.dir", sys.argv[1]).getOrCreate()
rows = run_observation_history(spark, sys.argv[2]).count()
print("RESULT", rows, sorted(ReleaseFolder(spark, table_folder(spark, "history", sys.argv[2])).entries().values())[0])
"""


def test_a_second_session_continues_the_first_ones_tables(tmp_path, sf_small):
    def run():
        path = os.pathsep.join([os.path.dirname(os.path.dirname(os.path.abspath(__file__))), *sys.path])
        out = subprocess.run([sys.executable, "-c", SESSION, str(tmp_path / "warehouse"), sf_small], capture_output=True, text=True, env=os.environ | {"PYTHONPATH": path}, timeout=300)
        return next(line for line in out.stdout.splitlines() if line.startswith("RESULT"))

    assert run() == run()


@pytest.fixture(scope="module")
def feed(spark, sf_small):
    return [spark.read.parquet(f"{sf_small}/{name}.parquet") for name in ("observations", "areas", "cohort_members")]


def test_a_release_holds_all_models_of_the_current_panel(spark, tmp_path, feed):
    observations, areas, members = feed
    tables = ReleaseFolder(spark, str(tmp_path / "release"))
    summary = release.publish_release(tables, observations.orderBy(F.rand(1)).unionByName(observations.limit(50)), areas, members)
    assert set(tables.tables()) == {release.PANEL, release.ENRICHED, release.SUMMARY, release.TREND, release.COMPARISON, release.CHECKS}
    latest: dict = {}
    for r in observations.collect():
        date, code = (r["date"] or "").strip(), r["country"]["id"]
        try:
            value = float(r["value"] or "x")
        except ValueError:
            continue
        if code and len(date) == 4 and date.isdigit() and value == value and r["indicator_name"] in presets.CORE_INDICATORS:
            key = (code, int(date), r["indicator_name"])
            latest[key] = max(latest.get(key, (datetime.min, 0, 0.0)), (r["loaded_at"], r["record_id"], value))
    aggregates = {a["area_code"] for a in areas.where("is_aggregate").collect()}
    found = tables.read(release.PANEL)[release.PANEL].collect()
    assert {(r["country_code"], r["year"], m): r[m] for r in found for m in presets.CORE_INDICATORS if r[m] is not None} == {k: v[2] for k, v in latest.items() if k[0] not in aggregates}
    assert len({(r["country_code"], r["year"]) for r in found}) == len(found)
    assert summary.count() == len({r["country_code"] for r in found if r["gdp_current_usd"] is not None})
    assert set(summary.columns) == set(models.run_entity_summary(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).columns)


def test_an_empty_feed_replaces_nothing(spark, tmp_path, feed):
    observations, areas, members = feed
    tables = ReleaseFolder(spark, str(tmp_path / "release"))
    release.publish_release(tables, observations, areas, members)
    before = tables.entries()
    with pytest.raises(release.EmptyPanelError):
        release.publish_release(tables, observations.where("false"), areas, members)
    assert tables.entries() == before


def test_readers_get_one_state_and_unfinished_lists_do_not_count(spark, tmp_path):
    tables = ReleaseFolder(spark, str(tmp_path / "r"))
    assert tables.read("a") == {"a": None}
    for n in (1, 2):
        tables.publish({(name, 0): tables.write(spark.range(n), name) for name in ("a", "b")})
    os.makedirs(tmp_path / "r" / "releases" / "v=0000000003")  # a publish that stopped halfway
    assert [df.count() for df in tables.read("a", "b").values()] == [2, 2]
    tables.publish({("b", 0): tables.write(spark.range(5), "b")})
    assert [df.count() for df in tables.read("a", "b").values()] == [2, 5]
