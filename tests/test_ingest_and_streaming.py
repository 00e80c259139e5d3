"""Page parsing, fetching, current-values merges and streaming restarts."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelframe.sources import api_pages
from panelframe.sources.sinks import committed_versions, read_current, replace_table
from panelframe.streaming import current_values, pages

# Made-up service payloads: one good page with two records, then an error
# message, an empty page, and a body that is not JSON.
GOOD = '[{"page":1,"pages":1},[{"indicator":{"id":"G","value":"gdp"},"country":{"id":"AA","value":"Aland"},"date":"2020","value":1.5},{"indicator":{"id":"G","value":"gdp"},"country":{"id":"AA","value":"Aland"},"date":"2021","value":null}]]'
PAGES = [
    (1, "u1", "G", 1, datetime(2024, 1, 1), 200, GOOD),
    (2, "u2", "G", 1, datetime(2024, 1, 2), 200, '[{"message":1}]'),
    (3, "u3", "G", 1, datetime(2024, 1, 3), 200, '[{"page":0},null]'),
    (4, "u4", "G", 1, datetime(2024, 1, 4), 200, "junk"),
    (5, "u5", "G", 1, datetime(2024, 1, 5), 500, "<html>error</html>"),
    (6, "u6", "G", 1, datetime(2024, 1, 6), None, None),
    (7, "u7", "G", 1, datetime(2024, 1, 7), 200, GOOD[:60]),
]
PAGE_SCHEMA = "page_id bigint, request_url string, indicator_code string, page int, fetched_at timestamp_ntz, http_status int, body string"


@pytest.fixture()
def scratch():
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return d


def test_parse_pages_skips_bad_bodies(spark):
    pgs = spark.createDataFrame(PAGES, PAGE_SCHEMA)
    ind = spark.createDataFrame([("G", "gdp_current_usd")], "indicator_code string, indicator_name string")
    rows = api_pages.parse_pages(pgs, ind).collect()
    assert len(rows) == 2
    assert {r["date"] for r in rows} == {"2020", "2021"}
    assert {r["page_id"] for r in rows} == {1}
    assert sorted((r["value"] is None) for r in rows) == [False, True]
    panel = api_pages.pages_to_panel(pgs, ind).collect()
    assert len(panel) == 1 and panel[0]["gdp_current_usd"] == 1.5 and panel[0]["year"] == 2020


def test_fetch_pages_uses_injected_transport(spark):
    served = {"http://x/a": (200, GOOD), "http://x/b": (503, "<html/>")}

    def transport(url):
        return served.get(url, (None, None))

    req = spark.createDataFrame(
        [(1, "G", 1, "http://x/a"), (2, "G", 1, "http://x/b"), (3, "G", 1, "http://x/c")],
        "request_id bigint, indicator_code string, page int, request_url string",
    )
    got = {r["request_id"]: r for r in api_pages.fetch_pages(req, transport).collect()}
    assert got[1]["http_status"] == 200 and got[1]["body"] == GOOD
    assert got[2]["http_status"] == 503
    assert got[3]["http_status"] is None and got[3]["body"] is None


def test_request_url_joins_codes():
    url = api_pages.request_url("https://service.example/v2", ["AA", "BB"], "G", 2)
    assert "/country/AA;BB/indicator/G" in url and "page=2" in url and "date=2000:2023" in url


def test_versioned_table_publish(spark, scratch):
    root = os.path.join(scratch, "t")
    assert read_current(spark, root) is None
    replace_table(spark.createDataFrame([(1,)], "a int"), root)
    replace_table(spark.createDataFrame([(2,), (3,)], "a int"), root)
    assert committed_versions(spark, root) == [1, 2]
    assert sorted(r["a"] for r in read_current(spark, root).collect()) == [2, 3]
    # An unfinished version (no commit marker) is ignored by readers.
    os.makedirs(os.path.join(root, "v=0000000003"))
    assert committed_versions(spark, root) == [1, 2]


OBS_SCHEMA = pa.schema(
    [
        ("record_id", pa.int64()),
        ("indicator", pa.struct([("id", pa.string()), ("value", pa.string())])),
        ("country", pa.struct([("id", pa.string()), ("value", pa.string())])),
        ("date", pa.string()),
        ("value", pa.string()),
        ("indicator_name", pa.string()),
        ("loaded_at", pa.timestamp("us")),
    ]
)


def obs(rid, code, date, value, loaded):
    return {
        "record_id": rid,
        "indicator": {"id": "G", "value": "gdp"},
        "country": {"id": code, "value": code},
        "date": date,
        "value": value,
        "indicator_name": "gdp_current_usd",
        "loaded_at": loaded,
    }


BATCH1 = [
    obs(1, "AA", "2020", "1.0", datetime(2024, 1, 1)),
    obs(2, "AA", "2020", "2.0", datetime(2024, 3, 1)),
    obs(3, "AA", " 2021", "1e3", datetime(2024, 1, 1)),
    obs(4, "AA", "2021Q2", "5", datetime(2024, 9, 1)),
    obs(5, "BB", "2020", "..", datetime(2024, 9, 1)),
    obs(6, None, "2020", "7", datetime(2024, 9, 1)),
]
# A late row (older load) and a repeat arrive after a newer load.
BATCH2 = [
    obs(7, "AA", "2020", "9.0", datetime(2024, 2, 1)),
    obs(2, "AA", "2020", "2.0", datetime(2024, 3, 1)),
    obs(8, "BB", "2020", "3.5", datetime(2024, 2, 1)),
    obs(9, "AA", "2021", "4", datetime(2024, 1, 1)),
]
EXPECTED = {("AA", 2020): (2.0, 2), ("AA", 2021): (4.0, 9), ("BB", 2020): (3.5, 8)}


def write_obs(folder, name, rows):
    pq.write_table(pa.Table.from_pylist(rows, schema=OBS_SCHEMA), os.path.join(folder, name))


def current_of(df):
    return {(r["country_code"], r["year"]): (r["value"], r["record_id"]) for r in df.collect()}


def test_upsert_is_idempotent_and_order_free(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    write_obs(src, "b2.parquet", BATCH2)
    write_obs(src, "b1.parquet", BATCH1)
    table = os.path.join(scratch, "current")
    second = spark.read.parquet(os.path.join(src, "b2.parquet"))
    first = spark.read.parquet(os.path.join(src, "b1.parquet"))
    current_values.upsert_latest_observations(spark, second, table)
    out = current_values.upsert_latest_observations(spark, first, table)
    assert current_of(out) == EXPECTED
    again = current_values.upsert_latest_observations(spark, first, table)
    assert current_of(again) == EXPECTED


def test_stream_restart_gives_same_table(spark, scratch):
    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    table = os.path.join(scratch, "table")
    ckpt = os.path.join(scratch, "ckpt")
    write_obs(src, "part-1.parquet", BATCH1)
    first = current_values.stream_latest_observations(spark, src, table, ckpt, max_files_per_trigger=1)
    assert current_of(first) == {("AA", 2020): (2.0, 2), ("AA", 2021): (1000.0, 3)}
    # The stream stops; new files land; a restart picks up only the new file.
    write_obs(src, "part-2.parquet", BATCH2)
    second = current_values.stream_latest_observations(spark, src, table, ckpt, max_files_per_trigger=1)
    assert current_of(second) == EXPECTED
    # Restarting with nothing new changes nothing.
    third = current_values.stream_latest_observations(spark, src, table, ckpt)
    assert current_of(third) == EXPECTED


PAGE_ARROW = pa.schema(
    [
        ("page_id", pa.int64()),
        ("request_url", pa.string()),
        ("indicator_code", pa.string()),
        ("page", pa.int32()),
        ("fetched_at", pa.timestamp("us")),
        ("http_status", pa.int32()),
        ("body", pa.string()),
    ]
)


def write_pages(folder, name, rows):
    cols = [f.name for f in PAGE_ARROW]
    pq.write_table(pa.Table.from_pylist([dict(zip(cols, r)) for r in rows], schema=PAGE_ARROW), os.path.join(folder, name))


def test_stream_pages_latest_fetch_wins(spark, scratch):
    src = os.path.join(scratch, "pages")
    os.makedirs(src)
    revised = GOOD.replace('"value":1.5', '"value":2.5').replace('"value":null', '"value":7.0')
    rows1 = [(1, "u1", "G", 1, datetime(2024, 1, 1), 200, GOOD), (2, "u2", "G", 1, datetime(2024, 1, 2), 200, "junk")]
    rows2 = [(3, "u1", "G", 1, datetime(2024, 2, 1), 200, revised), (4, "u1", "G", 1, datetime(2023, 12, 1), 200, GOOD)]
    ind = spark.createDataFrame([("G", "gdp_current_usd")], "indicator_code string, indicator_name string")
    write_pages(src, "a.parquet", rows1)
    table, ckpt = os.path.join(scratch, "panel"), os.path.join(scratch, "ck")
    out1 = pages.stream_ingest_pages(spark, src, ind, table, ckpt, file_glob="*.parquet")
    assert {(r["year"], r["gdp_current_usd"]) for r in out1.collect()} == {(2020, 1.5)}
    write_pages(src, "b.parquet", rows2)
    out2 = pages.stream_ingest_pages(spark, src, ind, table, ckpt, file_glob="*.parquet")
    assert {(r["year"], r["gdp_current_usd"]) for r in out2.collect()} == {(2020, 2.5), (2021, 7.0)}


def test_revision_report_counts_revised_keys(spark, scratch):
    from panelframe.plans.panel import revision_report

    src = os.path.join(scratch, "rev")
    os.makedirs(src)
    write_obs(src, "all.parquet", BATCH1 + BATCH2)
    rows = {(r["country_code"]): r for r in revision_report(spark.read.parquet(src)).collect()}
    aa = rows["AA"]
    # AA 2020 holds 1.0 (Jan), 9.0 (Feb), 2.0 (Mar): revised from 1.0 to 2.0.
    # AA 2021 holds 1000 (record 3) and 4 (record 9) loaded at the same time: record 9 wins.
    assert aa["n_keys"] == 2 and aa["n_revised_keys"] == 2
    assert aa["n_records"] == 5
    assert aa["max_abs_revision"] == 996.0
    bb = rows["BB"]
    assert bb["n_keys"] == 1 and bb["n_revised_keys"] == 0 and bb["max_abs_revision"] is None


def brute_force_late(rows):
    """Per batch: (records, late records, largest lag in days), by comparing every pair."""
    first = {}
    for pos, (code, ind, year, loaded, rid, batch) in enumerate(rows):
        first.setdefault((code, ind, year, loaded, rid, batch), pos)
    out = {}
    for rec, pos in first.items():
        code, ind, year, loaded, rid, batch = rec
        newer = [o[3] for o, p in first.items() if o[:3] == rec[:3] and p < pos and o[3] is not None]
        late = loaded is not None and bool(newer) and loaded < max(newer)
        n, k, lag = out.get(batch, (0, 0, None))
        if late:
            gap = (max(newer) - loaded).total_seconds() / 86400
            lag = gap if lag is None else max(lag, gap)
        out[batch] = (n + 1, k + int(late), lag)
    return out


def test_late_arrivals_match_brute_force(spark):
    # Rows in arrival order.
    rows = [
        ("AA", "gdp", 2020, datetime(2024, 3, 1), 1, 1),
        ("BB", "gdp", 2020, None, 7, 1),
        ("AA", "gdp", 2020, datetime(2024, 1, 1), 2, 2),   # older than an earlier arrival: late
        ("AA", "gdp", 2020, datetime(2024, 3, 1), 3, 2),   # same load time: not late
        ("AA", "gdp", 2021, datetime(2024, 1, 1), 4, 2),   # first delivery of its key
        ("BB", "gdp", 2020, datetime(2024, 5, 1), 8, 2),
        ("AA", "gdp", 2020, datetime(2024, 1, 1), 2, 2),   # repeat of record 2 counts once
        ("AA", "cpi", 2020, datetime(2023, 6, 1), 5, 3),   # other indicator, own key
        ("AA", "gdp", 2020, datetime(2023, 12, 31, 12), 6, 3),
        ("BB", "gdp", 2020, None, 9, 3),                   # no load time: never late
        ("BB", "gdp", 2020, datetime(2024, 4, 1), 10, 3),
        ("CC", "gdp", 2020, datetime(2024, 4, 1), 11, 3),  # a batch-3 record that a
        ("CC", "gdp", 2020, datetime(2024, 2, 1), 12, 1),  # batch-1 record follows: late
    ]
    df = spark.createDataFrame(
        [(*r, "f1", i) for i, r in enumerate(rows)],
        "country_code string, indicator string, year int, loaded_at timestamp_ntz, record_id bigint, batch_id bigint, arrival_file string, arrival_row bigint",
    )
    got = {r["batch_id"]: r for r in current_values.late_arrivals(df.repartition(3)).collect()}
    want = brute_force_late(rows)
    assert set(got) == set(want)
    for batch, (n, k, lag) in want.items():
        assert got[batch]["records"] == n and got[batch]["late_records"] == k
        assert got[batch]["late_share"] == pytest.approx(k / n * 100)
        assert got[batch]["max_lag_days"] == (None if lag is None else pytest.approx(lag))
    assert (got[1]["late_records"], got[2]["late_records"], got[3]["late_records"]) == (1, 1, 2)


def test_arrival_position_follows_file_rows(spark, scratch):
    src = os.path.join(scratch, "arrive")
    os.makedirs(src)
    write_obs(src, "a.parquet", BATCH1 + BATCH2)
    got = [r["record_id"] for r in current_values.with_arrival(spark.read.parquet(src)).orderBy("arrival_file", "arrival_row").collect()]
    assert got == [r["record_id"] for r in BATCH1 + BATCH2]
