"""Indicator-service pages: fetching, parsing and loading into the wide panel.

A fetched page is a row (page id, request, status, body).  A good body is a
JSON array ``[metadata, records]``.  Parsing extracts element 1 with
``get_json_object`` and reads it with ``from_json`` against a fixed record
schema; error messages, empty pages, HTML, truncated JSON and NULL bodies
give NULL there and so yield no rows, without failing the job.  Pages are
independent, so parsing is a narrow, fully parallel step.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelframe import presets
from panelframe.operators.staging import pivot_observations
from panelframe.sources.sinks import read_current, replace_table
from panelframe.sources.tables import read_table

log = logging.getLogger(__name__)

CODE_VALUE = T.StructType([T.StructField("id", T.StringType()), T.StructField("value", T.StringType())])
RECORD_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField("indicator", CODE_VALUE),
            T.StructField("country", CODE_VALUE),
            T.StructField("countryiso3code", T.StringType()),
            T.StructField("date", T.StringType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("unit", T.StringType()),
            T.StructField("obs_status", T.StringType()),
            T.StructField("decimal", T.IntegerType()),
        ]
    )
)


def page_records(pages: DataFrame, keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """One row per record of every good page (status 200, element 1 an array)."""
    good = pages.where(F.col("http_status") == 200)
    second = F.get_json_object(F.col("body"), "$[1]")
    records = F.from_json(F.when(F.ltrim(second).startswith("["), second), RECORD_SCHEMA)
    return good.select(*keep, F.explode(records).alias("r")).select(*keep, "r.*")


def parse_pages(pages: DataFrame, indicators: DataFrame) -> DataFrame:
    """Flatten every good page into typed records tagged with the friendly indicator name.

    The indicator catalogue is a small fixed table, broadcast to the records.
    """
    recs = page_records(pages)
    names = indicators.select(F.col("indicator_code"), F.col("indicator_name"))
    joined = recs.join(F.broadcast(names), recs["indicator.id"] == names["indicator_code"], "left")
    return joined.select(
        "page_id",
        F.col("indicator.id").alias("indicator_code"),
        "indicator_name",
        F.col("country.id").alias("country_code"),
        F.col("country.value").alias("country_name"),
        "date",
        F.col("value").cast("double").alias("value"),
    )


def page_observations(parsed: DataFrame) -> DataFrame:
    """Parsed records as long observations (code, name, year, value, indicator)."""
    return parsed.select(
        "country_code",
        "country_name",
        F.expr("try_cast(date as int)").alias("year"),
        "value",
        F.col("indicator_name").alias("indicator"),
    ).where(F.col("year").isNotNull() & F.col("value").isNotNull())


def pages_to_panel(pages: DataFrame, indicators: DataFrame) -> DataFrame:
    """The wide area-by-year panel from fetched pages, means rounded ties-to-even."""
    return pivot_observations(page_observations(parse_pages(pages, indicators)), presets.CORE_INDICATORS)


def ingest_api_pages(spark: SparkSession, root: str, table_root: str) -> DataFrame:
    """Extract, transform and load: pages to the wide panel, replacing the panel table.

    The new table version is read back and its row count reported.
    """
    panel = pages_to_panel(read_table(spark, root, "api_pages"), read_table(spark, root, "indicators"))
    replace_table(panel, table_root)
    written = read_current(spark, table_root)
    log.info("panel table %s: %d rows", table_root, written.count())
    return written


# ---------------------------------------------------------------------------
# Fetching

Transport = Callable[[str], tuple[int | None, str | None]]


def http_transport(timeout: float = 30.0) -> Transport:
    """GET a URL; a timeout or connection error gives (None, None)."""
    import urllib.error
    import urllib.request

    def get(url: str):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None

    return get


def request_url(base: str, codes: list[str], indicator: str, page: int, date_range: str = "2000:2023", per_page: int = 10000) -> str:
    return f"{base.rstrip('/')}/country/{';'.join(codes)}/indicator/{indicator}?format=json&date={date_range}&per_page={per_page}&page={page}"


FETCH_SCHEMA = "request_id bigint, indicator_code string, page int, request_url string, fetched_at timestamp_ntz, http_status int, body string"


def fetch_pages(requests: DataFrame, transport: Transport | None = None) -> DataFrame:
    """One fetched page per request row (request_id, indicator_code, page, request_url).

    Requests are spread over tasks by Spark; each task fetches its rows in
    Arrow batches through ``mapInPandas``.  The transport is injected, so
    tests and replays can serve recorded responses.
    """
    get = transport or http_transport()

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            statuses, bodies, times = [], [], []
            for url in pdf["request_url"]:
                status, body = get(url)
                statuses.append(status)
                bodies.append(body)
                times.append(pd.Timestamp.now())
            out = pdf[["request_id", "indicator_code", "page", "request_url"]].copy()
            out["fetched_at"] = times
            out["http_status"] = pd.array(statuses, dtype="Int32")
            out["body"] = bodies
            yield out

    return requests.select("request_id", "indicator_code", F.col("page").cast("int"), "request_url").mapInPandas(fetch, FETCH_SCHEMA)


def run_parse_api_pages(spark: SparkSession, root: str) -> DataFrame:
    return parse_pages(read_table(spark, root, "api_pages"), read_table(spark, root, "indicators"))


def run_ingest_api_pages(spark: SparkSession, root: str) -> DataFrame:
    from panelframe.sources.sinks import table_folder

    return ingest_api_pages(spark, root, table_folder(spark, "panel_table", root))
