"""Data checks fail on bad input and pass on good input; contracts; learned models."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelframe.operators import quality as Q
from panelframe.operators.contracts import ENRICHED_V2, ContractViolation, contract_report, enforce_contract
from panelframe.plans import checks, models
from panelframe.operators.staging import stage_panel

RAW_COLS = "country_code string, country_name string, year int, gdp_current_usd double, gdp_per_capita_usd double, inflation_annual_pct double, unemployment_pct double, population_total double"

GOOD_RAW = [
    ("AA", "Aa", 2021, 10.0, 1000.0, 2.0, 5.0, 10.0),
    ("AA", "Aa", 2022, 11.0, 1100.0, 2.5, 5.5, 10.0),
    ("BB", "Bb", 2021, 20.0, 2000.0, 3.0, 4.0, 10.0),
    ("BB", "Bb", 2022, 21.0, 2100.0, 3.5, 4.5, 10.0),
]
# Deliberately broken rows, made up for the checks: missing code and year,
# a year out of range, a non-positive GDP, a repeated key and a lower-case code.
BAD_RAW = GOOD_RAW + [
    (None, "Nn", 2021, 1.0, 1.0, 1.0, 1.0, 1.0),
    ("CC", "Cc", None, 1.0, 1.0, 1.0, 1.0, 1.0),
    ("CC", "Cc", 1990, 1.0, 1.0, 1.0, 1.0, 1.0),
    ("CC", "Cc", 2021, -5.0, 1.0, 1.0, 1.0, 1.0),
    ("AA", "Aa", 2021, 12.0, 1000.0, 2.0, 5.0, 10.0),
    ("aa", "Aa", 2021, 10.0, 1000.0, 2.0, 5.0, 10.0),
]


def frames(spark, rows):
    raw = spark.createDataFrame(rows, RAW_COLS)
    staged = stage_panel(raw)
    codes = spark.createDataFrame([("AA",)], "area_code string")
    enriched = models.enrich_panel(staged, codes)
    summary = models.entity_summary(enriched)
    trend = models.global_trend(enriched)
    areas = spark.createDataFrame([("AA", False), ("BB", False), ("CC", False), ("AGG01", True)], "area_code string, is_aggregate boolean")
    return raw, staged, enriched, summary, trend, areas


def statuses(df):
    return {r["check_name"]: (r["failures"], r["status"]) for r in df.collect()}


def test_checks_pass_on_clean_panel(spark):
    got = statuses(Q.run_checks(checks.declared_checks(*frames(spark, GOOD_RAW))))
    errors = {k: v for k, v in got.items() if k not in ("overall", "source_code_distinct_ratio", "summary_freshness")}
    assert all(status == "pass" for _, status in errors.values()), errors
    assert got["overall"][1] in ("pass", "warn")


def test_checks_fail_on_broken_panel(spark):
    got = statuses(Q.run_checks(checks.declared_checks(*frames(spark, BAD_RAW))))
    assert got["source_code_not_null"] == (1, "fail")
    assert got["source_year_not_null"] == (1, "fail")
    assert got["source_year_range"] == (1, "fail")
    assert got["source_gdp_positive"] == (1, "fail")
    assert got["staged_code_accepted"][1] == "fail"
    assert got["overall"][1] == "fail"


def test_row_level_checks(spark):
    raw = spark.createDataFrame(BAD_RAW, RAW_COLS)
    nulls = {(r["rule"], r["country_code"]) for r in checks.null_violations(raw).collect()}
    assert nulls == {("country_code", None), ("year", "CC")}
    dups = {(r["country_code"], r["year"]): (r["n_rows"], r["n_distinct"]) for r in checks.duplicate_keys(raw).collect()}
    assert dups == {("AA", 2021): (2, 2)}


def test_distinct_ratio_and_freshness(spark):
    df = spark.createDataFrame([("A",)] * 10 + [(None,)], "country_code string")
    r = Q.distinct_ratio(df, "country_code").collect()[0]
    assert (r["n_values"], r["n_distinct"], r["ratio"], r["status"]) == (10, 1, 0.1, "pass")
    r = Q.distinct_ratio(spark.createDataFrame([("A",), ("B",)], "country_code string"), "country_code").collect()[0]
    assert r["status"] == "warn"
    s = spark.createDataFrame([(2019,), (2018,)], "last_year int")
    assert Q.max_between(s, "last_year", 2020, 2024, "max_last_year").collect()[0]["status"] == "warn"


def test_contract_report_and_enforcement(spark):
    _, _, enriched, *_ = frames(spark, GOOD_RAW)
    rep = {r["clause"]: (r["failures"], r["status"]) for r in contract_report(enriched, ENRICHED_V2).collect()}
    assert rep["primary_key"] == (0, "pass") and rep["not_null:country_name"] == (0, "pass")
    assert all(v[1] == "pass" for v in rep.values())
    bad = enriched.withColumn("extra", F.lit(1)).withColumn("year", F.col("year").cast("bigint"))
    rep = {r["clause"]: r["status"] for r in contract_report(bad, ENRICHED_V2).collect()}
    assert rep["extra:extra"] == "fail" and rep["column:year"] == "fail"
    with pytest.raises(ContractViolation):
        enforce_contract(bad, ENRICHED_V2)
    nulled = enriched.withColumn("country_name", F.lit(None).cast("string"))
    with pytest.raises(Exception, match="NULL in country_name"):
        enforce_contract(nulled, ENRICHED_V2).collect()


def test_orphan_codes_counts_rows(spark):
    catalogue = spark.createDataFrame([("AA",)], "area_code string")
    src = spark.createDataFrame([("AA",), ("ZZ",), ("ZZ",), (" AA",), (None,)], "code string")
    got = {(r["source"], r["code"]): r["n_rows"] for r in Q.orphan_codes({"s": src}, catalogue).collect()}
    assert got == {("s", "ZZ"): 2, ("s", " AA"): 1}
