"""Model contracts: exact columns and types, NOT NULL columns and a primary key.

``enforce_contract`` checks the schema at once (it is metadata) and the
NOT NULL clauses lazily inside the plan with ``raise_error``, so enforcement
costs no extra job.  ``contract_report`` counts the failures of every clause
in one aggregation plus one grouped count for the key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ContractViolation(ValueError):
    pass


@dataclass(frozen=True)
class Contract:
    name: str
    columns: tuple[tuple[str, str], ...]
    not_null: tuple[str, ...] = ()
    primary_key: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


ENRICHED_V2 = Contract(
    name="enriched_panel_v2",
    columns=(
        ("country_code", "string"),
        ("country_name", "string"),
        ("year", "int"),
        ("gdp_usd", "double"),
        ("gdp_per_capita_usd", "double"),
        ("inflation_pct", "double"),
        ("unemployment_pct", "double"),
        ("population", "double"),
        ("gdp_growth_pct", "double"),
        ("gdp_per_capita_growth_pct", "double"),
        ("economic_health_score", "double"),
        ("is_cohort", "boolean"),
    ),
    not_null=("country_code", "country_name", "year", "is_cohort"),
    primary_key=("country_code", "year"),
)

ENRICHED_V1 = Contract(
    name="enriched_panel_v1",
    columns=tuple(c for c in ENRICHED_V2.columns if c[0] != "gdp_per_capita_growth_pct"),
    not_null=("country_code", "country_name", "year", "is_cohort"),
    primary_key=("country_code", "year"),
)


def schema_mismatches(df: DataFrame, contract: Contract) -> list[tuple[str, int]]:
    """(clause, failures) for every column clause, from the schema alone."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    out = [(f"column:{name}", 0 if actual.get(name) == typ else 1) for name, typ in contract.columns]
    out += [(f"extra:{name}", 1) for name in actual if name not in dict(contract.columns)]
    return out


def enforce_contract(df: DataFrame, contract: Contract, key_repeated: str | None = None, data_checks: bool = True, reported: tuple[str, ...] = ()) -> DataFrame:
    """Return ``df`` in contract column order, failing on any violation.

    Column and type mismatches raise at once.  NOT NULL clauses, and an
    optional boolean helper column ``key_repeated`` that flags a repeated
    primary key, raise when the data is computed.  NULLs in the columns
    ``reported`` are left to ``contract_report``.
    """
    checked = df.drop(key_repeated) if key_repeated else df
    bad = [clause for clause, failures in schema_mismatches(checked, contract) if failures]
    if bad:
        raise ContractViolation(f"{contract.name}: schema clauses failed: {', '.join(bad)}")
    if not data_checks:
        return checked.select(*contract.column_names)
    checks = []
    for c in (c for c in contract.not_null if c not in reported):
        checks.append(F.when(F.col(c).isNull(), F.lit(f"{contract.name}: NULL in {c}")))
    if key_repeated is not None:
        checks.append(F.when(F.coalesce(F.col(key_repeated), F.lit(False)), F.lit(f"{contract.name}: repeated primary key")))
    if not checks:
        return df.select(*contract.column_names)
    message = F.coalesce(*checks)
    guarded = df.withColumn("_contract_error", message)
    guard = F.when(F.col("_contract_error").isNotNull(), F.raise_error(F.col("_contract_error")))
    first = contract.column_names[0]
    return guarded.select(
        F.coalesce(guard.cast(df.schema[first].dataType), F.col(first)).alias(first),
        *contract.column_names[1:],
    )


def contract_report(df: DataFrame, contract: Contract) -> DataFrame:
    """One row per clause: ``clause``, ``failures`` and ``status`` ('pass' or 'fail')."""
    spark = df.sparkSession
    schema_rows = schema_mismatches(df, contract)
    parts = [spark.createDataFrame(schema_rows, "clause string, failures bigint")]
    present = set(df.columns)
    nn = [c for c in contract.not_null if c in present]
    if nn:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in nn])
        parts.append(
            counts.select(
                F.inline(F.array(*[F.struct(F.lit(f"not_null:{c}").alias("clause"), F.col(c).cast("bigint").alias("failures")) for c in nn]))
            )
        )
    if contract.primary_key and all(k in present for k in contract.primary_key):
        dup = df.groupBy(*contract.primary_key).count().where(F.col("count") > 1)
        parts.append(dup.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(F.lit("primary_key").alias("clause"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
