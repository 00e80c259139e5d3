"""Every value the feed has published, with the span in which it was current.

A history table has one row for each load of a value.  Its span begins at the
load and ends where the key's next one begins, so the spans of a key neither
overlap nor leave gaps, in whatever order the loads arrive: a late record cuts
the span it falls into.

The table lies in a ``ReleaseFolder``, split by a hash of the key.  New records
rewrite only the parts that hold their keys, and a run without new records
writes nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelframe import presets
from panelframe.sources.releases import PART, ReleaseFolder, bucket
from panelframe.sources.sinks import table_folder
from panelframe.sources.tables import read_observations
from panelframe.streaming.current_values import OBS_KEYS, usable_observations

TABLE = "observation_history"
#: Parts of a history table.  A table keeps the number it began with.
BUCKETS = 64
COLUMNS = [*OBS_KEYS, "valid_from", "valid_to", "value", "record_id"]


def loads(observations: DataFrame) -> DataFrame:
    """One row for each key and load time of usable records: the one with the largest record id."""
    best = F.max(F.struct("record_id", "value")).alias("best")
    grouped = usable_observations(observations).groupBy(*OBS_KEYS, F.col("loaded_at").alias("valid_from")).agg(best)
    return grouped.select(*OBS_KEYS, "valid_from", "best.record_id", "best.value")


def spans(points: DataFrame) -> DataFrame:
    """Loads with the time at which each key's next load replaces them."""
    following = Window.partitionBy(*OBS_KEYS).orderBy("valid_from")  # the loads of one value
    return points.withColumn("valid_to", F.lead("valid_from").over(following)).select(*COLUMNS)


def update_history(tables: ReleaseFolder, observations: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Add landed records to the history and return it.

    Records that the history holds already change nothing.  Of several records with one
    load time the largest record id counts, also if it arrives in a later run.
    """
    landed = loads(observations).withColumn(PART, bucket(OBS_KEYS, buckets))
    current = tables.read(TABLE)[TABLE]
    if current is None:
        new, touched = landed, None
    else:
        held = current.select(*OBS_KEYS, "valid_from", F.col("record_id").alias("held_id"))
        new = landed.join(held, [*OBS_KEYS, "valid_from"], "left").where("held_id is null or held_id < record_id").drop("held_id")
        new = tables.keep(new, "new_records")
        touched = [r[PART] for r in new.select(PART).distinct().collect()]  # at most one row for each bucket
        if not touched:
            return current.select(*COLUMNS)
        old = tables.read(TABLE, parts=touched)[TABLE]
        if old is not None:
            replaced = old.join(new.select(*OBS_KEYS, "valid_from"), [*OBS_KEYS, "valid_from"], "left_anti")
            new = replaced.withColumn(PART, bucket(OBS_KEYS, buckets)).select(new.columns).unionByName(new)
    written = tables.write_parts(spans(new).withColumn(PART, bucket(OBS_KEYS, buckets)), TABLE)
    if written:
        tables.publish({(TABLE, part): path for part, path in written.items()})
    found = tables.read(TABLE)[TABLE]
    return spans(new) if found is None else found.select(*COLUMNS)


def values_as_of(history: DataFrame, time: datetime | None = None) -> DataFrame:
    """The values that were current at a time, or now: the last load up to it for each key."""
    now = F.col("valid_to").isNull()
    if time is not None:
        at = F.lit(time).cast("timestamp_ntz")
        now = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(now).select(*OBS_KEYS, "value", F.col("valid_from").alias("loaded_at"), "record_id")


def panel_of_values(values: DataFrame, areas: DataFrame) -> DataFrame:
    """Current values as a wide panel in the raw panel's columns, named by the area catalogue.

    One row for each area and year with a value of a core measure.  Aggregate areas are
    left out; codes that the catalogue lacks stay, without a name.
    """
    wanted = values.where(F.col("indicator").isin(presets.CORE_INDICATORS))
    measures = [F.max(F.when(F.col("indicator") == m, F.col("value"))).alias(m) for m in presets.CORE_INDICATORS]
    wide = wanted.groupBy("country_code", "year").agg(*measures)
    named = areas.select(F.col("area_code").alias("country_code"), F.col("area_name").alias("country_name"), "is_aggregate")
    joined = wide.join(named, "country_code", "left").where(~F.coalesce("is_aggregate", F.lit(False)))
    return joined.select("country_code", "country_name", "year", *presets.CORE_INDICATORS)


def run_observation_history(spark: SparkSession, root: str) -> DataFrame:
    """Add the landed records under ``root`` to its history table and return the history."""
    return update_history(ReleaseFolder(spark, table_folder(spark, "history", root)), read_observations(spark, root))
