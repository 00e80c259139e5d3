"""Current-values tables kept up to date from landed records, in batch or as a stream.

A current-values table holds, per key, the value of the winning record: the
one with the latest load time, ties broken by the larger record id.  Winning
is an associative, commutative maximum over ``struct(order..., payload...)``,
so the result is the same in any arrival order, for repeated records and
after any number of restarts:

* in batch, ``latest_per_key`` is one grouped aggregation (with map-side
  partial aggregation, so a hot key never lands whole in one task);
* as a stream, the same aggregation runs as a stateful streaming aggregate in
  update mode, and each micro-batch of changed keys is merged into the table
  by ``merge_latest``.  The checkpoint records the source files and the
  state, so a restart neither loses nor repeats records, and a replayed
  micro-batch merges to the same table.

The table is published as numbered versions (see ``replace_table``), so
readers always see a complete version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelframe.operators.staging import parse_number, parse_year
from panelframe.sources.sinks import filesystem, read_current, replace_table

OBS_KEYS = ["country_code", "indicator", "year"]
OBS_ORDER = ["loaded_at", "record_id"]
OBS_PAYLOAD = ["value"]


def usable_observations(observations: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Observation records with a four-digit year, a numeric value and an area code.

    ``extra`` names further columns of the landed records to carry along.
    """
    typed = observations.select(
        F.col("country.id").alias("country_code"),
        F.col("indicator_name").alias("indicator"),
        parse_year("date").alias("year"),
        parse_number("value").alias("value"),
        "loaded_at",
        "record_id",
        *extra,
    )
    return typed.where(F.col("country_code").isNotNull() & F.col("year").isNotNull() & F.col("value").isNotNull())


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per key holding the payload of the row with the largest ``order`` tuple."""
    best = F.max(F.struct(*[F.col(c) for c in (*order, *payload)])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in (*payload, *order)])


def merge_latest(current: DataFrame | None, updates: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """The union of the table and the updates, reduced to the winner per key."""
    cols = [*keys, *payload, *order]
    rows = updates.select(*cols) if current is None else current.select(*cols).unionByName(updates.select(*cols))
    return latest_per_key(rows, keys, order, payload)


def upsert_latest_observations(spark: SparkSession, observations: DataFrame, table_root: str) -> DataFrame:
    """Merge landed records into the current-values table and publish a new version."""
    updates = latest_per_key(usable_observations(observations), OBS_KEYS, OBS_ORDER, OBS_PAYLOAD)
    merged = merge_latest(read_current(spark, table_root), updates, OBS_KEYS, OBS_ORDER, OBS_PAYLOAD)
    replace_table(merged, table_root)
    return read_current(spark, table_root)


def late_arrivals(
    records: DataFrame,
    keys: Sequence[str] = OBS_KEYS,
    arrival: Sequence[str] = ("arrival_file", "arrival_row"),
    batch: str = "batch_id",
    loaded: str = "loaded_at",
) -> DataFrame:
    """Per load batch: how many records arrived after a newer load of their key.

    ``arrival`` orders the records as they landed (for files: the file name,
    then the row position inside it).  A record is late when a record of the
    same key that arrived before it carries a later load time, so the late one
    can never win the merge and a stream with a watermark on the load time
    would drop it.  A repeated record counts once, at its first arrival.
    Repeats are folded by a grouped aggregation (partial on the map side);
    the window then runs per key over that key's deliveries, so no batch or
    area is gathered into one task.

    Columns: ``batch``, records, late_records, late_share (percent of the
    batch's records) and max_lag_days (largest gap, in days, between a late
    record's load time and the newer load that arrived before it).
    """
    record = [*keys, batch, loaded, "record_id"]
    first = records.groupBy(*record).agg(F.min(F.struct(*arrival)).alias("_arrival"))
    earlier = Window.partitionBy(*keys).orderBy("_arrival").rowsBetween(Window.unboundedPreceding, -1)
    tagged = first.withColumn("_newer", F.max(loaded).over(earlier))
    is_late = F.col(loaded) < F.col("_newer")
    lag_days = F.timestamp_diff("MICROSECOND", F.col(loaded), F.col("_newer")) / F.lit(86_400_000_000.0)
    per_batch = tagged.groupBy(batch).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(is_late, True)).alias("late_records"),
        F.max(F.when(is_late, lag_days)).alias("max_lag_days"),
    )
    return per_batch.select(
        batch,
        "records",
        "late_records",
        (F.col("late_records") / F.col("records") * 100).alias("late_share"),
        "max_lag_days",
    )


def with_arrival(landed: DataFrame) -> DataFrame:
    """Landed file rows with their arrival position: file name and row index."""
    return landed.withColumn("arrival_file", F.col("_metadata.file_name")).withColumn("arrival_row", F.col("_metadata.row_index"))


def merge_batch_into(table_root: str, keys, order, payload):
    """A ``foreachBatch`` function merging each micro-batch into a versioned table."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merged = merge_latest(read_current(spark, table_root), batch, keys, order, payload)
        replace_table(merged, table_root)

    return merge


def file_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files in a folder that match ``file_glob``, or of one file."""
    fs, path = filesystem(spark, source_dir)
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        source_dir, file_glob = path.getParent().toString(), path.getName()
    reader = spark.readStream.option("pathGlobFilter", file_glob)
    sample = spark.read.option("pathGlobFilter", file_glob).parquet(source_dir)
    reader = reader.schema(sample.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def stream_latest_observations(
    spark: SparkSession,
    source_dir: str,
    table_root: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain the current-values table from observation files read as a stream.

    Runs until the files present at start are consumed (``availableNow``),
    then returns the table.  Run it again with the same checkpoint to pick
    up new files.
    """
    stream = file_stream(spark, source_dir, file_glob, max_files_per_trigger)
    winners = latest_per_key(usable_observations(stream), OBS_KEYS, OBS_ORDER, OBS_PAYLOAD)
    query = (
        winners.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge_batch_into(table_root, OBS_KEYS, OBS_ORDER, OBS_PAYLOAD))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_current(spark, table_root)


def run_upsert_latest_observations(spark: SparkSession, root: str) -> DataFrame:
    from panelframe.sources.sinks import table_folder
    from panelframe.sources.tables import read_observations

    return upsert_latest_observations(spark, read_observations(spark, root), table_folder(spark, "current_observations", root))


def run_late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    from panelframe.sources.tables import read_observations

    landed = with_arrival(read_observations(spark, root))
    return late_arrivals(usable_observations(landed, extra=["batch_id", "arrival_file", "arrival_row"]))


def run_stream_latest_observations(spark: SparkSession, root: str) -> DataFrame:
    from panelframe.sources.sinks import table_folder
    from panelframe.sources.tables import table_path

    folder = table_folder(spark, "stream_observations", root)
    return stream_latest_observations(spark, table_path(root, "observations"), f"{folder}/table", f"{folder}/checkpoint")
