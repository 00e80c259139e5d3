"""Sinks: Parquet and CSV writers, versioned table replacement and job folders.

Jobs that publish tables write under a shared folder.  By default that is
the cluster's checkpoint folder (``spark.checkpoint.dir``), which on a
cluster is shared storage that every executor can reach; a caller can pass
any other shared path.

``replace_table`` never overwrites the files a reader may be scanning: each
publish writes a new numbered version folder, and a version becomes current
only once Spark's commit protocol has written its ``_SUCCESS`` marker.
Readers take the newest committed version, so they see the old table or the
new one, never a partial one.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="
SUCCESS_MARKER = "_SUCCESS"


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if none is set."""
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    ctx_dir = spark.sparkContext.getCheckpointDir()
    folder = conf_dir or ctx_dir
    if not folder:
        raise ValueError("no shared folder: set spark.checkpoint.dir or pass an output path")
    return folder.rstrip("/")


def job_folder(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of a job, under ``base`` or the shared folder."""
    root = (base or shared_folder(spark)).rstrip("/")
    return f"{root}/{job}-{uuid.uuid4().hex[:12]}"


def lasting_folder(spark: SparkSession) -> str:
    """Where tables persist between sessions: the session's warehouse.

    A session that names no warehouse has Spark's default, a folder of the working
    directory that executors need not share; its tables go to the shared folder.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    default = os.path.join(os.getcwd(), "spark-warehouse")
    return shared_folder(spark) if warehouse.removeprefix("file:").replace("//", "/") == default else warehouse


def table_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder of a job's tables for one source, the same in every session with one warehouse."""
    return f"{lasting_folder(spark)}/{job}-{hashlib.sha1(source.rstrip('/').encode()).hexdigest()[:12]}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """CSV with a header; ``single_file`` coalesces to one task, for small results only.

    Values are written as they are: Spark's CSV writer would otherwise trim
    leading and trailing white space, and padded codes are data.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, table_root: str) -> list[int]:
    """Numbers of the versions under a table folder that finished committing."""
    fs, root = filesystem(spark, table_root)
    if not fs.exists(root):
        return []
    out = []
    jvm = spark.sparkContext._jvm
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)
            if fs.exists(marker):
                try:
                    out.append(int(name[len(VERSION_PREFIX):]))
                except ValueError:
                    continue
    return sorted(out)


def version_path(table_root: str, version: int) -> str:
    return f"{table_root.rstrip('/')}/{VERSION_PREFIX}{version:010d}"


def replace_table(df: DataFrame, table_root: str, partition_by: list[str] | None = None) -> str:
    """Publish ``df`` as the next version of a table; returns the version's path."""
    spark = df.sparkSession
    versions = committed_versions(spark, table_root)
    nxt = (versions[-1] + 1) if versions else 1
    path = version_path(table_root, nxt)
    write_parquet(df, path, partition_by)
    return path


def read_current(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The newest committed version of a table, or None if none exists."""
    versions = committed_versions(spark, table_root)
    if not versions:
        return None
    return spark.read.parquet(version_path(table_root, versions[-1]))
