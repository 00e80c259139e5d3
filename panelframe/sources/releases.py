"""Tables under fixed names that switch to a new state together.

A release folder holds data that is written once, under ``data``, and a list of
what is current, under ``releases``.  A publish writes its data first and then
one new list; the list counts once Spark has committed it.  A reader takes one
list and so never mixes tables of two states, and a publish that fails leaves
everything as it was.  Two publishes at the same time can't both write the next
list: the second one fails.

A table can consist of parts, such as the buckets of a key.  A publish replaces
the parts it names and keeps the others, whose files aren't written again.
Data of earlier states stays for readers that still use it; remove it by the
age of its files, with the storage's own rules.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.sources.sinks import VERSION_PREFIX, committed_versions, filesystem, version_path, write_parquet

PART = "part"
_ENTRIES = "name string, part int, path string"


class ReleaseFolder:
    """Named tables in ``folder``, a path that every session and executor can reach."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.lists = f"{self.folder}/releases"

    def entries(self) -> dict[tuple[str, int], str]:
        """Where the parts of each table lie in the current state, relative to the folder."""
        versions = committed_versions(self.spark, self.lists)
        if not versions:
            return {}
        rows = self.spark.read.schema(_ENTRIES).parquet(version_path(self.lists, versions[-1])).collect()  # a row for each part
        return {(r["name"], r["part"]): r["path"] for r in rows}

    def tables(self) -> list[str]:
        return sorted({name for name, _ in self.entries()})

    def read(self, *names: str, parts: Sequence[int] | None = None) -> dict[str, DataFrame | None]:
        """The named tables of one state, None for those it lacks; with ``parts``, only those parts of them."""
        entries = self.entries()
        found: dict[str, DataFrame | None] = {}
        for name in names:
            paths = [f"{self.folder}/{path}" for (n, part), path in sorted(entries.items()) if n == name and (parts is None or part in parts)]
            found[name] = self.spark.read.parquet(*paths) if paths else None
        return found

    def write(self, df: DataFrame, name: str) -> str:
        """Write a whole table for a later publish; returns its path, relative to the folder."""
        path = f"data/{name}-{uuid.uuid4().hex[:12]}"
        write_parquet(df, f"{self.folder}/{path}")
        return path

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate table once and read it back."""
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{self.write(df, name)}")

    def write_parts(self, df: DataFrame, name: str) -> dict[int, str]:
        """Write a table by its column ``part`` for a later publish; returns the path of each part."""
        path = f"data/{name}-{uuid.uuid4().hex[:12]}"
        write_parquet(df.hint("rebalance", PART), f"{self.folder}/{path}", [PART])
        fs, written = filesystem(self.spark, f"{self.folder}/{path}")
        folders = [s.getPath().getName() for s in fs.listStatus(written) if s.isDirectory()]
        return {int(f.split("=")[1]): f"{path}/{f}" for f in folders if f.startswith(f"{PART}=")}

    def publish(self, changes: dict[tuple[str, int], str]) -> None:
        """Make written data current, all of it at once; other tables and parts stay as they are."""
        rows = [(name, part, path) for (name, part), path in (self.entries() | changes).items()]
        fs, lists = filesystem(self.spark, self.lists)
        begun = [s.getPath().getName() for s in fs.listStatus(lists)] if fs.exists(lists) else []
        number = max([int(b[len(VERSION_PREFIX) :]) for b in begun if b.startswith(VERSION_PREFIX)], default=0) + 1
        self.spark.createDataFrame(rows, _ENTRIES).coalesce(1).write.mode("error").parquet(version_path(self.lists, number))


def bucket(keys: Sequence[str], buckets: int):
    """The part that holds a key, for tables written by a key's hash."""
    return F.pmod(F.hash(*keys), F.lit(buckets))
