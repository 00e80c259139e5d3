"""Intermediate tables of the corpus operators, written where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelframe.sources.sinks import filesystem, job_folder


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return the written table.

    The result does not depend on the executors that computed it, and its
    plan starts at the files, so loops can use it without growing a lineage.
    """
    return _written(df, job_folder(df.sparkSession, name))


class ScratchTables:
    """Written tables that only the steps of a ``with`` block read; they are removed at its end.

    Whatever leaves the block must be written elsewhere before it ends.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.made: list[str] = []

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *error) -> None:
        for path in self.made:
            fs, folder = filesystem(self.spark, path)
            fs.delete(folder, True)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Like ``materialize``, for the length of the block."""
        path = job_folder(self.spark, name)
        self.made.append(path)
        return _written(df, path)
