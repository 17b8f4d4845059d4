"""A raw log that lasts over refreshes: a starting table and one landed segment for each batch."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from silbato.sources.landing import land
from silbato.sources.schemas import RAW_SCHEMA
from silbato.sources.tables import read_raw
from silbato.workspace import complete_tables, new_version


def file_states(spark: SparkSession, *paths: str) -> DataFrame:
    """Columns path, length and modificationTime of the tables' files; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    return files.select("path", "length", "modificationTime")


def log_state(spark: SparkSession, *paths: str) -> str:
    """A name that changes whenever a file of the tables is added, removed or replaced; no file is opened."""
    n, size, checksum = file_states(spark, *paths).agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0)), F.coalesce(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")), F.lit(0))).first()
    return f"{n}-{size}-{checksum % (1 << 64):016x}"


class LandingLog:
    """The log that starts with the table at `start` and keeps its landed segments under `root`.

    A segment belongs to the log once it is written in full. Appending a batch
    again changes nothing, so a stopped run is simply repeated.
    """

    def __init__(self, spark: SparkSession, root: str, start: str):
        self.spark, self.root, self.start = spark, root, start

    def append(self, batch: str, fetches: DataFrame) -> None:
        """Land fetched responses as the segment named `batch`, unless the log holds it already."""
        if batch not in complete_tables(self.spark, self.root):
            land(fetches).write.parquet(os.path.join(self.root, new_version(), batch))

    @property
    def segments(self) -> list[str]:
        """Paths of the landed segments."""
        return sorted(complete_tables(self.spark, self.root).values())

    @property
    def paths(self) -> list[str]:
        """Paths of all tables that make up the log."""
        return [self.start, *self.segments]

    def landed(self) -> DataFrame:
        """Every landing since the starting table."""
        segments = self.segments
        return read_raw(self.spark, *segments) if segments else self.spark.createDataFrame([], RAW_SCHEMA)

    def read(self) -> DataFrame:
        """Every landing of the log."""
        return read_raw(self.spark, *self.paths)
