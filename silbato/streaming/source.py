"""Fetched responses as a stream that resumes where it stopped."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from silbato.sources.log import file_states
from silbato.sources.schemas import FETCH_SCHEMA
from silbato.workspace import complete_tables, new_version, path_status


def read_fetch_stream(spark: SparkSession, path: str, files_per_batch: int = 1, bytes_per_batch: int | None = None) -> DataFrame:
    """A stream of fetched responses from a folder of Parquet files, or from one Parquet file.

    With `bytes_per_batch`, a batch takes as many files as have that size together, one at least.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if bytes_per_batch is None else ("maxBytesPerTrigger", bytes_per_batch)
    reader = spark.readStream.schema(FETCH_SCHEMA).option(*limit)
    if path_status(spark, path) == "file":
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


class FetchStream:
    """Handles arriving responses batch by batch; its state lies under `root`.

    The stream's checkpoint records which batches are done. `handle` must
    change nothing when a batch comes again after a stop.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.source = "source_000000"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def _choose_source(self, fetches_path: str) -> None:
        """Go on with the last run's source, or begin a new one if a file that it knew has been replaced.

        Spark's file source knows files by their path alone and would pass over
        the new content. A new source reads all files again.
        """
        folder = os.path.join(self.root, "sources")
        files = file_states(self.spark, fetches_path)
        if known := complete_tables(self.spark, folder):
            self.source = max(known)
            before = self.spark.read.parquet(known[self.source])
            then = before.withColumnsRenamed({"length": "old_length", "modificationTime": "old_time"})
            if files.join(then, "path").where("length != old_length or modificationTime != old_time").isEmpty():
                files = files.unionByName(before.join(files, "path", "left_anti"))  # removed files may come back changed
            else:
                self.source = f"source_{len(known):06d}"
        files.write.parquet(os.path.join(folder, new_version(), self.source))

    def process(self, fetches_path: str, files_per_batch: int = 1, bytes_per_batch: int | None = None) -> None:
        """Handle every response available now, then stop."""
        self._choose_source(fetches_path)
        query = (read_fetch_stream(self.spark, fetches_path, files_per_batch, bytes_per_batch).writeStream
                 .foreachBatch(self.handle)
                 .option("checkpointLocation", os.path.join(self.root, "checkpoint", self.source))
                 .trigger(availableNow=True).start())
        query.awaitTermination()
