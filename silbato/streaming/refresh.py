"""Streaming refresh: fetched responses join a lasting raw log, from which reports are published.

Each micro-batch lands its own rows as one segment of the log, named by the
source and the batch, and touches nothing else. The last-write-wins rule that reduces the
log does not depend on order, so batches of any size and order give the same
result, and no watermark is used: a correction can be of any age.

Exactly once: a batch replayed after a stop finds its segment in the log. A
source that begins anew lands all files again, which leaves the reduced log as
it is for those that are unchanged.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from silbato.sources.log import LandingLog, file_states
from silbato.streaming.source import FetchStream
from silbato.workspace import complete_tables, new_version

REVISIONS = 10


class RefreshStream(FetchStream):
    """A streamed log under `root` that begins with the table at `start`, and a report published from it.

    The report is published when a run ends and, with `every_batch`, after each micro-batch.
    Such a revision can cost as much as the whole log. So a batch then takes
    files up to a tenth of the size of the log and all responses: a backlog of
    many small files is worked off in few revisions, and a single new file is
    still a batch of its own.
    """

    def __init__(self, spark: SparkSession, root: str, start: str, report: Callable[[LandingLog], DataFrame],
                 every_batch: bool = False):
        super().__init__(spark, root)
        self.report, self.every_batch = report, every_batch
        self.log = LandingLog(spark, os.path.join(root, "log"), start)

    def publish(self) -> DataFrame:
        """The report over the log as it is now, written unless an earlier call did so."""
        folder, name = os.path.join(self.root, "published"), f"after_{len(self.log.segments)}_batches"
        if name not in complete_tables(self.spark, folder):
            self.report(self.log).write.parquet(os.path.join(folder, new_version(), name))
        return self.spark.read.parquet(complete_tables(self.spark, folder)[name])

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.log.append(f"{self.source}_batch_{batch_id:012d}", batch)
        if self.every_batch:
            self.publish()

    def run(self, fetches_path: str, files_per_batch: int = 1) -> DataFrame:
        """Land every response available now, then stop; returns the report over all of them."""
        share = None
        if self.every_batch:
            size = file_states(self.spark, *self.log.paths, fetches_path).agg(F.sum("length")).first()[0] or 0
            share = max(size // REVISIONS, 1)
        self.process(fetches_path, files_per_batch, share)
        return self.publish()
