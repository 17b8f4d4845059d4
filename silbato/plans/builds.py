"""Stored builds of the warehouse, one for each state of the raw log.

Reports read the build of the log as it is now, so pages are parsed once and
not by every report. A table counts as stored when it is written in full; a
changed log leads to a new build, and builds of older states stay as they are
for the readers that still use them.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from silbato.plans import raw as raw_plans
from silbato.plans.warehouse import TABLES, Warehouse
from silbato.sources.log import log_state
from silbato.sources.tables import read_raw
from silbato.workspace import complete_tables, new_version


class Builds:
    """The builds under `root` of the raw log made up of the tables at `log_paths`."""

    def __init__(self, spark: SparkSession, root: str, *log_paths: str):
        self.spark, self.log_paths = spark, log_paths
        self.folder = os.path.join(root, log_state(spark, *log_paths))

    def new_run(self) -> str:
        """A new folder for tables derived from the log as it is now; later ones take the place of earlier ones."""
        return os.path.join(self.folder, new_version())

    def derived(self, run: str) -> Warehouse:
        """The warehouse derived from the log anew; page texts are read only to settle ties, which are noted in `run`."""
        raw, ties = read_raw(self.spark, *self.log_paths), os.path.join(run, "tied_keys")
        raw_plans.tied_keys(raw).write.parquet(ties)
        return Warehouse.from_snapshot(raw_plans.current_payloads(raw, self.spark.read.parquet(ties)))

    def current(self) -> Warehouse:
        """The warehouse over all stored tables; parses the log's current pages first if no run has done so."""
        raw = read_raw(self.spark, *self.log_paths)
        stored = complete_tables(self.spark, self.folder)
        if "parsed_pages" not in stored:
            run = self.new_run()
            self.derived(run).staged(self.spark, run)
            stored = complete_tables(self.spark, self.folder)
        tables = {name: partial(self.spark.read.parquet, path) for name, path in stored.items()}
        tables["parsed_pages"] = tables["parsed_pages"]()
        return Warehouse(raw_plans.payload_marks(raw, tables["parsed_pages"]), tables)

    def begin_with(self, parsed_pages: DataFrame) -> None:
        """Store pages of this log that are parsed already, unless a run has stored them."""
        if "parsed_pages" not in complete_tables(self.spark, self.folder):
            parsed_pages.write.parquet(os.path.join(self.new_run(), "parsed_pages"))

    def stored(self, name: str, derive: Callable[[Warehouse], DataFrame], *partition_by: str) -> DataFrame:
        """A further table of this build, derived and written once in full before anyone reads it."""
        if name not in complete_tables(self.spark, self.folder):
            derive(self.current()).write.partitionBy(*partition_by).parquet(os.path.join(self.new_run(), name))
        return self.spark.read.parquet(complete_tables(self.spark, self.folder)[name])

    def complete(self) -> Warehouse:
        """The warehouse with every dimension and fact stored; writes those that no run has written."""
        for kind in ("dim_", "fact_"):  # facts read the stored dimensions
            warehouse, stored, run = self.current(), complete_tables(self.spark, self.folder), self.new_run()
            for name in TABLES:
                if name.startswith(kind) and name not in stored:
                    warehouse.table(name).write.parquet(os.path.join(run, name))
        return self.current()
