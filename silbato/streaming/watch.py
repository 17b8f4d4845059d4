"""Watches over arriving responses: the health of fetching by the hour, and matches whose final page is overdue.

A watch carries a small table of what it knows from one batch to the next.
What it finds is written beside it, once for each batch, however often a
stopped run is repeated.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from silbato import feed
from silbato.plans import staging
from silbato.sources.landing import land
from silbato.streaming.source import FetchStream
from silbato.workspace import complete_tables, new_version

CLOSES_AFTER_HOURS = 24
OVERDUE_AFTER_DAYS = 14


class Watch(FetchStream):
    """A stream with a state that begins as `start`.

    `advance` takes the state and a batch, and returns the new `state` and any
    findings by name.
    """

    def __init__(self, spark: SparkSession, root: str, start: DataFrame,
                 advance: Callable[[DataFrame, DataFrame], dict[str, DataFrame]]):
        super().__init__(spark, root)
        self.start, self.advance = start, advance

    def _tables(self, name: str) -> dict[str, str]:
        found = complete_tables(self.spark, os.path.join(self.root, self.source))
        return {table: path for table, path in found.items() if table.startswith(name + "_")}

    def findings(self, name: str) -> DataFrame:
        """What all batches found under one name; `batch` has each one's number, from 1."""
        return self.spark.read.parquet(*self._tables(name).values()).withColumn(
            "batch", F.regexp_extract(F.input_file_name(), rf"/{name}_(\d+)/", 1).cast("int"))

    def state(self) -> DataFrame:
        """What is known after the last batch."""
        states = self._tables("state")
        return self.spark.read.parquet(states[max(states)]) if states else self.start

    def _write(self, name: str, number: int, df: DataFrame) -> None:
        df.write.parquet(os.path.join(self.root, self.source, new_version(), f"{name}_{number:012d}"))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if f"state_{batch_id + 1:012d}" in self._tables("state"):
            return
        if not self._tables("state"):
            self._write("state", 0, self.start)
        found = self.advance(self.spark.read.parquet(self._tables("state")[f"state_{batch_id:012d}"]), batch)
        for name in sorted(found, key=lambda n: n == "state"):  # the state last: with it the batch is done
            self._write(name, batch_id + 1, found[name])

    def run(self, fetches_path: str, files_per_batch: int = 1) -> DataFrame:
        """Watch every response available now, then stop; returns the state."""
        self.process(fetches_path, files_per_batch)
        return self.state()


def _latest(*frames: DataFrame, column: str):
    """The greatest time in any of the frames."""
    return max((t for df in frames if (t := df.agg(F.max(column)).first()[0]) is not None), default=None)


# Health of fetching -----------------------------------------------------------------------------

COUNTS = ("n_fetches", "n_ok", "n_network_errors", "n_http_errors", "n_late")
HEALTH_SCHEMA = "source string, hour_start timestamp, " + ", ".join(f"{c} long" for c in COUNTS) + ", newest timestamp"


def _is_closed(clock) -> Column:
    """Whether a response fetched at `clock` closes the hour: it is more than a day past the hour's end."""
    return F.coalesce(F.col("hour_start") + F.expr(f"INTERVAL {CLOSES_AFTER_HOURS + 1} HOURS") < F.lit(clock).cast("timestamp"), F.lit(False))


def count_fetches(state: DataFrame, batch: DataFrame) -> dict[str, DataFrame]:
    """Add a batch to the hourly counts; finds the hours that it closes, and its responses for hours closed earlier.

    Late responses are reported apart and still counted.
    """
    before, hour = _latest(state, column="newest"), F.timestamp_seconds(F.floor(F.unix_seconds("fetched_at") / 3600) * 3600)
    rows = batch.withColumn("hour_start", hour).withColumn("late", _is_closed(before))
    status = F.col("http_status")
    counts = rows.groupBy("source", "hour_start").agg(
        F.count("*").alias("n_fetches"), F.count_if(status == 200).alias("n_ok"), F.count_if(status.isNull()).alias("n_network_errors"),
        F.count_if(status != 200).alias("n_http_errors"), F.count_if("late").alias("n_late"), F.max("fetched_at").alias("newest"))
    total = (state.unionByName(counts).groupBy("source", "hour_start")
             .agg(*[F.sum(c).alias(c) for c in COUNTS], F.max("newest").alias("newest")))
    now = _latest(state, batch.select(F.col("fetched_at").alias("newest")), column="newest")
    return {"state": total, "closed": total.where(_is_closed(now) & ~_is_closed(before)).drop("newest"),
            "late": rows.where("late").select("source", "natural_key", "hour_start", "fetched_at", "http_status")}


def fetch_health(spark: SparkSession, root: str) -> Watch:
    """Hourly counts of fetches for each source, published as `closed` once no response of that hour is expected."""
    return Watch(spark, root, spark.createDataFrame([], HEALTH_SCHEMA), count_fetches)


# Overdue matches --------------------------------------------------------------------------------

def match_states(landings: DataFrame) -> DataFrame:
    """For each match its greatest kickoff, when it was first seen as played, and the newest landing.

    Landings that tell of no match share the row with a null id.
    """
    page = landings.select("fetched_at", staging.page_content()["match"].alias("m"))
    return page.groupBy(F.col("m.id").try_cast("long").alias("source_match_id")).agg(
        F.max(F.col("m.date").try_cast("timestamp")).alias("kickoff"),
        F.min(F.when(F.col("m.status") == feed.PLAYED_STATUS, F.col("fetched_at"))).alias("final_at"),
        F.max("fetched_at").alias("newest"), F.lit(False).alias("reported"))


def overdue(states: DataFrame, now) -> DataFrame:
    """Matches due before `now` whose final page has not come, or came after it was due."""
    due = F.col("kickoff") + F.expr(f"INTERVAL {OVERDUE_AFTER_DAYS} DAYS")
    return (states.withColumn("due_at", due).where(F.col("source_match_id").isNotNull() & (F.col("due_at") < F.lit(now).cast("timestamp"))
                                                   & (F.col("final_at").isNull() | (F.col("final_at") > F.col("due_at"))))
            .select("source_match_id", "kickoff", "due_at", "final_at", "reported"))


def watch_matches(state: DataFrame, batch: DataFrame) -> dict[str, DataFrame]:
    """Add a batch to what is known of each match; finds the matches that are now overdue and weren't reported before."""
    merged = (state.unionByName(match_states(land(batch))).groupBy("source_match_id")
              .agg(F.max("kickoff").alias("kickoff"), F.min("final_at").alias("final_at"), F.max("newest").alias("newest"),
                   F.max("reported").alias("reported")))
    now = _latest(state, batch.select(F.col("fetched_at").alias("newest")), column="newest")
    new = overdue(merged, now).where("NOT reported").drop("reported")
    marked = merged.join(new.select("source_match_id", F.lit(True).alias("new")), "source_match_id", "left")
    return {"overdue": new, "state": marked.withColumn("reported", F.col("reported") | F.coalesce("new", F.lit(False))).drop("new")}


def match_watch(spark: SparkSession, root: str, raw: DataFrame) -> Watch:
    """Matches on top of what the raw log tells; each is found as `overdue` once."""
    return Watch(spark, root, match_states(raw), watch_matches)


def overdue_matches(state: DataFrame) -> DataFrame:
    """All matches that are overdue by the newest landing, whether their final page came late or not at all."""
    return overdue(state, _latest(state, column="newest")).drop("reported")
