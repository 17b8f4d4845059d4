"""Refreshing the raw snapshot: batch, streamed and incremental paths agree, and merging obeys its laws."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from silbato import jobs
from silbato.plans import raw as raw_plans, reports
from silbato.plans.warehouse import TABLES, Warehouse
from silbato.sources import landing, tables
from silbato.sources.schemas import RAW_SCHEMA
from silbato.streaming.refresh import RefreshStream
from tests.compare import rows_of_spark


def _batch_refresh(spark, d):
    raw = tables.read_table(spark, d, "raw_matches")
    return raw_plans.merge_landings(raw, landing.land(tables.read_table(spark, d, "match_fetches")))


def test_refresh_laws(spark, sf001):
    raw = tables.read_table(spark, sf001, "raw_matches")
    landed = landing.land(tables.read_table(spark, sf001, "match_fetches"))
    once = rows_of_spark(raw_plans.merge_landings(raw, landed))
    assert rows_of_spark(raw_plans.merge_landings(raw_plans.merge_landings(raw, landed), landed)) == once
    assert rows_of_spark(raw_plans.merge_landings(raw_plans.merge_landings(raw, landed), landed.limit(0))) == once
    reversed_order = raw_plans.merge_landings(landed, raw.orderBy(F.col("fetched_at").desc()).repartition(5))
    assert rows_of_spark(reversed_order) == once
    assert rows_of_spark(jobs.refresh_raw(spark, sf001)) == once


def test_stream_in_many_batches_with_a_restart_equals_batch_refresh(spark, sf001):
    folder, root = tempfile.mkdtemp(prefix="fetch-stream-"), tempfile.mkdtemp(prefix="stream-state-")
    part = F.xxhash64("fetched_at") % 3
    fetches = tables.read_table(spark, sf001, "match_fetches")

    def arrive(i):
        fetches.where(F.abs(part) == i).coalesce(2).write.mode("append").parquet(folder)

    def stream():
        return RefreshStream(spark, root, tables.table_path(sf001, "raw_matches"),
                             lambda log: raw_plans.current_snapshot(log.read()))

    arrive(2)
    arrive(0)
    first = stream()
    first.run(folder)
    n_landed = first.log.landed().count()
    first.handle(fetches, 0)  # a replayed batch is in the log already
    assert first.log.landed().count() == n_landed
    arrive(1)
    assert rows_of_spark(stream().run(folder)) == rows_of_spark(_batch_refresh(spark, sf001))
    assert first.log.landed().count() == fetches.count()


def test_a_backlog_of_small_files_is_worked_off_in_few_revisions(spark, sf001):
    folder, root = tempfile.mkdtemp(prefix="fetch-backlog-"), tempfile.mkdtemp(prefix="stream-state-")
    fetches = tables.read_table(spark, sf001, "match_fetches")
    for i in range(2):
        fetches.repartition(12).write.mode("append").parquet(folder)
    stream = RefreshStream(spark, root, tables.table_path(sf001, "raw_matches"), lambda log: log.landed().groupBy().count(),
                           every_batch=True)
    assert stream.run(folder).first()[0] == 2 * fetches.count()
    assert 1 < len(stream.log.segments) <= 10
    fetches.limit(1).write.mode("append").parquet(folder)  # a single new file is a batch
    before = len(stream.log.segments)
    assert stream.run(folder).first()[0] == 2 * fetches.count() + 1 and len(stream.log.segments) == before + 1


def test_streamed_ranking_equals_ranking_over_refreshed_snapshot(spark, sf001):
    expected = rows_of_spark(reports.referee_ranking(Warehouse.from_snapshot(_batch_refresh(spark, sf001))))
    assert rows_of_spark(jobs.stream_referee_ranking(spark, sf001)) == expected
    assert rows_of_spark(jobs.stream_refresh_raw(spark, sf001)) == rows_of_spark(_batch_refresh(spark, sf001))


def test_incremental_rebuild_equals_full_rebuild(spark, sf001):
    counts = {r.table_name: r.n_rows for r in jobs.incremental_rebuild(spark, sf001).collect()}
    built = jobs._season_tables(spark, sf001).warehouse()
    full = Warehouse.from_snapshot(_batch_refresh(spark, sf001))
    for name in TABLES:
        expected = rows_of_spark(full.table(name))
        assert rows_of_spark(built.table(name)) == expected, name
        assert counts[name] == len(expected)
    assert 0 < counts["pages_parsed_again"] < full.parsed_pages.count()


def test_streams_read_tables_that_are_folders_and_resume(spark, sf001):
    folder = tempfile.mkdtemp(prefix="folder-tables-")
    tables.read_table(spark, sf001, "raw_matches").write.parquet(os.path.join(folder, "raw_matches.parquet"))
    fetches = tables.read_table(spark, sf001, "match_fetches")
    fetches.repartition(2).write.parquet(os.path.join(folder, "match_fetches.parquet"))
    expected = rows_of_spark(_batch_refresh(spark, sf001))
    for _ in range(2):  # the second call finds nothing new
        assert rows_of_spark(jobs.stream_refresh_raw(spark, folder)) == expected
    ranking = reports.referee_ranking(Warehouse.from_snapshot(_batch_refresh(spark, sf001)))
    assert rows_of_spark(jobs.stream_referee_ranking(spark, folder)) == rows_of_spark(ranking)  # revised after two batches


def test_streams_read_replaced_files(spark, sf001):
    folder = tempfile.mkdtemp(prefix="replaced-tables-")

    def put(name, half):
        whole = pq.read_table(tables.table_path(sf001, name))
        n = len(whole) // 2
        pq.write_table(whole.slice(half * n, n), os.path.join(folder, f"{name}.parquet"))

    put("raw_matches", 0)
    for name, half in (("match_fetches", 0), ("match_fetches", 1), ("raw_matches", 1)):
        put(name, half)
        snapshot = jobs.refresh_raw(spark, folder)
        assert rows_of_spark(jobs.stream_refresh_raw(spark, folder)) == rows_of_spark(snapshot)
        expected = rows_of_spark(reports.referee_ranking(Warehouse.from_snapshot(snapshot)))
        assert rows_of_spark(jobs.stream_referee_ranking(spark, folder)) == expected


# Made-up landings: key, day, page text and payload.
START = [("kept", 1, "a", "1"), ("failing", 1, "a", "1"), ("late", 5, "z", "1")]
BATCHES = [[("failing", 2, None, None), ("new", 2, "n", "1")], [("late", 3, "y", "2"), ("new", 3, "n2", "2"), ("new", 3, "n2", "2")]]


def _landings(spark, rows):
    return spark.createDataFrame([("s", key, None, dt.datetime(2025, 9, day, tzinfo=dt.timezone.utc),
                                   200 if payload else 500, page, payload, None, None)
                                  for key, day, page, payload in rows], RAW_SCHEMA)


def test_history_of_daily_refreshes(spark):
    history = raw_plans.refresh_history(_landings(spark, START), _landings(spark, BATCHES[0] + BATCHES[1]))
    assert sorted(tuple(r) for r in history.collect()) == [
        (dt.date(2025, 9, 2), 2, 1, 1, 0, 1, 4),   # one key is new, one fails
        (dt.date(2025, 9, 3), 3, 0, 1, 1, 0, 4)]   # the late page is older than the one at hand


def test_last_good_landing_survives_a_failure(spark):
    only_failed = [("never", 1, None, None), ("never", 2, None, None)]
    rows = raw_plans.last_good_snapshot(_landings(spark, START + BATCHES[0] + BATCHES[1] + only_failed)).collect()
    assert {(r.natural_key, r.raw_html, r.fetched_at.day, r.last_attempt_at.day) for r in rows} == {
        ("kept", "a", 1, 1), ("failing", "a", 1, 2), ("late", "z", 5, 5), ("new", "n2", 3, 3), ("never", None, 2, 2)}


def test_vanished_matches(spark):
    log = _landings(spark, START + BATCHES[0] + [("never", 1, None, None)])
    rows = raw_plans.vanished_matches(log, raw_plans.current_snapshot(log)).collect()
    assert [(r.natural_key, r.last_good_at.day, r.failed_at.day, r.http_status) for r in rows] == [("failing", 1, 2, 500)]


def test_the_log_lasts_over_refreshes(spark, sf001):
    folder = tempfile.mkdtemp(prefix="log-tables-")
    tables.read_table(spark, sf001, "raw_matches").write.parquet(os.path.join(folder, "raw_matches.parquet"))
    fetches = tables.read_table(spark, sf001, "match_fetches")
    early = F.col("fetched_at") < "2026-01-11"
    for part in (early, ~early):
        fetches.where(part).write.mode("overwrite").parquet(os.path.join(folder, "match_fetches.parquet"))
        snapshot = jobs.refresh_raw(spark, folder)
    assert rows_of_spark(snapshot) == rows_of_spark(_batch_refresh(spark, sf001))
