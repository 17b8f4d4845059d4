"""Watches over a stream of responses: any order, batching and restart gives the same result."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from silbato import jobs
from silbato.sources.schemas import FETCH_SCHEMA, RAW_SCHEMA
from silbato.streaming.watch import fetch_health, match_watch, overdue_matches
from tests.compare import rows_of_spark


def hour(h: float) -> dt.datetime:
    return dt.datetime(2025, 9, 1) + dt.timedelta(hours=h)


def fetches(spark, rows):
    return spark.createDataFrame([("s", key, "u", at, status, html, None) for key, at, status, html in rows], FETCH_SCHEMA)


def test_hours_close_once_and_late_responses_are_reported_apart(spark):
    folder, root = tempfile.mkdtemp(prefix="health-"), tempfile.mkdtemp(prefix="health-state-")
    arrivals = [[("a", hour(1.2), 200, ""), ("b", hour(1.9), None, None), ("c", hour(2.5), 404, "")],  # made-up responses
                [("d", hour(1.1), 200, ""), ("e", hour(26.0), 200, "")],   # exactly a day past hour 1: still open
                [("f", hour(26.1), 500, "")],                              # closes hour 1
                [("g", hour(1.5), 200, ""), ("g", hour(1.5), 200, ""), ("h", hour(2.9), 200, "")]]
    for batch in arrivals:
        fetches(spark, batch).coalesce(1).write.mode("append").parquet(folder)
        watch = fetch_health(spark, root)  # a new start for each arrival
        state = watch.run(folder)
    assert {r.hour_start: tuple(r)[2:7] for r in state.collect()} == {
        hour(1): (5, 4, 1, 0, 2), hour(2): (2, 1, 0, 1, 0), hour(26): (2, 1, 0, 1, 0)}
    assert [(r.hour_start, r.n_fetches, r.batch) for r in watch.findings("closed").collect()] == [(hour(1), 3, 3)]
    assert [(r.natural_key, r.batch) for r in watch.findings("late").collect()] == [("g", 4), ("g", 4)]
    again = fetches(spark, arrivals[3])
    watch.handle(again, 3)  # a batch that comes again changes nothing
    assert rows_of_spark(watch.state()) == rows_of_spark(state)


def test_health_of_the_fetch_table_equals_counting(spark, data_root):
    tables, expected = f"{data_root}/sf0.1", defaultdict(Counter)
    for r in jobs._fetches(spark, tables).collect():
        kind = "n_ok" if r.http_status == 200 else "n_http_errors" if r.http_status else "n_network_errors"
        expected[r.source, r.fetched_at.replace(minute=0, second=0, microsecond=0)].update(["n_fetches", kind])
    found = jobs.stream_fetch_health(spark, tables).collect()
    assert {(r.source, r.hour_start): (r.n_fetches, r.n_ok, r.n_network_errors, r.n_http_errors) for r in found} == {
        k: tuple(n[c] for c in ("n_fetches", "n_ok", "n_network_errors", "n_http_errors")) for k, n in expected.items()}
    assert sorted(jobs.stream_fetch_health(spark, tables).collect()) == sorted(found)  # nothing is counted twice


def page(match_id, status, kickoff) -> str:
    match = {"match": {"id": match_id, "status": status, "date": kickoff and kickoff.isoformat() + "Z"}}
    return f'<script id="__NEXT_DATA__" type="application/json">{json.dumps({"props": {"pageProps": match}})}</script>'


@pytest.mark.parametrize("reverse", [False, True])
def test_overdue_matches_are_reported_once_in_any_order(spark, reverse):
    day = lambda d: hour(24 * d)
    known = [("s", "m1", "u", day(0), 200, None, json.dumps({"next_data": {"props": {"pageProps": {"match": {
        "id": "1", "status": "PreMatch", "date": "2025-09-02T00:00:00Z"}}}}}), None, None)]  # made-up pages
    arrivals = [[("m2", day(1), 200, page(2, "PreMatch", day(2))), ("m3", day(1), 200, page("3", "Live", day(1)))],
                [("m3", day(3), 200, page(3, "FullTime", day(1))), ("m4", day(3), 200, page(4, "PreMatch", None))],
                [("x", day(15.5), None, None), ("m5", day(15.5), 200, page(5, "Postponed", day(15)))],
                [("m2", day(20), 200, page(2, "FullTime", day(2)))]]
    folder, root = tempfile.mkdtemp(prefix="overdue-"), tempfile.mkdtemp(prefix="overdue-state-")
    raw = spark.createDataFrame(known, RAW_SCHEMA)
    for batch in reversed(arrivals) if reverse else arrivals:
        fetches(spark, batch).coalesce(1).write.mode("append").parquet(folder)
        watch = match_watch(spark, root, raw)
        state = watch.run(folder)
    assert {(r.source_match_id, r.kickoff, r.due_at, r.final_at) for r in overdue_matches(state).collect()} == {
        (1, day(1), day(15), None), (2, day(2), day(16), day(20))}
    reported = [r.source_match_id for r in watch.findings("overdue").collect()]
    assert sorted(set(reported)) == sorted(reported) and {1, 2} <= set(reported)
    assert rows_of_spark(watch.run(folder)) == rows_of_spark(state)


def test_overdue_matches_of_the_tables_equal_a_walk_over_all_landings(spark, data_root):
    tables, kickoffs, finals = f"{data_root}/sf0.1", defaultdict(list), defaultdict(list)
    log = jobs._all_landings(spark, tables)
    pages = log.select("fetched_at", jobs.staging.page_content()["match"].alias("m")).where("m.id is not null")
    for r in pages.select("fetched_at", "m.id", "m.status", F.to_timestamp("m.date").alias("kickoff")).collect():
        kickoffs[int(r.id)] += [r.kickoff] * (r.kickoff is not None)
        finals[int(r.id)] += [r.fetched_at] * (r.status == "FullTime")
    now, expected = log.agg(F.max("fetched_at")).first()[0], set()
    for match, times in kickoffs.items():
        due, final = times and max(times) + dt.timedelta(days=14), min(finals[match], default=None)
        if times and due < now and (final is None or final > due):
            expected.add((match, max(times), due, final))
    assert {tuple(r) for r in jobs.stream_overdue_matches(spark, tables).collect()} == expected and expected
