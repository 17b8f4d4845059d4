"""Stored builds: parsed once for each state of the log, without moving page texts, and equal to a direct derivation."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from silbato import jobs
from silbato.plans import raw as raw_plans
from silbato.plans.warehouse import TABLES, Warehouse
from silbato.sources import tables
from silbato.sources.schemas import RAW_SCHEMA
from silbato.workspace import complete_tables
from tests.compare import rows_of_spark


def test_ties_are_decided_by_the_page_text(spark):
    early, late = (dt.datetime(2025, 9, d, tzinfo=dt.timezone.utc) for d in (1, 2))
    rows = [("s", key, None, at, 200, html, payload, "next_data", None) for key, at, html, payload in [
        ("a", late, "z", "1"), ("a", late, "b", "9"), ("a", early, "zz", "5"),  # a tie: the greater page wins
        ("b", early, "x", "1"), ("b", late, None, None),                        # a later failure wins
        (None, late, "z", "1"), (None, late, "b", "9")]]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    found = raw_plans.current_payloads(raw, raw_plans.tied_keys(raw))
    assert {(r.natural_key, r.payload_json) for r in found.collect()} == {("a", "1"), ("b", None), (None, "1")}
    assert rows_of_spark(found) == rows_of_spark(raw_plans.current_snapshot(raw).select(*found.columns))


def test_builds_follow_the_log_and_are_read_again(spark, sf001):
    folder = tempfile.mkdtemp(prefix="build-tables-")
    log = tables.read_table(spark, sf001, "raw_matches")
    path = os.path.join(folder, "raw_matches.parquet")
    log.where("natural_key < 'm'").write.parquet(path)
    first = jobs._builds(spark, folder)
    seasons = jobs.dim_seasons(spark, folder)
    assert "raw_html" not in seasons._jdf.queryExecution().toString()
    stored = complete_tables(spark, first.folder)
    jobs.referee_ranking(spark, folder).collect()
    assert complete_tables(spark, first.folder) == stored
    log.where("natural_key >= 'm' or natural_key is null").write.mode("append").parquet(path)
    assert jobs._builds(spark, folder).folder != first.folder
    listing = {r.table_name: r for r in jobs.build_warehouse(spark, folder).collect()}
    direct, built = Warehouse.from_raw_log(log), jobs._warehouse(spark, folder)
    for name in TABLES:
        expected = rows_of_spark(direct.table(name))
        assert rows_of_spark(built.table(name)) == rows_of_spark(spark.table(name)) == expected
        assert listing[name].n_rows == len(expected)
        assert listing[name].path in built.table(name).inputFiles()[0]
