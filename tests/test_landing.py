"""Landing: which scripts of a page become its payload."""

from __future__ import annotations

import datetime as dt
import json
import os
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from silbato.functions import blobs
from silbato.functions.blobs import equal_texts
from silbato.plans import profiles, raw
from silbato.sources import landing, tables
from silbato.sources.schemas import FETCH_SCHEMA, RAW_SCHEMA


# Made-up pages for the test, one per extraction rule.
PAGES = {
    "plain": '<html><script id="__NEXT_DATA__" type="application/json">{"a": 1}</script></html>',
    "upper": "<HTML><SCRIPT TYPE='application/json' ID='__NEXT_DATA__'>{\"a\": 2}</SCRIPT></HTML>",
    "commented": '<!-- <script id="__NEXT_DATA__" type="application/json">{"x": 1}</script> -->'
                 '<script type="application/json" id="k">[1]</script>',
    "ld_json_only": '<script type="application/ld+json">{"@type": "x"}</script>',
    "invalid_main": '<script id="__NEXT_DATA__" type="application/json">{bad</script>'
                    '<script type="application/json">{"o": 1}</script>',
    "repeated_key": '<script id="__NEXT_DATA__">{"k": 1, "k": 2}</script>',
    "two_mains": '<script id="__NEXT_DATA__" type="application/json">{"first": 1}</script>'
                 '<script id="__NEXT_DATA__" type="application/json">{"second": 2}</script>',
    "data_id": '<script type="application/json" data-id="__NEXT_DATA__">{"d": 1}</script>',
    "untyped": '<script>{"u": 1}</script><script type=application/json>{"t": 3}</script>',
    "trailing": '<script id="__NEXT_DATA__">{"a": 1} junk</script>',
    "no_scripts": "<html><body>nothing</body></html>",
    "null_main": '<script id="__NEXT_DATA__">null</script>',
    "quoted_end": '<script data-x="a>b" id="__NEXT_DATA__">{"q": 1}</script>',
    "other_element": '<script-x></script-x><script id="__NEXT_DATA__">{"e": 1}</script>',
    "quoted_id": '<script data-x=" id=__NEXT_DATA__ ">{"no": 1}</script><script id="__NEXT_DATA__">{"yes": 1}</script>',
    "half_pair": '<script id="__NEXT_DATA__">{"s": "x\\ud83d"}</script>',
}
EXPECTED = {
    "plain": {"next_data": {"a": 1}},
    "upper": {"next_data": {"a": 2}},
    "commented": {"other_json_scripts": [[1]]},
    "ld_json_only": None,
    "invalid_main": {"other_json_scripts": [{"o": 1}]},
    "repeated_key": {"next_data": {"k": 2}},
    "two_mains": {"next_data": {"first": 1}, "other_json_scripts": [{"second": 2}]},
    "data_id": {"other_json_scripts": [{"d": 1}]},
    "untyped": {"other_json_scripts": [{"t": 3}]},
    "trailing": None,
    "no_scripts": None,
    "null_main": {"next_data": None},
    "quoted_end": {"next_data": {"q": 1}},
    "other_element": {"next_data": {"e": 1}},
    "quoted_id": {"next_data": {"yes": 1}},
    "half_pair": {"next_data": {"s": "x\ud83d"}},
}


def _rows():
    rows = [("s", k, "u", None, 200, html, None) for k, html in PAGES.items()]
    rows.append(("s", "not_found", "u", None, 404, PAGES["plain"], None))
    rows.append(("s", "network", "u", None, None, None, "timed out"))
    return rows


def test_pages_land_with_their_scripts(spark):
    fetches = spark.createDataFrame(_rows(), FETCH_SCHEMA)
    got = {r["natural_key"]: r for r in landing.land(fetches).collect()}
    for key, blobs in EXPECTED.items():
        row = got[key]
        assert row["extraction_method"] == next(iter(blobs or ()), None), key
        assert (json.loads(row["payload_json"]) if row["payload_json"] else None) == blobs, key
    assert got["not_found"]["payload_json"] is None and got["not_found"]["http_status"] == 404
    assert got["network"]["payload_json"] is None and got["network"]["error"] == "timed out"


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_landing_stored_pages_reproduces_their_payloads(spark, data_root, folder):
    stored = tables.read_table(spark, os.path.join(data_root, folder), "raw_matches").select(F.col("payload_json").alias("stored"), F.col("extraction_method").alias("m0"),
                        "http_status", "raw_html", "source", "natural_key", "fetched_at", "source_url", "error")
    blobs = landing.with_blobs(stored)
    pairs = blobs.select("stored", "m0", F.col("_blobs.payload_json").alias("payload_json"),
                         F.col("_blobs.extraction_method").alias("extraction_method"))
    n = 0
    for r in pairs.collect():
        n += 1
        assert r["extraction_method"] == r["m0"]
        assert (json.loads(r["payload_json"]) if r["payload_json"] else None) == \
               (json.loads(r["stored"]) if r["stored"] else None)
    assert n > 0


def test_payloads_with_nan_are_profiled(spark):
    page = '<script id="__NEXT_DATA__">{"props": {"pageProps": {"match": {"id": 5}}}, "v": NaN}</script>'
    rows = [(source, "k", "u", None, 200, page, None) for source in ("a", "b")]
    landed = landing.land(spark.createDataFrame(rows, FETCH_SCHEMA))
    assert sorted((r.blob, r.entry, r.n_pages) for r in raw.payload_keys(landed).collect()) == [
        ("next_data", "props", 2), ("next_data", "v", 2)]
    assert sorted((r.source_match_id, r.source) for r in profiles.duplicate_landings(landed).collect()) == [(5, "a"), (5, "b")]


@pytest.mark.parametrize("a, b, same", [
    ('{"a": 1, "b": [true, null]}', '{"b":[true,null],"a":1.0}', True), ('"\\u00e9"', '"é"', True), ("[NaN]", "[NaN]", True),
    ("1", "true", False), ("[1, 2]", "[2, 1]", False), ('{"a": null}', "{}", False), ("{", "{ ", False)])
def test_json_texts_compare_as_values(a, b, same):
    assert equal_texts(a, b) == same


def _peak_mb(run) -> float:
    """Most memory that Python objects take while `run` runs; Arrow's own is not counted."""
    tracemalloc.start()
    run()
    peak = tracemalloc.get_traced_memory()[1] / 1e6
    tracemalloc.stop()
    return peak


def test_a_batch_of_pages_is_parsed_in_little_memory():
    texts = pa.array([json.dumps({"page": i, "text": "x" * 50_000}) for i in range(400)])
    none = pa.array([[]] * len(texts), pa.list_(pa.string()))
    found = []

    def run():
        for part in blobs._assemble_udf.func(iter([(texts, none)])):
            found.extend(hash(text.as_py()) for text in part.field("next_data"))

    assert _peak_mb(run) < 5  # the batch has 20 MB
    assert found == [hash(text) for text in texts.to_pylist()]


def test_a_batch_of_payloads_is_compared_in_little_memory():
    pages = [{"page": i, "text": "x" * 50_000} for i in range(400)]
    a, b = pa.array(map(json.dumps, pages)), pa.array([json.dumps(p | {"page": p["page"] // 2 * 2}, indent=1) for p in pages])
    found = []
    assert _peak_mb(lambda: found.extend(blobs._equal_texts_udf.func(a, b).to_pylist())) < 5
    assert found == [True, False] * 200


def test_reextraction_marks_changed_payloads(spark):
    page = '<script id="__NEXT_DATA__">{"a": 1, "b": 2}</script>'
    stored = {"equal": '{"next_data": {"b": 2.0, "a": 1}}', "wrong": '{"next_data": {"b": 3, "a": 1}}', "missing": None}
    rows = [("s", key, None, None, 200, page, payload, None, None) for key, payload in stored.items()]
    rows += [("s", "failed", None, None, 500, page, None, None, None), ("s", "emptied", None, None, 500, page, "{}", None, None)]
    found = {r.natural_key: (r.payload_json, r.changed) for r in landing.reextract(spark.createDataFrame(rows, RAW_SCHEMA)).collect()}
    payload = '{"next_data": {"a": 1, "b": 2}}'
    assert found == {"equal": (payload, False), "wrong": (payload, True), "missing": (payload, True), "failed": (None, False),
                     "emptied": (None, True)}


def test_landing_health_by_outcome(spark):
    first, last = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 9, 8, tzinfo=dt.timezone.utc)
    landings = [("s", "a", last, 200, "{}", "next_data"), ("s", "a", first, 200, "{}", "next_data"),
                ("s", "a", first, 200, "{}", "next_data"),  # a replay counts as a row, not as a key
                ("s", "b", first, 200, "{}", "next_data"), ("s", "b", last, 200, "{}", "other_json_scripts"),
                ("s", "c", first, 200, None, None), ("s", "c", last, 404, None, None), ("s", "d", last, 503, None, None),
                ("s", "d", first, None, None, None), ("t", "a", first, 404, None, None)]
    log = spark.createDataFrame([(source, key, None, at, status, None, payload, method, None)
                                 for source, key, at, status, payload, method in landings], RAW_SCHEMA)
    found = {(r.source, r.outcome): (r.n_rows, r.n_keys, r.first_fetched_at.day, r.last_fetched_at.day)
             for r in raw.failed_fetch_report(log).collect()}
    assert found == {("s", "ok"): (4, 2, 1, 8), ("s", "other_json_only"): (1, 1, 8, 8), ("s", "no_json"): (1, 1, 1, 1),
                     ("s", "http_404"): (1, 1, 8, 8), ("s", "http_503"): (1, 1, 8, 8), ("s", "network_error"): (1, 1, 1, 1),
                     ("t", "http_404"): (1, 1, 1, 1)}
