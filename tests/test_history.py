"""Reports over every landing, against plain Python over the same log."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from silbato import jobs
from silbato.sources.schemas import RAW_SCHEMA

START = dt.datetime(2025, 9, 1, 11, 58)


def _order(row):
    return [(v is not None, v if isinstance(v, dt.datetime) or v is None else str(v).encode()) for v in (
        row.fetched_at, row.raw_html, row.payload_json, row.error)]


def _props(row) -> dict:
    page = json.loads(row.payload_json or "{}").get("next_data")
    return page["props"]["pageProps"] if page else {}


def _good_landings(log) -> dict[tuple, list]:
    """Landings with a match by key, in order of time, the greatest content for each time."""
    by_time = {}
    for row in log:
        if isinstance(_props(row).get("match"), dict):
            key = (row.source, row.natural_key, row.fetched_at)
            by_time[key] = max(by_time.get(key, row), row, key=_order)
    out = defaultdict(list)
    for (source, key, _), row in sorted(by_time.items()):
        out[source, key].append(row)
    return out


def _int(v):
    try:
        return int(v)
    except (TypeError, ValueError):
        return None


def _events(row) -> Counter:
    out = Counter()
    for e in _props(row).get("events") or []:
        lineup, clock = e.get("lineup") or {}, e.get("clock")
        minute = _int(e.get("minute"))
        out[_int(e.get("id")), _int((e.get("match_event_kind") or {}).get("id")), _int((lineup.get("team") or {}).get("id")),
            (lineup.get("person") or {}).get("name"), minute if minute is not None else _int((clock or "").split("+")[0]), clock,
            e.get("decision")] += 1
    return out


@pytest.fixture(scope="module")
def log(spark, data_root):
    return jobs._all_landings(spark, f"{data_root}/sf0.1").collect()


def test_periods_of_a_match_equal_a_walk_over_its_landings(spark, data_root, log):
    expected = set()
    for key, rows in _good_landings(log).items():
        periods = []
        for row in rows:
            match = _props(row)["match"]
            referees = [r["person"]["name"] for r in match.get("persons_role") or [] if _int(r["role"]["id"]) == 5 and r["person"]["name"]]
            kickoff = match.get("date") and dt.datetime.fromisoformat(match["date"]).astimezone(dt.timezone.utc).replace(tzinfo=None)
            state = (match.get("status"), kickoff, max(referees, key=str.encode, default=None))
            if not periods or periods[-1][1] != state:
                periods.append([row.fetched_at, state, 0])
            periods[-1][2] += 1
        ends = [p[0] for p in periods[1:]] + [None]
        expected |= {(*key, start, end, *state, n) for (start, state, n), end in zip(periods, ends)}
    found = jobs.match_history(spark, f"{data_root}/sf0.1")
    assert set(map(tuple, found.collect())) == expected and len(expected) > 400


def test_corrected_events_equal_multiset_differences(spark, data_root, log):
    expected = Counter()
    for key, rows in _good_landings(log).items():
        for before, after in zip(rows, rows[1:]):
            for change, more, less in (("added", after, before), ("removed", before, after)):
                for event, n in (_events(more) - _events(less)).items():
                    expected[(*key, before.fetched_at, after.fetched_at, change, *event, n)] += 1
    found = jobs.refetch_changes(spark, f"{data_root}/sf0.1").collect()
    assert Counter(map(tuple, found)) == expected and len(expected) > 100


def test_page_in_force_equals_a_search_of_the_log(spark, data_root):
    tables = f"{data_root}/sf0.1"
    by_key = defaultdict(list)
    for row in jobs._raw(spark, tables).collect():
        by_key[row.source, row.natural_key].append(row)
    rows = jobs.page_in_force(spark, tables).collect()
    assert any(r.is_behind and r.page_fetched_at for r in rows) and any(not r.is_behind for r in rows)
    for r in rows:
        known = [p for p in by_key[r.source, r.slug] if p.fetched_at <= r.listed_at]
        page = max(known, key=_order, default=None)
        status = (_props(page).get("match") or {}).get("status") if page else None
        assert (r.page_fetched_at, r.page_status) == (page and page.fetched_at, status)
        assert r.is_behind == (r.listed_status == "FullTime" and status != "FullTime")
