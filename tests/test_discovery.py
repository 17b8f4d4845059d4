"""Discovery from results pages, manifests and snapshot export against plain Python versions."""

from __future__ import annotations

import datetime as dt
import json
import re

from silbato import jobs
from silbato.sources import landing, tables


def _pages(spark, d):
    latest = {}
    pages = tables.read_table(spark, d, "results_pages")
    for r in landing.with_blobs(pages).where("_blobs.next_data is not null").collect():
        cur = latest.get(r.source_url)
        if cur is None or (r.fetched_at, r.raw_html) > (cur[0].fetched_at, cur[0].raw_html):
            latest[r.source_url] = (r, json.loads(r._blobs.next_data))
    return latest.values()


def _url_parts(url):
    comp = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/([^/?#]+)", url)
    season = re.search(r"/resultados/([^/?#]+)", url)
    week = re.search(r"jornada-(\d+)", url)
    return (comp.group(1) if comp else None, season.group(1) if season else None,
            int(week.group(1)) if week else None)


def _props(nd):
    return ((nd or {}).get("props") or {}).get("pageProps") or {}


def test_discover_matches_matches_python(spark, sf001):
    expected = []
    for r, nd in _pages(spark, sf001):
        comp, season, week = _url_parts(r.source_url)
        for m in _props(nd).get("matches") or []:
            slug = m.get("slug")
            expected.append((comp, season, week, slug,
                             None if slug is None else f"https://{r.source}/partido/{slug}", m.get("status")))
    got = [tuple(r) for r in jobs.discover_matches(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert got


def test_calendar_and_recent_list_match_python(spark, sf001):
    calendar = set()
    for r, nd in _pages(spark, sf001):
        comp, season, _ = _url_parts(r.source_url)
        for g in _props(nd).get("gameweekList") or []:
            date = dt.datetime.fromisoformat(g["date"]).astimezone(dt.timezone.utc) if g.get("date") else None
            calendar.add((comp, season, int(g["id"]), int(g["week"]), date))
    got = {(r.competition, r.season, r.gameweek_id, r.week,
            r.week_date.replace(tzinfo=dt.timezone.utc) if r.week_date else None)
           for r in jobs.matchweek_calendar(spark, sf001).collect()}
    assert got == calendar
    as_of = jobs.WEEKLY_AS_OF
    recent_weeks = {(c, s, w) for c, s, _, w, d in calendar if d and as_of - dt.timedelta(days=14) <= d <= as_of}
    discovered = [tuple(r) for r in jobs.discover_matches(spark, sf001).collect()]
    want = sorted([m for m in discovered if m[:3] in recent_weeks and m[5] == "FullTime"], key=repr)
    assert sorted([tuple(r) for r in jobs.recent_list(spark, sf001).collect()], key=repr) == want
    season_weeks = {(c, s, w) for c, s, _, w, _ in calendar if s == jobs.BACKFILL_SEASON}
    want_backfill = sorted([m for m in discovered if m[1] == jobs.BACKFILL_SEASON and m[:3] in season_weeks],
                           key=repr)
    assert sorted([tuple(r) for r in jobs.backfill_list(spark, sf001).collect()], key=repr) == want_backfill


def test_export_names_and_documents(spark, sf001):
    current = jobs.raw_latest(spark, sf001).collect()
    docs = jobs.export_snapshots(spark, sf001).collect()
    expected = set()
    for r in current:
        name = re.sub(r"[^A-Za-z0-9_-]+", "-", r.natural_key).strip("-")[:150]
        if r.raw_html is not None:
            expected.add((r.source, r.natural_key, name + ".html", "html", r.raw_html))
        if r.payload_json is not None:
            expected.add((r.source, r.natural_key, name + ".json", "json", json.dumps(json.loads(r.payload_json))))
    got = {(d.source, d.natural_key, d.file_name, d.kind,
            d.content if d.kind == "html" else json.dumps(json.loads(d.content))) for d in docs}
    assert got == expected and len(docs) == len(expected)
