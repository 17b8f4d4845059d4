"""Matchweek discovery from stored results pages: listed matches, the calendar and work lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from silbato import feed
from silbato.functions.text import nonempty
from silbato.operators.latest import latest_per_key
from silbato.sources.landing import with_blobs
from silbato.sources.schemas import RESULTS_NEXT_DATA_SCHEMA

DISCOVERY_COLUMNS = ["competition", "season", "week", "slug", "url", "status"]


def good_results(pages: DataFrame) -> DataFrame:
    """Fetches of results pages with status 200 and a main JSON blob."""
    return (with_blobs(pages).where((F.col("http_status") == 200) & F.col("_blobs.next_data").isNotNull())
            .select("source", "source_url", "fetched_at", "raw_html", F.col("_blobs.next_data").alias("next_data")))


def listed_matches(pages: DataFrame) -> DataFrame:
    """(source, fetched_at, slug, status) of every match on every good fetch of the results pages."""
    listed = F.from_json("next_data", RESULTS_NEXT_DATA_SCHEMA)["props"]["pageProps"]["matches"]
    return (good_results(pages).select("source", "fetched_at", F.explode(listed).alias("m"))
            .select("source", "fetched_at", "m.slug", "m.status"))


def latest_results(pages: DataFrame) -> DataFrame:
    """Per results-page URL, its latest good fetch (status 200 with a main JSON blob), parsed.

    Returns (source, competition, season, week, page) where season and week
    come from the URL (`/COMPETITION/resultados/2025-26/jornada-21`).
    """
    latest = latest_per_key(good_results(pages), ["source_url"], ["fetched_at", "raw_html"])
    url = F.col("source_url")
    return latest.select(
        "source",
        nonempty(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/([^/?#]+)", 1)).alias("competition"),
        nonempty(F.regexp_extract(url, r"/resultados/([^/?#]+)", 1)).alias("season"),
        nonempty(F.regexp_extract(url, r"jornada-(\d+)", 1)).try_cast("int").alias("week"),
        F.from_json("next_data", RESULTS_NEXT_DATA_SCHEMA)["props"]["pageProps"].alias("page"))


def discover_matches(results: DataFrame) -> DataFrame:
    """Matches listed on the latest good fetch of each results page (see `latest_results`), with page URL and status."""
    listed = results.select("source", "competition", "season", "week",
                                          F.explode("page.matches").alias("m"))
    return listed.select("competition", "season", "week", F.col("m.slug").alias("slug"),
                         F.concat(F.lit("https://"), F.col("source"), F.lit("/partido/"), F.col("m.slug")).alias("url"),
                         F.col("m.status").alias("status"))


def matchweek_calendar(results: DataFrame) -> DataFrame:
    """Distinct (competition, season, gameweek_id, week, week_date) from the gameweek lists of `latest_results`."""
    weeks = results.select("competition", "season", F.explode("page.gameweekList").alias("g"))
    return weeks.select("competition", "season", F.col("g.id").try_cast("long").alias("gameweek_id"),
                        F.col("g.week").try_cast("int").alias("week"),
                        F.col("g.date").try_cast("timestamp").alias("week_date")).distinct()


def backfill_list(matches: DataFrame, calendar: DataFrame, season: str, only_played: bool = False) -> DataFrame:
    """Every listed match of one season's matchweeks, optionally only those already played."""
    weeks = calendar.where(F.col("season") == season).select("competition", "season", "week").distinct()
    listed = matches.where(F.col("season") == season).join(weeks, ["competition", "season", "week"], "left_semi")
    if only_played:
        listed = listed.where(F.col("status") == feed.PLAYED_STATUS)
    return listed.select(*DISCOVERY_COLUMNS)


def recent_list(matches: DataFrame, calendar: DataFrame, as_of: dt.datetime, days_back: int = 14,
                only_played: bool = True) -> DataFrame:
    """Listed matches of matchweeks dated within [as_of - days_back, as_of], both ends inclusive.

    The matchweek's date decides, not the match's kickoff, so a match of an
    older week played later is not listed.
    """
    start = as_of - dt.timedelta(days=days_back)
    weeks = (calendar.where(F.col("week_date").between(F.lit(start), F.lit(as_of)))
             .select("competition", "season", "week").distinct())
    listed = matches.join(weeks, ["competition", "season", "week"], "left_semi")
    if only_played:
        listed = listed.where(F.col("status") == feed.PLAYED_STATUS)
    return listed.select(*DISCOVERY_COLUMNS)
