"""Staging: the typed match header, officials, event rows and comment rows.

The payload JSON is parsed once per current page into the few fields the
warehouse reads (`MATCH_PAYLOAD_SCHEMA`, every leaf as text); the header keeps
the parsed event and comment arrays next to it, so events and comments are
unnested from the same parse instead of re-reading the JSON.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window, functions as F

from silbato import feed
from silbato.functions.text import event_minute_sql, in_added_time_sql
from silbato.operators.latest import latest_per_key
from silbato.sources.schemas import MATCH_PAYLOAD_SCHEMA

HEADER_COLUMNS = [
    "natural_key", "fetched_at", "source_match_id", "slug", "kickoff", "status", "week", "season_code",
    "home_source_id", "home_name", "home_nickname", "home_boundname", "home_shortname",
    "away_source_id", "away_name", "away_nickname", "away_boundname", "away_shortname",
]


def page_content() -> Column:
    """The page's own part of a landing's payload: match, events and data."""
    return F.from_json("payload_json", MATCH_PAYLOAD_SCHEMA)["next_data"]["props"]["pageProps"]


def parsed_pages(current: DataFrame) -> DataFrame:
    """Current pages with a payload, parsed: (source, natural_key, fetched_at, match, events, comments).

    `match` keeps the raw persons_role array; events and comments are the
    page's arrays (NULL when absent or JSON null).
    """
    return (current.where(F.col("payload_json").isNotNull())
            .select("source", "natural_key", "fetched_at", page_content().alias("p"))
            .select("source", "natural_key", "fetched_at",
                    F.col("p.match").alias("match"), F.col("p.events").alias("events"),
                    F.col("p.data.comments").alias("comments")))


def _team(m: Column, side: str) -> list[Column]:
    t = m[f"{side}_team"]
    return [t["id"].try_cast("long").alias(f"{side}_source_id")] + [
        t[f].alias(f"{side}_{f}") for f in ("name", "nickname", "boundname", "shortname")]


def header_from_pages(pages: DataFrame) -> DataFrame:
    """The typed match header of each parsed page, with its source and raw arrays carried along."""
    m = F.col("match")
    return pages.select(
        "source", "natural_key", "fetched_at",
        m["id"].try_cast("long").alias("source_match_id"),
        m["slug"].alias("slug"),
        m["date"].try_cast("timestamp").alias("kickoff"),
        m["status"].alias("status"),
        m["gameweek"]["week"].try_cast("int").alias("week"),
        m["season"]["opta_id"].alias("season_code"),
        *_team(m, "home"), *_team(m, "away"),
        m["persons_role"].alias("persons_role"), "events", "comments",
    )


def match_header(pages: DataFrame) -> DataFrame:
    """One typed header row per current page (source dropped: a key landed twice gives two rows)."""
    return header_from_pages(pages).select(*HEADER_COLUMNS)


def role_name(roles: Column, role_id: int) -> Column:
    """Greatest non-NULL person name among the role list's entries of one role (NULL if none)."""
    names = F.transform(
        F.filter(F.coalesce(roles, F.array()),
                 lambda r: (r["role"]["id"].try_cast("int") == role_id) & r["person"]["name"].isNotNull()),
        lambda r: r["person"]["name"])
    return F.array_max(names)


def with_officials(header: DataFrame) -> DataFrame:
    """Add main_referee and video_referee, picked per natural key over all its current pages.

    Each page's names come from its role list with array functions; the
    greatest per natural key is a window over the key, so a match landed from
    two sources gets one consistent pair of officials on each of its rows
    without joining the header back to itself.
    """
    by_key = Window.partitionBy("natural_key")
    roles = F.col("persons_role")
    return (header
            .withColumn("main_referee", F.max(role_name(roles, feed.MAIN_REFEREE_ROLE)).over(by_key))
            .withColumn("video_referee", F.max(role_name(roles, feed.VIDEO_REFEREE_ROLE)).over(by_key)))


def match_officials(header: DataFrame) -> DataFrame:
    """(natural_key, main_referee, video_referee) for each header row (repeats stay)."""
    return header.select("natural_key", "main_referee", "video_referee")


def settled_officials(pages: DataFrame) -> DataFrame:
    """Each page's own officials beside those settled over all pages of its key, and whether the pages disagree."""
    by_key = Window.partitionBy("natural_key")
    own = pages.select("source", "natural_key",
                       role_name(F.col("persons_role"), feed.MAIN_REFEREE_ROLE).alias("page_main_referee"),
                       role_name(F.col("persons_role"), feed.VIDEO_REFEREE_ROLE).alias("page_video_referee"))

    def disputed(name: str) -> Column:
        return F.coalesce(F.min(name).over(by_key) != F.max(name).over(by_key), F.lit(False))

    return own.select(
        "*", F.max("page_main_referee").over(by_key).alias("main_referee"),
        F.max("page_video_referee").over(by_key).alias("video_referee"), F.count(F.lit(1)).over(by_key).alias("n_pages"),
        (disputed("page_main_referee") | disputed("page_video_referee")).alias("conflict"))


# Which of several pages of one match tells of it: the newest, then the greatest key.
PAGE_ORDER = ("fetched_at", "natural_key", "source")


def one_page_per_match(pages: DataFrame) -> DataFrame:
    """The newest parsed page of each match, under whatever key or source it was landed; pages of no match drop out."""
    known = pages.where(F.col("source_match_id").isNotNull()).select("source_match_id", *PAGE_ORDER)
    newest = latest_per_key(known, ["source_match_id"], PAGE_ORDER).select(
        F.col("source").alias("_source"), F.col("natural_key").alias("_key"))
    return pages.join(newest, F.col("source").eqNullSafe(F.col("_source"))
                      & F.col("natural_key").eqNullSafe(F.col("_key")), "left_semi")


# Typed event fields: every leaf was read as text and is cast here.
EVENT_FIELDS = [
    "try_cast(e.id AS BIGINT) AS event_id",
    "try_cast(e.match_event_kind.id AS INT) AS kind_id",
    "e.match_event_kind.name AS kind_name",
    "e.match_event_kind.collection AS kind_collection",
    "try_cast(e.lineup.team.id AS BIGINT) AS team_source_id",
    "e.lineup.person.name AS player_name",
    f"{event_minute_sql('e.minute', 'e.clock')} AS minute",
    "e.clock AS clock",
    "e.period AS period",
    "e.decision AS decision",
    f"{in_added_time_sql('e.clock')} AS in_added_time",
    "try_cast(e.minute AS INT) AS _source_minute",
]

# Commentary fields.
COMMENT_FIELDS = [
    "try_cast(c.match_comment_kind.id AS INT) AS kind_id",
    "c.content AS content",
    "try_cast(c.time AS INT) AS time",
    "c.period AS period",
]


def typed_events(events: str, names: Collection[str]) -> Column:
    """The chosen fields of an array of events, typed as in `match_events`; empty where there is none."""
    fields = ", ".join(f for f in EVENT_FIELDS if f.rpartition(" AS ")[2] in names)
    return F.expr(f"transform(coalesce({events}, array()), e -> struct({fields}))")


def match_events(header: DataFrame) -> DataFrame:
    """One row per typed event of each header row, minutes recovered from the clock."""
    return header.selectExpr("natural_key", "explode(events) AS e").selectExpr("natural_key", *EVENT_FIELDS)


def match_comments(header: DataFrame) -> DataFrame:
    """One row per commentary line of each header row."""
    return header.selectExpr("natural_key", "explode(comments) AS c").selectExpr("natural_key", *COMMENT_FIELDS)
