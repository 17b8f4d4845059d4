"""Dimensions: seasons, teams, referees, players and matches.

Every dimension key is the MD5 of a natural value, so a match can carry its
season, team and referee keys by hashing its own header values instead of
joining back to the dimensions it was built from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from silbato.functions.keys import surrogate_key
from silbato.functions.text import season_label, utc_date

TEAM_ATTRIBUTES = ("name", "nickname", "boundname", "shortname")


def dim_seasons(header: DataFrame) -> DataFrame:
    """One row per season code: label, date range of its matches and distinct matchweeks seen."""
    return (header.where(F.col("season_code").isNotNull())
            .groupBy("season_code")
            .agg(F.min(utc_date(F.col("kickoff"))).alias("start_date"),
                 F.max(utc_date(F.col("kickoff"))).alias("end_date"),
                 F.count_distinct("week").alias("n_weeks"))
            .select(surrogate_key("season_code").alias("season_id"), "season_code",
                    season_label(F.col("season_code")).alias("label"), "start_date", "end_date", "n_weeks"))


def team_sides(header: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Home and away team columns of each header row stacked into (source_id, name, ...) rows."""
    sides = [F.struct(F.col(f"{s}_source_id").alias("source_id"),
                      *[F.col(f"{s}_{a}").alias(a) for a in TEAM_ATTRIBUTES],
                      F.lit(s).alias("side")) for s in ("home", "away")]
    return header.select(*extra, F.inline(F.array(*sides)))


def dim_teams(header: DataFrame) -> DataFrame:
    """One row per source team id; each name form is its greatest value, chosen independently."""
    return (team_sides(header).where(F.col("source_id").isNotNull())
            .groupBy("source_id").agg(*[F.max(a).alias(a) for a in TEAM_ATTRIBUTES])
            .select(surrogate_key("source_id").alias("team_id"), "source_id", *TEAM_ATTRIBUTES))


def dim_referees(officials: DataFrame) -> DataFrame:
    """One row per distinct main or video referee name (a referee is identified by name)."""
    names = officials.select(F.explode(F.array("main_referee", "video_referee")).alias("name"))
    return (names.where(F.col("name").isNotNull()).distinct()
            .select(surrogate_key("name").alias("referee_id"), "name"))


def dim_players(events: DataFrame) -> DataFrame:
    """One row per distinct player name in the event feed; namesakes merge."""
    return (events.where(F.col("player_name").isNotNull()).select(F.col("player_name").alias("name"))
            .distinct().select(surrogate_key("name").alias("player_id"), "name"))


def dim_matches(header: DataFrame) -> DataFrame:
    """One row per header row with its season, week, date, teams and main referee as keys.

    `match_id` and `slug` come from the raw key, not the payload's slug, so a
    key landed from two sources gives two rows with one match_id. Every key
    is the hash of a header value, so no dimension is joined back.
    """
    return (header
            .select(surrogate_key("natural_key").alias("match_id"),
                    surrogate_key("season_code").alias("season_id"),
                    "week",
                    utc_date(F.col("kickoff")).alias("match_date"),
                    surrogate_key("home_source_id").alias("home_team_id"),
                    surrogate_key("away_source_id").alias("away_team_id"),
                    surrogate_key("main_referee").alias("referee_id"),
                    F.col("natural_key").alias("slug")))


def team_name_variants(header: DataFrame) -> DataFrame:
    """Every (source team id, full name) pair with when it was used and in how many header rows."""
    sides = team_sides(header, extra=("kickoff",))
    return (sides.where(F.col("source_id").isNotNull() & F.col("name").isNotNull())
            .groupBy("source_id", "name")
            .agg(F.min(utc_date(F.col("kickoff"))).alias("first_seen"),
                 F.max(utc_date(F.col("kickoff"))).alias("last_seen"),
                 F.count(F.lit(1)).alias("n_matches")))
