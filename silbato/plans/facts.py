"""Facts: cards, penalties, video reviews, fouls and announced added time.

Facts are attributed to matches by joining on the raw key (`slug`), as the
warehouse defines them: an event of a key landed from two sources joins both
match rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from silbato import feed
from silbato.functions.keys import surrogate_key
from silbato.functions.text import added_minutes, name_contains, paren_mention


def _code_case(column: str, mapping: dict) -> str:
    """SQL CASE mapping a coded column to its label (NULL for any other code)."""
    def lit(v):
        return str(v) if isinstance(v, int) else f"'{v}'"
    return f"CASE {column} " + " ".join(f"WHEN {lit(k)} THEN {lit(v)}" for k, v in mapping.items()) + " END"


def _match_keys(matches: DataFrame, *cols: str) -> DataFrame:
    return matches.select(F.col("slug").alias("natural_key"), "match_id", *cols)


def fact_cards(events: DataFrame, matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Every yellow, second yellow and straight red event, with its match, player and team."""
    cards = events.where(F.col("kind_id").isin(list(feed.CARD_TYPES)))
    team_ids = teams.select(F.col("source_id").alias("team_source_id"), "team_id")
    return (cards.join(_match_keys(matches), "natural_key")
            .join(team_ids, "team_source_id", "left")
            .selectExpr("md5(CAST(event_id AS STRING)) AS card_id", "event_id", "match_id",
                        "md5(player_name) AS player_id", "team_id",
                        f"{_code_case('kind_id', feed.CARD_TYPES)} AS card_type", "minute", "in_added_time"))


def _is_penalty() -> Column:
    cond = F.lit(False)
    for collection, kinds in feed.PENALTY_KINDS.items():
        cond = cond | ((F.col("kind_collection") == collection) & F.col("kind_id").isin(list(kinds)))
    return cond


def fact_penalties(events: DataFrame, matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Awarded penalties, scored or missed, with the team awarded and the team conceding.

    The conceding team is the other side of the match; a known team that is
    not playing makes the home team the conceding one.
    """
    team_ids = teams.select(F.col("source_id").alias("team_source_id"), F.col("team_id").alias("for_team_id"))
    joined = (events.where(_is_penalty())
              .join(_match_keys(matches, "home_team_id", "away_team_id"), "natural_key")
              .join(team_ids, "team_source_id"))
    against = F.when(F.col("home_team_id") == F.col("for_team_id"), F.col("away_team_id")) \
        .otherwise(F.col("home_team_id"))
    return joined.select(surrogate_key("event_id").alias("penalty_id"), "event_id", "match_id", "for_team_id",
                         against.alias("against_team_id"), "minute", "in_added_time")


def fact_reviews(events: DataFrame, matches: DataFrame, officials: DataFrame) -> DataFrame:
    """Video reviews: subject and outcome, attributed to the main and the video referee.

    Unknown kinds or decisions stay, with NULL subject or outcome.
    """
    video = officials.select("natural_key", surrogate_key("video_referee").alias("video_referee_id"))
    return (events.where(F.col("kind_collection") == feed.REVIEW_COLLECTION)
            .join(_match_keys(matches, "referee_id"), "natural_key")
            .join(video, "natural_key", "left")
            .selectExpr("md5(CAST(event_id AS STRING)) AS review_id", "event_id", "match_id", "referee_id",
                        "video_referee_id", "minute",
                        f"{_code_case('kind_id', feed.REVIEW_SUBJECTS)} AS subject",
                        f"{_code_case('decision', feed.REVIEW_OUTCOMES)} AS outcome"))


def match_teams(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """(natural_key, match_id, home_team_id, home_name, away_team_id, away_name) of matches with both teams."""
    home = teams.select(F.col("team_id").alias("home_team_id"), F.col("name").alias("home_name"))
    away = teams.select(F.col("team_id").alias("away_team_id"), F.col("name").alias("away_name"))
    return (_match_keys(matches, "home_team_id", "away_team_id")
            .join(home, "home_team_id").join(away, "away_team_id"))


def resolve_mentions(mentions: DataFrame, teams_of_match: DataFrame) -> DataFrame:
    """Attach the team a mention names, tried against that match's two teams only.

    The home team is tried first, so a mention found in both names goes to
    the home team and is flagged ambiguous; an unresolved mention gets NULL.
    Matching only the two teams of the match keeps this an equi-join on the
    match instead of a comparison against every team.
    """
    joined = mentions.join(teams_of_match, "natural_key")
    home_hit = name_contains(F.col("home_name"), F.col("mention"))
    away_hit = name_contains(F.col("away_name"), F.col("mention"))
    return joined.select(
        "*",
        F.when(home_hit, F.col("home_team_id")).when(away_hit, F.col("away_team_id")).alias("team_id"),
        F.coalesce(home_hit & away_hit, F.lit(False)).alias("ambiguous"))


def foul_mentions(comments: DataFrame, matches: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per foul commentary line with the team it names resolved."""
    fouls = comments.where(F.col("kind_id") == feed.FOUL_COMMENT_KIND) \
        .select("natural_key", paren_mention(F.col("content")).alias("mention"))
    return resolve_mentions(fouls, match_teams(matches, teams)).select("match_id", "mention", "team_id", "ambiguous")


def fact_fouls(comments: DataFrame, matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Resolved fouls per match and team.

    Foul lines are first counted per (key, mention): a match has many fouls
    but only a few distinct mentions, so resolution and the join see one row
    per mention instead of one per line.
    """
    per_mention = (comments.where(F.col("kind_id") == feed.FOUL_COMMENT_KIND)
                   .groupBy("natural_key", paren_mention(F.col("content")).alias("mention"))
                   .agg(F.count(F.lit(1)).alias("n_lines")))
    resolved = resolve_mentions(per_mention, match_teams(matches, teams))
    return (resolved.where(F.col("team_id").isNotNull())
            .groupBy("match_id", "team_id").agg(F.sum("n_lines").alias("n_fouls")))


def fact_added_time(comments: DataFrame, matches: DataFrame) -> DataFrame:
    """Announced added minutes per half of each match that has any added-time line."""
    lines = (comments.where(F.col("kind_id") == feed.ADDED_TIME_COMMENT_KIND)
             .select("natural_key", "period", added_minutes(F.col("content")).alias("minutes")))
    return (lines.join(_match_keys(matches), "natural_key")
            .groupBy("match_id")
            .agg(F.max(F.when(F.col("period") == feed.FIRST_HALF, F.col("minutes"))).alias("first_half"),
                 F.max(F.when(F.col("period") == feed.SECOND_HALF, F.col("minutes"))).alias("second_half")))
