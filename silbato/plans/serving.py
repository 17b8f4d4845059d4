"""Serving queries behind the ranking and referee-profile pages.

Each takes the published reports and narrows them to what a page shows. The
season stays in the grain, so a multi-season ranking never mixes seasons,
and ties sort by name and then by id so positions are stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from silbato.functions.keys import surrogate_key
from silbato.plans.reports import METRICS

MEDIAN_METRICS = ("yellow", "fouls")
PROFILE_COLUMNS = (["season_label", "matches"] + [f"total_{m}" for m in METRICS]
                   + [f"rate_{m}" for m in METRICS] + ["mean_added_time"])


def leaderboard(ranking: DataFrame, metric: str = "yellow", by: str = "rate") -> DataFrame:
    """Referees of each season ordered by one metric (its rate or total), with the league median.

    The median exists for yellow cards and fouls only; other metrics show NULL.
    """
    if metric not in METRICS or by not in ("rate", "total"):
        raise ValueError(f"unknown metric {metric!r} or ordering {by!r}")
    median = F.col(f"median_rate_{metric}") if metric in MEDIAN_METRICS else F.lit(None).cast("double")
    value = F.col(f"{by}_{metric}")
    order = Window.partitionBy("season_label").orderBy(value.desc(), F.col("name").asc(), F.col("referee_id").asc())
    return ranking.select(
        "season_label", F.row_number().over(order).alias("position"), "referee_id", "name", "matches",
        F.col(f"total_{metric}").alias("total"), F.col(f"rate_{metric}").alias("rate"),
        median.alias("league_median"))


def season_dashboard(ranking: DataFrame, season_label: str) -> DataFrame:
    """Every referee's total, rate and both positions in each metric of one season."""
    metrics = [F.struct(F.lit(m).alias("metric"), F.col(f"total_{m}").alias("total"), F.col(f"rate_{m}").alias("rate"),
                        (F.col(f"median_rate_{m}") if m in MEDIAN_METRICS else F.lit(None).cast("double"))
                        .alias("league_median")) for m in METRICS]
    rows = ranking.where(F.col("season_label") == season_label).select(
        "referee_id", "name", "matches", F.inline(F.array(*metrics)))

    def position(value: str):
        return F.row_number().over(Window.partitionBy("metric").orderBy(F.desc(value), "name", "referee_id"))

    return rows.select("metric", "referee_id", "name", "matches", "total", "rate", "league_median",
                       position("rate").alias("position_by_rate"), position("total").alias("position_by_total"))


def of_season(rows: DataFrame, season_label: str | None) -> DataFrame:
    """The rows of one season, or all rows for None."""
    return rows if season_label is None else rows.where(F.col("season_label") == season_label)


def referee_profile(ranking: DataFrame, name: str, season_label: str | None = None) -> DataFrame:
    """One referee's totals, rates and mean added time in every season they officiated, or in the given one."""
    return of_season(ranking, season_label).where(F.col("name") == F.lit(name)).select(*PROFILE_COLUMNS)


def referee_names(ranking: DataFrame) -> DataFrame:
    """Distinct referee names in ascending binary order, numbered from 1.

    The set is the referees of the ranking: it grows with people, not with
    matches, so numbering it in one ordered window is cheap at any data size.
    """
    names = ranking.select("name").distinct()
    return names.select(F.row_number().over(Window.orderBy("name")).alias("position"), "name")


def profile_by_team(breakdown: DataFrame, seasons: DataFrame, teams: DataFrame, name: str,
                    season_label: str | None = None) -> DataFrame:
    """One referee's team breakdown with season labels and team names, ordered by team name; of one season if given."""
    rows = (breakdown.where(F.col("referee_id") == surrogate_key(F.lit(name)))
            .join(seasons.select("season_id", F.col("label").alias("season_label")), "season_id", "left")
            .join(teams.select("team_id", F.col("name").alias("team_name")), "team_id", "left"))
    order = Window.orderBy(F.col("team_name").asc_nulls_last(), F.col("season_label").asc_nulls_last(),
                           F.col("team_id").asc_nulls_last())
    return of_season(rows, season_label).select(F.row_number().over(order).alias("position"), "season_label", "team_id", "team_name",
                       "yellow", "second_yellow", "straight_red", "penalties_for", "penalties_against", "fouls")


def profile_reviews(breakdown: DataFrame, seasons: DataFrame, name: str, season_label: str | None = None) -> DataFrame:
    """One referee's video reviews by subject and season, or of one season: overturned and upheld."""
    rows = (breakdown.where(F.col("referee_id") == surrogate_key(F.lit(name)))
            .join(seasons.select("season_id", F.col("label").alias("season_label")), "season_id", "left"))
    return of_season(rows, season_label).select("season_label", "subject", "overturned", "upheld")
