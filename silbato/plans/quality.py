"""The warehouse's declared data checks, run as one report.

Checks report and never repair: each returns counts of violating rows or the
violating values themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from silbato import feed
from silbato.operators import checks
from silbato.plans.reports import match_summary
from silbato.plans.warehouse import Warehouse

# Columns declared never NULL, per table (the match's referee is deliberately unchecked).
NOT_NULL = {
    "dim_teams": ["team_id", "name"],
    "dim_referees": ["referee_id", "name"],
    "dim_players": ["player_id", "name"],
    "dim_seasons": ["season_id", "label"],
    "dim_matches": ["match_id", "season_id", "week", "home_team_id", "away_team_id"],
    "fact_cards": ["card_id", "event_id", "match_id", "card_type", "minute"],
    "fact_penalties": ["penalty_id", "event_id", "match_id", "for_team_id", "against_team_id", "minute"],
    "fact_added_time": ["match_id"],
    "fact_fouls": ["match_id", "team_id", "n_fouls"],
    "fact_reviews": ["review_id", "event_id", "match_id", "subject", "outcome"],
    "raw_latest": ["natural_key", "payload_json"],
}

# Columns declared unique, per table.
UNIQUE = {
    "dim_teams": ["team_id", "name"],
    "dim_referees": ["referee_id", "name"],
    "dim_players": ["player_id", "name"],
    "dim_seasons": ["season_id", "label"],
    "dim_matches": ["match_id"],
    "fact_cards": ["card_id", "event_id"],
    "fact_penalties": ["penalty_id", "event_id"],
    "fact_added_time": ["match_id"],
    "fact_reviews": ["review_id", "event_id"],
}

# Coded columns and the values they accept.
ACCEPTED = {
    ("fact_cards", "card_type"): sorted(set(feed.CARD_TYPES.values())),
    ("fact_reviews", "subject"): sorted(set(feed.REVIEW_SUBJECTS.values())),
    ("fact_reviews", "outcome"): sorted(set(feed.REVIEW_OUTCOMES.values())),
}

# Foreign keys: (child table, column) -> (parent table, key).
RELATIONSHIPS = {
    ("dim_matches", "season_id"): ("dim_seasons", "season_id"),
    ("dim_matches", "home_team_id"): ("dim_teams", "team_id"),
    ("dim_matches", "away_team_id"): ("dim_teams", "team_id"),
    ("fact_cards", "match_id"): ("dim_matches", "match_id"),
    ("fact_penalties", "match_id"): ("dim_matches", "match_id"),
    ("fact_reviews", "match_id"): ("dim_matches", "match_id"),
}

# Bounds, both allowed, that a match's figures stay within unless something went wrong.
SANE_RANGES = {"week": (1, 38), "n_cards": (0, 10), "n_penalties": (0, 2), "n_fouls": (10, 40),
               "first_half": (0, 8), "second_half": (0, 9)}

MATCH_NATURAL_KEY = ["season_id", "week", "home_team_id", "away_team_id"]
FOULS_KEY = ["match_id", "team_id"]


def _tables(w: Warehouse, names) -> dict[str, DataFrame]:
    return {n: (w.current if n == "raw_latest" else w.table(n)) for n in names}


def check_not_null(w: Warehouse) -> DataFrame:
    """NULL counts of every column declared not-null, zero included, in one pass over each table."""
    return checks.union_all(checks.null_counts(df, name, NOT_NULL[name]) for name, df in _tables(w, NOT_NULL).items())


def check_unique_ids(w: Warehouse) -> DataFrame:
    """Duplicated non-NULL values of every column declared unique, zero included, in one shuffle."""
    return checks.duplicate_value_counts(_tables(w, UNIQUE), UNIQUE)


def check_accepted_values(w: Warehouse) -> DataFrame:
    """Coded values outside their accepted sets, with row counts (no row: the check passed)."""
    return checks.union_all(checks.values_outside(w.table(t), t, c, vals) for (t, c), vals in ACCEPTED.items())


def check_relationships(w: Warehouse) -> DataFrame:
    """Foreign key values of matches and facts that point to no parent row, in one anti join."""
    names = {t for t, _ in RELATIONSHIPS} | {pt for pt, _ in RELATIONSHIPS.values()}
    return checks.orphan_keys({n: w.table(n) for n in names}, RELATIONSHIPS)


def check_match_natural_key(w: Warehouse) -> DataFrame:
    """Match rows sharing season, week, home and away team (NULLs grouping together)."""
    return checks.duplicate_groups(w.dim_matches, MATCH_NATURAL_KEY)


def check_fouls_key(w: Warehouse) -> DataFrame:
    """Duplicated (match, team) rows of the foul fact."""
    return checks.duplicate_groups(w.fact_fouls, FOULS_KEY)


def penalty_side_check(w: Warehouse) -> DataFrame:
    """Penalties awarded to the conceding team, or to a team not playing the match."""
    j = w.fact_penalties.join(w.dim_matches.select("match_id", "home_team_id", "away_team_id"), "match_id")
    for_team = F.col("for_team_id")
    reason = (F.when(for_team == F.col("against_team_id"), F.lit("same_team"))
              .when(~(for_team.eqNullSafe(F.col("home_team_id")) | for_team.eqNullSafe(F.col("away_team_id"))),
                    F.lit("not_playing")))
    return (j.select("penalty_id", "match_id", "for_team_id", "against_team_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def check_sane_ranges(w: Warehouse, ranges: dict[str, tuple[int, int]] = SANE_RANGES) -> DataFrame:
    """Figures of the match summary outside their bounds, one row each (no row: the check passed)."""
    figures = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("value"),
                                 F.lit(low).cast("long").alias("low"), F.lit(high).cast("long").alias("high"))
                        for c, (low, high) in ranges.items()])
    return (match_summary(w).select("match_id", "slug", F.inline(figures))
            .where(~F.col("value").between(F.col("low"), F.col("high"))))


def quality_report(w: Warehouse) -> DataFrame:
    """Every declared check in one table: (table_name, check_name, column_name, n_failures)."""
    def tagged(df, name):
        return df.select("table_name", F.lit(name).alias("check_name"), "column_name", "n_failures")

    def summed(df, name):
        return tagged(df.groupBy("table_name", "column_name").agg(F.sum("n_rows").cast("long").alias("n_failures")),
                      name)

    accepted = summed(check_accepted_values(w), "accepted_values")
    parts = [
        tagged(check_not_null(w), "not_null"),
        tagged(check_unique_ids(w), "unique"),
        _zero_filled(accepted, [(t, "accepted_values", c) for (t, c) in ACCEPTED]),
        _zero_filled(summed(check_relationships(w), "relationships"),
                     [(t, "relationships", c) for (t, c) in RELATIONSHIPS]),
        _group_count(check_match_natural_key(w), "dim_matches", "unique_combination", ",".join(MATCH_NATURAL_KEY)),
        _group_count(check_fouls_key(w), "fact_fouls", "unique_combination", ",".join(FOULS_KEY)),
    ]
    return checks.union_all(parts)


def _zero_filled(found: DataFrame, expected: list[tuple[str, str, str]]) -> DataFrame:
    spark = found.sparkSession
    base = spark.createDataFrame(expected, "table_name string, check_name string, column_name string")
    return (base.join(found, ["table_name", "check_name", "column_name"], "left")
            .select("table_name", "check_name", "column_name",
                    F.coalesce(F.col("n_failures"), F.lit(0)).cast("long").alias("n_failures")))


def _group_count(groups: DataFrame, table: str, check: str, column: str) -> DataFrame:
    return groups.agg(F.count(F.lit(1)).alias("n_failures")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.lit(column).alias("column_name"),
        "n_failures")
