"""Referee reports: totals, rates, medians, the ranking and its breakdowns.

Facts are first reduced to one metrics row per match (one shuffle on the
match id for all fact tables together), then joined to the match rows and
rolled up. Joining fact tables to each other before aggregating would
multiply counts; reducing each to the match grain first avoids that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from silbato import feed
from silbato.functions.keys import surrogate_key
from silbato.functions.numbers import mean_of_two_ratios_sql, round_ratio, round_ratio_sql
from silbato.operators.checks import union_all
from silbato.operators.latest import latest_per_key
from silbato.plans import facts
from silbato.plans.staging import PAGE_ORDER
from silbato.plans.warehouse import Warehouse

METRICS = ("yellow", "second_yellow", "straight_red", "penalties", "fouls", "overturned")
_METRIC_COLUMNS = {
    "yellow": "long", "second_yellow": "long", "straight_red": "long", "cards": "long",
    "penalties": "long", "reviews": "long", "overturned": "long", "fouls": "long",
    "added_rows": "long", "first_half": "int", "second_half": "int",
}


def _contribution(df: DataFrame, keys: list[str], **values: str) -> DataFrame:
    """One fact table's rows as metric contributions: SQL per metric, NULL for the others."""
    return df.selectExpr(*keys, *[f"CAST({values.get(c, 'NULL')} AS {t}) AS {c}" for c, t in _METRIC_COLUMNS.items()])


def _one(cond: str | None = None) -> str:
    return "1" if cond is None else f"CASE WHEN {cond} THEN 1 ELSE 0 END"


def match_metrics(w: Warehouse) -> DataFrame:
    """Per match_id: card counts by type, penalties, reviews, overturned reviews, fouls and added time.

    Count columns are NULL where a match has no fact of that kind; `fouls`
    stays NULL when the match has no foul row; `added_rows` counts its
    added-time rows.
    """
    k = ["match_id"]
    parts = [
        _contribution(w.fact_cards, k, yellow=_one(f"card_type = '{feed.YELLOW}'"),
                      second_yellow=_one(f"card_type = '{feed.SECOND_YELLOW}'"),
                      straight_red=_one(f"card_type = '{feed.STRAIGHT_RED}'"), cards=_one()),
        _contribution(w.fact_penalties, k, penalties=_one()),
        _contribution(w.fact_reviews, k, reviews=_one(), overturned=_one(f"outcome = '{feed.OVERTURNED}'")),
        _contribution(w.fact_fouls, k, fouls="n_fouls"),
        _contribution(w.fact_added_time, k, added_rows=_one(), first_half="first_half", second_half="second_half"),
    ]
    sums = [f"sum({c}) AS {c}" for c in _METRIC_COLUMNS if c not in ("first_half", "second_half")]
    return union_all(parts).groupBy("match_id").agg(
        *[F.expr(e) for e in sums + ["max(first_half) AS first_half", "max(second_half) AS second_half"]])


# A match's announced added time (a missing half counts 0); NULL if it has no added-time row.
_ADDED_VALUE = "CASE WHEN added_rows > 0 THEN coalesce(first_half, 0) + coalesce(second_half, 0) END"


def referee_rollup(w: Warehouse, group: list[str], matches: DataFrame | None = None) -> DataFrame:
    """Matches, totals and mean added time per main referee, season and any extra grouping columns.

    Only match rows with a referee and a season count. Each fact counts once
    per match row it joins; unplayed matches with a referee count as
    officiated.
    """
    matches = w.dim_matches if matches is None else matches
    officiated = matches.where(F.col("referee_id").isNotNull() & F.col("season_id").isNotNull())
    joined = officiated.select("match_id", *group).join(match_metrics(w), "match_id", "left")
    totals = [f"CAST(coalesce(sum({m}), 0) AS BIGINT) AS total_{m}" for m in METRICS]
    return joined.groupBy(*group).agg(*[F.expr(e) for e in [
        "count(1) AS matches", *totals, f"avg({_ADDED_VALUE}) AS mean_added_time"]])


def referee_totals(w: Warehouse, matches: DataFrame | None = None) -> DataFrame:
    """Per main referee and season: matches officiated and zero-filled totals."""
    rollup = referee_rollup(w, ["referee_id", "season_id"], matches)
    return rollup.select("referee_id", "season_id", "matches", *[f"total_{m}" for m in METRICS])


def mean_added_time(w: Warehouse, matches: DataFrame | None = None) -> DataFrame:
    """Per main referee and season with any added-time row: mean announced added time per match."""
    rollup = referee_rollup(w, ["referee_id", "season_id"], matches)
    return rollup.where(F.col("mean_added_time").isNotNull()).select("referee_id", "season_id", "mean_added_time")


def rate_columns(totals: DataFrame) -> list[Column]:
    return [F.expr(f"{round_ratio_sql(f'total_{m}', 'matches')} AS rate_{m}") for m in METRICS]


def per_match_rates(totals: DataFrame) -> DataFrame:
    """Each total divided by matches officiated, rounded to 2 decimals (halves away from zero)."""
    return totals.select("referee_id", "season_id", *rate_columns(totals))


def with_exact_median_ratio(df: DataFrame, group: str, num: str, den: str, name: str) -> DataFrame:
    """Add, on every row, the exact median of num/den over the rows of its group, rounded to 2 decimals.

    Each row weighs one. Window functions rank the rows of each group and
    carry its middle one or two (num, den) pairs to every row; their mean is
    kept as an exact fraction and rounded in integer arithmetic. Computing it
    in place keeps the rows it summarises in the same plan branch, so the
    grouped input is computed once. Groups here are the referees of one
    season, a small and bounded set.
    """
    over = f"OVER (PARTITION BY {group})"
    ranked = df.selectExpr("*", f"row_number() OVER (PARTITION BY {group} ORDER BY {num} / {den}) AS _rn",
                           f"count(1) {over} AS _cnt")
    pair = f"named_struct('n', {num}, 'd', {den})"
    with_pair = ranked.selectExpr(
        "*", f"max(CASE WHEN _rn = (_cnt + 1) div 2 THEN {pair} END) {over} AS _lo",
        f"max(CASE WHEN _rn = _cnt div 2 + 1 THEN {pair} END) {over} AS _hi")
    n, d = mean_of_two_ratios_sql("_lo.n", "_lo.d", "_hi.n", "_hi.d")
    return with_pair.selectExpr("*", f"{round_ratio_sql(n, d)} AS {name}").drop("_rn", "_cnt", "_lo", "_hi")


def with_league_medians(totals: DataFrame) -> DataFrame:
    """Add each season's median per-match yellow-card and foul rates to its referee rows."""
    out = with_exact_median_ratio(totals, "season_id", "total_yellow", "matches", "median_rate_yellow")
    return with_exact_median_ratio(out, "season_id", "total_fouls", "matches", "median_rate_fouls")


def exact_median_ratio(df: DataFrame, group: str, num: str, den: str, name: str) -> DataFrame:
    """Per group, the exact median of num/den over its rows, rounded to 2 decimals."""
    return with_exact_median_ratio(df, group, num, den, name).select(group, name).distinct()


def league_medians(totals: DataFrame) -> DataFrame:
    """Per season: median per-match yellow-card rate and foul rate across its referees."""
    return with_league_medians(totals).select("season_id", "median_rate_yellow", "median_rate_fouls").distinct()


RANKING_COLUMNS = (["referee_id", "season_id", "name", "season_label", "matches", "mean_added_time"]
                   + [f"total_{m}" for m in METRICS] + [f"rate_{m}" for m in METRICS]
                   + ["median_rate_yellow", "median_rate_fouls"])


def referee_ranking(w: Warehouse, matches: DataFrame | None = None) -> DataFrame:
    """The referee ranking: per referee and season, totals, rates, mean added time and league medians.

    Pass a restricted `matches` (e.g. a matchweek range) and every
    denominator, rate and median follows the restriction.
    """
    rollup = with_league_medians(referee_rollup(w, ["referee_id", "season_id"], matches))
    seasons = w.dim_seasons.select("season_id", F.col("label").alias("season_label"))
    names = w.dim_referees.select("referee_id", "name")
    return (rollup.join(seasons, "season_id").join(names, "referee_id")
            .select(*[c for c in RANKING_COLUMNS if not c.startswith("rate_")], *rate_columns(rollup))
            .select(*RANKING_COLUMNS))


def match_week_range(matches: DataFrame, first_week: int, last_week: int) -> DataFrame:
    """Match rows of matchweeks first_week..last_week (inclusive); NULL weeks excluded."""
    return matches.where(F.col("week").between(first_week, last_week))


def cautions_dismissals(totals: DataFrame) -> DataFrame:
    """Cautions (yellow + second yellow) and dismissals (second yellow + straight red) with rates."""
    cautions, dismissals = "total_yellow + total_second_yellow", "total_second_yellow + total_straight_red"
    return totals.selectExpr("referee_id", "season_id", "matches", f"{cautions} AS cautions",
                             f"{dismissals} AS dismissals",
                             f"{round_ratio_sql(cautions, 'matches')} AS rate_cautions",
                             f"{round_ratio_sql(dismissals, 'matches')} AS rate_dismissals")


def referee_career_totals(totals: DataFrame, referees: DataFrame) -> DataFrame:
    """Per referee over all seasons: seasons, matches, totals and career rates."""
    career = totals.groupBy("referee_id").agg(
        F.count(F.lit(1)).alias("n_seasons"), F.sum("matches").alias("matches"),
        *[F.sum(f"total_{m}").alias(f"total_{m}") for m in METRICS])
    return (career.join(referees.select("referee_id", "name"), "referee_id", "left")
            .select("referee_id", "name", "n_seasons", "matches", *[f"total_{m}" for m in METRICS],
                    *rate_columns(career)))


def referee_by_matchweek(w: Warehouse) -> DataFrame:
    """Per main referee, season and matchweek: matches and zero-filled totals."""
    rollup = referee_rollup(w, ["referee_id", "season_id", "week"])
    return rollup.select("referee_id", "season_id", "week", "matches", *[f"total_{m}" for m in METRICS])


def _team_contributions(w: Warehouse) -> DataFrame:
    """Per (match_id, team_id): cards by type, penalties for and against, fouls."""
    keys = ["match_id", "team_id"]

    def part(df, **values: str):
        return df.selectExpr(*keys, *[f"CAST({values.get(c, '0')} AS BIGINT) AS {c}" for c in TEAM_COUNTS])

    parts = [
        part(w.fact_cards.where(F.col("team_id").isNotNull()), yellow=_one(f"card_type = '{feed.YELLOW}'"),
             second_yellow=_one(f"card_type = '{feed.SECOND_YELLOW}'"),
             straight_red=_one(f"card_type = '{feed.STRAIGHT_RED}'")),
        part(w.fact_penalties.withColumnRenamed("for_team_id", "team_id"), penalties_for=_one()),
        part(w.fact_penalties.withColumnRenamed("against_team_id", "team_id"), penalties_against=_one()),
        part(w.fact_fouls, fouls="n_fouls"),
    ]
    return union_all(parts).groupBy(*keys).agg(*[F.expr(f"sum({c}) AS {c}") for c in TEAM_COUNTS])


TEAM_COUNTS = ("yellow", "second_yellow", "straight_red", "penalties_for", "penalties_against", "fouls")


def team_breakdown(w: Warehouse) -> DataFrame:
    """Per referee, season and team: cards by type, penalties for and against, and fouls.

    A penalty counts for both sides; team-less cards are left out; a NULL
    season forms its own group with its real counts.
    """
    officiated = w.dim_matches.where(F.col("referee_id").isNotNull()).select("match_id", "referee_id", "season_id")
    return (officiated.join(_team_contributions(w), "match_id")
            .groupBy("referee_id", "season_id", "team_id")
            .agg(*[F.sum(c).cast("long").alias(c) for c in TEAM_COUNTS]))


def team_season_discipline(w: Warehouse) -> DataFrame:
    """Per team and season across all referees: matches played and discipline received.

    Events count for their team also in matches between two other teams.
    """
    sides = w.dim_matches.select("season_id", F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"))
    played = (sides.where(F.col("team_id").isNotNull()).groupBy("team_id", "season_id")
              .agg(F.count(F.lit(1)).alias("matches")))
    received = (_team_contributions(w).join(w.dim_matches.select("match_id", "season_id"), "match_id")
                .groupBy(F.col("team_id").alias("_team"), F.col("season_id").alias("_season"))
                .agg(*[F.sum(c).alias(c) for c in TEAM_COUNTS]))
    same = (F.col("team_id") == F.col("_team")) & F.col("season_id").eqNullSafe(F.col("_season"))
    return played.join(received, same, "left").select(
        "team_id", "season_id", "matches", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in TEAM_COUNTS])


def review_breakdown(w: Warehouse) -> DataFrame:
    """Per main referee, season and review subject: overturned and upheld reviews."""
    officiated = w.dim_matches.where(F.col("referee_id").isNotNull()).select("match_id", "referee_id", "season_id")
    return (w.fact_reviews.select("match_id", "subject", "outcome").join(officiated, "match_id")
            .groupBy("referee_id", "season_id", "subject")
            .agg(F.count_if(F.col("outcome") == feed.OVERTURNED).alias("overturned"),
                 F.count_if(F.col("outcome") == feed.UPHELD).alias("upheld")))


def match_summary(w: Warehouse) -> DataFrame:
    """Per match row: keys, counts of cards, penalties and reviews, total fouls and added time per half."""
    m = match_metrics(w)
    return (w.dim_matches.join(m, "match_id", "left")
            .select("match_id", "season_id", "slug", "week", "match_date", "referee_id",
                    F.coalesce(F.col("cards"), F.lit(0)).alias("n_cards"),
                    F.coalesce(F.col("penalties"), F.lit(0)).alias("n_penalties"),
                    F.col("fouls").alias("n_fouls"), "first_half", "second_half",
                    F.coalesce(F.col("reviews"), F.lit(0)).alias("n_reviews")))


def event_timeline(w: Warehouse) -> DataFrame:
    """Every card, penalty and video review of matches with a main referee, in one shape."""
    matches = w.dim_matches.select("match_id", F.col("referee_id").alias("m_referee_id"), "season_id")
    cards = (w.fact_cards.join(matches, "match_id").where(F.col("m_referee_id").isNotNull())
             .select(F.col("m_referee_id").alias("referee_id"), "season_id", "match_id",
                     F.col("card_type").alias("event_type"), "minute", "team_id"))
    penalties = (w.fact_penalties.join(matches, "match_id").where(F.col("m_referee_id").isNotNull())
                 .select(F.col("m_referee_id").alias("referee_id"), "season_id", "match_id",
                         F.lit(feed.PENALTY_EVENT_TYPE).alias("event_type"), "minute",
                         F.col("for_team_id").alias("team_id")))
    reviews = (w.fact_reviews.where(F.col("referee_id").isNotNull()).join(matches, "match_id")
               .select("referee_id", "season_id", "match_id",
                       F.concat(F.lit("var_"), F.col("outcome")).alias("event_type"), "minute",
                       F.lit(None).cast("string").alias("team_id")))
    return cards.unionByName(penalties).unionByName(reviews)


def video_referee_activity(w: Warehouse) -> DataFrame:
    """Per video referee and season: matches, reviews, overturned and upheld."""
    matches = w.dim_matches.select("match_id", "season_id")
    names = w.dim_referees.select(F.col("referee_id").alias("video_referee_id"), "name")
    return (w.fact_reviews.where(F.col("video_referee_id").isNotNull())
            .select("match_id", "video_referee_id", "outcome").join(matches, "match_id")
            .groupBy("video_referee_id", "season_id")
            .agg(F.count_distinct("match_id").alias("n_matches"), F.count(F.lit(1)).alias("n_reviews"),
                 F.count_if(F.col("outcome") == feed.OVERTURNED).alias("overturned"),
                 F.count_if(F.col("outcome") == feed.UPHELD).alias("upheld"))
            .join(names, "video_referee_id", "left")
            .select("video_referee_id", "season_id", "name", "n_matches", "n_reviews", "overturned", "upheld"))


def added_time_cards(w: Warehouse) -> DataFrame:
    """Per main referee, season and card type: cards shown and how many in added time."""
    matches = (w.dim_matches.where(F.col("referee_id").isNotNull() & F.col("season_id").isNotNull())
               .select("match_id", "referee_id", "season_id"))
    return (w.fact_cards.select("match_id", "card_type", "in_added_time").join(matches, "match_id")
            .groupBy("referee_id", "season_id", "card_type")
            .agg(F.count(F.lit(1)).alias("n_cards"),
                 F.count_if(F.coalesce(F.col("in_added_time"), F.lit(False))).alias("n_added_time")))


def minute_band(minute: Column, width: int = 15, bands: int = 6) -> Column:
    """Band of the match a minute falls in: 1 + (minute - 1) div width, capped; NULL below 1."""
    return F.when(minute >= 1, F.least(F.lit(bands), F.floor((minute - 1) / width).cast("int") + 1))


def card_minute_profile(w: Warehouse) -> DataFrame:
    """Cards per season, card type and fifteen-minute band."""
    matches = w.dim_matches.select("match_id", "season_id")
    return (w.fact_cards.select("match_id", "card_type", "minute").join(matches, "match_id")
            .groupBy("season_id", "card_type", minute_band(F.col("minute")).alias("band"))
            .agg(F.count(F.lit(1)).alias("n_cards")))


def referee_pairings(w: Warehouse) -> DataFrame:
    """Per main referee, video referee and season: matches together and reviews they overturned.

    A match landed under one key from two sources has two match rows, but one
    pair of officials; its reviews count as often as the review fact has them.
    """
    matches = (w.dim_matches.where(F.col("referee_id").isNotNull() & F.col("season_id").isNotNull())
               .groupBy("match_id", "referee_id", "season_id", F.col("slug").alias("natural_key"))
               .agg(F.count(F.lit(1)).alias("n")))
    video = (w.match_officials.where(F.col("video_referee").isNotNull())
             .select("natural_key", F.md5("video_referee").alias("video_referee_id")).distinct())
    overturned = (w.fact_reviews.where(F.col("outcome") == feed.OVERTURNED)
                  .groupBy("match_id").agg(F.count("*").alias("n_over")))
    return (matches.join(video, "natural_key").join(overturned, "match_id", "left")
            .groupBy("referee_id", "video_referee_id", "season_id")
            .agg(F.sum("n").alias("n_matches"), F.coalesce(F.sum("n_over"), F.lit(0)).cast("long").alias("n_overturned")))


def orphan_card_reviews(w: Warehouse, tolerance: int = 2) -> DataFrame:
    """Overturned card reviews with no card of the same match within `tolerance` minutes.

    Each card is widened to the minutes it covers, so the check is an
    equi-join on (match, minute) and never pairs every review with every card.
    """
    covered = (w.fact_cards.where(F.col("minute").isNotNull())
               .select("match_id", F.explode(F.sequence(F.col("minute") - tolerance, F.col("minute") + tolerance))
                       .alias("minute"))
               .distinct())
    reviews = w.fact_reviews.where((F.col("subject") == feed.CARD_SUBJECT) & (F.col("outcome") == feed.OVERTURNED))
    return reviews.join(covered, ["match_id", "minute"], "left_anti").select("review_id", "match_id", "minute")


def approx_rate_quantiles(totals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Deciles of per-match yellow-card rates across each season's referees, from a quantile sketch.

    The sketch is mergeable, so each season's distribution is estimated
    without sorting its values; with `accuracy` far above the number of
    referees it returns exact ranks.
    """
    deciles = [d / 10 for d in range(1, 10)]
    rate = F.col("total_yellow") / F.col("matches")
    return (totals.groupBy("season_id").agg(F.percentile_approx(rate, deciles, accuracy).alias("q"))
            .select("season_id", F.posexplode("q").alias("i", "value"))
            .select("season_id", (F.col("i") + 1).alias("decile"), "value"))


def approx_distinct_players(w: Warehouse, rsd: float = 0.01) -> DataFrame:
    """Per season: estimated distinct player names in the event feed (HyperLogLog++), and event rows."""
    seasons = w.match_header.select("natural_key", "season_code")
    return (w.match_events.select("natural_key", "player_name").join(seasons, "natural_key")
            .where(F.col("season_code").isNotNull())
            .groupBy("season_code")
            .agg(F.approx_count_distinct("player_name", rsd).alias("n_players"),
                 F.count(F.lit(1)).alias("n_events")))


def effective_cards(w: Warehouse, tolerance: int = 2) -> DataFrame:
    """Per referee, season and card type: cards shown, revoked by video review, and still standing.

    A review that takes back a card revokes the nearest one of its match
    within `tolerance` minutes. Reviews are widened to the minutes they reach,
    so they meet cards in an equi-join on (match, minute).
    """
    cards = w.fact_cards.distinct()
    revocations = facts.fact_reviews(w.match_events.where(F.col("kind_id") == feed.CARD_REVOCATION_KIND),
                                     w.dim_matches, w.match_officials)
    calls = (revocations.where((F.col("outcome") == feed.OVERTURNED) & F.col("minute").isNotNull())
             .select("match_id", F.col("minute").alias("called_at")).distinct())
    reached = calls.select("*", F.explode(F.sequence(F.col("called_at") - tolerance, F.col("called_at") + tolerance))
                           .alias("minute"))
    others = [c for c in cards.columns if c not in ("match_id", "event_id")]
    nearest = F.struct(F.abs(F.col("minute") - F.col("called_at")).alias("distance"), "event_id", *others)
    revoked = (reached.join(cards, ["match_id", "minute"]).groupBy("match_id", "called_at")
               .agg(F.min(nearest).alias("card"))
               .select("match_id", F.col("card").dropFields("distance").alias("card")).distinct())
    counts = (cards.select("match_id", "card_type", F.lit(1).alias("shown"), F.lit(0).alias("revoked"))
              .unionByName(revoked.select("match_id", "card.card_type", F.lit(0).alias("shown"), F.lit(1).alias("revoked")))
              .groupBy("match_id", "card_type").agg(F.sum("shown").alias("shown"), F.sum("revoked").alias("revoked")))
    matches = (w.dim_matches.where(F.col("referee_id").isNotNull() & F.col("season_id").isNotNull())
               .select("match_id", "referee_id", "season_id").distinct())
    return (counts.join(matches, "match_id").groupBy("referee_id", "season_id", "card_type")
            .agg(F.sum("shown").alias("shown"), F.sum("revoked").alias("revoked"))
            .select("*", (F.col("shown") - F.col("revoked")).alias("standing")))


def _goals(side: str, other: str) -> Column:
    """Goals of one side among a page's events."""
    kind, team = "try_cast(e.match_event_kind.id AS INT)", "try_cast(e.lineup.team.id AS BIGINT)"
    own_kinds = ", ".join(map(str, feed.GOAL_KINDS))
    return F.expr(f"""size(filter(events, e -> e.match_event_kind.collection = '{feed.GOAL_COLLECTION}' AND (
        {kind} IN ({own_kinds}) AND {team} = {side}_source_id
        OR {kind} = {feed.OWN_GOAL_KIND} AND {team} = {other}_source_id)))""")


def played_matches(w: Warehouse, **figures: Column) -> DataFrame:
    """Each played match's newest page, if it names season, referee and teams and has events, with `figures` of it.

    The figures are worked out within each page before the newest is chosen,
    so only a narrow row per page is shuffled.
    """
    pages = w.header_with_arrays.where(F.col("source_match_id").isNotNull()).select(
        "source_match_id", *PAGE_ORDER, "status", "season_code", "main_referee", "home_source_id", "away_source_id",
        (F.size("events") > 0).alias("has_events"), *[c.alias(n) for n, c in figures.items()])
    return latest_per_key(pages, ["source_match_id"], PAGE_ORDER).where(
        (F.col("status") == feed.PLAYED_STATUS) & F.col("has_events")).dropna(
        subset=["season_code", "main_referee", "home_source_id", "away_source_id"])


def referee_team_record(w: Warehouse) -> DataFrame:
    """Per referee, season and team: played matches together, won, drawn and lost by the team."""
    played = played_matches(w, home=_goals("home", "away"), away=_goals("away", "home"))
    sides = [F.struct(surrogate_key(f"{a}_source_id").alias("team_id"), (F.col(a) - F.col(b)).alias("lead"))
             for a, b in (("home", "away"), ("away", "home"))]
    return (played.select(surrogate_key("main_referee").alias("referee_id"), surrogate_key("season_code").alias("season_id"),
                          F.inline(F.array(*sides)))
            .groupBy("referee_id", "season_id", "team_id")
            .agg(F.count(F.lit(1)).alias("meetings"), F.count_if(F.col("lead") > 0).alias("won"),
                 F.count_if(F.col("lead") == 0).alias("drawn"), F.count_if(F.col("lead") < 0).alias("lost")))


def ranking_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """What a refresh changed for each referee and season, from the rankings before and after it."""
    keys = ["referee_id", "season_id"]
    compared = ["matches", "mean_added_time", *[f"total_{m}" for m in METRICS]]
    rankings = [df.select(*keys, F.struct(*[c for c in df.columns if c not in keys]).alias(name))
                for name, df in (("old", previous), ("new", current))]
    same = F.lit(True)
    for c in compared:
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    change = (F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "gone")
              .when(same, "same").otherwise("changed"))
    values = [F.col(f"{side}.{c}").alias(prefix + c) for c in ("matches", "rate_yellow", "rate_fouls")
              for side, prefix in (("old", "previous_"), ("new", ""))]
    latest = F.coalesce("new", "old")
    return rankings[0].join(rankings[1], keys, "full_outer").select(
        *keys, latest["name"].alias("name"), latest["season_label"].alias("season_label"), change.alias("change"), *values)
