"""Feed profiles: what the typed events, commentary, headers and role lists contain, per season."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from silbato.functions.blobs import standard_json
from silbato.functions.keys import surrogate_key
from silbato.functions.text import paren_mention
from silbato.plans import staging
from silbato.plans.warehouse import Warehouse
from silbato import feed


def _seasons(w: Warehouse) -> DataFrame:
    return w.match_header.select("natural_key", "season_code")


def event_kind_profile(w: Warehouse) -> DataFrame:
    """Per season and event kind: events, minutes recovered from the clock, and missing fields."""
    ev = w.match_events.join(_seasons(w), "natural_key")
    return (ev.groupBy("season_code", "kind_id", "kind_name", "kind_collection")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_if(F.col("_source_minute").isNull() & F.col("minute").isNotNull()).alias("n_minute_recovered"),
                 F.count_if(F.col("minute").isNull()).alias("n_null_minute"),
                 F.count_if(F.col("team_source_id").isNull()).alias("n_null_team"),
                 F.count_if(F.col("player_name").isNull()).alias("n_null_player")))


def comment_kind_profile(w: Warehouse) -> DataFrame:
    """Per season and comment kind: lines, lines naming a team in parentheses, longest line."""
    cm = w.match_comments.join(_seasons(w), "natural_key")
    return (cm.groupBy("season_code", "kind_id")
            .agg(F.count(F.lit(1)).alias("n_comments"),
                 F.count_if(paren_mention(F.col("content")).isNotNull()).alias("n_with_mention"),
                 F.max(F.char_length("content")).alias("max_length")))


FIELDS = staging.HEADER_COLUMNS[2:] + ["main_referee", "video_referee"]


def field_null_rates(w: Warehouse) -> DataFrame:
    """Per header field and official role: header rows and rows where it is missing, in one pass."""
    rows = w.header_with_arrays
    counts = rows.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(f).isNull()).alias(f) for f in FIELDS])
    stacked = F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("n_null")) for f in FIELDS]))
    return counts.select(stacked, F.col("_n").alias("n_rows")).select("field", "n_rows", "n_null")


def role_name_counts(w: Warehouse) -> DataFrame:
    """Per season and official role: entries, distinct names and distinct matches."""
    roles = w.header_with_arrays.select("natural_key", "season_code", F.explode("persons_role").alias("r"))
    return (roles.groupBy("season_code", F.col("r.role.id").try_cast("int").alias("role_id"))
            .agg(F.count(F.lit(1)).alias("n_entries"), F.count_distinct("r.person.name").alias("n_names"),
                 F.count_distinct("natural_key").alias("n_matches")))


def season_completeness(w: Warehouse) -> DataFrame:
    """Per season code (NULL included): matches landed, played, with referee, added time and events."""
    keys = w.header_with_arrays.select(
        "natural_key",
        F.exists(F.coalesce("comments", F.array()),
                 lambda c: c["match_comment_kind"]["id"].try_cast("int") == feed.ADDED_TIME_COMMENT_KIND)
        .alias("_added"),
        (F.size(F.coalesce("events", F.array())) > 0).alias("_events"),
    ).groupBy("natural_key").agg(F.bool_or("_added").alias("has_added_time"),
                                 F.bool_or("_events").alias("has_events"))
    rows = (w.header_with_arrays.select("natural_key", "season_code", "status", "week", "main_referee")
            .join(keys, "natural_key", "left"))
    return (rows.groupBy("season_code")
            .agg(F.count(F.lit(1)).alias("n_matches"),
                 F.count_if(F.col("status") == feed.PLAYED_STATUS).alias("n_played"),
                 F.count_if(F.col("main_referee").isNotNull()).alias("n_with_referee"),
                 F.count_if(F.col("has_added_time")).alias("n_with_added_time"),
                 F.count_if(F.col("has_events")).alias("n_with_events"),
                 F.count_distinct("week").alias("n_distinct_weeks")))


def feed_cross_check(w: Warehouse) -> DataFrame:
    """Per match key and happening: how often the event feed and the commentary tell of it, and whether they agree."""
    def told(rows: str, kind: str, kinds: tuple[int, ...]) -> str:
        listed = ", ".join(map(str, kinds))
        return f"CAST(sum(coalesce(size(filter({rows}, r -> try_cast(r.{kind}.id AS INT) IN ({listed}))), 0)) AS BIGINT)"

    counts = [F.expr(f"struct('{subject}' AS subject, {told('events', 'match_event_kind', events)} AS n_events, "
                     f"{told('comments', 'match_comment_kind', comments)} AS n_comments)").alias(subject)
              for subject, (events, comments) in feed.TOLD_TWICE.items()]
    return (w.parsed_pages.groupBy("natural_key").agg(*counts)
            .select("natural_key", F.inline(F.array(*feed.TOLD_TWICE)))
            .select("*", (F.col("n_events") == F.col("n_comments")).alias("agrees")))


def duplicate_landings(current: DataFrame) -> DataFrame:
    """Source match ids landed under more than one (source, natural_key), one row per such pair."""
    match_id = F.get_json_object(standard_json(F.col("payload_json")), "$.next_data.props.pageProps.match.id").try_cast("long")
    pairs = (current.where(F.col("payload_json").isNotNull())
             .select(match_id.alias("source_match_id"), "source", "natural_key")
             .where(F.col("source_match_id").isNotNull()).distinct())
    counts = pairs.groupBy("source_match_id").agg(F.count(F.lit(1)).alias("n_keys")).where("n_keys > 1")
    return pairs.join(counts, "source_match_id").select("source_match_id", "source", "natural_key", "n_keys")


def reconcile_cards(w: Warehouse, sheets: DataFrame) -> DataFrame:
    """Per-team cautions and dismissals of played matches against the official match sheets.

    Sides pair on kickoff date and normalised names; differences are flagged
    (match, mismatch, feed_only, sheet_only), never repaired.
    """
    from silbato.functions.text import normalized_name, utc_date

    played = (w.match_header.where((F.col("status") == feed.PLAYED_STATUS) & F.col("home_name").isNotNull()
                                   & F.col("away_name").isNotNull())
              .select(F.col("natural_key"), utc_date(F.col("kickoff")).alias("match_date"), "home_name",
                      "away_name", "home_source_id", "away_source_id"))
    sides = played.select(
        "natural_key", "match_date", "home_name", "away_name",
        F.inline(F.array(
            F.struct(F.col("home_name").alias("team"), surrogate_key("home_source_id").alias("team_id")),
            F.struct(F.col("away_name").alias("team"), surrogate_key("away_source_id").alias("team_id")))))
    ct = F.col("card_type")
    per_team = (w.fact_cards.groupBy("match_id", "team_id")
                .agg(F.count_if(ct.isin(feed.YELLOW, feed.SECOND_YELLOW)).alias("c"),
                     F.count_if(ct.isin(feed.SECOND_YELLOW, feed.STRAIGHT_RED)).alias("d")))
    feed_side = (sides.withColumn("match_id", surrogate_key("natural_key"))
                 .join(per_team, ["match_id", "team_id"], "left")
                 .select("match_date", F.col("home_name").alias("f_home"), F.col("away_name").alias("f_away"),
                         F.col("team").alias("f_team"),
                         F.coalesce("c", F.lit(0)).cast("long").alias("feed_cautions"),
                         F.coalesce("d", F.lit(0)).cast("long").alias("feed_dismissals")))
    sheet_side = (sheets.select("match_date", "home_team", "away_team", "team", "cautions", "dismissals").distinct()
                  .select(F.col("match_date").alias("s_date"), F.col("home_team").alias("s_home"),
                          F.col("away_team").alias("s_away"), F.col("team").alias("s_team"),
                          F.col("cautions").cast("long").alias("sheet_cautions"),
                          F.col("dismissals").cast("long").alias("sheet_dismissals")))
    on = ((feed_side["match_date"] == sheet_side["s_date"])
          & (normalized_name(feed_side["f_home"]) == normalized_name(sheet_side["s_home"]))
          & (normalized_name(feed_side["f_away"]) == normalized_name(sheet_side["s_away"]))
          & (normalized_name(feed_side["f_team"]) == normalized_name(sheet_side["s_team"])))
    paired = feed_side.join(sheet_side, on, "full_outer")
    both = F.col("f_team").isNotNull() & F.col("s_team").isNotNull()
    same = (F.coalesce(F.col("feed_cautions") == F.col("sheet_cautions"), F.lit(False))
            & F.coalesce(F.col("feed_dismissals") == F.col("sheet_dismissals"), F.lit(False)))
    status = (F.when(both & same, "match").when(both, "mismatch")
              .when(F.col("f_team").isNotNull(), "feed_only").otherwise("sheet_only"))
    feed_known = F.col("f_team").isNotNull()
    return paired.select(
        F.when(feed_known, F.col("match_date")).otherwise(F.col("s_date")).alias("match_date"),
        F.when(feed_known, F.col("f_home")).otherwise(F.col("s_home")).alias("home_team"),
        F.when(feed_known, F.col("f_away")).otherwise(F.col("s_away")).alias("away_team"),
        F.when(feed_known, F.col("f_team")).otherwise(F.col("s_team")).alias("team"),
        "feed_cautions", "sheet_cautions", "feed_dismissals", "sheet_dismissals", status.alias("status"))
