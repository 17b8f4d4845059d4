"""Jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

`tables_dir` holds `raw_matches`, `match_fetches`, `results_pages`,
`match_manifest`, `match_sheets` and `partner_matches` as Parquet. Jobs that publish something
(a new raw snapshot, a warehouse build, stream state, an export) write it
under the session's shared checkpoint folder and return what they wrote,
read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from silbato.functions.text import utc_date
from silbato.operators.checks import union_all
from silbato.plans import analysis, history, incremental, profiles, quality, raw as raw_plans, reports, serving, staging
from silbato.plans.builds import Builds
from silbato.plans.seasons import SeasonTables
from silbato.plans.warehouse import STAGING, TABLES, Warehouse
from silbato.sources import discovery, export, landing, manifest, tables
from silbato.sources.log import LandingLog, log_state
from silbato.sources.tables import (MATCH_FETCHES, MATCH_MANIFEST, MATCH_SHEETS, PARTNER_MATCHES, RAW_MATCHES,
                                    RESULTS_PAGES)
from silbato.streaming.refresh import RefreshStream
from silbato.streaming.watch import fetch_health, match_watch, overdue_matches
from silbato.workspace import complete_tables, new_run_dir, new_version, state_dir

# Parameters of the scheduled runs and of the profile pages.
WEEKLY_AS_OF = dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc)
WEEKLY_DAYS_BACK = 14
BACKFILL_SEASON = "2025-26"
PROFILE_REFEREE = "Yaiza Lasaberri Ugalllano"
WEEK_RANGE = (1, 10)
ORPHAN_TOLERANCE_MINUTES = 2
DASHBOARD_SEASON = "2025-26"


def _raw(spark, d):
    return tables.read_table(spark, d, RAW_MATCHES)


def _fetches(spark, d):
    return tables.read_table(spark, d, MATCH_FETCHES)


def _results(spark, d):
    return tables.read_table(spark, d, RESULTS_PAGES)


def _latest_results(spark, d) -> DataFrame:
    """The latest good fetch of each results page, parsed and stored once for each state of that table."""
    folder = os.path.join(state_dir(spark, "results", d), log_state(spark, tables.table_path(d, RESULTS_PAGES)))
    if "results" not in complete_tables(spark, folder):
        discovery.latest_results(_results(spark, d)).write.parquet(os.path.join(folder, new_version(), "results"))
    return spark.read.parquet(complete_tables(spark, folder)["results"])


def _builds(spark, d) -> Builds:
    return Builds(spark, state_dir(spark, "warehouse", d), tables.table_path(d, RAW_MATCHES))


def _warehouse(spark, d) -> Warehouse:
    """The stored warehouse of the folder's raw log, built anew only if the log has changed."""
    return _builds(spark, d).current()


def _site_logs(d) -> list[str]:
    return [tables.table_path(d, name) for name in (RAW_MATCHES, PARTNER_MATCHES)]


def _pages_of_both_sites(spark, d) -> DataFrame:
    """Parsed current pages of both sites, stored for each state of their logs."""
    return Builds(spark, state_dir(spark, "sites", d), *_site_logs(d)).current().parsed_pages


def _publish(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# Landing and the raw snapshot -------------------------------------------------------------------

def land_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every fetched response as a raw row, extracting its embedded JSON."""
    return landing.land(_fetches(spark, tables_dir))


def raw_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current raw snapshot: the latest landing per source and natural key."""
    return raw_plans.current_snapshot(_raw(spark, tables_dir))


def _log(spark, d, name: str, *inputs: str) -> LandingLog:
    """A job's lasting log over the folder's raw table; begun anew if that table or one of `inputs` is replaced."""
    start = tables.table_path(d, RAW_MATCHES)
    state = log_state(spark, start, *[tables.table_path(d, i) for i in inputs])
    return LandingLog(spark, os.path.join(state_dir(spark, name, d), state), start)


def _refreshed_log(spark, d) -> LandingLog:
    """The log that keeps every batch of responses ever refreshed from, the present one included."""
    log = _log(spark, d, "log")
    log.append(log_state(spark, tables.table_path(d, MATCH_FETCHES)), _fetches(spark, d))
    return log


def _new_snapshot(spark, name: str, snapshot: DataFrame) -> DataFrame:
    return _publish(snapshot, os.path.join(new_run_dir(spark, name), "snapshot"))


def refresh_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the new fetch batch, append it to the lasting raw log and publish the new snapshot."""
    return _new_snapshot(spark, "refresh_raw", raw_plans.current_snapshot(_refreshed_log(spark, tables_dir).read()))


def refresh_keep_last_good(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As `refresh_raw`, but a failed refetch does not remove what an earlier landing delivered."""
    return _new_snapshot(spark, "refresh_keep_last_good",
                         raw_plans.last_good_snapshot(_refreshed_log(spark, tables_dir).read()))


def daily_refreshes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh once for each day of fetched responses; report what each run added, replaced and left alone."""
    log = _log(spark, tables_dir, "daily_refreshes", MATCH_FETCHES)
    fetches, day = _fetches(spark, tables_dir), utc_date(F.col("fetched_at"))
    for run_date in sorted((r[0] for r in fetches.select(day).distinct().collect()), key=str):
        log.append(str(run_date), fetches.where(day.eqNullSafe(F.lit(run_date))))
    return raw_plans.refresh_history(tables.read_raw(spark, log.start), log.landed())


def reextract_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the JSON of every page in both sites' logs again, into a new log beside them; mark what changes."""
    log = tables.read_raw(spark, *_site_logs(tables_dir))
    return _publish(landing.reextract(log), os.path.join(new_run_dir(spark, "reextract_log"), "log"))


def _work_list_fetches(spark, tables_dir, work_list: DataFrame) -> DataFrame:
    slugs = work_list.select(F.col("slug").alias("natural_key")).where(F.col("natural_key").isNotNull()).distinct()
    return _fetches(spark, tables_dir).join(slugs, "natural_key", "left_semi")


def _capture(spark, tables_dir, name: str, fetches: DataFrame) -> DataFrame:
    """Append the chosen fetches to the job's own log and publish its snapshot."""
    log = _log(spark, tables_dir, name, RESULTS_PAGES)
    log.append(log_state(spark, tables.table_path(tables_dir, MATCH_FETCHES)), fetches)
    return _new_snapshot(spark, name, raw_plans.current_snapshot(log.read()))


def recent_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Played matches of matchweeks dated in the 14 days up to the weekly run."""
    results = _latest_results(spark, tables_dir)
    return discovery.recent_list(discovery.discover_matches(results), discovery.matchweek_calendar(results),
                                 WEEKLY_AS_OF, WEEKLY_DAYS_BACK, only_played=True)


def backfill_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed match of the backfilled season's matchweeks, played or not."""
    results = _latest_results(spark, tables_dir)
    return discovery.backfill_list(discovery.discover_matches(results), discovery.matchweek_calendar(results),
                                   BACKFILL_SEASON, only_played=False)


def weekly_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly run: land only fetches of recently played matches and publish the merged snapshot."""
    fetches = _work_list_fetches(spark, tables_dir, recent_list(spark, tables_dir))
    return _capture(spark, tables_dir, "weekly_capture", fetches)


def season_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill one season: land fetches of every listed match and publish the merged snapshot."""
    fetches = _work_list_fetches(spark, tables_dir, backfill_list(spark, tables_dir))
    return _capture(spark, tables_dir, "season_backfill", fetches)


def export_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the current snapshot as named HTML and JSON documents; returns the exported documents."""
    docs = export.snapshot_documents(raw_latest(spark, tables_dir))
    path = new_run_dir(spark, "export_snapshots")
    export.write_documents(docs, path)
    return (spark.read.schema("natural_key string, file_name string, content string, source string, kind string")
            .json(path).select("source", "natural_key", "file_name", "kind", "content"))


def extract_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embedded JSON of every stored results page and the extraction method that applied."""
    return landing.extract_page_json(_results(spark, tables_dir))


def payload_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level keys (or JSON types) of each extracted blob, counted over current pages."""
    return raw_plans.payload_keys(raw_latest(spark, tables_dir))


def failed_fetch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing outcomes per source over every logged fetch."""
    return raw_plans.failed_fetch_report(_raw(spark, tables_dir))


def refetch_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing history of each raw key."""
    raw = _raw(spark, tables_dir)
    return raw_plans.refetch_history(raw, raw_plans.current_snapshot(raw)).select(
        "source", "natural_key", "n_landings", "n_failures", "n_payloads", "first_fetched_at", "last_fetched_at",
        "last_status")


def vanished_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose latest landing failed after an earlier good one."""
    raw = _raw(spark, tables_dir)
    return raw_plans.vanished_matches(raw, raw_plans.current_snapshot(raw))


def duplicate_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches landed under more than one raw key."""
    return profiles.duplicate_landings(raw_latest(spark, tables_dir))


# History of the landing log ----------------------------------------------------------------------

def _all_landings(spark, d) -> DataFrame:
    """Every landing of the raw log and of the new fetches, which are landed once for each state of both."""
    log = _log(spark, d, "history", MATCH_FETCHES)
    log.append(log_state(spark, tables.table_path(d, MATCH_FETCHES)), _fetches(spark, d))
    return log.read()


def match_history(spark, tables_dir):
    """Periods of each match's status, kickoff and main referee."""
    return history.match_history(_all_landings(spark, tables_dir))


def refetch_changes(spark, tables_dir):
    """Events that each landing of a match page added or removed."""
    return history.refetch_changes(_all_landings(spark, tables_dir))


def page_in_force(spark, tables_dir):
    """The match page that was current when each results page was fetched."""
    return history.page_in_force(_results(spark, tables_dir), _raw(spark, tables_dir))


def refetch_list(spark, tables_dir):
    """Played matches that no current page shows as played: the next capture's work list."""
    return history.refetch_list(discover_matches(spark, tables_dir), _raw(spark, tables_dir),
                                _warehouse(spark, tables_dir).parsed_pages)


def compact_log(spark, tables_dir):
    """Write the log's needed landings as a new table and all others to an archive beside it; returns the former.

    Both are written once for each state of the log, so a stopped run is
    simply repeated.
    """
    raw, builds = _raw(spark, tables_dir), _builds(spark, tables_dir)
    kept = builds.stored("compacted_log", lambda _: history.needed_landings(raw))
    builds.stored("archived_log", lambda _: history.spare_landings(raw, kept))
    return kept


# Discovery and manifests ------------------------------------------------------------------------

def discover_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches listed on the stored matchweek results pages."""
    return discovery.discover_matches(_latest_results(spark, tables_dir))


def matchweek_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matchweek calendar of every competition and season."""
    return discovery.matchweek_calendar(_latest_results(spark, tables_dir))


def normalize_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand-kept match lists as (key, URL) work items."""
    return manifest.normalize_manifest(tables.read_table(spark, tables_dir, MATCH_MANIFEST))


def manifest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest entries without a URL."""
    return manifest.manifest_rejects(tables.read_table(spark, tables_dir, MATCH_MANIFEST))


def settle_officials(spark, tables_dir):
    """Officials of each match settled over the pages of both sites, with conflicts flagged."""
    return staging.settled_officials(_pages_of_both_sites(spark, tables_dir))


# Staging, dimensions and facts ------------------------------------------------------------------

def match_header(spark, tables_dir):
    """Typed match header of every current page."""
    return _warehouse(spark, tables_dir).match_header


def match_officials(spark, tables_dir):
    """Main and video referee of each match."""
    return _warehouse(spark, tables_dir).match_officials


def match_events(spark, tables_dir):
    """One row per typed event."""
    return _warehouse(spark, tables_dir).match_events.drop("_source_minute")


def match_comments(spark, tables_dir):
    """One row per commentary line."""
    return _warehouse(spark, tables_dir).match_comments


def dim_seasons(spark, tables_dir):
    """Season dimension."""
    return _warehouse(spark, tables_dir).dim_seasons


def dim_teams(spark, tables_dir):
    """Team dimension."""
    return _warehouse(spark, tables_dir).dim_teams


def dim_referees(spark, tables_dir):
    """Referee dimension."""
    return _warehouse(spark, tables_dir).dim_referees


def dim_players(spark, tables_dir):
    """Player dimension."""
    return _warehouse(spark, tables_dir).dim_players


def dim_matches(spark, tables_dir):
    """Match dimension."""
    return _warehouse(spark, tables_dir).dim_matches


def team_name_variants(spark, tables_dir):
    """Every full name each source team id has carried."""
    from silbato.plans.dimensions import team_name_variants as variants
    return variants(_warehouse(spark, tables_dir).match_header)


def fact_cards(spark, tables_dir):
    """Card fact."""
    return _warehouse(spark, tables_dir).fact_cards


def fact_penalties(spark, tables_dir):
    """Awarded-penalty fact."""
    return _warehouse(spark, tables_dir).fact_penalties


def fact_reviews(spark, tables_dir):
    """Video-review fact."""
    return _warehouse(spark, tables_dir).fact_reviews


def foul_mentions(spark, tables_dir):
    """Foul commentary lines with the named team resolved."""
    return _warehouse(spark, tables_dir).foul_mentions


def fact_fouls(spark, tables_dir):
    """Resolved fouls per match and team."""
    return _warehouse(spark, tables_dir).fact_fouls


def fact_added_time(spark, tables_dir):
    """Announced added time per half of each match."""
    return _warehouse(spark, tables_dir).fact_added_time


# Reports ----------------------------------------------------------------------------------------

def event_timeline(spark, tables_dir):
    """Cards, penalties and reviews of refereed matches in one shape."""
    return reports.event_timeline(_warehouse(spark, tables_dir))


def match_summary(spark, tables_dir):
    """Per-match summary."""
    return reports.match_summary(_warehouse(spark, tables_dir))


def referee_totals(spark, tables_dir):
    """Per referee and season totals."""
    return reports.referee_totals(_warehouse(spark, tables_dir))


def mean_added_time(spark, tables_dir):
    """Mean announced added time per referee and season."""
    return reports.mean_added_time(_warehouse(spark, tables_dir))


def per_match_rates(spark, tables_dir):
    """Per-match rates of each referee-season."""
    return reports.per_match_rates(reports.referee_totals(_warehouse(spark, tables_dir)))


def league_medians(spark, tables_dir):
    """League medians of the yellow-card and foul rates per season."""
    return reports.league_medians(reports.referee_totals(_warehouse(spark, tables_dir)))


def referee_ranking(spark, tables_dir):
    """The referee ranking."""
    return reports.referee_ranking(_warehouse(spark, tables_dir))


def ranking_week_range(spark, tables_dir):
    """The referee ranking over matchweeks 1 to 10."""
    w = _warehouse(spark, tables_dir)
    return reports.referee_ranking(w, reports.match_week_range(w.dim_matches, *WEEK_RANGE))


def single_count_ranking(spark, tables_dir):
    """The referee ranking over both sites' logs, with each match counted once."""
    pages = _publish(staging.one_page_per_match(_pages_of_both_sites(spark, tables_dir)),
                     os.path.join(new_run_dir(spark, "single_count_ranking"), "parsed_pages"))
    return reports.referee_ranking(Warehouse(tables={"parsed_pages": pages}))


def effective_cards(spark, tables_dir):
    """Cards of each referee that still stand after video review."""
    return reports.effective_cards(_warehouse(spark, tables_dir))


def referee_team_record(spark, tables_dir):
    """How matches of each referee and team ended."""
    return reports.referee_team_record(_warehouse(spark, tables_dir))


def team_breakdown(spark, tables_dir):
    """Per referee, season and team breakdown."""
    return reports.team_breakdown(_warehouse(spark, tables_dir))


def review_breakdown(spark, tables_dir):
    """Per referee, season and subject review outcomes."""
    return reports.review_breakdown(_warehouse(spark, tables_dir))


def cautions_dismissals(spark, tables_dir):
    """Cautions and dismissals per referee and season."""
    return reports.cautions_dismissals(reports.referee_totals(_warehouse(spark, tables_dir)))


def referee_by_matchweek(spark, tables_dir):
    """Referee totals per matchweek."""
    return reports.referee_by_matchweek(_warehouse(spark, tables_dir))


def team_season_discipline(spark, tables_dir):
    """Team discipline per season across all referees."""
    return reports.team_season_discipline(_warehouse(spark, tables_dir))


def video_referee_activity(spark, tables_dir):
    """Reviews per video referee and season."""
    return reports.video_referee_activity(_warehouse(spark, tables_dir))


def added_time_cards(spark, tables_dir):
    """Cards shown in added time per referee, season and type."""
    return reports.added_time_cards(_warehouse(spark, tables_dir))


def card_minute_profile(spark, tables_dir):
    """Cards per season, type and fifteen-minute band."""
    return reports.card_minute_profile(_warehouse(spark, tables_dir))


def referee_career_totals(spark, tables_dir):
    """Each referee's totals and rates over the whole career."""
    w = _warehouse(spark, tables_dir)
    return reports.referee_career_totals(reports.referee_totals(w), w.dim_referees)


def referee_pairings(spark, tables_dir):
    """Main and video referee pairings per season."""
    return reports.referee_pairings(_warehouse(spark, tables_dir))


def orphan_card_reviews(spark, tables_dir):
    """Overturned card reviews with no card near that minute."""
    return reports.orphan_card_reviews(_warehouse(spark, tables_dir), ORPHAN_TOLERANCE_MINUTES)


def cards_by_score(spark, tables_dir):
    """Cards shown to leading, level and trailing teams, per referee and season."""
    return analysis.cards_by_score(_warehouse(spark, tables_dir))


def discipline_subtotals(spark, tables_dir):
    """Cards and carded players with subtotals by season, referee and team."""
    return analysis.discipline_subtotals(_warehouse(spark, tables_dir))


def double_bookings(spark, tables_dir):
    """Officials named for two matches at once, over both sites."""
    return analysis.double_bookings(staging.one_page_per_match(_pages_of_both_sites(spark, tables_dir)))


def players_by_season_span(spark, tables_dir):
    """Estimated different players over every span of seasons, from one stored sketch for each season."""
    return analysis.players_by_season_span(_builds(spark, tables_dir).stored("player_sketches", analysis.player_sketches))


def approx_rate_quantiles(spark, tables_dir):
    """Deciles of per-match yellow-card rates per season, from a quantile sketch."""
    return reports.approx_rate_quantiles(reports.referee_totals(_warehouse(spark, tables_dir)))


def approx_distinct_players(spark, tables_dir):
    """Estimated distinct players per season."""
    return reports.approx_distinct_players(_warehouse(spark, tables_dir))


# Serving ----------------------------------------------------------------------------------------

def leaderboard(spark, tables_dir):
    """Ranking page: referees ordered by yellow-card rate within each season."""
    return serving.leaderboard(reports.referee_ranking(_warehouse(spark, tables_dir)), "yellow", "rate")


def season_dashboard(spark, tables_dir):
    """Ranking page of one season: all six metrics with positions."""
    return serving.season_dashboard(reports.referee_ranking(_warehouse(spark, tables_dir)), DASHBOARD_SEASON)


def referee_profile(spark, tables_dir):
    """Profile page of one referee."""
    return serving.referee_profile(reports.referee_ranking(_warehouse(spark, tables_dir)), PROFILE_REFEREE)


def referee_names(spark, tables_dir):
    """Referee names offered for profile selection."""
    return serving.referee_names(reports.referee_ranking(_warehouse(spark, tables_dir)))


def profile_by_team(spark, tables_dir):
    """One referee's team breakdown with names."""
    w = _warehouse(spark, tables_dir)
    return serving.profile_by_team(reports.team_breakdown(w), w.dim_seasons, w.dim_teams, PROFILE_REFEREE)


def profile_reviews(spark, tables_dir):
    """One referee's video reviews by subject and season."""
    w = _warehouse(spark, tables_dir)
    return serving.profile_reviews(reports.review_breakdown(w), w.dim_seasons, PROFILE_REFEREE)


def publish_profiles(spark, tables_dir):
    """Every referee's profile pages, stored by season; earlier publications stay until the new one is complete."""
    def pages(w: Warehouse) -> DataFrame:
        figures = analysis.profile_pages(reports.referee_ranking(w), reports.team_breakdown(w), reports.review_breakdown(w))
        return figures.withColumn("season", F.col("season_id"))

    return _builds(spark, tables_dir).stored("profile_pages", pages, "season").drop("season")


# Checks and profiles ----------------------------------------------------------------------------

def check_not_null(spark, tables_dir):
    """Declared not-null checks."""
    return quality.check_not_null(_warehouse(spark, tables_dir))


def check_unique_ids(spark, tables_dir):
    """Declared uniqueness checks."""
    return quality.check_unique_ids(_warehouse(spark, tables_dir))


def check_accepted_values(spark, tables_dir):
    """Coded values outside their accepted sets."""
    return quality.check_accepted_values(_warehouse(spark, tables_dir))


def check_relationships(spark, tables_dir):
    """Foreign keys with no parent."""
    return quality.check_relationships(_warehouse(spark, tables_dir))


def check_match_natural_key(spark, tables_dir):
    """Matches sharing season, week and teams."""
    return quality.check_match_natural_key(_warehouse(spark, tables_dir))


def check_fouls_key(spark, tables_dir):
    """Duplicated (match, team) rows in the foul fact."""
    return quality.check_fouls_key(_warehouse(spark, tables_dir))


def penalty_side_check(spark, tables_dir):
    """Penalties with an impossible side."""
    return quality.penalty_side_check(_warehouse(spark, tables_dir))


def check_sane_ranges(spark, tables_dir):
    """Match figures outside sane bounds."""
    return quality.check_sane_ranges(_warehouse(spark, tables_dir))


def feed_cross_check(spark, tables_dir):
    """Event feed against commentary: counts of the same happenings."""
    return profiles.feed_cross_check(_warehouse(spark, tables_dir))


def quality_report(spark, tables_dir):
    """All declared checks in one report: one aggregation per check family over the staged warehouse."""
    return quality.quality_report(_warehouse(spark, tables_dir))


def season_completeness(spark, tables_dir):
    """Completeness per season."""
    return profiles.season_completeness(_warehouse(spark, tables_dir))


def event_kind_profile(spark, tables_dir):
    """Event feed profile per season and kind."""
    return profiles.event_kind_profile(_warehouse(spark, tables_dir))


def comment_kind_profile(spark, tables_dir):
    """Commentary feed profile per season and kind."""
    return profiles.comment_kind_profile(_warehouse(spark, tables_dir))


def field_null_rates(spark, tables_dir):
    """Missing header fields and official roles."""
    return profiles.field_null_rates(_warehouse(spark, tables_dir))


def role_name_counts(spark, tables_dir):
    """Distinct people per official role and season."""
    return profiles.role_name_counts(_warehouse(spark, tables_dir))


def reconcile_cards(spark, tables_dir):
    """Per-team cautions and dismissals reconciled with the official match sheets, written as a table."""
    w = _warehouse(spark, tables_dir)
    flags = profiles.reconcile_cards(w, tables.read_table(spark, tables_dir, MATCH_SHEETS))
    return _publish(flags, os.path.join(new_run_dir(spark, "reconcile_cards"), "flags"))


# Whole-pipeline jobs ----------------------------------------------------------------------------

def build_warehouse(spark, tables_dir):
    """Full rebuild from the raw log: publish staging, dimensions, facts and reports, which later jobs then read.

    Each is also a temporary view of the session, under its name. Returns one
    row per published table with its kind, path and row count.
    """
    builds = _builds(spark, tables_dir)
    root = builds.new_run()
    built = builds.derived(root).publish(spark, root)
    published = {name: ("table", built.table(name)) for name in built.published}
    for report in (reports.referee_ranking, reports.team_breakdown, reports.review_breakdown, reports.match_summary,
                   reports.event_timeline):
        published[report.__name__] = ("report", _publish(report(built), os.path.join(root, report.__name__)))
    for name, (_, df) in published.items():
        df.createOrReplaceTempView(name)
    return union_all(df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), F.lit(kind).alias("kind"), F.lit(os.path.join(root, name)).alias("path"), "n_rows")
        for name, (kind, df) in published.items())


def weekly_publication(spark, tables_dir):
    """Publish the refreshed warehouse beside the previous one and report what changed for each referee.

    Dimensions and facts of both builds are stored tables. Once both are
    written in full, the session's views take the names of the current
    build's tables, and those of the previous build start with `previous_`.
    """
    builds = {"previous_": _builds(spark, tables_dir).complete(), "": _refreshed_builds(spark, tables_dir).complete()}
    rankings = {prefix: reports.referee_ranking(w) for prefix, w in builds.items()}
    for prefix, w in builds.items():
        for name in STAGING + TABLES:
            w.table(name).createOrReplaceTempView(prefix + name)
        rankings[prefix].createOrReplaceTempView(prefix + "referee_ranking")
    return reports.ranking_changes(rankings["previous_"], rankings[""])


# Streaming and incremental jobs -----------------------------------------------------------------

def stream_refresh_raw(spark, tables_dir):
    """Land responses as they stream in; returns the snapshot published after the last of them."""
    stream = RefreshStream(spark, _log(spark, tables_dir, "stream_refresh_raw").root,
                           tables.table_path(tables_dir, RAW_MATCHES), lambda log: raw_plans.current_snapshot(log.read()))
    return stream.run(tables.table_path(tables_dir, MATCH_FETCHES))


def stream_referee_ranking(spark, tables_dir):
    """Revise the referee ranking after each batch of streamed responses; returns the final one.

    A batch derives anew only the facts of the seasons that it touches; the
    ranking is then rolled up from the stored facts.
    """
    known = _warehouse(spark, tables_dir).parsed_pages
    root = _log(spark, tables_dir, "stream_referee_ranking").root

    def ranking(log: LandingLog) -> DataFrame:
        def pages() -> DataFrame:
            landed = log.landed()
            fresh = _publish(incremental.landed_pages(tables.read_raw(spark, log.start), landed),
                             os.path.join(new_run_dir(spark, "stream_referee_ranking"), "parsed_pages"))
            return incremental.refreshed_pages(known, landed, fresh)

        seasons = SeasonTables(spark, os.path.join(root, "seasons"))
        seasons.follow(log, known, pages)
        return reports.referee_ranking(seasons.warehouse())

    stream = RefreshStream(spark, root, tables.table_path(tables_dir, RAW_MATCHES), ranking, every_batch=True)
    return stream.run(tables.table_path(tables_dir, MATCH_FETCHES))


def stream_fetch_health(spark, tables_dir):
    """Hourly health of fetching, followed as responses stream in."""
    watch = fetch_health(spark, state_dir(spark, "stream_fetch_health", tables_dir))
    return watch.run(tables.table_path(tables_dir, MATCH_FETCHES)).drop("newest")


def stream_overdue_matches(spark, tables_dir):
    """Matches whose final page has not come in time, watched as responses stream in on top of the raw log."""
    watch = match_watch(spark, _log(spark, tables_dir, "stream_overdue_matches").root, _raw(spark, tables_dir))
    return overdue_matches(watch.run(tables.table_path(tables_dir, MATCH_FETCHES)))


def _refreshed_builds(spark, d) -> Builds:
    """Builds of the refreshed log, begun with the stored pages of the log before; only landed keys are parsed."""
    log = _refreshed_log(spark, d)
    landed = log.landed()
    builds = Builds(spark, state_dir(spark, "refreshed", d), *log.paths)
    builds.begin_with(incremental.refreshed_pages(
        _warehouse(spark, d).parsed_pages, landed, incremental.landed_pages(tables.read_raw(spark, log.start), landed)))
    return builds


def _season_tables(spark, d) -> SeasonTables:
    """The folder's tables by season, brought up to the refreshed log; only seasons that landings touched are derived anew."""
    log = _refreshed_log(spark, d)
    seasons = SeasonTables(spark, os.path.join(state_dir(spark, "seasons", d), os.path.basename(log.root)))
    seasons.follow(log, _warehouse(spark, d).parsed_pages, lambda: _refreshed_builds(spark, d).current().parsed_pages)
    return seasons


def incremental_rebuild(spark, tables_dir):
    """Bring the stored warehouse up to the refreshed log, replacing only the seasons that the new landings touch.

    Only pages of keys that were landed again are parsed. Returns (table_name,
    n_rows) for every dimension, fact and report, plus the number of keys
    whose page was parsed again and of seasons replaced by the last run.
    """
    seasons = _season_tables(spark, tables_dir)
    w = seasons.warehouse()
    frames = {name: w.table(name) for name in TABLES}
    for report in (reports.referee_ranking, reports.team_breakdown, reports.review_breakdown):
        frames[report.__name__] = report(w)
    frames["pages_parsed_again"] = _refreshed_log(spark, tables_dir).landed().select(*raw_plans.RAW_KEY).distinct()
    replaced = [(s,) for s, version in seasons.versions.items() if version == seasons.latest]
    frames["seasons_replaced"] = spark.createDataFrame(replaced, "season string")
    return union_all(df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("table_name"), "n_rows")
                     for n, df in frames.items())
