"""Reports, serving queries and feed profiles over two small seasons, with all rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from silbato.plans import profiles, quality, reports, serving
from silbato.plans.dimensions import team_name_variants
from silbato.sources.manifest import manifest_rejects, normalize_manifest
from silbato.sources.schemas import MANIFEST_SCHEMA
from tests.test_worked_example import _comment, _event, _named, _page, _warehouse

ADDED = "El cuarto árbitro anuncia 2 minutos de tiempo añadido."


def _match(slug, season, week, day, home, away, officials, events, comments=(), **fields):
    page = _page(slug, home, away, None, events, list(comments))
    page["next_data"]["props"]["pageProps"]["match"].update(
        date=f"{day}T18:00:00+00:00", gameweek={"week": week}, season={"opta_id": season},
        persons_role=[{"person": {"name": name}, "role": {"id": role}} for role, name in officials.items()], **fields)
    return page


def _pages():
    """Made-up matches for the test: a team changes its name, a player has a namesake, one match is still to come."""
    namesake = _event(6, 12, "booking", 1, 76)
    namesake["lineup"]["person"]["name"] = "P1"
    pages = {
        "m1": _match("m1", "2025", 1, "2025-09-01", 1, 2, {5: "Ana", 9: "Vic"}, [
            _event(1, 10, "booking", 1, 10), _event(2, 10, "booking", 2, None, "45+2"), _event(3, 11, "booking", 2, 60),
            _event(4, 15, "var", minute=20, decision="cancelled"), _event(5, 19, "var", minute=61, decision="confirmed")],
            [_comment(6, "Falta de A (Norte)."), _comment(31, ADDED, "FirstHalf")]),
        "m2": _match("m2", "2025", 2, "2025-09-08", 2, 1, {5: "Ana", 9: "Vic"}, [
            namesake, _event(7, 10, "booking", 2, None, "90+4"), _event(8, 17, "var", minute=30, decision="cancelled")]),
        "m3": _match("m3", "2024", 1, "2024-09-01", 1, 3, {5: "Ana", 9: "Leo"}, [
            _event(9, 10, "booking", 3, 15), _event(10, 2, "goal", 2, 50)]),
        "m4": _match("m4", "2025", 2, "2025-09-15", 3, 1, {}, [], status="PreMatch"),
    }
    pages["m2"]["next_data"]["props"]["pageProps"]["match"]["home_team"]["name"] = "Sur CF"
    return pages


@pytest.fixture(scope="module")
def seasons(spark):
    return _warehouse(spark, _pages())


def _rows(w, df):
    """Rows as a set, with source ids, names and season labels in place of keys."""
    labels = {r.season_id: r.label for r in w.dim_seasons.collect()}
    return {tuple(labels.get(v, v) for v in r) for r in _named(w, df)}


def test_totals_of_referees(seasons):
    totals = reports.referee_totals(seasons)
    assert _rows(seasons, reports.cautions_dismissals(totals)) == {
        ("Ana", "2025-26", 2, 4, 2, 2.0, 1.0), ("Ana", "2024-25", 1, 1, 0, 1.0, 0.0)}
    assert _rows(seasons, reports.referee_career_totals(totals, seasons.dim_referees)) == {
        ("Ana", "Ana", 2, 3, 4, 1, 1, 1, 1, 2, 1.33, 0.33, 0.33, 0.33, 0.33, 0.67)}
    assert _rows(seasons, reports.referee_by_matchweek(seasons)) == {
        ("Ana", "2025-26", 1, 1, 2, 1, 0, 0, 1, 1), ("Ana", "2025-26", 2, 1, 1, 0, 1, 0, 0, 1),
        ("Ana", "2024-25", 1, 1, 1, 0, 0, 1, 0, 0)}


def test_video_referees(seasons):
    assert _rows(seasons, reports.video_referee_activity(seasons)) == {("Vic", "2025-26", "Vic", 2, 3, 2, 1)}
    assert _rows(seasons, reports.referee_pairings(seasons)) == {("Ana", "Vic", "2025-26", 2, 2), ("Ana", "Leo", "2024-25", 1, 0)}
    breakdown = reports.review_breakdown(seasons)
    assert _rows(seasons, breakdown) == {
        ("Ana", "2025-26", "gol", 1, 0), ("Ana", "2025-26", "penalti", 1, 0), ("Ana", "2025-26", "tarjeta", 0, 1)}
    served = serving.profile_reviews(breakdown, seasons.dim_seasons, "Ana", "2025-26")
    assert {tuple(r) for r in served.collect()} == {("2025-26", "gol", 1, 0), ("2025-26", "penalti", 1, 0), ("2025-26", "tarjeta", 0, 1)}
    assert serving.profile_reviews(breakdown, seasons.dim_seasons, "Ana", "2024-25").isEmpty()
    assert serving.profile_reviews(breakdown, seasons.dim_seasons, "Vic").isEmpty()


def test_profile_of_one_or_all_seasons(seasons):
    ranking = reports.referee_ranking(seasons)
    assert {(r.season_label, r.matches) for r in serving.referee_profile(ranking, "Ana").collect()} == {("2025-26", 2), ("2024-25", 1)}
    assert [r.matches for r in serving.referee_profile(ranking, "Ana", "2024-25").collect()] == [1]
    assert [tuple(r) for r in serving.referee_names(ranking).collect()] == [(1, "Ana")]


def test_minutes_of_cards(seasons):
    assert _rows(seasons, reports.added_time_cards(seasons)) == {
        ("Ana", "2025-26", "amarilla", 3, 2), ("Ana", "2025-26", "segunda_amarilla", 1, 0),
        ("Ana", "2025-26", "roja_directa", 1, 0), ("Ana", "2024-25", "amarilla", 1, 0)}
    assert _rows(seasons, reports.card_minute_profile(seasons)) == {
        ("2025-26", "amarilla", 1, 1), ("2025-26", "amarilla", 3, 1), ("2025-26", "amarilla", 6, 1),
        ("2025-26", "segunda_amarilla", 4, 1), ("2025-26", "roja_directa", 6, 1), ("2024-25", "amarilla", 1, 1)}


def test_names_of_players_and_teams(seasons):
    assert sorted(r["name"] for r in seasons.dim_players.collect()) == sorted(f"P{i}" for i in range(1, 11) if i != 6)
    first, second, third, last = dt.date(2024, 9, 1), dt.date(2025, 9, 1), dt.date(2025, 9, 8), dt.date(2025, 9, 15)
    assert {tuple(r) for r in team_name_variants(seasons.match_header).collect()} == {
        (1, "Club Norte", first, last, 4), (2, "Atlético Sur", second, second, 1), (2, "Sur CF", third, third, 1),
        (3, "Unión del Norte", first, last, 2)}


def test_feed_profiles(seasons):
    events = {tuple(r) for r in profiles.event_kind_profile(seasons).collect()}
    assert events == {
        ("2025", 10, "k", "booking", 3, 2, 0, 0, 0), ("2025", 11, "k", "booking", 1, 0, 0, 0, 0),
        ("2025", 12, "k", "booking", 1, 0, 0, 0, 0), ("2025", 15, "k", "var", 1, 0, 0, 1, 0),
        ("2025", 17, "k", "var", 1, 0, 0, 1, 0), ("2025", 19, "k", "var", 1, 0, 0, 1, 0),
        ("2024", 10, "k", "booking", 1, 0, 0, 0, 0), ("2024", 2, "k", "goal", 1, 0, 0, 0, 0)}
    assert {tuple(r) for r in profiles.comment_kind_profile(seasons).collect()} == {("2025", 6, 1, 1, 19), ("2025", 31, 1, 0, len(ADDED))}
    assert {tuple(r) for r in profiles.role_name_counts(seasons).collect()} == {
        ("2025", 5, 2, 1, 2), ("2025", 9, 2, 1, 2), ("2024", 5, 1, 1, 1), ("2024", 9, 1, 1, 1)}


def test_completeness_and_missing_fields(seasons):
    assert {tuple(r) for r in profiles.season_completeness(seasons).collect()} == {("2025", 3, 2, 2, 1, 2, 2), ("2024", 1, 1, 1, 0, 1, 1)}
    missing = {r.field: (r.n_rows, r.n_null) for r in profiles.field_null_rates(seasons).collect()}
    assert {k: v for k, v in missing.items() if v[1]} == {"main_referee": (4, 1), "video_referee": (4, 1)}


def test_penalty_of_a_team_that_is_not_playing(seasons):
    rows = quality.penalty_side_check(seasons).select("for_team_id", "against_team_id", "reason")
    assert _named(seasons, rows) == {(2, 1, "not_playing")}


def test_manifest_entries_become_work_items_or_rejects(spark):
    entries = [("weekly", 1, "a-b", "https://x.example/a"), ("weekly", 2, None, "https://x.example/c"),
               ("weekly", 3, "", "https://x.example/d"), ("weekly", 4, "e", None), ("weekly", 5, "f", "")]
    manifest = spark.createDataFrame(entries, MANIFEST_SCHEMA)
    assert {tuple(r) for r in normalize_manifest(manifest).collect()} == {
        ("weekly", 1, "a-b", "https://x.example/a"), ("weekly", 2, "https://x.example/c", "https://x.example/c"),
        ("weekly", 3, "https://x.example/d", "https://x.example/d")}
    assert {tuple(r) for r in manifest_rejects(manifest).collect()} == {
        ("weekly", 4, "e", "missing url"), ("weekly", 5, "f", "missing url")}
