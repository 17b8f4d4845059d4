"""A four-match season computed by hand: ranking, team breakdown, summary and timeline."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from silbato.plans import profiles, quality, reports, serving, staging
from silbato.plans.warehouse import Warehouse
from silbato.sources.schemas import MATCH_SHEET_SCHEMA, RAW_SCHEMA

TEAMS = {1: "Club Norte", 2: "Atlético Sur", 3: "Unión del Norte"}


def _team(i):
    return {"id": i, "name": TEAMS[i], "nickname": f"n{i}", "boundname": f"b{i}", "shortname": f"S{i}"}


def _event(eid, kind, collection, team=None, minute=10, clock=None, decision=None):
    e = {"id": eid, "match_event_kind": {"id": kind, "name": "k", "collection": collection},
         "lineup": {"team": {"id": team} if team else None, "person": {"name": f"P{eid}"}},
         "minute": minute, "clock": clock if clock is not None else str(minute), "period": "SecondHalf"}
    if decision:
        e["decision"] = decision
    return e


def _comment(kind, content, period="SecondHalf"):
    return {"match_comment_kind": {"id": kind}, "content": content, "time": 50, "period": period}


def _page(slug, home, away, referee, events, comments):
    roles = [{"person": {"name": referee}, "role": {"id": 5}}] if referee else []
    match = {"id": slug[1:], "slug": slug, "date": "2025-09-01T18:00:00+00:00", "status": "FullTime",
             "gameweek": {"week": 1}, "season": {"opta_id": "2025"},
             "home_team": _team(home), "away_team": _team(away), "persons_role": roles}
    return {"next_data": {"props": {"pageProps": {"match": match, "events": events,
                                                  "data": {"comments": comments}}}}}


# Made-up matches for the test.
PAGES = {
    "m1": _page("m1", 1, 2, "Ana", [
        _event(11, 10, "booking", 1), _event(12, 10, "booking", 2), _event(13, 2, "goal", 1),
        _event(14, 15, "var", decision="cancelled")],
        [_comment(6, "Falta de A (Norte)."), _comment(6, "Falta de B (Norte)."), _comment(6, "Falta de C (Sur)."),
         _comment(31, "El cuarto árbitro anuncia 2 minutos de tiempo añadido.", "FirstHalf"),
         _comment(31, "El cuarto árbitro anuncia 5 minutos de tiempo añadido.", "SecondHalf")]),
    "m2": _page("m2", 2, 3, "Ana", [
        _event(21, 10, "booking"), _event(22, 4, "missedPenalty", 3), _event(23, 19, "var", decision="confirmed")],
        [_comment(6, "Falta sin equipo."),
         _comment(31, "Se juegan 3 minutos de tiempo añadido.", "FirstHalf")]),
    "m3": _page("m3", 3, 1, "Bea", [_event(31, 12, "booking", 1, minute=None, clock="90+4")],
                [_comment(6, "Falta de D (Norte).")]),
    "m4": _page("m4", 1, 3, None, [_event(41, 10, "booking", 3)],
                [_comment(31, "Añadido: 1 minuto.", "FirstHalf"), _comment(31, "Añadido: 4 minutos.", "SecondHalf")]),
}


def _warehouse(spark, pages, source="test.example", day=2):
    t = dt.datetime(2025, 9, day, tzinfo=dt.timezone.utc)
    rows = [(source, k, f"https://{source}/{k}", t, 200, None, json.dumps(p), "next_data", None)
            for k, p in pages.items()]
    return Warehouse.from_raw_log(spark.createDataFrame(rows, RAW_SCHEMA))


@pytest.fixture(scope="module")
def warehouse(spark):
    return _warehouse(spark, PAGES)


def _named(w, rows):
    """Rows as tuples, with the source ids of teams and the names of referees in place of their keys."""
    keys = {r.team_id: r.source_id for r in w.dim_teams.collect()} | {r.referee_id: r.name for r in w.dim_referees.collect()}
    return {tuple(keys.get(v, v) for v in r) for r in rows.collect()}


def test_ranking(warehouse):
    rows = {r["name"]: r for r in reports.referee_ranking(warehouse).collect()}
    ana, bea = rows["Ana"], rows["Bea"]
    assert (ana.matches, ana.total_yellow, ana.rate_yellow, ana.total_straight_red, ana.total_penalties,
            ana.total_fouls, ana.rate_fouls, ana.total_overturned, ana.mean_added_time) == \
        (2, 3, 1.5, 0, 2, 3, 1.5, 1, 5.0)
    assert (bea.matches, bea.total_yellow, bea.rate_yellow, bea.total_straight_red, bea.total_penalties,
            bea.total_fouls, bea.rate_fouls, bea.total_overturned, bea.mean_added_time) == \
        (1, 0, 0.0, 1, 0, 1, 1.0, 0, None)
    assert ana.median_rate_yellow == bea.median_rate_yellow == 0.75
    assert ana.median_rate_fouls == bea.median_rate_fouls == 1.25
    assert ana.season_label == "2025-26"


def test_team_breakdown(spark, warehouse):
    team_ids = {r.source_id: r.team_id for r in warehouse.dim_teams.collect()}
    names = {r.referee_id: r.name for r in warehouse.dim_referees.collect()}
    got = {(names[r.referee_id], [k for k, v in team_ids.items() if v == r.team_id][0]):
           (r.yellow, r.second_yellow, r.straight_red, r.penalties_for, r.penalties_against, r.fouls)
           for r in reports.team_breakdown(warehouse).collect()}
    assert got == {
        ("Ana", 1): (1, 0, 0, 1, 0, 2),
        ("Ana", 2): (1, 0, 0, 0, 2, 1),
        ("Ana", 3): (0, 0, 0, 1, 0, 0),
        ("Bea", 1): (0, 0, 1, 0, 0, 0),
        ("Bea", 3): (0, 0, 0, 0, 0, 1),
    }


def test_summary_and_timeline(warehouse):
    summary = {r.slug: r for r in reports.match_summary(warehouse).collect()}
    assert [summary[k].n_fouls for k in ("m1", "m2", "m3", "m4")] == [3, None, 1, None]
    assert (summary["m2"].first_half, summary["m2"].second_half) == (3, None)
    assert (summary["m4"].first_half, summary["m4"].second_half, summary["m4"].referee_id) == (1, 4, None)
    timeline = reports.event_timeline(warehouse).collect()
    assert len(timeline) == 8
    assert {r.match_id for r in timeline} == {r.match_id for r in warehouse.dim_matches.collect()
                                              if r.slug != "m4"}
    red = [c for c in warehouse.fact_cards.collect() if c.card_type == "roja_directa"][0]
    assert (red.minute, red.in_added_time) == (90, True)


def test_ambiguous_mention_goes_to_home_team(warehouse):
    m3 = [r for r in warehouse.foul_mentions.collect() if r.mention == "Norte" and r.ambiguous]
    assert len(m3) == 1


def test_team_discipline_counts_events_of_teams_that_are_not_playing(spark):
    w = _warehouse(spark, PAGES | {"m5": _page("m5", 1, 2, "Ana", [_event(51, 10, "booking", 3)], [])})
    assert _named(w, reports.team_season_discipline(w).drop("season_id")) == {
        (1, 4, 1, 0, 1, 1, 0, 2), (2, 3, 1, 0, 0, 0, 2, 1), (3, 3, 2, 0, 0, 1, 0, 1)}


def test_team_record(warehouse):
    assert _named(warehouse, reports.referee_team_record(warehouse).drop("season_id")) == {
        ("Ana", 1, 1, 1, 0, 0), ("Ana", 2, 2, 0, 1, 1), ("Ana", 3, 1, 0, 1, 0), ("Bea", 3, 1, 0, 1, 0), ("Bea", 1, 1, 0, 1, 0)}


def test_own_goals_count_for_the_other_side(spark):
    w = _warehouse(spark, {"m1": _page("m1", 1, 2, "Ana", [_event(1, 3, "goal", 1), _event(2, 1, "goal", 3)], [])})
    assert _named(w, reports.referee_team_record(w).drop("season_id")) == {("Ana", 1, 1, 0, 0, 1), ("Ana", 2, 1, 1, 0, 0)}


def test_reviews_revoke_the_nearest_card(spark):
    events = [_event(1, 10, "booking", 1, 30), _event(2, 10, "booking", 2, 32), _event(3, 12, "booking", 2, 50),
              _event(4, 20, "var", minute=31, decision="cancelled"),   # two cards are as near: the lesser event
              _event(5, 20, "var", minute=31, decision="cancelled"),
              _event(6, 20, "var", minute=50, decision="confirmed"),
              _event(7, 19, "var", minute=50, decision="cancelled"),
              _event(8, 20, "var", minute=53, decision="cancelled")]   # no card within two minutes
    w = _warehouse(spark, {"m1": _page("m1", 1, 2, "Ana", events, [])})
    assert _named(w, reports.effective_cards(w).drop("season_id")) == {("Ana", "amarilla", 2, 1, 1), ("Ana", "roja_directa", 1, 0, 1)}


def test_feeds_are_compared_for_every_match(spark, warehouse):
    rows = {(r.natural_key, r.subject): (r.n_events, r.n_comments, r.agrees)
            for r in profiles.feed_cross_check(warehouse).collect()}
    assert len(rows) == 20
    assert {k: v for k, v in rows.items() if v != (0, 0, True)} == {
        ("m1", "yellow"): (2, 0, False), ("m2", "yellow"): (1, 0, False), ("m3", "straight_red"): (1, 0, False),
        ("m4", "yellow"): (1, 0, False)}
    told = _warehouse(spark, {"m1": _page("m1", 1, 2, None, [_event(1, 13, "x"), _event(2, 14, "x")], [_comment(26, "")] * 2)})
    assert ("m1", "substitution", 2, 2, True) in {tuple(r) for r in profiles.feed_cross_check(told).collect()}


def test_figures_outside_sane_ranges(warehouse):
    assert {tuple(r)[1:] for r in quality.check_sane_ranges(warehouse).collect()} == {
        ("m1", "n_fouls", 3, 10, 40), ("m3", "n_fouls", 1, 10, 40)}


def test_dashboard_of_one_season(warehouse):
    ranking = reports.referee_ranking(warehouse)
    rows = {(r.metric, r.name): (r.total, r.rate, r.league_median, r.position_by_rate, r.position_by_total)
            for r in serving.season_dashboard(ranking, "2025-26").collect()}
    assert len(rows) == 12
    assert (rows["yellow", "Ana"], rows["yellow", "Bea"]) == ((3, 1.5, 0.75, 1, 1), (0, 0.0, 0.75, 2, 2))
    assert (rows["straight_red", "Bea"], rows["straight_red", "Ana"]) == ((1, 1.0, None, 1, 1), (0, 0.0, None, 2, 2))
    assert (rows["second_yellow", "Ana"][3:], rows["second_yellow", "Bea"][3:]) == ((1, 1), (2, 2))
    assert serving.season_dashboard(ranking, "2024-25").count() == 0


def test_changes_between_rankings(spark, warehouse):
    before = reports.referee_ranking(_warehouse(spark, {k: PAGES[k] for k in ("m1", "m2")}))
    after = reports.referee_ranking(_warehouse(spark, {k: PAGES[k] for k in ("m2", "m3")}))

    def changes(a, b):
        return {(r.name, r.change, r.previous_matches, r.matches) for r in reports.ranking_changes(a, b).collect()}

    assert changes(before, after) == {("Ana", "changed", 2, 1), ("Bea", "new", None, 1)}
    assert changes(after, before) == {("Ana", "changed", 1, 2), ("Bea", "gone", 1, None)}
    assert changes(after, after) == {("Ana", "same", 1, 1), ("Bea", "same", 1, 1)}


def test_matches_landed_from_two_sites(spark):
    other = {"m1": _page("m1", 1, 2, "Zoe", [_event(11, 10, "booking", 1)], []), "own-key": PAGES["m2"]}
    pages = _warehouse(spark, PAGES).parsed_pages.unionByName(_warehouse(spark, other, "other.example", day=3).parsed_pages)
    officials = {(r.source, r.natural_key): (r.page_main_referee, r.main_referee, r.n_pages, r.conflict)
                 for r in staging.settled_officials(pages).collect()}
    assert officials["test.example", "m1"] == ("Ana", "Zoe", 2, True)
    assert officials["other.example", "m1"] == ("Zoe", "Zoe", 2, True)
    assert officials["test.example", "m4"] == (None, None, 1, False)
    kept = staging.one_page_per_match(pages)
    assert {(r.source, r.natural_key) for r in kept.collect()} == {
        ("other.example", "m1"), ("other.example", "own-key"), ("test.example", "m3"), ("test.example", "m4")}
    ranking = reports.referee_ranking(Warehouse(tables={"parsed_pages": kept})).collect()
    assert {(r["name"], r.matches, r.total_yellow) for r in ranking} == {("Ana", 1, 1), ("Bea", 1, 0), ("Zoe", 1, 1)}


def test_ranking_of_a_week_range_follows_its_matches(spark):
    later = _page("m5", 1, 2, "Ana", [_event(51, 10, "booking", 1)] * 4, [])
    later["next_data"]["props"]["pageProps"]["match"]["gameweek"]["week"] = 11
    w = _warehouse(spark, PAGES | {"m5": later})

    def ranking(first, last):
        rows = reports.referee_ranking(w, reports.match_week_range(w.dim_matches, first, last)).collect()
        return {(r["name"], r.matches, r.total_yellow, r.median_rate_yellow) for r in rows}

    assert ranking(1, 10) == {("Ana", 2, 3, 0.75), ("Bea", 1, 0, 0.75)}
    assert ranking(11, 38) == {("Ana", 1, 4, 4.0)}


def test_profile_by_team_is_ordered_by_name(warehouse):
    rows = serving.profile_by_team(reports.team_breakdown(warehouse), warehouse.dim_seasons, warehouse.dim_teams, "Ana")
    assert [(r.position, r.season_label, r.team_name, r.yellow, r.fouls) for r in sorted(rows.collect())] == [
        (1, "2025-26", "Atlético Sur", 1, 1), (2, "2025-26", "Club Norte", 1, 2), (3, "2025-26", "Unión del Norte", 0, 0)]


def test_cards_reconciled_with_match_sheets(spark, warehouse):
    day, sides = dt.date(2025, 9, 1), ("Club Norte", "Atlético Sur")
    sheets = [(day, *sides, "CLUB NORTE", 1, 0), (day, *sides, " ATLÉTICO  sur", 2, 0),
              (day, *sides, "Atletico Sur", 1, 0), (day, "Otro", "Más", "Otro", 0, 0)]
    columns = ["match_date", "home_team", "away_team", "team", "cautions", "dismissals"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MATCH_SHEET_SCHEMA if f.name in columns)
    rows = profiles.reconcile_cards(warehouse, spark.createDataFrame(sheets, schema)).collect()
    found = {(r.home_team, r.away_team, r.team): (r.feed_cautions, r.sheet_cautions, r.status) for r in rows}
    assert found[(*sides, "Club Norte")] == (1, 1, "match")
    assert found[(*sides, "Atlético Sur")] == (1, 2, "mismatch")
    assert found[(*sides, "Atletico Sur")] == (None, 1, "sheet_only")  # accents tell names apart
    assert found["Otro", "Más", "Otro"] == (None, 0, "sheet_only")
    assert {v[2] for k, v in found.items() if k[:2] != sides and k[0] != "Otro"} == {"feed_only"} and len(found) == 10
