"""Scores at cards, subtotals, clashing appointments and player sketches, worked out by hand or from collected rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import combinations

from silbato import jobs
from tests.test_worked_example import  _warehouse


def test_players_over_spans_are_within_five_percent(spark, data_root):
    tables = f"{data_root}/sf0.1"
    w = jobs._warehouse(spark, tables)
    season = {(r.natural_key, r.season_code) for r in w.match_header.collect() if r.season_code}
    names, by_key = defaultdict(set), defaultdict(set)
    for key, code in season:
        by_key[key].add(code)
    for e in w.match_events.where("player_name is not null").collect():
        for code in by_key[e.natural_key]:
            names[code].add(e.player_name)
    found = {(r.first_season, r.last_season): r for r in jobs.players_by_season_span(spark, tables).collect()}
    assert set(found) == {(a, b) for a in names for b in names if a <= b}
    for (a, b), r in found.items():
        span = [names[s] for s in names if a <= s <= b]
        assert r.n_seasons == len(span) and abs(r.n_players - len(set.union(*span))) <= 0.05 * len(set.union(*span))


def test_published_pages_hold_every_figure_of_the_reports(spark, sf001):
    found = {tuple(r)[:5]: r.value for r in jobs.publish_profiles(spark, sf001).collect()}
    ranking, teams = jobs.referee_ranking(spark, sf001).collect(), jobs.team_breakdown(spark, sf001).where("season_id is not null").collect()
    reviews = jobs.review_breakdown(spark, sf001).where("season_id is not null").collect()
    assert len(found) == 14 * len(ranking) + 6 * len(teams) + 2 * len(reviews)
    for r in ranking:
        assert found[r.referee_id, r.season_id, "totals", None, "rate_fouls"] == r.rate_fouls
    for r in teams:
        assert found[r.referee_id, r.season_id, "teams", r.team_id, "penalties_against"] == r.penalties_against
