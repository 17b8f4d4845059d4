"""Report properties checked against brute force over the collected facts."""

from __future__ import annotations

import math
from collections import defaultdict

from silbato import jobs
from silbato.plans import reports, serving
from silbato.plans.warehouse import Warehouse
from silbato.sources import tables


def _w(spark, d):
    return Warehouse.from_raw_log(tables.read_table(spark, d, "raw_matches"))


def test_orphan_card_reviews_match_brute_force(spark, sf001):
    w = _w(spark, sf001)
    cards = defaultdict(list)
    for c in w.fact_cards.collect():
        cards[c.match_id].append(c.minute)
    want = sorted((r.review_id, r.match_id, r.minute) for r in w.fact_reviews.collect()
                  if r.subject == "tarjeta" and r.outcome == "modifica"
                  and not any(r.minute is not None and m is not None and abs(m - r.minute) <= 2
                              for m in cards[r.match_id]))
    got = sorted(tuple(r) for r in reports.orphan_card_reviews(w).collect())
    assert got == want


def test_deciles_are_exact_ranks_and_distinct_players_within_error(spark, sf001):
    w = _w(spark, sf001)
    totals = reports.referee_totals(w).collect()
    by_season = defaultdict(list)
    for t in totals:
        by_season[t.season_id].append(t.total_yellow / t.matches)
    got = {(r.season_id, r.decile): r.value for r in reports.approx_rate_quantiles(reports.referee_totals(w)).collect()}
    for season, values in by_season.items():
        values.sort()
        for dec in range(1, 10):
            rank = math.ceil(dec * len(values) / 10)
            assert got[(season, dec)] == values[rank - 1]
    header = {r.natural_key: r.season_code for r in w.match_header.collect()}
    exact = defaultdict(set)
    for e in w.match_events.collect():
        if header.get(e.natural_key) is not None and e.player_name is not None:
            exact[header[e.natural_key]].add(e.player_name)
    for r in reports.approx_distinct_players(w).collect():
        assert abs(r.n_players - len(exact[r.season_code])) <= 0.05 * len(exact[r.season_code])


def test_leaderboard_orders_within_season(spark, sf001):
    ranking = jobs.referee_ranking(spark, sf001)
    rows = serving.leaderboard(ranking, "fouls", "total").collect()
    by_season = defaultdict(list)
    for r in rows:
        by_season[r.season_label].append(r)
    for season_rows in by_season.values():
        season_rows.sort(key=lambda r: r.position)
        assert [r.position for r in season_rows] == list(range(1, len(season_rows) + 1))
        keys = [(-r.total, r.name, r.referee_id) for r in season_rows]
        assert keys == sorted(keys)
    names = [r.name for r in serving.referee_names(ranking).collect()]
    assert names == sorted(set(names), key=lambda s: s.encode())


def test_profile_pages_of_one_season(spark, sf001):
    w = _w(spark, sf001)
    ranking = reports.referee_ranking(w)
    name, season = next((r.name, r.season_label) for r in ranking.collect() if r.total_yellow)
    pages = {"profile": lambda s: serving.referee_profile(ranking, name, s),
             "teams": lambda s: serving.profile_by_team(reports.team_breakdown(w), w.dim_seasons, w.dim_teams, name, s),
             "reviews": lambda s: serving.profile_reviews(reports.review_breakdown(w), w.dim_seasons, name, s)}
    for page, of in pages.items():
        rows = lambda s: sorted(str(r.asDict() | {"position": 0}) for r in of(s).collect())
        everything = [r.asDict() | {"position": 0} for r in of(None).collect()]
        assert rows(season) == sorted(str(r) for r in everything if r["season_label"] == season), page
        assert not of("1900-01").collect()
