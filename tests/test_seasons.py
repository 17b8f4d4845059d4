"""Tables by season: a changed match rewrites its own season, and the result equals a full build."""

from __future__ import annotations

import copy
import json
import tempfile

import pytest

from silbato.plans.seasons import SeasonTables
from silbato.plans.warehouse import TABLES
from tests.compare import rows_of_spark
from tests.test_worked_example import PAGES, TEAMS, _event, _warehouse


def _season(page, code, **match):
    page = json.loads(json.dumps(page))
    page["next_data"]["props"]["pageProps"]["match"] |= {"season": {"opta_id": code}, **match}
    return page


BEFORE = PAGES | {f"old{k}": _season(p, "2019") for k, p in PAGES.items()} | {f"mid{k}": _season(p, "2022") for k, p in PAGES.items()}


def _changed(**pages):
    return copy.deepcopy(BEFORE) | pages


NEW_TEAM = {"id": 9, "name": "Nuevo", "nickname": "n", "boundname": "b", "shortname": "s"}
STRANGER = _season(PAGES["m1"], "2022")
STRANGER["next_data"]["props"]["pageProps"]["events"].append(_event(99, 10, "booking", 9))  # a team that no page lists


RENAMED = _season(PAGES["m1"], "2025", home_team=NEW_TEAM | {"id": 1, "name": TEAMS[1] + " Sur"})


@pytest.fixture(scope="module")
def stored(spark):
    tables = SeasonTables(spark, tempfile.mkdtemp(prefix="seasons-"))
    tables.replace(_warehouse(spark, _changed(midm1=STRANGER)).parsed_pages)
    return tables


@pytest.mark.parametrize("after, keys, seasons", [
    ({"oldm3": _season(PAGES["m1"], "2019")}, ["oldm3"], ["2019"]),                                    # other events
    ({"m1": _season(PAGES["m1"], "2022")}, ["m1"], ["2022", "2025"]),                                  # moved to another season
    ({"m5": _season(PAGES["m2"], None)}, ["m5"], ["unknown"]),
    ({"m6": _season(PAGES["m1"], "2025", home_team=NEW_TEAM)}, ["m6"], ["2022", "2025"]),              # the stranger is known now
    ({"m1": RENAMED}, ["m1"], ["2019", "2022", "2025"]),                                               # a rename counts everywhere
])
def test_seasons_that_a_landing_touches(spark, stored, after, keys, seasons):
    pages = _warehouse(spark, _changed(midm1=STRANGER, **after)).parsed_pages
    assert stored.affected(pages, spark.createDataFrame([(k,) for k in keys], "natural_key string")) == seasons


def test_replaced_seasons_equal_a_full_build_and_others_stay(spark, stored):
    after = {k: p for k, p in _changed(midm1=STRANGER, m6=_season(PAGES["m1"], "2022", home_team=NEW_TEAM)).items() if k[0] != "m" or k in
             ("midm1", "midm2", "midm3", "midm4", "m6")}  # season 2025 loses all its matches
    new, first = _warehouse(spark, after), dict(stored.versions)
    keys = spark.createDataFrame([(k,) for k in ("m1", "m2", "m3", "m4", "m6")], "natural_key string")
    seasons = stored.affected(new.parsed_pages, keys)
    assert seasons == ["2022", "2025"]
    stored.replace(new.parsed_pages, seasons, ["batch"])
    again = SeasonTables(spark, stored.root)
    assert again.included == {"batch"} and set(again.versions) == {"2019", "2022"} and again.versions["2019"] == first["2019"]
    for name in TABLES:
        assert rows_of_spark(again.warehouse().table(name)) == rows_of_spark(new.table(name)), name
