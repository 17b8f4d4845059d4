"""Data checks find planted faults and stay quiet on clean tables."""

from __future__ import annotations

from silbato import jobs
from silbato.operators import checks
from silbato.plans import quality
from silbato.plans.warehouse import Warehouse


def test_counting_checks_find_planted_faults(spark):
    df = spark.createDataFrame([(1, "a", "x"), (2, None, "x"), (2, "b", None), (None, "b", "y")],
                               "id int, name string, code string")
    outside = checks.values_outside(df, "t", "code", ["x"]).collect()
    assert [(r.value, r.n_rows) for r in outside] == [("y", 1)]
    groups = checks.duplicate_groups(df.select("name"), ["name"]).collect()
    assert {(r.name, r.n_rows) for r in groups} == {("b", 2)}
    nulls_group = checks.duplicate_groups(spark.createDataFrame([(None,), (None,)], "k string"), ["k"]).collect()
    assert [r.n_rows for r in nulls_group] == [2]


def test_declared_checks_find_faults_planted_in_a_warehouse(spark, sf001):
    clean = jobs._warehouse(spark, sf001)
    names = {*quality.NOT_NULL, *quality.UNIQUE} - {"raw_latest"}
    planted = {n: clean.table(n) for n in names}
    card = planted["fact_cards"].limit(1)
    lost = card.selectExpr(*[{"match_id": "'nowhere' AS match_id", "minute": "CAST(NULL AS INT) AS minute"}.get(c, c)
                             for c in card.columns])
    planted["fact_cards"] = planted["fact_cards"].unionByName(lost)
    faulty = Warehouse(clean.current, planted)

    def counts(check, w):
        return {(r.table_name, r.column_name): r.n_failures for r in check(w).collect()}

    for check, column in ((quality.check_not_null, "minute"), (quality.check_unique_ids, "card_id")):
        before, after = counts(check, clean), counts(check, faulty)
        assert after.pop(("fact_cards", column)) == before.pop(("fact_cards", column)) + 1
        if check is quality.check_unique_ids:
            assert after.pop(("fact_cards", "event_id")) == before.pop(("fact_cards", "event_id")) + 1
        assert after == before
    orphans = {tuple(r) for r in quality.check_relationships(faulty).collect()}
    assert orphans - {tuple(r) for r in quality.check_relationships(clean).collect()} == {("fact_cards", "match_id", "nowhere", 1)}


def test_quality_report_covers_every_declared_check(spark, sf001):
    report = jobs.quality_report(spark, sf001).collect()
    declared = sum(len(c) for c in quality.NOT_NULL.values()) + sum(len(c) for c in quality.UNIQUE.values()) \
        + len(quality.ACCEPTED) + len(quality.RELATIONSHIPS) + 2
    assert len(report) == declared
    by_check = {(r.table_name, r.check_name, r.column_name): r.n_failures for r in report}
    assert by_check[("fact_cards", "accepted_values", "card_type")] == 0
    assert all(v >= 0 for v in by_check.values())
