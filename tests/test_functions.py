"""Column functions against brute-force Python versions of the same rules."""

from __future__ import annotations

import re
from fractions import Fraction

from pyspark.sql import functions as F

from silbato.functions import numbers, text
from silbato.plans.reports import exact_median_ratio, minute_band


def _half_away(fr: Fraction) -> float:
    scaled = fr * 100
    whole = scaled.numerator // scaled.denominator
    return (whole + (1 if scaled - whole >= Fraction(1, 2) else 0)) / 100


def test_round_ratio_is_exact(spark):
    pairs = [(n, d) for d in (1, 2, 3, 7, 8, 40, 200, 10001) for n in (0, 1, 5, 50, 201, 999, 12345)]
    pairs += [(1, 8), (201, 200), (50, 10001)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = {(r.n, r.d): r.r for r in df.select("n", "d", numbers.round_ratio("n", "d").alias("r")).collect()}
    for n, d in pairs:
        assert got[(n, d)] == _half_away(Fraction(n, d)), (n, d)
    assert got[(1, 8)] == 0.13 and got[(201, 200)] == 1.01 and got[(50, 10001)] == 0.0


def test_exact_median_matches_brute_force(spark):
    groups = {"a": [(3, 2), (0, 1)], "b": [(1, 3), (2, 3), (5, 7)], "c": [(1, 8)], "d": [(1, 2), (1, 4), (3, 4), (1, 3)]}
    rows = [(g, n, d) for g, vals in groups.items() for n, d in vals]
    df = spark.createDataFrame(rows, "g string, n long, d long")
    got = {r.g: r.m for r in exact_median_ratio(df, "g", "n", "d", "m").collect()}
    for g, vals in groups.items():
        fr = sorted(Fraction(n, d) for n, d in vals)
        k = len(fr)
        med = fr[k // 2] if k % 2 else (fr[k // 2 - 1] + fr[k // 2]) / 2
        assert got[g] == _half_away(med), g


def _pg_contains(name: str, mention: str) -> bool:
    """Reference: case-insensitive LIKE '%mention%' with % and _ wildcards and backslash escapes."""
    out, i = [], 0
    while i < len(mention):
        c = mention[i]
        if c == "\\" and i + 1 < len(mention):
            out.append(re.escape(mention[i + 1]))
            i += 2
            continue
        out.append(".*" if c == "%" else "." if c == "_" else re.escape(c))
        i += 1
    return re.search("".join(out), name.lower(), re.S) is not None


def test_name_contains_follows_ilike_rules(spark):
    cases = [("Club Atlético Sur", "atlético"), ("Club Atlético Sur", "ATLÉTICO"), ("Club Atlético Sur", "Atletico"),
             ("Real Norte", "n_rte"), ("Real Norte", "R%te"), ("Real 50% Norte", "50\\%"), ("Real Norte", "50\\%"),
             ("Unión del Norte", "Norte"), ("Barcelona", "Espanyol de Barcelona"), ("A_B", "A\\_B"),
             ("AxB", "A\\_B"), ("path\\x", "h\\\\x"), ("Norte", "\\N")]
    df = spark.createDataFrame(cases, "name string, mention string")
    got = [r.hit for r in df.select(text.name_contains(F.col("name"), F.col("mention")).alias("hit")).collect()]
    want = [_pg_contains(n.lower(), m.lower()) for n, m in cases]
    assert got == want


def test_mentions_minutes_and_names(spark):
    rows = [("Falta de X (Norte).", "2 minutos de tiempo", "90+7", None, "Atlético de Madrid B"),
            ("Sin paréntesis ()", "Se añade 1 minuto.", "45", "44", "--a b--"),
            ("(  ) y (Sur)", "sin número", None, None, "x" * 200)]
    df = spark.createDataFrame(rows, "c string, a string, clock string, minute string, key string")
    out = df.select(text.paren_mention(F.col("c")).alias("m"), text.added_minutes(F.col("a")).alias("n"),
                    text.event_minute("minute", "clock").alias("min"),
                    text.in_added_time("clock").alias("added"),
                    text.safe_file_name(F.col("key")).alias("f")).collect()
    assert [r.m for r in out] == ["Norte", None, "  "]
    assert [r.n for r in out] == [2, 1, None]
    assert [r["min"] for r in out] == [90, 44, None]
    assert [r.added for r in out] == [True, False, None]
    assert [r.f for r in out] == ["Atl-tico-de-Madrid-B", "a-b", "x" * 150]


def test_minute_band(spark):
    df = spark.createDataFrame([(m,) for m in (None, 0, 1, 15, 16, 45, 46, 90, 95, -3)], "m int")
    got = [r.b for r in df.select(minute_band(F.col("m")).alias("b")).collect()]
    assert got == [None, None, 1, 1, 2, 3, 4, 6, 6, None]


def test_season_label_and_utc_date(spark):
    df = spark.createDataFrame([("2025",), ("2099",), ("x",)], "c string")
    assert [r.l for r in df.select(text.season_label(F.col("c")).alias("l")).collect()] == ["2025-26", "2099-00", None]
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        late = spark.createDataFrame([("2026-01-02T23:30:00+00:00",)], "s string") \
            .select(text.utc_date(F.col("s").cast("timestamp")).alias("d")).first().d
        assert str(late) == "2026-01-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
