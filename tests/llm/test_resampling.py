"""Importance resampling against the same sums and order in plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from silbato.llm import resampling
from silbato.llm.words import ALNUM_TABLE, find_words


def buckets(text: str | None) -> list[int]:
    return [zlib.crc32(w.encode()) % resampling.BUCKETS for w in re.findall(r"[^\W_]+", (text or "").lower())]


def test_ranks_equal_plain_sums_and_a_full_sort(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(50)] + ["straße", "x" * 90]
    texts = {i: " ".join(rng.choices(words, k=rng.randint(15, 60))) for i in range(400)} | {900: None, 901: "", 902: "one"}
    texts |= {500 + i: texts[7] for i in range(40)}  # copies differ by their noise alone
    target = [" ".join(rng.choices(words[:5], k=50)), None, ""]
    own, wanted = Counter(b for t in texts.values() for b in buckets(t)), Counter(b for t in target for b in buckets(t))
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (own.total() + 10_000) / ((own[b] + 1) * (wanted.total() + 10_000))))
            for b in own}
    expected = {}
    for key, text in texts.items():
        share = (int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gain[b] for b in buckets(text))
        expected[key] = [len(buckets(text)), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None]
    able = sorted((k for k in expected if expected[k][0] >= 20), key=lambda k: (-expected[k][2], k))
    for rank, key in enumerate(able[:len(able) // 10], 1):
        expected[key][3] = rank
    docs = spark.createDataFrame([(k, t, 0, "x") for k, t in texts.items()], "doc_id long, text string, rank int, key string")
    bench = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.importance_ranks(docs, bench)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found.collect()} == expected
    drawn = resampling.resample(docs, bench)
    assert drawn.columns == docs.columns and sorted(r.doc_id for r in drawn.collect()) == sorted(able[:len(able) // 10])
    assert resampling.importance_ranks(docs.limit(0), bench).count() == 0


def test_repeated_rows_and_null_keys_are_drawn_like_others(spark):
    text = " ".join(["word"] * 30)
    docs = spark.createDataFrame([(1, text)] * 60 + [(None, text)] * 40, "doc_id long, text string")
    ranks = [r["rank"] for r in resampling.importance_ranks(docs, docs.limit(0), percent=70).collect()]
    assert len(ranks) == 100 and sorted(r for r in ranks if r) == list(range(1, 71))


@pytest.mark.parametrize("n, kinds", [(1, 1), (3000, 1), (3000, 7), (5000, 100_000)])
def test_selected_row_is_that_of_a_full_sort(spark, n, kinds):
    rng = random.Random(n + kinds)
    rows = [(rng.randrange(kinds), rng.choice([None, "a", "B", "é"])) for _ in range(n)]
    frame = spark.createDataFrame(rows, "a int, b string")
    ordered = sorted(rows, key=lambda r: (r[0], (r[1] or "").encode()))
    for k in {1, n // 3 + 1, n}:
        assert tuple(resampling.kth_smallest(frame, k)) == ordered[k - 1]
    assert resampling.kth_smallest(frame, n + 1) is None


def test_ranks_over_many_ranges_have_no_gaps(spark):
    rows = spark.range(20_000).select((F.xxhash64("id") % 1000).alias("a"), "id")
    ranked = resampling.ranked(rows.repartition(13), ["a", "id"]).orderBy("a", "id").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 20_001))


def test_word_checksums():
    texts = ["Abc d", "", "é" * 50, "x" * 63, "x" * 64, "y" * 65, "z" * 5000]
    words = [w.lower() for t in texts for w in t.split()]
    assert resampling.word_crcs(find_words([t.encode() for t in texts], ALNUM_TABLE)).tolist() == [zlib.crc32(w.encode()) for w in words]
