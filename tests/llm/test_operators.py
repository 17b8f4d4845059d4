"""Training-data operators against brute force, on small tables that hold odd rows."""

from __future__ import annotations

import functools
import itertools
import math
import random
import re
import time
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from silbato.llm import (decontamination, html_text, licenses, near_duplicates, packing, pu_quality, quality_rules,
                         sharding, token_counts, url_filter)
from silbato.llm.tokens import Encoder, byte_bpe_model

SCHEMA = "doc_id long, text string, lang string, kept string, shard int"  # the last two clash with results
RNG = random.Random(4)
VOCABULARY = ["".join(RNG.choices("aeioulnrst", k=RNG.randint(2, 8))) for _ in range(400)]


def prose(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up documents: null, empty, blank, repeated and very long ones among ordinary prose."""
    rows = [(i, prose(40 + i, i), "en", "x", 1) for i in range(30)]
    rows += [(100, None, None, None, None), (101, "", "en", "x", 1), (102, " \n ", None, "x", 1), (103, "one", "en", "x", 1),
             (None, prose(50, 77), "en", None, 1), (104, prose(30_000, 78), "de", "x", 1), (5, prose(45, 5), "en", "x", 1)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def labels(spark, rows=()):
    return spark.createDataFrame(list(rows), "doc_id long, quality int, toxic int")


def test_every_operator_takes_odd_and_empty_tables(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, prose(45, 5)), (None, None), (2, "")], "item_id long, text string")
    known = labels(spark, [(i, int(i % 7 > 0), 0) for i in range(30)] + [(None, 1, 0), (3, None, None), (999, 1, 0)])
    for docs in (odd_docs, no_docs):
        n = docs.count()
        assert quality_rules.apply_quality_rules(docs, known).count() == n
        assert quality_rules.apply_quality_rules(docs, labels(spark)).count() == n
        model = pu_quality.fit_quality_model(docs, known)
        scores = [r.s for r in docs.select(pu_quality.quality_score("text", model).alias("s")).collect()]
        assert len(scores) == n and all(0 <= s <= 1 for s in scores)
        assert decontamination.mark_contamination(docs, items).count() == n
        assert decontamination.mark_contamination(docs, items.limit(0)).where("found.n_hit > 0").count() == 0
        assert near_duplicates.near_duplicate_classes(docs).count() == n
        assert sharding.shuffle_to_shards(docs).count() == n
        packed = packing.pack_documents(docs, byte_bpe_model())
        assert packed.where("piece = 0").count() == n
        edited = docs.withColumn("edits", F.lit(None).cast("array<struct<start:int,length:int,new:string>>"))
        assert token_counts.edited_token_counts(edited, byte_bpe_model()).where("n_tokens != n_tokens_after").count() == 0
        assert licenses.scan_licenses(docs.withColumn("path", F.col("doc_id").cast("string"))).count() >= min(n, 1)
        pages = docs.select("doc_id", F.col("text").alias("url"), F.col("text").alias("html"), F.col("lang").alias("host"))
        assert url_filter.filter_urls(pages).count() == n
        assert html_text.extract_articles(pages).where("text is not null").count() == n


def test_packing_is_gapless_whole_and_near_the_bound(spark, odd_docs):
    rows = packing.pack_documents(odd_docs, byte_bpe_model(), size=64).toPandas()
    encoder = Encoder(byte_bpe_model())
    texts = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]).toPandas().set_index("doc_id").text
    for r in rows[rows.doc_id.notna()].itertuples():
        ids = np.append(encoder.encode(texts[r.doc_id]), 2).astype("<u4")
        assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
    ordered = rows.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    assert ordered.groupby("sequence_id").length.sum().max() <= 64
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 64) + 1


def best_fit(lengths: list[int], size: int) -> int:
    """Sequences that plain best-fit decreasing opens."""
    room: list[int] = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, left in enumerate(room) if left >= n]
        if fits:
            room[min(fits, key=lambda i: room[i])] -= n
        else:
            room.append(size - n)
    return len(room)


def test_runs_of_equal_lengths_are_placed_like_single_pieces():
    for seed in range(200):
        rng = random.Random(seed)
        size = rng.choice([7, 16, 50])
        lengths = [rng.randint(1, size) for _ in range(rng.randint(0, 80))]
        histogram = {n: lengths.count(n) for n in set(lengths)}
        runs, used = packing.place_lengths(histogram, size), {}
        for n, count in histogram.items():
            own = runs[runs.length == n].sort_values("first")
            bounds = [*own["first"], count]
            for run, end in zip(own.itertuples(), bounds[1:]):
                for k in range(end - run.first):
                    used.setdefault(run.sequence + k // run.each, []).append((run.offset + k % run.each * n, n))
        for places in used.values():
            places.sort()
            assert [p for p, _ in places] == [0, *itertools.accumulate(n for _, n in places)][:-1]
            assert sum(n for _, n in places) <= size
        assert len(used) == best_fit(lengths, size)


def test_certified_rules_reject_few_good_documents(spark):
    rng = np.random.default_rng(1)
    frame = pd.DataFrame({name: rng.random(4000) for name in quality_rules.RULES})
    frame["label"], frame["proposes"] = (rng.random(4000) < 0.8).astype(int), rng.random(4000) < 0.5
    frame["stratum"] = np.where(np.arange(4000) < 3960, "en", "few")
    frame.loc[frame.label == 0, "symbols_per_word"] += 2
    cutoffs = quality_rules.choose_cutoffs(spark.createDataFrame(frame), 0.05, 0.05)
    assert set(cutoffs) == {"en"}  # forty documents prove nothing
    rejected = (frame[list(quality_rules.RULES)] > cutoffs["en"]).any(axis=1)
    assert rejected[frame.label == 1].mean() < 0.05 and rejected[frame.label == 0].mean() > 0.95


def test_a_rare_language_has_rules_beside_a_large_one(spark):
    rare = F.col("doc_id") % 150 == 0  # 400 of 60,000 made-up documents, a tenth of them junk
    junk = F.col("doc_id") % 1500 == 0
    docs = spark.range(60_000).withColumnRenamed("id", "doc_id").select(
        "doc_id", F.when(rare, "rare").otherwise("large").alias("lang"),
        F.when(junk, "# one # two # six # ten # red # sky # sea # old # new # low # far #")
        .otherwise("one two six ten red sky sea old new low far").alias("text"))
    known = docs.select("doc_id", F.when(junk, 0).otherwise(1).alias("quality"))
    judged = quality_rules.apply_quality_rules(docs, known).where("d.lang = 'rare'")
    assert {(r[0], r[1]): r[2] for r in judged.groupBy(F.col("d.doc_id") % 1500 == 0, "rules.kept").count().collect()} == {
        (True, False): 40, (False, True): 360}


def test_binomial_bound_is_exact():
    assert quality_rules.binomial_upper(0, 100, 0.05) == pytest.approx(1 - 0.05 ** 0.01)
    assert quality_rules.binomial_upper(3, 3, 0.05) == 1.0
    assert quality_rules.binomial_upper(5, 100, 0.05) == pytest.approx(0.1022, abs=1e-3)


def test_quality_scores_and_rules_on_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.01"
    known = spark.read.parquet(f"{tables}/labels.parquet")
    scored = pu_quality.document_quality_scores(spark, tables).join(known, "doc_id").where("held_out")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
    kept = quality_rules.document_quality_rules(spark, tables).join(known, "doc_id").where("quality = 1")
    assert kept.agg(F.avg(F.col("kept").cast("int"))).first()[0] > 0.95


def test_quality_model_knows_words_and_estimates_its_prior(spark):
    rng = random.Random(9)
    good, spam = VOCABULARY[:300], VOCABULARY[300:]  # made-up texts that differ by their words alone
    text = lambda words: " ".join(rng.choices(words, k=rng.randint(40, 80)))
    rows = [(i, text(spam if i % 10 < 3 else good), int(i % 10 >= 3)) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good int")
    trusted = docs.where("good = 1 and doc_id % 4 = 0").select("doc_id", F.lit(1).alias("quality"))  # no text is known as bad
    model = pu_quality.fit_quality_model(docs, trusted)
    assert model.prior == pytest.approx(0.7, abs=0.08)
    found = docs.where(pu_quality.held_out(F.col("doc_id"))).select("good", (pu_quality.quality_score("text", model) >= 0.5).cast("int").alias("p"))
    assert found.agg(F.avg((F.col("good") == F.col("p")).cast("int"))).first()[0] > 0.97


def test_contaminated_words_equal_brute_force(spark):
    words = [f"W{i}" for i in range(60)]
    items = [("a", " ".join(words[:20])), ("b", "short one"), ("c", " ".join(words[5:18])), (None, "lost item")]
    texts = [" ".join(["x", *words[3:19], "y"]), "A short, ONE! here", "Nothing", None, " ".join(words[:12]), "a lost item",
             " ".join(words[:20] + ["z"] + words[5:18])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    bench = spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    expected = []
    for i, text in enumerate(texts):
        own, hit, named = split(text), set(), set()
        for name, item in items:
            item = split(item)
            n = min(13, len(item))
            for a, b in itertools.product(range(len(item) - n + 1), range(len(own) - n + 1)):
                if item[a:a + n] == own[b:b + n]:
                    hit |= set(range(b, b + n))
                    named |= {name} - {None}
        expected.append((i, len(own), len(hit), sorted(named)))
    for block_bytes in (1 << 20, 40):  # sent to the executors, and joined
        found = decontamination.mark_contamination(docs, bench, block_bytes=block_bytes)
        rows = found.select("doc.doc_id", "found.n_words", "found.n_hit", "found.items").orderBy("doc_id").collect()
        assert [tuple(r) for r in rows] == expected
    cut = found.where("doc.doc_id = 1").select(decontamination.without_spans(F.col("doc.text"), F.col("found.spans"))).first()[0]
    assert cut == "A ! here"


def test_benchmarks_of_any_size_give_the_same_marks(spark):
    rng = random.Random(12)
    words = [f"w{i}" for i in range(12)]  # few, so that windows repeat, touch and overlap
    passage = lambda n: " ".join(rng.choices(words, k=n))
    items = [(rng.randrange(25), passage(rng.choice([1, 2, 3, 14, 20]))) for _ in range(40)] + [(1, None), (None, "w1 w2 w3 w4")]
    texts = [". ".join(rng.choice([passage(9), rng.choice(items)[1] or "", "é"]) for _ in range(8)) for _ in range(60)] + [None, "", "w1"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, texts[0]])], "doc_id int, text string, digest string")
    bench = spark.createDataFrame(items, "item_id int, text string")
    sent, joined = ({r.doc.doc_id: r.found for r in decontamination.mark_contamination(docs, bench, block_bytes=n).collect()} for n in (1 << 20, 1))
    assert sent == joined and len(sent) == 64 and any(len(f["items"]) > 3 for f in sent.values())
    assert all(len(set(f["items"])) == len(f["items"]) for f in sent.values())


def edited(text: str, share: float, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("changed" if rng.random() < share else w for w in text.split())


def test_near_copies_are_one_class_and_other_texts_stay_apart(spark):
    rows = [(i, prose(200, 1000 + i)) for i in range(40)]
    rows += [(100 + i, edited(rows[i][1], 0.01, i)) for i in range(20)]
    rows += [(200 + i, edited(rows[30][1], 0.004, i)) for i in range(60)]
    rows += [(300, rows[5][1]), (301, rows[5][1].upper()), (302, None), (303, None), (304, ""), (305, "")]
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    shingles = {i: {tuple(t.lower().split()[k:k + 5]) for k in range(196)} for i, t in rows if t}
    for a, b in itertools.combinations(shingles, 2):
        alike = len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        if alike >= 0.85:
            assert found[a] == found[b], (a, b, alike)
        if alike < 0.2:
            assert found[a] != found[b], (a, b, alike)
    assert found[302] != found[303] and found[304] == found[305] == 304
    named = spark.createDataFrame(rows + rows[:3], "doc_id long, text string").withColumns(
        {name: F.lit(1) for name in ("key", "node", "first_key", "first_node", "rows")})
    kept = near_duplicates.drop_near_duplicates(named).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(found.values()))


def test_pairs_just_above_the_limit_are_found_in_blocks_of_any_size(spark, monkeypatch):
    # Copies of one text with so many changes that about half of all pairs are linked.
    texts = [edited(prose(300, 500 + i // 40), 0.011, i) for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights = near_duplicates.word_weights(docs.select(F.col("text").cast("binary")))
    sets = near_duplicates._sets([t.encode() for t in texts], weights)
    linked = [(a, b) for a, b in itertools.combinations(range(120), 2) if near_duplicates.weighted_jaccard(sets[a], sets[b]) >= 0.9]
    assert 100 < len(linked) < 2000
    found = []
    for size in (near_duplicates.BLOCK_BYTES, 9000):
        monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", size)
        classes = near_duplicates.near_duplicate_classes(docs, similarity=0.9).collect()
        found.append({r.doc_id: r.class_id for r in classes})
    assert found[0] == found[1]
    assert sum(found[0][a] == found[0][b] for a, b in linked) >= 0.98 * len(linked)
    assert len({found[0][i] for i in range(0, 120, 40)}) == 3


def test_weighted_samples_agree_as_often_as_texts_are_alike():
    rng = np.random.default_rng(2)
    keys = np.sort(rng.integers(0, 1 << 63, 300).astype(np.uint64))
    a, b = rng.random(300) + 0.5, rng.random(300) + 0.5
    a[:60], b[240:] = 1e-6, 1e-6
    samples = near_duplicates.Sampler(4000).sample(np.repeat([0, 1], 300), np.tile(keys, 2), np.concatenate([a, b]), 2)
    assert (samples[0] == samples[1]).mean() == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.04)


def test_shards_are_exact_and_do_not_follow_the_input(spark):
    rows = spark.range(10_003).withColumn("same", F.lit("x"))
    dealt = sharding.shuffle_to_shards(rows, shards=7).toPandas()
    sizes = dealt.groupby("shard").slot.agg(["count", "nunique", "min", "max"])
    assert sizes["count"].max() - sizes["count"].min() <= 1 and sizes["count"].sum() == 10_003
    assert (sizes["nunique"] == sizes["count"]).all() and (sizes["max"] == sizes["count"] - 1).all()
    assert abs(dealt.id.corr(dealt.shard)) < 0.05 and abs(dealt.id.corr(dealt.slot)) < 0.05


def test_url_rules_and_learnt_verdicts(spark):
    urls = {"http://www.Example.com/en/a": "www.example.com/en/", "http://m.example.com/en/a?b": "example.com/en/",
            "https://a.net/es/": "net/es/", "https://a.com": None, "https://a.com/": "com/", "no url": None, None: None,
            "x://notexample.com/en/": "com/", "http://b.net/en/x": None}
    rows = [(u, r) for u, r in urls.items()]
    found = url_filter.filter_urls(spark.createDataFrame(rows, "url string, expected string")).select("page.*", "rule", "verdict", "host")
    for r in found.collect():
        assert r.rule == r.expected and r.verdict in ("allow", "block"), r
    labelled = spark.createDataFrame([(f"h{i}.org", f"/{'casino' if i % 2 else 'garden'}/{i}", "block" if i % 2 else "allow")
                                      for i in range(60)], "host string, path string, verdict string")
    new = spark.createDataFrame([("http://q.org/casino/a",), ("http://q.org/garden/a",)], "url string")
    assert [r.verdict for r in url_filter.filter_urls(new, labelled).orderBy("host", "path").collect()] == ["block", "allow"]


def test_url_of_a_million_characters(spark):
    urls = spark.createDataFrame([("http://q.org/" + "garden/" * 150_000,), ("http://q.org/casino",)], "url string")
    labelled = spark.createDataFrame([("a.org", "/garden", "allow"), ("b.org", "/casino", "block")] * 9, "host string, path string, verdict string")
    start = time.time()
    assert [r.verdict for r in url_filter.filter_urls(urls, labelled).orderBy("path").collect()] == ["block", "allow"]
    assert time.time() - start < 60  # work that grows with the square of the length would take hours


def test_main_text_of_made_up_pages(spark):
    page = ("<html><head><title>T</title><script>'</p>'</script></head><body><div class='site-nav'><a href=x>Home</a></div>"
            "<div id=content><h2>Title {0}</h2><p>First &amp; <b>bo</b>ld {0}\n text<p>Second&nbsp;{0}<form>Send</form>"
            "<div class='user comments'><p>Nice {0}!</p></div></div><footer>Imprint</footer></body></html>")
    rows = [(i, "http://h.example/", page.format(f"n{i} " + prose(20, i))) for i in range(4)] + [(9, None, None), (10, "http://h.example/", "")]
    found = {r[0]: r[1] for r in html_text.extract_articles(spark.createDataFrame(rows, "page_id int, url string, html string"))
             .select("page.page_id", "text").collect()}
    for i in range(4):
        own = f"n{i} " + prose(20, i)
        assert found[i] == f"Title {own}\nFirst & bold {own} text\nSecond {own}"
    assert found[9] == found[10] == ""


def texts_of_host(bodies: list[str]) -> list[str]:
    sources = [f"<html><head><title>T</title></head><body>{body}</body></html>" for body in bodies]
    pages = [html_text.parse(html) for html in sources]
    learnt = [html_text.wrapper(page, mark=zlib.crc32(html.encode())) for page, html in zip(pages, sources)]
    whole = functools.reduce(html_text.merge, learnt)
    layout = html_text.unset_asides(whole)
    return [html_text.article_text(page, html_text.article_paths(whole, layout), layout, html_text.template_texts(whole)) for page in pages]


@pytest.mark.parametrize("names", ["page has-sidebar", "content no-comments", "layout sidebar-right"])
@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize("n", [1, 3])
def test_layout_named_after_its_sidebar_keeps_the_article(names, tag, n):
    own = [prose(30, i) for i in range(n)]  # made-up pages
    body = "<div class='{0}'><{1}><p>{2}</p></{1}><div class='sidebar'><p>Also {3}</p></div></div>"
    assert texts_of_host([body.format(names, tag, text, text[:9]) for text in own]) == own


def test_headlines_and_sibling_blocks_are_kept():
    own = [(f"Headline {i}", prose(90, i), prose(5, i + 50)) for i in range(4)]  # made-up pages
    body = "<div id=all><div class=title>{}</div><div class=text><p>{}</p></div><div class=more>{}</div></div><p>Imprint</p>"
    assert texts_of_host([body.format(*parts) for parts in own]) == ["\n".join(parts) for parts in own]


def test_every_marked_article_is_kept():
    own = [(prose(20, i), prose(25, i + 50)) for i in range(3)]  # made-up pages
    body = "<p>Top</p><article class='post featured'>{}</article><article class='post'>{}</article>"
    assert texts_of_host([body.format(*parts) for parts in own]) == ["\n".join(parts) for parts in own]


def test_edited_counts_equal_counting_again():
    encoder, rng = Encoder(byte_bpe_model()), random.Random(3)
    inserts = ["", " ", "\n\n", "x", " two words", "\xa0", " \xa0 ", "'s", prose(600, 9)]
    for n in range(300):
        text = prose(rng.choice([0, 1, 100, 900]), n)
        tree = token_counts.build(text, encoder.count)
        for _ in range(5):
            text, tree, _ = token_counts.apply_edit(text, tree, rng.randrange(len(text) + 3), rng.choice([0, 1, 30, 700]),
                                                    rng.choice(inserts), encoder.count)
            assert tree.tokens == encoder.count(text) and sum(tree.columns()[0]) == len(text)


def test_ids_equal_those_of_the_tokenizers_library():
    from tokenizers import Tokenizer
    texts = ["a  <|endoftext|> b", "x\n\n \n y  ", " don't   b", "a\x1c!! b", "", "é漢字 🙂 1234", prose(300, 1)]
    expected = Tokenizer.from_str(byte_bpe_model()).encode_batch(texts, add_special_tokens=False)
    assert [Encoder(byte_bpe_model()).encode(t).tolist() for t in texts] == [e.ids for e in expected]


def test_licences_come_from_headers_or_the_nearest_directory(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
             ("a/x.py", "code"), ("a/b/c/y.py", None), ("a/b/z.py", "text\n# Licensed under CC BY-NC 4.0.\nmore"), ("top.py", ""),
             ("g/license_manager.py", "Licensed under the Apache License, Version 2.0."), ("g/license-check.py", "Released under the MIT License."),
             ("g/h.py", "code"), ("i/LICENSE-APACHE-2.0.md", "Licensed under the Apache License, Version 2.0."), ("i/j.py", "code"),
             ("d/e.py", "A driving licence is needed to drive this old car through town."), (None, "text")]
    found = {r.path: (r.license, r.found_by) for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", "header"), "a/b/COPYING": ("Apache-2.0", "header"), "a/x.py": ("MIT", "directory"),
                     "a/b/c/y.py": ("Apache-2.0", "directory"), "a/b/z.py": ("CC-BY-NC-4.0", "header"), "top.py": (None, None),
                     "g/license_manager.py": ("Apache-2.0", "header"), "g/license-check.py": ("MIT", "header"), "g/h.py": (None, None),
                     "i/LICENSE-APACHE-2.0.md": ("Apache-2.0", "header"), "i/j.py": ("Apache-2.0", "directory"),
                     "d/e.py": (None, None), None: (None, None)}


def test_license_texts_and_usual_headers_are_told_apart(spark):
    texts, names = licenses._license_texts(), licenses.NAMES
    gnu = {name: licenses._headers(name, names[name][0])[-1] for name in names if "GPL" in name}
    comment = lambda text: "# Copyright (C) 2020 A. Nobody\n#\n# " + "\n# ".join(text.split("\n")) + "\n\nimport os\n"
    files = {f"{name}/LICENSE": (text, name) for name, text in texts.items()}
    files |= {f"{name}/gnu.py": (comment(text), name) for name, text in gnu.items()}
    files |= {f"{name}/spdx.c": (f"// SPDX-License-Identifier: {name}\nint x;", name) for name in names}
    files |= {"bsd.c": ("/*\n * " + texts["BSD-3-Clause"].replace("\n", "\n * ") + "*/\n\nint x;", "BSD-3-Clause"),
              "title.txt": ("GNU GENERAL PUBLIC LICENSE", None), "other.c": ("// SPDX-License-Identifier: Zlib", None),
              "prose.txt": ("The owner of the house gave the permission to use the garden, and the rest of it was for the people "
                            "of the town, who came to it in the summer or in the fall. " * 9, None)}
    rows = licenses.own_licenses(spark.createDataFrame([(k, v[0]) for k, v in files.items()], "path string, text string")).collect()
    found = {r.path: r.license for r in rows}
    assert {k: found.get(k) for k in files} == {k: v[1] for k, v in files.items()}


def test_draws_of_any_size_follow_the_distribution(monkeypatch):
    rng, small = np.random.default_rng(5), (40, 70, 30)
    matrix = sharding.draw_matrix([10**12 - 7, 3, 0, 2 * 10**11], 40, 1)
    assert matrix.sum(axis=1).tolist() == [10**12 - 7, 3, 0, 2 * 10**11] and np.ptp(matrix.sum(axis=0)) <= 1 and matrix.min() >= 0
    monkeypatch.setattr(sharding, "NUMPY_LIMIT", 0)  # the way for large numbers
    found = np.bincount([sharding.hypergeometric(rng, *small) for _ in range(40_000)], minlength=31) / 40_000
    exact = [math.comb(40, k) * math.comb(70, 30 - k) / math.comb(110, 30) for k in range(31)]
    assert np.abs(found - exact).max() < 0.01
    assert {sharding.hypergeometric(rng, 3, 0, 2), sharding.hypergeometric(rng, 0, 5, 2) + 2} == {2}
    large = np.array([sharding.hypergeometric(rng, 3 * 10**11, 7 * 10**11, 10**10) for _ in range(4000)], float)
    deviation = math.sqrt(10**10 * 0.3 * 0.7 * 0.99)
    assert abs(large.mean() - 3 * 10**9) < 0.1 * deviation and large.std() == pytest.approx(deviation, rel=0.06)


def test_deeply_nested_and_unclosed_pages_give_their_text():
    for n in (700, 100_000):
        assert texts_of_host(["<div>" * n + "<p>deep</p>" + "</div>" * n + "<p>last</p>", "<b><div>" * n + "open"]) == ["deep\nlast", "open"]


def test_the_template_decides_what_is_article_text():
    own = [(f"Title {i}", prose(60, i), prose(20, i + 90)) for i in range(5)]  # made-up pages
    body = ("<article><header class='entry-header'><h1>{}</h1></header><p>{} <span class='advert'>Buy now!</span></p>"
            "<div class='box'>Subscribe to our letter</div><section id='related-work'>{}</section></article>")
    assert texts_of_host([body.format(*parts) for parts in own]) == ["\n".join(parts) for parts in own]
    alone = html_text.article_text(html_text.parse(body.format(*own[0])), [[]])  # nothing aligned, so nothing known of the template
    assert alone == "\n".join([*own[0][:2], "Subscribe to our letter", own[0][2]])
    copies = [body.format(*own[0])] * 4
    assert texts_of_host(copies) == [alone] * 4  # equal pages prove nothing


def test_alternating_elements_become_one_repeated_group():
    page = html_text.wrapper(html_text.parse("<div>" + "<h2>a</h2><p>b</p>" * 2000 + "</div>"))
    assert [(n["label"], n["repeated"]) for n in page["inner"][0]["inner"]] == [("h2", True), ("p", True)]
