"""Language identification: held-out accuracy, mixed texts, and the best sequence against all sequences."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from silbato.llm import languages


def test_held_out_documents_get_their_language(spark, data_root):
    tables = f"{data_root}/sf0.01"
    known = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = languages.document_languages(spark, tables).join(known, "doc_id").where("held_out and lang is not null")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right > 0.97 and n > 100


SENTENCES = {  # made-up sentences
    "en": "the cat and the dog were in the house when it was raining all over the town",
    "de": "der Hund und die Katze waren im Haus als es in der ganzen Stadt geregnet hat",
    "ru": "кошка и собака были дома когда во всём городе шёл дождь",
    "el": "η γάτα και ο σκύλος ήταν στο σπίτι όταν έβρεχε σε όλη την πόλη",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, text, lang) for i, (lang, text) in enumerate(SENTENCES.items())] + [(9, None, "en"), (10, "sin lengua", None), (11, "", "de")]
    return languages.fit_language_model(spark.createDataFrame(rows, "doc_id int, text string, lang string"))


def test_mixed_texts_are_cut_into_spans(model):
    text = f"{SENTENCES['en']}. {SENTENCES['de']}! 12 {SENTENCES['ru']} - {SENTENCES['en']}".encode()
    spans = model.label([text])["spans"][0]
    assert [s["lang"] for s in spans] == ["en", "de", "ru", "en"]
    assert text[spans[1]["start"]:spans[1]["end"]].decode().startswith(SENTENCES["de"])


def test_odd_texts(spark, model):
    texts = [None, "", " \n", "12 + 3", "漢字かな", "собаки", SENTENCES["en"] * 3000]
    docs = spark.createDataFrame([(t, "x", 1.0) for t in texts], "text string, lang string, score double")
    found = [r.f for r in docs.select(languages.language_of("text", model).alias("f")).collect()]
    assert [f.lang for f in found[:4]] == ["und"] * 4 and all(f.score == 0 and not f.spans for f in found[:4])
    assert found[4].lang in SENTENCES and found[5].lang == "ru" and found[6].lang == "en"
    assert all(0 <= f.score <= 1 for f in found)
    nothing = languages.fit_language_model(docs.select(F.lit(1).alias("doc_id"), "text", "lang").limit(0))
    assert docs.select(languages.language_of("text", nothing).alias("f")).where("f.lang = 'und'").count() == len(texts)


def test_best_sequence_equals_trying_all():
    rng = np.random.default_rng(5)
    for _ in range(150):
        lengths = rng.integers(0, 7, 4)
        scores = -rng.integers(0, 9, (lengths.sum(), 3)) + rng.random((lengths.sum(), 3)) / 100
        bounds = np.concatenate(([0], np.cumsum(lengths)))
        found = languages.best_sequence(scores, bounds, penalty=5.0)
        for a, b in zip(bounds[:-1], bounds[1:]):
            value = lambda s: sum(scores[a + i, x] for i, x in enumerate(s)) - 5.0 * sum(x != y for x, y in zip(s, s[1:]))
            assert value(found[a:b]) == pytest.approx(max(map(value, itertools.product(range(3), repeat=b - a))))
