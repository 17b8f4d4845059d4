"""Spelling variants against a search through every possible edit."""

from __future__ import annotations

import random

from silbato.llm import spelling


def edits(word: str, letters: str) -> set[str]:
    places = range(len(word) + 1)
    return ({word[:i] + word[i + 1:] for i in places[:-1]} | {word[:i] + c + word[i + 1:] for i in places[:-1] for c in letters}
            | {word[:i] + c + word[i:] for i in places for c in letters}) - {word}


def test_groups_equal_a_search_through_all_edits(spark):
    rng = random.Random(8)
    counts = {"".join(rng.choices("abeéñ", k=rng.randint(4, 7))): rng.choice([1, 2, 3, 4, 7, 9, 20, 41]) for _ in range(900)}  # made up
    rows = [(word,) for word, n in counts.items() for _ in range(n)] + [(None,), ("",)] * 5
    known = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: sorted(edits(word, "abeéñ") & known.keys(), key=lambda w: (-known[w], w)) for word in known}
    form = {word: next((w for w in near[word][:1] if known[w] >= 2 * known[word]), None) for word in known}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    found = spelling.spelling_groups(spark.createDataFrame(rows, "word string")).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == {
        word: (form[word], root(word), n, len(near[word]), known.get(form[word])) for word, n in known.items()}
    assert len(found) == len(known) > 300 and max(len(near[w]) for w in known) > 3


def test_runs_of_letters_in_odd_texts(spark):
    texts = [(1, "Été ÉTÉ x1y don't"), (2, None), (3, ""), (4, "12 漢字"), (1, "again" * 20_000), (None, "Free")]
    docs = spark.createDataFrame([(*t, "clash", 1) for t in texts], "doc_id long, text string, word string, key int")
    assert sorted(r.word for r in spelling.letter_runs(docs).collect()) == sorted(
        ["Été", "ÉtÉ", "x", "y", "don", "t", "again" * 20_000, "free"])
    assert spelling.spelling_groups(spelling.letter_runs(docs.limit(0))).count() == 0


def test_neighbourhoods_are_not_broadcast(spark):
    vocabulary = spark.sql("SELECT * FROM VALUES ('maison', 9L), ('maisons', 3L), ('jardin', 4L) AS t(word, n)")
    pairs = spelling.near_pairs(vocabulary)
    assert [{r.a, r.b} for r in pairs.collect()] == [{"maison", "maisons"}]
    assert "Broadcast" not in pairs._jdf.queryExecution().toString()
