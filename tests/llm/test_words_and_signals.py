"""Word hashing and surface signals against plain Python."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import given, settings, strategies as st

from silbato.llm import words
from silbato.llm.signals import text_signals

texts = st.lists(st.one_of(st.none(), st.text(st.sampled_from("ab A!#|é\n\t\x1c\xa0"), max_size=60)), max_size=6)


def counted(text: str | None) -> tuple:
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(found[i:i + 5]) for i in range(len(found) - 4))
    repeated = {i + k for i in range(len(found) - 4) if windows[tuple(found[i:i + 5])] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), sum(a == b for a, b in zip(found, found[1:])))


@settings(deadline=None, max_examples=200)
@given(texts)
def test_signals_equal_plain_counts(given_texts):
    found = text_signals([None if t is None else t.encode() for t in given_texts])
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stutters")
    for i, text in enumerate(given_texts):
        assert tuple(int(found[n][i]) for n in names) == counted(text)


@settings(deadline=None)
@given(texts, st.integers(1, 4))
def test_equal_windows_have_equal_hashes(given_texts, size):
    w = words.find_words([None if t is None else t.encode() for t in given_texts], words.SPACE_TABLE)
    hashes, first = words.windows(w.hashes(), w.bounds, size)
    plain = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in given_texts]
    expected = [tuple(own[i:i + size]) for own in plain for i in range(len(own) - size + 1)]
    assert len(first) == len(expected)
    assert len(set(hashes.tolist())) == len(set(expected)) == len(set(zip(hashes.tolist(), expected)))


def test_slices_keep_every_text_in_order():
    given_texts = [b"a" * n for n in (5, 0, 30, 2, 2)] + [None]
    parts = list(words.slices(given_texts, limit=6))
    assert [t for part in parts for t in part] == given_texts
    assert all(len(part) == 1 or sum(len(t or b"") for t in part) <= 6 for part in parts)
    assert words.by_slice([], lambda t: {}) == {}
