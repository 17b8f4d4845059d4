"""Surface signals of texts: sizes, symbols, repetition and how characters follow each other."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from silbato.llm.words import SPACE_TABLE, by_slice, find_words, mix, windows

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]


def _own_keys(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    return mix(hashes ^ mix(owner.astype(np.uint64) + np.uint64(1)))


def _text_signals(texts: Sequence[bytes | None]) -> dict[str, np.ndarray]:
    w = find_words(texts, SPACE_TABLE)
    n = len(texts)
    hashes = w.hashes()
    symbol = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))

    keys, first = windows(hashes, w.bounds, REPEAT_WINDOW)
    owner = np.searchsorted(w.bounds, first, side="right") - 1
    _, group, size = np.unique(_own_keys(keys, owner), return_inverse=True, return_counts=True)
    again = first[size[group] > 1] if len(first) else first
    cover = np.zeros(len(hashes) + REPEAT_WINDOW + 1, np.int64)
    cover[again] += 1
    cover[again + REPEAT_WINDOW] -= 1
    repeated = np.cumsum(cover)[:len(hashes)] > 0

    word_owner = np.repeat(np.arange(n), w.counts)
    stutter = np.flatnonzero((hashes[1:] == hashes[:-1]) & (word_owner[1:] == word_owner[:-1]))

    raw = np.frombuffer(b"\0".join([*(t or b"" for t in texts), b""]), np.uint8)
    breaks = np.union1d(np.flatnonzero(raw == 10), w.texts[1:] - 1)
    starts = np.concatenate(([0], breaks[:-1] + 1)).astype(np.int64)
    held = np.searchsorted(w.starts, breaks) > np.searchsorted(w.starts, starts)
    starts, ends = starts[held], breaks[held]
    lines = _own_keys(w.hash_spans(starts, ends), np.searchsorted(w.texts, starts, side="right") - 1)
    earliest = np.zeros(len(lines), bool)
    earliest[np.unique(lines, return_index=True)[1]] = True

    return {
        "n_words": w.counts.astype(np.int64),
        "word_chars": _per_text((w.data != 0) & ((w.data & 0xC0) != 0x80), w.texts),
        "n_symbols": _per_text(symbol[w.data], w.texts),
        "n_dup_lines": np.bincount(np.searchsorted(w.texts, starts[~earliest], side="right") - 1, minlength=n),
        "n_repeat_words": np.bincount(word_owner[repeated], minlength=n),
        "n_stutters": np.bincount(word_owner[stutter], minlength=n),
        "n_upper": _per_text((w.data >= 65) & (w.data <= 90), w.texts),
        "n_marks": _per_text(np.isin(w.data, np.frombuffer(b"!?", np.uint8)), w.texts),
    }


def text_signals(texts: Sequence[bytes | None]) -> dict[str, np.ndarray]:
    """Counts for each text (None counts as empty).

    Words are runs of anything but ASCII white space. `word_chars` is their
    length in code points, `n_dup_lines` the lines with a word that equal an
    earlier line, `n_repeat_words` the words inside five-word windows that the
    text holds twice or more, `n_stutters` the words followed by themselves,
    `n_upper` the letters A-Z and `n_marks` the characters `!` and `?`.
    """
    return by_slice(texts, _text_signals)


SIGNALS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_stutters long, "
           "n_upper long, n_marks long")
