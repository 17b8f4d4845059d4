"""Words of many texts at once: spans and 64-bit hashes computed with numpy over the texts' bytes.

The texts of a batch are laid end to end in one byte array with a separator
between them. A running polynomial over the bytes then gives the hash of any
span by one subtraction, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

CHUNK_BYTES = 2 << 20  # texts are worked through in slices of at most this size, or of one text
_BASE = 0x9E3779B97F4A7C15 | 1

SPACES = b" \t\n\v\f\r"
SPACE_TABLE = bytes(0 if b in SPACES else b for b in range(256))
"""Words are runs of anything but ASCII white space; case counts."""

ALNUM_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0
                    for b in range(256))
"""Words are runs of ASCII letters, digits and non-ASCII characters; A-Z is lower-cased."""


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1), modulo 2**64."""
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that equal hashes only come from equal input."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """The words of a slice of texts. `bounds[i]:bounds[i + 1]` are the words of text i."""

    data: np.ndarray    # the bytes, separators as 0
    texts: np.ndarray   # where each text starts in data; one more for the end
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    prefix: np.ndarray
    down: np.ndarray    # takes the position out of a span's hash

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.prefix[ends] - self.prefix[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))

    def hashes(self) -> np.ndarray:
        return self.hash_spans(self.starts, self.ends)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def find_words(texts: Sequence[bytes | None], table: bytes) -> Words:
    """Words of the texts; `table` maps each byte to itself or another, and separators to 0."""
    sizes = np.fromiter((len(t) if t else 0 for t in texts), np.int64, len(texts))
    data = np.frombuffer(b"\0".join([*(t or b"" for t in texts), b""]).translate(table), np.uint8)
    offsets = np.concatenate(([0], np.cumsum(sizes + 1)))
    inside = np.concatenate(([False], data != 0))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_powers(_BASE, len(data)) * data, out=prefix[1:])
    down = _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), prefix, down)


def windows(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window of `size` words that lies inside one text, and the index of its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    rolled = np.zeros(n, np.uint64)
    for k in range(size):
        rolled = rolled * np.uint64(_BASE) + hashes[k:k + n]
    crosses = np.zeros(n + 1, np.int64)
    inner = np.unique(bounds[1:-1])
    inner = inner[inner < len(hashes)]
    np.add.at(crosses, np.clip(inner - size + 1, 0, n), 1)
    np.add.at(crosses, np.clip(inner, 0, n), -1)
    first = np.flatnonzero(np.cumsum(crosses[:-1]) == 0)
    return mix(rolled[first]), first


def slices(texts: Sequence[bytes | None], limit: int = CHUNK_BYTES) -> Iterator[Sequence[bytes | None]]:
    """The texts in runs of at most `limit` bytes, or of one text where that is longer."""
    begin, held = 0, 0
    for i, text in enumerate(texts):
        size = len(text) if text else 0
        if i > begin and held + size > limit:
            yield texts[begin:i]
            begin, held = i, 0
        held += size
    if begin < len(texts):
        yield texts[begin:]


def by_slice(texts: Sequence[bytes | None], measure: Callable) -> dict[str, np.ndarray]:
    """Columns that `measure` gives for each slice of the texts, laid end to end."""
    parts = [measure(part) for part in slices(texts)]
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]} if parts else {}
