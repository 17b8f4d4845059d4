"""Token counts that follow edits without encoding whole documents again.

A document's text is divided into leaves at places no token can cross, and a
segment tree over the leaves holds how many characters and tokens lie below
each node. An edit is found by descending the tree; only the leaves it touches
are encoded again, with a neighbour where the edit removed the safe place
between them, and the sums above them are updated.

A safe place lies between a character that is no white space and white space
after it: the tokenizer always cuts there, and neither side has an influence
on how the other is cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from silbato.llm.tokens import Encoder

LEAF_CHARS = 512
TREE = "chars array<int>, tokens array<int>"
EDITED = "text string, n_tokens long, encoded_chars long, chars array<int>, tokens array<int>"


def _safe(text: str, at: int) -> bool:
    return 0 < at < len(text) and text[at] in " \t\n\r" and not text[at - 1].isspace()


def leaf_ends(text: str, size: int = LEAF_CHARS) -> list[int]:
    """Where leaves of about `size` characters end; text without safe places stays in one leaf."""
    ends, at = [], size
    while at < len(text):
        if _safe(text, at):
            ends.append(at)
            at += size
        else:
            at += 1
    return [*ends, len(text)] if text else []


class CountTree:
    """Characters and tokens of a text's leaves, with their sums in a segment tree."""

    def __init__(self, chars: Sequence[int], tokens: Sequence[int]):
        self.n = len(chars)
        self.leaves = 1 << max(self.n - 1, 0).bit_length()
        self.sums = np.zeros((2 * self.leaves, 2), np.int64)
        self.sums[self.leaves:self.leaves + self.n] = np.stack([chars, tokens], axis=1) if self.n else 0
        for node in range(self.leaves - 1, 0, -1):
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds the character at this place, and where it starts; the last one for the text's end."""
        node, start = 1, 0
        at = min(at, int(self.sums[1, 0]) - 1)
        while node < self.leaves:
            node *= 2
            if at >= start + self.sums[node, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.leaves, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + self.leaves
        change = np.array([chars, tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def columns(self) -> tuple[list[int], list[int]]:
        held = self.sums[self.leaves:self.leaves + self.n]
        held = held[held[:, 0] > 0]
        return held[:, 0].tolist(), held[:, 1].tolist()


def build(text: str, count: Callable[[str], int]) -> CountTree:
    ends = leaf_ends(text)
    starts = [0, *ends[:-1]] if ends else []
    return CountTree([b - a for a, b in zip(starts, ends)], [count(text[a:b]) for a, b in zip(starts, ends)])


def apply_edit(text: str, tree: CountTree, start: int, length: int, new: str,
               count: Callable[[str], int]) -> tuple[str, CountTree, int]:
    """Replace `length` characters from `start` on; returns the text, its tree and the characters encoded again.

    Places beyond the text's end mean its end.
    """
    start = min(max(start, 0), len(text))
    end = min(start + max(length, 0), len(text))
    edited = text[:start] + new + text[end:]
    if not tree.n or not len(text):
        return edited, build(edited, count), len(edited)
    first, begin = tree.find(start)
    last, stop = tree.find(max(end - 1, start))
    stop += int(tree.sums[last + tree.leaves, 0])
    grown = len(edited) - len(text)
    while begin > 0 and not _safe(edited, begin):  # the place before the region is no longer safe
        first -= 1
        begin -= int(tree.sums[first + tree.leaves, 0])
    while stop < len(text) and not _safe(edited, stop + grown):
        last += 1
        stop += int(tree.sums[last + tree.leaves, 0])
    region = edited[begin:stop + grown]
    if len(region) > 4 * LEAF_CHARS * (last - first + 1):  # too much for these leaves: divide it anew
        part = build(region, count)
        held = tree.sums[tree.leaves:tree.leaves + tree.n]
        both = np.concatenate([held[:first], np.stack(part.columns(), axis=1), held[last + 1:]])
        return edited, CountTree(both[:, 0], both[:, 1]), len(region)
    tree.put(first, len(region), count(region))
    for leaf in range(first + 1, last + 1):
        tree.put(leaf, 0, 0)
    return edited, tree, len(region)


def count_tree(text: Column | str, tokenizer: str) -> Column:
    """Leaves of each text's tree, to be kept beside it: characters and tokens. Null and empty texts have none."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(tokenizer)
        for texts in batches:
            yield pd.DataFrame([build(t or "", encoder.count).columns() for t in texts], columns=["chars", "tokens"])
    return F.pandas_udf(run, TREE).asNondeterministic()(text)


def recount(text: Column | str, tree: Column | str, edits: Column | str, tokenizer: str) -> Column:
    """The text after its edits, with its count of tokens, its tree, and how many characters were encoded again.

    `edits` is an array of structs (start, length, new), applied in order, each
    to the text that the one before left. Null edits, and null fields in them,
    change nothing; a null text is edited as an empty one.
    """
    def run(batches: Iterator[tuple[pd.Series, pd.DataFrame, pd.Series]]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(tokenizer)
        for texts, trees, edits in batches:
            rows = []
            for text, chars, tokens, own in zip(texts, trees["chars"], trees["tokens"], edits):
                text, held, encoded = text or "", CountTree(chars, tokens), 0
                for edit in own if own is not None else ():
                    if edit is not None and None not in (edit["start"], edit["length"], edit["new"]):
                        text, held, again = apply_edit(text, held, edit["start"], edit["length"], edit["new"], encoder.count)
                        encoded += again
                rows.append((text, held.tokens, encoded, *held.columns()))
            yield pd.DataFrame(rows, columns=["text", "n_tokens", "encoded_chars", "chars", "tokens"])
    return F.pandas_udf(run, EDITED).asNondeterministic()(text, tree, edits)


def edited_token_counts(docs: DataFrame, tokenizer: str, *, text: str = "text", key: str = "doc_id",
                        edits: str = "edits") -> DataFrame:
    """Token counts of every document before and after its edits."""
    counted = docs.select(key, text, edits, count_tree(text, tokenizer).alias("tree"))
    after = counted.select(key, F.aggregate("tree.tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n_tokens"),
                           F.coalesce(F.size(edits), F.lit(0)).alias("n_edits"),
                           recount(text, "tree", edits, tokenizer).alias("after"))
    return after.select(key, "n_tokens", "n_edits", F.col("after.n_tokens").alias("n_tokens_after"),
                        F.col("after.encoded_chars").alias("encoded_chars"), F.length("after.text").alias("n_chars_after"))
