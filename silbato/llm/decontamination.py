"""Benchmark decontamination: find and remove passages of test items in training documents.

A window is 13 consecutive words of an item, or a whole shorter item. The
hashes of all windows are sent to the executors, which look up every window of
every document, compare the words of each hit, and mark the words it covers.
The windows of a benchmark too large to send are a table instead, which the
windows of the documents are joined with. Both ways give the same results.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from silbato.llm.columns import measured, stored, table
from silbato.llm.words import ALNUM_TABLE, Words, find_words, windows

WINDOW = 13
MIN_HIT_PERCENT = 5
BLOCK_BYTES = 32 << 20
FIELDS = "n_words long, n_hit long, items array<string>, spans array<array<long>>"


class WindowSet:
    """The windows of some items, by their number of words and hash."""

    def __init__(self, names: Sequence[str | None], texts: Sequence[bytes | None], size: int = WINDOW):
        w = find_words(texts, ALNUM_TABLE)
        lengths = np.minimum(w.counts, size)
        hashes = w.hashes()
        data = w.data.tobytes()
        self.names = list(names)
        self.by_length = {}
        for length in np.unique(lengths[lengths > 0]):
            keys, first = windows(hashes, w.bounds, int(length))
            owner = np.searchsorted(w.bounds, first, side="right") - 1
            own = lengths[owner] == length
            keys, first, owner = keys[own], first[own], owner[own]
            order = np.argsort(keys, kind="stable")
            words = [_window_words(data, w, i, length) for i in first[order]]
            self.by_length[int(length)] = (keys[order], owner[order], words)

    def hits(self, texts: Sequence[bytes | None]) -> dict[str, np.ndarray]:
        """Per text: its words, those inside any window, the items of these windows and the hit spans in bytes."""
        w = find_words(texts, ALNUM_TABLE)
        hashes, data = w.hashes(), w.data.tobytes()
        found: list[tuple[int, int]] = []
        items: dict[int, set[int]] = {}
        for length, (keys, owner, words) in self.by_length.items():
            here, first = windows(hashes, w.bounds, length)
            low, high = np.searchsorted(keys, here), np.searchsorted(keys, here, side="right")
            for at in np.flatnonzero(high > low):
                own = _window_words(data, w, first[at], length)
                same = [owner[k] for k in range(low[at], high[at]) if words[k] == own]
                if same:
                    found.append((first[at], length))
                    items.setdefault(int(np.searchsorted(w.bounds, first[at], side="right")) - 1, set()).update(same)
        out = covered(w, found)
        out["items"] = np.fromiter(([] for _ in texts), object, len(texts))
        for text, owners in items.items():
            out["items"][text] = sorted({self.names[i] for i in owners} - {None})
        return out


def _window_words(data: bytes, w: Words, first: int, length: int) -> bytes:
    """Words separated by single zero bytes, whatever stood between them."""
    return b"\0".join(data[w.starts[i]:w.ends[i]] for i in range(first, first + length))


def covered(w: Words, found: Sequence[tuple[int, int]]) -> dict[str, np.ndarray]:
    """Per text: its words, those inside the found windows (first word and length), and these runs of words in bytes."""
    cover, n = np.zeros(len(w.starts) + 1, np.int64), len(w.bounds) - 1
    for first, length in found:
        cover[first] += 1
        cover[first + length] -= 1
    hit = np.cumsum(cover)[:-1] > 0
    total = np.concatenate(([0], np.cumsum(hit)))
    out = {"n_words": w.counts, "n_hit": total[w.bounds[1:]] - total[w.bounds[:-1]],
           "spans": np.fromiter(([] for _ in range(n)), object, n)}
    for text in np.flatnonzero(out["n_hit"]):
        begin, end = w.bounds[text], w.bounds[text + 1]
        edges = np.flatnonzero(np.diff(np.concatenate(([0], hit[begin:end], [0]))))
        out["spans"][text] = [[int(w.starts[begin + a] - w.texts[text]), int(w.ends[begin + b - 1] - w.texts[text])]
                              for a, b in zip(edges[::2], edges[1::2])]
    return out


def mark_contamination(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item: str = "item_id",
                       item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each row of `docs` in a struct `doc`, with a struct `found`: n_words, n_hit, items and spans.

    `found.items` are the different ids of items with a window in the text, as
    sorted strings, and `found.spans` the hit passages as [start, end] in its
    UTF-8 bytes. A benchmark of up to `block_bytes` is sent to the executors.
    Null and empty texts have no words, repeated rows are each marked, and no
    documents give no rows. Items without words, or with a null text, occur
    nowhere; equal items are all reported; items with a null id count as hits
    but aren't named.
    """
    items = benchmark.select(F.col(item).cast("string").alias("name"), F.col(item_text).cast("binary").alias("text"))
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    wide = docs.select(F.struct("*").alias("doc"))
    data = F.col(f"doc.`{text}`").cast("binary")
    if n_bytes <= block_bytes:
        rows = items.collect()
        held = WindowSet([r.name for r in rows], [bytes(r.text) if r.text is not None else None for r in rows], window)
        return wide.withColumn("found", measured(data, FIELDS, held.hits))
    return _joined_hits(wide, data, items, window)


def _all_windows(size: int, lengths: Sequence[int] | None = None):
    """Windows of each text: hash, place of the first word, length and, for those of items, the words."""
    def run(texts: Sequence[bytes | None]) -> dict[str, np.ndarray]:
        w = find_words(texts, ALNUM_TABLE)
        hashes, data = w.hashes(), w.data.tobytes()
        out = np.fromiter(([] for _ in texts), object, len(texts))
        for length in lengths or np.unique(np.minimum(w.counts, size)[w.counts > 0]):
            keys, first = windows(hashes, w.bounds, int(length))
            owner = np.searchsorted(w.bounds, first, side="right") - 1
            for key, at, text in zip(keys.astype(np.int64).tolist(), first.tolist(), owner.tolist()):
                if lengths:
                    out[text].append({"key": key, "length": int(length), "first": at - int(w.bounds[text])})
                elif length == min(w.counts[text], size):
                    out[text].append({"key": key, "length": int(length), "words": _window_words(data, w, at, length)})
        return {"windows": out}
    return run


def _verified(text: pd.Series, candidates: pd.Series) -> pd.DataFrame:
    """What the candidates (first word, length, words) that are really in each text cover, and the words of these."""
    rows = []
    for data, own in zip(text, candidates):
        w = find_words([data], ALNUM_TABLE)
        words = w.data.tobytes()
        true = [c for c in own if _window_words(words, w, c["first"], c["length"]) == c["words"]]
        marked = covered(w, [(c["first"], c["length"]) for c in true])
        rows.append((int(marked["n_hit"][0]), marked["spans"][0], list({c["words"] for c in true})))
    return pd.DataFrame(rows, columns=["n_hit", "spans", "words"])


def _joined_hits(wide: DataFrame, data: Column, items: DataFrame, size: int) -> DataFrame:
    """`mark_contamination` with the items' windows as a table: joined by hash, then compared word by word."""
    own = measured("text", "windows array<struct<key:long,length:int,words:binary>>", _all_windows(size)).windows
    named = stored(items.select("name", F.explode(own).alias("w")).select("name", "w.*").distinct(), "item_windows")
    distinct = named.select("key", "length", "words").distinct()
    lengths = sorted(r.length for r in named.select("length").distinct().collect())  # as many as a window has words, at most
    texts = wide.select(F.sha2(data, 256).alias("digest"), data.alias("text")).where("digest IS NOT NULL")
    each = measured("text", "windows array<struct<key:long,length:int,first:int>>", _all_windows(size, lengths)).windows
    found = texts.dropDuplicates(["digest"]).select("digest", F.explode(each).alias("w")).select("digest", "w.*")
    candidates = (found.join(distinct, ["key", "length"]).groupBy("digest")
                  .agg(F.collect_list(F.struct("first", "length", "words")).alias("candidates")))
    verified = F.pandas_udf(_verified, "n_hit long, spans array<array<long>>, words array<binary>").asNondeterministic()
    hits = stored(texts.dropDuplicates(["digest"]).join(candidates, "digest")
                  .select("digest", verified("text", "candidates").alias("v")).select("digest", "v.*").where("n_hit > 0"), "hits")
    names = (hits.select("digest", F.explode("words").alias("words")).join(named, "words").groupBy("digest")
             .agg(F.sort_array(F.collect_set("name")).alias("items")))
    marked = hits.select("digest", "n_hit", "spans").join(names, "digest", "left")
    n_words = measured(data, "n_words long", lambda t: {"n_words": find_words(t, ALNUM_TABLE).counts}).n_words
    return (wide.select("doc", F.sha2(data, 256).alias("digest"), n_words.alias("n_words")).join(marked, "digest", "left")
            .select("doc", F.struct("n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                                    F.coalesce("spans", F.array().cast("array<array<long>>")).alias("spans")).alias("found")))


def contaminated(found: str = "found") -> Column:
    """Whether benchmark passages make up a twentieth of the words or more."""
    hit, words = F.col(f"{found}.n_hit"), F.col(f"{found}.n_words")
    return (hit > 0) & (100 * hit >= MIN_HIT_PERCENT * words)


def without_spans(text: Column, spans: Column) -> Column:
    """The text with the given byte spans cut out."""
    data = text.cast("binary")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s[1]))
    ends = F.concat(F.transform(spans, lambda s: s[0]), F.array(F.octet_length(data).cast("long")))
    kept = F.zip_with(starts, ends, lambda a, b: F.substring(data, (a + 1).cast("int"), (b - a).cast("int")).cast("string"))
    return F.when(F.size(spans) > 0, F.array_join(kept, "")).otherwise(text)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document are benchmark passages, and of which items."""
    found = mark_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select("doc.doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"))
