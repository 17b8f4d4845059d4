"""Near-duplicate texts by weighted MinHash over TF-IDF shingles.

A shingle is five consecutive words; its weight is how often the text has it,
times one to two for common to rare words. Improved consistent weighted
sampling draws from each text samples that two texts share with a probability
equal to their weighted Jaccard similarity. Texts that agree on all samples of
a band meet in a bucket; there each is compared in full with the bucket's
most connected text, and those that this leaves apart with all others.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from silbato.llm.columns import measured, stored, table
from silbato.llm.components import connected_components
from silbato.llm.words import ALNUM_TABLE, Words, find_words, mix, slices, windows

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 14, 5
GROUPS = 1 << 16        # document frequencies are kept for so many groups of words
RAREST = 1000           # words in less than one of so many documents count as equally rare
VARIATES = 1 << 15
BLOCK = 4096
BLOCK_BYTES = 256 << 10
PARTS = 64              # a bucket's members are spread over so many tasks


def _document_frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a task's texts hold a word of each group; the last row counts the texts."""
    total, texts = np.zeros(GROUPS + 1, np.int64), 0
    for batch in batches:
        for part in slices(batch.column(0).to_pylist()):
            w = find_words(part, ALNUM_TABLE)
            owner = np.repeat(np.arange(len(part)), w.counts)
            group = (w.hashes() % np.uint64(GROUPS)).astype(np.int64)
            total[:-1] += np.bincount(np.unique(owner * GROUPS + group) % GROUPS, minlength=GROUPS)
            texts += len(part)
    total[-1] = texts
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["word_group", "n"])


def word_weights(texts: DataFrame) -> np.ndarray:
    """Weight from 1 (in every document) to 2 (rare) for each group of words, over all texts of the one column."""
    counts = (texts.mapInArrow(_document_frequencies, "word_group long, n long")
              .groupBy("word_group").agg(F.sum("n").alias("n")).toPandas())
    n = np.zeros(GROUPS + 1)
    n[counts.word_group.to_numpy(np.int64)] = counts.n
    share = np.maximum(n[:-1], 1) / max(n[-1], 1)
    return (1 + np.clip(-np.log(share) / math.log(RAREST), 0, 1)).astype(np.float32)


def weighted_shingles(w: Words, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different shingles of each text in order of (text, shingle): text, hash and weight.

    A text of fewer than five words is one shingle.
    """
    hashes = w.hashes()
    rarity = np.concatenate(([0], np.cumsum(weights[(hashes % np.uint64(GROUPS)).astype(np.int64)], dtype=np.float64)))
    keys, first = windows(hashes, w.bounds, SHINGLE)
    text, weight = np.searchsorted(w.bounds, first, side="right") - 1, (rarity[first + SHINGLE] - rarity[first]) / SHINGLE
    short = np.flatnonzero((w.counts > 0) & (w.counts < SHINGLE))
    if len(short):
        begin, end = w.bounds[short], w.bounds[short + 1]
        whole = np.array([np.bitwise_xor.reduce(mix(hashes[a:b] + np.arange(b - a, dtype=np.uint64)))
                          for a, b in zip(begin, end)], np.uint64)
        keys, text = np.concatenate([keys, whole]), np.concatenate([text, short])
        weight = np.concatenate([weight, (rarity[end] - rarity[begin]) / (end - begin)])
    order = np.lexsort((keys, text))
    keys, text, weight = keys[order], text[order], weight[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    times = np.diff(np.append(at, len(keys)))
    return text[at], keys[at], weight[at] * times


class Sampler:
    """Improved consistent weighted sampling; the random variates of a shingle come from a table, by its hash."""

    def __init__(self, samples: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        r, c = rng.gamma(2, 1, VARIATES), rng.gamma(2, 1, VARIATES)
        self.r, self.inverse = r.astype(np.float32), (1 / r).astype(np.float32)
        self.start, self.shift = (np.log(c) - r).astype(np.float32), rng.random(VARIATES).astype(np.float32)
        self.turn = rng.integers(0, 1 << 63, samples, np.uint64) * np.uint64(2) + np.uint64(1)

    def sample(self, text: np.ndarray, keys: np.ndarray, weights: np.ndarray, n_texts: int) -> np.ndarray:
        """For each text and sample, a number that stands for the chosen shingle and the level of its weight."""
        best = np.full((n_texts, len(self.turn)), np.iinfo(np.uint64).max, np.uint64)
        logs, bits = np.log(weights).astype(np.float32), np.uint64(64 - VARIATES.bit_length() + 1)
        for begin in range(0, len(keys), BLOCK):
            part = slice(begin, begin + BLOCK)
            turned = keys[part, None] * self.turn
            at = (turned >> bits).astype(np.int32)
            shift, r = self.shift.take(at), self.r.take(at)
            level = np.floor(logs[part, None] * self.inverse.take(at) + shift)
            order = self.start.take(at) - r * (level - shift) + np.float32(256)  # above zero, so that its bits sort alike
            chosen = (turned.astype(np.uint32) ^ (level.astype(np.int32) * 0x9E3779B).view(np.uint32))
            packed = (order.view(np.uint32).astype(np.uint64) << np.uint64(32)) | chosen
            owners = text[part]
            edges = np.flatnonzero(np.diff(owners, prepend=-1))
            best[owners[edges]] = np.minimum(best[owners[edges]], np.minimum.reduceat(packed, edges, axis=0))
        return best & np.uint64(0xFFFFFFFF)


def _bands(weights: np.ndarray):
    def run(texts: Sequence[bytes | None]) -> dict[str, np.ndarray]:
        text, keys, weight = weighted_shingles(find_words(texts, ALNUM_TABLE), weights)
        samples = Sampler(BANDS * ROWS).sample(text, keys, weight, len(texts)).reshape(len(texts), BANDS, ROWS)
        bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), samples.shape[:2])
        for row in range(ROWS):
            bands = mix(bands * np.uint64(31) + samples[:, :, row])
        held = np.bincount(text, minlength=len(texts)) > 0
        out = np.empty(len(texts), object)
        out[:] = [row if some else [] for row, some in zip(bands.astype(np.int64), held)]
        return {"bands": out}
    return run


def _sets(texts: Sequence[bytes], weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Sorted shingles of each text, their weights and the sum of these."""
    sets = []
    for part in slices(texts):
        text, keys, weight = weighted_shingles(find_words(part, ALNUM_TABLE), weights)
        ends = np.searchsorted(text, np.arange(len(part) + 1))
        sets += [(keys[a:b], weight[a:b], weight[a:b].sum()) for a, b in zip(ends[:-1], ends[1:])]
    return sets


def weighted_jaccard(a: tuple, b: tuple, enough: float = 0.0) -> float:
    """Sum of lesser weights over sum of greater ones; 0 where the sums alone rule out `enough`."""
    (keys, weight, total), (other_keys, other_weight, other_total) = a, b
    if not len(keys) or not len(other_keys) or min(total, other_total) < enough * max(total, other_total):
        return 0.0
    at = np.minimum(np.searchsorted(other_keys, keys), len(other_keys) - 1)
    same = other_keys[at] == keys
    shared = np.minimum(weight[same], other_weight[at[same]]).sum()
    return float(shared / (total + other_total - shared))


def _similarity(weights: np.ndarray):
    def run(left: pd.Series, right: pd.Series) -> pd.Series:
        texts = list(dict.fromkeys([*left, *right]))
        sets = dict(zip(texts, _sets(texts, weights)))
        return pd.Series([weighted_jaccard(sets[a], sets[b]) for a, b in zip(left, right)], dtype=float)
    return run


def _links_between_blocks(weights: np.ndarray, similarity: float):
    """Links that join classes, among all pairs of texts from two blocks of a bucket, or from one if `right` is null."""
    def links(bucket: int, left: list, right: list | None) -> list[dict]:
        members = [*left] if right is None else [*left, *right]
        sets, bands = _sets([m["text"] for m in members], weights), np.array([m["bands"] for m in members])
        joined = {m["component"]: m["component"] for m in members}

        def top(component: bytes) -> bytes:
            while joined[component] != component:
                component = joined[component]
            return component

        found = []
        for i, a in enumerate(left):
            # Texts that share several buckets are compared in the first of them.
            begin = i + 1 if right is None else len(left)
            first = bands[i, np.argmax(bands[i] == bands[begin:], axis=1)]
            for j in begin + np.flatnonzero(first == bucket):
                b = members[j]
                mine, other = top(a["component"]), top(b["component"])
                if mine != other and weighted_jaccard(sets[i], sets[j], similarity) >= similarity:
                    found.append({"a": a["node"], "b": b["node"]})
                    joined[mine] = other
        return found

    def run(buckets: pd.Series, left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([links(*row) for row in zip(buckets, left, right)], dtype=object)
    return run


def near_duplicate_classes(docs: DataFrame, *, text: str = "text", key: str = "doc_id",
                           similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: key, node (checksum of its text), class_id, class_size and is_first.

    class_id is the least key of the class. is_first marks the document that
    stands for the class; rows that repeat it in full are marked as well.

    Texts whose weighted Jaccard similarity is at least `similarity` are linked,
    and linked texts are one class. Words ignore case and punctuation. Equal
    texts, also empty ones, are always one class. A document with a null text is
    a class of its own. Repeated rows stay, in one class.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    weights = word_weights(rows.select(F.col("text").cast("binary")))
    signed = stored(rows.select("key", F.unhex(F.md5("text")).alias("node"),
                                measured("text", "bands array<long>", _bands(weights)).bands.alias("bands")), "signatures")
    nodes = signed.where("node is not null").groupBy("node").agg(F.min("key").alias("key"), F.count("*").alias("n"),
                                                                 F.first("bands").alias("bands"))
    members = nodes.select("node", F.pmod(F.xxhash64("node"), F.lit(PARTS)).cast("int").alias("part"),
                           F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size"), _parts()).where("size > 1")
    members = stored(_with_buckets(members, shared), "buckets")
    texts = stored(rows.select(F.unhex(F.md5("text")).alias("node"), "text")
                   .join(members.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]), "candidates")
    compare = F.pandas_udf(_similarity(weights), "double")

    def linked(pairs: DataFrame) -> DataFrame:
        """Those of the pairs (a, b) that are similar enough."""
        left, right = (texts.select(F.col("node").alias(c), F.col("text").cast("binary").alias(f"text_{c}")) for c in "ab")
        return stored(pairs.join(left, "a").join(right, "b")
                      .where(compare("text_a", "text_b") >= similarity).select("a", "b"), "similar")

    degree = members.groupBy("node").agg(F.sum("size").alias("degree"))
    hubs = members.join(degree, "node").groupBy("bucket").agg(F.max_by("node", F.struct("degree", "node")).alias("b"), _parts())
    links = linked(_with_buckets(members, hubs).where("node != b").select(F.col("node").alias("a"), "b").distinct())
    between = F.pandas_udf(_links_between_blocks(weights, similarity), "array<struct<a:binary,b:binary>>").asNondeterministic()
    apart = _blocks_apart(members, connected_components(links), nodes, texts)
    links = links.unionByName(stored(apart.select(F.explode(between("bucket", "left", "right")).alias("link")).select("link.*"),
                                     "similar"))
    classes = connected_components(links)

    named = nodes.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    merged = named.groupBy("component").agg(F.min(F.struct("key", "node")).alias("first"), F.sum("n").alias("class_size"))
    of_node = named.join(merged, "component").select("node", "first", "class_size")
    is_first = F.coalesce(F.struct("key", "node").eqNullSafe(F.col("first")) | F.col("first").isNull(), F.lit(True))
    return (signed.select("key", "node").join(of_node, "node", "left")
            .select(F.col("key").alias(key), "node", F.coalesce("first.key", "key").alias("class_id"),
                    F.coalesce("class_size", F.lit(1)).alias("class_size"), is_first.alias("is_first")))


def drop_near_duplicates(docs: DataFrame, *, text: str = "text", key: str = "doc_id",
                         similarity: float = SIMILARITY) -> DataFrame:
    """The documents without all but the first of each class of near-duplicates."""
    classes = near_duplicate_classes(docs, text=text, key=key, similarity=similarity)
    first = stored(classes.where("is_first").groupBy(F.col(key).alias("key"), "node").agg(F.count("*").alias("rows")), "firsts")
    doc = docs.select(F.struct("*").alias("doc"), F.col(key).alias("own_key"), F.unhex(F.md5(text)).alias("own_node"))
    kept = doc.join(first, F.col("own_key").eqNullSafe(F.col("key")) & F.col("own_node").eqNullSafe(F.col("node")))
    if not first.where("rows > 1 and node is not null").isEmpty():
        kept = kept.where("node is null").unionByName(kept.where("node is not null").dropDuplicates(["key", "node"]))
    return kept.select("doc.*")


def _parts() -> Column:
    """Which parts a bucket's members are in, as bits."""
    return F.expr("bit_or(shiftleft(1L, part))").alias("parts")


def _with_buckets(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Members joined to what is known of their buckets.

    A bucket's row is repeated for each part that has members, so that the
    members of a large bucket need not meet in one task.
    """
    held = F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda part: F.getbit("parts", part) == 1)
    return members.join(buckets.withColumn("part", F.explode(held)).drop("parts"), ["bucket", "part"])


def _blocks_apart(members: DataFrame, classes: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Buckets whose texts are still in different classes, as single blocks and pairs of blocks (bucket, left, right).

    A block has about BLOCK_BYTES of text, so that neither a large bucket nor
    its pairs are ever laid out in full. `right` is null for a single block.
    """
    placed = (members.join(classes, "node", "left")
              .select("bucket", "part", "node", F.coalesce("component", "node").alias("component")))
    mixed = (placed.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"), _parts())
             .where("least != most").select("bucket", "parts"))
    held = (_with_buckets(placed, mixed).join(texts, "node").join(nodes.select("node", "bands"), "node")
            .withColumn("text", F.col("text").cast("binary")))
    sizes = held.groupBy("bucket").agg(F.greatest(F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES), F.lit(1)).alias("blocks"),
                                       _parts())
    blocks = stored(_with_buckets(held, sizes).withColumn("block", F.pmod(F.xxhash64("node", F.lit("block")), F.col("blocks")))
                    .groupBy("bucket", "block", "blocks").agg(F.collect_list(F.struct("node", "component", "bands", "text")).alias("left")),
                    "blocks")
    others = blocks.select("bucket", F.col("block").alias("other"), F.col("left").alias("right"))
    pairs = (blocks.where("block < blocks - 1").withColumn("other", F.explode(F.expr("sequence(block + 1, blocks - 1)")))
             .join(others, ["bucket", "other"]))
    return (blocks.withColumn("right", F.lit(None).cast(others.schema["right"].dataType)).select("bucket", "left", "right")
            .unionByName(pairs.select("bucket", "left", "right")))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return near_duplicate_classes(table(spark, tables_dir, "documents")).select("doc_id", "class_id", "class_size")
