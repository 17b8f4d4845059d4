"""Importance resampling: draw the documents whose words are most like those of a target collection.

Words are hashed to buckets. A bucket's gain is the logarithm of how much
more common it is in the target; a document's weight is the sum of its words'
gains. Random noise of a fixed distribution (Gumbel) on the weights turns
"take the highest" into a draw without replacement. The lowest score still
drawn is found by distributed quickselect, so that only the drawn documents
are ever sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, functions as F
from pyspark.sql.types import StructType

from silbato.llm.columns import measured, stored, table
from silbato.llm.words import ALNUM_TABLE, Words, find_words, slices

BUCKETS = 10_000
PERCENT = 10
MIN_WORDS = 20
SEED = 2024
PIVOTS = 16
SHORT_WORD = 64


def _crc_steps() -> np.ndarray:
    """What each byte does to a CRC-32 (polynomial 0xEDB88320)."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1).astype(np.uint32)
    return steps


_STEPS = _crc_steps()


def word_crcs(w: Words) -> np.ndarray:
    """CRC-32 of every word: all first bytes at once, then all second ones, and so on; long words one by one."""
    lengths = w.ends - w.starts
    crcs = np.full(len(lengths), 0xFFFFFFFF, np.uint32)
    left = np.flatnonzero(lengths <= SHORT_WORD)
    for k in range(SHORT_WORD):
        left = left[lengths[left] > k]
        if not len(left):
            break
        now = crcs[left]
        crcs[left] = _STEPS[(now ^ w.data[w.starts[left] + k]) & 255] ^ (now >> 8)
    crcs = ~crcs
    for i in np.flatnonzero(lengths > SHORT_WORD):
        crcs[i] = crc32(w.data[w.starts[i]:w.ends[i]])
    return crcs


def _count_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for part in slices(batch.column(0).to_pylist()):
            total += np.bincount(word_crcs(find_words(part, ALNUM_TABLE)) % BUCKETS, minlength=BUCKETS)
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])


def bucket_counts(docs: DataFrame, text: str = "text") -> list[int]:
    """Words of all texts in each bucket."""
    counts = [0] * BUCKETS
    for bucket, n in (docs.select(F.col(text).cast("binary")).mapInArrow(_count_buckets, "bucket long, n long")
                      .groupBy("bucket").agg(F.sum("n")).collect()):
        counts[bucket] = n
    return counts


def bucket_gains(own: Sequence[int], target: Sequence[int]) -> np.ndarray:
    """A thousand times the logarithm of each bucket's smoothed share in the target over that in the own texts."""
    n_own, n_target = sum(own) + BUCKETS, sum(target) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * n_own / ((s + 1) * n_target))) for s, t in zip(own, target)], np.int64)


def _weights(gains: np.ndarray):
    def run(texts: Sequence[bytes | None]) -> dict[str, np.ndarray]:
        w = find_words(texts, ALNUM_TABLE)
        total = np.concatenate(([0], np.cumsum(gains[word_crcs(w) % BUCKETS])))
        return {"n": w.counts.astype(np.int64), "weight": total[w.bounds[1:]] - total[w.bounds[:-1]]}
    return run


def noise(key: Column, seed: int = SEED) -> Column:
    """A thousand times a Gumbel variate that the key and the seed decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share)))


def _row(values: Sequence, schema: StructType) -> Column:
    """A constant row, to compare others with."""
    return F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, schema)])


def kth_smallest(rows: DataFrame, k: int) -> Row | None:
    """The k-th of `rows`, from 1, in the order of their columns; None if there are fewer.

    Every round draws random pivots from the rows that are still possible and
    counts exactly how many lie between them and on them. That names the gap,
    or the pivot, with the k-th row. Repeated rows each count.
    """
    schema, left, pivots, seed = rows.schema, rows.select(F.struct("*").alias("at")), [], 0
    while True:
        # Gaps have even places, pivots odd ones.
        place = sum((F.when(F.col("at") > _row(p, schema), 2).when(F.col("at") == _row(p, schema), 1).otherwise(0) for p in pivots),
                    F.lit(0))
        lot = F.pmod(F.xxhash64(F.lit(seed), "at"), F.lit(PIVOTS))
        places = (left.groupBy(place.alias("place"), lot.alias("lot"))
                  .agg(F.count("*").alias("n"), F.min_by("at", F.xxhash64(F.lit(seed + 1), "at")).alias("pick"))
                  .groupBy("place").agg(F.sum("n").alias("n"), F.sort_array(F.collect_set("pick")).alias("picks")))
        for here in sorted(places.collect()):
            if k <= here.n:
                break
            k -= here.n
        else:
            return None
        if here.place % 2:
            return pivots[here.place // 2]
        if here.place > 0:
            left = left.where(F.col("at") > _row(pivots[here.place // 2 - 1], schema))
        if here.place < 2 * len(pivots):
            left = left.where(F.col("at") < _row(pivots[here.place // 2], schema))
        pivots, seed = here.picks, seed + 2


def importance_ranks(docs: DataFrame, target: DataFrame, *, text: str = "text", key: str = "doc_id",
                     target_text: str = "text", percent: int = PERCENT, min_words: int = MIN_WORDS,
                     seed: int = SEED) -> DataFrame:
    """Columns key, n_features, weight, score and rank for each row of `docs`; rank is null where it isn't drawn.

    `percent` of the documents with at least `min_words` words are drawn, those
    with the highest scores, equal ones by the lesser key. Null and empty texts
    have no words and weigh 0. Repeated rows are documents of their own. An
    empty target only favours rare words; empty `docs` give no rows.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, target_text))
    own = docs.select(F.col(key).alias("key"), measured(text, "n long, weight long", _weights(gains)).alias("w"))
    scored = stored(own.select("key", F.col("w.n").alias("n_features"), "w.weight",
                               (-F.col("w.weight") - noise(F.col("key"), seed)).alias("below")), "scores")
    enough = scored.where(F.col("n_features") >= min_words).select("below", "key")
    drawn = percent * enough.count() // 100
    last = kth_smallest(enough, drawn) if drawn else None
    wins = (F.lit(False) if last is None else
            (F.col("n_features") >= min_words) & (F.struct("below", "key") <= _row(last, enough.schema)))
    columns = [F.col("key").alias(key), "n_features", "weight", (-F.col("below")).alias("score")]
    return (ranked(scored.where(wins), ["below", "key"])
            .select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
            .unionByName(scored.where(~wins).select(*columns, F.lit(None).cast("long").alias("rank"))))


def ranked(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """The rows with `rank`, from 1, by the columns `order`: sorted in ranges, each numbered after those before it."""
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    fixed = stored(ranges.select(F.struct("*").alias("row"), F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("id")), "ranked")
    sizes = fixed.groupBy("range").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    starts = sizes.select("range", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("start"))
    return fixed.join(F.broadcast(starts), "range").select("row.*", (F.col("start") + F.col("id")).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, *, key: str = "doc_id", **options) -> DataFrame:
    """The drawn rows of `docs`, whole; options as in `importance_ranks`. Rows that share a key are drawn together."""
    ranks = importance_ranks(docs, target, key=key, **options).where("rank is not null").select(F.col(key).alias("_drawn"))
    return docs.join(ranks.distinct(), docs[key].eqNullSafe(F.col("_drawn")), "left_semi")


def document_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of every document for the benchmark's domain, and the tenth that is drawn."""
    return importance_ranks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
