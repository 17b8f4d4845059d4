"""A uniform random shuffle of all rows into shards of exact size.

Shuffling rows by a random key gives shards whose sizes vary. Instead, the
number of rows that each input partition sends to each shard is drawn first,
from the distribution these numbers have in a uniform shuffle with fixed shard
sizes (hypergeometric). Each partition then permutes its rows and deals them
out by its numbers, and each shard permutes what it received.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from silbato.llm.columns import stored, table

SHARDS = 40
ROWS_PER_BLOCK = 100_000
ROW_OVERHEAD = 16
NUMPY_LIMIT = 10**9


def _log_factorial_ratio(a: int, d: int) -> float:
    """Logarithm of (a + d)! / a!, without the loss of digits that large factorials would bring."""
    if min(a, a + d) < 1000:
        return math.lgamma(a + d + 1) - math.lgamma(a + 1)
    return (a + 0.5) * math.log1p(d / a) + d * math.log(a + d) - d + (1 / (a + d) - 1 / a) / 12


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of `draws` rows out of good + bad are good ones, for numbers of any size.

    Beyond the numbers that numpy takes, by the ratio of uniforms: points of a
    rectangle are drawn until one lies under the distribution's curve.
    """
    if max(good, bad, draws) < NUMPY_LIMIT:
        return int(rng.hypergeometric(good, bad, draws))
    total, least, most = good + bad, max(0, draws - bad), min(draws, good)
    mean = draws * (good / total)
    spread = math.sqrt(mean * (bad / total) * ((total - draws) / max(total - 1, 1)) + 0.5)
    top = min(max((draws + 1) * (good + 1) // (total + 2), least), most)  # the likeliest number
    width = math.sqrt(8 / math.e) * spread + 3 - 2 * math.sqrt(3 / math.e)
    while True:
        u, v = 1 - rng.random(), rng.random()
        x = math.floor(mean + 0.5 + width * (v - 0.5) / u)
        if least <= x <= most:
            d = x - top
            odds = (_log_factorial_ratio(top, d) + _log_factorial_ratio(good - top, -d) + _log_factorial_ratio(draws - top, -d)
                    + _log_factorial_ratio(bad - draws + top, d))
            if 2 * math.log(u) <= -odds:
                return x


def draw_matrix(partition_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that go from each partition to each shard, for shards whose sizes differ by one at most."""
    total, rng = sum(partition_rows), np.random.default_rng(seed)
    room = np.full(shards, total // shards)
    room[rng.permutation(shards)[:total % shards]] += 1
    matrix = np.zeros((len(partition_rows), shards), np.int64)
    for i, rows in enumerate(partition_rows):
        left = rows
        after = room.sum() - np.cumsum(room)
        for s in range(shards):  # the shards' numbers one after the other, each given those before
            matrix[i, s] = hypergeometric(rng, int(room[s]), int(after[s]), int(left)) if left and room[s] else 0
            left -= matrix[i, s]
        room -= matrix[i]
    return matrix


def shuffle_to_shards(rows: DataFrame, shards: int = SHARDS, seed: int = 11) -> DataFrame:
    """The rows with `shard` (from 0) and `slot`, their place in the shard, gapless from 0.

    Shard sizes differ by one at most, and every arrangement is equally likely.
    Equal rows and rows of nulls are dealt like any others; an empty table
    stays empty. Columns named shard or slot are replaced. The rows are
    written once, so pass keys rather than long texts.
    """
    spark = rows.sparkSession
    kept = rows.drop("shard", "slot")
    fixed = stored(kept.select(F.struct("*").alias("row"), F.spark_partition_id().alias("part"),
                               F.monotonically_increasing_id().alias("id")), "sharding")
    parts = sorted((r.part, r.n) for r in fixed.groupBy("part").agg(F.count("*").alias("n")).collect())
    ends = np.cumsum(draw_matrix([n for _, n in parts], shards, seed), axis=1)
    matrix = spark.createDataFrame([(p, e.tolist()) for (p, _), e in zip(parts, ends)], "part int, ends array<long>")

    def shuffled(salt: int) -> list[Column]:
        return [F.xxhash64(F.lit(seed + salt), "id"), F.col("id")]

    number = F.row_number().over(Window.partitionBy("part").orderBy(*shuffled(1))) - 1
    blocks = max(1, sum(n for _, n in parts) // (shards * ROWS_PER_BLOCK))
    dealt = (fixed.withColumn("number", number).join(matrix, "part")
             .select("row", "id", F.size(F.filter("ends", lambda end: end <= F.col("number"))).alias("shard"),
                     F.pmod(F.xxhash64(F.lit(seed + 2), "id"), F.lit(blocks)).cast("int").alias("block")))
    # A shard is put in order by random blocks, so that no task needs to hold a whole one.
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy("shard", "block").agg(F.count("*").alias("n"))
              .select("shard", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy(*shuffled(3))) - 1
    return (dealt.withColumn("place", place).join(before, ["shard", "block"])
            .select("row.*", "shard", (F.col("before") + F.col("place")).alias("slot")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with as many documents in each shard, give or take one."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(data) + ROW_OVERHEAD).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    return shuffle_to_shards(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                          F.lit(None).cast("int").alias("grown_shard"))
