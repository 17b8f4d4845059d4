"""Latest row per key: the idempotent last-write-wins merge of a landing log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], **also: Column) -> DataFrame:
    """Keep, per key, the row that is greatest by `order` (then by the remaining columns).

    Columns compare in binary order with NULL lowest, so the result does not
    depend on row order or file split, identical rows count once, and
    applying it twice changes nothing. It is a single aggregation: Spark
    reduces each key map-side before the shuffle, so a key that holds a large
    share of the rows (a match polled while live) ships at most one row per
    map task instead of all of them. `also` adds aggregates over all rows of
    the key as further columns.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranked = F.struct(*[F.col(c) for c in list(order) + rest])
    winner = df.groupBy(*keys).agg(F.max(ranked).alias("_latest"), *[a.alias(n) for n, a in also.items()])
    return winner.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in df.columns if c not in keys], *also) \
        .select(*df.columns, *also)
