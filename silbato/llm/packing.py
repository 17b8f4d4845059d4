"""Best-fit packing of documents into token sequences of a fixed length.

Best-fit decreasing places the longest piece first, always into the fullest
sequence that still has room. Pieces of one length are interchangeable, so the
placement only depends on how many pieces there are of each length. That
histogram has no more rows than a sequence has tokens. It is placed as a
whole, a run of equal pieces at a time; every piece then looks up its place
by its number among the pieces of its length. So the packing is that of one
best-fit pass over all documents, and no task holds more than a partition.
"""

from __future__ import annotations

import zlib
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from silbato.llm.columns import stored, table
from silbato.llm.tokens import Encoder, byte_bpe_model

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def cut(length: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: whole sequences, with what is over in front."""
    first = length % size or min(length, size)
    return [(0, first), *((start, size) for start in range(first, length, size))] if length else []


class RoomTree:
    """Segment tree over the room left in open sequences; finds the least sufficient room in logarithmic time."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.open = [False] * (2 * self.leaves)

    def mark(self, room: int, is_open: bool) -> None:
        node = room + self.leaves
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def tightest(self, need: int) -> int | None:
        """The least room of at least `need` that some open sequence has."""
        node = need + self.leaves
        while not self.open[node]:
            while node & 1:  # nothing to the right below this parent
                node //= 2
            if node <= 1:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves


def place_lengths(histogram: dict[int, int], size: int) -> pd.DataFrame:
    """Best-fit decreasing over counts of pieces by length.

    Returns runs of pieces: those of `length` numbered from `first` on go to
    sequences from `sequence` on, `each` of them side by side from `offset` on.
    """
    rooms: dict[int, deque] = defaultdict(deque)  # room left -> ranges of sequences (first, how many)
    tree, runs, sequences = RoomTree(size), [], 0

    def keep(room: int, first: int, count: int) -> None:
        if room and count:
            rooms[room].append((first, count))
            tree.mark(room, True)

    for length in sorted((n for n, c in histogram.items() if n > 0 and c > 0), reverse=True):
        number, left = 0, histogram[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first, count = size, sequences, -(-left // (size // length))
                sequences += count
            else:
                first, count = rooms[room].popleft()
                tree.mark(room, bool(rooms[room]))
            each = room // length
            filled = min(count, left // each)
            if filled:
                runs.append((length, number, first, size - room, each))
                keep(room - each * length, first, filled)
                number, left = number + filled * each, left - filled * each
            if left and filled < count:  # fewer are left than the next sequence has room for
                runs.append((length, number, first + filled, size - room, left))
                keep(room - left * length, first + filled, 1)
                filled, left = filled + 1, 0
            keep(room, first + filled, count - filled)
    return pd.DataFrame(runs, columns=["length", "first", "sequence", "offset", "each"])


def _pieces(model: str, size: int, end: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = Encoder(model), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(encoder.encode(text.as_py()), end).astype("<u4")
                for piece, (start, length) in enumerate(cut(len(ids), size)):
                    rows.append((row, piece, start, length, zlib.crc32(ids[start:start + length]), part, seen[length]))
                    seen[length] += 1
            made = np.array(rows, np.int64).reshape(-1, 7).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(made[0])), pa.array(made[1].astype(np.int32)),
                 *(pa.array(x) for x in made[2:])],
                ["key", "piece", "start", "length", "ids_crc32", "part", "number"])
    return run


def pack_documents(docs: DataFrame, tokenizer: str, *, text: str = "text", key: str = "doc_id",
                   size: int = SEQUENCE_TOKENS, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Pack every document into as few sequences of `size` tokens as best-fit decreasing needs.

    A document is its ids by `tokenizer` (the text of a tokenizer file) and the
    id `end`. Longer ones are cut into whole sequences, with the rest in front.
    One row per piece: key, piece, start, length, ids_crc32, sequence_id and
    offset, its place in the sequence. Null and empty texts are documents of
    one token; repeated rows are packed once each; an empty table gives no rows.
    """
    schema = docs.select(F.col(key).alias("key")).schema
    schema = schema.add("piece", "integer")
    for name in ("start", "length", "ids_crc32", "part", "number"):
        schema = schema.add(name, "long")
    pieces = stored(docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
                    .mapInArrow(_pieces(tokenizer, size, end), schema), "packing")
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    runs = place_lengths({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, size)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    ordered = runs.sort_values(["length", "first"])
    starts = {int(n): (g["first"].to_numpy(), g[["sequence", "offset", "each"]].to_numpy())
              for n, g in ordered.groupby("length")}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        for n, rows in length.groupby(length).groups.items():
            numbers, (first, run) = number.loc[rows].to_numpy(), starts[int(n)]
            at = np.searchsorted(first, numbers, side="right") - 1
            step, (sequence, offset, each) = numbers - first[at], run[at].T
            out[length.index.get_indexer(rows)] = np.stack([sequence + step // each, offset + step % each * n], axis=1)
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return (pieces.join(offsets, ["length", "part"])
            .withColumn("place", place("length", F.col("before") + F.col("number")))
            .select(F.col("key").alias(key), "piece", "start", "length", "ids_crc32", "place.*"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1,024 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"), byte_bpe_model())
