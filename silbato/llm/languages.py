"""Language identification of texts that may mix languages.

Every word has a score for each language, learnt from labelled documents. The
script a word is written in narrows the languages it can belong to. The best
sequence of languages over the words, where each change of language costs a
penalty (Viterbi), cuts a text into spans of one language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from silbato.llm.columns import measured, table
from silbato.llm.words import ALNUM_TABLE, Words, find_words, slices

GRAMS = 1 << 16         # groups of hashed letter sequences, counted for each language
SIZES = (1, 2, 3, 4)    # their lengths in bytes, beside whole words
SWITCH_PENALTY = 12.0   # in units of log-probability
LEAST_SHARE = 0.005     # of a language's words must be in a script for it to count as one of that language
UNKNOWN = "und"

SCRIPTS = {0x30: "none", 0x61: "latin", 0x370: "greek", 0x400: "cyrillic", 0x530: "armenian", 0x590: "hebrew",
           0x600: "arabic", 0x900: "indic", 0xE00: "thai", 0xE80: "other", 0x10A0: "georgian", 0x1100: "hangul",
           0x1200: "other", 0x1E00: "latin", 0x1F00: "greek", 0x2000: "none", 0x2C00: "other", 0x3040: "kana",
           0x3100: "han", 0xA000: "other", 0xAC00: "hangul", 0xD7B0: "none", 0xF900: "han", 0xFB00: "other",
           0x1F000: "none", 0x20000: "han"}
"""First code points of ranges of one script; `none` has digits and signs, which tell nothing of a language."""
_STARTS = np.array(list(SCRIPTS))
_NAMES = sorted(set(SCRIPTS.values()))
_KINDS = np.array([_NAMES.index(name) for name in SCRIPTS.values()])
_NONE = _NAMES.index("none")


def word_scripts(w: Words, at: np.ndarray) -> np.ndarray:
    """Script of the first character of each of the words `at`."""
    first = w.starts[at][:, None] + np.arange(4)
    b = w.data[np.minimum(first, len(w.data) - 1)].astype(np.int64)
    tail = b & 63
    point = np.select([b[:, 0] < 0x80, b[:, 0] < 0xE0, b[:, 0] < 0xF0],
                      [b[:, 0], (b[:, 0] & 31) << 6 | tail[:, 1], (b[:, 0] & 15) << 12 | tail[:, 1] << 6 | tail[:, 2]],
                      (b[:, 0] & 7) << 18 | tail[:, 1] << 12 | tail[:, 2] << 6 | tail[:, 3])
    return _KINDS[np.maximum(np.searchsorted(_STARTS, point, side="right") - 1, 0)]


def word_grams(w: Words, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of the letter sequences of the words `at`, and the word each is from: whole words first, then by size.

    A sequence may reach past the word's end by one place, which tells endings apart.
    """
    starts, lengths = w.starts[at], (w.ends - w.starts)[at]
    yield np.arange(len(at)), (w.hash_spans(starts, starts + lengths) % np.uint64(GRAMS)).astype(np.int64)
    for size in SIZES:
        counts = np.maximum(lengths - size + 2, 0)
        owner = np.repeat(np.arange(len(at)), counts)
        begin = starts[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        yield owner, (w.hash_spans(begin, begin + size) % np.uint64(GRAMS)).astype(np.int64)


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequences and, from GRAMS on, words by script, counted for each language of a task's texts."""
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        lang = np.array(batch.column(0).to_pylist(), object)
        texts = batch.column(1).to_pylist()
        for name in dict.fromkeys(lang):
            own = total.setdefault(name, np.zeros(GRAMS + len(_NAMES), np.int64))
            for part in slices([texts[i] for i in np.flatnonzero(lang == name)]):
                w = find_words(part, ALNUM_TABLE)
                _, at, times = np.unique(w.hashes(), return_index=True, return_counts=True)
                for owner, gram in word_grams(w, at):
                    np.add.at(own, gram, times[owner])
                np.add.at(own, GRAMS + word_scripts(w, at), times)
    for name, own in total.items():
        held = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(held), pa.string()), pa.array(held), pa.array(own[held])],
                                         ["lang", "gram", "n"])


@dataclass
class LanguageModel:
    """Log-probabilities of letter sequences in each language, and the scripts each is written in."""

    languages: list[str]
    grams: np.ndarray    # GRAMS x languages
    written: np.ndarray  # scripts x languages

    def word_scores(self, w: Words, at: np.ndarray) -> np.ndarray:
        """For each of the words `at` and each language a score, 0 for the best one and not below the switch penalty."""
        scores = np.zeros((len(at), len(self.languages)))
        for owner, gram in word_grams(w, at):
            if len(owner):
                edges = np.flatnonzero(np.diff(owner, prepend=-1))
                scores[owner[edges]] += np.add.reduceat(self.grams[gram], edges, axis=0)
        script = word_scripts(w, at)
        scores[~self.written[script]] = -np.inf
        scores[(script == _NONE) | ~self.written[script].any(axis=1)] = 0
        scores = scores / (len(SIZES) + 1)  # each size tells of the whole word once
        return np.maximum(scores - scores.max(axis=1, keepdims=True), -SWITCH_PENALTY)

    def label(self, texts: Sequence[bytes | None]) -> dict[str, np.ndarray]:
        """The main language of each text, the certainty of that, and the spans of one language."""
        w = find_words(texts, ALNUM_TABLE)
        _, at, word = np.unique(w.hashes(), return_index=True, return_inverse=True)
        scores = self.word_scores(w, at)[word]
        best = best_sequence(scores, w.bounds)
        size, names = (w.ends - w.starts).astype(float), np.array(self.languages, object)
        out = {"lang": np.full(len(texts), UNKNOWN, object), "score": np.zeros(len(texts)),
               "spans": np.fromiter(([] for _ in texts), object, len(texts))}
        for i, (a, b) in enumerate(zip(w.bounds[:-1], w.bounds[1:])):
            if a == b:
                continue
            held = np.bincount(best[a:b], size[a:b], minlength=len(names))
            main, sums = int(held.argmax()), scores[a:b].sum(axis=0)
            rival = np.delete(sums, main).max(initial=-np.inf)
            certain = 1 / (1 + np.exp(np.clip(rival - sums[main], -30, 30)))
            out["lang"][i], out["score"][i] = names[main], certain * held[main] / held.sum()
            edges = np.concatenate(([a], a + 1 + np.flatnonzero(np.diff(best[a:b])), [b]))
            out["spans"][i] = [{"start": int(w.starts[s] - w.texts[i]), "end": int(w.ends[e - 1] - w.texts[i]), "lang": names[best[s]]}
                               for s, e in zip(edges[:-1], edges[1:])]
        return out


def best_sequence(scores: np.ndarray, bounds: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of every word so that the sum of scores, less a penalty for each change inside a text, is greatest.

    Most texts are in one language: where no stretch speaks for others by more
    than one change costs, nothing needs to be searched.
    """
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    total = np.zeros((len(counts), scores.shape[1]))
    held = np.flatnonzero(counts)
    if not len(held):
        return np.zeros(0, np.int64)
    total[held] = np.add.reduceat(scores, bounds[held], axis=0)
    main = total.argmax(axis=1)[text]
    if scores.shape[1] == 1:
        return main
    own = np.take_along_axis(scores, main[:, None], axis=1)[:, 0]
    others = scores.copy()
    others[np.arange(len(main)), main] = -np.inf
    lead = others.max(axis=1) - own
    # The greatest sum over any stretch is the greatest rise of the running sum; a step down between texts parts them.
    run = np.cumsum(lead) - text * (np.abs(lead).sum() + 1)
    rise = run - np.minimum.accumulate(run - lead)
    for i in np.unique(text[rise > penalty]):
        main[bounds[i]:bounds[i + 1]] = _viterbi(scores[bounds[i]:bounds[i + 1]], penalty)
    return main


def _viterbi(scores: np.ndarray, penalty: float) -> np.ndarray:
    value, came_from = scores[0], np.zeros(scores.shape, np.int16)
    own = np.arange(scores.shape[1])
    for i in range(1, len(scores)):
        top = value.argmax()
        stays = value >= value[top] - penalty
        came_from[i] = np.where(stays, own, top)
        value = np.where(stays, value, value[top] - penalty) + scores[i]
    best = np.empty(len(scores), np.int64)
    best[-1] = value.argmax()
    for i in range(len(scores) - 1, 0, -1):
        best[i - 1] = came_from[i, best[i]]
    return best


def fit_language_model(docs: DataFrame, *, text: str = "text", lang: str = "lang", key: str = "doc_id",
                       documents: int = 1000) -> LanguageModel:
    """Learn from at most so many documents of each language, chosen by a hash of their key.

    Rows with a null text or language teach nothing. Without any, the model knows no language.
    """
    known = (docs.select(F.col(lang).cast("string").alias("lang"), F.col(key).alias("key"), F.col(text).alias("text"))
             .where("lang is not null and text is not null").withColumn("lot", F.xxhash64(F.lit(17), "key")))
    # Twice as many by a share of the hashes, so that a language with most of the documents isn't sorted as a whole.
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    near = F.pmod("lot", F.lit(1 << 31)) / (1 << 31) * F.col("n") <= 2 * documents
    order = Window.partitionBy("lang").orderBy("lot", "key")
    chosen = (known.join(F.broadcast(sizes), "lang").where(near)  # a row for each language
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= documents))
    counts = (chosen.select("lang", F.col("text").cast("binary")).mapInArrow(_count_grams, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(set(counts.lang))
    seen = np.zeros((GRAMS + len(_NAMES), len(languages)))
    seen[counts.gram.to_numpy(np.int64), np.searchsorted(languages, counts.lang.to_numpy(str))] = counts.n
    grams, scripts = seen[:GRAMS] + 0.5, seen[GRAMS:]
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32),
                         scripts >= np.maximum(LEAST_SHARE * scripts.sum(axis=0), 1))


def language_of(text: Column | str, model: LanguageModel) -> Column:
    """A struct with the text's main language, its score from 0 to 1, and spans (start, end, lang) in UTF-8 bytes.

    Null, empty and letterless texts are `und` with score 0 and no spans, and
    so is every text if the model knows no language. Texts are read whole.
    """
    column = F.col(text) if isinstance(text, str) else text
    fields = "lang string, score double, spans array<struct<start:long,end:long,lang:string>>"
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"),
                       F.array().cast("array<struct<start:long,end:long,lang:string>>").alias("spans"))
    if not model.languages:
        return nothing
    return F.when(column.rlike(r"\p{L}"), measured(column, fields, model.label)).otherwise(nothing)


def held_out(key: Column) -> Column:
    """Documents that the model never learns from: a quarter of them, by the checksum of their id."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, with the held-out quarter marked."""
    docs = table(spark, tables_dir, "documents")
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_of("text", model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
