"""A quality classifier learnt from trusted good documents and unlabelled text alone.

No document needs to be known as bad. Unlabelled text is a mixture of good and
bad; with the share of good text known, the risk of taking bad text for good
can be written in terms of the trusted and the unlabelled documents. The
estimate of that risk is kept from falling below zero, which would otherwise
reward overfitting (non-negative positive-unlabelled learning).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from silbato.llm.columns import measured, sampled, stored, table
from silbato.llm.signals import text_signals
from silbato.llm.words import ALNUM_TABLE, find_words, slices

HIDDEN = 16
WORD_GROUPS = 1 << 14


def word_groups(texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Text and group of each different word, by its hash."""
    w = find_words(texts, ALNUM_TABLE)
    groups = (w.hashes() % np.uint64(WORD_GROUPS)).astype(np.int64)
    return np.divmod(np.unique(np.repeat(np.arange(len(texts)), w.counts) * WORD_GROUPS + groups), WORD_GROUPS)


def _count_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many trusted and other texts hold a word of each group; the last group counts the texts."""
    total = np.zeros((2, WORD_GROUPS + 1), np.int64)
    for batch in batches:
        flags, texts = np.array(batch.column(0).to_pylist(), bool), batch.column(1).to_pylist()
        for flag in (0, 1):
            for part in slices([texts[i] for i in np.flatnonzero(flags == flag)]):
                total[flag, :-1] += np.bincount(word_groups(part)[1], minlength=WORD_GROUPS)
                total[flag, -1] += len(part)
    yield pa.RecordBatch.from_arrays([pa.array(np.repeat([False, True], WORD_GROUPS + 1)), pa.array(np.tile(np.arange(WORD_GROUPS + 1), 2)),
                                      pa.array(total.ravel())], ["trusted", "word_group", "n"])


def word_evidence(texts: DataFrame) -> np.ndarray:
    """For each group of words how much likelier it is in trusted texts than in others, as a logarithm; 0 for unknown ones."""
    counts = (texts.select("trusted", F.col("t").cast("binary")).mapInArrow(_count_groups, "trusted boolean, word_group long, n long")
              .groupBy("trusted", "word_group").agg(F.sum("n").alias("n")).collect())
    n = np.zeros((2, WORD_GROUPS + 1))
    for flag, group, count in counts:
        n[int(flag), group] = count
    shares = (n[:, :-1] + 1) / (n[:, -1:] + 2)
    return np.where(n[:, :-1].sum(axis=0) > 0, np.log(shares[1] / shares[0]), 0)


def text_features(texts: Sequence[bytes | None], evidence: np.ndarray) -> dict[str, np.ndarray]:
    """What the model sees of each text: logarithms of its surface signals per word, and what its words speak for."""
    parts = [_word_features(part, evidence) for part in slices(texts)]
    return {"x": np.concatenate([_surface_features(texts), np.concatenate(parts) if parts else np.zeros((0, 2))], axis=1)}


def _word_features(texts: Sequence[bytes | None], evidence: np.ndarray) -> np.ndarray:
    """The mean evidence of each text's different words, and the share of those that speak against it."""
    text, group = word_groups(texts)
    n = np.maximum(np.bincount(text, minlength=len(texts)), 1)
    own = evidence[group]
    return np.stack([np.bincount(text, own, minlength=len(texts)) / n, np.bincount(text, own < -0.3, minlength=len(texts)) / n], axis=1)


def _surface_features(texts: Sequence[bytes | None]) -> np.ndarray:
    s = {k: v.astype(float) for k, v in text_signals(texts).items()}
    words = np.maximum(s["n_words"], 1)
    ratios = [s[k] / words for k in ("n_symbols", "n_repeat_words", "n_stutters", "n_upper", "n_marks", "n_dup_lines")]
    columns = [np.log1p(20 * r) for r in ratios] + [s["word_chars"] / words / 4, np.log1p(s["n_words"]) / 4]
    return np.stack(columns, axis=1)


@dataclass
class Model:
    """One hidden layer; `score` is near 1 for text like the trusted documents."""

    center: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    prior: float
    evidence: np.ndarray | None = None

    def inputs(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.center) / self.scale, -6, 6)

    def hidden(self, z: np.ndarray) -> np.ndarray:
        return np.tanh(z @ self.layers[0] + self.layers[1])

    def margin(self, x: np.ndarray) -> np.ndarray:
        return self.hidden(self.inputs(x)) @ self.layers[2] + self.layers[3]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))


def train(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, *, steps: int = 1500,
          batch: int = 1024, seed: int = 3) -> Model:
    """Minimise the non-negative unbiased risk by Adam; `prior` is the share of good text among the unlabelled."""
    rng = np.random.default_rng(seed)
    everything = np.concatenate([trusted, unlabelled])
    model = Model(everything.mean(axis=0), everything.std(axis=0) + 0.05,
                  [rng.normal(0, 0.4, (trusted.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.3, HIDDEN), np.zeros(1)], prior)
    p_all, u_all = model.inputs(trusted), model.inputs(unlabelled)
    first, second = [np.zeros_like(w) for w in model.layers], [np.zeros_like(w) for w in model.layers]
    sigmoid = lambda g: 1 / (1 + np.exp(-np.clip(g, -30, 30)))
    for step in range(1, steps + 1):
        z = np.concatenate([p_all[rng.integers(0, len(p_all), batch)], u_all[rng.integers(0, len(u_all), batch)]])
        h = model.hidden(z)
        s = sigmoid(h @ model.layers[2] + model.layers[3])
        slope = s * (1 - s)
        bad_risk = s[batch:].mean() - prior * s[:batch].mean()
        if bad_risk >= 0:
            pull = np.concatenate([-2 * prior * slope[:batch], slope[batch:]]) / batch
        else:  # below zero it is an artefact of overfitting: undo it
            pull = np.concatenate([prior * slope[:batch], -slope[batch:]]) / batch
        back = np.outer(pull, model.layers[2]) * (1 - h * h)
        grads = [z.T @ back, back.sum(axis=0), h.T @ pull, pull.sum(keepdims=True)]
        for i, g in enumerate(grads):
            g = g + 1e-4 * model.layers[i]
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            model.layers[i] -= 0.01 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return model


def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good text among the unlabelled, without any text known as bad.

    Above any score lies at most the good share of the unlabelled texts times
    the share of trusted texts there, and bad ones on top. Where the ratio of
    the two is least, hardly any bad text is left. Each half of the texts is
    scored by a model of the other half, whose training stops early lest it learn single texts.
    """
    if min(len(trusted), len(unlabelled)) < 20:
        return 0.5
    shares = []
    for own in (0, 1):
        model = train(trusted[1 - own::2], unlabelled[1 - own::2], 0.5, steps=60)
        good, mixed = np.sort(model.margin(trusted[own::2])), np.sort(model.margin(unlabelled[own::2]))
        at = np.quantile(good, np.linspace(0, 0.5, 51))
        shares.append([1 - np.searchsorted(scores, at) / len(scores) for scores in (good, mixed)])
    above_good, above_mixed = np.mean(shares, axis=0)
    doubt = np.sqrt(above_good * (1 - above_good) / len(trusted)) + np.sqrt(above_mixed * (1 - above_mixed) / len(unlabelled))
    least = np.argmin((above_mixed + doubt) / above_good)
    return float(np.clip(above_mixed[least] / above_good[least], 0.02, 0.98))


def held_out(key: Column) -> Column:
    """Documents that no model learns from: a third of them, by the checksum of their id."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_quality_model(docs: DataFrame, labels: DataFrame, *, text: str = "text", key: str = "doc_id",
                      label: str = "quality", prior: float | None = None, trusted_rows: int = 10_000,
                      unlabelled_rows: int = 20_000) -> Model | None:
    """Fit on at most so many trusted and unlabelled documents outside the held-out third; None if there are none.

    Only labels of good documents are used. The share of good ones among all is
    given as `prior` or estimated. What words speak for comes from one half of
    the chosen documents and the model from the other. Repeated rows count
    again.
    """
    known = labels.where((F.col(label) == 1) & F.col(key).isNotNull() & ~held_out(F.col(key)))
    trusted = sampled(known.select(F.col(key).alias("k")).distinct(), "k", trusted_rows)
    texts = docs.where(F.col(key).isNotNull() & ~held_out(F.col(key))).select(F.col(key).alias("k"), F.col(text).alias("t"))
    others = sampled(texts.select("k").distinct(), "k", unlabelled_rows)
    chosen = trusted.withColumn("trusted", F.lit(True)).unionByName(others.withColumn("trusted", F.lit(False)))
    rows = stored(texts.join(F.broadcast(chosen), "k"), "quality_sample")
    half = F.pmod(F.xxhash64(F.lit(5), "k"), F.lit(2))
    evidence = word_evidence(rows.where(half == 0))
    features = measured("t", "x array<double>", lambda t: {"x": _rows(text_features(t, evidence)["x"])})
    found = rows.where(half == 1).select("trusted", features.x.alias("x")).toPandas()
    good, mixed = (np.array(found.x[found.trusted == flag].tolist(), float) for flag in (True, False))
    if not len(good) or not len(mixed):
        return None
    share = estimate_prior(good, mixed) if prior is None else float(np.clip(prior, 0.02, 0.98))
    return replace(train(good, mixed, share), evidence=evidence)


def _rows(x: np.ndarray) -> np.ndarray:
    rows = np.empty(len(x), object)
    rows[:] = list(x)
    return rows


def quality_score(text: Column | str, model: Model | None) -> Column:
    """Score from 0 to 1 for each text; 0.5 for all if there was nothing to learn from. Null counts as empty."""
    if model is None:
        return F.lit(0.5)
    return measured(text, "score double", lambda t: {"score": model.score(text_features(t, model.evidence)["x"])}).score


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict for every document, with the held-out third marked."""
    docs = table(spark, tables_dir, "documents")
    model = fit_quality_model(docs, table(spark, tables_dir, "labels"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
