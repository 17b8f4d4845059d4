"""Quality rules whose cutoffs keep the false rejection of good documents under a proven limit.

Each rule rejects a document if one of its signals lies above a cutoff. Of the
labelled documents, one half proposes cutoffs: for a level q, every rule's
cutoff is the value that a share q of the good documents exceeds. The other
half tests the levels, from the laxest to the strictest, by an exact binomial
bound on the share of good documents that the rules would reject. Testing in
that order stops at the first level that fails, so the levels of a stratum
need no further correction; the risk is divided among the strata.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, functions as F

from silbato.llm.columns import measured, stored, table
from silbato.llm.signals import SIGNALS, text_signals

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
LEVELS = (0.0, 0.0005, 0.001, 0.002, 0.005, 0.01, 0.02)
LOSS = 5  # a good document lost weighs as much as so many bad ones kept, among the certified levels
MARGIN = 1.25  # the laxest level's cutoffs lie this factor above all good documents of the proposing half

RULES = {
    "symbols_per_word": "s.n_symbols / greatest(s.n_words, 1)",
    "marks_per_word": "s.n_marks / greatest(s.n_words, 1)",
    "capitals_per_character": "s.n_upper / greatest(s.word_chars, 1)",
    "repeated_share": "s.n_repeat_words / greatest(s.n_words, 1)",
    "stutter_share": "s.n_stutters / greatest(s.n_words, 1)",
    "repeated_lines_per_word": "s.n_dup_lines / greatest(s.n_words, 1)",
    "word_length": "s.word_chars / greatest(s.n_words, 1)",
}
"""What each rule measures, over the signals `s` of a text."""


def binomial_upper(rejected: int, n: int, risk: float) -> float:
    """The largest share that `rejected` of n is still compatible with at this risk (Clopper-Pearson)."""
    if rejected >= n:
        return 1.0
    ways = math.lgamma(n + 1) - math.lgamma(rejected + 1) - math.lgamma(n - rejected + 1)
    low, high = rejected / n, 1.0
    for _ in range(50):
        p = (low + high) / 2
        term = math.exp(ways + rejected * math.log(p) + (n - rejected) * math.log1p(-p)) if p < 1 else 0.0
        tail, k = 0.0, rejected
        while term > 1e-17 * tail:  # below the mean, each term is smaller than the one before
            tail += term
            term *= k * (1 - p) / ((n - k + 1) * p)
            k -= 1
        low, high = (p, high) if tail > risk else (low, p)
    return high


def choose_cutoffs(labelled: DataFrame, max_false_rejection: float, risk: float) -> dict[str, list[float]]:
    """Cutoffs of all rules by stratum, from columns stratum, label (1: good), proposes and one for each rule.

    Strata in which no level can be certified, for want of labelled documents
    or because good ones look like bad ones, get none. Only each stratum's
    proposed cutoffs and counts of rejected documents are collected.
    """
    good = F.coalesce(F.col("label") == 1, F.lit(False))
    shares = F.array(*[F.lit(1 - q) for q in LEVELS])
    proposed = labelled.where(good & F.col("proposes")).groupBy("stratum").agg(
        *[F.percentile_approx(name, shares, 10_000).alias(name) for name in RULES]).collect()
    levels = {r.stratum: [[r[name][i] * (1 if q else MARGIN) for name in RULES] for i, q in enumerate(LEVELS)]
              for r in proposed}
    cuts = labelled.sparkSession.createDataFrame(list(levels.items()), "stratum string, cuts array<array<double>>")
    rejected = [F.greatest(*[F.col(name) > F.col("cuts")[i][j] for j, name in enumerate(RULES)]) for i in range(len(LEVELS))]
    counts = (labelled.join(F.broadcast(cuts), "stratum", "left").groupBy("stratum", good.alias("good"), "proposes")
              .agg(F.count("*").alias("n"), F.array(*[F.count_if(r) for r in rejected]).alias("rejected")).collect())
    found = {(r.stratum, r.good, r.proposes): (r.n, r.rejected) for r in counts}
    n_strata = len({r.stratum for r in counts})
    cutoffs = {}
    for stratum, own in levels.items():
        n_proposing, lost = found[stratum, True, True]
        n_testing, failed = found.get((stratum, True, False), (0, []))
        n_bad, caught = found.get((stratum, False, True), (1, [0] * len(LEVELS)))
        best = 0.0
        for i in range(len(LEVELS) if n_testing else 0):
            if binomial_upper(failed[i], n_testing, risk / n_strata) > max_false_rejection:
                break
            gain = caught[i] / n_bad - LOSS * lost[i] / n_proposing
            if gain > best:
                best, cutoffs[stratum] = gain, own[i]
    return cutoffs


def apply_quality_rules(docs: DataFrame, labels: DataFrame, *, text: str = "text", key: str = "doc_id",
                        stratum: str = "lang", label: str = "quality", max_false_rejection: float = 0.05,
                        risk: float = 0.05) -> DataFrame:
    """The documents with a struct column `rules`: the signals, base_failed, failed (names of rules) and kept.

    A document fails the base rules if it has under ten words or over a fifth
    of its words in repeated five-word windows. Others are kept unless a rule
    of their stratum rejects them; at confidence 1 - risk, that befalls at most
    max_false_rejection of the good documents in every stratum. The cutoffs
    come from all labelled documents.

    A null text counts as empty and fails the base rules. A null stratum is a
    stratum of its own. Repeated rows are judged alike. Labels that are null,
    or without a document, are passed over; without labels only the base rules
    hold.
    """
    spark = docs.sparkSession
    passes = (F.col("s.n_words") >= MIN_WORDS) & (100 * F.col("s.n_repeat_words")
                                                   <= MAX_REPEAT_PERCENT * F.col("s.n_words"))
    known = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
             .select(F.col(key).alias("k"), F.col(label).cast("int").alias("label")))
    # Measured before the join, so that no text is shuffled however many labels there are.
    labelled = (docs.where(F.col(key).isNotNull())
                .select(F.col(key).alias("k"), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
                        measured(text, SIGNALS, text_signals).alias("s")).where(passes)
                .select("k", "stratum", *[F.expr(value).cast("double").alias(name) for name, value in RULES.items()])
                .join(known, "k")
                .select("stratum", "label", (F.xxhash64(F.lit(5), "k") % 2 == 0).alias("proposes"), *RULES))
    cutoffs = choose_cutoffs(stored(labelled, "labelled_signals"), max_false_rejection, risk)
    cuts = spark.createDataFrame([(k, v) for k, v in cutoffs.items()], "rules_stratum string, cuts array<double>")

    failed = F.array_compact(F.array(*[F.when(F.expr(value) > F.col("cuts")[i], F.lit(name))
                                       for i, (name, value) in enumerate(RULES.items())]))
    verdict = F.struct("s.*", (~passes).alias("base_failed"), F.coalesce(failed, F.array().cast("array<string>"))
                       .alias("failed"), (passes & (F.coalesce(F.size(failed), F.lit(0)) <= 0)).alias("kept"))
    # The wide rows meet the cutoffs in a broadcast: there is one row for each stratum.
    return (docs.select(F.struct("*").alias("d"))
            .select("d", measured(F.col(f"d.`{text}`"), SIGNALS, text_signals).alias("s"),
                    F.coalesce(F.col(f"d.`{stratum}`").cast("string"), F.lit("")).alias("rules_stratum"))
            .join(F.broadcast(cuts), "rules_stratum", "left")
            .select("d", verdict.alias("rules")))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signals and verdict of the quality rules for every document."""
    judged = apply_quality_rules(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return judged.select("d.doc_id", "rules.n_words", "rules.word_chars", "rules.n_symbols", "rules.n_dup_lines",
                         "rules.n_repeat_words", "rules.base_failed", "rules.kept", "rules.failed")
