"""Spelling variants: words one edit apart, grouped under their most common form.

Comparing every word with every other one is out of the question, and a word's
own one-edit neighbourhood over a full alphabet is large. So letters are first
hashed to a few symbols. The neighbourhood of such a reduced word is small, it
meets the reduced vocabulary in an equi-join, and each meeting is then verified
on the words themselves.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, functions as F

from silbato.llm.columns import stored

SYMBOLS = 8
MIN_LENGTH, MIN_COUNT = 5, 3
RUN = r"[A-Za-zÀ-ÿ]+"
LETTERS = ascii_lowercase + "".join(map(chr, range(0xC0, 0x100)))


def letter_runs(docs: DataFrame, *, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Columns key and word, one row for each run of letters in the texts; only A-Z are lower-cased.

    Null and empty texts have none; repeated documents count again.
    """
    runs = docs.select(F.col(key).alias("key"), F.explode(F.regexp_extract_all(text, F.lit(RUN), 0)).alias("run"))
    lower = F.when(F.col("run").rlike("[A-Z]"), F.translate("run", ascii_uppercase, ascii_lowercase)).otherwise(F.col("run"))
    return runs.select("key", lower.alias("word"))


def reduced(word: Column, symbols: int = SYMBOLS) -> Column:
    """The word over an alphabet of so many symbols."""
    return F.translate(word, LETTERS, "".join(chr(97 + ord(c) % symbols) for c in LETTERS))


def neighbourhood(short: Column, symbols: int = SYMBOLS) -> Column:
    """A reduced word, first, and all that one edit makes of it, as hashes.

    Of each two neighbours only one leads to the other: the longer one by a
    deletion, whose counterpart is the insertion, and among equally long ones
    that with the lesser symbol by a replacement.
    """
    before, after = (lambda i: F.substring(short, F.lit(1), i - 1)), (lambda i: F.substring(short, i + 1, F.length(short)))
    places, alphabet = F.sequence(F.lit(1), F.length(short)), F.array(*[F.lit(chr(97 + s)) for s in range(symbols)])
    deleted = F.transform(places, lambda i: F.concat(before(i), after(i)))
    replaced = F.transform(places, lambda i: F.transform(
        F.filter(alphabet, lambda s: s > F.substring(short, i, F.lit(1))), lambda s: F.concat(before(i), s, after(i))))
    keys = F.array_distinct(F.concat(F.array(short), deleted, F.flatten(replaced)))
    return F.when(F.length(short) > 0, F.transform(keys, lambda k: F.xxhash64(k)))


def near_pairs(vocabulary: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """Every two words (a, b) of a vocabulary (word, n) that differ by one edit, once, with their counts.

    Neighbourhoods are many times larger than the vocabulary, which Spark's
    estimates do not see: the hint keeps it from broadcasting them.
    """
    short = reduced(F.col("word"), symbols)
    probes = vocabulary.select(F.col("word").alias("a"), F.col("n").alias("n_a"),
                               F.posexplode(neighbourhood(short, symbols)).alias("place", "key"))
    found = vocabulary.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.xxhash64(short).alias("key"))
    once = (F.col("place") > 0) | (F.col("a") < F.col("b"))  # equal when reduced: both lead to each other
    return (probes.join(found.hint("merge"), "key").where(once & (F.levenshtein("a", "b", 1) == 1))
            .select("a", "n_a", "b", "n_b"))


def follow(links: DataFrame) -> DataFrame:
    """For links (word, root), the last word that each leads to. Chains halve in every round."""
    links = stored(links, "roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(links.join(further.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                   F.col("further").isNotNull().alias("moved")), "roots")
        if longer.where("moved").isEmpty():
            return links
        links = longer.select("word", "root")


def spelling_groups(words: DataFrame, *, word: str = "word", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                    symbols: int = SYMBOLS) -> DataFrame:
    """Columns word, form, root, n, n_near and form_n for each different word with enough letters and occurrences.

    `words` has a row for each occurrence. A word's form is the most common
    word one edit away (the first in code-point order among equals), if that
    has at least twice as many occurrences. The root is where following the
    forms ends: the word itself if it has none. Nulls are left out, and no
    words give no rows.
    """
    counts = (words.where(F.length(word) >= min_length).groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n"))
              .where(F.col("n") >= min_count))
    vocabulary = stored(counts, "vocabulary")
    sides = [F.struct(F.col(x).alias("word"), F.col(f"n_{x}").alias("n"), F.col(y).alias("near"), F.col(f"n_{y}").alias("near_n"))
             for x, y in ("ab", "ba")]
    alone = vocabulary.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("long").alias("near_n"))
    nearest = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))))
    formed = (near_pairs(vocabulary, symbols).select(F.inline(F.array(*sides))).unionByName(alone)
              .groupBy("word", "n").agg(F.count("near").alias("n_near"), nearest.alias("best")))
    has_form = -F.col("best.n") >= 2 * F.col("n")
    formed = stored(formed.select("word", F.when(has_form, F.col("best.word")).alias("form"), "n", "n_near",
                                  F.when(has_form, -F.col("best.n")).alias("form_n")), "forms")
    roots = follow(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return (formed.join(roots.hint("merge"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
