"""URL filters: hand-written rules by host and path, and a model of URL spelling for all that no rule decides."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from silbato.llm.columns import sampled, table

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
         "net/fr/": "block"}
GRAM_SIZES = (3, 4, 5)
HASHED_GRAMS = 1 << 14
ALLOW, BLOCK = "allow", "block"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path of a URL; both empty where it is null or has no `://`."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host and start of the path) that fits the URL's host, or a domain above it; else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, told apart by a prefix; each end is marked."""
    def of(text: Column, n: int, prefix: str) -> Column:  # a look-ahead finds overlapping ones in one pass
        return F.transform(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)), lambda g: F.concat(F.lit(prefix), g))

    ends = {"h": F.concat(F.lit("^"), host, F.lit("$")), "p": F.concat(F.lit("^"), path, F.lit("$"))}
    return F.array_distinct(F.concat(*[of(text, n, prefix) for prefix, text in ends.items() for n in GRAM_SIZES]))


def fit_url_model(labelled: DataFrame, *, rows: int = 20_000) -> PipelineModel | str:
    """Logistic regression on hashed n-grams, from columns host, path and verdict; at most `rows` different URLs.

    If all labelled URLs have one verdict, that verdict; without any, allow.
    """
    known = labelled.where(F.col("verdict").isin(ALLOW, BLOCK)).select("host", "path", "verdict").distinct()
    chosen = (sampled(known.withColumn("url", F.concat_ws("/", "host", "path", "verdict")), "url", rows)
              .select(_grams(F.col("host"), F.col("path")).alias("grams"),
                      (F.col("verdict") == BLOCK).cast("double").alias("label")))
    kinds = chosen.groupBy("label").count().collect()
    if len(kinds) < 2:
        return BLOCK if kinds and kinds[0]["label"] else ALLOW
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=HASHED_GRAMS, binary=True)
    regression = LogisticRegression(regParam=1e-3, maxIter=30)
    return Pipeline(stages=[hashing, regression]).fit(chosen)


def filter_urls(pages: DataFrame, labelled: DataFrame | None = None, *, url: str = "url",
                rules: dict[str, str] = RULES) -> DataFrame:
    """Each row of `pages` in a struct `page`, with host, path, rule and verdict.

    The longest fitting rule decides; other URLs get the model's verdict. The
    model learns from `labelled` (host, path, verdict), by default the URLs of
    `pages` that a rule decides. Null URLs and those without `://` are judged as
    empty host and path.
    """
    host, path = host_and_path(F.col(f"page.`{url}`"))
    split = pages.select(F.struct("*").alias("page")).withColumns({"host": host, "path": path})
    ruled = split.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.element_at(F.create_map(*[F.lit(x) for item in rules.items() for x in item]), F.col("rule"))
    model = fit_url_model(labelled or ruled.where(F.col("rule").isNotNull()).select("host", "path", verdict.alias("verdict")))
    if isinstance(model, str):
        return ruled.withColumn("verdict", F.coalesce(verdict, F.lit(model)))
    judged = model.transform(ruled.withColumn("grams", _grams(F.col("host"), F.col("path"))))
    learnt = F.when(F.col("prediction") == 1, F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return judged.select("page", "host", "path", "rule", F.coalesce(verdict, learnt).alias("verdict"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page, by rule or by the model."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return filter_urls(pages).select("page.page_id", "host", "path", "rule", "verdict")
