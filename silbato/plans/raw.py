"""The raw layer: current snapshot of the landing log and landing-health reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from silbato.functions.blobs import standard_json
from silbato.functions.text import utc_date
from silbato.operators.latest import latest_per_key
from silbato.sources.schemas import RAW_COLUMNS

RAW_KEY = ("source", "natural_key")
# Order deciding the current landing of a key: newest first, then the greatest content.
LANDING_ORDER = ("fetched_at", "raw_html", "payload_json", "error")


def current_snapshot(raw: DataFrame) -> DataFrame:
    """Latest landing per (source, natural_key), last write winning even when it failed."""
    return latest_per_key(raw.select(*RAW_COLUMNS), RAW_KEY, LANDING_ORDER)


def last_good_snapshot(raw: DataFrame) -> DataFrame:
    """Latest landing with a payload per key, or the latest of all where none has one, and the last attempt's time."""
    marked = raw.select(*RAW_COLUMNS, F.col("payload_json").isNotNull().alias("_good"))
    return latest_per_key(marked, RAW_KEY, ("_good", *LANDING_ORDER), last_attempt_at=F.max("fetched_at")).drop("_good")


def tied_keys(raw: DataFrame) -> DataFrame:
    """Keys with several landings of one time, of which only the whole content can tell the current one."""
    return raw.groupBy(*RAW_KEY, "fetched_at").count().where("count > 1").select(*RAW_KEY).distinct()


def current_payloads(raw: DataFrame, tied: DataFrame) -> DataFrame:
    """The current snapshot without its page texts, which are read for the `tied` keys alone."""
    columns = [*RAW_KEY, "fetched_at", "payload_json"]
    ties = tied.toDF("_source", "_key")
    is_tied = F.col("source").eqNullSafe(F.col("_source")) & F.col("natural_key").eqNullSafe(F.col("_key"))
    newest = latest_per_key(raw.select(*columns), RAW_KEY, ("fetched_at", "payload_json"))
    return newest.join(ties, is_tied, "left_anti").unionByName(
        current_snapshot(raw.join(ties, is_tied, "left_semi")).select(*columns))


def payload_marks(raw: DataFrame, pages: DataFrame) -> DataFrame:
    """The key of each current row of the log, with a `payload_json` that only tells whether it has one: '{}' or null.

    `pages` are the log's parsed current pages, so no payload is read.
    """
    marks = [df.select(*RAW_KEY, F.lit(mark).cast("string").alias("payload_json")) for df, mark in ((raw, None), (pages, "{}"))]
    return marks[0].unionByName(marks[1]).groupBy(*RAW_KEY).agg(F.max("payload_json").alias("payload_json"))


def merge_landings(raw: DataFrame, landed: DataFrame) -> DataFrame:
    """Merge newly landed rows into a raw log or snapshot: the latest landing per key wins.

    A delayed response older than what is landed does not replace it; a
    newer failure does. Merging is associative and idempotent, so batches can
    be merged in any order, in pieces, or twice.
    """
    return current_snapshot(raw.select(*RAW_COLUMNS).unionByName(landed.select(*RAW_COLUMNS)))


def refresh_history(start: DataFrame, landed: DataFrame) -> DataFrame:
    """What each day's landings added to, replaced in and left alone of the snapshot of a log that began as `start`.

    Each key's landings are reduced to one row per day first. A running
    maximum over the days then gives its snapshot row before and after each,
    for all days in one pass and for the keys that were fetched again alone.
    """
    touched = landed.select(F.col("source").alias("_source"), F.col("natural_key").alias("_key")).distinct()
    is_touched = F.col("source").eqNullSafe(F.col("_source")) & F.col("natural_key").eqNullSafe(F.col("_key"))
    earlier = start.join(touched, is_touched, "left_semi").select(
        *RAW_COLUMNS, F.lit(False).alias("_landed"), F.lit(None).cast("date").alias("run_date"))
    rows = earlier.unionByName(landed.select(
        *RAW_COLUMNS, F.lit(True).alias("_landed"), utc_date(F.col("fetched_at")).alias("run_date")))
    rest = [c for c in RAW_COLUMNS if c not in RAW_KEY + LANDING_ORDER]
    daily = rows.groupBy(*RAW_KEY, "_landed", "run_date").agg(
        F.max(F.struct(*LANDING_ORDER, *rest)).alias("_latest"), F.count(F.lit(1)).alias("n"))
    runs = Window.partitionBy(*RAW_KEY).orderBy("_landed", "run_date")
    steps = daily.select(
        "_landed", "run_date", "n",
        F.max("_latest").over(runs.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.max("_latest").over(runs.rowsBetween(Window.unboundedPreceding, 0)).alias("after")).where("_landed")
    same = F.lit(True)
    for c in ("fetched_at", "http_status", "raw_html", "error"):
        same = same & F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}"))
    known = F.col("before").isNotNull()
    n_start = start.select(*RAW_KEY).distinct().count()
    return (steps.groupBy("run_date")
            .agg(F.sum("n").alias("n_fetched"), F.count_if(~known).alias("n_new"),
                 F.count_if(known & ~same).alias("n_replaced"), F.count_if(known & same).alias("n_unchanged"),
                 F.count_if(F.col("after.payload_json").isNull()).alias("n_failed"))
            .select("*", (F.sum("n_new").over(Window.orderBy("run_date")) + n_start).alias("n_snapshot")))


def failed_fetch_report(raw: DataFrame) -> DataFrame:
    """Per source and outcome of every logged fetch: rows, keys and the time range."""
    outcome = (F.when(F.col("http_status").isNull(), F.lit("network_error"))
               .when(F.col("http_status") != 200, F.concat(F.lit("http_"), F.col("http_status").cast("string")))
               .when(F.col("payload_json").isNull(), F.lit("no_json"))
               .when(F.col("extraction_method") == "other_json_scripts", F.lit("other_json_only"))
               .when(F.col("extraction_method") == "next_data", F.lit("ok")))
    return (raw.select("source", "natural_key", "fetched_at", outcome.alias("outcome"))
            .groupBy("source", "outcome")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("natural_key").alias("n_keys"),
                 F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at")))


def refetch_history(raw: DataFrame, current: DataFrame) -> DataFrame:
    """Per raw key: landings, failures, distinct contents, first and last landing, current status."""
    history = (raw.groupBy(*RAW_KEY).agg(
        F.count(F.lit(1)).alias("n_landings"),
        F.count_if(F.col("payload_json").isNull()).alias("n_failures"),
        F.count_distinct(F.xxhash64("payload_json"), F.md5("payload_json")).alias("n_payloads"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at")))
    last = current.select(*RAW_KEY, F.col("http_status").alias("last_status"))
    return history.join(last, list(RAW_KEY), "left")


def vanished_matches(raw: DataFrame, current: DataFrame) -> DataFrame:
    """Keys whose current landing has no payload although an earlier landing had one."""
    last_good = (raw.where(F.col("payload_json").isNotNull())
                 .groupBy(*RAW_KEY).agg(F.max("fetched_at").alias("last_good_at")))
    failed = current.where(F.col("payload_json").isNull()).select(
        *RAW_KEY, F.col("fetched_at").alias("failed_at"), "http_status", "error")
    return failed.join(last_good, list(RAW_KEY), "inner").select(
        "source", "natural_key", "last_good_at", "failed_at", "http_status", "error")


def _entries(value: F.Column) -> F.Column:
    """Top-level keys of a JSON value (as a variant) if it is an object, else its JSON type name."""
    schema = F.schema_of_variant(value)
    type_name = (F.when(F.is_variant_null(value), F.lit("null"))
                 .when(schema.startswith("OBJECT"), F.lit("object"))
                 .when(schema.startswith("ARRAY"), F.lit("array"))
                 .when(schema == "STRING", F.lit("string"))
                 .when(schema == "BOOLEAN", F.lit("boolean"))
                 .otherwise(F.lit("number")))
    keys = F.map_keys(F.try_variant_get(value, "$", "map<string,variant>"))
    return F.when(type_name == "object", keys).otherwise(F.array(type_name))


def payload_keys(current: DataFrame) -> DataFrame:
    """Which top-level keys (or JSON types) each extracted blob carries, and on how many current pages."""
    payload = F.try_parse_json(standard_json(F.col("payload_json")))
    main = F.try_variant_get(payload, "$.next_data", "variant")
    others = F.try_variant_get(payload, "$.other_json_scripts", "array<variant>")
    main_entries = F.when(main.isNotNull(), F.transform(_entries(main), lambda k: F.struct(
        F.lit("next_data").alias("blob"), k.alias("entry"))))
    other_entries = F.flatten(F.transform(F.coalesce(others, F.array()), lambda v: F.transform(
        _entries(v), lambda k: F.struct(F.lit("other_json_scripts").alias("blob"), k.alias("entry")))))
    per_page = F.array_distinct(F.concat(F.coalesce(main_entries, F.array()), other_entries))
    return (current.where(F.col("payload_json").isNotNull())
            .select(F.explode(per_page).alias("e"))
            .groupBy(F.col("e.blob").alias("blob"), F.col("e.entry").alias("entry"))
            .agg(F.count(F.lit(1)).alias("n_pages")))
