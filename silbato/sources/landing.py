"""Landing fetched responses as raw rows.

A landed row keeps the whole response and adds the JSON blobs embedded in its
HTML. Only successful (HTTP 200) responses with a body are parsed; network
errors and non-200 responses are kept as rows with no payload, because a
failed refetch is itself information (it replaces the previous landing).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from silbato.functions.blobs import embedded_blobs, same_json
from silbato.functions.html import main_script_text, other_json_texts, scripts
from silbato.sources.schemas import RAW_COLUMNS


def _parseable(df: DataFrame) -> Column:
    return (F.col("http_status") == 200) & F.col("raw_html").isNotNull()


def with_blobs(df: DataFrame, html: str = "raw_html") -> DataFrame:
    """Add a `_blobs` struct (payload_json, next_data, n_other_scripts, extraction_method).

    Scripts are located on the JVM; only their texts of parseable rows reach
    the Python JSON check.
    """
    found = df.withColumn("_scripts", F.when(_parseable(df), scripts(F.col(html))))
    blobs = embedded_blobs(main_script_text(F.col("_scripts")), other_json_texts(F.col("_scripts")))
    return found.withColumn("_blobs", blobs).drop("_scripts")


def land(fetches: DataFrame) -> DataFrame:
    """Turn fetched responses into raw landing rows (one per response, repeats kept)."""
    landed = with_blobs(fetches)
    return landed.select(
        *[F.col(c) for c in ("source", "natural_key", "source_url", "fetched_at", "http_status", "raw_html")],
        F.col("_blobs.payload_json").alias("payload_json"),
        F.col("_blobs.extraction_method").alias("extraction_method"),
        F.col("error"),
    ).select(*RAW_COLUMNS)


def extract_page_json(pages: DataFrame) -> DataFrame:
    """Per stored page: its main JSON blob, the count of other JSON blobs and the extraction method."""
    landed = with_blobs(pages)
    return landed.select(
        "source_url", "fetched_at", "http_status",
        F.col("_blobs.next_data").alias("next_data"),
        F.coalesce(F.col("_blobs.n_other_scripts"), F.lit(0)).alias("n_other_scripts"),
        F.col("_blobs.extraction_method").alias("extraction_method"),
    )


def reextract(log: DataFrame) -> DataFrame:
    """Each landing's payload worked out again from its stored page, marked where it differs from the stored one."""
    payload = F.col("_blobs.payload_json")
    return with_blobs(log).select(
        "source", "natural_key", "fetched_at", payload.alias("payload_json"),
        F.col("_blobs.extraction_method").alias("extraction_method"),
        (~same_json(F.col("payload_json"), payload)).alias("changed"))
