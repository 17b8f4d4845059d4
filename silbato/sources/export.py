"""Exporting the raw snapshot as named HTML and JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from silbato.functions.text import safe_file_name


def snapshot_documents(current: DataFrame) -> DataFrame:
    """(source, natural_key, file_name, kind, content): an html and a json document per current row."""
    name = safe_file_name(F.col("natural_key"))
    docs = F.array(
        F.struct(F.lit("html").alias("kind"), F.concat(name, F.lit(".html")).alias("file_name"),
                 F.col("raw_html").alias("content")),
        F.struct(F.lit("json").alias("kind"), F.concat(name, F.lit(".json")).alias("file_name"),
                 F.col("payload_json").alias("content")))
    return (current.select("source", "natural_key", F.inline(docs)).where(F.col("content").isNotNull())
            .select("source", "natural_key", "file_name", "kind", "content"))


def write_documents(docs: DataFrame, path: str) -> None:
    """Write the documents under `path`, one record per document, split by source and kind.

    Each record carries its file name and content; the folder is written by
    the executors in parallel, whatever the number of documents.
    """
    docs.write.mode("errorifexists").partitionBy("source", "kind").json(path)
