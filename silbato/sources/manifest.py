"""Hand-kept match lists (manifests) as fetch work items."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _blank(col):
    return F.col(col).isNull() | (F.col(col) == "")


def normalize_manifest(manifest: DataFrame) -> DataFrame:
    """(manifest_name, entry_no, natural_key, url) for entries with a URL; a bare URL is its own key."""
    key = F.when(_blank("slug"), F.col("url")).otherwise(F.col("slug"))
    return manifest.where(~_blank("url")).select("manifest_name", "entry_no", key.alias("natural_key"), "url")


def manifest_rejects(manifest: DataFrame) -> DataFrame:
    """Entries that cannot be fetched because they have no URL, quarantined with a reason."""
    return manifest.where(_blank("url")).select("manifest_name", "entry_no", "slug",
                                                F.lit("missing url").alias("reason"))
