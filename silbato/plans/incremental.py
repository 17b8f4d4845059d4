"""Parsed pages after new landings: only the pages of keys that were landed again are parsed.

Every table of the warehouse derives from the parsed pages, so a build over
them equals a full rebuild of the longer log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from silbato.plans import raw as raw_plans, staging


def _of_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = keys.select(F.col("source").alias("_source"), F.col("natural_key").alias("_key"))
    return df.join(keys, F.col("source").eqNullSafe(F.col("_source"))
                   & F.col("natural_key").eqNullSafe(F.col("_key")), how)


def landed_pages(start: DataFrame, landed: DataFrame) -> DataFrame:
    """Current pages, parsed, of the keys in `landed`, which may be older than their landing in `start`."""
    rivals = _of_keys(start, landed.select(*raw_plans.RAW_KEY).distinct(), "left_semi")
    return staging.header_from_pages(staging.parsed_pages(raw_plans.merge_landings(rivals, landed)))


def refreshed_pages(pages: DataFrame, landed: DataFrame, fresh: DataFrame) -> DataFrame:
    """`pages` of the log before `landed`, with the `fresh` pages in place of those of the keys landed again."""
    return _of_keys(pages, landed.select(*raw_plans.RAW_KEY).distinct(), "left_anti").unionByName(fresh)
