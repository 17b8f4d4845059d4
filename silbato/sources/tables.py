"""Readers for the pipeline's input tables, each under its declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from silbato.sources import schemas

RAW_MATCHES = "raw_matches"
MATCH_FETCHES = "match_fetches"
RESULTS_PAGES = "results_pages"
MATCH_MANIFEST = "match_manifest"
MATCH_SHEETS = "match_sheets"
PARTNER_MATCHES = "partner_matches"

_DECLARED = {
    RAW_MATCHES: schemas.RAW_SCHEMA,
    MATCH_FETCHES: schemas.FETCH_SCHEMA,
    RESULTS_PAGES: schemas.RESULTS_PAGE_SCHEMA,
    MATCH_MANIFEST: schemas.MANIFEST_SCHEMA,
    MATCH_SHEETS: schemas.MATCH_SHEET_SCHEMA,
    PARTNER_MATCHES: schemas.RAW_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table in a folder of tables: `<dir>/<name>.parquet`, or `<dir>/<name>` if that exists."""
    path = os.path.join(tables_dir, f"{name}.parquet")
    if "://" not in tables_dir and not os.path.exists(path) and os.path.exists(os.path.join(tables_dir, name)):
        return os.path.join(tables_dir, name)
    return path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the pipeline's tables from `tables_dir` with its declared schema."""
    return spark.read.schema(_DECLARED[name]).parquet(table_path(tables_dir, name))


def read_raw(spark: SparkSession, *paths: str) -> DataFrame:
    """Scan a raw landing log, kept in one or more Parquet tables, under the raw schema."""
    return spark.read.schema(schemas.RAW_SCHEMA).parquet(*paths)
