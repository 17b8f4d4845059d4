"""Shared column and table helpers of the training-data operators."""

from __future__ import annotations

import os
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from silbato.llm.words import by_slice
from silbato.workspace import new_run_dir


def measured(text: Column | str, fields: str, measure: Callable) -> Column:
    """A struct column with what `measure` finds in each text.

    `measure` takes a list of texts as UTF-8 bytes (None where null) and
    returns equally long arrays by field name. The column is marked as not
    deterministic, so that Spark computes it once per row even where a filter
    uses it.
    """
    names = [field.split()[0] for field in fields.split(",")]

    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(by_slice(texts.tolist(), measure), columns=names)

    column = F.col(text) if isinstance(text, str) else text
    return F.pandas_udf(run, fields).asNondeterministic()(column.cast("binary"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to a new folder of the shared workspace and read from there.

    This fixes what later steps see, however often executors are lost.
    """
    path = os.path.join(new_run_dir(df.sparkSession, name), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def sampled(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most `rows` rows, the same ones each time: those whose key has the lowest hash."""
    return df.orderBy(F.xxhash64(F.lit(17), key), key).limit(rows)
