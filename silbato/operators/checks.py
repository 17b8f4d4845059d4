"""Declarative data checks that count violations instead of repairing them.

Each check returns a small DataFrame of findings. Counting checks return one
row per checked column, zero included, so a report shows what was checked as
well as what failed. NULLs are ignored by uniqueness, accepted-value and
relationship checks, and grouped together by composite-key checks.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, functions as F


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, n_failures): rows where each column is NULL, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("n_failures")) for c in columns
    ]))
    return counts.select(F.lit(table).alias("table_name"), stacked)


def values_outside(df: DataFrame, table: str, column: str, accepted: Iterable[str]) -> DataFrame:
    """(table_name, column_name, value, n_rows) for each non-NULL value outside the accepted set."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
            .groupBy(F.col(column).cast("string").alias("value")).count()
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value",
                    F.col("count").alias("n_rows")))


def duplicate_groups(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Groups of `columns` (NULLs grouping together) with more than one row, with n_rows."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1"))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _stacked(tables: Mapping[str, DataFrame], spec: Mapping[str, Sequence[str]]) -> DataFrame:
    """(table_name, column_name, value) rows: every checked column of every table, stacked.

    Values are compared as text, so columns of different types share one
    aggregation; a number's text is unique to it.
    """
    parts = []
    for table, columns in spec.items():
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        parts.append(tables[table].select(F.lit(table).alias("table_name"), F.inline(cells)))
    return union_all(parts)


def _zero_filled(found: DataFrame, spec: Mapping[str, Sequence[str]], column: str) -> DataFrame:
    expected = [(t, c) for t, cols in spec.items() for c in cols]
    base = found.sparkSession.createDataFrame(expected, "table_name string, column_name string")
    return (base.join(found, ["table_name", "column_name"], "left")
            .select("table_name", "column_name", F.coalesce(F.col(column), F.lit(0)).cast("long").alias(column)))


def duplicate_value_counts(tables: Mapping[str, DataFrame], spec: Mapping[str, Sequence[str]]) -> DataFrame:
    """(table_name, column_name, n_failures) duplicated non-NULL values for every declared column, in one shuffle."""
    stacked = _stacked(tables, spec).where(F.col("value").isNotNull())
    dup = stacked.groupBy("table_name", "column_name", "value").count().where("count > 1")
    found = dup.groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("n_failures"))
    return _zero_filled(found, spec, "n_failures")


def orphan_keys(tables: Mapping[str, DataFrame],
                     relations: Mapping[tuple[str, str], tuple[str, str]]) -> DataFrame:
    """(table_name, column_name, value, n_rows) for every foreign key of every relation, in one anti join."""
    children = union_all(
        tables[t].where(F.col(c).isNotNull())
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                F.lit(f"{pt}.{pk}").alias("parent"), F.col(c).cast("string").alias("value"))
        for (t, c), (pt, pk) in relations.items())
    counted = children.groupBy("table_name", "column_name", "parent", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    parents = union_all(
        tables[pt].select(F.lit(f"{pt}.{pk}").alias("parent"), F.col(pk).cast("string").alias("value"))
        for pt, pk in sorted(set(relations.values()))).where(F.col("value").isNotNull()).distinct()
    return (counted.join(parents, ["parent", "value"], "left_anti")
            .select("table_name", "column_name", "value", "n_rows"))
