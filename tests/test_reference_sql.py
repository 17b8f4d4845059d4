"""Each job that has reference SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import os

import pytest

from silbato import jobs
from silbato.reference_sql import all_sql
from tests.compare import diff, rows_of_duckdb, rows_of_spark

CASES = sorted(all_sql().items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, name, sql):
    tables_dir = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, tables_dir)
    cols, expected = rows_of_duckdb(sql, tables_dir)
    assert df.columns == cols
    got = rows_of_spark(df)
    assert got == expected, diff(got, expected)
