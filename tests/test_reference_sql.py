"""Each job against its DuckDB reference statement, on two data sets."""

import pytest

from clustrum.plans.reference_sql import reference_sql
from compare import diff, duckdb_rows
from registry import JOBS

SQL = reference_sql()
NAMES = sorted(n for n in SQL if n in JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    path = f"{data_dir}/{folder}"
    df = JOBS[name](spark, path)
    rows = df.collect()
    cols, expected = duckdb_rows(path, SQL[name])
    assert diff(rows, df.columns, cols, expected) is None
