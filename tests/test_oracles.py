"""Each job that has expected-result SQL beside it equals that SQL run by DuckDB
over the same tables, compared as multisets of rows."""

from __future__ import annotations

import pytest

from stratus import jobs
from tests.compare import SQL_DIR, diff, duckdb_result

SQL_FILES = sorted(SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_job_equals_expected_sql(spark, table_dirs, sql_file):
    job = getattr(jobs, sql_file.stem)
    for data_dir in table_dirs:
        got = job(spark, data_dir).toPandas()
        want = duckdb_result(data_dir, sql_file.read_text())
        problems = diff(got, want)
        assert not problems, f"{data_dir}: {problems}"
        assert len(got) > 0 or sql_file.stem in {"natural_key_check"}
