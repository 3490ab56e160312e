"""Every job with a reference SQL statement returns what DuckDB computes from
the same exports: the sf0.01 tables and the odd tables (nulls, repeated rows,
repeated keys)."""

import os

import pytest

from keyranges import jobs
from keyranges.oracle import ORACLE_SQL, duckdb_connection

from compare import duck_rows, spark_rows
from exports import data_root

FOLDERS = ["sf0.01", "odd"]
_connections = {}


def duck_for(folder):
    if folder not in _connections:
        _connections[folder] = duckdb_connection(os.path.join(data_root(), folder))
    return _connections[folder]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(name, folder, spark):
    data_dir = os.path.join(data_root(), folder)
    got_df = getattr(jobs, name)(spark, data_dir)
    names, want = duck_rows(duck_for(folder), ORACLE_SQL[name])
    assert got_df.columns == names
    got = spark_rows(got_df)
    assert len(got) == len(want)
    assert got == want


TIME_JOBS = ["stream_window_counts", "stream_late_rows", "stream_budget_crossings", "plan_drift_by_time",
             "rows_since_plan", "range_size_report"]
