"""Every job with an exact result agrees with its DuckDB statement."""

import pytest

from marketlens import jobs
from marketlens.sql_definitions import ORACLES
from tests.compare import differences, duckdb_for, rows_of_spark, rows_of_sql

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {f: duckdb_for(f"{data_root}/{f}") for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, data_root, connections, folder, name):
    tables = f"{data_root}/{folder}"
    got = rows_of_spark(getattr(jobs, name)(spark, tables))
    want = rows_of_sql(connections[folder], ORACLES[name])
    assert differences(got, want) == []
