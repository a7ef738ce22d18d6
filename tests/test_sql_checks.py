"""Each query against its DuckDB statement, on the sf0.01 tables and the odd tables."""

import os

import pytest

from ledgerlark.plans import queries as Q
from ledgerlark.plans import validation as V
from ledgerlark.plans.sql import sql_names, sql_text
from tests.compare import assert_matches_sql

RUNS_JOBS = {"run_all_jobs", "load_tables"}


def query_for(name):
    if name == "assign_alert_ids":
        return Q.assign_alert_ids
    return getattr(Q, name, None) or getattr(V, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql_names())
def test_query_matches_sql(spark, folder, name):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if name in RUNS_JOBS and folder == "sf0.01":
        pytest.skip("writes a store; covered on the odd tables")
    assert_matches_sql(query_for(name)(spark, tables), tables, sql_text(name))
