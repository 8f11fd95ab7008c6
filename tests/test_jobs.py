"""Run every job on sample, edge-case and empty tables, and compare it with its SQL definition if it has one."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import to_multiset, connect_duckdb
from tideledger.jobs import all_jobs
from tideledger.sql_definitions import list_query_names, build_query

JOBS = all_jobs()
ESTIMATE_JOBS = sorted(JOBS.keys() - list_query_names())


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def runs(request, spark):
    """Yield the data directory and a future per selected job. Small jobs mostly wait, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    job_names = [
        params["name"] for params in selected_params if params["runs"] == request.param
    ]
    pool = ThreadPoolExecutor(5)
    yield data_dir, {
        name: pool.submit(lambda job=JOBS[name]: job(spark, data_dir).toArrow())
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(JOBS.keys() & list_query_names()))
def test_job_matches_sql_definition(runs, name):
    data_dir, futures = runs
    expected = connect_duckdb(data_dir).sql(build_query(name)).to_arrow_table()
    actual = futures[name].result()
    assert actual.column_names == expected.column_names
    assert (
        to_multiset(actual) - to_multiset(expected),
        to_multiset(expected) - to_multiset(actual),
    ) == ({}, {})


@pytest.mark.parametrize("name", ESTIMATE_JOBS)
def test_estimate_job_returns_unique_rows_with_non_null_estimates(runs, name):
    data_dir, futures = runs
    actual = futures[name].result()
    [(has_input,)] = (
        connect_duckdb(data_dir).sql("SELECT count(*) > 0 FROM raw_bookings").fetchall()
    )
    if name == "evaluate_owner_resolution":
        assert actual.num_rows == 8 and (actual["learned"][0].as_py() > 0) == has_input
        return
    estimate_col = (
        "owner_id" if name == "resolve_owners_learned" else actual.column_names[-1]
    )
    assert (actual.num_rows > 0) == has_input
    assert actual[estimate_col].null_count == 0
    assert max(to_multiset(actual).values(), default=1) == 1
