"""Test that every job with a reference SQL query matches it on both realistic and edge-case data."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pandas as pd
import pytest
from pyspark.sql import SparkSession

from gridloom import plain_sql
from gridloom.cli import discover_jobs
from tests.support import assert_same_rows, executed_plans, query, without_broadcasts

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in plain_sql.names() if name in JOBS]

# Cartesian and nested loop joins, row-at-a-time Python UDFs, and single-partition shuffles (except of partial aggregates).
FORBIDDEN_OPERATORS = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Exchange SinglePartition.*\n(?!.*\[partial_).*"
)


def start_jobs(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[dict[str, Future]]:
    """Run the selected jobs concurrently, since each uses only one core on tiny data. Streaming jobs run serially."""

    def run_job(name: str) -> pd.DataFrame:
        return JOBS[name](spark, data_dir).toArrow().to_pandas()

    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    batch_pool = ThreadPoolExecutor(4)
    stream_pool = ThreadPoolExecutor(1)
    yield {
        name: (stream_pool if name.startswith("stream_") else batch_pool).submit(
            run_job, name
        )
        for name in names
    }
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_realistic_data(request, spark, small_dir):
    yield from start_jobs(request, spark, small_dir)


@pytest.fixture(scope="module")
def on_awkward_data(request, spark, awkward_dir):
    """Yield the job futures. On teardown, check every executed plan, including writes, for forbidden operators."""
    no_broadcast_session = spark.newSession()
    with without_broadcasts(no_broadcast_session), executed_plans(spark) as plans:
        yield from start_jobs(request, no_broadcast_session, awkward_dir)
    assert (
        plans
        and [op for plan in plans for op in FORBIDDEN_OPERATORS.findall(plan)] == []
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_realistic_data(on_realistic_data, small_dir, name):
    assert_same_rows(
        on_realistic_data[name].result(), query(small_dir, plain_sql.build_query(name))
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_case_data_without_broadcasts(
    on_awkward_data, awkward_dir, name
):
    result = on_awkward_data[name].result()
    assert len(result) > 0
    assert_same_rows(result, query(awkward_dir, plain_sql.build_query(name)))
