"""Test that every job with a reference SQL query returns exactly the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_same_rows, run_reference_sql
from tillsight.catalog import discover_jobs
from tillsight.plain_sql import list_sql_jobs

JOBS = discover_jobs()
JOBS_WITH_A_ROW_PER_MODEL = [
    "cluster_cost",
    "segment_model_accuracy",
    "churn_model_auc",
]


@pytest.fixture(scope="module")
def running_jobs(spark, request):
    """Submit the selected jobs and yield their futures, keyed by job name and dataset.

    The jobs spend most of their time waiting on Spark, so several run concurrently.
    """

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["data"]) for test in tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, data): pool.submit(run_job, name, request.getfixturevalue(data))
        for name, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(list_sql_jobs()))
@pytest.mark.parametrize("data", ["awkward_dir", "medium_dir", "empty_dir"])
def test_job_matches_reference_sql(running_jobs, request, data, name):
    expected = run_reference_sql(request.getfixturevalue(data), name)
    assert_same_rows(running_jobs[name, data].result(), expected)


@pytest.mark.parametrize("name", JOBS_WITH_A_ROW_PER_MODEL)
def test_saved_models_are_listed_even_without_customers(spark, models_only_dir, name):
    expected = run_reference_sql(models_only_dir, name)
    assert expected.num_rows > 0
    assert_same_rows(JOBS[name](spark, models_only_dir), expected)
