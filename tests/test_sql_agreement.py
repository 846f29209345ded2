"""Tests that every job with a reference SQL query returns the same columns, types and rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from caretally.catalog import discover_jobs
from tests.support.comparing import assert_matches_sql, get_job_sql

JOBS = {name: job for name, job in discover_jobs().items() if get_job_sql(job)}


def compare(spark, job, input_dir):
    assert_matches_sql(job(spark, input_dir), input_dir, get_job_sql(job))


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single small job leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=8)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare, spark, JOBS[case["name"]], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_comparison_detects_a_single_duplicate_row(spark, sample_dir):
    job = JOBS["certificate_completeness"]
    result_df = job(spark, sample_dir)
    with pytest.raises(AssertionError, match="1 surplus"):
        assert_matches_sql(
            result_df.union(result_df.limit(1)), sample_dir, get_job_sql(job)
        )
