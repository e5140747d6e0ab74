"""Compare each batch job that has an exact result with its reference SQL, on a mix of regular and edge-case rows."""

import re

import pytest

from holdfast.cli import get_available_jobs
from holdfast.sources.tables import SCHEMAS
from tests.support import (
    add_parquet_file,
    assert_rows_equal,
    get_query_plan,
    run_sql,
    get_reference_sql,
)

BATCH_JOBS = {
    name: job
    for name, job in get_available_jobs().items()
    if get_reference_sql(job) and not job.__module__.endswith(".streams")
}


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_reference_sql(spark, split_up, odd_data, name):
    job = BATCH_JOBS[name]
    result = job(spark, odd_data)
    assert_rows_equal(result, run_sql(get_reference_sql(job), odd_data))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_query_plan(result),
    )


@pytest.mark.parametrize(
    "name",
    [
        "browse_production",
        "column_drift_tests",
        "column_profile",
        "correlation_change",
        "gauge_alerts",
        "missing_values",
        "monitoring_summary",
        "psi_drift_check",
        "quality_report",
        "registry_stages",
        "serving_dashboard",
        "target_correlation",
    ],
)
def test_job_matches_reference_sql_on_empty_tables(spark, tmp_path, name):
    for table in SCHEMAS:
        add_parquet_file(tmp_path, table, [])
    job = BATCH_JOBS[name]
    assert_rows_equal(
        job(spark, str(tmp_path)), run_sql(get_reference_sql(job), tmp_path)
    )
