"""Tests that every job with an exact result matches its reference SQL on clean and messy inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.jobs import JOBS
from tallyhouse.session import default_settings
from tallyhouse.sql_text import load_sql
from tests.support import LARGE_SCALE_CONF, assert_matches_sql, get_query_plan

# These jobs are tested in other modules against error bounds, holdout data or a full rebuild.
INEXACT_JOBS = {
    "approx_customer_spend_quantiles",
    "approx_distinct_buyers",
    "approx_heavy_customers",
    "audit_sample",
    "churn_risk_model",
    "claim_risk_model",
    "inject_defects",
    "inject_source_defects",
    "revenue_forecast",
    "warehouse_incremental_refresh",
}
UNSCALABLE_PLAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
INPUT_SETTING = "spark.tallyhouse.tests.input"

# Scenario name -> (input fixture name, Spark session config).
SCENARIOS = {
    "sample as if huge": ("sample_dir", LARGE_SCALE_CONF),
    "messy as if huge": ("messy_dir", LARGE_SCALE_CONF),
    "empty as if huge": ("empty_dir", LARGE_SCALE_CONF),
    "messy": ("messy_dir", {}),
}


def assert_scalable(df):
    plan = get_query_plan(df, "simple")
    assert not [node for node in UNSCALABLE_PLAN_NODES if node in plan]


def compare_with_sql(spark, name, data_dir, settings):
    session = spark.newSession()
    with default_settings(session, {**settings, INPUT_SETTING: data_dir}):
        result = JOBS[name](session, data_dir)
        assert_scalable(result)
        assert_matches_sql(result, data_dir, load_sql(name))


@pytest.fixture(scope="module")
def guarded_writes(sample_dir):
    """Check query plans on write too, since a job that writes its output returns only a scan."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        if writer._spark.conf.get(INPUT_SETTING, None) == sample_dir:
            assert_scalable(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module")
def comparisons(spark, request, guarded_writes):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool, futures = ThreadPoolExecutor(6), {}
    for item in selected:
        name = item.callspec.params["name"]
        scenario = item.callspec.params["scenario"]
        fixture_name, settings = SCENARIOS[scenario]
        data_dir = request.getfixturevalue(fixture_name)
        futures[name, scenario] = pool.submit(
            compare_with_sql, spark, name, data_dir, settings
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(INEXACT_JOBS))
def test_inexact_job_handles_empty_inputs(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
