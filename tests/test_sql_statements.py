"""Each job against the SQL statement of its result, run in DuckDB over the same tables."""

import os

import pytest

from cropwatch.plans import design, forecast, readings
from tests.compare import diff


@pytest.mark.parametrize("job,sql", [
    pytest.param(forecast.spoilage_forecast_job, forecast.SPOILAGE_FORECAST_SQL, id="spoilage_forecast"),
    pytest.param(design.rank_observed_designs_job, design.RANK_OBSERVED_DESIGNS_SQL, id="rank_observed_designs"),
])
def test_headline_jobs_match_their_sql(spark, data_root, job, sql):
    data_dir = os.path.join(data_root, "sf0.001")
    missing, extra = diff(job(spark, data_dir), sql, data_dir)
    assert not missing and not extra, (list(missing)[:3], list(extra)[:3])


@pytest.mark.parametrize("job,sql", [
    pytest.param(readings.order_readings_job, readings.ORDER_READINGS_SQL, id="order_readings"),
    pytest.param(readings.late_arrivals_report_job, readings.LATE_ARRIVALS_REPORT_SQL, id="late_arrivals_report"),
    pytest.param(forecast.spoilage_forecast_fallback_job, forecast.SPOILAGE_FORECAST_FALLBACK_SQL,
                 id="spoilage_forecast_fallback"),
])
def test_results_do_not_depend_on_the_session_time_zone(spark, data_root, job, sql):
    data_dir = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        missing, extra = diff(job(spark, data_dir), sql, data_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert not missing and not extra, (list(missing)[:3], list(extra)[:3])
