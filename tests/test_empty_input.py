"""Every job runs over empty tables and returns no rows or well-defined empty summaries."""

import inspect
import tempfile

import pytest

from kestrel import jobs
from kestrel.sources.tables import SCHEMAS

JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
)


@pytest.fixture(scope="module")
def empty_tables(spark):
    folder = tempfile.mkdtemp(prefix="empty-tables-")
    for table, ddl in SCHEMAS.items():
        spark.createDataFrame([], ddl).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(spark, empty_tables, name):
    df = getattr(jobs, name)(spark, empty_tables)
    rows = df.collect()
    # Calendars and fixed grids (e.g. every day of 2025 per kind) and one-row tests keep their
    # shape; everything derived from data rows is empty.
    fixed = {"kind_daily_moving_average", "subscriber_erasure", "event_conversion_funnel", "tariff_churn_chi_square",
             "usage_bill_regression", "table_profile", "key_integrity_audit", "revenue_cube_region_tariff",
             "order_priority_cube"}
    assert name in fixed or rows == []
