"""Results do not depend on the session time zone: timestamps are wall-clock values."""

import pytest

from kestrel import jobs
from tests.oracle import rows_of

TIME_SENSITIVE = [
    "cell_hourly_load", "kind_daily_moving_average", "invoice_aging", "payment_timeliness_monthly",
    "data_sessions", "usage_lateness_profile", "subscriber_activity_status", "tenure_survival_curve",
    "subscriber_history_scd2", "event_daily_moving_average",
]


@pytest.mark.parametrize("name", TIME_SENSITIVE)
def test_same_result_in_any_session_time_zone(spark, sf001, name):
    job = getattr(jobs, name)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = rows_of(job(spark, sf001).toPandas())
        # A zone with a daylight-saving change inside the data's range.
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = rows_of(job(spark, sf001).toPandas())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
