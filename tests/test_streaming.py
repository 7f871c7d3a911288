"""Streaming jobs on made-up feeds: alerts, deduplication across batches, late rows, restarts."""

import datetime as dt
import os
import tempfile


from kestrel.sources.tables import SCHEMAS
from kestrel.streaming import jobs as stream

T = dt.datetime


def _usage(rid, sub, ev, rec, charge, kind="voice", dur=60, kb=None):
    return (rid, sub, ev, rec, kind, 1, None, dur, kb, charge, False)


def _land(spark, rows, folder, name):
    # Each landed file is one arrival; written to a side folder first, then moved in whole.
    side = tempfile.mkdtemp(prefix="side-", dir=os.path.dirname(folder))
    spark.createDataFrame(rows, SCHEMAS["usage_records"]).coalesce(1).write.mode("overwrite").parquet(side)
    os.makedirs(folder, exist_ok=True)
    for f in os.listdir(side):
        if f.endswith(".parquet"):
            os.rename(os.path.join(side, f), os.path.join(folder, f"{name}.parquet"))


def test_bill_shock_alerts_fire_once_and_survive_restart(spark):
    root = tempfile.mkdtemp(prefix="shock-")
    src, sink, ck = f"{root}/src", f"{root}/sink", f"{root}/ck"
    # Made-up charged calls of two subscribers.
    first = [
        _usage(1, 7, T(2025, 3, 1, 10), T(2025, 3, 1, 10, 1), 20.00),
        _usage(2, 7, T(2025, 3, 2, 10), T(2025, 3, 2, 10, 1), 20.00),
        _usage(2, 7, T(2025, 3, 2, 10), T(2025, 3, 2, 11, 0), 20.00),   # redelivery, must not count
        _usage(3, 8, T(2025, 3, 5, 9), T(2025, 3, 5, 9, 1), 49.99),
        _usage(4, None, T(2025, 3, 5, 9), T(2025, 3, 5, 9, 2), 99.0),    # invalid: no subscriber
    ]
    second = [
        _usage(5, 7, T(2025, 3, 3, 10), T(2025, 3, 3, 10, 1), 10.00),   # reaches 50.00 -> alert
        _usage(6, 7, T(2025, 3, 4, 10), T(2025, 3, 4, 10, 1), 30.00),   # after the alert: no new alert
        _usage(7, 8, T(2025, 3, 6, 9), T(2025, 3, 6, 9, 1), 0.01),      # 50.00 exactly -> alert
        _usage(8, 7, T(2025, 4, 1, 0), T(2025, 4, 1, 0, 1), 60.00),     # new month -> alert
    ]
    _land(spark, first, src, "a")
    stream.run_bill_shock_alerts(spark, src, sink, ck, files_per_batch=1)
    assert stream.read_bill_shock_alerts(spark, sink).count() == 0
    _land(spark, second, src, "b")
    stream.run_bill_shock_alerts(spark, src, sink, ck, files_per_batch=1)
    stream.run_bill_shock_alerts(spark, src, sink, ck, files_per_batch=1)  # nothing new: no duplicates
    got = sorted((r.subscriber_id, str(r.event_month), r.record_id, r.total_cents)
                 for r in stream.read_bill_shock_alerts(spark, sink).collect())
    assert got == [(7, "2025-03-01", 5, 5000), (7, "2025-04-01", 8, 6000), (8, "2025-03-01", 7, 5000)]
    assert stream.read_bill_shock_alerts(spark, sink).columns == [
        "subscriber_id", "event_month", "record_id", "event_ts", "received_ts", "total_cents"]


def test_the_first_delivery_decides_about_a_charge(spark):
    """Made-up copies that differ: only what arrived first counts, within a batch and across batches."""
    root = tempfile.mkdtemp(prefix="shock-")
    src, sink, ck = f"{root}/src", f"{root}/sink", f"{root}/ck"
    _land(spark, [_usage(1, None, T(2025, 3, 1, 10), T(2025, 3, 1, 10), 60.0), _usage(2, 7, T(2025, 3, 1, 10), T(2025, 3, 1, 10), None),
                  _usage(3, 9, T(2025, 3, 1, 10), T(2025, 3, 1, 12), 80.0), _usage(3, 9, T(2025, 3, 1, 10), T(2025, 3, 1, 11), 1.0)], src, "a")
    stream.run_bill_shock_alerts(spark, src, sink, ck, files_per_batch=1)
    _land(spark, [_usage(1, 7, T(2025, 3, 1, 10), T(2025, 3, 2, 10), 60.0), _usage(2, 7, T(2025, 3, 1, 10), T(2025, 3, 2, 10), 70.0),
                  _usage(4, 9, T(2025, 3, 1, 10), T(2025, 3, 2, 10), 48.0)], src, "b")
    stream.run_bill_shock_alerts(spark, src, sink, ck, files_per_batch=1)
    assert stream.read_bill_shock_alerts(spark, sink).collect() == []
    _land(spark, [_usage(5, 9, T(2025, 3, 9, 10), T(2025, 3, 9, 10), 1.0)], src, "c")
    stream.run_bill_shock_alerts(spark, src, sink, ck, files_per_batch=1)
    assert [(r.subscriber_id, r.record_id, r.total_cents) for r in stream.read_bill_shock_alerts(spark, sink).collect()] == [(9, 5, 5000)]


def test_hourly_usage_counts_late_copies_once(spark):
    root = tempfile.mkdtemp(prefix="hourly-")
    src, sink, ck = f"{root}/src", f"{root}/sink", f"{root}/ck"
    _land(spark, [_usage(1, 7, T(2025, 5, 1, 8, 5), T(2025, 5, 1, 8, 6), None, "data", None, 100),
                  _usage(2, 8, T(2025, 5, 1, 8, 9), T(2025, 5, 1, 8, 9), None, " DATA", None, 50)], src, "a")
    stream.run_usage_stream_hourly(spark, src, sink, ck, files_per_batch=1)
    # A copy of record 1 arriving a day later, and a record four days late in the same hour.
    _land(spark, [_usage(1, 7, T(2025, 5, 1, 8, 5), T(2025, 5, 2, 8, 0), None, "data", None, 100),
                  _usage(3, 7, T(2025, 5, 1, 8, 50), T(2025, 5, 5, 0, 0), None, "data", None, 25)], src, "b")
    stream.run_usage_stream_hourly(spark, src, sink, ck, files_per_batch=1)
    rows = stream.read_usage_stream_hourly(spark, sink).collect()
    assert [(r.event_hour, r.kind, r.n_records, r.n_subscribers, r.data_kb) for r in rows] == [
        (T(2025, 5, 1, 8), "data", 3, 2, 175)
    ]


def test_daily_summary_merges_batches_and_replays_idempotently(spark):
    root = tempfile.mkdtemp(prefix="daily-")
    state = f"{root}/state"
    b0 = spark.createDataFrame([_usage(1, 7, T(2025, 6, 1, 8), T(2025, 6, 1, 8), 1.25),
                                _usage(2, 7, T(2025, 6, 1, 9), T(2025, 6, 1, 9), None, "sms", None)],
                               SCHEMAS["usage_records"])
    b1 = spark.createDataFrame([_usage(1, 7, T(2025, 6, 1, 8), T(2025, 6, 3, 8), 1.25),   # redelivered
                                _usage(3, 7, T(2025, 6, 1, 23), T(2025, 6, 9, 8), 0.5)],  # days late
                               SCHEMAS["usage_records"])
    stream.merge_daily_batch(spark, state, b0, 0)
    stream.merge_daily_batch(spark, state, b1, 1)
    stream.merge_daily_batch(spark, state, b1, 1)  # a replayed batch changes nothing
    rows = stream.read_usage_daily_incremental(spark, state).collect()
    assert [(r.subscriber_id, str(r.event_date), r.n_voice, r.n_sms, r.voice_seconds, r.charge_cents)
            for r in rows] == [(7, "2025-06-01", 2, 1, 120, 175)]


def test_event_window_counts_equal_batch(spark):
    root = tempfile.mkdtemp(prefix="events-")
    src, sink, ck = f"{root}/src", f"{root}/sink", f"{root}/ck"
    schema = SCHEMAS["events"]
    rows_a = [(1, T(2024, 1, 1, 10, 5), 1, "view", 1.0, None), (2, T(2024, 1, 1, 11, 0), 1, "view", None, None)]
    rows_b = [(3, T(2024, 1, 1, 10, 59), 2, "view", 2.5, None), (3, T(2024, 1, 1, 10, 59), 2, "view", 2.5, None)]
    for name, rows in (("a", rows_a), ("b", rows_b)):
        side = tempfile.mkdtemp(prefix="side-", dir=root)
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(side)
        os.makedirs(src, exist_ok=True)
        for f in os.listdir(side):
            if f.endswith(".parquet"):
                os.rename(os.path.join(side, f), os.path.join(src, f"{name}.parquet"))
        stream.run_event_window_counts(spark, src, sink, ck, files_per_batch=1)
    got = sorted(tuple(r) for r in stream.read_event_window_counts(spark, sink).orderBy("window_start").collect())
    assert got == [(T(2024, 1, 1, 10), "view", 3, 6.0), (T(2024, 1, 1, 11), "view", 1, 0.0)]
