"""Erasure that is stopped and repeated; forecasts that cannot see later data."""

import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from kestrel.plans import erasure, roaming, value_forecast
from kestrel.plans.usage_ingest import clean_usage
from kestrel.sources.tables import Tables


def rows(df):
    return sorted(map(repr, df.collect()))


def test_stopped_erasure_carries_on(spark, odd, tmp_path, monkeypatch):
    t = Tables(spark, odd)
    tables = {name: t[name] for name in erasure.ERASED_FROM}
    write = erasure.without_erased

    def stop(table, ids):
        if "record_id" in table.columns:
            raise KeyboardInterrupt
        return write(table, ids)

    monkeypatch.setattr(erasure, "without_erased", stop)
    with pytest.raises(KeyboardInterrupt):
        erasure.erase_subscribers(tables, f"{tmp_path}/out")
    (tmp_path / "out/usage_records/unfinished").mkdir(parents=True)
    (tmp_path / "out/usage_records/unfinished/part-0.parquet").write_text("made up: a file that was being written")
    monkeypatch.setattr(erasure, "without_erased", write)
    before = sorted(p.name for p in (tmp_path / "out/subscribers").iterdir())
    report = {r.table_name: r for r in erasure.erase_subscribers(tables, f"{tmp_path}/out").collect()}
    assert before == sorted(p.name for p in (tmp_path / "out/subscribers").iterdir())

    erased = {r.subscriber_id for r in erasure.erased_ids(t.subscribers, t.subscriber_changes).collect()}
    assert erased
    for name, table in tables.items():
        kept, n_blanked = [], 0
        for r in table.collect():
            if r.subscriber_id in erased:
                continue
            if "other_party_id" in table.columns and r.other_party_id in erased:
                n_blanked += 1
                r = type(r)(**{**r.asDict(), "other_party_id": None})
            kept.append(repr(r))
        assert sorted(kept) == rows(erasure.erased_table(spark, f"{tmp_path}/out", name))
        assert tuple(report[name]) == (name, table.count(), table.count() - len(kept), n_blanked)


def test_every_claim_is_written_with_its_verdict(spark, odd, tmp_path):
    t = Tables(spark, odd)
    roaming.settle_roaming(t.roaming_claims, t.roaming_partners, clean_usage(t.usage_records), f"{tmp_path}/out")
    abroad = {r.record_id for r in clean_usage(t.usage_records).where("roaming").collect()}
    claims, seen, expected = t.roaming_claims.collect(), set(), {}
    for c in sorted(claims, key=lambda c: c.claim_id):
        expected[c.claim_id] = "unmatched" if c.record_id not in abroad else "repeated" if c.record_id in seen else "payable"
        seen.add(c.record_id)
    written = spark.read.parquet(f"{tmp_path}/out/claims").collect()
    assert len(written) == len(claims) and {c.claim_id: c.verdict for c in written} == expected


def test_forecast_cannot_see_later_data(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    forecast = value_forecast.run_value_forecast(t.subscribers, t.invoices, f"{tmp_path}/a")
    error = spark.read.parquet(f"{tmp_path}/a/error").first()
    found = forecast.collect()
    assert all(r.predicted_cents >= 0 for r in found)
    assert error.error_share == pytest.approx(
        sum(abs(r.predicted_cents - r.actual_cents) for r in found) / sum(r.actual_cents for r in found))
    assert error.error_share < 0.2
    assert PipelineModel.load(f"{tmp_path}/a/model").stages[-1].coefficients.size == 2

    late = F.col("period_start") >= F.lit("2025-07-01").cast("timestamp_ntz")
    invoices = t.invoices.withColumn("amount", F.when(late, F.col("amount") * 7).otherwise(F.col("amount")))
    ends = F.when(F.col("ended_ts") < F.lit("2025-07-01").cast("timestamp_ntz"), F.col("ended_ts"))
    again = value_forecast.run_value_forecast(t.subscribers.withColumn("ended_ts", ends), invoices, f"{tmp_path}/b").collect()
    assert {r.subscriber_id: r.predicted_cents for r in again} == pytest.approx({r.subscriber_id: r.predicted_cents for r in found})
    assert sum(r.actual_cents for r in again) == 7 * sum(r.actual_cents for r in found)


def test_forecast_without_customers(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    assert value_forecast.run_value_forecast(t.subscribers.limit(0), t.invoices, f"{tmp_path}/a").collect() == []
    assert value_forecast.months_after(dt.date(2025, 1, 1), -3) == dt.date(2024, 10, 1)


def test_types_without_a_timestamp_have_no_series(spark):
    from kestrel.plans.events import event_daily_moving_average

    rows = [("2025-03-01 10:00:00", "view"), ("2025-03-03 10:00:00", "view"), (None, "view"), (None, "lost")]
    events = spark.createDataFrame(rows, "ts string, event_type string").select(
        F.col("ts").cast("timestamp_ntz"), "event_type", F.lit(1.0).alias("value"))
    assert sorted((r.event_type, r.n_events) for r in event_daily_moving_average(events).collect()) == [("view", 0), ("view", 1), ("view", 1)]
