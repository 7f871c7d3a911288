"""Late payments, bill lines, tariff offers and the research release; all rows are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from kestrel.plans import bill_lines, late_payments, offers, research
from kestrel.session import checkpoint_root
from kestrel.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_late_payment_report(spark, request, tmp_path, folder):
    invoices = Tables(spark, request.getfixturevalue(folder)).invoices
    risk = late_payments.run_late_payment_risk(invoices, str(tmp_path / "out"))
    assert risk.where("risk is null or risk < 0 or risk > 1").isEmpty()
    report = spark.read.parquet(str(tmp_path / "out/report")).first()
    assert report.n_bills == risk.count() and (folder == "odd" or report.auc >= 0.68)


def test_later_payments_leave_the_risk_alone(spark, sf001, tmp_path):
    """Bills issued in October, once as they are and once with every later payment removed."""
    invoices = Tables(spark, sf001).invoices
    cut = F.lit("2025-10-01").cast("timestamp_ntz")
    hidden = invoices.withColumn("paid_ts", F.when(F.col("paid_ts") < cut, F.col("paid_ts")))
    october = F.col("issued_ts") < F.lit("2025-11-01").cast("timestamp_ntz")
    ids = invoices.where(october).select("invoice_id")
    risks = [{r.invoice_id: r.risk for r in late_payments.run_late_payment_risk(t, str(tmp_path / n)).join(ids, "invoice_id").collect()}
             for n, t in (("known", invoices), ("hidden", hidden))]
    assert risks[0] and risks[0] == pytest.approx(risks[1])


def test_bill_lines_of_an_account_with_many_bills(spark, tmp_path):
    rng = random.Random(3)
    start = dt.datetime(2025, 1, 1)
    bills = []
    for i in range(300):
        period = start + dt.timedelta(days=rng.randint(0, 120))
        bills.append((i, rng.choice([1, 1, 1, 2]), period, period + dt.timedelta(days=rng.randint(0, 60)), rng.choice(["paid", " VOID "]), 1.0))
    usage = []
    for i in range(400):
        at = start + dt.timedelta(hours=rng.randint(0, 3500))
        usage.append((i, rng.choice([1, 1, 2, 3]), at, at + dt.timedelta(days=rng.randint(0, 50)), rng.choice([None, 0.0, 0.125, 2.5])))
    invoices = spark.createDataFrame(bills, "invoice_id bigint, subscriber_id bigint, period_start timestamp_ntz, issued_ts timestamp_ntz, status string, amount double")
    records = spark.createDataFrame(usage, "record_id bigint, subscriber_id bigint, event_ts timestamp_ntz, received_ts timestamp_ntz, charge double")
    path = str(tmp_path / "lines")
    out = {r.record_id: (r.invoice_id, r.months_late) for r in bill_lines.write_bill_lines(records, invoices, path).collect()}
    want = {}
    for record, who, at, received, charge in usage:
        if charge is not None:
            fits = [(p, issued, b) for b, s, p, issued, status, _ in bills
                    if s == who and status == "paid" and p >= at.replace(day=1, hour=0) and issued >= received]
            want[record] = (min(fits)[2], min(fits)[0].month - at.month) if fits else (None, None)
    assert out == want
    with pytest.raises(Exception, match="(?i)exists"):
        bill_lines.write_bill_lines(records, invoices, path)


def test_offers_without_a_fitting_tariff(spark):
    subscribers = spark.createDataFrame([(1, "A", None), (1, "A", None), (2, "gone", None), (3, "B", "x")], "subscriber_id bigint, tariff_code string, ended_ts string")
    tariffs = spark.createDataFrame([("A", 10.0, 1, 5, None), ("B", 5.0, None, 1, None), ("C", 5.0, None, 1, None), ("D", 1.0, None, None, "x")],
                                    "tariff_code string, monthly_fee double, data_mb bigint, voice_min int, retired_ts string")
    usage = spark.createDataFrame([(1, dt.datetime(2025, 3, 1), "voice", 400, None), (1, dt.datetime(2024, 3, 1), "data", None, 9)],
                                  "subscriber_id bigint, event_ts timestamp_ntz, kind string, duration_s bigint, volume_kb bigint")
    out = sorted(map(tuple, offers.tariff_recommendations(subscribers, tariffs, usage).collect()))
    assert out == [(1, "A", 0, 400, None, None)] * 2 + [(2, "gone", 0, 0, "B", None)]


def test_release_withholds_rare_combinations(spark, tmp_path):
    people = [("N", 1981, "f")] * 10 + [("N", 1975, g) for g in "fm" * 5] + [("N", 1950 + 10 * i, None) for i in range(5)] + [("S", 1990, "f")] * 9
    subscribers = spark.createDataFrame([(i, *p, None) for i, p in enumerate(people)], "subscriber_id bigint, home_region string, birth_year int, gender string, ended_ts string")
    usage = spark.createDataFrame([(0, 995), (0, 5), (1, -4)], "subscriber_id bigint, volume_kb bigint")
    checkpoint_root(spark)
    out = research.publish_research_data(subscribers, usage, str(tmp_path / "release")).collect()
    # Of the five people without a gender, one joins the rest of the seventies; four are too few in any way.
    assert sorted((r.birth_decade, r.gender or "") for r in out) == [(1970, "")] * 11 + [(1980, "f")] * 10
    assert sorted(r.data_digits for r in out) == [0] * 20 + [4]
