"""Billing: invoice validation and the finance reports built on invoices.

"Billed" invoices are all invoices whose status, trimmed and lower-cased, is not ``void``
(a void bill was re-issued). Money is summed as whole cents so totals are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import (
    cents,
    floor_days_between,
    micros_between,
    month_start,
    norm_lower,
    norm_upper,
    ntz,
    or_unknown,
)
from kestrel.operators.ranking import global_position
from kestrel.plans.usage_ingest import CLEAN_USAGE_SQL

INVOICE_STATUSES = ["paid", "open", "written_off", "disputed", "void"]
AS_OF = "2026-02-01 00:00:00"


def billed(invoices: DataFrame) -> DataFrame:
    return invoices.filter(norm_lower("status") != "void")


def _period_in_2025() -> F.Column:
    return (F.col("period_start") >= ntz("2025-01-01 00:00:00")) & (
        F.col("period_start") < ntz("2026-01-01 00:00:00")
    )


def invoice_reject_reason() -> F.Column:
    """First failing validation rule of a raw invoice, null when the row is valid."""
    return (
        F.when(norm_upper("currency").isNull() | (norm_upper("currency") != "EUR"), "bad_currency")
        .when(F.col("amount").isNull() | (F.col("amount") < 0), "negative_amount")
        .when(
            norm_lower("status").isNull() | ~norm_lower("status").isin(*INVOICE_STATUSES),
            "bad_status",
        )
        .when(F.col("paid_ts") < F.col("issued_ts"), "paid_before_issued")
        .when(F.col("paid_amount").isNull() != F.col("paid_ts").isNull(), "payment_mismatch")
    )


def invoice_validate_load(invoices: DataFrame) -> DataFrame:
    """Valid invoices with currency and status normalized and amounts in cents."""
    return invoices.withColumn("_reason", invoice_reject_reason()).filter(
        F.col("_reason").isNull()
    ).select(
        "invoice_id",
        "subscriber_id",
        "period_start",
        "issued_ts",
        "due_ts",
        cents("amount").alias("amount_cents"),
        norm_upper("currency").alias("currency"),
        norm_lower("status").alias("status"),
        "paid_ts",
        cents("paid_amount").alias("paid_cents"),
    )


def invoice_quarantine(invoices: DataFrame) -> DataFrame:
    """Raw invoices that failed validation, with the first failing rule as ``reject_reason``."""
    return invoices.withColumn("reject_reason", invoice_reject_reason()).filter(
        F.col("reject_reason").isNotNull()
    )


def write_invoice_load(invoices: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write the clean invoice table and its quarantine; reruns replace both."""
    invoice_validate_load(invoices).write.mode("overwrite").parquet(clean_path)
    invoice_quarantine(invoices).write.mode("overwrite").parquet(quarantine_path)


def invoice_aging(invoices: DataFrame) -> DataFrame:
    """Outstanding receivables as of 2026-02-01 in past-due buckets, by status."""
    status = norm_lower("status")
    out = invoices.filter(status.isin("open", "disputed")).withColumn("status", status)
    dpd = floor_days_between(ntz(AS_OF), F.col("due_ts"))
    bucket = (
        F.when(dpd <= 0, "not_due")
        .when(dpd <= 30, "1-30")
        .when(dpd <= 60, "31-60")
        .when(dpd <= 90, "61-90")
        .otherwise("over_90")
    )
    owed = cents("amount") - F.coalesce(cents("paid_amount"), F.lit(0))
    return out.groupBy(bucket.alias("bucket"), "status").agg(
        F.count(F.lit(1)).alias("n_invoices"),
        F.countDistinct("subscriber_id").alias("n_subscribers"),
        F.sum(owed).cast("bigint").alias("outstanding_cents"),
    )


def monthly_revenue_by_tariff(invoices: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Billed and collected cents per billing month and tariff."""
    j = billed(invoices).join(
        subscribers.select("subscriber_id", "tariff_code"), "subscriber_id", "left"
    )
    return j.groupBy("period_start", or_unknown("tariff_code").alias("tariff_code")).agg(
        F.count(F.lit(1)).alias("n_invoices"),
        F.countDistinct("subscriber_id").alias("n_subscribers"),
        F.sum(cents("amount")).cast("bigint").alias("billed_cents"),
        F.coalesce(F.sum(cents("paid_amount")), F.lit(0)).cast("bigint").alias("paid_cents"),
    )


def payment_timeliness_monthly(invoices: DataFrame) -> DataFrame:
    """On-time, late and unpaid bills by month of issue, with the mean delay of late ones."""
    b = billed(invoices)
    late = F.col("paid_ts") > F.col("due_ts")
    days_late = micros_between("due_ts", "paid_ts") / F.lit(86_400_000_000.0)
    return b.groupBy(month_start("issued_ts").alias("issue_month")).agg(
        F.count(F.lit(1)).alias("n_invoices"),
        F.count(F.when(F.col("paid_ts") <= F.col("due_ts"), 1)).alias("n_on_time"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.count(F.when(F.col("paid_ts").isNull(), 1)).alias("n_unpaid"),
        F.avg(F.when(late, days_late)).alias("mean_days_late"),
        (F.count(F.when(late, 1)) / F.count(F.lit(1))).alias("share_late"),
    )


def revenue_concentration_deciles(invoices: DataFrame) -> DataFrame:
    """Billed 2025 revenue per subscriber decile (1 = top) and its cumulative share."""
    per_sub = (
        billed(invoices)
        .filter(_period_in_2025())
        .groupBy("subscriber_id")
        .agg(F.sum(cents("amount")).alias("billed_cents"))
    )
    n = per_sub.select(F.count(F.lit(1))).scalar()
    total = per_sub.select(F.sum("billed_cents")).scalar()
    ranked = global_position(
        per_sub, [F.col("billed_cents").desc(), F.col("subscriber_id").asc()], "p"
    )
    dec = ranked.withColumn("decile", (F.lit(1) + F.floor(F.lit(10) * (F.col("p") - 1) / n)).cast("int"))
    per_dec = dec.groupBy("decile").agg(
        F.count(F.lit(1)).alias("n_subscribers"),
        F.sum("billed_cents").cast("bigint").alias("billed_cents"),
    )
    # Ten rows at most: a running sum over them is a bounded single-task window.
    run = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_dec.select(
        "decile",
        "n_subscribers",
        "billed_cents",
        F.try_divide(F.sum("billed_cents").over(run).cast("double"), total.cast("double")).alias("cum_share"),
    )


def revenue_cube_region_tariff(invoices: DataFrame, subscribers: DataFrame) -> DataFrame:
    """2025 revenue and ARPU by home region and tariff with all subtotals (a CUBE)."""
    bills = (
        billed(invoices)
        .filter(_period_in_2025())
        .groupBy("subscriber_id", "period_start")
        .agg(F.sum(cents("amount")).alias("bill_cents"))
    )
    j = bills.join(
        subscribers.select("subscriber_id", "home_region", "tariff_code"), "subscriber_id", "left"
    ).select(
        "subscriber_id",
        "bill_cents",
        or_unknown("home_region").alias("home_region"),
        or_unknown("tariff_code").alias("tariff_code"),
    )
    cube = j.cube("home_region", "tariff_code").agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.countDistinct("subscriber_id").alias("n_subscribers"),
        F.count(F.lit(1)).alias("n_bills"),
        F.sum("bill_cents").cast("bigint").alias("billed_cents"),
    )
    return cube.withColumn("arpu", F.col("billed_cents") / 100.0 / F.col("n_bills"))


def rfm_segments(invoices: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores (1 worst to 5 best) per paying subscriber."""
    paid = billed(invoices).filter(F.col("paid_ts").isNotNull())
    per_sub = paid.groupBy("subscriber_id").agg(
        floor_days_between(ntz(AS_OF), F.max("paid_ts")).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum(cents("paid_amount")), F.lit(0)).cast("bigint").alias("monetary_cents"),
    )
    n = per_sub.select(F.count(F.lit(1))).scalar()
    sid = F.col("subscriber_id").asc()

    def score(p: str) -> F.Column:
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(p) - 1) / n)).cast("int")

    r = global_position(per_sub, [F.col("recency_days").desc(), sid], "_pr")
    r = global_position(r, [F.col("frequency").asc(), sid], "_pf")
    r = global_position(r, [F.col("monetary_cents").asc(), sid], "_pm")
    r = r.select(
        "subscriber_id",
        "recency_days",
        "frequency",
        "monetary_cents",
        score("_pr").alias("r_score"),
        score("_pf").alias("f_score"),
        score("_pm").alias("m_score"),
    )
    return r.withColumn("rfm", F.concat_ws("", "r_score", "f_score", "m_score"))


def usage_by_subscriber_month(clean: DataFrame) -> DataFrame:
    """Clean usage reduced to one row per subscriber and calendar month (a TIMESTAMP_NTZ)."""
    return clean.groupBy(
        "subscriber_id",
        month_start("event_ts").cast("timestamp_ntz").alias("period_start"),
    ).agg(
        F.coalesce(F.sum(cents("charge")), F.lit(0)).cast("bigint").alias("usage_cents"),
        F.coalesce(F.sum(F.when(F.col("kind") == "voice", F.col("duration_s"))), F.lit(0)).alias(
            "voice_seconds"
        ),
        F.coalesce(F.sum(F.when(F.col("kind") == "data", F.col("volume_kb"))), F.lit(0)).alias(
            "data_kb"
        ),
        F.count(F.when(F.col("kind") == "sms", 1)).alias("n_sms"),
    )


def _period_month(col: str = "period_start") -> F.Column:
    return month_start(col).cast("timestamp_ntz")


def invoice_usage_reconciliation(
    invoices: DataFrame, subscribers: DataFrame, tariffs: DataFrame, clean: DataFrame
) -> DataFrame:
    """Each 2025 bill against the tariff fee plus rated usage; mismatches over 1 EUR flagged."""
    bills = billed(invoices).filter(_period_in_2025()).select(
        "invoice_id", "subscriber_id", "period_start", cents("amount").alias("amount_cents")
    )
    fee = subscribers.select("subscriber_id", "tariff_code").join(
        tariffs.select("tariff_code", cents("monthly_fee").alias("fee_cents")), "tariff_code"
    ).select("subscriber_id", "fee_cents")
    usage = usage_by_subscriber_month(clean).select(
        "subscriber_id", F.col("period_start").alias("_month"), "usage_cents"
    )
    j = (
        bills.withColumn("_month", _period_month())
        .join(fee, "subscriber_id", "left")
        .join(usage, ["subscriber_id", "_month"], "left")
    )
    usage_cents = F.coalesce("usage_cents", F.lit(0)).cast("bigint")
    expected = F.col("fee_cents") + usage_cents
    diff = F.col("amount_cents") - expected
    return j.select(
        "invoice_id",
        "subscriber_id",
        "period_start",
        "amount_cents",
        "fee_cents",
        usage_cents.alias("usage_cents"),
        expected.alias("expected_cents"),
        diff.alias("diff_cents"),
        F.when(F.col("fee_cents").isNotNull(), F.abs(diff) > 100).alias("mismatch"),
    )


def bill_regression_frame(invoices: DataFrame, clean: DataFrame) -> DataFrame:
    """One observation per 2025 bill: amount and the usage of the billed month."""
    bills = billed(invoices).filter(_period_in_2025()).select(
        "invoice_id", "subscriber_id", "amount", _period_month().alias("_month")
    )
    usage = usage_by_subscriber_month(clean).withColumnRenamed("period_start", "_month")
    j = bills.join(usage, ["subscriber_id", "_month"], "left")
    return j.select(
        F.col("amount").alias("y"),
        (F.coalesce("voice_seconds", F.lit(0)) / 60.0).alias("voice_minutes"),
        (F.coalesce("data_kb", F.lit(0)) / 1048576.0).alias("data_gb"),
        F.coalesce("n_sms", F.lit(0)).cast("double").alias("n_sms"),
    )


def usage_bill_regression(spark: SparkSession, invoices: DataFrame, clean: DataFrame) -> DataFrame:
    """OLS of bill amount on voice minutes, data GB and SMS count, with classical errors.

    One aggregation pass collects X'X, X'y, y'y and n on the executors; only that 4x4 system
    reaches the driver. The residual sum of squares follows from the same sums
    (y'y - 2 b'X'y + b'X'X b).
    """
    import numpy as np

    terms = ["voice_minutes", "data_gb", "n_sms"]
    cols = ["_one", *terms]
    frame = bill_regression_frame(invoices, clean).withColumn("_one", F.lit(1.0))
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    aggs = [F.sum(F.col(cols[i]) * F.col(cols[j])).alias(f"xx{i}{j}") for i, j in pairs]
    aggs += [F.sum(F.col(c) * F.col("y")).alias(f"xy{i}") for i, c in enumerate(cols)]
    aggs.append(F.sum(F.col("y") * F.col("y")).alias("yy"))
    aggs.append(F.count(F.lit(1)).alias("n"))
    row = frame.agg(*aggs).first()
    k = len(cols)
    xtx = np.zeros((k, k))
    for i, j in pairs:
        xtx[i, j] = xtx[j, i] = row[f"xx{i}{j}"] or 0.0
    xty = np.array([row[f"xy{i}"] or 0.0 for i in range(k)])
    n = int(row["n"])
    names = ["intercept", *terms]
    if n <= k or np.linalg.matrix_rank(xtx) < k:
        # Too few or collinear observations: the coefficients are not identified.
        rows = [(name, None, None, None, n) for name in names]
    else:
        beta = np.linalg.solve(xtx, xty)
        rss = max(float(row["yy"] or 0.0) - 2.0 * float(beta @ xty) + float(beta @ xtx @ beta), 0.0)
        se = np.sqrt(np.diag(np.linalg.inv(xtx) * (rss / (n - k))))
        rows = [(name, float(b), float(e), float(b / e) if e > 0 else None, n)
                for name, b, e in zip(names, beta, se)]
    return spark.createDataFrame(
        rows, "term STRING, coefficient DOUBLE, std_error DOUBLE, t_value DOUBLE, n_obs BIGINT"
    )


BILLED = "SELECT * FROM invoices WHERE lower(trim(status)) <> 'void'"

INVOICE_VALIDATE_LOAD_SQL = """
SELECT invoice_id, subscriber_id, period_start, issued_ts, due_ts,
       CAST(round(amount * 100) AS BIGINT) AS amount_cents, upper(trim(currency)) AS currency,
       lower(trim(status)) AS status, paid_ts, CAST(round(paid_amount * 100) AS BIGINT) AS paid_cents
FROM invoices
WHERE upper(trim(currency)) = 'EUR' AND amount >= 0
  AND lower(trim(status)) IN ('paid', 'open', 'written_off', 'disputed', 'void')
  AND (paid_ts IS NULL OR paid_ts >= issued_ts)
  AND ((paid_amount IS NULL) = (paid_ts IS NULL))
"""

INVOICE_AGING_SQL = """
WITH o AS (
  SELECT *, lower(trim(status)) AS st,
         CAST(floor((epoch_us(TIMESTAMP '2026-02-01') - epoch_us(due_ts)) / 86400000000) AS BIGINT) AS dpd
  FROM invoices WHERE lower(trim(status)) IN ('open', 'disputed')
)
SELECT CASE WHEN dpd <= 0 THEN 'not_due' WHEN dpd <= 30 THEN '1-30' WHEN dpd <= 60 THEN '31-60'
            WHEN dpd <= 90 THEN '61-90' ELSE 'over_90' END AS bucket,
       st AS status, count(*) AS n_invoices, count(DISTINCT subscriber_id) AS n_subscribers,
       CAST(sum(CAST(round(amount * 100) AS BIGINT) - coalesce(CAST(round(paid_amount * 100) AS BIGINT), 0))
            AS BIGINT) AS outstanding_cents
FROM o GROUP BY ALL
"""

MONTHLY_REVENUE_BY_TARIFF_SQL = f"""
SELECT period_start, coalesce(s.tariff_code, 'UNKNOWN') AS tariff_code, count(*) AS n_invoices,
       count(DISTINCT i.subscriber_id) AS n_subscribers,
       CAST(sum(CAST(round(amount * 100) AS BIGINT)) AS BIGINT) AS billed_cents,
       CAST(coalesce(sum(CAST(round(paid_amount * 100) AS BIGINT)), 0) AS BIGINT) AS paid_cents
FROM ({BILLED}) i LEFT JOIN subscribers s ON i.subscriber_id = s.subscriber_id
GROUP BY ALL
"""

PAYMENT_TIMELINESS_MONTHLY_SQL = f"""
SELECT CAST(date_trunc('month', issued_ts) AS DATE) AS issue_month, count(*) AS n_invoices,
       count(*) FILTER (WHERE paid_ts <= due_ts) AS n_on_time,
       count(*) FILTER (WHERE paid_ts > due_ts) AS n_late,
       count(*) FILTER (WHERE paid_ts IS NULL) AS n_unpaid,
       avg((epoch_us(paid_ts) - epoch_us(due_ts)) / 86400000000.0) FILTER (WHERE paid_ts > due_ts)
         AS mean_days_late,
       (count(*) FILTER (WHERE paid_ts > due_ts)) / count(*) AS share_late
FROM ({BILLED}) GROUP BY ALL
"""

REVENUE_CONCENTRATION_DECILES_SQL = f"""
WITH s AS (SELECT subscriber_id, sum(CAST(round(amount * 100) AS BIGINT)) AS c
           FROM ({BILLED}) WHERE period_start >= TIMESTAMP '2025-01-01'
             AND period_start < TIMESTAMP '2026-01-01' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (ORDER BY c DESC, subscriber_id) AS p, count(*) OVER () AS n FROM s),
d AS (SELECT CAST(1 + floor(10 * (p - 1) / n) AS INTEGER) AS decile, count(*) AS n_subscribers,
             CAST(sum(c) AS BIGINT) AS billed_cents FROM r GROUP BY ALL)
SELECT *, sum(billed_cents) OVER (ORDER BY decile) / (SELECT sum(c) FROM s) AS cum_share FROM d
"""

REVENUE_CUBE_REGION_TARIFF_SQL = f"""
WITH b AS (SELECT i.subscriber_id, period_start, CAST(round(amount * 100) AS BIGINT) AS c,
                  coalesce(s.home_region, 'UNKNOWN') AS home_region,
                  coalesce(s.tariff_code, 'UNKNOWN') AS tariff_code
           FROM ({BILLED}) i LEFT JOIN subscribers s ON i.subscriber_id = s.subscriber_id
           WHERE period_start >= TIMESTAMP '2025-01-01' AND period_start < TIMESTAMP '2026-01-01')
SELECT home_region, tariff_code, CAST(grouping(home_region, tariff_code) AS INTEGER) AS grouping_level,
       count(DISTINCT subscriber_id) AS n_subscribers,
       count(DISTINCT (subscriber_id, period_start)) AS n_bills,
       CAST(sum(c) AS BIGINT) AS billed_cents,
       sum(c) / 100.0 / count(DISTINCT (subscriber_id, period_start)) AS arpu
FROM b GROUP BY CUBE (home_region, tariff_code)
"""

RFM_SEGMENTS_SQL = f"""
WITH s AS (
  SELECT subscriber_id,
         CAST(floor((epoch_us(TIMESTAMP '2026-02-01') - epoch_us(max(paid_ts))) / 86400000000) AS INTEGER)
           AS recency_days,
         count(*) AS frequency,
         CAST(coalesce(sum(CAST(round(paid_amount * 100) AS BIGINT)), 0) AS BIGINT) AS monetary_cents
  FROM ({BILLED}) WHERE paid_ts IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, count(*) OVER () AS n,
         row_number() OVER (ORDER BY recency_days DESC, subscriber_id) AS pr,
         row_number() OVER (ORDER BY frequency, subscriber_id) AS pf,
         row_number() OVER (ORDER BY monetary_cents, subscriber_id) AS pm
  FROM s
)
SELECT subscriber_id, recency_days, frequency, monetary_cents,
       CAST(1 + floor(5 * (pr - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (pf - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (pm - 1) / n) AS INTEGER) AS m_score,
       CAST(1 + floor(5 * (pr - 1) / n) AS INTEGER)::VARCHAR || CAST(1 + floor(5 * (pf - 1) / n) AS INTEGER)::VARCHAR
         || CAST(1 + floor(5 * (pm - 1) / n) AS INTEGER)::VARCHAR AS rfm
FROM r
"""

INVOICE_USAGE_RECONCILIATION_SQL = """
WITH clean AS ({clean}),
u AS (SELECT subscriber_id, date_trunc('month', event_ts) AS m,
             sum(CAST(round(charge * 100) AS BIGINT)) AS usage_cents FROM clean GROUP BY ALL),
f AS (SELECT s.subscriber_id, CAST(round(t.monthly_fee * 100) AS BIGINT) AS fee_cents
      FROM subscribers s JOIN tariffs t ON s.tariff_code = t.tariff_code),
i AS (SELECT * FROM invoices WHERE lower(trim(status)) <> 'void'
        AND period_start >= TIMESTAMP '2025-01-01' AND period_start < TIMESTAMP '2026-01-01')
SELECT i.invoice_id, i.subscriber_id, i.period_start, CAST(round(i.amount * 100) AS BIGINT) AS amount_cents,
       f.fee_cents, CAST(coalesce(u.usage_cents, 0) AS BIGINT) AS usage_cents,
       f.fee_cents + coalesce(u.usage_cents, 0) AS expected_cents,
       CAST(round(i.amount * 100) AS BIGINT) - (f.fee_cents + coalesce(u.usage_cents, 0)) AS diff_cents,
       CASE WHEN f.fee_cents IS NOT NULL
            THEN abs(CAST(round(i.amount * 100) AS BIGINT) - (f.fee_cents + coalesce(u.usage_cents, 0))) > 100 END
         AS mismatch
FROM i LEFT JOIN f ON i.subscriber_id = f.subscriber_id
LEFT JOIN u ON i.subscriber_id = u.subscriber_id AND u.m = date_trunc('month', i.period_start)
""".replace("{clean}", CLEAN_USAGE_SQL)


# Tenure bands (years of tenure at the snapshot, lower bound inclusive) and their labels.
TENURE_BANDS = [(0, "0-1y"), (1, "1-2y"), (2, "2-5y"), (5, "5y+")]


def arpu_by_tenure_band(invoices: DataFrame, subscribers: DataFrame) -> DataFrame:
    """2025 billed revenue per tenure band and tariff: subscribers, bills and ARPU per bill.

    Tenure is measured from signup to contract end or to the 2026-01-01 snapshot; subscribers
    missing from the snapshot fall into band 'UNKNOWN'. Used to price retention offers.
    """
    bills = (
        billed(invoices)
        .filter(_period_in_2025())
        .groupBy("subscriber_id", "period_start")
        .agg(F.sum(cents("amount")).alias("bill_cents"))
    )
    years = floor_days_between(
        F.coalesce(F.col("ended_ts"), ntz("2026-01-01 00:00:00")), F.col("signup_ts")
    ) / F.lit(365.25)
    band = F.lit(None).cast("string")
    for low, label in TENURE_BANDS:
        band = F.when(years >= low, F.lit(label)).otherwise(band)
    subs = subscribers.select("subscriber_id", band.alias("tenure_band"), "tariff_code")
    j = bills.join(subs, "subscriber_id", "left").select(
        "subscriber_id", "bill_cents",
        F.coalesce("tenure_band", F.lit("UNKNOWN")).alias("tenure_band"),
        or_unknown("tariff_code").alias("tariff_code"),
    )
    return j.groupBy("tenure_band", "tariff_code").agg(
        F.countDistinct("subscriber_id").alias("n_subscribers"),
        F.count(F.lit(1)).alias("n_bills"),
        F.sum("bill_cents").cast("bigint").alias("billed_cents"),
    ).withColumn("arpu", F.col("billed_cents") / 100.0 / F.col("n_bills"))


ARPU_BY_TENURE_BAND_SQL = f"""
WITH b AS (SELECT subscriber_id, period_start, sum(CAST(round(amount * 100) AS BIGINT)) AS c
           FROM ({BILLED}) WHERE period_start >= TIMESTAMP '2025-01-01' AND period_start < TIMESTAMP '2026-01-01'
           GROUP BY ALL),
s AS (SELECT subscriber_id, tariff_code,
             floor((epoch_us(coalesce(ended_ts, TIMESTAMP '2026-01-01')) - epoch_us(signup_ts)) / 86400000000)
               / 365.25 AS y FROM subscribers)
SELECT CASE WHEN s.subscriber_id IS NULL OR y IS NULL OR y < 0 THEN 'UNKNOWN' WHEN y >= 5 THEN '5y+'
            WHEN y >= 2 THEN '2-5y' WHEN y >= 1 THEN '1-2y' ELSE '0-1y' END AS tenure_band,
       coalesce(s.tariff_code, 'UNKNOWN') AS tariff_code,
       count(DISTINCT b.subscriber_id) AS n_subscribers, count(*) AS n_bills,
       CAST(sum(c) AS BIGINT) AS billed_cents, sum(c) / 100.0 / count(*) AS arpu
FROM b LEFT JOIN s ON b.subscriber_id = s.subscriber_id
GROUP BY ALL
"""
