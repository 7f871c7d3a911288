"""Which bill every usage charge belongs on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import cents, month_start
from kestrel.plans.billing import billed
from kestrel.plans.usage_ingest import CLEAN_USAGE_SQL


def open_bills(invoices: DataFrame) -> DataFrame:
    """(subscriber_id, bills): the bills that can take a charge, in the order in which they are tried.

    Within one month a bill only matters if it was issued later than all bills tried before it, as
    those take every other charge. So even an account with very many bills keeps a short list.
    """
    order = ["period_start", "issued_ts", "invoice_id"]
    bills = billed(invoices).select("subscriber_id", *order, month_start("period_start").alias("month"))
    before = Window.partitionBy("subscriber_id", "month").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    bills = bills.withColumn("latest", F.max("issued_ts").over(before)).where("latest is null or issued_ts > latest")
    return bills.groupBy("subscriber_id").agg(F.sort_array(F.collect_list(F.struct(*order, "month"))).alias("bills"))


def bill_usage_lines(usage: DataFrame, invoices: DataFrame) -> DataFrame:
    """One line per charged record of clean ``usage``, on the first bill that could still include it.

    That bill covers the month of the usage or a later one and was issued after the record arrived.
    Charges that no bill can take yet have a null ``invoice_id``.
    """
    charged = usage.where("charge is not null").select(
        "record_id", "subscriber_id", "event_ts", "received_ts", month_start("event_ts").alias("used"), cents("charge").alias("charge_cents"))
    fits = F.filter("bills", lambda b: (b["month"] >= F.col("used")) & (b["issued_ts"] >= F.col("received_ts")))
    lines = charged.join(open_bills(invoices), "subscriber_id", "left").withColumn("bill", F.get(fits, F.lit(0)))
    return lines.select("record_id", "subscriber_id", "event_ts", "charge_cents", "bill.invoice_id",
                        F.months_between("bill.month", "used").cast("int").alias("months_late"))


def write_bill_lines(usage: DataFrame, invoices: DataFrame, path: str) -> DataFrame:
    """Write the lines to ``path`` and return them. A path in use is refused, so a rerun adds no line twice."""
    bill_usage_lines(usage, invoices).write.mode("error").parquet(path)
    return usage.sparkSession.read.parquet(path)


BILL_USAGE_LINES_SQL = f"""
WITH charges AS (SELECT * FROM ({CLEAN_USAGE_SQL}) WHERE charge IS NOT NULL), matches AS (
  SELECT c.record_id, i.invoice_id, i.period_start
  FROM charges c JOIN invoices i ON i.subscriber_id = c.subscriber_id AND lower(trim(i.status)) <> 'void'
    AND i.period_start >= date_trunc('month', c.event_ts) AND i.issued_ts >= c.received_ts
  QUALIFY row_number() OVER (PARTITION BY c.record_id ORDER BY i.period_start, i.issued_ts, i.invoice_id) = 1
)
SELECT record_id, subscriber_id, event_ts, CAST(round(charge * 100) AS BIGINT) AS charge_cents, invoice_id,
       CAST(date_diff('month', event_ts, period_start) AS INT) AS months_late
FROM charges LEFT JOIN matches USING (record_id)
"""
