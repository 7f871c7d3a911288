"""Marketing campaign reports: funnel counts, A/B significance and effect on bills."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import cents, month_start, norm_lower
from kestrel.functions.stats import normal_p
from kestrel.operators.dedup import keep_first
from kestrel.plans.billing import billed


def campaign_funnel(contacts: DataFrame) -> DataFrame:
    """Sent, opened, converted and revenue per campaign and variant (every contact row)."""
    return contacts.groupBy("campaign_code", norm_lower("variant").alias("variant")).agg(
        F.count(F.lit(1)).alias("n_sent"),
        F.count("opened_ts").alias("n_opened"),
        F.count("converted_ts").alias("n_converted"),
        F.count(F.when(F.col("converted_ts").isNotNull() & F.col("opened_ts").isNull(), 1)).alias(
            "n_converted_unopened"
        ),
        F.coalesce(F.sum(cents("revenue")), F.lit(0)).cast("bigint").alias("revenue_cents"),
        (F.count("opened_ts") / F.count(F.lit(1))).alias("open_rate"),
        (F.count("converted_ts") / F.count(F.lit(1))).alias("conv_rate"),
    )


def campaign_assignments(contacts: DataFrame, window_days: int = 30) -> DataFrame:
    """One row per campaign and subscriber: assigned variant and whether they converted.

    The assignment is the earliest contact (sent_ts, then contact_id); a conversion counts when
    any contact of that subscriber in that campaign converted within ``window_days`` after it.
    """
    w = Window.partitionBy("campaign_code", "subscriber_id")
    first = F.min_by(norm_lower("variant"), F.struct("sent_ts", "contact_id")).over(w)
    start = F.min("sent_ts").over(w)
    c = contacts.withColumn("_variant", first).withColumn("_start", start)
    in_window = (F.col("converted_ts") >= F.col("_start")) & (
        F.col("converted_ts") <= F.timestamp_add("DAY", F.lit(window_days), F.col("_start"))
    )
    return c.groupBy("campaign_code", "subscriber_id").agg(
        F.first("_variant").alias("variant"),
        F.max(F.coalesce(in_window, F.lit(False)).cast("int")).alias("converted"),
    )


def campaign_ab_results(contacts: DataFrame) -> DataFrame:
    """Conversion per variant and a pooled two-proportion z-test of each variant vs control."""
    per_variant = campaign_assignments(contacts).groupBy("campaign_code", "variant").agg(
        F.count(F.lit(1)).alias("n_assigned"),
        F.sum("converted").cast("bigint").alias("n_converted"),
    ).withColumn("conv_rate", F.col("n_converted") / F.col("n_assigned"))
    control = per_variant.filter(F.col("variant") == "control").select(
        "campaign_code",
        F.col("n_assigned").alias("_n0"),
        F.col("n_converted").alias("_x0"),
        F.col("conv_rate").alias("_p0"),
    )
    j = per_variant.join(control, "campaign_code", "left")
    pooled = (F.col("n_converted") + F.col("_x0")) / (F.col("n_assigned") + F.col("_n0"))
    var = pooled * (F.lit(1) - pooled) * (F.lit(1.0) / F.col("n_assigned") + F.lit(1.0) / F.col("_n0"))
    testable = (F.col("variant") != "control") & F.col("_n0").isNotNull() & (var > 0)
    z = F.when(testable, (F.col("conv_rate") - F.col("_p0")) / F.sqrt(var))
    return j.select(
        "campaign_code",
        "variant",
        "n_assigned",
        "n_converted",
        "conv_rate",
        F.when(testable, F.col("conv_rate") - F.col("_p0")).alias("lift"),
        z.alias("z"),
        normal_p(z).alias("p_value"),
    )


CAMPAIGN_FUNNEL_SQL = """
SELECT campaign_code, lower(trim(variant)) AS variant, count(*) AS n_sent,
       count(opened_ts) AS n_opened, count(converted_ts) AS n_converted,
       count(*) FILTER (WHERE converted_ts IS NOT NULL AND opened_ts IS NULL) AS n_converted_unopened,
       CAST(coalesce(sum(CAST(round(revenue * 100) AS BIGINT)), 0) AS BIGINT) AS revenue_cents,
       count(opened_ts) / count(*) AS open_rate, count(converted_ts) / count(*) AS conv_rate
FROM campaign_contacts GROUP BY ALL
"""


def campaign_bill_effect(contacts: DataFrame, invoices: DataFrame) -> DataFrame:
    """How each variant changed the monthly bill, from the month before the first contact to the month after.

    ``effect_cents`` compares a variant's mean change with that of the campaign's control group. Only
    subscribers with a bill in both months count.
    """
    first = keep_first(contacts, ["campaign_code", "subscriber_id"], [F.col("sent_ts"), F.col("contact_id")]).select(
        "campaign_code", "subscriber_id", norm_lower("variant").alias("variant"), month_start("sent_ts").alias("month"))
    bills = billed(invoices).groupBy("subscriber_id", month_start("period_start").alias("month")).agg(F.sum(cents("amount")).alias("cents"))
    after, before = (bills.select("subscriber_id", F.add_months("month", n).alias("month"), F.col("cents").alias(name))
                     for n, name in ((-1, "after"), (1, "before")))
    change = F.col("after") - F.col("before")
    groups = first.join(after, ["subscriber_id", "month"]).join(before, ["subscriber_id", "month"]).groupBy("campaign_code", "variant").agg(
        F.count(F.lit(1)).alias("n_subscribers"), F.avg(change).alias("mean_change_cents"), F.var_samp(change).alias("v"))
    control = groups.where("variant = 'control'").select(
        "campaign_code", F.col("mean_change_cents").alias("mean_0"), (F.col("v") / F.col("n_subscribers")).alias("error_0"))
    treated = F.col("variant") != "control"
    return groups.join(control, "campaign_code", "left").select(
        "campaign_code", "variant", "n_subscribers", "mean_change_cents",
        F.when(treated, F.col("mean_change_cents") - F.col("mean_0")).alias("effect_cents"),
        F.when(treated, F.sqrt(F.col("v") / F.col("n_subscribers") + F.col("error_0"))).alias("std_error"))


CAMPAIGN_BILL_EFFECT_SQL = """
WITH first AS (
  SELECT campaign_code, subscriber_id, lower(trim(variant)) AS variant, date_trunc('month', sent_ts) AS month
  FROM campaign_contacts QUALIFY row_number() OVER (PARTITION BY campaign_code, subscriber_id ORDER BY sent_ts, contact_id) = 1
), bills AS (
  SELECT subscriber_id, date_trunc('month', period_start) AS month, sum(CAST(round(amount * 100) AS BIGINT)) AS cents
  FROM invoices WHERE lower(trim(status)) <> 'void' GROUP BY ALL
), changes AS (
  SELECT campaign_code, variant, a.cents - b.cents AS change
  FROM first f JOIN bills a ON a.subscriber_id = f.subscriber_id AND a.month = f.month + INTERVAL 1 MONTH
               JOIN bills b ON b.subscriber_id = f.subscriber_id AND b.month = f.month - INTERVAL 1 MONTH
), groups AS (
  SELECT campaign_code, variant, count(*) AS n, avg(change) AS mean, var_samp(change) AS v FROM changes GROUP BY ALL
)
SELECT g.campaign_code, g.variant, g.n AS n_subscribers, g.mean AS mean_change_cents,
       g.mean - c.mean AS effect_cents, sqrt(g.v / g.n + c.v / c.n) AS std_error
FROM groups g LEFT JOIN groups c ON c.campaign_code = g.campaign_code AND c.variant = 'control' AND g.variant <> 'control'
"""
