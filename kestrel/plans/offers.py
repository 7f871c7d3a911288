"""Tariff offers to active subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import cents, month_start, ntz
from kestrel.plans.usage_ingest import CLEAN_USAGE_SQL


def busiest_months(usage: DataFrame, year: int = 2025) -> DataFrame:
    """(subscriber_id, peak_data_kb, peak_voice_s): the largest monthly sums of clean ``usage``."""
    in_year = (F.col("event_ts") >= ntz(f"{year}-01-01 00:00:00")) & (F.col("event_ts") < ntz(f"{year + 1}-01-01 00:00:00"))
    months = usage.where(in_year).groupBy("subscriber_id", month_start("event_ts").alias("month")).agg(
        F.sum("volume_kb").alias("kb"), F.sum(F.when(F.col("kind") == "voice", F.col("duration_s"))).alias("s"))
    return months.groupBy("subscriber_id").agg(F.max("kb").alias("peak_data_kb"), F.max("s").alias("peak_voice_s"))


def tariff_recommendations(subscribers: DataFrame, tariffs: DataFrame, usage: DataFrame) -> DataFrame:
    """The cheapest tariff on sale that covers each active subscriber's busiest month, with the saving.

    The price list is one small array, cheapest first, so no subscriber is joined with every tariff.
    """
    kb, s = (F.col(c).cast("bigint") for c in ("data_mb", "voice_min"))
    offers = tariffs.where("retired_ts is null").agg(F.sort_array(F.collect_list(F.struct(
        "monthly_fee", "tariff_code", (kb * 1024).alias("kb"), (s * 60).alias("s"))))).scalar()
    peaks = {c: F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)).cast("bigint") for c in ("peak_data_kb", "peak_voice_s")}
    active = subscribers.where("ended_ts is null").select("subscriber_id", "tariff_code").join(
        busiest_months(usage), "subscriber_id", "left").withColumns(peaks).withColumn("offers", offers)
    fits = F.filter("offers", lambda t: (t["kb"].isNull() | (t["kb"] >= F.col("peak_data_kb")))
                    & (t["s"].isNull() | (t["s"] >= F.col("peak_voice_s"))))
    own = tariffs.select("tariff_code", cents("monthly_fee").alias("own_cents"))
    return active.withColumn("best", F.get(fits, F.lit(0))).join(own, "tariff_code", "left").select(
        "subscriber_id", "tariff_code", "peak_data_kb", "peak_voice_s", F.col("best.tariff_code").alias("recommended_tariff"),
        (F.col("own_cents") - cents("best.monthly_fee")).alias("saving_cents"))


TARIFF_RECOMMENDATIONS_SQL = f"""
WITH months AS (
  SELECT subscriber_id, sum(volume_kb) AS kb, sum(duration_s) FILTER (kind = 'voice') AS s
  FROM ({CLEAN_USAGE_SQL}) WHERE year(event_ts) = 2025 GROUP BY subscriber_id, month(event_ts)
), peaks AS (SELECT subscriber_id, max(kb) AS kb, max(s) AS s FROM months GROUP BY ALL
), active AS (
  SELECT row_number() OVER () AS n, subscriber_id, tariff_code,
         CAST(coalesce(kb, 0) AS BIGINT) AS peak_data_kb, CAST(coalesce(s, 0) AS BIGINT) AS peak_voice_s
  FROM subscribers LEFT JOIN peaks USING (subscriber_id) WHERE ended_ts IS NULL
), best AS (
  SELECT n, t.tariff_code, t.monthly_fee
  FROM active a JOIN tariffs t ON t.retired_ts IS NULL AND coalesce(t.data_mb * 1024 >= peak_data_kb, true)
    AND coalesce(t.voice_min * 60 >= peak_voice_s, true)
  QUALIFY row_number() OVER (PARTITION BY n ORDER BY t.monthly_fee, t.tariff_code) = 1
)
SELECT subscriber_id, a.tariff_code, peak_data_kb, peak_voice_s, best.tariff_code AS recommended_tariff,
       CAST(round(own.monthly_fee * 100) - round(best.monthly_fee * 100) AS BIGINT) AS saving_cents
FROM active a LEFT JOIN best USING (n) LEFT JOIN tariffs own ON own.tariff_code = a.tariff_code
"""
