"""Settlement with the partner networks abroad."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import cents, month_start, norm_upper
from kestrel.plans.usage_ingest import CLEAN_USAGE_SQL


def judged_claims(claims: DataFrame, usage: DataFrame) -> DataFrame:
    """Every claim with its ``verdict`` and the retail charge of the usage that it names.

    ``unmatched``: it names no clean usage record made abroad. ``repeated``: a claim with a smaller id
    names the same record. Else ``payable``. ``usage`` is clean usage.
    """
    abroad = usage.where("roaming").select("record_id", cents("charge").alias("retail_cents"))
    # Claims that name no record need no join, where they would all share one key.
    named = claims.where("record_id is not null")
    first = named.groupBy("record_id").agg(F.min("claim_id").alias("first_id"))
    known = abroad.join(first, "record_id").select("record_id", "retail_cents", "first_id")
    verdict = F.when(F.col("first_id").isNull(), "unmatched").when(F.col("claim_id") > F.col("first_id"), "repeated").otherwise("payable")
    judged = named.join(known, "record_id", "left").withColumn("verdict", verdict).drop("first_id")
    nameless = claims.where("record_id is null").withColumn("verdict", F.lit("unmatched"))
    return judged.unionByName(nameless, allowMissingColumns=True)


def partner_settlement(judged: DataFrame, partners: DataFrame) -> DataFrame:
    """Claims, cost, retail charges and margin per partner and month of usage."""
    payable = F.col("verdict") == "payable"
    sums = judged.groupBy(norm_upper("network_code").alias("network_code"), month_start("event_ts").alias("event_month")).agg(
        F.count(F.lit(1)).alias("n_claims"),
        F.count_if(F.col("verdict") == "unmatched").alias("n_unmatched"),
        F.count_if(F.col("verdict") == "repeated").alias("n_repeated"),
        F.coalesce(F.sum(F.when(payable, cents("cost"))), F.lit(0)).alias("payable_cents"),
        F.coalesce(F.sum(F.when(payable, F.col("retail_cents"))), F.lit(0)).alias("retail_cents"))
    return sums.join(partners.select("network_code", "partner_name"), "network_code", "left").select(
        "network_code", "event_month", "partner_name", "n_claims", "n_unmatched", "n_repeated", "payable_cents",
        "retail_cents", (F.col("retail_cents") - F.col("payable_cents")).alias("margin_cents"))


def settle_roaming(claims: DataFrame, partners: DataFrame, usage: DataFrame, folder: str) -> DataFrame:
    """Write every claim with its verdict, then the settlement made from them; return the settlement.

    Writes ``folder/claims`` and ``folder/settlement``, which must not exist yet.
    """
    spark = claims.sparkSession
    judged_claims(claims, usage).write.parquet(f"{folder}/claims")
    partner_settlement(spark.read.parquet(f"{folder}/claims"), partners).write.parquet(f"{folder}/settlement")
    return spark.read.parquet(f"{folder}/settlement")


ROAMING_PARTNER_SETTLEMENT_SQL = f"""
WITH judged AS (
  SELECT upper(trim(network_code)) AS network_code, CAST(date_trunc('month', c.event_ts) AS DATE) AS event_month,
         CASE WHEN u.record_id IS NULL THEN 'unmatched'
              WHEN row_number() OVER (PARTITION BY c.record_id ORDER BY claim_id) > 1 THEN 'repeated'
              ELSE 'payable' END AS verdict,
         CAST(round(cost * 100) AS BIGINT) AS cost_cents, CAST(round(charge * 100) AS BIGINT) AS charge_cents
  FROM roaming_claims c LEFT JOIN ({CLEAN_USAGE_SQL}) u ON u.record_id = c.record_id AND u.roaming
), sums AS (
  SELECT network_code, event_month, count(*) AS n_claims,
         count(*) FILTER (verdict = 'unmatched') AS n_unmatched, count(*) FILTER (verdict = 'repeated') AS n_repeated,
         CAST(coalesce(sum(cost_cents) FILTER (verdict = 'payable'), 0) AS BIGINT) AS payable_cents,
         CAST(coalesce(sum(charge_cents) FILTER (verdict = 'payable'), 0) AS BIGINT) AS retail_cents
  FROM judged GROUP BY ALL
)
SELECT network_code, event_month, partner_name, n_claims, n_unmatched, n_repeated, payable_cents, retail_cents,
       retail_cents - payable_cents AS margin_cents
FROM sums LEFT JOIN roaming_partners USING (network_code)
"""
