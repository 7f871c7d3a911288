"""Ingest of the raw network usage feed into clean usage plus a quarantine.

The feed redelivers records (exact copies or later copies) and carries a few invalid rows.
Ingest keeps, per ``record_id``, the earliest-received row, then validates it:

1. ``subscriber_id`` must be present            -> reason ``null_subscriber``
2. ``kind`` trimmed and lower-cased must be voice, sms or data -> ``bad_kind``
3. ``duration_s`` must be null or >= 0          -> ``negative_duration``

The first failing rule names the reason. Late rows, clock skew, unknown cells and self-calls are
kept. Every usage report in this package reads the result of :func:`clean_usage`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import month_start, norm_lower
from kestrel.operators.dedup import keep_first

USAGE_KINDS = ["voice", "sms", "data"]

CLEAN_COLUMNS = [
    "record_id",
    "subscriber_id",
    "event_ts",
    "received_ts",
    "event_date",
    "kind",
    "cell_id",
    "other_party_id",
    "duration_s",
    "volume_kb",
    "charge",
    "roaming",
]


def first_deliveries(raw: DataFrame, copies_col: str | None = None) -> DataFrame:
    """Per record_id the earliest-received row (copies with equal received_ts are identical)."""
    return keep_first(raw, ["record_id"], [F.col("received_ts")], copies_col=copies_col)


def reject_reason() -> F.Column:
    kind = norm_lower("kind")
    return (
        F.when(F.col("subscriber_id").isNull(), F.lit("null_subscriber"))
        .when(kind.isNull() | ~kind.isin(*USAGE_KINDS), F.lit("bad_kind"))
        .when(F.col("duration_s") < 0, F.lit("negative_duration"))
    )


def validated(raw: DataFrame, copies_col: str | None = None) -> DataFrame:
    """First deliveries with ``kind`` normalized, ``event_date`` and a ``reject_reason``."""
    kept = first_deliveries(raw, copies_col)
    return kept.withColumn("reject_reason", reject_reason()).withColumn(
        "kind", norm_lower("kind")
    ).withColumn("event_date", F.to_date("event_ts"))


def clean_usage(raw: DataFrame) -> DataFrame:
    """Clean usage: one valid row per record_id, kind normalized, plus ``event_date``."""
    return validated(raw).filter(F.col("reject_reason").isNull()).select(*CLEAN_COLUMNS)


def usage_quarantine(raw: DataFrame) -> DataFrame:
    """Rejected first deliveries with their reason; kind as delivered."""
    kept = first_deliveries(raw)
    return kept.withColumn("reject_reason", reject_reason()).filter(
        F.col("reject_reason").isNotNull()
    )


def usage_reject_summary(raw: DataFrame) -> DataFrame:
    """Rejected records per reason and event month, plus dropped redeliveries (``duplicate``).

    Redeliveries are counted over the whole feed as rows beyond the first per record_id and
    placed in the month of the kept row, whether or not that row is valid.
    """
    v = validated(raw, copies_col="_copies").withColumn("event_month", month_start("event_ts"))
    both = v.select(
        "event_month",
        F.explode(
            F.array(
                F.struct(F.col("reject_reason").alias("reason"), F.lit(1).cast("bigint").alias("n")),
                F.struct(F.lit("duplicate").alias("reason"), (F.col("_copies") - 1).alias("n")),
            )
        ).alias("r"),
    )
    return (
        both.filter(F.col("r.reason").isNotNull() & (F.col("r.n") > 0))
        .groupBy(F.col("r.reason").alias("reason"), "event_month")
        .agg(F.sum("r.n").cast("bigint").alias("n_records"))
    )


def write_clean_usage(
    raw: DataFrame, clean_path: str, quarantine_path: str, rows_per_file: int = 5_000_000
) -> None:
    """Write clean usage partitioned by ``event_date`` and the quarantine beside it.

    Rows are range-partitioned on (event_date, record_id): every task writes one contiguous
    slice of days, so a day is spread over as many evenly sized tasks as its volume needs and
    no task holds a whole day. Both writes replace the whole target, so running the job again
    after a stop gives the same tables, never duplicates.
    """
    clean_usage(raw).repartitionByRange("event_date", "record_id").write.mode("overwrite").option(
        "maxRecordsPerFile", rows_per_file
    ).partitionBy("event_date").parquet(clean_path)
    usage_quarantine(raw).write.mode("overwrite").parquet(quarantine_path)


USAGE_REJECT_SUMMARY_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_ts) AS pos,
         count(*) OVER (PARTITION BY record_id) AS copies
  FROM usage_records
), kept AS (
  SELECT *, CASE
      WHEN subscriber_id IS NULL THEN 'null_subscriber'
      WHEN lower(trim(kind)) NOT IN ('voice','sms','data') OR kind IS NULL THEN 'bad_kind'
      WHEN duration_s < 0 THEN 'negative_duration' END AS reason,
    CAST(date_trunc('month', event_ts) AS DATE) AS event_month
  FROM ranked WHERE pos = 1
)
SELECT reason, event_month, CAST(count(*) AS BIGINT) AS n_records
FROM kept WHERE reason IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'duplicate', event_month, CAST(sum(copies - 1) AS BIGINT)
FROM kept WHERE copies > 1 GROUP BY ALL
"""

CLEAN_USAGE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_ts) AS pos
  FROM usage_records
)
SELECT record_id, subscriber_id, event_ts, received_ts, CAST(event_ts AS DATE) AS event_date,
       lower(trim(kind)) AS kind, cell_id, other_party_id, duration_s, volume_kb, charge, roaming
FROM ranked
WHERE pos = 1 AND subscriber_id IS NOT NULL AND lower(trim(kind)) IN ('voice','sms','data')
  AND (duration_s IS NULL OR duration_s >= 0)
"""
