"""Streaming jobs over feeds that arrive as Parquet files in a folder.

Each job has a ``run_*`` function that starts the stream with the ``availableNow`` trigger
(process what has arrived, then stop) and a ``read_*`` function that returns the job's current
result from its sink. Progress lives in the checkpoint folder, so running again after a stop
continues from the last committed batch: nothing is lost and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import cents, hour_start, month_start
from kestrel.operators.dedup import keep_first
from kestrel.plans.usage_ingest import reject_reason
from kestrel.sources.tables import SCHEMAS
from kestrel.streaming.sinks import batch_partition_writer, latest_per_key, path_exists


def _source(spark: SparkSession, table: str, source_dir: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(writer, checkpoint_dir: str) -> None:
    q = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


# Hourly event counts -------------------------------------------------------------------------

EVENT_WINDOW_SCHEMA = "window_start TIMESTAMP_NTZ, event_type STRING, n_events BIGINT, value_sum DOUBLE"


def run_event_window_counts(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> None:
    """Hourly tumbling-window counts per event type, as a stateful streaming aggregation.

    No watermark is set: a window stays open for late rows, so every row counts in its own
    window however late it arrives. State holds one row per (hour, event type).
    """
    ev = _source(spark, "events", source_dir, files_per_batch).filter(F.col("ts").isNotNull())
    agg = ev.groupBy(hour_start("ts").alias("window_start"), "event_type").agg(
        F.count(F.lit(1)).alias("n_events"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("value_sum")
    )
    _run(agg.writeStream.outputMode("update").foreachBatch(batch_partition_writer(sink_dir)), checkpoint_dir)


def read_event_window_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    return latest_per_key(spark, sink_dir, ["window_start", "event_type"], EVENT_WINDOW_SCHEMA)


# Hourly usage ---------------------------------------------------------------------------------

USAGE_HOURLY_SUB_SCHEMA = "event_hour TIMESTAMP_NTZ, kind STRING, subscriber_id BIGINT, n BIGINT, kb BIGINT"


def run_usage_stream_hourly(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> None:
    """Hourly usage per kind from the live feed, deduplicated across the whole stream.

    Every batch keeps the earliest delivery of each record id and drops ids that earlier batches
    had, so the result does not depend on how the feed is cut into batches. Valid records are then
    aggregated per hour, kind and subscriber, so distinct subscribers per hour stay exact when the
    sink is read. Each batch writes its own partitions, so a repeated batch replaces itself.
    """
    raw = _source(spark, "usage_records", source_dir, files_per_batch)
    root = sink_dir.rstrip("/")

    def each(batch: DataFrame, batch_id: int) -> None:
        first = _first_deliveries(spark, f"{root}/seen", batch, batch_id).cache()
        valid = first.filter(reject_reason().isNull()).withColumn("kind", F.lower(F.trim("kind")))
        agg = valid.groupBy(hour_start("event_ts").alias("event_hour"), "kind", "subscriber_id").agg(
            F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("volume_kb"), F.lit(0)).cast("bigint").alias("kb")
        )
        batch_partition_writer(f"{root}/hourly")(agg, batch_id)
        batch_partition_writer(f"{root}/seen")(first.select("record_id"), batch_id)
        first.unpersist()

    _run(raw.writeStream.foreachBatch(each), checkpoint_dir)


def _first_deliveries(spark: SparkSession, seen_dir: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """The earliest delivery of every record id that no batch before ``batch_id`` had."""
    first = keep_first(batch, ["record_id"], [F.col("received_ts")])
    if not path_exists(spark, seen_dir):
        return first
    seen = spark.read.schema("record_id BIGINT, batch_id BIGINT").parquet(seen_dir)
    return first.join(seen.filter(F.col("batch_id") < batch_id).select("record_id"), "record_id", "left_anti")


def read_usage_stream_hourly(spark: SparkSession, sink_dir: str) -> DataFrame:
    path = f"{sink_dir.rstrip('/')}/hourly"
    if path_exists(spark, path):
        rows = spark.read.schema(USAGE_HOURLY_SUB_SCHEMA).parquet(path)
    else:
        rows = spark.createDataFrame([], USAGE_HOURLY_SUB_SCHEMA)
    per_sub = rows.groupBy("event_hour", "kind", "subscriber_id").agg(F.sum("n").alias("n"), F.sum("kb").alias("kb"))
    return per_sub.groupBy("event_hour", "kind").agg(
        F.sum("n").cast("bigint").alias("n_records"),
        F.count(F.lit(1)).alias("n_subscribers"),
        F.sum("kb").cast("bigint").alias("data_kb"),
    )


# Bill shock alerts ----------------------------------------------------------------------------

ALERT_SCHEMA = (
    "subscriber_id BIGINT, event_month DATE, record_id BIGINT, event_ts TIMESTAMP_NTZ, "
    "received_ts TIMESTAMP_NTZ, total_cents BIGINT"
)
TOTAL_SCHEMA = "subscriber_id BIGINT, event_month DATE, c BIGINT"
ALERT_THRESHOLD_CENTS = 5000


def run_bill_shock_alerts(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None, threshold_cents: int = ALERT_THRESHOLD_CENTS,
) -> None:
    """Alert once when a subscriber's out-of-bundle charges in a month first reach the threshold.

    Copies are dropped by record id before anything else, so a copy never counts, even if the first
    delivery had no charge or no subscriber. Each batch then adds its charges, in order of arrival, to
    the sums of earlier batches; between batches only one sum per subscriber, month and batch is kept.
    Each batch writes its own partitions, so a repeated batch replaces itself.
    """
    raw = _source(spark, "usage_records", source_dir, files_per_batch)
    root = sink_dir.rstrip("/")
    month = ["subscriber_id", "event_month"]

    def each(batch: DataFrame, batch_id: int) -> None:
        first = _first_deliveries(spark, f"{root}/seen", batch, batch_id).cache()
        charged = first.filter(reject_reason().isNull() & F.col("charge").isNotNull() & F.col("event_ts").isNotNull()).select(
            "subscriber_id", month_start("event_ts").alias("event_month"), "record_id", "event_ts", "received_ts",
            cents("charge").alias("c"),
        )
        before = _earlier(spark, f"{root}/totals", TOTAL_SCHEMA, batch_id).groupBy(*month).agg(F.sum("c").alias("before"))
        alerted = _earlier(spark, f"{root}/alerts", ALERT_SCHEMA, batch_id).select(*month)
        arrived = Window.partitionBy(*month).orderBy("received_ts", "record_id")
        running = charged.join(alerted, month, "left_anti").join(before, month, "left").withColumn(
            "total_cents", F.coalesce("before", F.lit(0)) + F.sum("c").over(arrived.rowsBetween(Window.unboundedPreceding, 0)))
        reached = running.filter(F.col("total_cents") >= threshold_cents)
        alerts = reached.withColumn("_n", F.row_number().over(arrived)).filter("_n = 1").select(
            *month, "record_id", "event_ts", "received_ts", "total_cents")
        batch_partition_writer(f"{root}/alerts")(alerts, batch_id)
        batch_partition_writer(f"{root}/totals")(charged.groupBy(*month).agg(F.sum("c").alias("c")), batch_id)
        batch_partition_writer(f"{root}/seen")(first.select("record_id"), batch_id)
        first.unpersist()

    _run(raw.writeStream.foreachBatch(each), checkpoint_dir)


def _earlier(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """What batches before ``batch_id`` wrote to a sink."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch_id BIGINT").parquet(path).filter(F.col("batch_id") < batch_id).drop("batch_id")


def read_bill_shock_alerts(spark: SparkSession, sink_dir: str) -> DataFrame:
    path = f"{sink_dir.rstrip('/')}/alerts"
    if not path_exists(spark, path):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(f"{ALERT_SCHEMA}, batch_id BIGINT").parquet(path).drop("batch_id")


# Daily usage summary, merged batch by batch ------------------------------------------------------

DAILY_COLUMNS = ["n_voice", "n_sms", "n_data", "voice_seconds", "data_kb", "charge_cents"]


def _daily_delta(records: DataFrame) -> DataFrame:
    k = F.col("kind")
    return records.groupBy("subscriber_id", F.to_date("event_ts").alias("event_date")).agg(
        F.count(F.when(k == "voice", 1)).alias("n_voice"),
        F.count(F.when(k == "sms", 1)).alias("n_sms"),
        F.count(F.when(k == "data", 1)).alias("n_data"),
        F.coalesce(F.sum(F.when(k == "voice", F.col("duration_s"))), F.lit(0)).cast("bigint").alias("voice_seconds"),
        F.coalesce(F.sum("volume_kb"), F.lit(0)).cast("bigint").alias("data_kb"),
        F.coalesce(F.sum(cents("charge")), F.lit(0)).cast("bigint").alias("charge_cents"),
    )


def merge_daily_batch(spark: SparkSession, state_dir: str, batch: DataFrame, batch_id: int) -> None:
    """Merge one batch of raw usage into the daily summary kept under ``state_dir``.

    Layout: ``seen/batch_id=N`` holds the record ids first seen in batch N; ``summary/v=N`` is
    the summary after batch N; ``committed/v=N`` marks it complete. A batch already committed is
    skipped, and a half-written one is simply rewritten, so replays never double count.
    """
    root = state_dir.rstrip("/")
    committed = _committed_versions(spark, root)
    if batch_id in committed:
        return
    prev = max([v for v in committed if v < batch_id], default=None)
    first = keep_first(batch, ["record_id"], [F.col("received_ts")])
    if committed:
        seen = spark.read.parquet(f"{root}/seen").filter(F.col("batch_id") < batch_id).select("record_id")
        first = first.join(seen, "record_id", "left_anti")
    first = first.cache()
    first.select("record_id").write.mode("overwrite").parquet(f"{root}/seen/batch_id={batch_id}")
    valid = first.filter(reject_reason().isNull()).withColumn("kind", F.lower(F.trim("kind")))
    delta = _daily_delta(valid)
    if prev is None:
        merged = delta
    else:
        old = spark.read.parquet(f"{root}/summary/v={prev}")
        merged = old.unionByName(delta).groupBy("subscriber_id", "event_date").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in DAILY_COLUMNS]
        )
    merged.write.mode("overwrite").parquet(f"{root}/summary/v={batch_id}")
    spark.createDataFrame([(batch_id,)], "v BIGINT").write.mode("overwrite").parquet(
        f"{root}/committed/v={batch_id}"
    )
    first.unpersist()


def _committed_versions(spark: SparkSession, root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(f"{root}/committed")
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("v="):
            out.append(int(name[2:]))
    return sorted(out)


def run_usage_daily_incremental(
    spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> None:
    """Absorb newly arrived usage files into the daily summary, one micro-batch at a time."""
    raw = _source(spark, "usage_records", source_dir, files_per_batch)

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_daily_batch(spark, state_dir, batch, batch_id)

    _run(raw.writeStream.foreachBatch(each), checkpoint_dir)


def read_usage_daily_incremental(spark: SparkSession, state_dir: str) -> DataFrame:
    root = state_dir.rstrip("/")
    versions = _committed_versions(spark, root)
    if not versions:
        return spark.createDataFrame(
            [], "subscriber_id BIGINT, event_date DATE, " + ", ".join(f"{c} BIGINT" for c in DAILY_COLUMNS)
        )
    return spark.read.parquet(f"{root}/summary/v={versions[-1]}")
