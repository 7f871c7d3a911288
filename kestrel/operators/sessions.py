"""Inactivity-gap sessions that stay parallel for hot keys.

A plain ``lag`` over ``partitionBy(key)`` puts every row of a key in one task, which fails when
one key (a fleet account, a bot) holds a large share of the data. Here rows are first split into
(key, hour) buckets; the gap test and the session start are computed inside each bucket, and the
only cross-bucket information — the last timestamp and the last session start of earlier
buckets — comes from a per-bucket summary that has at most one row per key and hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import hour_start, micros_between


def assign_sessions(
    df: DataFrame,
    key: str,
    ts: str,
    gap_seconds: int,
    tiebreak: Sequence[str] = (),
    start_col: str = "session_start",
) -> DataFrame:
    """Add ``start_col``: the timestamp of the first row of the row's session.

    A session of ``key`` starts at its first row and at every row more than ``gap_seconds``
    after the previous row (rows ordered by ``ts`` then ``tiebreak``).
    """
    gap_us = gap_seconds * 1_000_000
    b = df.withColumn("_bucket", hour_start(F.col(ts)))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(F.col(ts), *[F.col(c) for c in tiebreak])
    b = b.withColumn("_prev", F.lag(ts).over(in_bucket))

    # Last timestamp of the nearest earlier bucket of the same key: a window over the
    # per-bucket summary, which holds at most one row per key and day.
    summary = b.groupBy(key, "_bucket").agg(F.max(ts).alias("_last"))
    across = Window.partitionBy(key).orderBy("_bucket")
    summary = summary.withColumn("_prev_bucket_last", F.lag("_last").over(across))

    b = b.join(summary.select(key, "_bucket", "_prev_bucket_last"), [key, "_bucket"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket_last"))
    b = b.withColumn(
        "_is_start", prev.isNull() | (micros_between(prev, F.col(ts)) > F.lit(gap_us))
    )
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = b.withColumn("_start_in_bucket", F.max(F.when(F.col("_is_start"), F.col(ts))).over(running))

    # Rows before the first start of a bucket continue the session open at the end of the
    # previous bucket: carry the latest start forward over the bucket summary.
    starts = b.groupBy(key, "_bucket").agg(F.max(F.when(F.col("_is_start"), F.col(ts))).alias("_s"))
    carry = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_carry", F.max("_s").over(carry))
    b = b.join(starts.select(key, "_bucket", "_carry"), [key, "_bucket"])
    return b.withColumn(start_col, F.coalesce(F.col("_start_in_bucket"), F.col("_carry"))).drop(
        "_bucket", "_prev", "_prev_bucket_last", "_is_start", "_start_in_bucket", "_carry"
    )
