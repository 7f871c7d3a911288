"""Ranking operators that never route a whole table through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import checkpoint_root


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in a total order over the whole DataFrame.

    A window without ``partitionBy`` would sort everything in one task. Instead the rows are
    range-partitioned on the order (one sampled, parallel shuffle), sorted inside each range,
    numbered by their offset inside the range, and shifted by the row counts of the earlier
    ranges. The count table has one row per range, so it is safe to broadcast. ``order`` must be
    a total order (end with a unique column).

    Range boundaries are sampled anew whenever the shuffle runs, so the numbered rows are
    checkpointed once and both the rows and the counts are read from there.
    """
    checkpoint_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id())
        # The id's lower 33 bits count rows within the partition, in the sorted order.
        .withColumn("_local", (F.monotonically_increasing_id() % F.lit(1 << 33)) + 1)
        .checkpoint()
    )
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_range", "_offset")
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_local") + F.col("_offset")).cast("bigint"))
        .drop("_range", "_local", "_offset")
    )


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str = "rnk"
) -> DataFrame:
    """The first ``k`` rows of every group by ``order`` (a total order), numbered 1..k.

    ``row_number`` filtered by a constant lets Spark insert a partial group limit before the
    shuffle, so each task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k).withColumn(
        name, F.col(name).cast("int")
    )
