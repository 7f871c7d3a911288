"""Neighbouring rows of a key, without one task per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_pairs(df: DataFrame, key: str, order: Sequence[str], bucket: Column) -> DataFrame:
    """(``key``, ``before``, ``after``): every row of a key but the first, with the row just before it.

    ``before`` and ``after`` are structs of the other columns. ``order`` is a total order within a key
    and ``bucket`` must not fall along it, such as the hour of the timestamp that comes first in it.

    A busy key would put all its rows into one window. So pairs are formed within (key, bucket), and
    only the first and last row of every bucket go on to a window over the whole key.
    """
    whole = F.struct(*order, *[c for c in df.columns if c != key and c not in order])
    rows = df.select(key, bucket.alias("bucket"), whole.alias("after"))
    inside = Window.partitionBy(key, "bucket").orderBy("after")
    rows = rows.select(key, "bucket", "after", F.lag("after").over(inside).alias("before"),
                       F.lead("after").over(inside).isNull().alias("last"))
    # Each bucket's last row also travels on as the row before the next bucket's first.
    ends = rows.where("before is null or last").groupBy(key, "bucket").agg(F.min("after").alias("after"), F.max("after").alias("end"))
    across = ends.withColumn("before", F.lag("end").over(Window.partitionBy(key).orderBy("bucket")))
    return rows.where("before is not null").select(key, "before", "after").unionByName(
        across.where("before is not null").select(key, "before", "after"))
