"""Joins by distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.geo import cube_of, km_between


def join_within(left: DataFrame, right: DataFrame, km: float, block_rows: int = 2000) -> DataFrame:
    """All pairs of a ``left`` and a ``right`` row at most ``km`` apart on a great circle.

    ``left`` has its position in ``lat`` and ``lon``, ``right`` in ``other_lat`` and ``other_lon``; no
    other column name may be in both. Rows without a position have no pairs.

    Both sides meet in a grid of cubes ``km`` wide: a right row lies in one cube, a left row is sent
    to its own and the touching cubes that hold right rows. Where a cube holds more than
    ``block_rows`` right rows they are dealt into blocks, each with its own copy of the left rows, so
    that a dense town is many tasks' work.
    """
    axes = ["_x", "_y", "_z"]
    placed = right.where("other_lat is not null and other_lon is not null").select(
        "*", *[c.alias(a) for c, a in zip(cube_of("other_lat", "other_lon", km), axes)])
    blocks = placed.groupBy(*axes).agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("_blocks"))
    placed = placed.join(blocks, axes).withColumn(
        "_block", F.pmod(F.xxhash64("other_lat", "other_lon"), "_blocks").cast("int")).drop("_blocks")

    near = left.where("lat is not null and lon is not null").select(
        "*", *[c.alias(a) for c, a in zip(cube_of("lat", "lon", km), axes)])
    for axis in axes:
        near = near.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    near = near.join(blocks, axes).withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).drop("_blocks")
    pairs = near.join(placed, [*axes, "_block"]).drop(*axes, "_block")
    return pairs.where(km_between("lat", "lon", "other_lat", "other_lon") <= km)
