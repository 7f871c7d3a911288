"""Keep one row per key.

The feeds redeliver rows, so most jobs start by keeping the first delivery of every key. This is
one shuffle on the key; the key is a near-unique id, so no partition is hot even when one
subscriber owns a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    copies_col: str | None = None,
) -> DataFrame:
    """One row per ``keys``: the first by ``order``.

    With ``copies_col`` the kept row also carries how many rows shared its key, so the number of
    dropped redeliveries can be reported without a second pass.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn("_pos", F.row_number().over(w))
    if copies_col:
        out = out.withColumn(copies_col, F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    return out.filter(F.col("_pos") == 1).drop("_pos")
