"""Exact per-group order statistics without sorting whole groups.

Nearest-rank quantiles are found in two passes:

1. ``percentile_approx`` (mergeable sketches, no group is ever gathered) brackets each target
   rank: its rank error is at most n / accuracy, so the values at q -/+ 2/accuracy enclose the
   exact answer.
2. Only the rows inside the bracket are ranked exactly, after counting the rows below it.

A group whose bracket does not hold the target rank (the sketch bound makes this a safeguard,
not an expected path) is ranked over all of its rows, so the result is always exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000


def _target_rank(q: float) -> F.Column:
    # k = ceil(q * n), at least 1, in exact decimal arithmetic.
    k = F.ceil(F.col("_n").cast("decimal(38,0)") * F.lit(str(q)).cast("decimal(38,18)"))
    return F.greatest(F.lit(1), k.cast("bigint"))


def nearest_rank(
    df: DataFrame, group: Sequence[str], value: str, qs: dict[str, float], accuracy: int = ACCURACY
) -> DataFrame:
    """Nearest-rank quantiles: the smallest value with at least ``q`` of the group at or below.

    Returns one row per group with one column per entry of ``qs`` (name -> q). The input is
    read three times: once for the sketch, once for the bracketed ranking (rows outside a
    bracket collapse map-side into one counted row per group) and once for the safeguard.
    """
    group = list(group)
    data = df.select(*group, value).filter(F.col(value).isNotNull())
    slack = 2.0 / accuracy
    probes = []
    for q in qs.values():
        probes += [max(0.0, q - slack), min(1.0, q + slack)]
    sketch = data.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, probes, accuracy).alias("_b"),
    )
    brackets = sketch.select(
        *group,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_qi"),
                        F.col("_b")[2 * i].alias("_lo"),
                        F.col("_b")[2 * i + 1].alias("_hi"),
                        _target_rank(q).alias("_k"),
                    )
                    for i, q in enumerate(qs.values())
                ]
            )
        ).alias("_s"),
    ).select(*group, "_s.*")
    j = data.join(brackets, group)
    tag = F.when(F.col(value) < F.col("_lo"), 0).when(F.col(value) > F.col("_hi"), 2).otherwise(1)
    keyed = j.select(*group, "_qi", "_k", tag.alias("_tag"), F.when(tag == 1, F.col(value)).alias("_v"))
    picked = _pick(keyed.groupBy(*group, "_qi", "_k", "_tag", "_v").agg(F.count(F.lit(1)).alias("_c")),
                   group, ["_tag", "_v"])
    fast = picked.filter(F.col("_tag") == 1).select(*group, "_qi", "_v")
    # Safeguard: a target rank outside its bracket is ranked over all rows of its group.
    bad = picked.filter(F.col("_tag") != 1).select(*group, "_qi", "_k")
    slow_rows = data.join(bad, group).groupBy(*group, "_qi", "_k", F.col(value).alias("_v")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    slow = _pick(slow_rows, group, ["_v"]).select(*group, "_qi", "_v")
    both = fast.unionByName(slow)
    return both.groupBy(*group).agg(
        *[F.max(F.when(F.col("_qi") == i, F.col("_v"))).alias(name) for i, name in enumerate(qs)]
    )


def _pick(counted: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """The row where the running count first reaches ``_k`` within each (group, quantile)."""
    w = Window.partitionBy(*group, "_qi").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counted.withColumn("_cum", F.sum("_c").over(w))
    return cum.filter((F.col("_cum") - F.col("_c") < F.col("_k")) & (F.col("_cum") >= F.col("_k")))
