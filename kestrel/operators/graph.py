"""Iterative graph algorithms on edge DataFrames.

Both algorithms iterate joins and aggregations; lineage is cut with reliable checkpoints to the
session's checkpoint folder every few iterations, so a lost executor recomputes from the last
checkpoint instead of from the first iteration.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import checkpoint_root


def reshuffled(key: str) -> Column:
    """The integer column ``key`` in a form whose partitioning Spark does not recognise.

    A join on it shuffles its side anew instead of keeping the partitioning of an earlier
    aggregation, and only then can adaptive execution split a busy key over several tasks.
    """
    return F.bitwise_not(F.bitwise_not(F.col(key))).alias(key)


def star_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of an edge table with the integer columns ``a`` and ``b``.

    ``root`` is the smallest node of the component. Alternates two steps until the edges stop
    changing: large-star links every larger neighbour of a node to the node's smallest neighbour,
    small-star links a node and its smaller neighbours to the smallest of them. Both shorten all
    paths at once, so a chain of n nodes takes about log n rounds. Every round is one table in the
    checkpoint folder. Self-loops and edges with a null are ignored.
    """
    checkpoint_root(edges.sparkSession)

    def tidy(e: DataFrame) -> DataFrame:
        return e.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = tidy(edges.select(F.col("a").cast("bigint"), F.col("b").cast("bigint"))).checkpoint()
    before, after = None, state(now)
    while before != after:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(reshuffled("a"), F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m")).select(reshuffled("a"), "m")
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        now = tidy(small.select("e.*")).checkpoint()
        before, after = after, state(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component_id, component_size): the id is the smallest node of the component.

    Nodes that only have edges to themselves are components of their own.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    nodes = e.select(F.col("a").alias("node")).union(e.select(F.col("b").alias("node"))).distinct().where("node is not null")
    labels = nodes.join(star_components(e), "node", "left").select(
        "node", F.coalesce("root", "node").alias("component_id")).checkpoint()
    size = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(size, "component_id").select("node", "component_id", "component_size")


def transitions(edges: DataFrame) -> DataFrame:
    """(u, v, p) of an edge table (u, v, w): the share ``p`` of u's outgoing weight that goes to v.

    The table is persisted on disk, partitioned and sorted by ``u``. Unlike a checkpoint it keeps
    both, so joins on ``u`` leave it in place, however often they are repeated.
    """
    out_w = edges.groupBy("u").agg(F.sum("w").alias("w_out"))
    p = edges.join(out_w, "u").select("u", "v", (F.col("w") / F.col("w_out")).alias("p"))
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return p.repartition(parts, "u").sortWithinPartitions("u").persist(StorageLevel.DISK_ONLY)


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "w",
             damping: float = 0.85, tol: float = 1e-10, max_iter: int = 300,
             check_every: int = 4) -> DataFrame:
    """(node, rank) for a weighted directed graph; dangling mass is spread over all nodes.

    rank(v) = (1-d)/N + d * (sum_u rank(u) * w(u,v)/W(u) + sum_{u dangling} rank(u)/N).
    Power iteration until the L1 change of a round is below ``tol``. Each round is one
    checkpointed rank table; the dangling mass enters the round's plan as a scalar subquery,
    and the change is measured every ``check_every`` rounds. A round shuffles ranks and their
    contributions, never the edges.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"), F.col(weight).cast("double").alias("w")).checkpoint()
    nodes = e.select(F.col("u").alias("node")).union(e.select(F.col("v").alias("node"))).distinct()
    nodes = nodes.join(
        e.select(F.col("u").alias("node"), F.lit(False).alias("dangling")).distinct(), "node", "left"
    ).select("node", F.coalesce("dangling", F.lit(True)).alias("dangling"))
    nodes = nodes.checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    p = transitions(e)
    try:
        return _power_iteration(p, nodes, n, damping, tol, max_iter, check_every)
    finally:
        p.unpersist()


def _power_iteration(p: DataFrame, nodes: DataFrame, n: int, damping: float, tol: float, max_iter: int,
                     check_every: int) -> DataFrame:
    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    for i in range(max_iter):
        dmass = ranks.filter(F.col("dangling")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        contrib = p.join(ranks.select(F.col("node").alias("u"), "rank"), "u").groupBy(
            F.col("v").alias("node")
        ).agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        base = F.lit((1.0 - damping) / n) + F.lit(damping / n) * dmass
        new = ranks.select("node", "dangling", F.col("rank").alias("old")).join(
            contrib, "node", "left"
        ).select(
            "node", "dangling", "old",
            (base + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("rank"),
        ).checkpoint()
        ranks = new.select("node", "dangling", "rank")
        if (i + 1) % check_every == 0:
            delta = new.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
            if delta < tol:
                return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} rounds")
