"""The on-net call graph: who calls whom, communities and influence.

Edges are clean voice and SMS records whose counterpart is on-net (``other_party_id`` present)
and is not the caller itself. Records are first reduced to one weighted edge per ordered pair,
so every graph step works on distinct edges, not on raw usage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.graph import connected_components, pagerank


def call_edges(clean: DataFrame) -> DataFrame:
    """(src, dst, w): records from caller to callee, per ordered pair."""
    calls = clean.filter(
        F.col("kind").isin("voice", "sms")
        & F.col("other_party_id").isNotNull()
        & (F.col("other_party_id") != F.col("subscriber_id"))
    )
    return calls.groupBy(F.col("subscriber_id").alias("src"), F.col("other_party_id").alias("dst")).agg(
        F.count(F.lit(1)).alias("w")
    )


def call_graph_degree(clean: DataFrame) -> DataFrame:
    """Distinct callees, distinct callers, mutual contacts and outgoing records per id."""
    e = call_edges(clean)
    out = e.groupBy(F.col("src").alias("subscriber_id")).agg(
        F.count(F.lit(1)).alias("out_degree"), F.sum("w").cast("bigint").alias("n_out")
    )
    inc = e.groupBy(F.col("dst").alias("subscriber_id")).agg(F.count(F.lit(1)).alias("in_degree"))
    rev = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    mutual = e.select("src", "dst").join(rev, ["src", "dst"]).groupBy(
        F.col("src").alias("subscriber_id")
    ).agg(F.count(F.lit(1)).alias("mutual"))
    ids = out.select("subscriber_id").unionByName(inc.select("subscriber_id")).distinct()
    j = ids.join(out, "subscriber_id", "left").join(inc, "subscriber_id", "left").join(
        mutual, "subscriber_id", "left"
    )
    return j.select(
        "subscriber_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["out_degree", "in_degree", "mutual", "n_out"]],
    )


def call_graph_components(clean: DataFrame) -> DataFrame:
    """Connected communities of the undirected call graph; id = smallest member id."""
    cc = connected_components(call_edges(clean), "src", "dst")
    return cc.select(F.col("node").alias("subscriber_id"), "component_id", "component_size")


def call_graph_pagerank(clean: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """Weighted PageRank over the directed call graph (weights = record counts)."""
    pr = pagerank(call_edges(clean), "src", "dst", "w", damping=damping, tol=tol)
    return pr.select(F.col("node").alias("subscriber_id"), "rank")


def _clean(sql: str) -> str:
    from kestrel.plans.usage_ingest import CLEAN_USAGE_SQL

    return f"WITH clean AS ({CLEAN_USAGE_SQL})\n{sql}"


CALL_GRAPH_DEGREE_SQL = _clean("""
, e AS (SELECT subscriber_id AS src, other_party_id AS dst, count(*) AS w FROM clean
        WHERE kind IN ('voice', 'sms') AND other_party_id IS NOT NULL AND other_party_id <> subscriber_id
        GROUP BY ALL),
ids AS (SELECT src AS id FROM e UNION SELECT dst FROM e)
SELECT id AS subscriber_id,
       (SELECT count(*) FROM e WHERE e.src = ids.id) AS out_degree,
       (SELECT count(*) FROM e WHERE e.dst = ids.id) AS in_degree,
       (SELECT count(*) FROM e x JOIN e y ON x.dst = y.src AND y.dst = x.src WHERE x.src = ids.id) AS mutual,
       CAST(coalesce((SELECT sum(w) FROM e WHERE e.src = ids.id), 0) AS BIGINT) AS n_out
FROM ids
""")
