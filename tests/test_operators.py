"""Building blocks on small made-up inputs, against brute force."""

import datetime as dt
import math
import random

import pandas as pd
from pyspark.sql import functions as F

from kestrel.operators.quantiles import nearest_rank
from kestrel.operators.ranking import global_position, top_per_group
from kestrel.operators.sessions import assign_sessions


def test_nearest_rank_matches_sorting(spark):
    rng = random.Random(3)
    rows = []
    # One hot group with many ties, small groups, a single-row group and a group of nulls.
    rows += [("hot", float(rng.randint(0, 50))) for _ in range(20000)]
    rows += [(f"g{i}", rng.gauss(0, 1)) for i in range(30) for _ in range(rng.randint(1, 40))]
    rows += [("one", 7.0), ("nulls", None), ("nulls", None)]
    df = spark.createDataFrame(rows, "g STRING, x DOUBLE")
    qs = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p0": 0.0, "p100": 1.0}
    got = {r.g: r for r in nearest_rank(df, ["g"], "x", qs, accuracy=1000).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "x"]).dropna()
    assert set(got) == set(pdf.g)
    for g, part in pdf.groupby("g"):
        xs = sorted(part.x)
        for name, q in qs.items():
            k = max(1, math.ceil(q * len(xs)))
            assert getattr(got[g], name) == xs[k - 1], (g, name)


def test_sessions_match_sequential_scan(spark):
    rng = random.Random(5)
    base = dt.datetime(2025, 3, 1)
    rows = []
    for key in range(6):
        t = base
        for i in range(300 if key == 0 else 40):
            # Gaps straddle the 30-minute limit, including exactly 30 minutes and ties.
            t += dt.timedelta(minutes=rng.choice([0, 1, 29, 30, 31, 45, 90, 600]), seconds=rng.choice([0, 0, 1]))
            rows.append((key, i, t))
    df = spark.createDataFrame(rows, "k BIGINT, id BIGINT, ts TIMESTAMP_NTZ")
    got = {(r.k, r.id): r.session_start for r in assign_sessions(df, "k", "ts", 1800, ["id"]).collect()}
    expected = {}
    for key in range(6):
        events = sorted((ts, i) for k, i, ts in rows if k == key)
        start, prev = None, None
        for ts, i in events:
            if prev is None or (ts - prev).total_seconds() > 1800:
                start = ts
            expected[(key, i)] = start
            prev = ts
    assert got == expected


def test_global_position_and_top_k(spark):
    rng = random.Random(9)
    rows = [(i, rng.randint(0, 20)) for i in range(5000)]
    df = spark.createDataFrame(rows, "id BIGINT, v INT")
    pos = {r.id: r.position for r in global_position(df, [F.col("v").desc(), F.col("id").asc()]).collect()}
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert pos == {r[0]: i + 1 for i, r in enumerate(order)}
    top = top_per_group(df.withColumn("g", F.col("id") % 7), ["g"], [F.col("v").desc(), F.col("id").asc()], 3)
    got = sorted((r.g, r.rnk, r.id) for r in top.collect())
    exp = []
    for g in range(7):
        members = sorted([r for r in rows if r[0] % 7 == g], key=lambda r: (-r[1], r[0]))[:3]
        exp += [(g, i + 1, r[0]) for i, r in enumerate(members)]
    assert got == sorted(exp)


def test_basket_pairs_with_a_hot_basket(spark):
    import itertools

    from kestrel.plans.orders import part_pair_association

    rng = random.Random(11)
    rows = [(0, p) for p in range(60)]  # one hot order holding many parts
    rows += [(1, p) for p in range(40, 70)]  # a second large order overlapping it
    rows += [(o, rng.randint(0, 80)) for o in range(2, 300) for _ in range(rng.randint(1, 4))]
    rows += [(7, None)]
    df = spark.createDataFrame(
        [(o, p, 1.0) for o, p in rows], "l_orderkey BIGINT, l_partkey BIGINT, l_quantity DOUBLE"
    )
    got = {(r.antecedent, r.consequent): (r.support, r.confidence, r.lift)
           for r in part_pair_association(df, large_basket=10).collect()}
    baskets = {}
    for o, p in rows:
        if p is not None:
            baskets.setdefault(o, set()).add(p)
    n = len(baskets)
    item_n = {}
    pair_n = {}
    for items in baskets.values():
        for i in items:
            item_n[i] = item_n.get(i, 0) + 1
        for a, b in itertools.permutations(items, 2):
            pair_n[(a, b)] = pair_n.get((a, b), 0) + 1
    exp = {k: (v, v / item_n[k[0]], (v / item_n[k[0]]) / (item_n[k[1]] / n)) for k, v in pair_n.items() if v >= 2}
    assert set(got) == set(exp)
    for k, (s, c, li) in exp.items():
        assert got[k][0] == s and math.isclose(got[k][1], c) and math.isclose(got[k][2], li)


def test_clean_usage_write_is_repeatable(spark, sf001):
    import tempfile

    from kestrel.plans.usage_ingest import clean_usage, write_clean_usage
    from kestrel.sources.tables import Tables

    raw = Tables(spark, sf001).usage_records
    out = tempfile.mkdtemp(prefix="clean-")
    for _ in range(2):  # a rerun replaces, never appends
        write_clean_usage(raw, f"{out}/clean", f"{out}/quarantine")
    back = spark.read.parquet(f"{out}/clean")
    assert back.count() == clean_usage(raw).count()
    assert back.select("record_id").distinct().count() == back.count()
    assert spark.read.parquet(f"{out}/quarantine").filter(F.col("reject_reason").isNull()).count() == 0


def test_global_position_keeps_every_row_of_a_large_input(spark):
    n = 1_000_000
    df = spark.range(n).select("id", F.xxhash64("id").alias("v"), F.sha2(F.col("id").cast("string"), 256).alias("payload"))
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            out = global_position(df, [F.col("id").desc()])
            row = out.agg(F.count("*").alias("n"), F.count_if(F.col("position") != n - F.col("id")).alias("wrong")).first()
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")
        assert (row.n, row.wrong) == (n, 0)


def test_long_chain_is_one_component(spark):
    from kestrel.operators.graph import connected_components

    edges = spark.range(500).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert {tuple(r) for r in connected_components(edges).select("component_id", "component_size").collect()} == {(0, 501)}
