"""Neighbours, graph algorithms, near duplicates and models against brute force or thresholds."""

import itertools
import os
import unicodedata

import numpy as np
import pytest

from kestrel import jobs
from kestrel.operators.graph import transitions
from kestrel.plans import usage_ingest
from tests.oracle import duck


def _unit(base):
    rows = duck(base, "SELECT vec_id, embedding FROM embeddings")
    # Vectors with a missing element have no defined norm; like zero vectors they are left out.
    rows = [(v, np.asarray(e, dtype=np.float64)) for v, e in zip(rows.vec_id, rows.embedding)
            if isinstance(e, (list, np.ndarray)) and all(x is not None and x == x for x in e)]
    rows = [(v, e / np.linalg.norm(e)) for v, e in rows if np.linalg.norm(e) > 0]
    return np.array([v for v, _ in rows]), np.stack([e for _, e in rows])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_exact_and_approximate_neighbours(spark, request, folder):
    base = request.getfixturevalue(folder)
    ids, x = _unit(base)
    s = x @ x.T
    np.fill_diagonal(s, -np.inf)
    truth = {}
    for i, v in enumerate(ids):
        order = sorted(range(len(ids)), key=lambda j: (-round(s[i, j], 12), ids[j]))[:5]
        truth[v] = [(ids[j], s[i, j]) for j in order]
    got = jobs.embedding_nearest_neighbors(spark, base).collect()
    assert len(got) == 5 * len(ids)
    for r in got:
        nid, sim = truth[r.vec_id][r.rnk - 1]
        assert r.neighbor_id == nid and abs(r.similarity - sim) < 1e-9
    approx = jobs.approx_similar_vectors(spark, base).collect()
    hits = sum(r.neighbor_id in {n for n, _ in truth[r.vec_id]} for r in approx)
    assert hits / (5 * len(ids)) >= 0.9
    idx = {v: i for i, v in enumerate(ids)}
    assert all(abs(r.similarity - s[idx[r.vec_id], idx[r.neighbor_id]]) <= 1e-5 * abs(r.similarity) + 1e-12
               for r in approx)


def _edges(base):
    c = duck(base, usage_ingest.CLEAN_USAGE_SQL)
    e = c[c.kind.isin(["voice", "sms"]) & c.other_party_id.notna() & (c.other_party_id != c.subscriber_id)]
    return e.groupby(["subscriber_id", "other_party_id"]).size().reset_index(name="w")


def test_components_and_pagerank(spark, sf001):
    e = _edges(sf001)
    nodes = sorted(set(e.subscriber_id) | set(e.other_party_id))
    idx = {v: i for i, v in enumerate(nodes)}
    parent = list(range(len(nodes)))

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in zip(e.subscriber_id, e.other_party_id):
        ra, rb = find(idx[a]), find(idx[b])
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    cc = {r.subscriber_id: r.component_id for r in jobs.call_graph_components(spark, sf001).collect()}
    assert cc == {v: nodes[find(idx[v])] for v in nodes}

    n = len(nodes)
    src = np.array([idx[a] for a in e.subscriber_id])
    dst = np.array([idx[b] for b in e.other_party_id])
    w = e.w.to_numpy(float)
    out = np.zeros(n)
    np.add.at(out, src, w)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        c = np.zeros(n)
        np.add.at(c, dst, r[src] * w / out[src])
        nr = 0.15 / n + 0.85 * (c + r[out == 0].sum() / n)
        done = np.abs(nr - r).sum() < 1e-15
        r = nr
        if done:
            break
    got = {x.subscriber_id: x.rank for x in jobs.call_graph_pagerank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[v] - r[idx[v]]) / r[idx[v]] for v in nodes) < 1e-6


def test_joins_leave_the_transitions_in_place(spark):
    p = transitions(spark.range(1000).selectExpr("id AS u", "(id * 7 + 1) % 1000 AS v", "2.0D AS w"))
    assert p.where("p <> 1").count() == 0 and p.count() == 1000
    ranks = spark.range(1000).selectExpr("id AS u", "0.001D AS rank").hint("merge")
    plan = p.join(ranks, "u")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan.split("InMemoryTableScan")[0]
    p.unpersist()


def _shingles(body):
    w = unicodedata.normalize("NFC", body or "").lower().split()
    if not w:
        return set()
    return {" ".join(w)} if len(w) < 3 else {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}


def _near_pairs(rows):
    sets = [(t, _shingles(b)) for t, b in rows]
    out = set()
    for (a, x), (b, y) in itertools.combinations(sets, 2):
        if x and y and len(x & y) / len(x | y) >= 0.8:
            out.add((min(a, b), max(a, b)))
    return out


def test_near_duplicates_full_scale_sample(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    t = duck(base, "SELECT ticket_id, body FROM support_tickets")
    expected = _near_pairs(zip(t.ticket_id, t.body))
    got = jobs.ticket_near_duplicates(spark, base).collect()
    pairs = {(r.ticket_a, r.ticket_b) for r in got}
    assert pairs <= expected and len(pairs) >= 0.95 * len(expected)
