"""Vector search over many small blocks against brute force; all vectors are made up."""

import numpy as np
import pytest

from kestrel.operators import vectors
from kestrel.operators.vectors import exact_neighbors, ivf_neighbors, unit_vectors
from kestrel.plans.embeddings import embedding_knn_accuracy


def embeddings(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 8)).round(3)
    x[100:180] = x[100]  # copies tie, so the smaller id wins
    rows = [(i, [float(a) for a in v]) for i, v in enumerate(x)]
    return x, spark.createDataFrame([*rows, (400, [float("inf")] * 8), (401, None), (402, [0.0] * 8)], "vec_id bigint, embedding array<double>")


def truth(x, k=5):
    units = x / np.linalg.norm(x, axis=1)[:, None]
    sims = units @ units.T
    np.fill_diagonal(sims, -np.inf)
    return {(i, rank): (int(j), sims[i, j]) for i in range(len(x))
            for rank, j in enumerate(np.lexsort((np.arange(len(x)), -np.round(sims[i], 12)))[:k], 1)}


@pytest.mark.parametrize("share", [1, 1 << 20])
def test_blocks_and_shares_do_not_change_the_neighbours(spark, monkeypatch, share):
    monkeypatch.setattr(vectors, "SHARE_BYTES", share)
    x, table = embeddings(spark)
    found = {(r.vec_id, r.rnk): (r.neighbor_id, r.similarity) for r in exact_neighbors(unit_vectors(table), 5, block_size=150).collect()}
    expected = truth(x)
    assert {key: n for key, (n, _) in found.items()} == {key: n for key, (n, _) in expected.items()}
    assert all(abs(s - expected[key][1]) < 1e-12 for key, (_, s) in found.items())


def test_index_that_probes_every_cell_is_exact(spark):
    x, table = embeddings(spark)
    table = table.where("vec_id < 400")
    found = {(r.vec_id, r.rnk): r.neighbor_id for r in ivf_neighbors(unit_vectors(table), 5, n_cells=4, n_probe=4, block_size=150).collect()}
    assert found == {key: n for key, (n, _) in truth(x).items()}


def test_index_compares_in_blocks(spark):
    """No comparison gets all queries of a cell at once."""
    _, table = embeddings(spark)
    plan = ivf_neighbors(unit_vectors(table.where("vec_id < 400")), 5, n_cells=4, n_probe=3, block_size=150)
    assert "CoGroup" not in plan._jdf.queryExecution().toString()


def test_exact_search_does_not_copy_vectors(spark):
    """Vectors are not exploded into one copy per block."""
    _, table = embeddings(spark)
    assert "Generate" not in exact_neighbors(unit_vectors(table), 5, block_size=150)._jdf.queryExecution().toString()


def test_knn_accuracy(spark):
    x, _ = embeddings(spark)
    labels = np.arange(len(x)) // 60 % 3
    table = spark.createDataFrame([(i, [float(a) for a in v], int(labels[i])) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>, label int")
    near, correct = truth(x), [0, 0, 0]
    for i in range(len(x)):
        votes = [int(labels[near[i, rank][0]]) for rank in range(1, 6)]
        correct[labels[i]] += max(votes, key=lambda v: (votes.count(v), -votes.index(v))) == labels[i]
    found = {r.label: (r.n_vectors, r.n_correct) for r in embedding_knn_accuracy(table).collect()}
    assert found == {c: (int((labels == c).sum()), correct[c]) for c in range(3)}
