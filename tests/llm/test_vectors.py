"""Near-equal vectors against a full comparison, with made-up odd vectors."""

import numpy as np

from kestrel.llm.vector_join import similar_vectors


def test_similar_vectors_match_brute_force(spark):
    g = np.random.default_rng(1)
    centres = g.normal(size=(30, 16))
    x = np.concatenate([centres + 0.08 * g.normal(size=(30, 16)) for _ in range(6)] + [g.normal(size=(100, 16))])
    rows = [(i, [float(np.float32(v)) for v in row], i % 3) for i, row in enumerate(x)]
    rows += [(900, rows[0][1], 0), (901, None, 0), (902, [0.0] * 16, 0), (903, [float("nan")] * 16, 0), (904, [], 0),
             (905, [None] * 16, 0), (906, rows[0][1], None), (907, [1.0, 2.0], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    valid = [r for r in rows if r[2] is not None and (r[0] < 901)]
    unit = np.array([r[1] for r in valid])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in valid])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label[None])
    ids, root = np.array([r[0] for r in valid]), np.arange(len(valid))
    for _ in range(len(valid)):
        new = np.array([root[linked[i]].min() for i in range(len(valid))])
        if (new == root).all():
            break
        root = new
    want = {r[0]: (0, r[0]) for r in rows} | {
        int(i): (int(linked[k].sum()) - 1, int(ids[root[k]])) for k, i in enumerate(ids)}
    out = similar_vectors(df, tile_rows=20).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in out} == want
    assert similar_vectors(df.limit(0)).count() == 0
