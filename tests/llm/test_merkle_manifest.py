"""The Merkle manifest against a plain recursive tree; all rows are made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from kestrel.llm.merkle_manifest import leaf_digest, verify_rows

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id bigint, source string, text string, leaf int"  # "leaf" clashes with a result column


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """(root, siblings per node from the lowest level up) of a list of digests."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
    root, above = tree([digest(*run) for run in runs])
    own = [run[:k] + run[k + 1:] for run in runs for k in range(len(run))]
    return root, [siblings + above[i // 3] for i, siblings in enumerate(own)]


def first(value):
    return (value is not None, value)


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_equals_a_plain_tree(spark, levels):
    sizes = {None: 2, "": 1, "a": 30, "b": 28, "é": 9, "z": 3}
    rows = [(100 * g + i if i else None, s, f"text {i}\n", 1) for g, (s, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(1, None, None, 1), (201, "a", "text 1\n", 1), (203, "a", "x" * 300_000, 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    tampered = docs.withColumn("original", leaf_digest(COLUMNS)).withColumn(
        "text", F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    out = verify_rows(tampered.withColumn("received", leaf_digest(COLUMNS)), leaf_col="original", levels=levels).collect()

    subroots, expected = [], []
    for source in sorted(sizes, key=first):
        members = sorted(((i, leaf(i, s, t)) for i, s, t, _ in rows if s == source), key=lambda m: (first(m[0]), m[1]))
        subroot, proofs = tree([d for _, d in members])
        subroots.append(subroot)
        expected.append((members, subroot, proofs))
    root, above = tree(subroots)
    plain = [(i, d, subroot, root, digest(*proof, *upper)) for (members, subroot, proofs), upper in zip(expected, above)
             for (i, d), proof in zip(members, proofs)]
    assert sorted(map(repr, plain)) == sorted(repr(tuple(r)[:5]) for r in out)
    for r in out:
        changed = r.doc_id is not None and r.doc_id % 2 == 0 and r.doc_id != 203
        assert r.verified == (not changed) == (r.folded_root == root)


def test_folded_root_is_that_of_the_changed_table(spark):
    rows = [(i, "ab"[i % 2], f"text {i}", 0) for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("original", leaf_digest(COLUMNS))
    received = F.when(F.col("doc_id") == 17, F.lit("f" * 64)).otherwise(F.col("original"))
    folded = {r.doc_id: r.folded_root for r in verify_rows(docs.withColumn("received", received), leaf_col="original").collect()}
    again = verify_rows(docs.select("doc_id", "source", received.alias("leaf"), received.alias("received"))).first()
    assert folded[17] == again.root != folded[16]


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id bigint, source string, leaf string, received string")
    assert verify_rows(empty).collect() == []
    one = verify_rows(spark.createDataFrame([(None, None, "ab", None)], empty.schema)).first()
    assert (one.leaf, one.subroot, one.root, one.proof_sha256, one.verified) == ("ab", "ab", "ab", digest(), False)
