"""A Merkle manifest of a table: one root digest that vouches for every row.

Every row is a leaf. The leaves of a group (a source, say) form a tree in which each run of three
nodes is hashed into a parent, and the groups' roots form the tree above them. Two holders of the
table compare one digest, and a single row is proved by the siblings on its way up.

The trees are cut into blocks of three to the seventh leaves, which Spark spreads over its tasks, so
a group of any size is many small pieces of work. In a block every parent keeps a copy of its hash
state before each child slot. To see what a changed row does to the root, the state before its slot
is resumed with the new digest and the siblings to the right; those to the left are never hashed
again. What lies above a block is a short list of siblings that all its rows share.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from kestrel.llm.texts import broadcast_if_small
from kestrel.operators.ranking import global_position
from kestrel.session import checkpoint_root

FAN_OUT = 3

_NODE = "tree bigint, pos bigint, digest string, height int"
_PATH = "tree bigint, pos bigint, before array<string>, after array<string>, subroot string, root string"


def leaf_digest(columns: Sequence[str]) -> Column:
    """Hex SHA-256 of a row: per column ``-`` for null, else byte length, ``:`` and the value as text."""
    values = [F.col(f"`{c}`").cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


class Block:
    """The part of a tree above some consecutive nodes, up to ``levels`` levels of it."""

    def __init__(self, digests: list[bytes], levels: int):
        self.nodes, self.states = [digests], []
        for _ in range(levels):
            parents, states = [], []
            for start in range(0, len(digests), FAN_OUT):
                state = sha256()
                for child in digests[start:start + FAN_OUT]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.states.append(states)
            self.nodes.append(parents)
            digests = parents

    def siblings(self, index: int) -> list[tuple[bytes, bytes]]:
        """The digests before and after the node at ``index`` in its run, level by level."""
        steps = []
        for nodes in self.nodes[:-1]:
            start = index - index % FAN_OUT
            steps.append((b"".join(nodes[start:index]), b"".join(nodes[index + 1:start + FAN_OUT])))
            index //= FAN_OUT
        return steps


def _fold(digest: bytes, slots: list) -> bytes:
    """Resume each parent's state, from the lowest up, with the digest and what follows it."""
    for state, after in slots:
        state = state.copy()
        state.update(digest + after)
        digest = state.hexdigest().encode()
    return digest


def _block(table: pa.Table, levels: int, done: int) -> tuple[pa.Table, Block]:
    table = table.sort_by("pos")
    digests = [d.encode() for d in table["digest"].to_pylist()]
    return table, Block(digests, min(levels, max(0, table["height"][0].as_py() - done)))


def _tops(nodes: DataFrame, levels: int, done: int) -> DataFrame:
    """The top node of every block."""
    def top(key: tuple, table: pa.Table) -> pa.Table:
        table, block = _block(table, levels, done)
        return pa.table({"tree": [key[0].as_py()], "pos": [key[1].as_py()], "digest": [block.nodes[-1][0].decode()],
                         "height": table["height"][:1]})

    return nodes.select("tree", "pos", "digest", "height", "block").groupBy("tree", "block").applyInArrow(top, _NODE)


def _climb(leaves: DataFrame, highest: int, levels: int) -> list[DataFrame]:
    """Node tables from the leaves to one node per tree; ``block`` is a node's place in the next table."""
    tables = [leaves]
    for done in range(0, max(highest, 1), levels):
        tables[-1] = tables[-1].withColumn("block", F.expr(f"pos div {FAN_OUT ** levels}"))
        tables.append(_tops(tables[-1], levels, done).checkpoint())
    return tables


def _paths(levels: int, done: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Puts the siblings inside a block before those above it, for each of its nodes."""
    schema = to_arrow_schema(StructType.fromDDL(_PATH))

    def paths(nodes: pa.Table, path: pa.Table) -> pa.Table:
        nodes, block = _block(nodes, levels, done)
        up = path.to_pylist()[0]
        rows = []
        for i, node in enumerate(nodes.select(["tree", "pos"]).to_pylist()):
            own = block.siblings(i)
            rows.append(up | node | {"before": [b.decode() for b, _ in own] + up["before"],
                                     "after": [a.decode() for _, a in own] + up["after"]})
        return pa.Table.from_pylist(rows, schema=schema)

    return paths


def _descend(tables: list[DataFrame], above: DataFrame, lowest: int, levels: int) -> DataFrame:
    """The siblings above every node of ``tables[lowest]``, given those above each tree."""
    for depth in range(len(tables) - 2, lowest - 1, -1):
        nodes = tables[depth].select("tree", "pos", "digest", "height", "block")
        above = nodes.groupBy("tree", "block").cogroup(above.groupBy("tree", "pos")).applyInArrow(
            _paths(levels, depth * levels), _PATH)
    return above


def _height(n: str) -> Column:
    """Levels above ``n`` leaves: the number of powers of the fan-out below ``n``."""
    powers = F.array(*[F.lit(FAN_OUT ** k).cast("bigint") for k in range(39)])
    return F.size(F.filter(powers, lambda p: p < F.col(n)))


def verify_rows(rows: DataFrame, id_col: str = "doc_id", group_col: str = "source", leaf_col: str = "leaf",
                received_col: str = "received", levels: int = 7) -> DataFrame:
    """Build the manifest over ``leaf_col`` and check the copies whose digests are in ``received_col``.

    Returns one row per input row: the id, ``leaf``, ``subroot`` (of its group), ``root``,
    ``proof_sha256`` (digest of all its siblings, lowest first), ``folded_root`` (the root that its
    received copy leads to) and ``verified`` (whether that is the root). ``levels`` is the height of
    a block and does not change the result.

    Groups are ordered with null first, then by bytes; the leaves of a group by id with null first.
    Rows that repeat an id are leaves of their own, ordered by digest. A null digest counts as an
    empty one, so a row whose copy is missing is not verified. An empty table gives no rows.
    """
    checkpoint_root(rows.sparkSession)
    digests = rows.select(F.col(group_col).alias("member"), F.col(id_col).alias("id"),
                          *[F.coalesce(c, F.lit("")).alias(a) for c, a in ((leaf_col, "digest"), (received_col, "received"))])
    order = [F.col(c).asc_nulls_first() for c in ("member", "id", "digest", "received")]
    leaves = global_position(digests.checkpoint(), order)

    # A tree is named by the position of its first leaf, which also puts the trees in order.
    trees = leaves.groupBy("member").agg(F.min("position").alias("tree"), F.count(F.lit(1)).alias("n"))
    trees = trees.withColumn("height", _height("n")).checkpoint()
    n_trees, highest = trees.agg(F.count(F.lit(1)), F.max("height")).first()
    known = broadcast_if_small(trees.select(F.col("member").alias("of"), "tree", "height"))
    leaves = leaves.join(known, F.expr("member <=> of")).select(
        "tree", (F.col("position") - F.col("tree")).alias("pos"), "digest", "height", "id", "received")
    tables = _climb(leaves, highest or 0, levels)

    # The groups' roots are the leaves of one more tree.
    members = global_position(tables[-1].select("tree", "digest"), [F.col("tree")]).select(
        F.col("tree").alias("member"), F.lit(0).cast("bigint").alias("tree"), (F.col("position") - 1).alias("pos"),
        "digest", F.lit(n_trees).cast("bigint").alias("n")).withColumn("height", _height("n")).checkpoint()
    upper = _climb(members, sum(FAN_OUT ** k < n_trees for k in range(39)), levels)
    top = upper[-1].select("tree", "pos", *[F.array().cast("array<string>").alias(c) for c in ("before", "after")],
                           F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    above = _descend(upper, top, 0, levels).select("pos", "before", "after", "root").join(members, "pos").select(
        F.col("member").alias("tree"), F.lit(0).cast("bigint").alias("pos"), "before", "after",
        F.col("digest").alias("subroot"), "root")
    above = _descend(tables, above, 1, levels)

    result = StructType([StructField(id_col, digests.schema["id"].dataType), *StructType.fromDDL(
        "leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")])

    def verify(nodes: pa.Table, path: pa.Table) -> pa.Table:
        nodes, block = _block(nodes, levels, 0)
        up = path.to_pylist()[0]
        before, after = ([d.encode() for d in up[c]] for c in ("before", "after"))
        rest = b"".join(b + a for b, a in zip(before, after, strict=True))
        shared = [(sha256(b), a) for b, a in zip(before, after, strict=True)]
        proofs, roots = [], []
        for i, digest in enumerate(nodes["received"].to_pylist()):
            own = block.siblings(i)
            proofs.append(sha256(b"".join(b + a for b, a in own) + rest).hexdigest())
            slots = [(states[i // FAN_OUT ** k], a) for k, (states, (_, a)) in enumerate(zip(block.states, own, strict=True))]
            roots.append(_fold(digest.encode(), slots + shared).decode())
        n = len(roots)
        columns = [nodes["id"], nodes["digest"], [up["subroot"]] * n, [up["root"]] * n, proofs, roots, [r == up["root"] for r in roots]]
        return pa.table(columns, names=result.names)

    return leaves.withColumn("block", F.expr(f"pos div {FAN_OUT ** levels}")).groupBy("tree", "block").cogroup(
        above.groupBy("tree", "pos")).applyInArrow(verify, result)
