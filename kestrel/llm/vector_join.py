"""All pairs of near-equal embeddings, exactly, by a pigeonhole over subspaces.

Unit vectors with cosine c are at squared distance 2 - 2c. The vectors are rotated onto their
principal axes and split into blocks, and the squared distance is shared out among the blocks in
proportion to their variance. A pair within the total must be within the share of at least one
block, and so within its square root on the block's first axis. That is a range join: each vector
goes to the cell of its own coordinate and to the next one. Inside a cell, candidates by block
distance are verified with the exact cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.graph import reshuffled, star_components
from kestrel.session import checkpoint_root


def matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of a list column as doubles."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Variances and axes of the unit vectors in the column ``v``; each task sends one d x d sum."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for b in batches:
            if b.num_rows:
                x = unit(matrix(b["v"]))
                x = np.hstack([x, np.ones((len(x), 1))])
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], names=["i", "x"])

    rows = vectors.select("v").mapInArrow(moments, "i bigint, x double").groupBy("i").agg(F.sum("x").alias("x")).collect()
    total = np.zeros((size + 1) ** 2)
    for r in rows:
        total[r["i"]] = r["x"]
    total = total.reshape(size + 1, size + 1)
    n = max(total[-1, -1], 1.0)
    mean = total[-1, :-1] / n
    return np.linalg.eigh(total[:-1, :-1] / n - np.outer(mean, mean))


def split_budget(variance: np.ndarray, n_blocks: int, distance2: float) -> tuple[list[np.ndarray], np.ndarray]:
    """Axes of every block, widest first, and the block's share of the squared distance."""
    order = np.argsort(-variance)
    blocks = [order[b::n_blocks] for b in range(n_blocks)]
    spread = np.array([max(variance[b].sum(), 1e-12) for b in blocks])
    return blocks, distance2 * spread / spread.sum() * (1 + 1e-6) + 1e-12


def tile_links(x: np.ndarray, home: np.ndarray, tile: np.ndarray, block: int, rotated: list[np.ndarray],
               shares: np.ndarray, min_cosine: float, same_tile: bool) -> tuple[np.ndarray, np.ndarray]:
    """Linked row numbers (i, j), each pair once, of the pairs this block is the first to find."""
    left = np.flatnonzero(tile == tile.min())
    right = left if same_tile else np.flatnonzero(tile != tile.min())
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def near(b: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        return ((rotated[b][i] - rotated[b][j]) ** 2).sum(axis=1) <= shares[b]

    y = rotated[block]
    norms = (y**2).sum(axis=1)
    for at in range(0, len(left), 512):
        rows = left[at:at + 512]
        d2 = norms[rows, None] + norms[None, right] - 2 * y[rows] @ y[right].T
        i, j = np.nonzero(d2 <= shares[block] + 1e-9)
        i, j = rows[i], right[j]
        keep = home[i] | home[j]
        if same_tile:
            keep &= i < j
        i, j = i[keep], j[keep]
        keep = near(block, i, j)
        for b in range(block):
            keep &= ~near(b, i, j)
        i, j = i[keep], j[keep]
        close = np.einsum("ij,ij->i", x[i], x[j]) >= min_cosine
        found.append((i[close], j[close]))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int),) * 2


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label",
                    min_cosine: float = 0.93, n_blocks: int = 4, tile_rows: int = 1024) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row: how many other rows are linked to it.

    Two vectors are linked if they have the same group, not null, and a cosine of at least
    ``min_cosine`` (above 0). ``component_id`` is the smallest id reachable by links and ``kept``
    marks the row that has it. A vector that is null, empty, zero, of another length than most, or
    holds a null, NaN or infinite component is linked with nothing. Equal vectors of a group are
    compared as one; rows that repeat an id count as further vectors.
    """
    checkpoint_root(vectors.sparkSession)
    source = vectors.select(F.col(id_col).alias("vec_id"), F.col(group_col).alias("g"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = source.where(F.col("g").isNotNull() & F.col("vec_id").isNotNull() & (F.size("v") > 0) & finite
                          & F.exists("v", lambda x: x != 0))
    common = usable.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    size = common["d"] if common else 1
    classes = (usable.where(F.size("v") == size).groupBy("g", "v").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
               .checkpoint())
    variance, axes = principal_axes(classes, size)
    blocks, shares = split_budget(variance, min(n_blocks, size), 2 - 2 * min_cosine)
    width = np.sqrt(shares)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every vector, for every block, to its own cell and as a guest to the next."""
        for b in batches:
            x = unit(matrix(b["v"]))
            for k, block in enumerate(blocks):
                cell = np.floor(x @ axes[:, block[0]] / width[k]).astype(np.int64)
                for guest in (0, 1):
                    yield pa.RecordBatch.from_arrays(
                        [b["id"], b["g"], b["copies"], b["v"], pa.array(np.full(len(x), k, np.int32)),
                         pa.array(cell + guest), pa.array(np.full(len(x), not guest))],
                        names=["id", "g", "copies", "v", "block", "cell", "home"])

    group_type = classes.schema["g"].dataType.simpleString()
    dealt = classes.select("id", "g", "copies", "v").mapInArrow(
        deal, f"id bigint, g {group_type}, copies bigint, v array<double>, block int, cell bigint, home boolean")
    sizes = dealt.groupBy("g", "block", "cell").agg(F.count(F.lit(1)).alias("rows"), F.max("home").alias("used")).where("used and rows > 1")
    tiles = sizes.select("g", "block", reshuffled("cell"), F.ceil(F.col("rows") / tile_rows).cast("int").alias("tiles"))
    placed = dealt.join(tiles, ["g", "block", "cell"]).withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    placed = placed.withColumn("other", other).select(
        "id", "g", "copies", "v", "block", "cell", "home", "tile",
        F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))

    def link(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        x = unit(matrix(rows["v"].chunk(0)))
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        low, high, block = (rows[c][0].as_py() for c in ("low", "high", "block"))
        tile = rows["tile"].to_numpy()
        i, j = np.zeros(0, int), np.zeros(0, int)
        if low == high or len(np.unique(tile)) == 2:
            i, j = tile_links(x, rows["home"].to_numpy(zero_copy_only=False), tile, block,
                              [x @ axes[:, b] for b in blocks], shares, min_cosine, low == high)
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        root, before = ids.copy(), None
        while before is None or (root != before).any():  # smallest linked id inside the tile
            before = root.copy()
            np.minimum.at(root, i, before[j])
            np.minimum.at(root, j, before[i])
        touched = links > 0
        return pa.table({"id": ids[touched], "links": links[touched].astype(np.int64), "root": root[touched]})

    found = (placed.groupBy("g", "block", "cell", "low", "high").applyInArrow(link, "id bigint, links bigint, root bigint")
             .checkpoint())
    roots = star_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")).distinct())
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (classes.join(links, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left")
               .select("g", "v", "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("root", "id").alias("component_id")).checkpoint())
    return source.join(classes.drop("id"), ["g", "v"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
