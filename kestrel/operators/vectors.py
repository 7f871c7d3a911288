"""Cosine nearest neighbours as blocked matrix products.

Vectors are packed into blocks, one row each, and written once to the checkpoint folder. Every pair
of a query block and a data block is multiplied with NumPy in a cross join that reads the blocks
from there, so no vector is copied through a shuffle. A task goes over one large share of the data
blocks and keeps only the best ``k`` neighbours of each query; the winners of the shares are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from kestrel.session import checkpoint_root

NEIGHBOR_SCHEMA = StructType(
    [
        StructField("vec_id", LongType()),
        StructField("neighbor_id", LongType()),
        StructField("similarity", DoubleType()),
    ]
)

# Similarities are compared after rounding to this many decimals, so identical vectors computed
# in different blocks tie exactly and the smaller id wins.
TIE_DECIMALS = 12

# Bytes of packed vectors that one task of a search goes over; it holds them in memory.
SHARE_BYTES = 128 << 20


def _unit_rows(batches):
    for pdf in batches:
        keep_id, keep_v = [], []
        for vid, vec in zip(pdf["vec_id"], pdf["embedding"]):
            if vec is None:
                continue
            x = np.asarray(vec, dtype=np.float64)
            if x.size == 0 or np.isnan(x).any():
                continue
            n = float(np.sqrt(x @ x))
            if n > 0:
                keep_id.append(vid)
                keep_v.append((x / n).tolist())
        yield pd.DataFrame({"vec_id": pd.Series(keep_id, dtype="int64"), "v": keep_v})


def unit_vectors(embeddings: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """(vec_id, v): every vector with a positive norm scaled to length 1, as doubles.

    Null vectors, vectors with a missing element and zero vectors have no direction and are
    left out. Scaling runs per Arrow batch in NumPy, once per vector.
    """
    src = embeddings.select(F.col(id_col).alias("vec_id"), F.col(vec_col).alias("embedding"))
    return src.mapInPandas(_unit_rows, "vec_id BIGINT, v ARRAY<DOUBLE>")


class BestNeighbors:
    """The best ``k`` neighbours so far of every vector of a query block."""

    CHUNK = 512  # query vectors compared at a time

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.similarity = np.full((len(ids), k), -np.inf)
        self.neighbor = np.full((len(ids), k), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, vectors: np.ndarray, rows: np.ndarray) -> None:
        """Compare the query vectors at ``rows`` with a data block; vectors with infinite numbers match nothing."""
        finite = np.isfinite(vectors).all(axis=1)
        if not finite.all():
            ids, vectors = ids[finite], vectors[finite]
        for start in range(0, len(rows), self.CHUNK):
            self._add(ids, vectors, rows[start:start + self.CHUNK])

    def _add(self, ids: np.ndarray, vectors: np.ndarray, rows: np.ndarray) -> None:
        k = self.k
        sims = self.vectors[rows] @ vectors.T
        sims[self.ids[rows][:, None] == ids[None, :]] = -np.inf
        last, last_id = np.round(self.similarity[rows, -1], TIE_DECIMALS), self.neighbor[rows, -1]
        least = last
        if len(ids) > k and np.isneginf(last).any():
            least = np.maximum(last, np.partition(sims, len(ids) - k, axis=1)[:, len(ids) - k])
        r, c = np.nonzero(sims >= (least - 2 * 10.0 ** -TIE_DECIMALS)[:, None])
        found, found_id = sims[r, c], ids[c]
        key = np.round(found, TIE_DECIMALS)
        better = np.isfinite(found) & ((key > last[r]) | ((key == last[r]) & (found_id < last_id[r])))
        if not better.any():
            return
        # Merge with the old ones: by query, similarity descending, id; the first k of each query stay.
        r = np.concatenate([np.repeat(np.arange(len(rows)), k), r[better]])
        found = np.concatenate([self.similarity[rows].ravel(), found[better]])
        found_id = np.concatenate([self.neighbor[rows].ravel(), found_id[better]])
        order = np.lexsort((found_id, -np.round(found, TIE_DECIMALS), r))
        first = np.searchsorted(r[order], np.arange(len(rows)))
        keep = order[first[:, None] + np.arange(k)]
        self.similarity[rows], self.neighbor[rows] = found[keep], found_id[keep]

    def result(self) -> pa.RecordBatch:
        full = np.isfinite(self.similarity)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.ids, full.sum(axis=1))), pa.array(self.neighbor[full]), pa.array(self.similarity[full])],
            names=NEIGHBOR_SCHEMA.names)


def _pack(block_size: int):
    """Rows (cell, vec_id, v, probes) to blocks of one cell: the numbers of each column as bytes."""

    def pack(batches):
        for pdf in batches:
            for cell, rows in pdf.groupby("cell", sort=False):
                for start in range(0, len(rows), block_size):
                    part = rows.iloc[start:start + block_size]
                    yield pd.DataFrame({
                        "cell": [cell],
                        "n": [len(part)],
                        "ids": [part["vec_id"].to_numpy(dtype=np.int64).tobytes()],
                        "vectors": [np.stack(part["v"].to_numpy()).astype(np.float64).tobytes()],
                        "probes": [np.stack(part["probes"].to_numpy()).astype(np.int32).tobytes()],
                    })

    return pack


def _search(placed: DataFrame, k: int, block_size: int) -> DataFrame:
    """Top ``k`` neighbours of every row of (cell, vec_id, v, probes) among the rows of the cells it probes."""
    checkpoint_root(placed.sparkSession)
    n_blocks = max(1, math.ceil(placed.count() / block_size))
    blocks = placed.repartitionByRange(n_blocks, "cell", "vec_id").mapInPandas(
        _pack(block_size), "cell INT, n INT, ids BINARY, vectors BINARY, probes BINARY"
    ).withColumn("block", F.monotonically_increasing_id()).checkpoint()
    size = blocks.agg(F.sum(F.length("vectors"))).first()[0] or 0
    data = blocks.select("cell", F.col("n").alias("d_n"), F.col("ids").alias("d_ids"), F.col("vectors").alias("d_vectors"))
    data = data.coalesce(max(1, math.ceil(size / SHARE_BYTES)))

    def search(batches):
        current, best, probes = None, None, None
        for batch in batches:
            columns = {name: batch.column(name) for name in batch.schema.names}
            for i in range(batch.num_rows):
                block = columns["block"][i].as_py()
                if block != current:
                    if best is not None:
                        yield best.result()
                    n, ids, vectors, wanted = (columns[c][i].as_py() for c in ("n", "ids", "vectors", "probes"))
                    best = BestNeighbors(np.frombuffer(ids, np.int64), np.frombuffer(vectors).reshape(n, -1), k)
                    current, probes = block, np.frombuffer(wanted, np.int32).reshape(n, -1)
                rows = np.flatnonzero((probes == columns["cell"][i].as_py()).any(axis=1))
                if len(rows):
                    vectors = np.frombuffer(columns["d_vectors"][i].as_py()).reshape(columns["d_n"][i].as_py(), -1)
                    best.add(np.frombuffer(columns["d_ids"][i].as_py(), np.int64), vectors, rows)
        if best is not None:
            yield best.result()

    queries = blocks.select("block", "n", "ids", "vectors", "probes")
    pairs = queries.crossJoin(data.hint("shuffle_replicate_nl"))
    return _merge_top_k(pairs.mapInArrow(search, NEIGHBOR_SCHEMA), k)


def _merge_top_k(cands: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("vec_id").orderBy(
        F.round("similarity", TIE_DECIMALS).desc(), F.col("neighbor_id").asc()
    )
    return cands.withColumn("rnk", F.row_number().over(w)).filter(F.col("rnk") <= k).select(
        "vec_id", F.col("rnk").cast("int"), "neighbor_id", "similarity"
    )


def exact_neighbors(units: DataFrame, k: int = 5, block_size: int = 4096) -> DataFrame:
    """Exact top-``k`` cosine neighbours of every unit vector (ties by smaller id)."""
    return _search(units.select(F.lit(0).alias("cell"), "vec_id", "v", F.array(F.lit(0)).alias("probes")), k, block_size)


def ivf_neighbors(
    units: DataFrame, k: int = 5, n_cells: int = 16, n_probe: int = 12, block_size: int = 4096, seed: int = 1
) -> DataFrame:
    """Approximate top-``k`` neighbours with an inverted-file index.

    A k-means coarse quantizer (Spark ML) splits the vectors into ``n_cells`` cells; every
    vector is searched only against the ``n_probe`` cells whose centroids are most similar to it.
    Similarities of returned neighbours are exact. Cells are split into blocks of at most
    ``block_size`` vectors, so no task holds a whole cell or all vectors that probe it.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    feats = units.withColumn("features", array_to_vector("v"))
    if feats.isEmpty():
        return units.sparkSession.createDataFrame([], "vec_id BIGINT, rnk INT, neighbor_id BIGINT, similarity DOUBLE")
    model = KMeans(k=n_cells, seed=seed, maxIter=8, featuresCol="features").fit(feats)
    centers = np.stack([c / max(np.linalg.norm(c), 1e-300) for c in model.clusterCenters()])
    probe = min(n_probe, len(centers))

    def assign(batches):
        for pdf in batches:
            if pdf.empty:
                yield pd.DataFrame({"vec_id": [], "cell": [], "probes": []})
                continue
            x = np.stack(pdf["v"].to_numpy())
            s = x @ centers.T
            order = np.argsort(-s, axis=1)
            yield pd.DataFrame(
                {
                    "vec_id": pdf["vec_id"].to_numpy(),
                    "cell": order[:, 0].astype(np.int32),
                    "probes": [list(map(int, r)) for r in order[:, :probe]],
                }
            )

    cells = units.select("vec_id", "v").mapInPandas(
        assign, "vec_id BIGINT, cell INT, probes ARRAY<INT>"
    )
    return _search(units.join(cells, "vec_id"), k, block_size)
