"""Packing documents into fixed token windows with hardly any padding.

Documents longer than a window give whole windows and one rest; all other documents stay in one
piece. The pieces are dealt into shards of bounded size, and each shard is packed in one task: the
shallow combinations of piece lengths that fill a window are enumerated, non-negative least squares
finds how often to use each so that together they use up the shard's length histogram, the counts
are rounded down, and the pieces left over are packed greedily by best fit.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kestrel.llm.pre_tokens import read_definition, worker_encoder

PIECE = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"


def token_pieces(docs: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text", cached_words: int = 300_000) -> DataFrame:
    """One row per piece: ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``.

    A document is its token ids followed by ``end_id``; a null or empty text is ``end_id`` alone.
    ``ids`` holds the piece's ids as little-endian unsigned 32-bit numbers. Rows with equal or null
    ids are packed like any other. ``cached_words`` trades a Python worker's memory for speed.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    end = np.uint32(end_id).astype("<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = worker_encoder(
            "ids", definition.value, lambda ids: struct.pack(f"<{len(ids)}I", *ids), b"".join,
            max_words=cached_words).values
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                rows = []
                for key, text in zip(part[0].to_pylist(), part[1]):
                    ids = b"".join(values(text.as_py() or b"")) + end
                    total = len(ids) // 4
                    for start in range(0, total, window):
                        n = min(window, total - start)
                        rows.append((key, start, n, total, ids[4 * start:4 * (start + n)]))
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns[:4]] + [pa.array(columns[4], pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("binary")).mapInArrow(cut, PIECE)


@lru_cache(maxsize=4)
def fillings(bins: int, depth: int) -> list[tuple[int, ...]]:
    """Every multiset of at most ``depth`` bins (1..bins) that adds up to ``bins``."""
    found = []
    for n in range(1, depth + 1):
        for head in combinations_with_replacement(range(1, bins + 1), n - 1):
            last = bins - sum(head)
            if last >= (head[-1] if head else 1):
                found.append((*head, last))
    return found


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, max_steps: int = 400) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by the active-set method of Lawson and Hanson."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, np.abs(b).max(initial=0.0)) * a.shape[0]
    for _ in range(max_steps):
        slope = a.T @ (b - a @ x)
        slope[active] = -np.inf
        best = int(slope.argmax())
        if slope[best] <= tolerance:
            break
        active[best] = True
        while True:
            columns = np.flatnonzero(active)
            z = np.linalg.lstsq(a[:, columns], b, rcond=None)[0]
            if (z > 0).all():
                break
            old, low = x[columns], z <= 0
            step = (old[low] / np.maximum(old[low] - z[low], 1e-300)).min()
            x[columns] = old + step * (z - old)
            active &= x > 1e-12
            x[~active] = 0.0
            if not active.any():
                return x
        x[columns] = z
    return x


def assign(lengths: np.ndarray, window: int, n_bins: int = 64, depth: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of every piece; sequences are numbered from 0 and never exceed ``window``."""
    n_bins = min(n_bins, window)
    width = -(-window // n_bins)
    n_bins = -(-window // width)
    waiting: list[list[int]] = [[] for _ in range(window + 1)]
    for i in np.argsort(-lengths, kind="stable")[::-1]:
        waiting[lengths[i]].append(int(i))
    lengths_left = sum(1 << n for n, w in enumerate(waiting) if w)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = 0

    def longest(most: int) -> int:
        return (lengths_left & ((1 << (most + 1)) - 1)).bit_length() - 1

    def fill(targets: tuple[int, ...]) -> None:
        """Open a sequence with the longest pieces of the target bins, then add best fits."""
        nonlocal lengths_left, opened
        used, todo = 0, list(targets[:-1])
        while used < window:
            most = window - used
            n = longest(min(todo.pop() * width, most) if todo else most)
            if n <= 0:
                if todo:
                    continue
                break
            i = waiting[n].pop()
            if not waiting[n]:
                lengths_left ^= 1 << n
            sequence[i], offset[i] = opened, used
            used += n
        opened += 1

    short = lengths[lengths < window]
    if len(short):
        patterns = fillings(n_bins, depth)
        uses = np.zeros((n_bins, len(patterns)))
        for j, pattern in enumerate(patterns):
            for b in pattern:
                uses[b - 1, j] += 1
        histogram = np.bincount((short + width - 1) // width - 1, minlength=n_bins).astype(float)
        times = np.floor(nonnegative_least_squares(uses, histogram) + 1e-9).astype(int)
        for j in np.argsort(-times, kind="stable"):
            for _ in range(times[j]):
                if all(longest(b * width) > (b - 1) * width for b in patterns[j][:-1]):
                    fill(patterns[j])
    while lengths_left:
        fill((n_bins,))
    return sequence, offset


def pack_pieces(pieces: DataFrame, n_rows: int, window: int = 2048, shard_rows: int = 20_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces; a sequence's offsets run on from 0 without gaps.

    ``n_rows`` is the approximate number of pieces and sets the number of shards, so the pieces a
    task holds do not grow with the table. All other columns pass through.
    """
    shards = max(1, math.ceil(n_rows / shard_rows))
    keep = [F.col(f"`{c}`") for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    source = pieces.select(*keep)
    schema = StructType([*source.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        first = TaskContext.get().partitionId() << 32
        sequence, offset = assign(np.concatenate([b["length"].to_numpy() for b in held]), window)
        at = 0
        for b in held:
            part = slice(at, at := at + b.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array(first + sequence[part]), pa.array(offset[part])],
                names=[*b.schema.names, "sequence_id", "offset"])

    return source.repartition(shards).mapInArrow(pack, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text", cached_words: int = 300_000) -> DataFrame:
    """Tokenize and pack every document; returns the pieces with their token ids and places."""
    return pack_pieces(
        token_pieces(docs, tokenizer_path, window, end_id, id_col, text_col, cached_words), docs.count(), window)
