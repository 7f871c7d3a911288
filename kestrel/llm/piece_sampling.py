"""Sampled SentencePiece segmentations that are reproducible and lossless.

All segmentations of a text into vocabulary pieces form a lattice. Forward filtering adds up the
weight of every way to reach each position; backward sampling then walks from the end and picks each
piece with its exact posterior probability. Random numbers come from a hash of the row's key and the
position, so a row always gets the same segmentation, on any machine and in any order.

No piece spans a boundary between a non-space and a space, so the lattice of a text is a chain of
small lattices that are the same for every occurrence of a word. They are filtered once per distinct
word, and all words of a batch are sampled together with array operations.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A unit: the spaces before a run of other characters and that run; line ends stand alone.
_UNITS = re.compile(rb" *[^ \n]+|\n| +")


class PieceTable:
    """The vocabulary of a SentencePiece model as bytes, with spaces for the space mark."""

    def __init__(self, model: bytes, temperature: float = 1.0):
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.text: list[bytes] = []
        self.byte_id = np.full(256, -1, np.int32)
        weight: dict[bytes, tuple[int, float]] = {}
        scores = [processor.get_score(i) for i in range(processor.get_piece_size())]
        # Merge-based models score a piece by minus its rank, so Zipf's law gives its frequency.
        ranked = min(scores) < -1000
        for i, score in enumerate(scores):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.text.append(bytes([int(piece[3:5], 16)]))
                self.byte_id[self.text[-1][0]] = i
            elif processor.is_control(i) or processor.is_unknown(i):
                self.text.append(b"")
            else:
                self.text.append(piece.replace("▁", " ").encode())
                log_p = -math.log(2.0 - score) if ranked else score
                weight[self.text[-1]] = (i, log_p / temperature)
        if self.byte_id.min() < 0:
            raise ValueError("the model has no byte pieces, so some texts could not be restored")
        self.byte_weight = -math.log(len(scores)) / temperature
        # A tree of all pieces: ``step[node, symbol of the next byte]`` is the next node, or 0. Node 0
        # is the root, and nodes from ``inner`` on are leaves. Symbol 0 leads nowhere.
        starts = dict.fromkeys([b"", *(piece[:k] for piece in weight for k in range(1, len(piece)))])
        nodes = {text: n for n, text in enumerate(dict.fromkeys([*starts, *weight]))}
        self.inner = len(starts)
        self.symbol = np.zeros(256, np.int64)
        used = sorted({byte for piece in weight for byte in piece})
        self.symbol[used] = np.arange(1, len(used) + 1)
        self.step = np.zeros((self.inner, len(used) + 1), np.int32)
        self.piece = np.full(len(nodes), -1, np.int32)
        self.log_weight, self.is_character = np.zeros(len(nodes)), np.zeros(len(nodes), bool)
        for text, n in nodes.items():
            if text:
                self.step[nodes[text[:-1]], self.symbol[text[-1]]] = n
            if text in weight:
                self.piece[n], self.log_weight[n] = weight[text]
                self.is_character[n] = len(text.decode()) == 1

        self.length = np.fromiter(map(len, self.text), np.int64, len(self.text))
        self.start = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(self.text), np.uint8)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The texts of segmentations that lie one after the other, cut at ``offsets``.

        Encoding puts a space in front of a text, which is left out again.
        """
        length = self.length[ids]
        ends = np.concatenate([[0], np.cumsum(length)])
        text = self.bytes[np.repeat(self.start[ids] - ends[:-1], length) + np.arange(ends[-1])].tobytes()
        cuts = ends[offsets].tolist()
        return [text[a + 1:b] for a, b in zip(cuts, cuts[1:])]


class Lattices:
    """Filtered lattices of distinct units, as flat arrays of nodes and arcs.

    A node's arcs lie together from ``first[node]`` on. An arc's ``bound`` is the cumulative posterior
    probability of the node's arcs up to it, so the first arc with a bound of at least ``u`` is the
    sampled one. Long pieces come first; they are the likeliest, so few arcs are looked at.
    """

    def __init__(self, table: PieceTable, max_arcs: int = 8_000_000):
        self.table, self.max_arcs = table, max_arcs
        self.arrays = np.zeros(max_arcs), np.zeros(max_arcs, np.int32), np.zeros(max_arcs, np.int32)
        self.first = np.zeros(max_arcs, np.int32)
        self.clear()

    def clear(self) -> None:
        self.end: dict[bytes, int] = {}
        self.nodes = self.arcs = 0

    def add(self, units: list[bytes]) -> None:
        """Filter the lattices of new units, all of them together, one position after the other."""
        table = self.table
        # One byte after each unit makes a node of every index: the place before that byte.
        text = np.frombuffer(b"\n".join(units) + b"\n", np.uint8)
        length = np.fromiter(map(len, units), np.int64, len(units))
        end = np.cumsum(length + 1) - 1
        symbol = table.symbol[text]
        symbol[end] = 0
        inside = np.ones(len(text), bool)
        inside[end] = False

        # Follow the pieces that start at every place, one byte further each time.
        source, tree, found = np.flatnonzero(inside), np.zeros(inside.sum(), np.int64), []
        alone = inside.copy()
        while len(source):
            tree = table.step[tree, symbol[source + len(found)]]
            source, tree = source[tree > 0], tree[tree > 0]
            piece = table.piece[tree] >= 0
            found.append((source[piece], tree[piece]))
            alone[source[table.is_character[tree]]] = False
            source, tree = source[tree < table.inner], tree[tree < table.inner]
        single = np.flatnonzero(alone)  # no piece for this character: it is written as its bytes
        found.reverse()
        tree = np.concatenate([t for _, t in found])
        back = np.repeat(np.arange(len(found), 0, -1), [len(t) for _, t in found])
        source = np.concatenate([*(s for s, _ in found), single])
        back = np.concatenate([back, np.ones(len(single), np.int64)])
        piece = np.concatenate([table.piece[tree], table.byte_id[text[single]]])
        weight = np.concatenate([table.log_weight[tree], np.full(len(single), table.byte_weight)])
        order = np.argsort(source + back, kind="stable")
        source, back, piece, weight = source[order], back[order], piece[order], weight[order]
        node = source + back
        arcs = np.bincount(node, minlength=len(text))
        first = np.cumsum(arcs) - arcs

        # Forward filtering in logarithms; characters with a piece leave their inner places unreached.
        place = node - np.repeat(end - length, length + 1)[node]
        order = np.argsort(place, kind="stable")
        cuts = np.searchsorted(place[order], np.arange(1, length.max() + 2))
        forward = np.full(len(text), -np.inf)
        forward[end - length] = 0.0
        with np.errstate(divide="ignore", invalid="ignore"):
            for a, b in zip(cuts, cuts[1:]):
                here = order[a:b]
                weight[here] += forward[source[here]]
                head = np.flatnonzero(np.diff(node[here], prepend=-1))
                top = np.maximum.reduceat(weight[here], head)
                top[top == -np.inf] = 0.0
                shares = np.exp(weight[here] - np.repeat(top, np.diff(head, append=b - a)))
                forward[node[here[head]]] = top + np.log(np.add.reduceat(shares, head))
            bound = np.exp(weight - forward[node])
            at, more = first[arcs > 1], arcs[arcs > 1] - 1
            while len(at):
                at, more = at + 1, more - 1
                bound[at] += bound[at - 1]
                at, more = at[more > 0], more[more > 0]
            bound /= bound[(first + arcs - 1)[node]]
        self.store(first, bound, piece, back)
        self.end.update(zip(units, (self.nodes - len(text) + end).tolist()))

    def store(self, first: np.ndarray, *arcs: np.ndarray) -> None:
        """Append nodes and arcs to the arrays, which grow only for a huge batch."""
        upto = self.arcs + len(arcs[0])
        if upto > len(self.arrays[0]):
            self.arrays = tuple(np.concatenate([a, np.zeros(upto - len(a), a.dtype)]) for a in self.arrays)
        for array, new in zip(self.arrays, arcs):
            array[self.arcs:upto] = new
        nodes = self.nodes + len(first)
        if nodes > len(self.first):
            self.first = np.concatenate([self.first, np.zeros(nodes - len(self.first), np.int32)])
        self.first[self.nodes:nodes] = first + self.arcs
        self.nodes, self.arcs = nodes, upto

    def sample(self, units: list[bytes], seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(piece ids of all units in order, pieces per unit); ``seed`` holds one number per unit."""
        distinct = dict.fromkeys(units)
        missing = [u for u in distinct if u not in self.end]
        if missing and self.arcs + 4 * sum(map(len, missing)) > self.max_arcs:
            self.clear()
            missing = list(distinct)
        size = np.cumsum([len(u) for u in missing]) // 500_000  # bounds the memory of one step
        for group in range(size[-1] + 1 if missing else 0):
            if new := missing[slice(*np.searchsorted(size, [group, group + 1]))]:
                self.add(new)
        bound, piece, back = self.arrays
        node = np.fromiter(map(self.end.__getitem__, units), np.int64, len(units))
        left = np.fromiter(map(len, units), np.int64, len(units))
        which, drawn, count = np.arange(len(units)), [], np.zeros(len(units), np.int64)
        while len(which):
            u = uniform(seed[which], len(drawn))
            arc = self.first[node]
            wrong = np.flatnonzero(bound[arc] < u)
            while len(wrong):
                arc[wrong] += 1
                wrong = wrong[bound[arc[wrong]] < u[wrong]]
            drawn.append((which, piece[arc]))
            count[which] += 1
            node, left = node - back[arc], left - back[arc]
            open_ = left > 0
            which, node, left = which[open_], node[open_], left[open_]
        # Pieces were drawn from each unit's end.
        last = np.cumsum(count) - 1
        ids = np.zeros(count.sum(), np.int32)
        for step, (unit, pieces) in enumerate(drawn):
            ids[last[unit] - step] = pieces
        return ids, count


def mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of every number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform(seed: np.ndarray, step: int) -> np.ndarray:
    """A number above 0 and at most 1 for every seed at this step."""
    step_seed = np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64)
    return ((mix(seed + step_seed) >> np.uint64(24)).astype(np.float64) + 1) / 2.0**40


_kept: dict[tuple, Lattices] = {}


def worker_lattices(model: bytes, temperature: float) -> Lattices:
    """The lattices of this Python worker; tasks that run in it one after the other share them."""
    if (key := (hash(model), temperature)) not in _kept:
        _kept.clear()
        _kept[key] = Lattices(PieceTable(model, temperature))
    return _kept[key]


def segment(texts: list[bytes], keys: list[int], lattices: Lattices) -> tuple[np.ndarray, np.ndarray]:
    """(piece ids of all texts in order, pieces per text)."""
    units, counts, seeds = [], [], []
    for text, key in zip(texts, keys):
        own = _UNITS.findall(b" " + text) if text else []
        units += own
        counts.append(len(own))
        seeds.append(mix(np.arange(len(own), dtype=np.uint64) + mix(np.array([key % 2**64], np.uint64))))
    ids, each = lattices.sample(units, np.concatenate(seeds) if seeds else np.zeros(0, np.uint64))
    ends = np.concatenate([[0], np.cumsum(each)])[np.concatenate([[0], np.cumsum(counts)]).astype(int)]
    return ids, np.diff(ends)


def sample_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                  seed: int = 0, temperature: float = 1.0) -> DataFrame:
    """(doc_id, ids, n_pieces, lossless) for every row: one sampled segmentation of the whole text.

    ``ids`` are the model's piece ids, without begin and end marks, and ``lossless`` tells that
    decoding them gives back the exact text. A higher ``temperature`` flattens the distribution over
    segmentations. Null and empty texts have no pieces. Rows with equal keys and texts get equal
    segmentations; a null key counts as a key of its own.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = worker_lattices(model.value, temperature)
        table = lattices.table
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                texts = [t.as_py() or b"" for t in part["text"]]
                ids, n = segment(texts, part["key"].to_pylist(), lattices)
                offsets = np.concatenate([[0], np.cumsum(n)]).astype(np.int32)
                same = [decoded == t for decoded, t in zip(table.decode(ids, offsets), texts)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)), pa.array(n.astype(np.int64)),
                     pa.array(same)], names=["doc_id", "ids", "n_pieces", "lossless"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(id_col), F.lit(seed)).alias("key"),
                         F.col(text_col).cast("binary").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, ids array<int>, n_pieces bigint, lossless boolean")


def decode_pieces(ids: str | Column, model_path: str) -> Column:
    """The texts of a column of piece ids, as :func:`sample_pieces` returns them.

    Texts that were not valid UTF-8 come back with their exact bytes. No ids give an empty text, and
    null ids or a list with a null give null.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = PieceTable(model)
        for batch in batches:
            lists = [None if x is None or None in x else x for x in batch.to_pylist()]
            offsets = np.cumsum([0, *(len(x or ()) for x in lists)])
            flat = np.fromiter((i for x in lists for i in x or ()), np.int64, offsets[-1])
            yield pa.array([None if x is None else t for x, t in zip(lists, table.decode(flat, offsets))], pa.binary())

    return decode(ids).cast("string")
