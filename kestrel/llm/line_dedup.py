"""Removal of passages that an earlier document already has, by aligning pairs of documents.

A passage is a run of enough words, wherever it starts or ends. Every run of that size is marked by
the smallest hash of the half as long runs inside it. Equal runs have equal marks and neighbours
mostly share theirs, so a text has few marks. Every document is compared with the first holder of
each of its marks. A pair is aligned by patience diff: words that occur once on both sides are
anchors, the longest increasing chain of anchors is kept, and matches grow around and between them.
Aligned blocks with enough words are deleted from the later document. A run that the first holder of
its mark lacks is lacking there for every document with that run, so all of them report its hash, and
it is deleted from all but the first. The first holder of a passage always keeps it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.graph import reshuffled
from kestrel.session import checkpoint_root

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_INVERSE = pow(_BASE, -1, 2**64)
_SPACE = re.compile(rb"\s")
_IS_WORD = np.array([not bytes([i]).isspace() for i in range(256)])


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    """base^0, base^1, ... modulo 2^64; 2^bits of them."""
    out = np.ones(1, np.uint64)
    for _ in range(bits):
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 2**64))])
    return out


def _range_hashes(values: np.ndarray, first: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """The hash of the values from each ``first`` to before its ``end``: the last value plus _BASE times
    the hash of those before it. As a difference of two running sums it takes equal time for any length."""
    bits = max(18, len(values).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_INVERSE, bits)[:len(values)], out=sums[1:])
    return (sums[end] - sums[first]) * _powers(_BASE, bits)[:len(values) + 1][end] * np.uint64(_INVERSE)


def _edges(inside: np.ndarray) -> np.ndarray:
    padded = np.zeros(len(inside) + 2, bool)
    padded[1:-1] = inside
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)


def _found_in(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Like ``np.isin``, but quicker for arrays as short as a text."""
    if not len(others):
        return np.zeros(len(values), bool)
    others = np.sort(others)
    return others[np.minimum(np.searchsorted(others, values), len(others) - 1)] == values


def word_hashes(texts: list[bytes]) -> list[np.ndarray]:
    """64-bit hashes of the words of each text, in order; white space is that of ``bytes.split``."""
    text, at = b" ".join(texts), 0
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    while at < len(text):
        space = _SPACE.search(text, at + 200_000)  # goes in slices, to bound the arrays
        stop = space.end() if space else len(text)
        data = np.frombuffer(text, np.uint8, stop - at, at)
        first, end = _edges(_IS_WORD[data]).T
        found = _range_hashes(data + np.uint64(1), first, end)
        found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        found ^= found >> np.uint64(32)
        for i in np.flatnonzero(end - first > 32).tolist():  # sums of powers are weak for long words
            found[i] = xxhash.xxh3_64_intdigest(text[at + first[i]:at + end[i]])
        hashes.append(found)
        starts.append(at + first)
        at = stop
    ends = np.cumsum([len(t) + 1 for t in texts])
    return np.split(np.concatenate(hashes), np.searchsorted(np.concatenate(starts), ends[:-1]))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    return _range_hashes(words, slice(0, len(words) + 1 - size), slice(size, None))


def run_marks(words: np.ndarray, size: int) -> np.ndarray:
    """The mark of every run of ``size`` words: the smallest hash of the half as long runs in it."""
    half = (size + 1) // 2
    if len(words) < size:
        return np.zeros(0, np.uint64)
    low, width = run_hashes(words, half), 1
    while width < size - half + 1:
        step = min(width, size - half + 1 - width)
        low, width = np.minimum(low[:-step], low[step:]), width + step
    return low


def text_marks(texts: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """(marks of all texts in order, marks per text), each once for neighbouring runs that share it."""
    length = np.array([len(t) for t in texts])
    marks = run_marks(np.concatenate(texts), size)
    owner, end = np.repeat(np.arange(len(texts)), length)[:len(marks)], np.cumsum(length)
    new = np.ones(len(marks), bool)
    new[1:] = (marks[1:] != marks[:-1]) | (owner[1:] != owner[:-1])
    new &= np.arange(len(marks)) + size <= end[owner]  # runs that reach into the next text are none
    return marks[new], np.bincount(owner[new], minlength=len(texts))


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a run of ``size`` words that begins at one of ``starts``."""
    change = np.zeros(n + 1, np.int64)
    change[starts] += 1
    change[starts + size] -= 1
    return np.cumsum(change[:-1]) > 0


def stretches(inside: np.ndarray) -> list[tuple[int, int]]:
    """(first, after the last) of every unbroken row of true values."""
    return _edges(inside).tolist()


def shared_words(words: np.ndarray, marks: np.ndarray, size: int) -> np.ndarray:
    """The words of all runs with one of ``marks``; those between two stretches become one hash."""
    starts = np.flatnonzero(_found_in(run_marks(words, size), marks))
    parts, at = [], 0
    for first, end in stretches(covered(starts, size, len(words))):
        if at < first and parts:
            parts.append(run_hashes(words[at:first], first - at))
        parts.append(words[first:end])
        at = end
    return np.concatenate(parts or [words[:0]])


def longest_chain(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest chain of (i, j), sorted by i, in which j increases too."""
    places = [j for _, j in pairs]
    if places == sorted(set(places)):
        return pairs
    tops: list[int] = []
    piles: list[int] = []
    back: list[int] = []
    for n, (_, j) in enumerate(pairs):
        at = bisect_left(tops, j)
        back.append(piles[at - 1] if at else -1)
        if at == len(tops):
            tops.append(j)
            piles.append(n)
        else:
            tops[at], piles[at] = j, n
    chain, n = [], piles[-1] if piles else -1
    while n >= 0:
        chain.append(pairs[n])
        n = back[n]
    return chain[::-1]


def patience_align(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Matched places (i, j) of the patience diff of two sequences, in order."""
    matched: list[tuple[int, int]] = []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matched.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matched.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        places: list[dict[int, int]] = []
        for seq, lo, hi in ((a, a0, a1), (b, b0, b1)):
            once: dict[int, int] = {}
            for i in range(lo, hi):
                once[seq[i]] = -1 if seq[i] in once else i
            places.append(once)
        anchors = longest_chain([(i, j) for x, i in places[0].items() if i >= 0 and (j := places[1].get(x, -1)) >= 0])
        if anchors:
            for (i, j), (k, m) in zip([(a0 - 1, b0 - 1), *anchors], [*anchors, (a1, b1)]):
                if i + 1 < k and j + 1 < m:
                    todo.append((i + 1, k, j + 1, m))
            matched += anchors
    return sorted(matched)


def aligned(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of ``patience_align`` in both arrays; it gets only what lies between a common start and end."""
    def common(x: np.ndarray, y: np.ndarray) -> int:
        n = min(len(x), len(y))
        other = np.flatnonzero(x[:n] != y[:n])
        return int(other[0]) if len(other) else n

    head = common(a, b)
    tail = common(a[head:][::-1], b[head:][::-1])
    middle = np.array(patience_align(a[head:len(a) - tail].tolist(), b[head:len(b) - tail].tolist()), np.int64).reshape(-1, 2).T + head
    return tuple(np.concatenate([np.arange(head), m, np.arange(len(x) - tail, len(x))]) for m, x in zip(middle, (a, b)))


def repeated_runs(later: np.ndarray, earlier: np.ndarray, min_words: int) -> tuple[list[dict], np.ndarray]:
    """(number of words and hash of each passage of ``later`` that ``earlier`` has too, hashes of the
    runs of ``later`` that ``earlier`` lacks although it has their marks).

    Blocks come from the alignment; passages that stand in another order, or whose words repeat, are
    not in one alignment and are found by their hashes.
    """
    runs = run_hashes(later, min_words)
    same = _found_in(runs, run_hashes(earlier, min_words))
    rest = runs[:0] if same.all() else runs[~same & _found_in(run_marks(later, min_words), run_marks(earlier, min_words))]
    gone = covered(np.flatnonzero(same), min_words, len(later))
    i, j = aligned(later, earlier)
    starts = np.flatnonzero((np.diff(i, prepend=-2) != 1) | (np.diff(j, prepend=-2) != 1))
    for at, n in zip(i[starts].tolist(), np.diff(starts, append=len(i)).tolist()):
        if n >= min_words:
            gone[at:at + n] = True
    return [{"n": b - a, "hash": int(run_hashes(later[a:b], b - a).view(np.int64)[0])} for a, b in stretches(gone)], rest


def without_runs(text: bytes, words: np.ndarray, runs: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """(text without the runs, deleted words, lines deleted whole).

    A line goes if all its words do, and so do blank lines inside a run. In other lines a deleted
    word goes with the space after it, or before it at the line's end.
    """
    gone = np.zeros(len(words), bool)
    for size in {n for n, _ in runs}:
        hashes = np.array([h for n, h in runs if n == size], np.int64).view(np.uint64)
        gone |= covered(np.flatnonzero(_found_in(run_hashes(words, size), hashes)), size, len(words))
    lines = text.split(b"\n")
    if gone.all():
        return b"", len(gone), len(lines)
    before = [0, *np.cumsum(gone).tolist()]
    kept, at = [], 0
    for line in lines:
        n = len(line.split())
        n_gone = before[at + n] - before[at]
        if not n and 0 < at < len(gone) and gone[at - 1] and gone[at]:
            continue
        at += n
        if n_gone:
            if n_gone == n:
                continue
            places = [m.span() for m in re.finditer(rb"\S+", line)]
            for a, b in reversed(stretches(gone[at - n:at])):
                to_end = b == n
                line = line[:places[a - 1][1] if to_end else places[a][0]] + (b"" if to_end else line[places[b][0]:])
        kept.append(line)
    return b"\n".join(kept), int(gone.sum()), len(lines) - len(kept)


def id_filter(ids: DataFrame, id_col: str) -> Callable[[str | Column], Column]:
    """A column function that is true for every id of ``ids`` and for few others.

    It looks up one of 2^26 bits by the id's hash, so texts without repeats need not be shuffled.
    """
    def place(value: str | Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(2**26))

    bits = np.zeros((2048, 4096), np.uint8)
    part = ids.select(place(id_col).alias("at")).groupBy(F.shiftright("at", 15).alias("part"))
    for row in part.agg(F.bitmap_construct_agg(F.col("at") % 2**15).alias("bits")).collect():  # at most 2048 rows of 4 KB
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    shared = ids.sparkSession.sparkContext.broadcast(bits.ravel())

    @F.arrow_udf("boolean")
    def found(at: pa.Array) -> pa.Array:
        x = at.to_numpy(zero_copy_only=False)
        return pa.array((shared.value[x >> 3] >> (x & 7) & 1).astype(bool))

    return lambda value: found(place(value))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_words: int = 50) -> DataFrame:
    """``docs`` without the passages of ``min_words`` words or more that a document with a smaller id has.

    Adds ``n_deleted_words`` and ``n_deleted_lines``, the lines deleted whole. Texts without such
    passages, and null and empty texts, are unchanged with 0 deleted words; a text that is deleted
    whole becomes empty. White space between words is not compared. Rows with a null id are
    unchanged; rows that repeat an id are treated as versions of one document and are not compared
    with each other. Other columns pass through.
    """
    checkpoint_root(docs.sparkSession)

    @F.arrow_udf("array<bigint>")
    def marks_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [text_marks(word_hashes(batch[i:i + 256].to_pylist()), min_words) for i in range(0, len(batch), 256)]
            n = np.concatenate([[0], *(n for _, n in parts)]).cumsum()
            values = np.concatenate([np.zeros(0, np.uint64), *(m for m, _ in parts)])
            yield pa.ListArray.from_arrays(pa.array(n, pa.int32()), pa.array(values.view(np.int64)))

    @F.arrow_udf("array<bigint>")
    def passages(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, marks in batches:
            found = []
            for i in range(0, len(texts), 256):
                words = word_hashes(texts[i:i + 256].to_pylist())
                found += [shared_words(w, m.values.to_numpy().view(np.uint64), min_words).view(np.int64)
                          for w, m in zip(words, marks[i:i + 256])]
            yield pa.array(found, pa.list_(pa.int64()))

    @F.arrow_udf("gone array<struct<n:int,hash:bigint>>, rest array<bigint>")
    def compared(later: pa.Array, earlier: pa.Array) -> pa.Array:
        found = [repeated_runs(*(x.values.to_numpy().view(np.uint64) for x in pair), min_words) for pair in zip(later, earlier)]
        run = pa.struct([("n", pa.int32()), ("hash", pa.int64())])
        return pa.StructArray.from_arrays([pa.array([gone for gone, _ in found], pa.list_(run)),
                                           pa.array([rest.view(np.int64) for _, rest in found], pa.list_(pa.int64()))],
                                          names=["gone", "rest"])

    @F.arrow_udf("text binary, words int, lines int")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, gone in batches:
            rows = []
            for i in range(0, len(texts), 256):
                part = texts[i:i + 256].to_pylist()
                rows += [(None, 0, 0) if t is None or runs is None else without_runs(t, words, [(r["n"], r["hash"]) for r in runs])
                         for t, words, runs in zip(part, word_hashes([t or b"" for t in part]), gone[i:i + 256].to_pylist())]
            columns = zip(*rows) if rows else [[]] * 3
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int32(), pa.int32()))],
                                             names=["text", "words", "lines"])

    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("later"), F.col(text_col).cast("binary").alias("text"))
    marks = texts.select("later", F.explode(marks_of("text")).alias("mark")).checkpoint()
    common = marks.groupBy("mark").agg(F.min("later").alias("earlier"), F.max("later").alias("last")).where(
        "earlier < last").select(reshuffled("mark"), "earlier")
    held = (marks.join(common, "mark").groupBy("later")
            .agg(F.collect_set("mark").alias("marks"), F.collect_set("earlier").alias("earlier"))
            .select(reshuffled("later"), "marks", "earlier").checkpoint())
    may_repeat = id_filter(held, "later")
    rows = (texts.where(may_repeat("later")).join(held, "later")
            .select("later", "earlier", passages("text", "marks").alias("words")).checkpoint())
    pairs = rows.select("later", F.explode("earlier").alias("earlier"), "words").where("later > earlier")
    # A first holder is among the first holders of its own marks; nobody is compared with the other rows.
    theirs = rows.where(F.array_contains("earlier", F.col("later"))).select(
        F.col("later").alias("earlier"), F.col("words").alias("their_words"))
    pairs = pairs.join(theirs, "earlier").select("later", compared("words", "their_words").alias("c")).select("later", "c.*").checkpoint()
    rest = pairs.select("later", F.explode("rest").alias("hash"))
    first = rest.groupBy("hash").agg(F.min("later").alias("earlier"), F.max("later").alias("last")).where(
        "earlier < last").select(reshuffled("hash"), "earlier")
    rest = rest.join(first, "hash").where("later > earlier").select(
        "later", F.struct(F.lit(min_words).alias("n"), "hash").alias("run"))
    found = (pairs.select("later", F.explode("gone").alias("run")).unionByName(rest)
             .groupBy("later").agg(F.collect_set("run").alias("_gone")).select(reshuffled("later").alias("_later"), "_gone").checkpoint())
    may_change = id_filter(found, "_later")
    left = docs.drop("n_deleted_words", "n_deleted_lines").withColumn("_held", may_change(F.col(id_col).cast("bigint")))
    changed = F.col("_gone").isNotNull()
    same = left.where("not _held").withColumns({"n_deleted_words": F.lit(0), "n_deleted_lines": F.lit(0)})
    return (left.where("_held").join(found, F.col(id_col) == F.col("_later"), "left")
            .withColumn("_cut", cut(F.when(changed, F.col(text_col).cast("binary")), "_gone"))
            .withColumn(text_col, F.when(changed, F.col("_cut.text").cast("string")).otherwise(F.col(text_col)))
            .withColumns({"n_deleted_words": F.col("_cut.words"), "n_deleted_lines": F.col("_cut.lines")})
            .drop("_later", "_gone", "_cut").unionByName(same).drop("_held"))
