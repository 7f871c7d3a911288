"""Language-model scores of texts by a probabilistic suffix tree over bytes.

Texts are read as lower-case words joined by single spaces and closed by an end byte, so every word
sequence, seen or unseen, has a probability. The tree keeps a context of one to five bytes only if
its next-byte distribution diverges enough from that of the context one byte shorter; each kept
distribution is smoothed with the shorter one's. A byte is scored in the longest kept context that
ends before it. For comparison, an add-one unigram model over whole words scores the same texts.

The tree is a Spark table and grows with the corpus: every context that passes the test is in it. A
byte with the five before it is a gram, and its probability does not depend on the rest of the text.
So the most frequent grams' scores are broadcast, and the other grams of the texts are looked up in
the tree by joins, each distinct one once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.texts import broadcast_if_small, text_function
from kestrel.operators.graph import reshuffled
from kestrel.session import checkpoint_root

DEPTH = 5  # longest context in bytes; context and next byte fit one 64-bit key
END = b"\n"
_PAD = END * DEPTH


def word_key(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - 2**63


def merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and their summed counts."""
    k, n = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(k, kind="stable")
    k, n = k[order], n[order]
    starts = np.flatnonzero(np.concatenate([[True], k[1:] != k[:-1]])) if len(k) else np.zeros(0, int)
    return k[starts], np.add.reduceat(n, starts) if len(k) else n


def byte_grams(b: np.ndarray) -> np.ndarray:
    """(context, next byte) of every byte from position ``DEPTH`` on; the next byte is the lowest byte
    of the key, the context's nearest byte the second lowest, and so on."""
    b = b.astype(np.int64)
    key = b[DEPTH:].copy()
    for k in range(1, DEPTH + 1):
        key |= b[DEPTH - k:len(b) - k] << (8 * k)
    return key


def gram_counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of some texts and how often each occurs."""
    key = byte_grams(np.frombuffer(_PAD + _PAD.join(texts), np.uint8))
    own = np.ones(len(key), bool)
    at = 0
    for t in texts:  # the padding between texts is context, never something to predict
        at += len(t)
        own[at:at + DEPTH] = False
        at += DEPTH
    return np.unique(key[own], return_counts=True)


def corpus_counts(texts: DataFrame) -> DataFrame:
    """(is_word, key, n): counts of all words and byte contexts of the column ``text`` (binary)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(kind: bool, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind)), pa.array(keys), pa.array(n)],
                                              names=["is_word", "key", "n"])

        def flush() -> Iterator[pa.RecordBatch]:
            if words:
                yield table(True, np.array([word_key(w) for w in words], np.int64), np.fromiter(words.values(), np.int64))
                words.clear()
            if grams:
                yield table(False, *merged(*zip(*grams)))
                grams.clear()

        words: Counter = Counter()
        grams: list[tuple[np.ndarray, np.ndarray]] = []
        held: list[bytes] = []
        size = 0
        for batch in batches:
            for x in batch[0]:
                parts = (x.as_py() or b"").lower().split()
                words.update(parts)
                words[END] += 1
                held.append(b" ".join(parts) + END)
                size += len(held[-1])
                if size > 4_000_000:
                    grams.append(gram_counts(held))
                    held, size = [], 0
                    if len(grams) == 8:
                        grams[:] = [merged(*zip(*grams))]
                    if len(words) > 400_000:
                        yield from flush()
        if held:
            grams.append(gram_counts(held))
        yield from flush()

    return texts.select("text").mapInArrow(count, "is_word boolean, key bigint, n bigint").groupBy("is_word", "key").agg(
        F.sum("n").alias("n"))


class GramScores:
    """Scores of frequent grams in a hash table of arrays, for lookups of a whole text at once.

    With the most frequent gram first in ``keys``, nearly all lookups end at the first slot.
    """

    def __init__(self, keys: np.ndarray, scores: np.ndarray):
        self.bits = max(4, int(2 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.scores = np.zeros(1 << self.bits, np.float32)
        todo, slots = np.arange(len(keys)), self.slots(keys)
        while len(todo):
            free = todo[self.keys[slots[todo]] == -1]
            free = free[np.unique(slots[free], return_index=True)[1]]  # one key for each free slot
            self.keys[slots[free]], self.scores[slots[free]] = keys[free], scores[free]
            todo = todo[self.keys[slots[todo]] != keys[todo]]
            slots[todo] = (slots[todo] + 1) % len(self.keys)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def look_up(self, keys: np.ndarray) -> tuple[float, np.ndarray]:
        """(sum of the scores of the grams that are held, all others)."""
        slots = self.slots(keys)
        scores = self.scores[slots]
        held = self.keys[slots]
        open_at = np.flatnonzero(held != keys)
        scores[open_at] = 0
        missing = []
        while len(open_at):
            empty = self.keys[slots[open_at]] == -1
            missing.append(open_at[empty])
            open_at = open_at[~empty]
            slots[open_at] = (slots[open_at] + 1) % len(self.keys)
            hit = self.keys[slots[open_at]] == keys[open_at]
            scores[open_at[hit]] = self.scores[slots[open_at[hit]]]
            open_at = open_at[~hit]
        return float(scores.sum(dtype=np.float64)), keys[np.concatenate(missing)] if missing else keys[:0]


def most_frequent(counts: DataFrame, max_rows: int) -> DataFrame:
    """The rows of (key, n) with the largest ``n``, as many whole steps of ``n`` as fit in ``max_rows``.

    Only the number of rows per step reaches the driver; a step is a sixteenth of a doubling.
    """
    step = F.floor(16 * F.log2("n")).cast("int")
    held, lowest = 0, None
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):  # at most 16 * 63 rows
        held += row["count"]
        if held > max_rows:
            break
        lowest = row["step"]
    return counts.where(F.lit(False) if lowest is None else step >= lowest)


def _last_bytes(key: str, length: int) -> Column:
    return F.col(key).bitwiseAND(F.lit((1 << 8 * length) - 1))


def _context(key: str, length: int) -> Column:
    return F.shiftright(key, 8).bitwiseAND(F.lit((1 << 8 * length) - 1))


@dataclass
class SuffixTree:
    """``contexts`` (length, context, total, weight, followers) holds the kept contexts: how often each
    occurs, the weight of the shorter context's distribution, and the count of every next byte."""

    contexts: DataFrame

    def __post_init__(self) -> None:
        self.short = broadcast_if_small(self.contexts.where("length <= 2"))

    def probabilities(self, grams: DataFrame) -> DataFrame:
        """``grams`` with ``p``: the probability of the last byte of the gram in the column ``key``.

        Goes from short to long contexts; a context that is not kept passes on the shorter one's value.
        """
        columns = grams.columns
        out = grams.withColumn("p", F.lit(1 / 256))
        for length in range(DEPTH + 1):
            level = (self.short if length <= 2 else self.contexts).where(F.col("length") == length).drop("length")
            out = out.withColumn("context", _context("key", length)).join(level, "context", "left")
            n = F.coalesce(F.col("followers")[_last_bytes("key", 1)], F.lit(0))
            own = (n + F.col("weight") * F.col("p")) / (F.col("total") + F.col("weight"))
            out = out.select(*columns, F.coalesce(own, "p").alias("p"))
        return out


def fit_suffix_tree(counts: DataFrame, min_gain: float = 12.0) -> SuffixTree:
    """Choose the contexts of the grams in ``counts``.

    A context is kept if it raises the log likelihood of the bytes that follow it by at least
    ``min_gain`` over the next shorter context, and so is every shorter context of a kept one. A
    context followed by k different bytes gives the shorter one's distribution the weight k + 1.
    """
    longest = counts.where("not is_word").select(F.lit(DEPTH).alias("length"), "key", "n")
    shorter = (longest.select(F.explode(F.sequence(F.lit(0), F.lit(DEPTH - 1))).alias("length"), "key", "n")
               .groupBy("length", F.expr("key & (shiftleft(1L, 8 * length + 8) - 1)").alias("key")).agg(F.sum("n").alias("n")))
    nodes = longest.unionByName(shorter).groupBy("length", F.shiftright("key", 8).alias("context")).agg(
        F.sum("n").alias("total"), (F.count(F.lit(1)) + 1).alias("weight"),
        F.map_from_entries(F.collect_list(F.struct(_last_bytes("key", 1), "n"))).alias("followers")).checkpoint()
    shares = nodes.select("length", "context", "total", F.explode("followers").alias("next", "n")).select(
        "length", "context", "n", F.shiftleft("context", 8).bitwiseOR(F.col("next")).alias("key"),
        (F.col("n") / F.col("total")).alias("share"))
    short = shares.where(F.col("length") < DEPTH).select(
        (F.col("length") + 1).alias("length"), F.col("key").alias("short_key"), F.col("share").alias("short_share"))
    gain = (shares.where("length > 0").withColumn("short_key", F.col("key").bitwiseAND(F.expr("shiftleft(1L, 8 * length) - 1")))
            .join(short, ["length", "short_key"]).groupBy("length", "context")
            .agg(F.sum(F.col("n") * F.log(F.col("share") / F.col("short_share"))).alias("gain")))
    kept = gain.where(F.col("gain") >= min_gain).select("context", F.explode(F.sequence(F.lit(1), "length")).alias("length")).select(
        "length", F.col("context").bitwiseAND(F.expr("shiftleft(1L, 8 * length) - 1")).alias("context")).distinct()
    contexts = nodes.join(kept, ["length", "context"], "left_semi").unionByName(nodes.where("length = 0"))
    return SuffixTree(contexts.checkpoint())


def score_language(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   common_words: int = 100_000, common_grams: int = 1_000_000) -> DataFrame:
    """Score every text of ``docs`` with models learned from all texts of ``training``.

    Returns (doc_id, n_tokens, n_known, train_tokens, base_score, score) per row. Tokens are the
    words and one end; ``n_known`` of them occur in the training texts, which hold ``train_tokens``.
    ``base_score`` is the add-one unigram model's log10 probability, ``score`` the suffix tree's.
    Null and empty texts are an end alone. Repeated rows count as often as they occur. Words are told
    apart by 64-bit hashes.

    At most ``common_words`` words and ``common_grams`` grams, the most frequent ones, are broadcast with
    their scores; the others, few in a text by nature, are joined with the counts and the tree.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    counts = corpus_counts(training.select(F.col(text_col).cast("binary").alias("text"))).checkpoint()
    words = counts.where("is_word").select("key", "n")
    n_all, n_distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tree = fit_suffix_tree(counts)
    grams = most_frequent(counts.where("not is_word").select("key", "n"), common_grams)
    known = tree.probabilities(grams).select("key", "n", F.log10("p").cast("float").alias("score")).toArrow()
    known = known.sort_by([("n", "descending")])
    held = GramScores(known["key"].to_numpy(), known["score"].to_numpy())
    common = most_frequent(words, common_words).toArrow()
    below = math.log10(n_all + n_distinct + 1)
    values = np.log10(common["n"].to_numpy() + 1.0) - below
    shared = spark.sparkContext.broadcast((held, dict(zip(common["key"].to_pylist(), values.tolist()))))

    def scorer():
        scores, frequent = shared.value
        cache: dict[bytes, float | int] = {}

        def one(text: bytes) -> tuple:
            parts = text.lower().split()
            tokens = [*parts, END]
            missing = [w for w in set(tokens) if w not in cache]
            if len(cache) + len(missing) > 300_000:
                cache.clear()
                missing = set(tokens)
            for w in missing:
                key = word_key(w)
                cache[w] = frequent.get(key, key)
            found = list(map(cache.__getitem__, tokens))
            rare = [v for v in found if type(v) is int]
            known = math.fsum(v for v in found if type(v) is float)
            score, other = scores.look_up(byte_grams(np.frombuffer(_PAD + b" ".join(parts) + END, np.uint8)))
            return len(tokens), len(tokens) - len(rare), known, rare, score, other

        return one

    scored = text_function(scorer, "n_tokens bigint, n_common bigint, common_score double, rare array<bigint>, "
                           "gram_score double, grams array<bigint>")
    rows = (docs.select(F.col(id_col).alias("doc_id"), scored(text_col).alias("s")).select("doc_id", "s.*")
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    rare = (rows.select("row", F.explode("rare").alias("key")).join(words, "key", "left").groupBy("row")
            .agg(F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1.0) - below).alias("rare_score")))
    grams = rows.select("row", F.explode("grams").alias("key")).groupBy("row", "key").agg(F.count(F.lit(1)).alias("times")).checkpoint()
    p = broadcast_if_small(tree.probabilities(grams.select("key").distinct()).checkpoint())
    other = grams.join(p, "key").groupBy("row").agg(F.sum(F.col("times") * F.log10("p")).alias("other_score"))
    return rows.drop("rare", "grams").join(rare, "row", "left").join(other, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(int(n_all)).cast("bigint").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        (F.col("gram_score") + F.coalesce("other_score", F.lit(0.0))).alias("score"))
