"""Rule-based document quality: hard limits first, then boosted trees over document statistics.

The statistics are exact counts over the whole text. Two hard limits reject texts that are too
short or mostly repetition; the trees, fitted on quality labels, judge the rest. Trees are held as
flat NumPy arrays in heap order, so a batch of documents is scored with one gather per level and
no per-tree Python code. Chosen statistics can be made monotonic: with more symbols or more
repetition, a document can never get a better score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.texts import labelled_sample, sigmoid, text_function, with_fields

STATS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, n_lines bigint, n_distinct_words bigint, n_upper bigint, "
    "n_digits bigint, n_punctuation bigint"
)
STAT_NAMES = [f.split()[0] for f in STATS.split(", ")]

# Features of the trees and the direction in which each may move the score: -1 never up, 0 free.
FEATURES = {
    "log_words": 0, "mean_word_chars": 0, "symbol_share": -1, "dup_line_share": -1,
    "repeat_word_share": -1, "distinct_word_share": 0, "words_per_line": 0, "upper_share": 0,
    "digit_share": 0, "punctuation_share": 0,
}

WINDOW = 5
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FIRST = (np.arange(256) & 0xC0) != 0x80  # first byte of a code point


def _bytes_in(chars: bytes) -> np.ndarray:
    m = np.zeros(256, bool)
    m[list(chars)] = True
    return m


# Rows: code points in words, symbols, upper-case letters, digits, other ASCII punctuation.
_CLASSES = np.stack([
    _FIRST & ~_SPACE,
    _bytes_in(b"#*$%&|<>"),
    _bytes_in(bytes(range(65, 91))),
    _bytes_in(bytes(range(48, 58))),
    _bytes_in(b"!\"'()+,-./:;=?@[\\]^_`{}~"),
]).astype(np.int64)
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def repeated_window_words(words: list[bytes]) -> int:
    """Words that lie in a run of five words found at least twice in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    if len(number) == len(words):
        return 0
    ids = np.fromiter(map(number.__getitem__, words), np.uint64, len(words))
    ids = (ids + np.uint64(1)) * np.uint64(0xFF51AFD7ED558CCD)
    ids ^= ids >> np.uint64(32)
    runs = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        runs += ids[k:k + n] * _MIX[k]
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    found = np.zeros(n, bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for k in range(WINDOW):
        covered[k:k + n] |= found
    return int(covered.sum())


def document_stats(text: bytes) -> tuple:
    """The statistics named in ``STATS`` for one text."""
    words = text.split()
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    chars, symbols, upper, digits, punctuation = (_CLASSES @ histogram).tolist()
    seen: set[bytes] = set()
    lines = dup = 0
    for line in text.split(b"\n"):
        if line and not line.isspace():
            lines += 1
            dup += line in seen
            seen.add(line)
    return (len(words), chars, symbols, dup, repeated_window_words(words), lines, len(set(words)),
            upper, digits, punctuation)


def features(stats: dict[str, np.ndarray]) -> np.ndarray:
    """The tree features, one row per document."""
    s = {k: np.asarray(v, float) for k, v in stats.items()}
    words, chars, lines = (np.maximum(s[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.stack([
        np.log1p(s["n_words"]), s["word_chars"] / words, s["n_symbols"] / chars,
        s["n_dup_lines"] / lines, s["n_repeat_words"] / words, s["n_distinct_words"] / words,
        s["n_words"] / lines, s["n_upper"] / chars, s["n_digits"] / chars,
        s["n_punctuation"] / chars,
    ], axis=1)


@dataclass
class Trees:
    """Complete binary trees as (tree, node) arrays; children of node i are 2i+1 and 2i+2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray  # (tree, leaf)
    base: float
    depth: int

    def margin(self, x: np.ndarray) -> np.ndarray:
        trees = np.arange(self.feature.shape[0])
        node = np.zeros((len(x), len(trees)), np.int64)
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            right = x[rows, self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        return self.base + self.value[trees, node - (2**self.depth - 1)].sum(axis=1)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.margin(x))


def fit_trees(x: np.ndarray, y: np.ndarray, monotone: np.ndarray, n_trees: int = 80, depth: int = 3,
              rate: float = 0.15, bins: int = 64, l2: float = 1.0, min_hessian: float = 1.0) -> Trees:
    """Boost histogram trees for the logistic loss under monotonic constraints.

    A split on a constrained feature is allowed only if the child values keep the order, and the
    midpoint between them bounds everything below, so whole trees are monotonic.
    """
    n, f = x.shape
    inner = 2**depth - 1
    out = Trees(np.zeros((n_trees, inner), np.int64), np.full((n_trees, inner), np.inf),
                np.zeros((n_trees, 2**depth)), 0.0, depth)
    if n == 0 or y.min() == y.max():
        out.base = 0.0 if n == 0 else (4.0 if y[0] else -4.0)
        return out
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T  # (feature, bins - 1)
    binned = np.stack([np.searchsorted(edges[j], x[:, j], side="left") for j in range(f)], axis=1)
    out.base = float(np.log(y.mean() / (1 - y.mean())))
    margin = np.full(n, out.base)
    flat = binned + np.arange(f) * bins
    for t in range(n_trees):
        p = sigmoid(margin)
        g, h = p - y, p * (1 - p)
        node = np.zeros(n, np.int64)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            key = ((node - first)[:, None] * (f * bins) + flat).ravel()
            gh = [np.bincount(key, np.repeat(v, f), width * f * bins).reshape(width, f, bins) for v in (g, h)]
            gl, hl = (np.cumsum(v, axis=2)[:, :, :-1] for v in gh)
            gt, ht = (v.sum(axis=2)[:, :1, None] for v in gh)
            gr, hr = gt - gl, ht - hl
            lo, hi = (b[first:first + width, None, None] for b in (low, high))
            wl, wr, wp = (np.clip(-a / (b + l2), lo, hi) for a, b in ((gl, hl), (gr, hr), (gt, ht)))
            gain = -(gl * wl + 0.5 * (hl + l2) * wl**2 + gr * wr + 0.5 * (hr + l2) * wr**2
                     - gt * wp - 0.5 * (ht + l2) * wp**2)
            order = monotone[None, :, None] * (wr - wl)
            gain = np.where((order >= 0) & (hl >= min_hessian) & (hr >= min_hessian), gain, 0.0)
            best = gain.reshape(width, -1).argmax(axis=1)
            for i, b in enumerate(best):
                at, (j, cut) = first + i, divmod(int(b), bins - 1)
                for child in (2 * at + 1, 2 * at + 2):
                    low[child], high[child] = low[at], high[at]
                if gain[i, j, cut] <= 1e-9:
                    continue
                out.feature[t, at], out.threshold[t, at] = j, edges[j, cut]
                if monotone[j]:
                    mid = (wl[i, j, cut] + wr[i, j, cut]) / 2
                    up, down = (high, low) if monotone[j] > 0 else (low, high)
                    up[2 * at + 1] = down[2 * at + 2] = mid
            node = 2 * node + 1 + (x[np.arange(n), out.feature[t, node]] > out.threshold[t, node])
        leaf = node - inner
        gs, hs = (np.bincount(leaf, v, 2**depth) for v in (g, h))
        out.value[t] = rate * np.clip(-gs / (hs + l2), low[inner:], high[inner:])
        margin += out.value[t, leaf]
    return out


document_stats_of = text_function(lambda: document_stats, STATS)


def train_quality_trees(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Trees:
    """Fit the trees on the statistics of at most ``max_rows`` documents with a quality label."""
    sample = labelled_sample(docs, labels, "quality", max_rows)
    table = sample.select("target", document_stats_of("text").alias("s")).select("target", "s.*").toArrow()
    stats = {k: table[k].to_numpy() for k in STAT_NAMES}
    return fit_trees(features(stats), table["target"].to_numpy().astype(float), np.array(list(FEATURES.values())))


def quality_rules(docs: DataFrame, trees: Trees, text_col: str = "text", min_words: int = 10,
                  max_repeat_percent: int = 20, min_quality: float = 0.5) -> DataFrame:
    """Add the statistics, ``base_failed``, ``quality_score`` and ``kept`` to every document.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of the
    words lie in repeated five-word runs. ``kept``: not failed, and the trees give at least
    ``min_quality``. A null or empty text has zero counts and fails. Every row is judged on its own,
    so repeated rows get equal results; other columns pass through, and columns named like a result
    are replaced.
    """

    @F.arrow_udf("double")
    def score(*columns: pa.Array) -> pa.Array:
        return pa.array(trees.probability(features(dict(zip(STAT_NAMES, (c.to_numpy() for c in columns))))))

    stats = with_fields(docs, document_stats_of(text_col), STAT_NAMES)
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    out = {"base_failed": failed, "quality_score": score(*STAT_NAMES)}
    return stats.withColumns(out).withColumn("kept", ~F.col("base_failed") & (F.col("quality_score") >= min_quality))
