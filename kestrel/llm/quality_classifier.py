"""Document quality by naive Bayes features in a linear support vector machine.

A text is the set of hashed byte n-grams it contains, and of the patterns of repetition among its
words. Each indicator is scaled by the log ratio of
its smoothed frequencies in good and bad documents, the scaled vector is brought to unit length,
and a hinge-loss linear model is fitted on top by dual coordinate descent. Byte n-grams need no
word list and see markup, symbol runs and capitals as well as letters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.texts import fit_sigmoid, labelled_sample, sigmoid, text_function, with_fields

BITS = 16  # n-gram hashes are 16-bit, so a feature set is a compact array of unsigned shorts
NGRAMS = (2, 3)


def ngram_features(text: bytes) -> np.ndarray:
    """The sorted distinct hashes of the text's byte n-grams and of its repetition patterns.

    A repetition pattern is an n-gram over "same word as before: yes or no", with the number of
    such words in powers of two; it finds stuck text whatever the stuck word is.
    """
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    present = np.zeros(1 << BITS, bool)
    for n in NGRAMS:
        if len(b) >= n:
            code = np.full(len(b) - n + 1, n, np.uint32)
            for k in range(n):
                code = code * np.uint32(257) + b[k:len(b) - n + 1 + k]
            present[(code * np.uint32(2654435761)) >> np.uint32(32 - BITS)] = True
    words = text.split()
    same = np.fromiter(map(bytes.__eq__, words[1:], words), bool, max(len(words) - 1, 0))
    if same.any():
        run = same[2:] & same[1:-1] & same[:-2]
        for kind, count in ((1, int(same.sum())), (2, int(run.sum()))):
            for power in range(count.bit_length()):
                present[(kind * 64 + power) * 40503 % (1 << BITS)] = True
    return np.flatnonzero(present).astype(np.uint16)


@dataclass
class QualityModel:
    """``weight`` holds the hinge-loss weight times the log-count ratio of every hashed n-gram."""

    weight: np.ndarray
    ratio: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, grams: np.ndarray) -> float:
        """Probability that the document is good; 0.0-1.0 also for a text without n-grams."""
        return float(sigmoid(np.array(self.slope * self.margin(grams) + self.offset)))

    def margin(self, grams: np.ndarray) -> float:
        norm = float(np.sqrt((self.ratio[grams] ** 2).sum()))
        return self.bias + (float(self.weight[grams].sum()) / norm if norm else 0.0)


def log_count_ratio(sets: list[np.ndarray], y: np.ndarray, alpha: float = 1.0) -> np.ndarray:
    counts = [np.bincount(np.concatenate([s for s, t in zip(sets, y) if t == c] or [np.zeros(0, int)]),
                          minlength=1 << BITS) + alpha for c in (0, 1)]
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def dual_coordinate_descent(sets: list[np.ndarray], ratio: np.ndarray, y: np.ndarray, cost: np.ndarray,
                            epochs: int = 12, seed: int = 0) -> tuple[np.ndarray, float]:
    """Weights and bias of the L2-regularised hinge loss; ``cost`` bounds each row's dual variable.

    Each step solves one row's dual variable exactly. Rows are unit vectors plus a bias feature of
    1, so every diagonal entry of the dual is 2.
    """
    sign = np.where(y == 1, 1.0, -1.0)
    rows = []
    for s in sets:
        v = ratio[s]
        rows.append((s, v / (np.sqrt((v**2).sum()) or 1.0)))
    w, bias, alpha = np.zeros(len(ratio)), 0.0, np.zeros(len(sets))
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        moved = 0.0
        for i in rng.permutation(len(sets)):
            s, v = rows[i]
            gradient = sign[i] * (float(w[s] @ v) + bias) - 1.0
            new = min(max(alpha[i] - gradient / 2.0, 0.0), cost[i])
            if step := (new - alpha[i]) * sign[i]:
                w[s] += step * v
                bias += step
                alpha[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return w, bias


def fit_quality_model(sets: list[np.ndarray], y: np.ndarray) -> QualityModel:
    """Fit on four fifths of the rows and turn margins into probabilities on the rest.

    The rarer class gets a higher cost per row, so both classes weigh the same. Without rows of
    both classes the model gives every text the share of good rows (0.5 without rows).
    """
    if len(y) < 10 or y.min() == y.max():
        share = float(np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99))
        flat = np.zeros(1 << BITS)
        return QualityModel(flat, flat, 0.0, 1.0, float(np.log(share / (1 - share))))
    held = np.arange(len(y)) % 5 == 4
    if y[held].min() == y[held].max():
        held = np.ones(len(y), bool)
    train = np.flatnonzero(~held) if not held.all() else np.arange(len(y))
    part, labels = [sets[i] for i in train], y[train]
    ratio = log_count_ratio(part, labels)
    cost = np.where(labels == 1, len(labels) / (2 * max(labels.sum(), 1)), len(labels) / (2 * max((1 - labels).sum(), 1)))
    w, bias = dual_coordinate_descent(part, ratio, labels, cost)
    model = QualityModel(w * ratio, ratio, bias, 1.0, 0.0)
    margins = np.array([model.margin(sets[i]) for i in np.flatnonzero(held)])
    model.slope, model.offset = fit_sigmoid(margins, y[held])
    return model


def train_quality_classifier(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> QualityModel:
    """Fit on at most ``max_rows`` documents with a quality label (``labels.quality``, 1 is good)."""
    grams = text_function(lambda: lambda text: (ngram_features(text).tobytes(),), "grams binary")
    table = (labelled_sample(docs, labels, "quality", max_rows)
             .select("target", grams("text").alias("g")).select("target", "g.grams").toArrow())
    sets = [np.frombuffer(g.as_py(), np.uint16) for g in table["grams"]]
    return fit_quality_model(sets, table["target"].to_numpy())


def classify_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: better) and ``predicted`` (1 if score >= 0.5) to every row.

    Whole texts are scored. Null and empty texts have no n-grams and get the model's prior. Other
    columns pass through; columns named like a result are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scorer():
        m = shared.value
        return lambda text: (m.score(ngram_features(text)),)

    scored = with_fields(docs, text_function(scorer, "score double")(text_col), ["score"])
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
