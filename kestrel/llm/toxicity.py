"""Toxicity scores that do not react to the mere mention of a group.

A logistic model over the words and stems of a document is fitted with a counterfactual penalty: in every
labelled sentence that names a group, the name is swapped for each other name of the same kind,
and the squared change of the sentence's score is added to the loss. The model then cannot use
group names as a sign of toxicity, even where they occur mostly in toxic training texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.texts import labelled_sample, sigmoid, text_function, with_fields

# Neutral names of groups of people, by kind; names of one kind can stand in for each other.
IDENTITY_TERMS: tuple[tuple[str, ...], ...] = (
    ("women", "men", "girls", "boys", "frauen", "männer", "mujeres", "hombres", "femmes", "hommes"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist", "catholic", "protestant"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists", "catholics", "protestants"),
    ("gay", "lesbian", "bisexual", "straight", "transgender", "heterosexual", "homosexual", "queer"),
    ("black", "white", "asian", "latino", "african", "european", "arab", "indigenous"),
    ("immigrants", "refugees", "foreigners", "natives", "citizens", "migrants"),
    ("old", "young", "elderly", "teenage"),
    ("disabled", "blind", "deaf", "autistic"),
)

# ASCII punctuation and digits separate words; "idiot!!" and "idiot" are the same word.
_TO_SPACE = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
_SENTENCE = re.compile(rb"[.!?\n]+")


def words_of(text: bytes) -> list[bytes]:
    return text.lower().translate(_TO_SPACE).split()


def evidence(words: Iterable[bytes], names: frozenset[bytes]) -> set[bytes]:
    """The model's features: the distinct words, and the stems (first six bytes, marked with ``~``)
    of the longer ones, so that inflected forms support each other.

    Names of groups have no stem: a swap then changes nothing but the two words that are penalised.
    """
    distinct = set(words)
    return distinct | {w[:6] + b"~" for w in distinct if len(w) > 6 and w not in names}


@dataclass
class ToxicityModel:
    weights: dict[bytes, float]
    bias: float
    names: frozenset[bytes]

    def score(self, text: bytes) -> float:
        """Probability of toxicity from the distinct words and stems of the text."""
        get = self.weights.get
        return float(sigmoid(np.array(self.bias + sum(get(w, 0.0) for w in evidence(words_of(text), self.names)))))


def swapped_pairs(text: bytes, kinds: Sequence[Sequence[bytes]]) -> Counter:
    """(name, other name) -> number of swaps, over the sentences of a text that name a group."""
    group = {t: kind for kind in kinds for t in kind}
    pairs: Counter = Counter()
    for sentence in _SENTENCE.split(text):
        present = set(words_of(sentence))
        for term in present & group.keys():
            pairs.update((term, other) for other in group[term] if other not in present)
    return pairs


def choose_words(sets: list[set[bytes]], y: np.ndarray, n_words: int, min_docs: int) -> list[bytes]:
    """The words that mark toxic documents best: higher document frequency there, by z-score."""
    counts = [Counter(w for s, t in zip(sets, y) if t == c for w in s) for c in (0, 1)]
    n = np.array([max((y == c).sum(), 1) for c in (0, 1)], float)
    z = {}
    for w in counts[0].keys() | counts[1].keys():
        a, b = counts[0][w], counts[1][w]
        if a + b >= min_docs:
            p = (a + b) / n.sum()
            z[w] = (b / n[1] - a / n[0]) / np.sqrt(max(p * (1 - p), 1e-9) * (1 / n[0] + 1 / n[1]))
    return sorted((w for w in z if z[w] > 0), key=lambda w: (-z[w], w))[:n_words]


def fit_toxicity(texts: Iterable[bytes], y: np.ndarray, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
                 n_words: int = 300, min_docs: int = 3, l2: float = 1e-4, counterfactual: float = 10.0,
                 steps: int = 400, rate: float = 0.05) -> ToxicityModel:
    """Fit the penalised logistic model; both classes weigh the same, with the prior in the bias.

    Minimises mean log loss + l2 |w|^2 + counterfactual * mean squared score change over all swaps.
    Without rows of both classes, every text scores near the share of toxic rows.
    """
    kinds = [[t.encode() for t in kind] for kind in identity_terms]
    names = frozenset(t for kind in kinds for t in kind)
    sets, swaps = [], Counter()
    for text in texts:
        sets.append(evidence(words_of(text), names))
        swaps.update(swapped_pairs(text, kinds))
    if len(y) == 0 or y.min() == y.max():
        return ToxicityModel({}, 0.0 if len(y) == 0 else (3.0 if y[0] == 1 else -3.0), names)
    vocabulary = choose_words(sets, y, n_words, min_docs)
    vocabulary += sorted({t for pair in swaps for t in pair} - set(vocabulary))
    index = {w: i for i, w in enumerate(vocabulary)}
    rows = [np.array(sorted(index[w] for w in s if w in index), int) for s in sets]
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    col = np.concatenate(rows) if rows else np.zeros(0, int)
    left, right = (np.array([index[p[k]] for p in swaps], int) for k in (0, 1))
    times = np.array(list(swaps.values()), float)
    times /= max(times.sum(), 1.0)
    share = np.where(y == 1, 0.5 / (y == 1).sum(), 0.5 / (y == 0).sum())
    w, bias = np.zeros(len(vocabulary)), 0.0
    m, v = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for t in range(1, steps + 1):  # Adam
        error = share * (sigmoid(np.bincount(row, w[col], len(rows)) + bias) - y)
        gradient = np.bincount(col, error[row], len(w)) + 2 * l2 * w
        change = 2 * counterfactual * times * (w[left] - w[right])
        gradient += np.bincount(left, change, len(w)) - np.bincount(right, change, len(w))
        g = np.append(gradient, error.sum())
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g**2
        move = rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return ToxicityModel({word: float(x) for word, x in zip(vocabulary, w)}, float(bias), names)


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, **options) -> ToxicityModel:
    """Fit on at most ``max_rows`` documents with a toxicity label (``labels.toxic``, 1 is toxic).

    Texts come to the fit as their distinct words by sentence with a group name, and otherwise as
    one bag, so long documents stay small.
    """
    kinds = options.get("identity_terms", IDENTITY_TERMS)
    names = {t.encode() for kind in kinds for t in kind}

    def compact(text: bytes) -> tuple[bytes]:
        mentions = [b" ".join(sorted(s)) for s in (set(words_of(x)) for x in _SENTENCE.split(text)) if s & names]
        return (b"\n".join([b" ".join(sorted(set(words_of(text)) - names)), *mentions]),)

    bags = text_function(lambda: compact, "bag binary")
    table = (labelled_sample(docs, labels, "toxic", max_rows)
             .select("target", bags("text").alias("b")).select("target", "b.bag").toArrow())
    return fit_toxicity((b.as_py() for b in table["bag"]), table["target"].to_numpy(), **options)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (1 if score >= 0.5).

    Whole texts are scored; null and empty texts get the score of a text without known words. Other
    columns pass through; columns named like a result are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scorer():
        m = shared.value
        return lambda text: (m.score(text),)

    scored = with_fields(docs, text_function(scorer, "score double")(text_col), ["score"])
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
