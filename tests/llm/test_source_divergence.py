"""Source divergence against plain counting; all texts are made up for the tests."""

import random
import re
from collections import Counter

from kestrel.llm.source_divergence import source_divergence

SCHEMA = "doc_id bigint, text string, lang string, source string, value string"  # "value" clashes with a result column
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def share(n, total, size):
    return 1 + 10**9 * (n + 1) // (total + size)


def gap(p, q):
    return (p - q) * (p - q) // q


def plain(rows, min_docs, top):
    docs = [(lang or "", source or "", terms(text)) for _, text, lang, source, _ in rows]
    result = []
    for lang in {d[0] for d in docs}:
        seen = Counter(t for d in docs if d[0] == lang for t in set(d[2]))
        kept = {t for t, n in seen.items() if n >= min_docs}
        counts = {s: Counter() for at, s, _ in docs if at == lang}
        for at, s, found in docs:
            if at == lang:
                counts[s].update(t for t in found if t in kept)
        total = sum(counts.values(), Counter())

        def p(c, t):
            return share(c[t], sum(c.values()), len(kept))

        for s, c in counts.items():
            pair = [(sum(gap(p(c, t), p(o, t)) for t in kept), other) for other, o in counts.items() if other != s]
            term = [(gap(p(c, t), p(total, t)), t) for t in kept if c[t] and p(c, t) > p(total, t)]
            for part, items in (("pair", pair), ("term", term)):
                items = sorted(items, key=lambda x: (-x[0], x[1].encode()))
                result += [(lang, s, part, item, value, k + 1) for k, (value, item) in enumerate(items)
                           if part == "pair" or k < top]
    return sorted(result)


def test_equals_plain_counting(spark):
    rng = random.Random(3)
    stems = ["a", "Ab", "abcdefgh", "abcdefghi", "abcdefghijklmnop", "abcdefghijklmnopq", "É" * 4, "É" * 8 + "x", "漢字", "k" * 5000]
    vocabulary = stems + ["".join(rng.choice("abé") for _ in range(rng.randint(1, 20))) for _ in range(150)]
    rows = []
    for i in range(240):
        words = [rng.choice(vocabulary[:rng.randint(5, len(vocabulary))]) for _ in range(rng.randint(0, 40))]
        text = "".join(w + rng.choice([" ", "\n", "7", "_", "\x7f", "\x00", ", "]) for w in words)
        rows.append((i, text.rstrip(), rng.choice(["en", "en", "de", None, ""]), f"s{rng.randint(0, 5)}", "x"))
    rows += [(i, text, "en", None, None) for i, text in enumerate([None, "", " \n", "onlyhere", "word " * 40_000])]
    rows += [(9, "Wörter", "rare", "s1", "x"), (9, None, "rare", "s2", "x"), rows[0], rows[0]]
    out = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(4), min_docs=3, top=7)
    assert sorted(tuple(r) for r in out.collect()) == plain(rows, 3, 7)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
