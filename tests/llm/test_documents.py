"""Document operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests: ordinary sentences, stuck or symbol-ridden text, nulls,
empty and blank texts, copies and very long texts.
"""

import os
import random

import pytest
from pyspark.sql import functions as F

from kestrel.llm import line_dedup, near_duplicates, packing, piece_sampling, quality_classifier, quality_rules
from kestrel.llm import pre_tokens, suffix_tree, token_counts, toxicity

rng = random.Random(7)
VOCABULARY = ["".join(rng.choice("abcdefghilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(400)]


def sentence(n):
    return " ".join(rng.choice(VOCABULARY) for _ in range(n)).capitalize() + "."


ODD = [None, "", " \n\t ", "one", "two words", "x " * 30_000, "İstanbul ΣΑΣ 漢字12 é ▁ <|endoftext|> I'll",
       " leading and trailing  ", "a\x00b\x1cc d"]


@pytest.fixture(scope="module")
def docs(spark):
    base = sentence(120)
    near = base.replace(" ", " extra ", 1)
    texts = [sentence(rng.randint(20, 90)) for _ in range(60)] + [base, base, near] + ODD
    rows = [(i, t, "en", 1.5) for i, t in enumerate(texts)] + [(3, texts[3], "en", 2.5), (None, base, None, None)]
    # "score", "kept" and "offset" clash with result columns.
    return spark.createDataFrame(rows, "doc_id long, text string, score string, kept double").cache()


@pytest.fixture(scope="module")
def labelled(spark):
    rows = []
    for i in range(400):
        good, toxic = i % 4 != 0, i % 3 == 0
        text = sentence(60) if good else " ".join([rng.choice(VOCABULARY) + "&&&" for _ in range(60)])
        rows.append((i, text + (" you idiot" if toxic else " my friend"), int(good), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    return df.select("doc_id", "text"), df.select("doc_id", "quality", "toxic")


def words(text):
    return (text or "").encode().split()


def test_quality_rules(docs, labelled):
    trees = quality_rules.train_quality_trees(*labelled)
    out = quality_rules.quality_rules(docs, trees).collect()
    assert len(out) == docs.count()
    for r in out:
        w = words(r.text)
        runs = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        seen = {}
        for x in runs if len(w) < 1000 else []:
            seen[x] = seen.get(x, 0) + 1
        covered = {i + k for i, x in enumerate(runs) if seen.get(x, 0) > 1 for k in range(5)}
        assert r.n_words == len(w)
        assert r.n_repeat_words == (len(covered) if len(w) < 1000 else len(w))
        assert r.word_chars == sum(len(x.decode()) for x in w)
        assert r.base_failed == (len(w) < 10 or 100 * r.n_repeat_words > 20 * len(w))
    assert all(r.kept for r in out if r.doc_id is not None and r.doc_id < 60)


def test_pipeline_rules_learn_from_documents_that_are_gone(spark, labelled, tmp_path):
    import corpus_pipeline

    texts, labels = labelled
    texts.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    good = texts.join(labels.where("quality = 1"), "doc_id", "left_semi")
    missed = texts.where("doc_id = 0")  # bad, but within the hard limits
    left = corpus_pipeline.keep_regular_documents(spark, good.unionByName(missed), str(tmp_path))
    assert {r.doc_id for r in left.collect()} == {r.doc_id for r in good.collect()}


def test_trees_are_monotonic():
    import numpy as np

    g = np.random.default_rng(0)
    x = g.random((2000, 2))
    y = ((x[:, 0] + 0.3 * np.sin(9 * x[:, 0]) + 0.2 * g.random(2000)) < 0.6).astype(float)
    trees = quality_rules.fit_trees(x, y, np.array([-1, 0]))
    grid = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.5)])
    assert (np.diff(trees.probability(grid)) <= 1e-12).all()
    assert ((trees.probability(x) > 0.5) == y).mean() > 0.85


def test_classifiers_on_held_out_rows(docs, labelled):
    texts, labels = labelled
    train, test = labels.where("doc_id % 5 <> 0"), labels.where("doc_id % 5 = 0")
    quality = quality_classifier.classify_quality(texts, quality_classifier.train_quality_classifier(texts, train))
    assert quality.join(test, "doc_id").where("predicted <> quality").count() == 0
    model = toxicity.train_toxicity(texts, train)
    assert toxicity.score_toxicity(texts, model).join(test, "doc_id").where("predicted <> toxic").count() == 0
    for out in (quality_classifier.classify_quality(docs, quality_classifier.train_quality_classifier(texts, train)),
                toxicity.score_toxicity(docs, model)):
        assert out.where("score between 0 and 1").count() == docs.count()


def test_counterfactual_penalty_spares_group_names():
    import numpy as np

    # Group names occur mostly in toxic training texts; neutral mentions must not score as toxic.
    texts = [b"those muslim idiot people", b"muslim fool go away", b"christian neighbours sing", b"fine day today"] * 20
    y = np.array([1, 1, 0, 0] * 20)
    neutral = b"muslim neighbours sing"
    plain = toxicity.fit_toxicity(texts, y, counterfactual=0.0).score(neutral)
    assert toxicity.fit_toxicity(texts, y, counterfactual=100.0).score(neutral) < min(0.5, plain)


def test_swapping_group_names_hardly_moves_a_score():
    """Long names too, which could otherwise count through their stems; the texts are made up."""
    import numpy as np

    texts = [b"those immigrants idiot people", b"immigrants fool go away", b"refugees sing here", b"natives sing", b"fine day today"] * 20
    y = np.array([1, 1, 0, 0, 0] * 20)
    model = toxicity.fit_toxicity(texts, y, counterfactual=1000.0)
    for kind in toxicity.IDENTITY_TERMS:
        scores = [model.score(f"the {name} sing".encode()) for name in kind]
        assert max(scores) - min(scores) < 0.01
        assert all(model.score(f"those {name} idiot people".encode()) > 0.5 for name in kind)


def test_near_duplicates_match_brute_force(docs):
    out = near_duplicates.near_duplicates(docs, words_each=2).where("doc_id is not null").distinct().collect()
    sets = {}
    for r in docs.where("doc_id is not null").collect():
        w = (r.text or "").encode().lower().split()
        sets[r.doc_id] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set()
    root = {i: i for i in sets}
    for _ in range(3):
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                    root[a] = root[b] = min(root[a], root[b])
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in out} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_members_far_from_the_centre_of_a_group_are_compared(spark):
    # Copies of one text with some words replaced: many are linked only through each other.
    base = sentence(100).split()
    rows = []
    for i in range(300):
        w = list(base)
        for at in rng.sample(range(len(w)), rng.randint(0, 14)):
            w[at] = rng.choice(VOCABULARY[:40])
        rows.append((i, " ".join(w)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    test_near_duplicates_match_brute_force(df)


def test_repeated_passages_go_from_later_documents(spark):
    a, b = [sentence(30) for _ in range(4)], [sentence(30) for _ in range(4)]
    rows = [(1, "\n".join(a)), (2, "\n".join([b[0], a[2], a[3], b[1]])), (3, "\n".join([a[3], b[2]])),
            (4, "\n".join(a)), (5, None), (6, ""), (7, "\n".join([a[2], a[3], b[3], a[0], a[1]]))]
    out = {r.doc_id: r.text for r in line_dedup.drop_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {1: "\n".join(a), 2: f"{b[0]}\n{b[1]}", 3: f"{a[3]}\n{b[2]}", 4: "", 5: None, 6: "", 7: b[3]}


def test_repeated_passages_inside_lines_go(spark):
    passage, rest = sentence(60)[:-1].split(), [sentence(20)[:-1] for _ in range(6)]
    half, whole = " ".join(passage[:40]), " ".join(passage)
    rows = [(1, f"{rest[0]} {half} {rest[1]}"), (2, f"{rest[2]} {whole} {rest[3]}\nend"),
            (3, f"{rest[4]}\n{rest[5]}  {' '.join(passage[:30])}\n\n{' '.join(passage[30:])} {rest[0]}\n"),
            (4, f"{half} {rest[5]}")]
    out = {r.doc_id: (r.text, r.n_deleted_words) for r in line_dedup.drop_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {1: (rows[0][1], 0), 2: (rows[1][1], 0), 3: (f"{rest[4]}\n{rest[5]}\n{rest[0]}\n", 60), 4: (rows[3][1], 0)}


def test_repeated_passages_match_brute_force(spark):
    # Patchworks of a few long passages, cut at any word.
    pool = [[rng.choice(VOCABULARY) for _ in range(150)] for _ in range(6)]
    texts = []
    for _ in range(80):
        parts = []
        for _ in range(rng.randint(1, 5)):
            a = rng.randint(0, 110)
            parts += rng.choice(pool)[a:a + rng.randint(20, 90)] + [rng.choice(VOCABULARY)]
        texts.append(parts)
    want, seen = {}, set()
    for i, w in enumerate(texts):
        runs = [tuple(w[k:k + 50]) for k in range(len(w) - 49)]
        gone = {k + n for k, run in enumerate(runs) if run in seen for n in range(50)}
        want[i] = " ".join(x for k, x in enumerate(w) if k not in gone)
        seen.update(runs)
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_passages(df).collect()} == want


def test_words_of_many_texts_are_hashed_at_once():
    # Made up: all kinds of white space, bytes that are no text, long words and a text of several slices.
    texts = [b"", b"a b\ta\n\n b\r\x0b\x0cab ", b" \n", b"\0a a\0 a \xc2\xa0", b"x" * 40 + b" " + b"x" * 41, b"ab " * 150_000, b"ba"]
    hashes = line_dedup.word_hashes(texts)
    assert [len(h) for h in hashes] == [len(t.split()) for t in texts]
    pairs = {(w, h) for t, found in zip(texts, hashes) for w, h in zip(t.split(), found.tolist())}
    assert len(pairs) == len({w for w, _ in pairs}) == len({h for _, h in pairs})


def test_patience_alignment():
    pairs = line_dedup.patience_align([1, 2, 3, 4, 9, 5], [0, 2, 3, 7, 5, 1])
    assert pairs == [(1, 1), (2, 2), (5, 4)]


def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_encoder_keeps_one_vocabulary(monkeypatch):
    from tokenizers import Tokenizer

    definition, parsed = pre_tokens.read_definition(tokenizer()), []

    class Recorder:
        @staticmethod
        def from_str(text):
            parsed.append(len(text))
            return Tokenizer.from_str(text)

    monkeypatch.setattr("tokenizers.Tokenizer", Recorder)
    encoder = pre_tokens.PreTokenEncoder(definition, list, lambda parts: sum(parts, []))
    assert sum(parsed) < 1.1 * len(definition)
    whole = Tokenizer.from_str(definition)
    for text in filter(None, ODD):
        assert sum(encoder.values(text.encode()), []) == whole.encode(text, add_special_tokens=False).ids


def test_token_counts_and_packing_match_the_tokenizer(docs):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer())
    ids = {(r.doc_id, r.kept): whole.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}
    counted = {(r.doc_id, r.kept): r.n_tokens for r in token_counts.count_tokens(docs, tokenizer()).collect()}
    assert counted == {k: len(v) for k, v in ids.items()}

    once = docs.where("doc_id is not null and kept <> 2.5")
    pieces = packing.pack_documents(once, tokenizer(), window=256).collect()
    texts, places = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(texts.setdefault(p.doc_id, b"")) // 4
        texts[p.doc_id] += p.ids
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for r in once.collect():
        want = [*ids[r.doc_id, r.kept], 1]
        assert texts[r.doc_id] == b"".join(i.to_bytes(4, "little") for i in want)
    for sequence in places.values():
        at = 0
        for offset, length in sorted(sequence):
            assert offset == at
            at += length
        assert at <= 256


def test_sampled_segmentations_are_lossless_and_reproducible(docs):
    path = os.path.join(os.path.dirname(tokenizer()), "piece_bpe_32k.model")
    first = piece_sampling.sample_pieces(docs, path).collect()
    assert all(r.lossless for r in first) and len(first) == docs.count()
    again = piece_sampling.sample_pieces(docs.repartition(3), path).collect()
    key = lambda r: (str(r.doc_id), r.ids)
    assert sorted(first, key=key) == sorted(again, key=key)
    other = piece_sampling.sample_pieces(docs, path, seed=1).collect()
    assert sorted(first, key=key) != sorted(other, key=key)


def test_stored_ids_are_decoded(spark, docs):
    path = os.path.join(os.path.dirname(tokenizer()), "piece_bpe_32k.model")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "text").cache()
    pieces = piece_sampling.sample_pieces(texts, path, id_col="row")
    back = pieces.select(F.col("doc_id").alias("row"), piece_sampling.decode_pieces("ids", path).alias("decoded"))
    assert texts.join(back, "row").where("coalesce(text, '') <> decoded or decoded is null").collect() == []
    assert back.count() == texts.count()
    odd = spark.createDataFrame([(None,), ([],), ([None],)], "ids array<int>")
    assert [r[0] for r in odd.select(piece_sampling.decode_pieces("ids", path)).collect()] == [None, "", None]
    assert piece_sampling.sample_pieces(docs.limit(0), path).collect() == []


def test_segmentations_are_drawn_by_their_weight():
    from collections import Counter

    import numpy as np

    import sentencepiece

    with open(os.path.join(os.path.dirname(tokenizer()), "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    table, processor = piece_sampling.PieceTable(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    word, weights = b" there", {}

    def walk(at, ids, weight):
        if at == len(word):
            weights[ids] = weight
        for end in range(at + 1, len(word) + 1):
            piece = processor.piece_to_id(word[at:end].decode().replace(" ", "▁"))
            if piece != processor.unk_id():
                walk(end, (*ids, piece), weight / (2.0 - processor.get_score(piece)))

    walk(0, (), 1.0)
    n = 50_000
    ids, each = piece_sampling.Lattices(table).sample([word] * n, piece_sampling.mix(np.arange(n, dtype=np.uint64)))
    drawn = Counter(tuple(x.tolist()) for x in np.split(ids, np.cumsum(each)[:-1]))
    assert drawn.keys() <= weights.keys()
    for ids, weight in weights.items():
        assert drawn[ids] / n == pytest.approx(weight / sum(weights.values()), abs=0.01)


def test_language_scores(docs):
    import math

    training = docs.where("doc_id < 50")
    out = suffix_tree.score_language(docs, training, common_words=50).collect()
    counts = {}
    for r in training.collect():
        for w in [*(r.text or "").encode().lower().split(), None]:
            counts[w] = counts.get(w, 0) + 1
    n, v = sum(counts.values()), len(counts)
    want = {}
    for r in docs.collect():
        tokens = [*(r.text or "").encode().lower().split(), None]
        want[r.doc_id] = (len(tokens), sum(t in counts for t in tokens),
                          sum(math.log10((counts.get(t, 0) + 1) / (n + v + 1)) for t in tokens))
    for r in out:
        assert (r.n_tokens, r.n_known) == want[r.doc_id][:2] and r.train_tokens == n
        assert r.base_score == pytest.approx(want[r.doc_id][2]) and r.score < 0


def suffix_tree_scores(training, texts, min_gain=12.0, depth=5):
    """(scores, number of kept contexts) of a suffix tree built one byte at a time."""
    import math
    from collections import Counter, defaultdict

    def prepared(text):
        return b"\n" * depth + b" ".join((text or "").encode().lower().split()) + b"\n"

    following = defaultdict(Counter)
    for t in map(prepared, training):
        for i in range(depth, len(t)):
            for k in range(depth + 1):
                following[t[i - k:i]][t[i]] += 1
    kept = {b""}
    for c, f in following.items():
        if c:
            short, total = following[c[1:]], sum(f.values())
            if sum(n * math.log(n / total / (short[x] / short.total())) for x, n in f.items()) >= min_gain:
                kept |= {c[k:] for k in range(len(c))}

    def p(context, x):
        shorter = p(context[1:], x) if context else 1 / 256
        if context not in kept or not following[context]:
            return shorter
        f = following[context]
        return (f[x] + (len(f) + 1) * shorter) / (f.total() + len(f) + 1)

    return [math.fsum(math.log10(p(t[i - depth:i], t[i])) for i in range(depth, len(t))) for t in map(prepared, texts)], len(kept)


@pytest.mark.parametrize("common_grams", [1_000_000, 500, 0])
def test_suffix_tree_equals_a_plain_one(docs, common_grams):
    training = [r.text for r in docs.where("doc_id < 50").collect()]
    rows = docs.where("doc_id is not null and length(coalesce(text, '')) < 5000").dropDuplicates(["doc_id"]).orderBy("doc_id").collect()
    want, _ = suffix_tree_scores(training, [r.text for r in rows])
    got = {r.doc_id: r.score for r in suffix_tree.score_language(docs, docs.where("doc_id < 50"), common_grams=common_grams).collect()}
    assert [got[r.doc_id] for r in rows] == pytest.approx(want, rel=1e-5)


def test_every_context_that_diverges_is_kept(docs):
    sizes = []
    for end in (20, 50):
        part = docs.where(f"doc_id < {end}")
        counts = suffix_tree.corpus_counts(part.select(F.col("text").cast("binary").alias("text"))).checkpoint()
        sizes.append(suffix_tree.fit_suffix_tree(counts).contexts.count())
        assert sizes[-1] == suffix_tree_scores([r.text for r in part.collect()], [])[1]
    assert sizes[0] < sizes[1]


def test_grams_are_looked_up_with_few_shuffles(docs):
    counts = suffix_tree.corpus_counts(docs.select(F.col("text").cast("binary").alias("text"))).checkpoint()
    grams = counts.where("not is_word").select("key", "n").checkpoint()
    p = suffix_tree.fit_suffix_tree(counts).probabilities(grams)
    assert p._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 6
    assert p.count() == grams.count() and p.where("p > 0 and p < 1").count() == grams.count()


def test_empty_tables(spark, docs, labelled):
    none = docs.limit(0)
    trees = quality_rules.train_quality_trees(none, labelled[1])
    assert quality_rules.quality_rules(none, trees).count() == 0
    assert quality_classifier.classify_quality(none, quality_classifier.train_quality_classifier(none, labelled[1])).count() == 0
    assert toxicity.score_toxicity(none, toxicity.train_toxicity(none, labelled[1])).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert line_dedup.drop_repeated_passages(none).count() == 0
    assert suffix_tree.score_language(none, none).count() == 0
    assert packing.pack_documents(none, tokenizer()).count() == 0
    assert token_counts.count_tokens(none, tokenizer()).count() == 0
