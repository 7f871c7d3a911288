"""How the sources of each language differ in the words they use.

Only terms that enough documents of a language share are compared, and most distinct terms of a
corpus (identifiers, typing errors, numbers in words) are not among them. Counting every term to find
that out would shuffle them all. Instead term prefixes are refined level by level: prefixes of eight
bytes are counted first, those in too few documents are discarded with everything that starts with
them, and only the rest is extended to 16, 32 and more bytes, until every prefix left is a whole term.

The prefixes that survive a level reach the next scan as a bit map whose size has a fixed bound. Two
prefixes may share a bit, which only lets one of them be counted once more: the counts themselves are
exact. A document lies in one task, so its distinct prefixes add up without any list of documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.texts import broadcast_if_small
from kestrel.operators.ranking import top_per_group
from kestrel.session import checkpoint_root

FIRST_BYTES = 8  # each level doubles the length of the prefixes
LARGEST_MAP = 27  # the bit map holds at most 2^27 bits (16 MB)
PORTION = 16 << 20  # bytes of text that are cut into terms at once
SCALE = 1_000_000_000

_FOLD = np.arange(256, dtype=np.uint8)  # A-Z as a-z; other ASCII characters separate terms
_FOLD[:128] = [ord(chr(i).lower()) if chr(i).isalpha() else 0 for i in range(128)]


class Terms:
    """The terms of some texts: ``words`` (distinct), and ``word`` and ``doc`` of every occurrence."""

    def __init__(self, texts: pa.Array):
        bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = _FOLD[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]]
        bounds = bounds - bounds[0]
        inside = data != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        starts = bounds[:-1][np.diff(bounds) > 0]  # a term never runs on into the next text
        first[starts] = inside[starts]
        self.doc = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(np.flatnonzero(first), bounds)))
        kept = data[inside]
        offsets = np.append(np.flatnonzero(first[inside]), len(kept)).astype(np.int32)
        all_terms = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(kept)])
        coded = all_terms.dictionary_encode()
        self.words, self.word = coded.dictionary, coded.indices.to_numpy()


class BitMap:
    """Which prefixes of a language survived a level; a few others may share their bits."""

    def __init__(self, prefixes: DataFrame):
        """From (lang, term) rows. The map's size follows their number up to the fixed bound."""
        bits = min(LARGEST_MAP, max(15, (16 * prefixes.count()).bit_length()))
        self.mask, self.table = (1 << bits) - 1, np.zeros(1 << (bits - 3), np.uint8)
        slot = F.crc32(F.concat(F.col("lang"), F.lit(b"\0"), "term")).bitwiseAND(self.mask) + 1  # bucket 1 starts at 1
        chunks = prefixes.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("number")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("chunk"))
        for number, chunk in chunks.collect():
            self.table[(number - 1) * len(chunk):number * len(chunk)] = np.frombuffer(chunk, np.uint8)

    def test(self, lang: bytes, prefixes: pa.Array) -> np.ndarray:
        seed = zlib.crc32(lang + b"\0")
        slots = np.fromiter((zlib.crc32(p, seed) for p in prefixes.to_pylist()), np.int64, len(prefixes)) & self.mask
        return (self.table[slots >> 3] >> (slots & 7) & 1).astype(bool)


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, pa.RecordBatch]]:
    """Each batch's rows by language, in portions of bounded text."""
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            rows = batch.filter(pc.equal(langs.indices, code))
            volume = np.cumsum(pc.binary_length(rows["text"]).to_numpy(), dtype=np.int64) // PORTION
            cuts = [0, *(np.flatnonzero(np.diff(volume)) + 1).tolist(), len(volume)]
            for start, end in zip(cuts, cuts[1:]):
                yield lang, rows.slice(start, end - start)


def _rows(lang: bytes, names: list[str], columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(columns[0]), pa.binary()), *columns], names=["lang", *names])


def _count_prefixes(length: int, before: int, survivors: BitMap | None) -> Callable:
    """Counts the documents of every whole term of up to ``length`` bytes and of every longer term's prefix.

    Terms of up to ``before`` bytes are done, and longer ones only count if their prefix survived.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, rows in _by_language(batches):
            terms = Terms(rows["text"])
            size = pc.binary_length(terms.words).to_numpy()
            chosen = np.flatnonzero(size > before)
            if survivors:
                chosen = chosen[survivors.test(lang, pc.binary_slice(terms.words.take(pa.array(chosen)), 0, before))]
            prefixes = pc.binary_slice(terms.words.take(pa.array(chosen)), 0, length).dictionary_encode()
            item = np.full(len(size), -1, np.int64)
            item[chosen] = 2 * prefixes.indices.to_numpy().astype(np.int64) + (size[chosen] > length)
            found = item[terms.word]
            width = 2 * len(prefixes.dictionary) + 1
            once = np.unique((terms.doc * width + found)[found >= 0]) % width
            items, docs = np.unique(once, return_counts=True)
            yield _rows(lang, ["term", "open", "docs"], [
                prefixes.dictionary.take(pa.array(items // 2)), pa.array(items % 2 == 1), pa.array(docs)])
    return count


def shared_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """(lang, term), both binary, of the terms in at least ``min_docs`` documents of a language."""
    kept, survivors, before, length = None, None, 0, FIRST_BYTES
    while kept is None or survivors:
        counts = docs.select("lang", "text").mapInArrow(
            _count_prefixes(length, before, survivors), "lang binary, term binary, open boolean, docs bigint")
        counts = counts.groupBy("lang", "term", "open").agg(F.sum("docs").alias("docs")).where(
            F.col("docs") >= min_docs).checkpoint()
        whole, longer = counts.where("not open").select("lang", "term"), counts.where("open")
        kept = kept.unionByName(whole) if kept else whole
        survivors = None if longer.isEmpty() else BitMap(longer)
        before, length = length, 2 * length
    return kept


def _count_terms(wanted: BitMap) -> Callable:
    """Counts the occurrences of terms in each source."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, rows in _by_language(batches):
            terms = Terms(rows["text"])
            sources = rows["source"].dictionary_encode()
            wide = len(terms.words) + 1
            use = wanted.test(lang, terms.words)[terms.word]
            source = sources.indices.to_numpy().astype(np.int64)[terms.doc[use]]
            pairs, n = np.unique(source * wide + terms.word[use], return_counts=True)
            yield _rows(lang, ["source", "term", "n"], [
                sources.dictionary.take(pa.array(pairs // wide)), terms.words.take(pa.array(pairs % wide)), pa.array(n)])
    return count


def _share(n: str | Column, total: str, terms: str) -> Column:
    """1 + the smoothed share of ``n`` in ``total`` in billionths, rounded down; exact for any count."""
    n = F.col(n) if isinstance(n, str) else n
    return F.call_function("div", (n + 1).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)"),
                           (F.col(total) + F.col(terms)).cast("decimal(19,0)")) + 1


def _gap(p: str, q: str) -> Column:
    """(p - q)^2 / q, rounded down."""
    return F.call_function("div", (F.col(p) - F.col(q)) * (F.col(p) - F.col(q)), F.col(q))


def _both_ways(pairs: DataFrame, forth: Column, back: Column) -> DataFrame:
    """Sums of ``forth`` for (source, other) and of ``back`` for (other, source)."""
    sums = pairs.groupBy("lang", "source", "other").agg(F.sum(forth).alias("forth"), F.sum(back).alias("back"))
    return sums.select("lang", F.explode(F.array(
        F.struct("source", F.col("other").alias("item"), F.col("forth").alias("value")),
        F.struct(F.col("other").alias("source"), F.col("source").alias("item"), F.col("back").alias("value")))).alias("v")
    ).select("lang", "v.*")


def source_divergence(docs: DataFrame, min_docs: int = 3, top: int = 200, lang_col: str = "lang",
                      source_col: str = "source", text_col: str = "text") -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Terms are runs of letters and non-ASCII characters, with A-Z in lower case. Terms in at least
    ``min_docs`` documents of the language are compared by their smoothed shares, in billionths.
    Part ``pair`` holds the distance from every other source of the language, a chi-square sum over
    all kept terms. Part ``term`` holds the ``top`` terms that the source uses more than its language.

    Null languages, sources and texts count as empty strings. Every row is a document, repeated rows
    too. A source without terms still has its pairs; if a language keeps no terms, they are 0.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).cast("binary").alias(a)
                         for c, a in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    kept = shared_terms(docs, min_docs)
    counts = docs.mapInArrow(_count_terms(BitMap(kept)), "lang binary, source binary, term binary, n bigint")
    # One shuffle by term serves the sums and the exact filter.
    counts = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))
    counts = counts.join(kept, ["lang", "term"], "left_semi").checkpoint()

    # Every source with its number of occurrences, its language's, and the share of a term it lacks.
    sources = docs.select("lang", "source").distinct().join(
        counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(
        kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left").na.fill(0)
    of_lang = sources.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    sources = sources.join(of_lang, "lang").withColumn(
        "rest", F.when(F.col("terms") > 0, _share(F.lit(0), "total", "terms"))).checkpoint()
    shares = counts.join(broadcast_if_small(sources), ["lang", "source"]).withColumn("p", _share("n", "total", "terms"))
    shares = shares.select("lang", "term", "source", "n", "p", "rest", "lang_total", "terms").checkpoint()

    # All terms at the shares of missing ones, corrected for terms that one or both sources have.
    others = sources.select("lang", F.col("source").alias("other"), F.col("rest").alias("other_rest"))
    lacking = _gap("rest", "other_rest")
    base = sources.join(others, "lang").where("source <> other").select(
        "lang", "source", F.col("other").alias("item"), F.coalesce(F.col("terms") * lacking, F.lit(0)).alias("value"))
    alike = shares.groupBy("lang", "source", "p", "rest").agg(F.count(F.lit(1)).alias("times"))
    one = _both_ways(alike.join(broadcast_if_small(others), "lang").where("source <> other"),
                     F.col("times") * (_gap("p", "other_rest") - lacking),
                     F.col("times") * (_gap("other_rest", "p") - _gap("other_rest", "rest")))
    second = shares.select("lang", "term", F.col("source").alias("other"), F.col("p").alias("other_p"), F.col("rest").alias("other_rest"))
    both = _both_ways(shares.join(second, ["lang", "term"]).where("source < other"),
                      _gap("p", "other_p") - _gap("p", "other_rest") - _gap("rest", "other_p") + lacking,
                      _gap("other_p", "p") - _gap("other_rest", "p") - _gap("other_p", "rest") + _gap("other_rest", "rest"))
    pairs = base.unionByName(one).unionByName(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    order = [F.col("value").desc(), F.col("item")]
    pairs = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)))

    in_lang = shares.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    typical = shares.join(in_lang, ["lang", "term"]).withColumn("q", _share("lang_n", "lang_total", "terms")).where("p > q")
    typical = top_per_group(typical.select("lang", "source", F.col("term").alias("item"), _gap("p", "q").alias("value")),
                            ["lang", "source"], order, top, "rank")
    parts = pairs.withColumn("part", F.lit("pair")).unionByName(typical.withColumn("part", F.lit("term")))
    return parts.select(*[F.col(c).cast("string").alias(c) for c in ("lang", "source", "part", "item")], "value", "rank")
