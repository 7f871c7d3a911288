"""Near-duplicate documents by MinHash.

A document is the set of its word shingles. Documents with equal sets form one class at once, so
thousands of copies cost as much as one. Every class gets a signature of universal-hash minima;
classes that agree on a whole band of it are candidates, and a link is confirmed on the full sets.
Connected components come from alternating large-star and small-star steps.

A band that many classes share is not expanded into all pairs. Every class is compared with the most
central class of each of its bands, its lead, which joins nearly all true members of a group. Two
classes that are not both linked to their lead are compared only if they differ from it in common:
with D(x) for the shingles that only one of x and the lead has, the shingles that only one of x and y
has are those in only one of D(x) and D(y), so a link needs a known overlap of D(x) and D(y). With
both ordered from rare to frequent, the first common shingle must leave room for that overlap.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.texts import text_function
from kestrel.operators.graph import reshuffled, star_components
from kestrel.session import checkpoint_root

BANDS, ROWS = 25, 5  # a pair with similarity 0.8 shares no band with probability 5e-5

_random = np.random.default_rng(20_240_229)
_FACTOR = _random.integers(0, 2**63, (BANDS * ROWS, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _random.integers(0, 2**63, (BANDS * ROWS, 1), np.uint64)
_MIX = _random.integers(0, 2**63, ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes, words_each: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles; A-Z count as a-z.

    A text with fewer words is one shingle of all its words; a text without words has none.
    """
    words = text.lower().split()
    if len(words) <= words_each:
        joined = [b" ".join(words)] if words else []
    else:
        joined = map(b" ".join, zip(*(words[k:] for k in range(words_each))))
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, joined), np.uint64))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of the signature."""
    minima = np.full((BANDS * ROWS, 1), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 512):
        part = (shingles[None, i:i + 512] * _FACTOR + _SHIFT).min(axis=1, keepdims=True)
        np.minimum(minima, part, out=minima)
    keys = ((minima.reshape(BANDS, ROWS) >> np.uint64(20)) * _MIX).sum(axis=1, dtype=np.uint64)
    return (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + np.arange(BANDS, dtype=np.uint64)


def _fingerprint(words_each: int):
    def one(text: bytes) -> tuple:
        s = shingle_set(text, words_each)
        if not len(s):
            return 0, None, None
        return len(s), xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63, band_keys(s).view(np.int64)
    return one


def _shingles(words_each: int):
    return lambda text: (shingle_set(text, words_each).view(np.int64),)


def _similar(shared: Column, threshold_percent: int) -> Column:
    return 100 * shared >= threshold_percent * (F.col("n_a") + F.col("n_b") - shared)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_each: int = 5,
                    threshold_percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents whose shingle sets have at least ``threshold_percent`` of their union in common are
    linked. ``component_id`` is the smallest id reachable by links and ``kept`` marks the document
    that has it. Null, empty and blank texts have no shingles and are linked with nothing. Rows
    that repeat an id with equal texts get equal results. A row with a null id is never kept when it
    has copies with an id. Two different sets are taken for equal with probability 2^-64 a pair.
    """
    checkpoint_root(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    fingerprint = text_function(lambda: _fingerprint(words_each), "n int, class bigint, bands array<bigint>")
    rows = source.select("doc_id", fingerprint("text").alias("f")).select("doc_id", "f.*").checkpoint()

    # One member per class carries the bands; copies were reduced map-side.
    classes = rows.where("n > 0").groupBy("class").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
    members = classes.select("class", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select(reshuffled("band"), "size")
    members = members.join(shared, "band").checkpoint()
    central = members.groupBy("class").agg(F.sum("size").alias("weight")).select(reshuffled("class"), "weight")
    members = members.join(central, "class").select("band", "class", "weight").checkpoint()

    # The full sets of the candidates only.
    wanted = members.select("class").distinct()
    ids = classes.select("class", "first_id").join(wanted, "class").select("class", F.col("first_id").alias("doc_id"))
    shingles = text_function(lambda: _shingles(words_each), "s array<bigint>")
    sets = (source.where("doc_id is not null").join(ids, "doc_id").select("class", shingles("text").alias("f"))
            .select("class", "f.s", F.size("f.s").alias("n")).checkpoint())

    def with_sets(pairs: DataFrame) -> DataFrame:
        a = sets.select(F.col("class").alias("a"), F.col("s").alias("s_a"), F.col("n").alias("n_a"))
        b = sets.select(F.col("class").alias("b"), F.col("s").alias("s_b"), F.col("n").alias("n_b"))
        return pairs.join(a, "a").join(b, "b")

    linked = _similar(F.size(F.array_intersect("s_a", "s_b")), threshold_percent)
    lead = members.groupBy("band").agg(F.max(F.struct("weight", "class")).alias("lead")).select(
        reshuffled("band"), F.col("lead.class").alias("b"))
    first = with_sets(members.join(lead, "band").where("class <> b").select(F.col("class").alias("a"), "b").distinct()).select(
        "a", "b", linked.alias("linked")).checkpoint()

    # Leads with several classes of which some are not linked: what each class has in D.
    mixed = first.groupBy("b").agg(F.count(F.lit(1)).alias("size"), F.min("linked").alias("all")).where("size > 1 and not all")
    apart = with_sets(first.join(mixed.select(reshuffled("b")), "b")).select(
        "a", "b", "linked", F.col("n_a").alias("n"),
        F.concat(F.array_except("s_a", "s_b"), F.array_except("s_b", "s_a")).alias("d")).checkpoint()
    each = apart.select("a", "b", "linked", "n", F.size("d").alias("size"), F.explode("d").alias("shingle")).withColumn(
        "item", F.xxhash64("b", "shingle")).drop("shingle")
    common = each.groupBy("item").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select(reshuffled("item"), "times")
    place = F.row_number().over(Window.partitionBy("a", "b").orderBy(F.col("times").asc_nulls_first(), "item")) - 1
    rare = each.join(common, "item", "left").withColumn("place", place).where(
        F.col("times").isNotNull() & (threshold_percent * F.col("place") <= (100 - threshold_percent) * F.col("n"))
    ).drop("b", "times").checkpoint()

    x, y = (rare.select("item", *[F.col(c).alias(f"{c}_{side}") for c in ("a", "linked", "n", "size", "place")]) for side in "xy")
    room = F.least(F.col("size_x") - F.col("place_x"), F.col("size_y") - F.col("place_y"))
    needed = (100 + threshold_percent) * (F.col("size_x") + F.col("size_y")) - (100 - threshold_percent) * (F.col("n_x") + F.col("n_y"))
    rest = x.where("not linked_x").join(y, "item").where(
        (F.col("a_x") != F.col("a_y")) & (F.col("linked_y") | (F.col("a_x") > F.col("a_y")))
        & (2 * (100 + threshold_percent) * room >= needed)
    ).select(F.greatest("a_x", "a_y").alias("a"), F.least("a_x", "a_y").alias("b")).distinct()
    roots = star_components(first.where("linked").select("a", "b").unionByName(with_sets(rest).where(linked).select("a", "b")))

    grouped = classes.select("class", "first_id").join(roots.withColumnRenamed("node", "class"), "class", "left").select(
        "class", "first_id", F.coalesce("root", "class").alias("root")).checkpoint()
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id")).select(reshuffled("root"), "component_id")
    of_class = grouped.join(smallest, "root").select("class", "component_id")
    return rows.join(of_class, "class", "left").select(
        "doc_id", F.col("n").cast("bigint").alias("n_shingles"),
        F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
