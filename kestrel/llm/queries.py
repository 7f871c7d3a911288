"""The corpus operators bound to a folder of tables (``documents``, ``labels``, ``embeddings``).

Each function takes a session and the folder and returns one row per document, vector or piece.
Tokenizer files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import line_dedup, near_duplicates, packing, piece_sampling, quality_classifier, quality_rules
from kestrel.llm import source_divergence, suffix_tree, token_counts, toxicity, vector_join


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A stable fold number of each document, to keep labelled or held-out documents apart."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics, hard limits and the boosted trees' verdict for every document."""
    docs = _table(spark, base, "documents")
    trees = quality_rules.train_quality_trees(docs, _table(spark, base, "labels"))
    return quality_rules.quality_rules(docs.select("doc_id", "text"), trees).drop("text")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the documents is held out from the fit."""
    docs = _table(spark, base, "documents")
    model = toxicity.train_toxicity(docs, _table(spark, base, "labels").where(_fold(5) != 0))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def document_quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document; a third of the documents is held out from the fit."""
    docs = _table(spark, base, "documents")
    model = quality_classifier.train_quality_classifier(docs, _table(spark, base, "labels").where(_fold(3) != 1))
    scored = quality_classifier.classify_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    docs = _table(spark, base, "documents")
    pieces = packing.token_pieces(docs, _tokenizer("word_bpe_49k.json"))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), docs.count())


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose word pairs agree to 80 percent or more."""
    return near_duplicates.near_duplicates(_table(spark, base, "documents"), words_each=2)


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, _tokenizer("word_bpe_49k.json")).drop("text")


def document_language_scores(spark: SparkSession, base: str) -> DataFrame:
    """Language-model scores of every document; a seventh of the documents is held out from the fit."""
    docs = _table(spark, base, "documents")
    scored = suffix_tree.score_language(docs, docs.where(_fold(7) != 2))
    return scored.withColumn("held_out", _fold(7) == 2)


def similar_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Number of near-equal embeddings with the same label, and their groups."""
    return vector_join.similar_vectors(_table(spark, base, "embeddings"))


def sampled_segmentations(spark: SparkSession, base: str) -> DataFrame:
    """One sampled, reproducible and lossless segmentation of every document."""
    return piece_sampling.sample_pieces(_table(spark, base, "documents"), _tokenizer("piece_bpe_32k.model"))


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text without the passages that an earlier document already has."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_passages(docs)


def diverging_sources(spark: SparkSession, base: str) -> DataFrame:
    """How far the sources of each language lie apart, and the words that set each one apart."""
    return source_divergence.source_divergence(_table(spark, base, "documents"))
