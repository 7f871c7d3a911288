"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, documents, folder of tables) and returns the
next documents; the last returns the packed pieces. ``run`` writes every stage's result as Parquet
in the shared checkpoint folder and reads it back, so that a lost executor never repeats an earlier
stage. Labels come from the folder's ``labels`` table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kestrel.llm import line_dedup, near_duplicates, packing, quality_classifier, quality_rules
from kestrel.operators.graph import reshuffled
from kestrel.session import work_dir


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality_classifier.train_quality_classifier(docs, _table(spark, sf_dir, "labels"))
    return quality_classifier.classify_quality(docs, model).where("predicted = 1").select(*docs.columns)


def keep_regular_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail the quality rules.

    The rules are learned from the original documents, as ``docs`` may hold hardly any bad ones.
    """
    trees = quality_rules.train_quality_trees(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))
    return quality_rules.quality_rules(docs, trees).where("kept").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that an earlier document has; a document left without text goes."""
    cleaned = line_dedup.drop_repeated_passages(docs)
    return cleaned.where("n_deleted_words = 0 or trim(text) <> ''").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    groups = near_duplicates.near_duplicates(docs)
    extra = groups.where("not kept").select(reshuffled("doc_id")).distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into windows of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Python workers still hold memory from the earlier stages, so the token cache is kept small.
    return packing.pack_documents(docs, tokenizer, cached_words=100_000)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("quality rules", keep_regular_documents),
    ("repeated passages", remove_repeated_passages),
    ("near-duplicates", keep_one_of_each_group),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = _table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
