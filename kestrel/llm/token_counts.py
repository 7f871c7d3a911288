"""Token counts of whole texts without shuffling a single pre-token.

A text's count is the sum over its words, and a word's the sum over its pre-tokens. Their lengths come from two tiers: a compact table of
frequent words, built once and broadcast, and a cache in every Python worker for the others,
which the tokenizer encodes when they first appear.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.texts import text_function, with_fields
from kestrel.llm.pre_tokens import PreTokenEncoder, read_definition, worker_encoder


def frequent_lengths(docs: DataFrame, definition: str, text_col: str = "text", n_rows: int = 2000,
                     n_words: int = 50_000) -> dict[bytes, int]:
    """Token counts of at most ``n_words`` words seen more than once in the first ``n_rows`` texts
    found. The choice decides only what the broadcast tier answers, never a result."""
    counts: Counter = Counter()
    for text in docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).cast("binary")).limit(n_rows).toArrow()[0]:
        counts.update(text.as_py().split())
    common = [w for w, n in counts.most_common(n_words) if n > 1]
    encoder = PreTokenEncoder(definition, len, sum)
    if encoder.split is None:
        return {}
    encoder.learn(set(common))
    return {w: encoder.words[w] for w in common}


def count_tokens(docs: DataFrame, tokenizer_path: str, text_col: str = "text", limit: int = 2048) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every row.

    Counts equal ``Tokenizer.encode(text, add_special_tokens=False)`` on the whole text. Null and
    empty texts have none. Other columns pass through; columns named like a result are replaced.
    """
    spark: SparkSession = docs.sparkSession
    definition = read_definition(tokenizer_path)
    shared = spark.sparkContext.broadcast((definition, frequent_lengths(docs, definition, text_col)))

    def counter():
        values = worker_encoder("lengths", shared.value[0], len, sum, shared.value[1]).values
        return lambda text: (len(text), sum(values(text)))

    names = ["n_bytes", "n_tokens"]
    counted = with_fields(docs, text_function(counter, "n_bytes bigint, n_tokens bigint")(text_col), names)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
