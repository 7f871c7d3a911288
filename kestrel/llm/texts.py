"""Helpers shared by the text operators: Arrow functions over whole texts, labelled samples.

Texts travel to Python as UTF-8 bytes, so no string objects are made for them. ``bytes.split()``
cuts at exactly the six ASCII white-space characters (space and 0x09-0x0D) and ``bytes.lower()``
lower-cases exactly A-Z, which is the word definition all operators here share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType


def text_function(make: Callable[[], Callable[[bytes], tuple]], schema: str) -> Callable[[str | Column], Column]:
    """A column function that computes a struct from each text.

    ``make`` runs once per task and returns the function that maps a text's bytes to the struct's
    fields; a null text is passed as ``b""``. The function is marked non-deterministic only so that
    the optimizer never evaluates it twice when a later filter uses its result.
    """

    def column(text: str | Column) -> Column:
        fields = StructType.fromDDL(schema)
        kind = to_arrow_type(fields)

        @F.arrow_udf(fields)
        def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            one = make()
            for batch in batches:
                rows = [one(x.as_py() or b"") for x in batch]
                columns = zip(*rows) if rows else [[] for _ in kind]
                yield pa.StructArray.from_arrays(
                    [pa.array(c, type=f.type) for c, f in zip(columns, kind)], fields=list(kind)
                )

        value = F.col(text) if isinstance(text, str) else text
        return compute.asNondeterministic()(value.cast("binary"))

    return column


def with_fields(df: DataFrame, struct: Column, names: Sequence[str]) -> DataFrame:
    """Add the struct's fields as columns; existing columns of these names are replaced."""
    lower = {n.lower() for n in names}
    keep = [F.col(f"`{c}`") for c in df.columns if c.lower() not in lower]
    inner = df.select(*keep, struct.alias("_computed"))
    return inner.select(*keep, *[F.col(f"_computed.{n}").alias(n) for n in names])


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, max_rows: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(text, target) of at most ``max_rows`` labelled documents, chosen by a hash of the id.

    Only the chosen ids are broadcast, so that side never holds more than ``max_rows`` rows.
    Rows with a null id or label are not used.
    """
    chosen = (
        labels.select(F.col(id_col).alias("_id"), F.col(target).cast("int").alias("_target"))
        .where("_id is not null and _target is not null")
        .orderBy(F.xxhash64("_id"), "_id", "_target")
        .limit(max_rows)
    )
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "_id").select("text", F.col("_target").alias("target"))


def broadcast_if_small(df: DataFrame, max_bytes: int = 32 << 20) -> DataFrame:
    """``df``, marked for a broadcast join if its measured size is within ``max_bytes``.

    Reads ``df`` once, so pass a checkpointed table. Larger tables are joined by a shuffle.
    """
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if f.dataType.simpleString() in ("string", "binary")]
    maps = [16 * F.greatest(F.size(f.name), F.lit(0)) for f in df.schema if f.dataType.typeName() == "map"]
    row = sum(texts + maps, F.lit(16 * len(df.columns))).cast("bigint")
    return F.broadcast(df) if (df.agg(F.sum(row)).first()[0] or 0) <= max_bytes else df


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))


def fit_sigmoid(margin: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """(a, b) of P(y = 1) = sigmoid(a * margin + b), by Newton steps on smoothed targets."""
    pos, neg = float((y == 1).sum()), float((y == 0).sum())
    t = np.where(y == 1, (pos + 1) / (pos + 2), 1 / (neg + 2))
    a, b = 1.0, 0.0
    for _ in range(steps):
        p = sigmoid(a * margin + b)
        g, h = p - t, p * (1 - p) + 1e-9
        grad = np.array([(g * margin).sum(), g.sum()]) + np.array([1e-3 * (a - 1), 0])
        hess = np.array([[(h * margin**2).sum() + 1e-3, (h * margin).sum()], [(h * margin).sum(), h.sum()]])
        step = np.linalg.solve(hess + 1e-9 * np.eye(2), grad)
        a, b = a - float(np.clip(step[0], -2, 2)), b - float(np.clip(step[1], -2, 2))
        if abs(step).max() < 1e-8:
            break
    return a, b
