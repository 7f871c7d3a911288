"""Idempotent sinks for Structured Streaming micro-batches.

``foreachBatch`` may run a batch again after a failure. Each batch is therefore written to its
own ``batch_id=N`` partition with ``overwrite`` of exactly that partition, so a replay replaces
what the failed attempt wrote instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def batch_partition_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes every batch to ``path/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (a sink is created by its first batch)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The row of the highest batch for every key, from an update-mode batch-partitioned sink."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, batch_id BIGINT").parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", "batch_id")


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders in ``path`` whose write Spark has marked as complete."""
    if not path_exists(spark, path):
        return []
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    names = [f.getPath().getName() for f in found if f.isDirectory()]
    return [f"{path}/{name}" for name in names if path_exists(spark, f"{path}/{name}/_SUCCESS")]
