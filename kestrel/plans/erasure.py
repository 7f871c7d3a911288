"""Erasure of deleted subscribers from the service tables.

A target folder holds one erasure. Its first step fixes which ids are erased; then each table is
written whole, without them, to ``<table>/<attempt>``. An attempt counts only once Spark has marked it
complete, so after a stop at any point the same call carries on: finished tables are kept, the one
that was being written is written again beside its incomplete attempt, and no file is ever removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans.subscribers import subscriber_changes_merge
from kestrel.streaming.sinks import complete_folders

ERASED_FROM = ["subscribers", "subscriber_changes", "usage_records", "campaign_contacts", "support_tickets"]


def erased_ids(subscribers: DataFrame, changes: DataFrame) -> DataFrame:
    """Subscribers that were deleted and are not in the current subscriber table."""
    deleted = changes.where("op = 'D'").select("subscriber_id").distinct()
    return deleted.join(subscriber_changes_merge(subscribers, changes), "subscriber_id", "left_anti")


def marked_rows(table: DataFrame, ids: DataFrame) -> DataFrame:
    """``table`` with ``_erase`` (the row must go) and ``_blank`` (its other party must).

    Rows without a subscriber stay. ``ids`` has no id twice, so no row is repeated.
    """
    def mark(df: DataFrame, column: str, name: str) -> DataFrame:
        known = ids.select(F.col("subscriber_id").alias("_id"), F.lit(True).alias("_known"))
        return df.join(known, F.col(column) == F.col("_id"), "left").withColumn(
            name, F.coalesce("_known", F.lit(False))).drop("_id", "_known")

    marked = mark(table, "subscriber_id", "_erase")
    if "other_party_id" not in table.columns:
        return marked.withColumn("_blank", F.lit(False))
    marked = mark(marked, "other_party_id", "_blank")
    return marked.withColumn("_blank", F.col("_blank") & ~F.col("_erase"))


def without_erased(table: DataFrame, ids: DataFrame) -> DataFrame:
    """``table`` as it must be stored from now on."""
    kept = marked_rows(table, ids).where("not _erase")
    if "other_party_id" in table.columns:
        kept = kept.withColumn("other_party_id", F.when(~F.col("_blank"), F.col("other_party_id")))
    return kept.select(*table.columns)


def erasure_report(tables: Mapping[str, DataFrame], ids: DataFrame) -> DataFrame:
    """Rows, deleted rows and rows with a blanked other party, per table."""
    def report(name: str) -> DataFrame:
        marked = marked_rows(tables[name], ids)
        return marked.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("_erase").alias("n_deleted"),
                          F.count_if("_blank").alias("n_blanked")).select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, [report(name) for name in ERASED_FROM])


def _written_once(spark: SparkSession, folder: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table in ``folder``, which is made and written first unless a complete attempt is there."""
    done = complete_folders(spark, folder)
    if not done:
        done = [f"{folder}/{uuid.uuid4().hex}"]
        make().write.parquet(done[0])
    return spark.read.parquet(min(done))


def erase_subscribers(tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write the five tables without deleted subscribers to ``folder`` and report what was removed.

    Raises an error if an erased id is still in a written table or rows are missing. Call it again with
    the same folder and tables after a stop. :func:`erased_table` reads the results.
    """
    spark = tables["subscribers"].sparkSession
    ids = _written_once(spark, f"{folder}/erased_ids", lambda: erased_ids(tables["subscribers"], tables["subscriber_changes"]))
    for name in ERASED_FROM:
        _written_once(spark, f"{folder}/{name}", lambda name=name: without_erased(tables[name], ids))
    report = _written_once(spark, f"{folder}/report", lambda: erasure_report(tables, ids).coalesce(1))

    expected = {r.table_name: r.n_rows - r.n_deleted for r in report.collect()}
    for name in ERASED_FROM:
        left = marked_rows(erased_table(spark, folder, name), ids).agg(
            F.count(F.lit(1)), F.count_if(F.col("_erase") | F.col("_blank"))).first()
        if tuple(left) != (expected[name], 0):
            raise RuntimeError(f"{name}: {left[0]} rows instead of {expected[name]}, {left[1]} with an erased id")
    return report


def erased_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table that :func:`erase_subscribers` wrote."""
    return spark.read.parquet(min(complete_folders(spark, f"{folder}/{name}")))


SUBSCRIBER_ERASURE_SQL = """
WITH erased AS (
  SELECT subscriber_id FROM subscriber_changes GROUP BY 1
  HAVING max((changed_ts, change_id)) FILTER (op = 'D') IS NOT NULL
     AND (max((changed_ts, change_id)) FILTER (op = 'I') IS NULL
          OR max((changed_ts, change_id)) FILTER (op = 'I') < max((changed_ts, change_id)) FILTER (op = 'D'))
), marked AS (
  SELECT 'subscribers' AS table_name, subscriber_id, NULL::BIGINT AS other FROM subscribers
  UNION ALL SELECT 'subscriber_changes', subscriber_id, NULL FROM subscriber_changes
  UNION ALL SELECT 'usage_records', subscriber_id, other_party_id FROM usage_records
  UNION ALL SELECT 'campaign_contacts', subscriber_id, NULL FROM campaign_contacts
  UNION ALL SELECT 'support_tickets', subscriber_id, NULL FROM support_tickets
)
SELECT table_name, count(*) AS n_rows, count(a.subscriber_id) AS n_deleted,
       count(b.subscriber_id) FILTER (a.subscriber_id IS NULL) AS n_blanked
FROM marked LEFT JOIN erased a ON a.subscriber_id = marked.subscriber_id
LEFT JOIN erased b ON b.subscriber_id = other
GROUP BY table_name
"""
