"""Data-quality jobs over the service tables: column profiles and key integrity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.sources.tables import SCHEMAS, SERVICE_TABLES

# (child table, child column, parent table, parent column) reference checks.
REFERENCE_CHECKS = [
    ("usage_records", "subscriber_id", "subscribers", "subscriber_id"),
    ("usage_records", "other_party_id", "subscribers", "subscriber_id"),
    ("invoices", "subscriber_id", "subscribers", "subscriber_id"),
    ("campaign_contacts", "subscriber_id", "subscribers", "subscriber_id"),
    ("support_tickets", "subscriber_id", "subscribers", "subscriber_id"),
    ("subscriber_changes", "subscriber_id", "subscribers", "subscriber_id"),
    ("usage_records", "cell_id", "cells", "cell_id"),
    ("subscribers", "tariff_code", "tariffs", "tariff_code"),
]


# First (key) column of each service table, checked for duplicates.
SERVICE_KEYS = [
    ("tariffs", "tariff_code"),
    ("cells", "cell_id"),
    ("subscribers", "subscriber_id"),
    ("subscriber_changes", "change_id"),
    ("usage_records", "record_id"),
    ("invoices", "invoice_id"),
    ("campaign_contacts", "contact_id"),
    ("support_tickets", "ticket_id"),
]


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """(table_name, column_name, spark_type, n_rows, n_nulls, n_distinct) for one table, in one
    aggregation pass over it."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n{i}"))
        aggs.append(F.countDistinct(F.col(c)).alias(f"_d{i}"))
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString().upper()).alias("spark_type"),
            F.col(f"_n{i}").alias("n_nulls"),
            F.col(f"_d{i}").alias("n_distinct"),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.lit(name).alias("table_name"), F.col("_rows").alias("n_rows"),
                       F.explode(F.array(*entries)).alias("e")).select(
        "table_name", "e.column_name", "e.spark_type", "n_rows", "e.n_nulls", "e.n_distinct"
    )


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Column profile of every service table (row count, nulls, exact distinct values)."""
    return reduce(DataFrame.unionByName, [profile_table(n, tables[n]) for n in SERVICE_TABLES])


def _reference_check(child: DataFrame, ccol: str, parent: DataFrame, pcol: str, name: str) -> DataFrame:
    # Child values are counted per value first, so a hot value is one row before the join.
    values = child.filter(F.col(ccol).isNotNull()).groupBy(F.col(ccol).alias("_v")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    keys = parent.select(F.col(pcol).alias("_v")).filter(F.col("_v").isNotNull()).distinct().withColumn(
        "_p", F.lit(True)
    )
    j = values.join(keys, "_v", "left")
    orphan = F.col("_p").isNull()
    return j.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("n_checked"),
        F.coalesce(F.sum(F.when(orphan, F.col("_c"))), F.lit(0)).cast("bigint").alias("n_bad"),
        F.count(F.when(orphan, 1)).alias("n_bad_keys"),
    ).select(F.lit(name).alias("check_name"), F.lit("reference").alias("check_kind"), "*")


def _duplicate_check(df: DataFrame, col: str, name: str) -> DataFrame:
    per = df.groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    return per.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("n_checked"),
        F.coalesce(F.sum(F.when(F.col("_c") > 1, F.col("_c") - 1)), F.lit(0)).cast("bigint").alias("n_bad"),
        F.count(F.when(F.col("_c") > 1, 1)).alias("n_bad_keys"),
    ).select(F.lit(name).alias("check_name"), F.lit("duplicate").alias("check_kind"), "*")


def key_integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan references and duplicate first-column keys across the service tables."""
    checks = [
        _reference_check(tables[c], cc, tables[p], pc, f"{c}.{cc}->{p}.{pc}")
        for c, cc, p, pc in REFERENCE_CHECKS
    ]
    for t, first in SERVICE_KEYS:
        checks.append(_duplicate_check(tables[t], first, f"{t}.{first}"))
    return reduce(DataFrame.unionByName, checks)


def _columns_of(ddl: str) -> list[tuple[str, str]]:
    cols, depth, cur = [], 0, ""
    for ch in ddl + ",":
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            name, ty = cur.strip().split(" ", 1)
            cols.append((name, ty.strip().upper()))
            cur = ""
        else:
            cur += ch
    return cols


def table_profile_sql() -> str:
    parts = []
    for t in SERVICE_TABLES:
        for c, ty in _columns_of(SCHEMAS[t]):
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{ty}' AS spark_type, count(*) AS n_rows, "
                f"count(*) - count({c}) AS n_nulls, count(DISTINCT {c}) AS n_distinct FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


def key_integrity_sql() -> str:
    parts = []
    for c, cc, p, pc in REFERENCE_CHECKS:
        parts.append(
            f"SELECT '{c}.{cc}->{p}.{pc}' AS check_name, 'reference' AS check_kind, count(*) AS n_checked, "
            f"count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {p} x WHERE x.{pc} = y.{cc})) AS n_bad, "
            f"count(DISTINCT y.{cc}) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {p} x WHERE x.{pc} = y.{cc})) AS n_bad_keys "
            f"FROM {c} y WHERE y.{cc} IS NOT NULL"
        )
    return "\nUNION ALL\n".join(parts)


def duplicate_sql() -> str:
    parts = []
    for t, col in SERVICE_KEYS:
        parts.append(
            f"SELECT '{t}.{col}' AS check_name, 'duplicate' AS check_kind, CAST(sum(c) AS BIGINT) AS n_checked, "
            f"CAST(coalesce(sum(c - 1) FILTER (WHERE c > 1), 0) AS BIGINT) AS n_bad, "
            f"count(*) FILTER (WHERE c > 1) AS n_bad_keys FROM (SELECT {col}, count(*) AS c FROM {t} GROUP BY {col})"
        )
    return "\nUNION ALL\n".join(parts)


TABLE_PROFILE_SQL = table_profile_sql()

KEY_INTEGRITY_AUDIT_SQL = key_integrity_sql() + "\nUNION ALL\n" + duplicate_sql()
