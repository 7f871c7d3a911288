"""Table sources: declared schemas for the service feeds and the order/event tables.

Raw feeds are read with a declared schema rather than an inferred one, so a feed that drifts
(a renamed or retyped column) fails loudly at the scan instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas, as Spark DDL, of the tables the jobs read.
SCHEMAS: dict[str, str] = {
    "tariffs": (
        "tariff_code STRING, tariff_name STRING, monthly_fee DOUBLE, data_mb BIGINT, "
        "voice_min INT, launched_ts TIMESTAMP_NTZ, retired_ts TIMESTAMP_NTZ, prepaid BOOLEAN"
    ),
    "cells": (
        "cell_id BIGINT, site_code STRING, region STRING, technology STRING, lat DOUBLE, "
        "lon DOUBLE, opened_ts TIMESTAMP_NTZ"
    ),
    "subscribers": (
        "subscriber_id BIGINT, msisdn STRING, signup_ts TIMESTAMP_NTZ, tariff_code STRING, "
        "home_region STRING, birth_year INT, gender STRING, channel STRING, email STRING, "
        "ended_ts TIMESTAMP_NTZ"
    ),
    "subscriber_changes": (
        "change_id BIGINT, subscriber_id BIGINT, op STRING, changed_ts TIMESTAMP_NTZ, "
        "tariff_code STRING, home_region STRING, email STRING"
    ),
    "usage_records": (
        "record_id BIGINT, subscriber_id BIGINT, event_ts TIMESTAMP_NTZ, "
        "received_ts TIMESTAMP_NTZ, kind STRING, cell_id BIGINT, other_party_id BIGINT, "
        "duration_s INT, volume_kb BIGINT, charge DOUBLE, roaming BOOLEAN"
    ),
    "invoices": (
        "invoice_id BIGINT, subscriber_id BIGINT, period_start TIMESTAMP_NTZ, "
        "issued_ts TIMESTAMP_NTZ, due_ts TIMESTAMP_NTZ, amount DOUBLE, currency STRING, "
        "status STRING, paid_ts TIMESTAMP_NTZ, paid_amount DOUBLE"
    ),
    "campaign_contacts": (
        "contact_id BIGINT, subscriber_id BIGINT, campaign_code STRING, variant STRING, "
        "sent_ts TIMESTAMP_NTZ, opened_ts TIMESTAMP_NTZ, converted_ts TIMESTAMP_NTZ, "
        "revenue DOUBLE"
    ),
    "support_tickets": (
        "ticket_id BIGINT, subscriber_id BIGINT, opened_ts TIMESTAMP_NTZ, "
        "closed_ts TIMESTAMP_NTZ, category STRING, priority INT, channel STRING, body STRING, "
        "tags ARRAY<STRING>, csat INT"
    ),
    "roaming_partners": "network_code STRING, partner_name STRING, country STRING",
    "roaming_claims": (
        "claim_id BIGINT, network_code STRING, record_id BIGINT, event_ts TIMESTAMP_NTZ, "
        "claimed_ts TIMESTAMP_NTZ, duration_s INT, volume_kb BIGINT, cost DOUBLE"
    ),
    "network_cells": (
        "cell_id BIGINT, technology STRING, lat DOUBLE, lon DOUBLE, capacity_kbps BIGINT, busy_kbps BIGINT"
    ),
    "region": "r_regionkey INT, r_name STRING",
    "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
    "customer": (
        "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING"
    ),
    "supplier": "s_suppkey BIGINT, s_name STRING, s_nationkey INT, s_acctbal DOUBLE",
    "part": (
        "p_partkey BIGINT, p_name STRING, p_brand STRING, p_type STRING, p_size INT, "
        "p_retailprice DOUBLE"
    ),
    "orders": (
        "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
        "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"
    ),
    "lineitem": (
        "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, "
        "l_quantity DOUBLE, l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, "
        "l_returnflag STRING, l_linestatus STRING, l_shipdate TIMESTAMP_NTZ"
    ),
    "events": (
        "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, "
        "props STRING"
    ),
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}

# The eight tables of the subscription service, in feed order.
SERVICE_TABLES = [
    "tariffs",
    "cells",
    "subscribers",
    "subscriber_changes",
    "usage_records",
    "invoices",
    "campaign_contacts",
    "support_tickets",
]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).usage_records``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)
