"""How likely a bill is to be paid late or never, forecast on the day it is issued."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import month_start, ntz, seconds_between
from kestrel.plans.billing import billed

FEATURES = ["late_share", "recent_late_share", "n_due", "log_amount", "days_to_pay"]


def bills_with_history(invoices: DataFrame, usual: float = 0.2) -> DataFrame:
    """Every bill with ``late`` and what was known of its subscriber when it was issued.

    Whether an earlier bill is late is known once it is due, so only bills due before the month of issue
    count, and payments made later cannot change anything. ``usual`` is the share assumed without
    history. One entry per subscriber and month is enough, so an account with many bills has few.
    """
    late = (F.col("paid_ts").isNull() | (F.col("paid_ts") > F.col("due_ts"))).cast("int")
    bills = billed(invoices).withColumn("late", late)
    due = bills.groupBy("subscriber_id", month_start(F.greatest("due_ts", "issued_ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("late").alias("late"))
    history = due.groupBy("subscriber_id").agg(F.collect_list(F.struct("month", "n", "late")).alias("history"))

    def known(field: str, months: int | None = None):
        issued = month_start("issued_ts")
        entries = F.filter("history", lambda h: (h["month"] < issued) & (F.lit(True) if months is None else h["month"] >= F.add_months(issued, -months)))
        return F.coalesce(F.aggregate(entries, F.lit(0).cast("bigint"), lambda total, h: total + h[field]), F.lit(0))

    return bills.join(history, "subscriber_id", "left").select(
        "invoice_id", "subscriber_id", "issued_ts", "due_ts", "late",
        ((known("late") + usual) / (known("n") + 1)).alias("late_share"),
        ((known("late", 3) + usual) / (known("n", 3) + 1)).alias("recent_late_share"),
        F.log1p(known("n").cast("double")).alias("n_due"),
        F.log1p(F.greatest(F.coalesce("amount", F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
        (seconds_between("due_ts", "issued_ts") / 86400).alias("days_to_pay"))


def train_late_payment_model(bills: DataFrame, day: dt.date) -> PipelineModel | None:
    """A logistic model of ``late``, learned from bills due before ``day``; None without any.

    Such a bill is late whether it was paid after ``day`` or never, so later payments are not used.
    """
    rows = bills.where(F.col("due_ts") < ntz(f"{day} 00:00:00"))
    if rows.isEmpty():
        return None
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            LogisticRegression(labelCol="late", regParam=1e-3)]).fit(rows)


def late_payment_risk(bills: DataFrame, model: PipelineModel | None, day: dt.date, until: dt.date) -> DataFrame:
    """``risk`` of every bill issued from ``day`` on and due before ``until``, with the outcome ``late``."""
    rows = bills.where((F.col("issued_ts") >= ntz(f"{day} 00:00:00")) & (F.col("due_ts") < ntz(f"{until} 00:00:00")))
    if model is None:
        return rows.select("invoice_id", "subscriber_id", "late", F.col("late_share").alias("risk"))
    return model.transform(rows).select("invoice_id", "subscriber_id", "late", vector_to_array("probability")[1].alias("risk"))


def run_late_payment_risk(invoices: DataFrame, folder: str, day: dt.date = dt.date(2025, 10, 1),
                          until: dt.date = dt.date(2026, 2, 1)) -> DataFrame:
    """Train, forecast and report: writes ``bills``, ``model``, ``risk`` and ``report`` to ``folder``, which must be new.

    The report holds the number of bills and the area under the ROC curve of their risk.
    """
    spark = invoices.sparkSession
    bills_with_history(invoices).write.parquet(f"{folder}/bills")
    bills = spark.read.parquet(f"{folder}/bills")
    model = train_late_payment_model(bills, day)
    if model is not None:
        model.save(f"{folder}/model")
    late_payment_risk(bills, model, day, until).write.parquet(f"{folder}/risk")
    risk = spark.read.parquet(f"{folder}/risk")
    auc = None
    if risk.select("late").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="late").evaluate(risk)
    risk.agg(F.count(F.lit(1)).alias("n_bills"), F.lit(auc).cast("double").alias("auc")).write.parquet(f"{folder}/report")
    return risk
