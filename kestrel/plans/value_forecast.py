"""Forecast of what each subscriber will be billed, from what was known on the day it is made.

The model predicts one quarter from the bills before it. It is trained on the last quarter before the
forecast day and then applied from that day on, twice for half a year: the first predicted quarter is
the history of the second. Both steps see the tables through :func:`known_on`, which hides every later
bill and every later end of a contract.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import cents, norm_lower, ntz

FEATURES = ["usual_cents", "latest_cents"]


def months_after(day: dt.date, months: int) -> dt.date:
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return dt.date(year, month + 1, 1)


def known_on(subscribers: DataFrame, invoices: DataFrame, day: dt.date) -> tuple[DataFrame, DataFrame]:
    """Customers on ``day`` and the bills for periods before it. Contract ends are not passed on."""
    on = ntz(f"{day} 00:00:00")
    customers = subscribers.where((F.col("signup_ts") < on) & (F.col("ended_ts").isNull() | (F.col("ended_ts") >= on)))
    bills = invoices.where((norm_lower("status") != "void") & (F.col("period_start") < on))
    return customers.select("subscriber_id", "tariff_code"), bills.select("subscriber_id", "period_start", cents("amount").alias("cents"))


def _between(start: dt.date, end: dt.date) -> Column:
    return (F.col("period_start") >= ntz(f"{start} 00:00:00")) & (F.col("period_start") < ntz(f"{end} 00:00:00"))


def quarter_features(customers: DataFrame, bills: DataFrame, day: dt.date) -> DataFrame:
    """A quarter's revenue at the usual and at the latest monthly bill of the half year before ``day``.

    Customers without a bill in it are taken to pay what others on their tariff do.
    """
    recent = bills.where(_between(months_after(day, -6), day)).groupBy("subscriber_id", "period_start").agg(F.sum("cents").alias("cents"))
    recent = recent.groupBy("subscriber_id").agg(F.avg("cents").alias("usual"), F.max_by("cents", "period_start").alias("latest"))
    own = customers.join(recent, "subscriber_id", "left")
    tariff = own.groupBy("tariff_code").agg(F.avg("usual").alias("tariff_usual")).withColumnRenamed("tariff_code", "_tariff")
    own = own.join(tariff, F.col("tariff_code").eqNullSafe(F.col("_tariff")), "left")
    usual = F.coalesce("usual", "tariff_usual", F.lit(0.0))
    return own.select("subscriber_id", (3 * usual).alias("usual_cents"), (3 * F.coalesce("latest", usual)).alias("latest_cents"))


def train_quarter_model(subscribers: DataFrame, invoices: DataFrame, day: dt.date) -> PipelineModel | None:
    """Revenue of the quarter that ends on ``day`` from the bills before it; None without customers.

    Rows weigh less the larger their bills are, so that one very large account does not set the line.
    """
    start = months_after(day, -3)
    _, bills = known_on(subscribers, invoices, day)
    customers, earlier = known_on(subscribers, invoices, start)
    target = bills.where(_between(start, day)).groupBy("subscriber_id").agg(F.sum("cents").alias("target"))
    rows = quarter_features(customers, earlier, start).join(target, "subscriber_id", "left").select(
        *FEATURES, F.coalesce("target", F.lit(0)).cast("double").alias("target"),
        (1 / F.greatest(F.col("usual_cents"), F.lit(100.0))).alias("weight")).where("usual_cents > 0")
    if rows.isEmpty():
        return None
    line = LinearRegression(featuresCol="features", labelCol="target", weightCol="weight", fitIntercept=False,
                            regParam=1e-3, predictionCol="quarter")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), line]).fit(rows)


def subscriber_value_forecast(subscribers: DataFrame, invoices: DataFrame, model: PipelineModel | None,
                              day: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Billed (``actual_cents``) and forecast (``predicted_cents``) revenue of the half year from ``day``."""
    customers, known = known_on(subscribers, invoices, day)
    rows = quarter_features(customers, known, day)

    def next_quarter(history: DataFrame, name: str) -> DataFrame:
        if model is None:
            return history.withColumn(name, F.col("usual_cents"))
        return model.transform(history).withColumn(name, F.greatest("quarter", F.lit(0.0))).drop("features", "quarter")

    first = next_quarter(rows, "first").select("subscriber_id", "first", *[F.col("first").alias(c) for c in FEATURES])
    forecast = next_quarter(first, "second").select("subscriber_id", (F.col("first") + F.col("second")).alias("predicted_cents"))
    end = months_after(day, 6)
    _, all_bills = known_on(subscribers, invoices, end)
    actual = all_bills.where(_between(day, end)).groupBy("subscriber_id").agg(F.sum("cents").alias("actual_cents"))
    return forecast.join(actual, "subscriber_id", "left").select(
        "subscriber_id", F.coalesce("actual_cents", F.lit(0)).alias("actual_cents"), "predicted_cents")


def forecast_error(forecast: DataFrame) -> DataFrame:
    """One row: subscribers, billed and forecast totals, and the absolute error as a share of the billed."""
    miss = F.sum(F.abs(F.col("predicted_cents") - F.col("actual_cents")))
    return forecast.agg(F.count(F.lit(1)).alias("n_subscribers"), F.sum("actual_cents").alias("actual_cents"),
                        F.sum("predicted_cents").alias("predicted_cents"),
                        F.try_divide(miss, F.sum("actual_cents")).alias("error_share"))


def run_value_forecast(subscribers: DataFrame, invoices: DataFrame, folder: str, day: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Train, forecast and report: writes ``model``, ``forecast`` and ``error`` to ``folder``, which must be new."""
    spark = subscribers.sparkSession
    model = train_quarter_model(subscribers, invoices, day)
    if model is not None:
        model.save(f"{folder}/model")
    subscriber_value_forecast(subscribers, invoices, model, day).write.parquet(f"{folder}/forecast")
    forecast = spark.read.parquet(f"{folder}/forecast")
    forecast_error(forecast).write.parquet(f"{folder}/error")
    return forecast
