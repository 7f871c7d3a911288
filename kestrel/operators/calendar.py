"""Gap-free calendars: every day of a range as a DataFrame, generated on the executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def day_spine(spark: SparkSession, first: str, last: str, name: str = "day") -> DataFrame:
    """One row per calendar day from ``first`` to ``last`` (ISO dates, inclusive)."""
    return spark.range(1).select(
        F.explode(
            F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last)), F.expr("INTERVAL 1 DAY"))
        ).alias(name)
    )


def day_spine_between(bounds: DataFrame, lo: Column, hi: Column, name: str = "day") -> DataFrame:
    """Days from ``lo`` to ``hi`` taken from a one-row DataFrame of bounds (e.g. min/max)."""
    return bounds.select(
        F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias(name)
    ).filter(F.col(name).isNotNull())


def month_spine(spark: SparkSession, first: str, last: str, name: str = "month") -> DataFrame:
    """First days of every month from ``first`` to ``last`` (ISO dates, inclusive)."""
    return spark.range(1).select(
        F.explode(
            F.sequence(
                F.to_date(F.lit(first)), F.to_date(F.lit(last)), F.expr("INTERVAL 1 MONTH")
            )
        ).alias(name)
    )
