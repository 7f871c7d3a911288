"""Release of subscriber data for research, without combinations that few people share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.plans.usage_ingest import CLEAN_USAGE_SQL

SHARED = ["home_region", "birth_decade", "gender"]


def published_groups(people: DataFrame, at_least: int) -> DataFrame:
    """What is published for each combination of region, decade and gender in ``people``.

    Combinations that too few people share lose the gender; if still too few share the rest of it, they
    lose the decade too, and ``level`` is null if even the region is rare among them. Everything is
    decided on the table of combinations, which holds one row for each however many people share it.
    """
    groups = people.groupBy(*SHARED).agg(F.count(F.lit(1)).alias("n"))
    level = F.when(F.col("n") >= at_least, 3)
    for left in (2, 1):
        groups = groups.withColumn("level", level)
        among = F.sum(F.when(F.col("level").isNull(), F.col("n"))).over(Window.partitionBy(*SHARED[:left]))
        groups = groups.withColumn("among", among)
        level = F.coalesce("level", F.when(F.col("among") >= at_least, left))
    return groups.withColumn("level", level).select(*SHARED, "level")


def research_data_release(subscribers: DataFrame, usage: DataFrame, at_least: int = 10) -> DataFrame:
    """Region, birth decade, gender, churn and size of data use, one row for each subscriber released."""
    volume = usage.groupBy("subscriber_id").agg(F.sum("volume_kb").cast("bigint").alias("kb"))
    people = subscribers.select("subscriber_id", "home_region", (F.floor(F.col("birth_year") / 10) * 10).cast("int").alias("birth_decade"),
                                "gender", F.col("ended_ts").isNotNull().cast("int").alias("churned"))
    groups = published_groups(people, at_least).withColumnsRenamed({c: f"_{c}" for c in SHARED})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SHARED]
    return people.join(groups, same).where("level is not null").join(volume, "subscriber_id", "left").select(
        "home_region", F.when(F.col("level") >= 2, F.col("birth_decade")).alias("birth_decade"),
        F.when(F.col("level") == 3, F.col("gender")).alias("gender"), "churned",
        F.when(F.col("kb") > 0, F.length(F.col("kb").cast("string"))).otherwise(0).alias("data_digits"))


def publish_research_data(subscribers: DataFrame, usage: DataFrame, path: str, at_least: int = 10) -> DataFrame:
    """Write the release to ``path``, which must be new, in random order, and return it.

    Raises an error and writes nothing if a published combination is rarer than ``at_least``. Needs a
    checkpoint folder, since the random places must not change when a task is repeated.
    """
    placed = research_data_release(subscribers, usage, at_least).withColumn("_place", F.rand()).checkpoint()
    rare = placed.groupBy(*SHARED).count().where(F.col("count") < at_least)
    if not rare.isEmpty():
        raise ValueError(f"a combination of {', '.join(SHARED)} is shared by fewer than {at_least} people")
    placed.orderBy("_place").drop("_place").write.parquet(path)
    return subscribers.sparkSession.read.parquet(path)


RESEARCH_DATA_RELEASE_SQL = f"""
WITH people AS (
  SELECT home_region, CAST(floor(birth_year / 10) * 10 AS INT) AS birth_decade, gender,
         CAST(ended_ts IS NOT NULL AS INT) AS churned,
         CASE WHEN kb > 0 THEN length(CAST(kb AS VARCHAR)) ELSE 0 END AS data_digits
  FROM subscribers LEFT JOIN (
    SELECT subscriber_id, sum(volume_kb)::BIGINT AS kb FROM ({CLEAN_USAGE_SQL}) GROUP BY subscriber_id) USING (subscriber_id)
), one AS (SELECT *, count(*) OVER (PARTITION BY home_region, birth_decade, gender) AS n FROM people
), two AS (SELECT * EXCLUDE n, count(*) OVER (PARTITION BY home_region, birth_decade) AS n FROM one WHERE n < 10
), three AS (SELECT * EXCLUDE n, count(*) OVER (PARTITION BY home_region) AS n FROM two WHERE n < 10)
SELECT home_region, birth_decade, gender, churned, CAST(data_digits AS INT) AS data_digits FROM one WHERE n >= 10
UNION ALL SELECT home_region, birth_decade, NULL, churned, data_digits FROM two WHERE n >= 10
UNION ALL SELECT home_region, NULL, NULL, churned, data_digits FROM three WHERE n >= 10
"""
