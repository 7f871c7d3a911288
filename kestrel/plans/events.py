"""Product event reports: calendars, sessions, funnels and property parsing."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf
from pyspark.sql.types import LongType, StringType, StructField, StructType

from kestrel.operators.calendar import day_spine_between
from kestrel.operators.sessions import assign_sessions

FUNNEL_STEPS = ["signup", "view", "click", "purchase"]
INT64_MIN, INT64_MAX = -(2**63), 2**63 - 1


def event_daily_moving_average(events: DataFrame) -> DataFrame:
    """Daily counts and value sums per event type over a gap-free calendar, with a 7-day mean.

    Events without a timestamp have no day and are left out, with types that only they have.
    """
    events = events.where("ts is not null")
    daily = events.groupBy(F.to_date("ts").alias("day"), "event_type").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("value_sum"),
    )
    bounds = events.agg(F.min(F.to_date("ts")).alias("lo"), F.max(F.to_date("ts")).alias("hi"))
    types = events.select("event_type").distinct()
    days = day_spine_between(bounds, F.col("lo"), F.col("hi"))
    grid = _grid(days, types)
    d = daily.select(
        F.col("day").alias("_d"), F.col("event_type").alias("_t"), "n_events", "value_sum"
    )
    same = (F.col("day") == F.col("_d")) & F.col("event_type").eqNullSafe(F.col("_t"))
    full = grid.join(d, same, "left").select(
        "day",
        "event_type",
        F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"),
        F.coalesce("value_sum", F.lit(0.0)).alias("value_sum"),
    )
    w = Window.partitionBy("event_type").orderBy("day").rowsBetween(-6, 0)
    return full.withColumn("ma7_events", F.avg("n_events").over(w))


def _grid(days: DataFrame, types: DataFrame) -> DataFrame:
    # Both sides are small and bounded (days of the range; distinct event types): pair them by
    # collecting the types into one array and exploding it next to every day.
    type_list = types.agg(F.collect_list(F.struct("event_type")).alias("types"))
    return days.withColumn("_t", F.explode(type_list.scalar())).select(
        "day", F.col("_t.event_type").alias("event_type")
    )


def event_user_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per user split after ``gap_minutes`` of inactivity.

    Rows without a user or a timestamp cannot be placed in a session and are left out.
    """
    s = assign_sessions(
        events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
            "user_id", "event_id", "ts", "event_type", "value"
        ),
        "user_id",
        "ts",
        gap_minutes * 60,
        ["event_id"],
    )
    return s.groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("event_type") == "purchase", 1)).alias("n_purchases"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("value_sum"),
    )


def event_conversion_funnel(events: DataFrame) -> DataFrame:
    """Users reaching each ordered step (signup, view, click, purchase) and the step share.

    Step k+1 is reached by the earliest matching event strictly after step k was reached, so the
    funnel is computed step by step: each step is one aggregation over that step's events
    joined to the users who reached the previous step.
    """
    ev = events.select("user_id", "ts", F.lower(F.trim("event_type")).alias("t")).filter(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    )
    reached = ev.filter(F.col("t") == FUNNEL_STEPS[0]).groupBy("user_id").agg(
        F.min("ts").alias("at")
    )
    counts = [reached.select(F.lit(1).alias("step"), F.count(F.lit(1)).alias("n_users"))]
    for k, name in enumerate(FUNNEL_STEPS[1:], start=2):
        nxt = (
            ev.filter(F.col("t") == name)
            .join(reached.withColumnRenamed("at", "_prev"), "user_id")
            .filter(F.col("ts") > F.col("_prev"))
            .groupBy("user_id")
            .agg(F.min("ts").alias("at"))
        )
        counts.append(nxt.select(F.lit(k).alias("step"), F.count(F.lit(1)).alias("n_users")))
        reached = nxt
    allc = counts[0]
    for c in counts[1:]:
        allc = allc.unionByName(c)
    names = F.element_at(F.array(*[F.lit(s) for s in FUNNEL_STEPS]), F.col("step"))
    w = Window.orderBy("step")  # four rows
    prev = F.lag("n_users").over(w)
    share = F.when(F.col("step") == 1, F.lit(1.0)).when(prev > 0, F.col("n_users") / prev)
    return allc.select(
        F.col("step").cast("int"), names.alias("step_name"), "n_users", share.alias("share_of_previous")
    )


def parse_k(props: str | None) -> tuple[int | None, str | None]:
    """Parse one props document: (k, None) when valid, else (None, reason)."""
    if props is None:
        return None, "null_props"
    try:
        doc = json.loads(props, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None, "invalid_json"
    if not isinstance(doc, dict):
        return None, "not_object"
    if "k" not in doc:
        return None, "missing_k"
    k = doc["k"]
    if isinstance(k, bool) or not isinstance(k, int) or not INT64_MIN <= k <= INT64_MAX:
        return None, "non_integer_k"
    return k, None


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


@pandas_udf(StructType([StructField("k", LongType()), StructField("reason", StringType())]))
def _parse_props_udf(props: pd.Series) -> pd.DataFrame:
    parsed = [parse_k(p) for p in props]
    return pd.DataFrame(
        {
            "k": pd.array([p[0] for p in parsed], dtype="Int64"),
            "reason": [p[1] for p in parsed],
        }
    )


# Canonical documents such as {"k": 69} are parsed on the JVM; only the rest goes to Python.
_CANONICAL = r'^[ \t\n\r]*\{[ \t\n\r]*"k"[ \t\n\r]*:[ \t\n\r]*(-?(0|[1-9][0-9]{0,18}))[ \t\n\r]*\}[ \t\n\r]*\z'


def parse_event_props(events: DataFrame) -> DataFrame:
    """Events with ``k`` parsed from props (``_k``) and a ``_reason`` for rows that fail."""
    fast_k = F.when(
        F.col("props").rlike(_CANONICAL),
        F.regexp_extract(F.col("props"), _CANONICAL, 1).try_cast("bigint"),
    )
    e = events.withColumn("_fast", fast_k)
    slow = F.when(F.col("_fast").isNull(), _parse_props_udf(F.col("props")))
    e = e.withColumn("_slow", slow)
    return e.withColumn("_k", F.coalesce(F.col("_fast"), F.col("_slow.k"))).withColumn(
        "_reason", F.when(F.col("_fast").isNull(), F.col("_slow.reason"))
    ).drop("_fast", "_slow")


def event_props_parse(events: DataFrame) -> DataFrame:
    """Events whose props hold an integer ``k``, typed as BIGINT."""
    return parse_event_props(events).filter(F.col("_reason").isNull()).select(
        "event_id", "ts", "user_id", "event_type", "value", F.col("_k").alias("k")
    )


def event_props_quarantine(events: DataFrame) -> DataFrame:
    """Events whose props fail to parse, with the reason."""
    return parse_event_props(events).filter(F.col("_reason").isNotNull()).select(
        "event_id", "ts", "user_id", "event_type", "value", "props", F.col("_reason").alias("reason")
    )


def write_event_props(events: DataFrame, typed_path: str, quarantine_path: str) -> None:
    event_props_parse(events).write.mode("overwrite").parquet(typed_path)
    event_props_quarantine(events).write.mode("overwrite").parquet(quarantine_path)


EVENT_DAILY_MOVING_AVERAGE_SQL = """
WITH b AS (SELECT min(CAST(ts AS DATE)) AS lo, max(CAST(ts AS DATE)) AS hi FROM events),
d AS (SELECT CAST(x AS DATE) AS day FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) t(x)),
ty AS (SELECT DISTINCT event_type FROM events WHERE ts IS NOT NULL),
c AS (SELECT CAST(ts AS DATE) AS day, event_type, count(*) AS n, coalesce(sum(value), 0.0) AS v
      FROM events GROUP BY ALL),
g AS (SELECT d.day, ty.event_type, CAST(coalesce(c.n, 0) AS BIGINT) AS n_events,
             coalesce(c.v, 0.0) AS value_sum
      FROM d CROSS JOIN ty LEFT JOIN c ON c.day = d.day AND c.event_type IS NOT DISTINCT FROM ty.event_type)
SELECT *, avg(n_events) OVER (PARTITION BY event_type ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
  AS ma7_events
FROM g
"""

EVENT_USER_SESSIONS_SQL = """
WITH d AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS prev FROM events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                 OVER (PARTITION BY user_id ORDER BY ts, event_id) AS sid FROM d)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events,
       count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases,
       coalesce(sum(value), 0.0) AS value_sum
FROM s GROUP BY user_id, sid
"""

EVENT_CONVERSION_FUNNEL_SQL = """
WITH e AS (SELECT user_id, ts, lower(trim(event_type)) AS t FROM events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s1 AS (SELECT user_id, min(ts) AS at FROM e WHERE t = 'signup' GROUP BY ALL),
s2 AS (SELECT e.user_id, min(e.ts) AS at FROM e JOIN s1 ON e.user_id = s1.user_id AND e.ts > s1.at
       WHERE t = 'view' GROUP BY ALL),
s3 AS (SELECT e.user_id, min(e.ts) AS at FROM e JOIN s2 ON e.user_id = s2.user_id AND e.ts > s2.at
       WHERE t = 'click' GROUP BY ALL),
s4 AS (SELECT e.user_id, min(e.ts) AS at FROM e JOIN s3 ON e.user_id = s3.user_id AND e.ts > s3.at
       WHERE t = 'purchase' GROUP BY ALL),
c AS (SELECT 1 AS step, 'signup' AS step_name, (SELECT count(*) FROM s1) AS n_users
      UNION ALL SELECT 2, 'view', (SELECT count(*) FROM s2)
      UNION ALL SELECT 3, 'click', (SELECT count(*) FROM s3)
      UNION ALL SELECT 4, 'purchase', (SELECT count(*) FROM s4))
SELECT CAST(step AS INTEGER) AS step, step_name, n_users,
       CASE WHEN step = 1 THEN 1.0 WHEN lag(n_users) OVER (ORDER BY step) > 0
            THEN n_users / lag(n_users) OVER (ORDER BY step) END AS share_of_previous
FROM c
"""
