"""Reports over clean usage (see :mod:`kestrel.plans.usage_ingest`).

Every function takes clean usage (and dimension tables where needed) as DataFrames. Usage is
aggregated to the grain of the report before it is joined to a dimension, so the large side of
every join is already reduced and a hot subscriber is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import (
    cents,
    hour_start,
    month_start,
    ntz,
    or_unknown,
    seconds_between,
)
from kestrel.operators.calendar import day_spine
from kestrel.operators.quantiles import nearest_rank
from kestrel.operators.sessions import assign_sessions
from kestrel.plans.usage_ingest import CLEAN_USAGE_SQL, USAGE_KINDS


def _in_2025(ts: str = "event_ts") -> F.Column:
    return (F.col(ts) >= ntz("2025-01-01 00:00:00")) & (F.col(ts) < ntz("2026-01-01 00:00:00"))


def cell_hourly_load(clean: DataFrame, cells: DataFrame) -> DataFrame:
    """Records, distinct subscribers, data volume and voice time per cell and hour."""
    load = (
        clean.filter(F.col("cell_id").isNotNull())
        .groupBy("cell_id", hour_start("event_ts").alias("event_hour"))
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.countDistinct("subscriber_id").alias("n_subscribers"),
            F.coalesce(F.sum("volume_kb"), F.lit(0)).cast("bigint").alias("data_kb"),
            F.coalesce(
                F.sum(F.when(F.col("kind") == "voice", F.col("duration_s"))), F.lit(0)
            ).cast("bigint").alias("voice_seconds"),
        )
    )
    return load.join(cells.select("cell_id", "region", "technology"), "cell_id", "left").select(
        "cell_id", "event_hour", "region", "technology", "n_records", "n_subscribers", "data_kb",
        "voice_seconds",
    )


def top_data_users_monthly(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` heaviest data users per month; ties at the cut are all kept (rank, not row)."""
    monthly = (
        clean.filter(F.col("kind") == "data")
        .groupBy(month_start("event_ts").alias("event_month"), "subscriber_id")
        .agg(F.coalesce(F.sum("volume_kb"), F.lit(0)).cast("bigint").alias("data_kb"))
    )
    # rank() with a filter on it lets Spark add a per-partition group limit before the
    # shuffle, so only candidate rows of each month travel.
    w = Window.partitionBy("event_month").orderBy(F.col("data_kb").desc())
    return (
        monthly.withColumn("rnk", F.rank().over(w))
        .filter(F.col("rnk") <= k)
        .select("event_month", "subscriber_id", "data_kb", F.col("rnk").cast("int"))
    )


def data_sessions(clean: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Data sessions per subscriber, split after ``gap_minutes`` without a record."""
    data = clean.filter(F.col("kind") == "data").select(
        "subscriber_id", "record_id", "event_ts", "duration_s", "volume_kb", "cell_id"
    )
    s = assign_sessions(data, "subscriber_id", "event_ts", gap_minutes * 60, ["record_id"])
    end = F.timestamp_add("SECOND", F.coalesce(F.col("duration_s"), F.lit(0)), F.col("event_ts"))
    return s.groupBy("subscriber_id", "session_start").agg(
        F.max(end).alias("session_end"),
        F.count(F.lit(1)).alias("n_records"),
        F.coalesce(F.sum("volume_kb"), F.lit(0)).cast("bigint").alias("data_kb"),
        F.countDistinct("cell_id").alias("n_cells"),
    )


def daily_usage_anomalies(clean: DataFrame, window_days: int = 28, z_min: float = 3.0) -> DataFrame:
    """Subscriber-days with data volume more than ``z_min`` deviations above the previous
    ``window_days`` days (days without records count as 0).

    Daily totals are reduced to one row per subscriber and day before the trailing window, so
    even the heaviest account is a few hundred rows. Sums are kept as exact integers and the
    threshold is tested in integer arithmetic, so borderline days never flip on rounding.
    """
    daily = (
        clean.filter((F.col("kind") == "data") & _in_2025())
        .groupBy("subscriber_id", F.to_date("event_ts").alias("day"))
        .agg(F.coalesce(F.sum("volume_kb"), F.lit(0)).cast("decimal(38,0)").alias("x"))
    )
    dnum = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("subscriber_id").orderBy(dnum).rangeBetween(-window_days, -1)
    n = F.lit(window_days).cast("decimal(38,0)")
    d = (
        daily.withColumn("s1", F.coalesce(F.sum("x").over(w), F.lit(0).cast("decimal(38,0)")))
        .withColumn("s2", F.coalesce(F.sum(F.col("x") * F.col("x")).over(w), F.lit(0).cast("decimal(38,0)")))
        .filter((F.col("day") >= F.lit("2025-01-29").cast("date")) & (F.col("x") > 0))
    )
    var_n2 = n * F.col("s2") - F.col("s1") * F.col("s1")  # = n^2 * population variance
    dev_n = n * F.col("x") - F.col("s1")  # = n * (x - mean)
    zz = F.lit(z_min * z_min)
    flagged = d.filter(
        (var_n2 > 0) & (dev_n > 0) & (dev_n.cast("double") * dev_n.cast("double") > zz * var_n2.cast("double"))
    )
    mean = F.col("s1").cast("double") / window_days
    sd = F.sqrt(var_n2.cast("double")) / window_days
    return flagged.select(
        "subscriber_id",
        "day",
        F.col("x").cast("bigint").alias("data_kb"),
        mean.alias("baseline_mean"),
        sd.alias("baseline_sd"),
        ((F.col("x").cast("double") - mean) / sd).alias("z"),
    )


def kind_daily_moving_average(spark: SparkSession, clean: DataFrame) -> DataFrame:
    """Daily record counts per kind over every day of 2025, with a 7-day trailing mean."""
    counts = (
        clean.filter(_in_2025())
        .groupBy(F.to_date("event_ts").alias("day"), "kind")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
    grid = day_spine(spark, "2025-01-01", "2025-12-31").select(
        "day", F.explode(F.array(*[F.lit(k) for k in USAGE_KINDS])).alias("kind")
    )
    full = grid.join(counts, ["day", "kind"], "left").withColumn(
        "n_records", F.coalesce("n_records", F.lit(0)).cast("bigint")
    )
    w = Window.partitionBy("kind").orderBy("day").rowsBetween(-6, 0)
    return full.select("day", "kind", "n_records", F.avg("n_records").over(w).alias("ma7"))


def roaming_share_monthly(clean: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Share of records and charges spent roaming, per home region and month."""
    per_sub = clean.groupBy("subscriber_id", month_start("event_ts").alias("event_month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("roaming"), 1)).alias("nr"),
        F.sum(F.when(F.col("roaming"), cents("charge"))).alias("rc"),
    )
    joined = per_sub.join(
        subscribers.select("subscriber_id", "home_region"), "subscriber_id", "left"
    ).withColumn("home_region", or_unknown("home_region"))
    return joined.groupBy("home_region", "event_month").agg(
        F.sum("n").cast("bigint").alias("n_records"),
        F.sum("nr").cast("bigint").alias("n_roaming"),
        (F.sum("nr") / F.sum("n")).cast("double").alias("roaming_share"),
        F.coalesce(F.sum("rc"), F.lit(0)).cast("bigint").alias("roaming_charge_cents"),
    )


def usage_lateness_profile(clean: DataFrame) -> DataFrame:
    """How late records land per event day: counts over 1 h, negatives and percentiles."""
    late = clean.select(
        F.to_date("event_ts").alias("day"),
        seconds_between("received_ts", "event_ts").alias("lateness_s"),
    )
    base = late.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("lateness_s") > 3600, 1)).alias("n_over_1h"),
        F.count(F.when(F.col("lateness_s") < 0, 1)).alias("n_negative"),
        F.max("lateness_s").alias("max_s"),
    )
    q = nearest_rank(late, ["day"], "lateness_s", {"p50_s": 0.5, "p99_s": 0.99})
    return base.join(q, "day").select(
        "day", "n_records", "n_over_1h", "n_negative", "p50_s", "p99_s", "max_s"
    )


def voice_duration_quantiles_approx(clean: DataFrame, accuracy: int = 20000) -> DataFrame:
    """Approximate median, p90 and p99 of call duration per month.

    ``percentile_approx`` merges per-partition sketches, so no month is ever gathered in one
    place; its rank error is about ``1/accuracy`` of the month's calls and every returned value
    is a duration present in the data.
    """
    voice = clean.filter((F.col("kind") == "voice") & F.col("duration_s").isNotNull())
    p = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    agg = voice.groupBy(month_start("event_ts").alias("event_month")).agg(
        F.count(F.lit(1)).alias("n_calls"), p.alias("p")
    )
    return agg.select(
        "event_month",
        "n_calls",
        F.col("p")[0].cast("int").alias("p50"),
        F.col("p")[1].cast("int").alias("p90"),
        F.col("p")[2].cast("int").alias("p99"),
    )


def daily_active_subscribers_approx(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact record counts and HyperLogLog++ distinct subscribers per day and kind."""
    return clean.groupBy(F.to_date("event_ts").alias("day"), "kind").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.approx_count_distinct("subscriber_id", rsd).cast("bigint").alias("approx_subscribers"),
    )


def cell_silent_days(clean: DataFrame, cells: DataFrame) -> DataFrame:
    """Active and silent days of every cell in 2025 and its longest silent run."""
    days = (
        clean.filter(F.col("cell_id").isNotNull() & _in_2025())
        .select("cell_id", F.to_date("event_ts").alias("day"))
        .distinct()
    )
    w = Window.partitionBy("cell_id").orderBy("day")
    gaps = days.withColumn(
        "gap", F.datediff("day", F.lag("day").over(w)) - 1
    )
    per_cell = gaps.groupBy("cell_id").agg(
        F.count(F.lit(1)).cast("int").alias("active_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.coalesce(F.max("gap"), F.lit(0)).alias("inner_gap"),
    )
    jan1 = F.lit("2025-01-01").cast("date")
    dec31 = F.lit("2025-12-31").cast("date")
    out = cells.select("cell_id").join(per_cell, "cell_id", "left")
    longest = F.when(F.col("active_days").isNull(), F.lit(365)).otherwise(
        F.greatest(
            F.col("inner_gap"),
            F.datediff(F.col("first_day"), jan1),
            F.datediff(dec31, F.col("last_day")),
        )
    )
    return out.select(
        "cell_id",
        F.coalesce("active_days", F.lit(0)).cast("int").alias("active_days"),
        (F.lit(365) - F.coalesce("active_days", F.lit(0))).cast("int").alias("silent_days"),
        longest.cast("int").alias("longest_silent_run"),
        "first_day",
        "last_day",
    )


def cohort_retention(clean: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Share of each 2025 signup cohort with usage in each later month of 2025."""
    cohort = subscribers.filter(_in_2025("signup_ts")).select(
        "subscriber_id", month_start("signup_ts").alias("cohort_month")
    )
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    last_offset = F.months_between(F.lit("2025-12-01").cast("date"), "cohort_month").cast("int")
    grid = sizes.select(
        "cohort_month", "cohort_size",
        F.explode(F.sequence(F.lit(0), last_offset)).alias("month_offset"),
    )
    active_months = (
        clean.filter(_in_2025())
        .select("subscriber_id", month_start("event_ts").alias("active_month"))
        .distinct()
    )
    active = (
        cohort.join(active_months, "subscriber_id")
        .withColumn(
            "month_offset",
            F.months_between("active_month", "cohort_month").cast("int"),
        )
        .filter(F.col("month_offset") >= 0)
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("n_active"))
    )
    out = grid.join(active, ["cohort_month", "month_offset"], "left").withColumn(
        "n_active", F.coalesce("n_active", F.lit(0)).cast("bigint")
    )
    return out.select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "n_active",
        (F.col("n_active") / F.col("cohort_size")).alias("retention"),
    )


def subscriber_activity_status(clean: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Year-end status of every subscriber: ended, new, active or dormant."""
    start_30d = ntz("2025-12-02 00:00:00")
    asof = ntz("2026-01-01 00:00:00")
    in_30d = (F.col("event_ts") >= start_30d) & (F.col("event_ts") < asof)
    usage = clean.groupBy("subscriber_id").agg(
        F.max("event_ts").alias("last_usage_ts"),
        F.count(F.when(in_30d, 1)).alias("n_records_30d"),
    )
    s = subscribers.select("subscriber_id", "signup_ts", "ended_ts").join(
        usage, "subscriber_id", "left"
    )
    n30 = F.coalesce("n_records_30d", F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("ended_ts").isNotNull(), "ended")
        .when((F.col("signup_ts") >= start_30d) & (F.col("signup_ts") < asof), "new")
        .when(n30 > 0, "active")
        .otherwise("dormant")
    )
    return s.select("subscriber_id", status.alias("status"), "last_usage_ts", n30.alias("n_records_30d"))


def _clean(sql: str) -> str:
    return f"WITH clean AS ({CLEAN_USAGE_SQL})\n{sql}"


CELL_HOURLY_LOAD_SQL = _clean("""
SELECT u.cell_id, date_trunc('hour', event_ts) AS event_hour, c.region, c.technology,
       count(*) AS n_records, count(DISTINCT subscriber_id) AS n_subscribers,
       CAST(coalesce(sum(volume_kb), 0) AS BIGINT) AS data_kb,
       CAST(coalesce(sum(CASE WHEN kind = 'voice' THEN duration_s END), 0) AS BIGINT) AS voice_seconds
FROM clean u LEFT JOIN cells c ON u.cell_id = c.cell_id
WHERE u.cell_id IS NOT NULL
GROUP BY u.cell_id, date_trunc('hour', event_ts), c.region, c.technology
""")

TOP_DATA_USERS_MONTHLY_SQL = _clean("""
SELECT * FROM (
  SELECT event_month, subscriber_id, data_kb,
         CAST(rank() OVER (PARTITION BY event_month ORDER BY data_kb DESC) AS INTEGER) AS rnk
  FROM (SELECT CAST(date_trunc('month', event_ts) AS DATE) AS event_month, subscriber_id,
               CAST(coalesce(sum(volume_kb), 0) AS BIGINT) AS data_kb
        FROM clean WHERE kind = 'data' GROUP BY ALL)
) WHERE rnk <= 10
""")

DATA_SESSIONS_SQL = _clean("""
, d AS (
  SELECT *, lag(event_ts) OVER (PARTITION BY subscriber_id ORDER BY event_ts, record_id) AS prev
  FROM clean WHERE kind = 'data'
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR event_ts > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
           OVER (PARTITION BY subscriber_id ORDER BY event_ts, record_id) AS sid
  FROM d
)
SELECT subscriber_id, min(event_ts) AS session_start,
       max(event_ts + to_seconds(coalesce(duration_s, 0))) AS session_end,
       count(*) AS n_records, CAST(coalesce(sum(volume_kb), 0) AS BIGINT) AS data_kb,
       count(DISTINCT cell_id) AS n_cells
FROM s GROUP BY subscriber_id, sid
""")

KIND_DAILY_MOVING_AVERAGE_SQL = _clean("""
, grid AS (
  SELECT CAST(d AS DATE) AS day, k AS kind
  FROM generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d),
       (VALUES ('voice'), ('sms'), ('data')) v(k)
), c AS (
  SELECT CAST(event_ts AS DATE) AS day, kind, count(*) AS n FROM clean
  WHERE event_ts >= TIMESTAMP '2025-01-01' AND event_ts < TIMESTAMP '2026-01-01' GROUP BY ALL
)
SELECT g.day, g.kind, CAST(coalesce(c.n, 0) AS BIGINT) AS n_records,
       avg(coalesce(c.n, 0)) OVER (PARTITION BY g.kind ORDER BY g.day
                                   ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma7
FROM grid g LEFT JOIN c ON g.day = c.day AND g.kind = c.kind
""")

ROAMING_SHARE_MONTHLY_SQL = _clean("""
SELECT coalesce(s.home_region, 'UNKNOWN') AS home_region,
       CAST(date_trunc('month', u.event_ts) AS DATE) AS event_month,
       count(*) AS n_records, count(*) FILTER (WHERE roaming) AS n_roaming,
       (count(*) FILTER (WHERE roaming)) / count(*) AS roaming_share,
       CAST(coalesce(sum(CASE WHEN roaming THEN round(charge * 100) END), 0) AS BIGINT)
         AS roaming_charge_cents
FROM clean u LEFT JOIN subscribers s ON u.subscriber_id = s.subscriber_id
GROUP BY ALL
""")

USAGE_LATENESS_PROFILE_SQL = _clean("""
, l AS (SELECT CAST(event_ts AS DATE) AS day,
               (epoch_us(received_ts) - epoch_us(event_ts)) / 1e6 AS x FROM clean)
SELECT day, count(*) AS n_records, count(*) FILTER (WHERE x > 3600) AS n_over_1h,
       count(*) FILTER (WHERE x < 0) AS n_negative,
       quantile_disc(x, 0.5) AS p50_s, quantile_disc(x, 0.99) AS p99_s, max(x) AS max_s
FROM l GROUP BY day
""")

CELL_SILENT_DAYS_SQL = _clean("""
, d AS (SELECT DISTINCT cell_id, CAST(event_ts AS DATE) AS day FROM clean
        WHERE cell_id IS NOT NULL AND event_ts >= TIMESTAMP '2025-01-01'
          AND event_ts < TIMESTAMP '2026-01-01'),
g AS (SELECT cell_id, day, day - lag(day) OVER (PARTITION BY cell_id ORDER BY day) - 1 AS gap FROM d),
a AS (SELECT cell_id, count(*) AS n, min(day) AS f, max(day) AS l, coalesce(max(gap), 0) AS ig
      FROM g GROUP BY cell_id)
SELECT c.cell_id, CAST(coalesce(n, 0) AS INTEGER) AS active_days,
       CAST(365 - coalesce(n, 0) AS INTEGER) AS silent_days,
       CAST(CASE WHEN n IS NULL THEN 365
            ELSE greatest(ig, f - DATE '2025-01-01', DATE '2025-12-31' - l) END AS INTEGER)
         AS longest_silent_run,
       f AS first_day, l AS last_day
FROM cells c LEFT JOIN a ON c.cell_id = a.cell_id
""")

COHORT_RETENTION_SQL = _clean("""
, co AS (SELECT subscriber_id, CAST(date_trunc('month', signup_ts) AS DATE) AS cohort_month
         FROM subscribers WHERE signup_ts >= TIMESTAMP '2025-01-01' AND signup_ts < TIMESTAMP '2026-01-01'),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM co GROUP BY ALL),
grid AS (SELECT cohort_month, cohort_size, CAST(o AS INTEGER) AS month_offset
         FROM sz, range(0, 12) t(o)
         WHERE cohort_month + to_months(CAST(o AS INTEGER)) <= DATE '2025-12-01'),
am AS (SELECT DISTINCT subscriber_id, CAST(date_trunc('month', event_ts) AS DATE) AS m FROM clean
       WHERE event_ts >= TIMESTAMP '2025-01-01' AND event_ts < TIMESTAMP '2026-01-01'),
act AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS month_offset,
               count(*) AS n FROM co JOIN am USING (subscriber_id) WHERE m >= cohort_month GROUP BY ALL)
SELECT g.cohort_month, g.month_offset, g.cohort_size, CAST(coalesce(n, 0) AS BIGINT) AS n_active,
       coalesce(n, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN act a ON g.cohort_month = a.cohort_month AND g.month_offset = a.month_offset
""")

SUBSCRIBER_ACTIVITY_STATUS_SQL = _clean("""
, u AS (SELECT subscriber_id, max(event_ts) AS last_usage_ts,
               count(*) FILTER (WHERE event_ts >= TIMESTAMP '2025-12-02'
                                  AND event_ts < TIMESTAMP '2026-01-01') AS n30
        FROM clean GROUP BY ALL)
SELECT s.subscriber_id,
       CASE WHEN ended_ts IS NOT NULL THEN 'ended'
            WHEN signup_ts >= TIMESTAMP '2025-12-02' AND signup_ts < TIMESTAMP '2026-01-01' THEN 'new'
            WHEN coalesce(n30, 0) > 0 THEN 'active' ELSE 'dormant' END AS status,
       last_usage_ts, CAST(coalesce(n30, 0) AS BIGINT) AS n_records_30d
FROM subscribers s LEFT JOIN u ON s.subscriber_id = u.subscriber_id
""")

DAILY_USAGE_ANOMALIES_SQL = _clean("""
, x AS (SELECT subscriber_id, CAST(event_ts AS DATE) AS day, CAST(coalesce(sum(volume_kb), 0) AS HUGEINT) AS x
        FROM clean WHERE kind = 'data' AND event_ts >= TIMESTAMP '2025-01-01'
          AND event_ts < TIMESTAMP '2026-01-01' GROUP BY ALL),
w AS (SELECT a.subscriber_id, a.day, a.x,
             coalesce(sum(b.x), 0) AS s1, coalesce(sum(b.x * b.x), 0) AS s2
      FROM x a LEFT JOIN x b ON a.subscriber_id = b.subscriber_id
        AND b.day >= a.day - 28 AND b.day <= a.day - 1
      WHERE a.day >= DATE '2025-01-29' AND a.x > 0
      GROUP BY a.subscriber_id, a.day, a.x)
SELECT subscriber_id, day, CAST(x AS BIGINT) AS data_kb, s1 / 28.0 AS baseline_mean,
       sqrt(CAST(28 * s2 - s1 * s1 AS DOUBLE)) / 28.0 AS baseline_sd,
       (x - s1 / 28.0) / (sqrt(CAST(28 * s2 - s1 * s1 AS DOUBLE)) / 28.0) AS z
FROM w
WHERE 28 * s2 - s1 * s1 > 0 AND 28 * x - s1 > 0
  AND CAST(28 * x - s1 AS DOUBLE) * CAST(28 * x - s1 AS DOUBLE) > 9 * CAST(28 * s2 - s1 * s1 AS DOUBLE)
""")
