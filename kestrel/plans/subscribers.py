"""Subscriber state: the change-feed merge, versioned history and lifecycle reports.

The change feed (``subscriber_changes``) carries inserts (I), field updates (U, null = keep) and
deletes (D). Redelivered changes share a ``change_id``. Changes of a subscriber apply in
``changed_ts`` order, ties by ``change_id``. Rather than replaying each subscriber in Python,
the state after every change is derived with window functions: an I or D starts a new
*segment*; inside a segment each field is the last non-null value written by the segment's
changes, falling back to the snapshot in the segment before the first I/D.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import floor_days_between, month_start, ntz, or_unknown
from kestrel.functions.stats import chi2_p
from kestrel.operators.dedup import keep_first
from kestrel.plans.usage_ingest import CLEAN_USAGE_SQL

SNAPSHOT_TS = "2026-01-01 00:00:00"
TRACKED = ["tariff_code", "home_region", "email"]
SNAPSHOT_COLUMNS = [
    "subscriber_id",
    "msisdn",
    "signup_ts",
    "tariff_code",
    "home_region",
    "birth_year",
    "gender",
    "channel",
    "email",
    "ended_ts",
]


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id (redeliveries are identical copies)."""
    return keep_first(changes, ["change_id"], [F.col("changed_ts")])


def change_states(subscribers: DataFrame, changes: DataFrame) -> DataFrame:
    """The subscriber's state after every change, one row per distinct change.

    Columns: subscriber_id, change_id, changed_ts, op, ``exists`` (row present after the
    change), ``applied`` (false for a U on a missing row), ``segment`` (number of I/D so far),
    the tracked fields and ``signup_ts`` after the change.
    """
    ch = distinct_changes(changes)
    snap = subscribers.select(
        "subscriber_id",
        F.lit(True).alias("_snap"),
        *[F.col(c).alias(f"_s_{c}") for c in TRACKED],
        F.col("signup_ts").alias("_s_signup_ts"),
    )
    ch = ch.join(snap, "subscriber_id", "left")
    order = [F.col("changed_ts"), F.col("change_id")]
    upto = Window.partitionBy("subscriber_id").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reset = F.col("op").isin("I", "D")
    ch = ch.withColumn("segment", F.sum(reset.cast("int")).over(upto))
    ch = ch.withColumn(
        "_seg_op", F.last(F.when(reset, F.col("op")), ignorenulls=True).over(upto)
    )
    seg_exists = F.when(F.col("_seg_op") == "I", True).when(
        F.col("_seg_op") == "D", False
    ).otherwise(F.coalesce(F.col("_snap"), F.lit(False)))
    ch = ch.withColumn("exists", seg_exists)
    in_seg = Window.partitionBy("subscriber_id", "segment").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    writes = F.col("op").isin("I", "U") & F.col("exists")
    for c in TRACKED:
        written = F.last(F.when(writes, F.col(c)), ignorenulls=True).over(in_seg)
        base = F.when(F.col("segment") == 0, F.col(f"_s_{c}"))
        ch = ch.withColumn(f"_new_{c}", F.when(F.col("exists"), F.coalesce(written, base)))
    seg_signup = F.when(F.col("segment") == 0, F.col("_s_signup_ts")).otherwise(
        F.first("changed_ts").over(in_seg)
    )
    ch = ch.withColumn("_new_signup_ts", F.when(F.col("exists"), seg_signup))
    ch = ch.withColumn("applied", ~((F.col("op") == "U") & ~F.col("exists")))
    return ch.select(
        "subscriber_id",
        "change_id",
        "changed_ts",
        "op",
        "exists",
        "applied",
        "segment",
        *[F.col(f"_new_{c}").alias(c) for c in TRACKED],
        F.col("_new_signup_ts").alias("signup_ts"),
    )


def _final_states(subscribers: DataFrame, changes: DataFrame) -> DataFrame:
    states = change_states(subscribers, changes)
    w = Window.partitionBy("subscriber_id").orderBy(F.col("changed_ts").desc(), F.col("change_id").desc())
    return states.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") == 1).drop("_pos")


def subscriber_changes_merge(subscribers: DataFrame, changes: DataFrame) -> DataFrame:
    """The current subscriber table: the snapshot with the change feed applied."""
    final = _final_states(subscribers, changes)
    untouched = subscribers.join(final.select("subscriber_id"), "subscriber_id", "left_anti")
    snap_rest = subscribers.select(
        "subscriber_id", *[F.col(c).alias(f"_o_{c}") for c in SNAPSHOT_COLUMNS[1:]]
    )
    changed = final.filter(F.col("exists")).join(snap_rest, "subscriber_id", "left")
    keep_snapshot = F.col("segment") == 0

    def other(c: str) -> F.Column:
        return F.when(keep_snapshot, F.col(f"_o_{c}"))

    changed = changed.select(
        "subscriber_id",
        other("msisdn").alias("msisdn"),
        "signup_ts",
        "tariff_code",
        "home_region",
        other("birth_year").alias("birth_year"),
        other("gender").alias("gender"),
        other("channel").alias("channel"),
        "email",
        other("ended_ts").alias("ended_ts"),
    )
    return untouched.select(*SNAPSHOT_COLUMNS).unionByName(changed)


def unknown_subscriber_updates(subscribers: DataFrame, changes: DataFrame) -> DataFrame:
    """Updates that named a subscriber missing at that point; they are ignored by the merge."""
    return change_states(subscribers, changes).filter(~F.col("applied")).select(
        "change_id", "subscriber_id", "changed_ts"
    )


def write_current_subscribers(subscribers: DataFrame, changes: DataFrame, path: str) -> None:
    """Write the merged table; a rerun over the same feed rewrites identical content."""
    subscriber_changes_merge(subscribers, changes).write.mode("overwrite").parquet(path)


def subscriber_history_scd2(subscribers: DataFrame, changes: DataFrame) -> DataFrame:
    """Type-2 history of tariff, region and e-mail: one row per version with validity range."""
    states = change_states(subscribers, changes)
    # One step per subscriber and changed_ts: the state after its last change.
    w_last = Window.partitionBy("subscriber_id", "changed_ts").orderBy(F.col("change_id").desc())
    steps = (
        states.withColumn("_has_i", F.max((F.col("op") == "I").cast("int")).over(
            Window.partitionBy("subscriber_id", "changed_ts")
        ))
        .withColumn("_pos", F.row_number().over(w_last))
        .filter(F.col("_pos") == 1)
        .select("subscriber_id", F.col("changed_ts").alias("ts"), "exists", "_has_i", *TRACKED)
    )
    snap = subscribers.select(
        "subscriber_id",
        ntz(SNAPSHOT_TS).alias("ts"),
        F.lit(True).alias("exists"),
        F.lit(0).alias("_has_i"),
        *TRACKED,
    )
    seq = snap.withColumn("_k", F.lit(0)).unionByName(steps.withColumn("_k", F.lit(1)))
    w = Window.partitionBy("subscriber_id").orderBy("_k", "ts")
    prev_exists = F.coalesce(F.lag("exists").over(w), F.lit(False))
    changed = F.lit(False)
    for c in TRACKED:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    seq = seq.withColumn(
        "_opens", F.col("exists") & ((F.col("_has_i") == 1) | ~prev_exists | changed)
    ).withColumn("_closes", prev_exists & (~F.col("exists") | F.col("_opens")))
    bounds = seq.filter(F.col("_opens") | F.col("_closes"))
    wb = Window.partitionBy("subscriber_id").orderBy("_k", "ts")
    bounds = bounds.withColumn("valid_to", F.lead("ts").over(wb))
    versions = bounds.filter(F.col("_opens"))
    wv = Window.partitionBy("subscriber_id").orderBy("_k", "ts")
    return versions.select(
        "subscriber_id",
        F.row_number().over(wv).cast("int").alias("version"),
        F.col("ts").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *TRACKED,
    )


def write_subscriber_history(subscribers: DataFrame, changes: DataFrame, path: str) -> None:
    """Write the history table; it is derived whole from snapshot and feed, so a rerun over the
    same feed writes the same versions."""
    subscriber_history_scd2(subscribers, changes).write.mode("overwrite").parquet(path)


def tariff_migration_matrix(subscribers: DataFrame, changes: DataFrame) -> DataFrame:
    """Subscribers per (snapshot tariff, tariff after the feed) pair where the two differ."""
    after = subscriber_changes_merge(subscribers, changes).select(
        "subscriber_id", F.col("tariff_code").alias("to_tariff"), F.col("signup_ts").alias("_su")
    )
    before = subscribers.select(
        "subscriber_id", F.col("tariff_code").alias("from_tariff"), F.col("signup_ts").alias("_sb")
    )
    final = _final_states(subscribers, changes).select("subscriber_id", "segment")
    j = before.join(after, "subscriber_id").join(final, "subscriber_id", "left")
    # A subscriber deleted or re-inserted during the feed is a new row, not a migration.
    kept = j.filter(F.coalesce(F.col("segment"), F.lit(0)) == 0)
    return (
        kept.filter(~F.col("from_tariff").eqNullSafe(F.col("to_tariff")))
        .groupBy("from_tariff", "to_tariff")
        .agg(F.count(F.lit(1)).alias("n_subscribers"))
    )


def churn_feature_table(
    subscribers: DataFrame, clean: DataFrame, invoices: DataFrame, tickets: DataFrame
) -> DataFrame:
    """One model-ready row per subscriber: tenure, usage, contacts, tickets, late bills, label."""
    usage = clean.groupBy("subscriber_id").agg(
        F.count(F.when(F.col("kind") == "voice", 1)).alias("n_voice"),
        (F.coalesce(F.sum(F.when(F.col("kind") == "voice", F.col("duration_s"))), F.lit(0)) / 60.0).alias(
            "voice_minutes"
        ),
        F.count(F.when(F.col("kind") == "data", 1)).alias("n_data"),
        (F.coalesce(F.sum(F.when(F.col("kind") == "data", F.col("volume_kb"))), F.lit(0)) / 1024.0).alias(
            "data_mb"
        ),
        F.countDistinct(
            F.when(F.col("other_party_id") != F.col("subscriber_id"), F.col("other_party_id"))
        ).alias("distinct_contacts"),
    )
    n_tickets = tickets.filter(F.col("subscriber_id").isNotNull()).groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("n_tickets")
    )
    status = F.lower(F.trim("status"))
    late = (F.col("paid_ts") > F.col("due_ts")) | (
        F.col("paid_ts").isNull() & (F.col("due_ts") < ntz("2026-02-01 00:00:00"))
    )
    late_bills = invoices.filter((status != "void") & late).groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("n_late_bills")
    )
    end = F.coalesce(F.col("ended_ts"), ntz(SNAPSHOT_TS))
    s = subscribers.select(
        "subscriber_id",
        or_unknown("tariff_code").alias("tariff_code"),
        floor_days_between(end, F.col("signup_ts")).alias("tenure_days"),
        F.col("ended_ts").isNotNull().cast("int").alias("churned"),
    )
    j = s.join(usage, "subscriber_id", "left").join(n_tickets, "subscriber_id", "left").join(
        late_bills, "subscriber_id", "left"
    )
    zero = {"n_voice": "bigint", "voice_minutes": "double", "n_data": "bigint", "data_mb": "double",
            "distinct_contacts": "bigint", "n_tickets": "bigint", "n_late_bills": "bigint"}
    return j.select(
        "subscriber_id",
        "tariff_code",
        "tenure_days",
        *[F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c) for c, t in zero.items()],
        "churned",
    )


def write_churn_features(features: DataFrame, path: str) -> None:
    """Write the feature table that model training reads (replaced on every run)."""
    features.write.mode("overwrite").parquet(path)


def monthly_churn_rate(subscribers: DataFrame) -> DataFrame:
    """Subscribers active at the start of each 2025 month, those ending in it, and the rate.

    Each subscriber expands to the (at most twelve) months it was active at the start of,
    so no calendar-by-subscriber cross product is formed.
    """
    s = subscribers.select(
        or_unknown("tariff_code").alias("tariff_code"), "signup_ts", "ended_ts"
    )
    first = F.greatest(
        F.add_months(month_start("signup_ts"), 1), F.lit("2025-01-01").cast("date")
    )
    last = F.least(
        F.coalesce(month_start("ended_ts"), F.lit("2025-12-01").cast("date")),
        F.lit("2025-12-01").cast("date"),
    )
    active = s.select(
        "tariff_code",
        F.explode(
            F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).otherwise(
                F.array().cast("array<date>")
            )
        ).alias("month"),
        F.lit(1).alias("a"),
        F.lit(0).alias("e"),
    )
    ended = s.filter(
        (F.col("ended_ts") >= ntz("2025-01-01 00:00:00")) & (F.col("ended_ts") < ntz(SNAPSHOT_TS))
    ).select("tariff_code", month_start("ended_ts").alias("month"), F.lit(0).alias("a"), F.lit(1).alias("e"))
    agg = active.unionByName(ended).groupBy("month", "tariff_code").agg(
        F.sum("a").cast("bigint").alias("n_active_start"), F.sum("e").cast("bigint").alias("n_ended")
    )
    return agg.withColumn(
        "churn_rate",
        F.when(F.col("n_active_start") > 0, F.col("n_ended") / F.col("n_active_start")),
    )


def tenure_survival_curve(subscribers: DataFrame) -> DataFrame:
    """Kaplan-Meier survival of tenure in days; active subscribers are censored at the snapshot.

    Subscribers are first reduced to one row per distinct tenure value, a table bounded by the
    number of days in the service's history, so the running sums run over a small table.
    """
    s = subscribers.filter(
        F.col("ended_ts").isNull() | (F.col("ended_ts") >= F.col("signup_ts"))
    ).select(
        floor_days_between(F.coalesce("ended_ts", ntz(SNAPSHOT_TS)), F.col("signup_ts")).alias("t"),
        F.col("ended_ts").isNotNull().alias("event"),
    )
    per_t = s.groupBy("t").agg(
        F.count(F.lit(1)).alias("n_t"), F.count(F.when(F.col("event"), 1)).alias("d")
    )
    desc = Window.orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = per_t.withColumn("n_at_risk", F.sum("n_t").over(desc)).filter(F.col("d") > 0)
    asc = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    factor = F.lit(1.0) - F.col("d") / F.col("n_at_risk")
    out = at_risk.withColumn("_zero", F.max((factor <= 0).cast("int")).over(asc)).withColumn(
        "_log", F.sum(F.when(factor > 0, F.log(factor)).otherwise(F.lit(0.0))).over(asc)
    )
    return out.select(
        F.col("t").cast("int").alias("tenure_days"),
        F.col("n_at_risk").cast("bigint"),
        F.col("d").cast("bigint").alias("n_events"),
        F.when(F.col("_zero") == 1, F.lit(0.0)).otherwise(F.exp("_log")).alias("survival"),
    )


def tariff_churn_chi_square(subscribers: DataFrame) -> DataFrame:
    """Pearson chi-square test of independence between tariff and churn.

    Subscribers are reduced to one row per tariff (churned and retained counts); the expected
    counts and the statistic are then computed over that small contingency table, including
    cells whose observed count is zero.
    """
    rows = subscribers.groupBy(or_unknown("tariff_code").alias("tariff")).agg(
        F.count(F.when(F.col("ended_ts").isNotNull(), 1)).alias("o1"),
        F.count(F.when(F.col("ended_ts").isNull(), 1)).alias("o0"),
    )
    whole = Window.partitionBy()
    c1 = F.sum("o1").over(whole)
    c0 = F.sum("o0").over(whole)
    t = rows.withColumn("c1", c1).withColumn("c0", c0).withColumn("n", c1 + c0).withColumn(
        "r", F.col("o1") + F.col("o0")
    )

    def term(o: str, c: str) -> F.Column:
        e = F.col("r") * F.col(c) / F.col("n")
        return F.when(F.col(c) > 0, F.pow(F.col(o) - e, 2) / e).otherwise(F.lit(0.0))

    agg = t.agg(
        F.sum(term("o1", "c1") + term("o0", "c0")).alias("chi2"),
        F.count(F.lit(1)).alias("n_rows"),
        F.first((F.col("c1") > 0).cast("int") + (F.col("c0") > 0).cast("int")).alias("n_cols"),
        F.first("n").alias("n"),
    )
    dof = ((F.col("n_rows") - 1) * (F.col("n_cols") - 1)).cast("int")
    return agg.select(
        F.col("n").cast("bigint").alias("n"),
        "chi2",
        dof.alias("dof"),
        chi2_p(F.col("chi2"), dof).alias("p_value"),
    )


def _uniform_key(col: str, seed: int) -> F.Column:
    """A reproducible uniform number in [0, 1) per id and seed (stable under task retries)."""
    h = F.xxhash64(F.col(col), F.lit(seed))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_subscriber_sample(
    subscribers: DataFrame, fraction: float = 0.01, seed: int = 7
) -> DataFrame:
    """Exactly ceil(fraction * n) distinct random subscribers from every stratum.

    Every row gets a uniform key from a seeded hash of its id; the sample of a stratum is its k
    smallest keys. To avoid sorting whole strata, rows are first pre-filtered by a key threshold
    that keeps about k + 6*sqrt(k) + 16 rows per stratum; a stratum left with fewer than k
    survivors (very rare) is recomputed exactly from all of its rows.
    """
    strata = ["home_region", "tariff_code"]
    keyed = subscribers.select("subscriber_id", *strata).withColumn(
        "_u", _uniform_key("subscriber_id", seed)
    )
    sizes = (
        keyed.groupBy(*strata)
        .agg(F.count(F.lit(1)).alias("stratum_size"))
        .withColumn("_k", F.ceil(F.lit(fraction) * F.col("stratum_size")).cast("bigint"))
        .withColumn(
            "_t",
            F.least(
                F.lit(1.0),
                (F.col("_k") + F.lit(6) * F.sqrt("_k") + F.lit(16)) / F.col("stratum_size"),
            ),
        )
        .select(*[F.col(c).alias(f"_g_{c}") for c in strata], "stratum_size", "_k", "_t")
    )

    def same(prefix: str) -> F.Column:
        return F.col(strata[0]).eqNullSafe(F.col(prefix + strata[0])) & F.col(
            strata[1]
        ).eqNullSafe(F.col(prefix + strata[1]))

    j = keyed.join(sizes, same("_g_")).drop(*[f"_g_{c}" for c in strata])
    w = Window.partitionBy(*strata).orderBy("_u", "subscriber_id")
    cand = j.filter(F.col("_u") < F.col("_t")).withColumn("_r", F.row_number().over(w))
    short = (
        cand.groupBy(*strata)
        .agg(F.count(F.lit(1)).alias("_m"), F.first("_k").alias("_k2"))
        .filter(F.col("_m") < F.col("_k2"))
        .select(*[F.col(c).alias(f"_x_{c}") for c in strata])
    )
    fast = cand.join(short, same("_x_"), "left_anti").filter(F.col("_r") <= F.col("_k"))
    slow = (
        j.join(short, same("_x_"), "left_semi")
        .withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") <= F.col("_k"))
    )
    cols = ["subscriber_id", *strata, "stratum_size"]
    return fast.select(*cols).unionByName(slow.select(*cols))


MONTHLY_CHURN_RATE_SQL = """
WITH m AS (SELECT CAST(d AS DATE) AS month FROM generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) t(d)),
s AS (SELECT coalesce(tariff_code, 'UNKNOWN') AS tariff_code, signup_ts, ended_ts FROM subscribers),
c AS (SELECT month, tariff_code,
             count(*) FILTER (WHERE signup_ts < month AND (ended_ts IS NULL OR ended_ts >= month)) AS n_active_start,
             count(*) FILTER (WHERE ended_ts >= month AND ended_ts < month + INTERVAL 1 MONTH) AS n_ended
      FROM m, s GROUP BY ALL)
SELECT month, tariff_code, n_active_start, n_ended,
       CASE WHEN n_active_start > 0 THEN n_ended / n_active_start END AS churn_rate
FROM c WHERE n_active_start > 0 OR n_ended > 0
"""

TENURE_SURVIVAL_CURVE_SQL = """
WITH s AS (SELECT CAST(floor((epoch_us(coalesce(ended_ts, TIMESTAMP '2026-01-01')) - epoch_us(signup_ts)) / 86400000000) AS INTEGER) AS t,
                  ended_ts IS NOT NULL AS ev
           FROM subscribers WHERE ended_ts IS NULL OR ended_ts >= signup_ts),
e AS (SELECT t, count(*) FILTER (WHERE ev) AS d FROM s GROUP BY t HAVING count(*) FILTER (WHERE ev) > 0),
r AS (SELECT e.t, e.d, (SELECT count(*) FROM s WHERE s.t >= e.t) AS n FROM e)
SELECT t AS tenure_days, n AS n_at_risk, d AS n_events,
       exp(sum(ln(1 - d / n)) OVER (ORDER BY t)) AS survival
FROM r
"""


def subscriber_360(
    subscribers: DataFrame, changes: DataFrame, clean: DataFrame, invoices: DataFrame, tickets: DataFrame
) -> DataFrame:
    """One serving row per current subscriber: state, December usage, open balance, tickets.

    Every source is reduced to one row per subscriber before the joins.
    """
    current = subscriber_changes_merge(subscribers, changes).select("subscriber_id", "tariff_code", "home_region")
    dec = (F.col("event_ts") >= ntz("2025-12-01 00:00:00")) & (F.col("event_ts") < ntz("2026-01-01 00:00:00"))
    usage = clean.filter(dec).groupBy("subscriber_id").agg(
        F.sum("volume_kb").alias("data_kb_dec"),
        F.sum(F.when(F.col("kind") == "voice", F.col("duration_s"))).alias("voice_seconds_dec"),
    )
    status = F.lower(F.trim("status"))
    owed = F.round(F.col("amount") * 100).cast("bigint") - F.coalesce(
        F.round(F.col("paid_amount") * 100).cast("bigint"), F.lit(0)
    )
    balance = invoices.filter(status.isin("open", "disputed")).groupBy("subscriber_id").agg(
        F.sum(owed).alias("open_balance_cents")
    )
    tix = tickets.filter(F.col("subscriber_id").isNotNull()).groupBy("subscriber_id").agg(
        F.count(F.when(F.col("closed_ts").isNull(), 1)).alias("open_tickets"),
        F.max("opened_ts").alias("last_ticket_ts"),
    )
    j = current.join(usage, "subscriber_id", "left").join(balance, "subscriber_id", "left").join(
        tix, "subscriber_id", "left"
    )
    return j.select(
        "subscriber_id", "tariff_code", "home_region",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["data_kb_dec", "voice_seconds_dec", "open_balance_cents", "open_tickets"]],
        "last_ticket_ts",
    )


def write_subscriber_360(profile: DataFrame, path: str) -> None:
    """Refresh the serving table by overwrite (the profile is recomputed whole each run)."""
    profile.write.mode("overwrite").parquet(path)


CHURN_FEATURE_TABLE_SQL = """
WITH clean AS ({clean}),
u AS (SELECT subscriber_id, count(*) FILTER (WHERE kind = 'voice') AS n_voice,
             coalesce(sum(duration_s) FILTER (WHERE kind = 'voice'), 0) / 60.0 AS voice_minutes,
             count(*) FILTER (WHERE kind = 'data') AS n_data,
             coalesce(sum(volume_kb) FILTER (WHERE kind = 'data'), 0) / 1024.0 AS data_mb,
             count(DISTINCT other_party_id) FILTER (WHERE other_party_id <> subscriber_id) AS distinct_contacts
      FROM clean GROUP BY ALL),
t AS (SELECT subscriber_id, count(*) AS n_tickets FROM support_tickets WHERE subscriber_id IS NOT NULL GROUP BY ALL),
b AS (SELECT subscriber_id, count(*) AS n_late_bills FROM invoices
      WHERE lower(trim(status)) <> 'void'
        AND (paid_ts > due_ts OR (paid_ts IS NULL AND due_ts < TIMESTAMP '2026-02-01')) GROUP BY ALL)
SELECT s.subscriber_id, coalesce(tariff_code, 'UNKNOWN') AS tariff_code,
       CAST(floor((epoch_us(coalesce(ended_ts, TIMESTAMP '2026-01-01')) - epoch_us(signup_ts)) / 86400000000) AS INTEGER)
         AS tenure_days,
       coalesce(n_voice, 0) AS n_voice, coalesce(voice_minutes, 0.0) AS voice_minutes,
       coalesce(n_data, 0) AS n_data, coalesce(data_mb, 0.0) AS data_mb,
       coalesce(distinct_contacts, 0) AS distinct_contacts, coalesce(n_tickets, 0) AS n_tickets,
       coalesce(n_late_bills, 0) AS n_late_bills, CAST(ended_ts IS NOT NULL AS INTEGER) AS churned
FROM subscribers s LEFT JOIN u ON s.subscriber_id = u.subscriber_id
LEFT JOIN t ON s.subscriber_id = t.subscriber_id LEFT JOIN b ON s.subscriber_id = b.subscriber_id
""".replace("{clean}", CLEAN_USAGE_SQL)
