"""The window-based change-feed jobs agree with a direct row-by-row replay of the feed."""

import datetime as dt

import pandas as pd
import pytest

from kestrel import jobs
from kestrel.plans import subscribers as subs
from tests.feed_replay import TRACKED, history, replay
from tests.oracle import duck, rows_of


def _frames(base):
    return duck(base, "SELECT * FROM subscribers"), duck(base, "SELECT * FROM subscriber_changes")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_merge_matches_replay(spark, request, folder):
    base = request.getfixturevalue(folder)
    s, c = _frames(base)
    state, _ = replay(s, c)
    expected = pd.DataFrame([tuple(r.values()) for r in state.values()], columns=list(next(iter(state.values())).keys()))
    got = jobs.subscriber_changes_merge(spark, base).toPandas()
    assert rows_of(got) == rows_of(expected[list(got.columns)])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_matches_replay(spark, request, folder):
    base = request.getfixturevalue(folder)
    s, c = _frames(base)
    expected = pd.DataFrame(history(s, c), columns=["subscriber_id", "version", "valid_from", "valid_to",
                                                    "is_current", *TRACKED])
    got = jobs.subscriber_history_scd2(spark, base).toPandas()
    assert rows_of(got) == rows_of(expected[list(got.columns)])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_migration_matches_replay(spark, request, folder):
    base = request.getfixturevalue(folder)
    s, c = _frames(base)
    state, _ = replay(s, c)
    touched_by_reset = set(c[c.op.isin(["I", "D"])].subscriber_id)
    moves = {}
    for r in s.to_dict("records"):
        sid = r["subscriber_id"]
        if sid not in state or sid in touched_by_reset:
            continue
        a = None if pd.isna(r["tariff_code"]) else r["tariff_code"]
        b = state[sid]["tariff_code"]
        if a != b:
            moves[(a, b)] = moves.get((a, b), 0) + 1
    got = jobs.tariff_migration_matrix(spark, base).toPandas()
    assert {(r.from_tariff, r.to_tariff): r.n_subscribers for r in got.itertuples()} == moves


def test_feed_rules_on_made_up_changes(spark):
    # Made-up snapshot and feed covering every rule: redelivery, update of a missing row,
    # delete then re-insert, a null in an update, and two changes at the same instant.
    t = dt.datetime
    snap = spark.createDataFrame(
        [(1, "m1", t(2020, 1, 1), "A", "north", 1980, "F", "web", "a@x", None),
         (2, "m2", t(2021, 1, 1), "B", "south", 1990, "M", "shop", None, None)],
        "subscriber_id BIGINT, msisdn STRING, signup_ts TIMESTAMP_NTZ, "
        "tariff_code STRING, home_region STRING, birth_year INT, gender STRING, channel STRING, "
        "email STRING, ended_ts TIMESTAMP_NTZ",
    )
    feed = spark.createDataFrame(
        [(10, 1, "U", t(2026, 1, 2), "C", None, None),
         (10, 1, "U", t(2026, 1, 2), "C", None, None),
         (11, 3, "U", t(2026, 1, 3), "Z", None, None),
         (12, 2, "D", t(2026, 1, 4), None, None, None),
         (13, 2, "I", t(2026, 1, 5), "D", "east", "b@x"),
         (14, 1, "U", t(2026, 1, 6), None, "west", None),
         (15, 1, "U", t(2026, 1, 6), "E", None, None)],
        "change_id BIGINT, subscriber_id BIGINT, op STRING, changed_ts TIMESTAMP_NTZ, tariff_code STRING, "
        "home_region STRING, email STRING",
    )
    cur = {r.subscriber_id: r for r in subs.subscriber_changes_merge(snap, feed).collect()}
    assert set(cur) == {1, 2}
    assert (cur[1].tariff_code, cur[1].home_region, cur[1].email, cur[1].msisdn) == ("E", "west", "a@x", "m1")
    assert (cur[2].tariff_code, cur[2].msisdn, cur[2].signup_ts) == ("D", None, t(2026, 1, 5))
    assert [r.change_id for r in subs.unknown_subscriber_updates(snap, feed).collect()] == [11]
    hist = sorted((r.subscriber_id, r.version, r.valid_from, r.valid_to, r.tariff_code)
                  for r in subs.subscriber_history_scd2(snap, feed).collect())
    assert hist == [
        (1, 1, t(2026, 1, 1), t(2026, 1, 2), "A"),
        (1, 2, t(2026, 1, 2), t(2026, 1, 6), "C"),
        (1, 3, t(2026, 1, 6), None, "E"),
        (2, 1, t(2026, 1, 1), t(2026, 1, 4), "B"),
        (2, 2, t(2026, 1, 5), None, "D"),
    ]
    again = subs.subscriber_changes_merge(snap, feed.unionByName(feed))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, subs.subscriber_changes_merge(snap, feed).collect()))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_subscriber_360_matches_replay(spark, request, folder):
    from kestrel.plans import usage_ingest

    base = request.getfixturevalue(folder)
    s, c = _frames(base)
    state, _ = replay(s, c)
    clean = duck(base, usage_ingest.CLEAN_USAGE_SQL)
    dec = clean[(clean.event_ts >= "2025-12-01") & (clean.event_ts < "2026-01-01")]
    data_kb = dec.groupby("subscriber_id").volume_kb.sum()
    voice = dec[dec.kind == "voice"].groupby("subscriber_id").duration_s.sum()
    inv = duck(base, "SELECT * FROM invoices")
    inv = inv[inv.status.str.strip().str.lower().isin(["open", "disputed"])]
    owed = (inv.amount * 100).round().astype("int64") - (inv.paid_amount * 100).round().fillna(0).astype("int64")
    balance = owed.groupby(inv.subscriber_id).sum()
    t = duck(base, "SELECT * FROM support_tickets")
    t = t[t.subscriber_id.notna()]
    open_t = t[t.closed_ts.isna()].groupby("subscriber_id").size()
    last_t = t.groupby("subscriber_id").opened_ts.max()
    got = {r.subscriber_id: r for r in jobs.subscriber_360(spark, base).collect()}
    assert set(got) == set(state)
    for sid, row in state.items():
        r = got[sid]
        assert (r.tariff_code, r.home_region) == (row["tariff_code"], row["home_region"])
        assert r.data_kb_dec == int(data_kb.get(sid, 0) or 0)
        assert r.voice_seconds_dec == int(voice.get(sid, 0) or 0)
        assert r.open_balance_cents == int(balance.get(sid, 0))
        assert r.open_tickets == int(open_t.get(sid, 0))
        lt = last_t.get(sid)
        assert (r.last_ticket_ts is None and (lt is None or pd.isna(lt))) or r.last_ticket_ts == lt


def test_history_write_is_repeatable(spark, sf001):
    import tempfile

    from kestrel.sources.tables import Tables

    t = Tables(spark, sf001)
    path = tempfile.mkdtemp(prefix="history-") + "/history"
    subs.write_subscriber_history(t.subscribers, t.subscriber_changes, path)
    first = sorted(map(tuple, spark.read.parquet(path).collect()), key=str)
    subs.write_subscriber_history(t.subscribers, t.subscriber_changes, path)
    assert sorted(map(tuple, spark.read.parquet(path).collect()), key=str) == first
