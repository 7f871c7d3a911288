"""A direct, row-by-row replay of the subscriber change feed, used as a brute-force reference."""

from __future__ import annotations

import datetime as dt

import pandas as pd

TRACKED = ["tariff_code", "home_region", "email"]
COLUMNS = ["subscriber_id", "msisdn", "signup_ts", "tariff_code", "home_region", "birth_year", "gender",
           "channel", "email", "ended_ts"]
SNAPSHOT = dt.datetime(2026, 1, 1)


def _nn(v):
    return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v


def ordered_changes(changes: pd.DataFrame) -> list[dict]:
    ch = changes.drop_duplicates("change_id")
    rows = [{k: _nn(v) for k, v in r.items()} for r in ch.to_dict("records")]
    return sorted(rows, key=lambda r: (r["changed_ts"], r["change_id"]))


def replay(subscribers: pd.DataFrame, changes: pd.DataFrame):
    state = {r["subscriber_id"]: {k: _nn(v) for k, v in r.items()} for r in subscribers.to_dict("records")}
    ignored = []
    for c in ordered_changes(changes):
        sid = c["subscriber_id"]
        if c["op"] == "I":
            row = {k: None for k in COLUMNS}
            row.update(subscriber_id=sid, signup_ts=c["changed_ts"], **{f: c[f] for f in TRACKED})
            state[sid] = row
        elif c["op"] == "U":
            if sid not in state:
                ignored.append(c["change_id"])
                continue
            for f in TRACKED:
                if c[f] is not None:
                    state[sid][f] = c[f]
        elif c["op"] == "D":
            state.pop(sid, None)
    return state, ignored


def history(subscribers: pd.DataFrame, changes: pd.DataFrame) -> list[tuple]:
    cur = {}
    versions = {}
    for r in subscribers.to_dict("records"):
        sid = r["subscriber_id"]
        cur[sid] = {f: _nn(r[f]) for f in TRACKED}
        versions[sid] = [[SNAPSHOT, None, dict(cur[sid])]]
    by_step = {}
    for c in ordered_changes(changes):
        by_step.setdefault((c["subscriber_id"], c["changed_ts"]), []).append(c)
    for (sid, ts), cs in sorted(by_step.items(), key=lambda kv: (kv[0][1], kv[0][0])):
        before = cur.get(sid)
        after = None if before is None else dict(before)
        has_i = False
        for c in cs:
            if c["op"] == "I":
                after = {f: c[f] for f in TRACKED}
                has_i = True
            elif c["op"] == "U":
                if after is not None:
                    for f in TRACKED:
                        if c[f] is not None:
                            after[f] = c[f]
            elif c["op"] == "D":
                after = None
        vs = versions.setdefault(sid, [])
        if after is None:
            if before is not None:
                vs[-1][1] = ts
            cur.pop(sid, None)
            continue
        if before is None or has_i or after != before:
            if before is not None:
                vs[-1][1] = ts
            vs.append([ts, None, dict(after)])
        cur[sid] = after
    out = []
    for sid, vs in versions.items():
        for i, (start, end, vals) in enumerate(vs, start=1):
            out.append((sid, i, start, end, end is None, vals["tariff_code"], vals["home_region"], vals["email"]))
    return out
