"""Jobs without a SQL statement, checked against direct Python computations of their rules."""

import json
import math
import re
import unicodedata

import numpy as np
import pandas as pd
import pytest

from kestrel import jobs
from kestrel.functions.stats import chi2_upper_tail, normal_two_sided_p
from kestrel.plans import usage_ingest
from tests.oracle import duck


def _tickets(base):
    return duck(base, "SELECT * FROM support_tickets")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ticket_normalize(spark, request, folder):
    base = request.getfixturevalue(folder)
    t = _tickets(base).set_index("ticket_id")
    got = jobs.ticket_normalize(spark, base).toPandas().set_index("ticket_id")
    assert len(got) == len(t)
    for tid, r in got.iterrows():
        body = t.loc[tid, "body"]
        clean = " ".join(unicodedata.normalize("NFC", body).split()) if body is not None else None
        assert r.body_clean == clean
        assert r.n_words == (len(clean.split()) if clean is not None else 0)
        assert r.category == t.loc[tid, "category"].strip().lower()


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
PHONE = re.compile(r"\+[0-9](?: ?[0-9]){7,14}")


def _mask(text):
    out, i, ne, nph = [], 0, 0, 0
    while i < len(text):
        m_e, m_p = EMAIL.match(text, i), PHONE.match(text, i)
        best = max([m for m in (m_e, m_p) if m], key=lambda m: m.end(), default=None)
        if best is None:
            out.append(text[i])
            i += 1
        elif best is m_e:
            out.append("<EMAIL>")
            ne += 1
            i = best.end()
        else:
            out.append("<PHONE>")
            nph += 1
            i = best.end()
    return "".join(out), ne, nph


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ticket_pii_mask(spark, request, folder):
    base = request.getfixturevalue(folder)
    t = _tickets(base).set_index("ticket_id")
    got = jobs.ticket_pii_mask(spark, base).toPandas()
    for r in got.itertuples():
        assert (r.body_masked, r.n_emails, r.n_phones) == _mask(t.loc[r.ticket_id, "body"])
        assert _mask(r.body_masked)[0] == r.body_masked


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ticket_term_frequency(spark, request, folder):
    base = request.getfixturevalue(folder)
    t = _tickets(base)
    tickets, occ = {}, {}
    for r in t.itertuples():
        cat = r.category.strip().lower()
        terms = [w for w in re.findall(r"[^\W_]+", unicodedata.normalize("NFKC", r.body).lower()) if len(w) >= 3]
        terms = [w for w in terms if all(ch.isalpha() or unicodedata.category(ch) == "Nd" for ch in w)]
        for w in terms:
            occ[(cat, w)] = occ.get((cat, w), 0) + 1
        for w in set(terms):
            tickets[(cat, w)] = tickets.get((cat, w), 0) + 1
    expected = []
    for cat in {c for c, _ in tickets}:
        ranked = sorted(((-tickets[k], -occ[k], k[1]) for k in tickets if k[0] == cat))[:20]
        expected += [(cat, i + 1, w, -a, -b) for i, (a, b, w) in enumerate(ranked)]
    got = [tuple(r) for r in jobs.ticket_term_frequency(spark, base).collect()]
    assert sorted(got) == sorted(expected)


def _parse(props):
    if props is None:
        return None
    try:
        d = json.loads(props, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    if not isinstance(d, dict) or "k" not in d or isinstance(d["k"], bool) or not isinstance(d["k"], int):
        return None
    return d["k"] if -(2**63) <= d["k"] < 2**63 else None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_event_props_parse(spark, request, folder):
    base = request.getfixturevalue(folder)
    ev = duck(base, "SELECT event_id, props FROM events")
    expected = sorted((r.event_id, _parse(r.props)) for r in ev.itertuples() if _parse(r.props) is not None)
    got = sorted((r.event_id, r.k) for r in jobs.event_props_parse(spark, base).select("event_id", "k").collect())
    assert got == expected


def test_props_parse_made_up_documents(spark):
    from kestrel.plans.events import event_props_parse, event_props_quarantine

    # Made-up property documents, valid and broken.
    docs = ['{"k": 69}', '{"k":-0}', '{ "k" : 12 , "x": 1}', '{"k": 1.0}', '{"k": 1e3}', '{"k": "7"}',
            '[1]', '{"j": 1}', '{"k": 9223372036854775808}', 'nope', None, '{"k": 007}', '{"k": true}',
            '{"k": 5}\u2028']
    df = spark.createDataFrame([(i, None, None, None, None, d) for i, d in enumerate(docs)],
                               "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, "
                               "value DOUBLE, props STRING")
    ok = {r.event_id: r.k for r in event_props_parse(df).collect()}
    assert ok == {0: 69, 1: 0, 2: 12}
    bad = {r.event_id: r.reason for r in event_props_quarantine(df).collect()}
    assert set(bad) == set(range(3, len(docs)))
    assert bad[10] == "null_props" and bad[9] == "invalid_json" and bad[7] == "missing_k"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_campaign_ab_results(spark, request, folder):
    base = request.getfixturevalue(folder)
    c = duck(base, "SELECT * FROM campaign_contacts").sort_values(["sent_ts", "contact_id"])
    per = {}
    for (camp, sub), g in c.groupby(["campaign_code", "subscriber_id"], sort=False):
        first = g.iloc[0]
        start = first.sent_ts
        conv = bool(((g.converted_ts >= start) & (g.converted_ts <= start + pd.Timedelta(days=30))).any())
        per.setdefault((camp, first.variant.strip().lower()), []).append(conv)
    got = {(r.campaign_code, r.variant): r for r in jobs.campaign_ab_results(spark, base).collect()}
    assert set(got) == set(per)
    for (camp, var), v in per.items():
        r = got[(camp, var)]
        assert (r.n_assigned, r.n_converted) == (len(v), sum(v))
        ctl = per.get((camp, "control"))
        if var == "control" or ctl is None:
            assert r.z is None
            continue
        p1, p0 = sum(v) / len(v), sum(ctl) / len(ctl)
        p = (sum(v) + sum(ctl)) / (len(v) + len(ctl))
        var_ = p * (1 - p) * (1 / len(v) + 1 / len(ctl))
        if var_ == 0:
            assert r.z is None
            continue
        z = (p1 - p0) / math.sqrt(var_)
        assert math.isclose(r.z, z, rel_tol=1e-9) and math.isclose(r.lift, p1 - p0, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r.p_value, normal_two_sided_p(z), rel_tol=1e-9)


def test_distribution_tails():
    assert math.isclose(normal_two_sided_p(1.959963984540054), 0.05, rel_tol=1e-9)
    # Chi-square upper tails at known critical values.
    assert math.isclose(chi2_upper_tail(3.841458820694124, 1), 0.05, rel_tol=1e-8)
    assert math.isclose(chi2_upper_tail(18.307038053275146, 10), 0.05, rel_tol=1e-8)
    assert math.isclose(chi2_upper_tail(2.0, 2), math.exp(-1.0), rel_tol=1e-12)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_tariff_churn_chi_square(spark, request, folder):
    base = request.getfixturevalue(folder)
    s = duck(base, "SELECT coalesce(tariff_code, 'UNKNOWN') AS t, ended_ts IS NOT NULL AS c FROM subscribers")
    tab = pd.crosstab(s.t, s.c).to_numpy().astype(float)
    tab = tab[:, tab.sum(0) > 0]
    e = np.outer(tab.sum(1), tab.sum(0)) / tab.sum()
    chi2 = float(((tab - e) ** 2 / e).sum())
    dof = (tab.shape[0] - 1) * (tab.shape[1] - 1)
    r = jobs.tariff_churn_chi_square(spark, base).collect()[0]
    assert r.n == len(s) and r.dof == dof
    assert math.isclose(r.chi2, chi2, rel_tol=1e-9)
    assert math.isclose(r.p_value, chi2_upper_tail(chi2, dof), rel_tol=1e-9)


def test_usage_bill_regression(spark, sf001):
    from kestrel.plans.billing import bill_regression_frame
    from kestrel.plans.usage_ingest import clean_usage
    from kestrel.sources.tables import Tables

    t = Tables(spark, sf001)
    f = bill_regression_frame(t.invoices, clean_usage(t.usage_records)).toPandas()
    x = np.column_stack([np.ones(len(f)), f.voice_minutes, f.data_gb, f.n_sms])
    beta, *_ = np.linalg.lstsq(x, f.y.to_numpy(), rcond=None)
    resid = f.y.to_numpy() - x @ beta
    cov = np.linalg.inv(x.T @ x) * (resid @ resid) / (len(f) - 4)
    got = {r.term: r for r in jobs.usage_bill_regression(spark, sf001).collect()}
    for i, term in enumerate(["intercept", "voice_minutes", "data_gb", "n_sms"]):
        assert math.isclose(got[term].coefficient, beta[i], rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(got[term].std_error, math.sqrt(cov[i, i]), rel_tol=1e-6)
        assert got[term].n_obs == len(f)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stratified_sample(spark, request, folder):
    base = request.getfixturevalue(folder)
    s = duck(base, "SELECT subscriber_id, home_region, tariff_code FROM subscribers")
    sizes = s.fillna("\x00").groupby(["home_region", "tariff_code"]).size()
    got = jobs.stratified_subscriber_sample(spark, base).toPandas()
    assert got.subscriber_id.is_unique
    counts = got.fillna("\x00").groupby(["home_region", "tariff_code"]).size()
    for key, n in sizes.items():
        assert counts.get(key, 0) == math.ceil(0.01 * n)
    base_rows = set(map(tuple, s.fillna("\x00").to_numpy().tolist()))
    assert set(map(tuple, got[["subscriber_id", "home_region", "tariff_code"]].fillna("\x00").to_numpy().tolist())) <= base_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approximate_usage_reports(spark, request, folder):
    base = request.getfixturevalue(folder)
    clean = duck(base, usage_ingest.CLEAN_USAGE_SQL)
    clean["day"] = clean.event_ts.dt.date
    exact = clean.groupby(["day", "kind"]).subscriber_id.nunique()
    got = jobs.daily_active_subscribers_approx(spark, base).toPandas()
    assert len(got) == len(exact)
    errs = [abs(r.approx_subscribers - exact[(r.day, r.kind)]) / exact[(r.day, r.kind)] for r in got.itertuples()]
    assert max(errs) <= 0.10 and np.mean(np.array(errs) <= 0.05) >= 0.95
    voice = clean[(clean.kind == "voice") & clean.duration_s.notna()].copy()
    voice["m"] = voice.event_ts.dt.to_period("M")
    q = {r.event_month.strftime("%Y-%m"): r for r in jobs.voice_duration_quantiles_approx(spark, base).collect()}
    for m, g in voice.groupby("m"):
        d = np.sort(g.duration_s.to_numpy())
        n = len(d)
        r = q[str(m)]
        assert r.n_calls == n
        for qq, val in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(qq * n)
            slack = max(1, math.floor(0.01 * n))
            positions = np.nonzero(d == val)[0] + 1
            assert len(positions) and np.min(np.abs(positions - target)) <= slack
