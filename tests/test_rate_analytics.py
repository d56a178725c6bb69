"""Rate analytics and response audits against the plain-Python rate model."""

from __future__ import annotations

import datetime as dt
import math
import os
import statistics
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from rate_model import change, classify, history, snapshots, tracked_rates
from tallyspark.plans import rate_analytics, rates
from tallyspark.sources.payloads import quarantined_fetches
from tallyspark.sources.tables import load_tables

FOLDERS = ["odd", "sf0.01"]


def _rows(folder, name):
    return pq.read_table(os.path.join(data_dir(folder), f"{name}.parquet")).to_pylist()


def _daily(folder):
    """(report_date, currency) -> unrounded change, from the model."""
    fetches, tracked = _rows(folder, "rate_fetches"), _rows(folder, "tracked_currencies")
    snaps = snapshots(fetches)
    dates = sorted(snaps)
    by_date = {d: tracked_rates(snaps[d], tracked) for d in dates}
    out = {}
    day = dates[0] + dt.timedelta(days=1)
    while day <= dates[-1]:
        t_date = max(d for d in dates if d <= day)
        y_date = max(d for d in dates if d <= day - dt.timedelta(days=1))
        t, y = by_date[t_date], by_date[y_date]
        if t is not None and y is not None:
            for code in t.keys() & y.keys():
                out[(day, code)] = change(t[code], y[code])
        day += dt.timedelta(days=1)
    return out


def _distinct(fetches):
    return list({r["fetch_id"]: r for r in fetches}.values())


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return request.param


def test_histogram_and_monthly_counts(spark, folder):
    daily = _daily(folder)
    t = load_tables(spark, data_dir(folder))
    hist = {(r.currency, r.bucket_low): r.n_days for r in
            rate_analytics.pct_change_histogram(t.rate_fetches, t.tracked_currencies).collect()}
    want = defaultdict(int)
    for (day, code), c in daily.items():
        want[(code, math.floor(c / 0.25) * 0.25)] += 1
    assert hist == dict(want)
    monthly = {(r.month, r.currency): (r.n_days, r.n_significant) for r in
               rate_analytics.monthly_significant_counts(t.rate_fetches,
                                                         t.tracked_currencies).collect()}
    want = defaultdict(lambda: [0, 0])
    for (day, code), c in daily.items():
        cell = want[(day.replace(day=1), code)]
        cell[0] += 1
        cell[1] += abs(c) > 0.5
    assert monthly == {k: tuple(v) for k, v in want.items()}


def test_largest_moves_and_volatility(spark, folder):
    daily = _daily(folder)
    t = load_tables(spark, data_dir(folder))
    moves = rate_analytics.largest_daily_moves(t.rate_fetches, t.tracked_currencies).collect()
    per_code = defaultdict(list)
    for (day, code), c in daily.items():
        per_code[code].append((-abs(c), day, c))
    want = []
    for code in sorted(per_code):
        for rank, (_, day, c) in enumerate(sorted(per_code[code])[:5], start=1):
            want.append((code, rank, day, round(c, 4) + 0.0))
    assert [tuple(r) for r in moves] == want
    vol = {(r.report_date, r.currency): (r.n_days, r.volatility) for r in
           rate_analytics.rolling_7day_volatility(t.rate_fetches, t.tracked_currencies).collect()}
    for (day, code), _ in list(daily.items())[:300]:
        window = [daily[(day - dt.timedelta(days=k), code)] for k in range(7)
                  if (day - dt.timedelta(days=k), code) in daily]
        n, v = vol[(day, code)]
        assert n == len(window)
        if n < 2:
            assert v is None
        else:
            assert math.isclose(v, statistics.stdev(window), rel_tol=1e-9, abs_tol=1e-12)


def test_streaks_cover_significant_days(spark, folder):
    daily = _daily(folder)
    t = load_tables(spark, data_dir(folder))
    streaks = rate_analytics.significant_move_streaks(t.rate_fetches, t.tracked_currencies).collect()
    covered = set()
    for s in streaks:
        days = [s.start_date + dt.timedelta(days=k) for k in range(s.n_days)]
        assert days[-1] == s.end_date
        covered.update((d, s.currency) for d in days)
        before = (s.start_date - dt.timedelta(days=1), s.currency)
        assert not (before in daily and abs(daily[before]) > 0.5)
    assert covered == {k for k, c in daily.items() if abs(c) > 0.5}


def test_correlation_pairs(spark, folder):
    daily = _daily(folder)
    t = load_tables(spark, data_dir(folder))
    rows = rate_analytics.currency_change_correlation(t.rate_fetches, t.tracked_currencies).collect()
    codes = sorted(r["currency"] for r in _rows(folder, "tracked_currencies"))
    assert [(r.currency_a, r.currency_b) for r in rows] == \
        [(a, b) for i, a in enumerate(codes) for b in codes[i + 1:]]
    for r in rows:
        days = sorted({d for (d, c) in daily if c == r.currency_a}
                      & {d for (d, c) in daily if c == r.currency_b})
        assert r.n_days == len(days)
        xs = [daily[(d, r.currency_a)] for d in days]
        ys = [daily[(d, r.currency_b)] for d in days]
        if len(days) < 2 or statistics.pvariance(xs) == 0 or statistics.pvariance(ys) == 0:
            assert r.correlation is None
        else:
            assert math.isclose(r.correlation, statistics.correlation(xs, ys), abs_tol=1e-9)


def test_stale_days(spark, folder):
    snaps = snapshots(_rows(folder, "rate_fetches"))
    dates = sorted(snaps)
    t = load_tables(spark, data_dir(folder))
    got = {r.report_date: (r.today_snapshot_date, r.yesterday_snapshot_date, r.same_snapshot)
           for r in rate_analytics.stale_report_days(t.rate_fetches).collect()}
    want = {}
    day = dates[0] + dt.timedelta(days=1)
    while day <= dates[-1]:
        td = max(d for d in dates if d <= day)
        yd = max(d for d in dates if d <= day - dt.timedelta(days=1))
        if td < day or yd < day - dt.timedelta(days=1):
            want[day] = (td, yd, td == yd)
        day += dt.timedelta(days=1)
    assert got == want


def test_response_audits(spark, folder):
    fetches = _rows(folder, "rate_fetches")
    tracked = _rows(folder, "tracked_currencies")
    unique = _distinct(fetches)
    parsed = {r["fetch_id"]: classify(r["body"], r["error"]) for r in unique}
    snaps = snapshots(fetches)
    t = load_tables(spark, data_dir(folder))

    quarantine = {r.fetch_id: r.reason for r in quarantined_fetches(t.rate_fetches).collect()}
    assert quarantine == {f: p[0] for f, p in parsed.items() if p[0] is not None}

    attempts = {r.rate_date: tuple(r)[1:] for r in
                rate_analytics.fetch_attempts_by_date(t.rate_fetches).collect()}
    want = {}
    for day, snap in snaps.items():
        rows = [r for r in unique if r["rate_date"] == day]
        want[day] = (len(rows), sum(parsed[r["fetch_id"]][0] is not None for r in rows),
                     min(r["fetched_at"] for r in rows), max(r["fetched_at"] for r in rows),
                     snap["fetch_id"], parsed[snap["fetch_id"]][0] is not None)
    assert attempts == want

    pegs = {r["currency"]: r["peg_rate"] for r in tracked if r["peg_rate"] is not None}
    audit = {(r.fetch_id, r.currency): (r.received_rate, r.peg_rate) for r in
             rate_analytics.peg_override_audit(t.rate_fetches, t.tracked_currencies).collect()}
    want = {}
    for r in unique:
        reason, rates_ = parsed[r["fetch_id"]]
        if reason is None:
            for code, peg in pegs.items():
                if code in rates_ and rates_[code] != peg:
                    want[(r["fetch_id"], code)] = (rates_[code], peg)
    assert audit == want

    codes = {r["currency"] for r in tracked}
    untracked = {r.currency: (r.n_fetches, r.first_date, r.last_date) for r in
                 rate_analytics.untracked_currency_counts(t.rate_fetches,
                                                          t.tracked_currencies).collect()}
    seen = defaultdict(list)
    for r in unique:
        reason, rates_ = parsed[r["fetch_id"]]
        if reason is None:
            for code in rates_:
                if code not in codes:
                    seen[code].append(r["rate_date"])
    assert untracked == {c: (len(v), min(v), max(v)) for c, v in seen.items()}

    late = {r.fetch_id: (r.days_late, r.chosen, r.failed) for r in
            rate_analytics.late_snapshots(t.rate_fetches).collect()}
    want = {}
    for r in unique:
        days_late = (r["fetched_at"].date() - r["rate_date"]).days
        if days_late > 1:
            want[r["fetch_id"]] = (days_late, snaps[r["rate_date"]]["fetch_id"] == r["fetch_id"],
                                   parsed[r["fetch_id"]][0] is not None)
    assert late == want


def test_snapshot_rates_and_cross_rates(spark, folder):
    fetches, tracked = _rows(folder, "rate_fetches"), _rows(folder, "tracked_currencies")
    snaps = snapshots(fetches)
    t = load_tables(spark, data_dir(folder))
    daily = {(r.rate_date, r.currency): (r.rate, r.fetch_id) for r in
             rates.daily_snapshots(t.rate_fetches, t.tracked_currencies).collect()}
    want = {}
    for day, snap in snaps.items():
        tr = tracked_rates(snap, tracked)
        if tr is not None:
            for code, rate in tr.items():
                want[(day, code)] = (rate, snap["fetch_id"])
    assert daily == want
    cross = rate_analytics.cross_rates(t.rate_fetches, t.tracked_currencies).collect()
    assert len(cross) == sum(n * (n - 1) for n in
                             [sum(1 for (d, _) in want if d == day) for day in snaps])
    for r in cross[:500]:
        b, q = want[(r.rate_date, r.base)][0], want[(r.rate_date, r.quote)][0]
        assert r.rate == (None if b == 0 else q / b)


def test_model_summary_counts_agree_with_history(spark, folder):
    rows, errors, summary = history(_rows(folder, "rate_fetches"),
                                    _rows(folder, "tracked_currencies"))
    assert sum(s[2] for s in summary) == len(rows)


def test_refetch_conflicts_latency_and_monthly_summary(spark, folder):
    fetches, tracked = _rows(folder, "rate_fetches"), _rows(folder, "tracked_currencies")
    unique = _distinct(fetches)
    t = load_tables(spark, data_dir(folder))

    values = defaultdict(list)
    for r in unique:
        reason, received = classify(r["body"], r["error"])
        if reason is None:
            for code, rate in received.items():
                values[(r["rate_date"], code)].append(rate)
    want = {}
    for key, vs in values.items():
        if len(vs) >= 2 and min(vs) != max(vs):
            lo, hi = min(vs), max(vs)
            want[key] = (len(vs), lo, hi, None if lo == 0 else (hi - lo) / abs(lo) * 100)
    got = {(r.rate_date, r.currency): (r.n_fetches, r.min_rate, r.max_rate, r.spread_pct)
           for r in rate_analytics.snapshot_refetch_conflicts(t.rate_fetches).collect()}
    assert got.keys() == want.keys()
    for key, (n, lo, hi, spread) in want.items():
        assert got[key][:3] == (n, lo, hi)
        assert (spread is None and got[key][3] is None) or math.isclose(got[key][3], spread,
                                                                         rel_tol=1e-12)

    hours = defaultdict(list)
    for r in unique:
        midnight = dt.datetime.combine(r["rate_date"], dt.time())
        hours[r["rate_date"].replace(day=1)].append(
            (r["fetched_at"] - midnight) / dt.timedelta(hours=1))
    got = {r.month: r for r in rate_analytics.snapshot_fetch_latency(t.rate_fetches).collect()}
    assert got.keys() == hours.keys()
    for month, hs in hours.items():
        r = got[month]
        assert (r.n_fetches, r.n_over_24h) == (len(hs), sum(h > 24 for h in hs))
        assert math.isclose(r.avg_hours, sum(hs) / len(hs), rel_tol=1e-9)
        assert math.isclose(r.max_hours, max(hs), rel_tol=1e-12)

    snaps = snapshots(fetches)
    per_month = defaultdict(list)
    for day in sorted(snaps):
        rates_ = tracked_rates(snaps[day], tracked)
        if rates_ is not None:
            for code, rate in rates_.items():
                per_month[(day.replace(day=1), code)].append(rate)
    got = {(r.month, r.currency): r for r in
           rate_analytics.monthly_rate_summary(t.rate_fetches, t.tracked_currencies).collect()}
    assert got.keys() == per_month.keys()
    for key, vs in per_month.items():
        r = got[key]
        assert (r.n_days, r.min_rate, r.max_rate, r.first_rate, r.last_rate) == \
            (len(vs), min(vs), max(vs), vs[0], vs[-1])
        assert math.isclose(r.avg_rate, sum(vs) / len(vs), rel_tol=1e-12)
