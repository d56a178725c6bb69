"""Rate reports: published sample values, the saved CSV bytes, edge rules and a
brute-force model over whole test tables."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
import pytest

from conftest import data_dir
from rate_model import history as model_history
from rate_model import classify, snapshots as model_snapshots
from tallyspark.plans import exports, rate_analytics, rates
from tallyspark.sources import payloads
from tallyspark.sources.tables import SCHEMAS, load_tables

TRACKED = [("INR", 1, None), ("USD", 2, 1.0), ("EUR", 3, None), ("GBP", 4, None),
           ("BRL", 5, None), ("MXN", 6, None), ("AED", 7, 3.6725)]
D1, D2 = dt.date(2024, 3, 4), dt.date(2024, 3, 5)


def _fetches(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["rate_fetches"])


def _body(rates, day):
    return json.dumps({"amount": 1.0, "base": "USD", "date": str(day), "rates": rates})


def _two_days(spark, yesterday, today, extra=()):
    at = lambda d: dt.datetime.combine(d, dt.time(16))
    rows = [(1, D1, at(D1), _body(yesterday, D1), None), (2, D2, at(D2), _body(today, D2), None)]
    return _fetches(spark, rows + list(extra))


@pytest.fixture(scope="module")
def tracked(spark):
    return spark.createDataFrame(TRACKED, SCHEMAS["tracked_currencies"])


def test_published_sample_values(spark, tracked):
    """A sample day with both flags and both signs: known rates and their results."""
    yesterday = {"INR": 83.61, "EUR": 0.905, "GBP": 0.7895, "BRL": 5.12, "MXN": 17.19}
    today = {"INR": 83.8742, "EUR": 0.9187, "GBP": 0.7923, "BRL": 5.0841, "MXN": 17.2314}
    rows = rates.rate_report(_two_days(spark, yesterday, today), tracked, D2).collect()
    assert [(r.Currency, r.Pct_Change, r.Significant) for r in rows] == [
        ("INR", 0.316, "No"), ("USD", 0.0, "No"), ("EUR", 1.5138, "Yes"), ("GBP", 0.3547, "No"),
        ("BRL", -0.7012, "Yes"), ("MXN", 0.2408, "No"), ("AED", 0.0, "No")]


def test_saved_csv_bytes(spark, tracked, scratch):
    """Same rates on both days give a 245-byte file: header, seven rows, CRLF, all 0.0."""
    same = {"INR": 93.43, "EUR": 0.8617, "GBP": 0.75065, "BRL": 5.1598, "MXN": 17.8535}
    out = os.path.join(scratch, "report")
    exports.rate_report_csv_export(_two_days(spark, same, same), tracked, D2, out)
    (path,) = glob.glob(os.path.join(out, "*.csv"))
    data = open(path, "rb").read()
    assert len(data) == 245
    assert data.startswith(b"Currency,Today_Rate_USD,Yesterday_Rate_USD,Pct_Change,Significant\r\n")
    assert data.endswith(b"AED,3.6725,3.6725,0.0,No\r\n")
    assert data.count(b"0.0,No\r\n") == 7


@pytest.mark.parametrize("y,t,pct,flag", [
    (200.0, 201.0, 0.5, "No"), (10.0, 10.05, 0.5, "Yes"), (1.0, 1.005, 0.5, "No"),
    (100.0, 99.0, -1.0, "Yes"), (0.0, 5.0, 0.0, "No")])
def test_change_and_flag(spark, tracked, y, t, pct, flag):
    rows = rates.rate_report(_two_days(spark, {"INR": y}, {"INR": t}), tracked, D2).collect()
    inr = [r for r in rows if r.Currency == "INR"][0]
    assert (inr.Pct_Change, inr.Significant) == (pct, flag)


def test_pegs_override_and_untracked_dropped(spark, tracked):
    rows = rates.rate_report(_two_days(spark, {"AED": 9.9, "JPY": 150}, {"AED": 9.9}),
                             tracked, D2).collect()
    assert [(r.Currency, r.Today_Rate_USD) for r in rows] == [("USD", 1.0), ("AED", 3.6725)]


def test_missing_currency_is_an_error_not_filled(spark, tracked):
    fetches = _two_days(spark, {"EUR": 0.9, "INR": 80.0}, {"INR": 81.0, "EUR": None})
    rows = rates.rate_history(fetches, tracked).collect()
    assert "EUR" not in {r.Currency for r in rows}
    errors = rates.rate_errors(fetches, tracked).collect()
    assert ("missing", "Missing data for EUR") in {(e.kind, e.message) for e in errors}


def test_failed_fetch_aborts_the_date(spark, tracked):
    at = dt.datetime(2024, 3, 5, 20)
    broken = [(3, D2, at, '{"rates": null}', None)]
    fetches = _two_days(spark, {"INR": 80.0}, {"INR": 81.0}, broken)
    assert rates.rate_report(fetches, tracked, D2).count() == 0
    summary = rates.run_summary(fetches, tracked).collect()
    assert [(s.status, s.errors) for s in summary] == [
        ("aborted", "Today fetch error: unreadable body")]


def test_weekend_takes_friday(spark, tracked):
    fri, mon = dt.date(2024, 3, 8), dt.date(2024, 3, 11)
    rows = [(1, fri, dt.datetime(2024, 3, 8, 18), _body({"INR": 80.0}, fri), None),
            (2, mon, dt.datetime(2024, 3, 11, 18), _body({"INR": 84.0}, mon), None)]
    history = rates.rate_history(_fetches(spark, rows), tracked).collect()
    inr = {r.report_date: r.Pct_Change for r in history if r.Currency == "INR"}
    assert inr == {dt.date(2024, 3, 9): 0.0, dt.date(2024, 3, 10): 0.0, dt.date(2024, 3, 11): 5.0}


def test_payload_classification(spark):
    # Made-up response bodies covering every failure kind.
    bodies = ['{"rates":{"EUR":0.9,"X":NaN}}', '{"rates":null}', '{"date":"x"}', '{}', '[1,2]',
              '<html>502</html>', '{"rates":{"EUR":0.9', '{"rates":[1]}', None,
              '{"rates":{"EUR":0.9,"EUR":0.8}}', '  {"rates":{"GBP":1e400,"INR":83}}   ',
              '{"rates":"{\\"EUR\\":0.9}"}', '{"rates":{"EUR":0.9}} and more', "{'rates':{'EUR':0.9}}",
              '{"rates":{"EUR":0.9}},{}']
    rows = [(i, D1, dt.datetime(2024, 3, 4, 9), b, None) for i, b in enumerate(bodies)]
    rows.append((99, D1, dt.datetime(2024, 3, 4, 9), None, "ReadTimeout"))
    fetches = _fetches(spark, rows)
    got = {r.fetch_id: r.reason for r in payloads.quarantined_fetches(fetches).collect()}
    want = {i: classify(b, None)[0] for i, b in enumerate(bodies)}
    assert [want[i] for i in (11, 12, 13, 14)] == ["bad_rates", "bad_json", "bad_json", "bad_json"]
    want = {i: r for i, r in want.items() if r is not None}
    want[99] = "fetch_error"
    assert got == want
    received = sorted((r.fetch_id, r.currency, r.rate) for r in payloads.fetch_rates(fetches).collect())
    assert received == [(0, "EUR", 0.9), (9, "EUR", 0.8), (10, "INR", 83.0)]


def test_many_tracked_currencies_and_threshold(spark):
    codes = [f"C{i:04d}" for i in range(1500)]
    tracked = spark.createDataFrame([(c, i, None) for i, c in enumerate(codes)],
                                    "currency string, position int, peg_rate double")
    days = [dt.date(2024, 3, 4), dt.date(2024, 3, 5)]
    rows = [(n, day, dt.datetime(2024, 3, 5 + n, 9), json.dumps({"rates": dict.fromkeys(codes, 100.0 + n)}), None)
            for n, day in enumerate(days)]
    fetches = _fetches(spark, rows)
    for threshold, flag in ((0.5, "Yes"), (1.5, "No")):
        report = rates.rate_report(fetches, tracked, days[1], threshold=threshold).collect()
        assert [(r.Currency, r.Significant) for r in report] == [(c, flag) for c in codes]
    today = rates.rate_report(fetches, tracked).collect()  # today takes the last snapshot for both days
    assert {r.Pct_Change for r in today} == {0.0}


def _table_rows(folder, name):
    return pq.read_table(os.path.join(data_dir(folder), f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_history_errors_and_summary_match_model(spark, folder):
    fetches_rows = _table_rows(folder, "rate_fetches")
    tracked_rows = _table_rows(folder, "tracked_currencies")
    want_rows, want_errors, want_summary = model_history(fetches_rows, tracked_rows)
    t = load_tables(spark, data_dir(folder))
    got_rows = [tuple(r) for r in rates.rate_history(t.rate_fetches, t.tracked_currencies).collect()]
    assert got_rows == want_rows
    got_errors = {tuple(r) for r in rates.rate_errors(t.rate_fetches, t.tracked_currencies).collect()}
    assert got_errors == set(want_errors)
    got_summary = [tuple(r) for r in rates.run_summary(t.rate_fetches, t.tracked_currencies).collect()]
    assert got_summary == want_summary


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_snapshots_and_as_of_match_model(spark, folder):
    fetches_rows = _table_rows(folder, "rate_fetches")
    snaps = model_snapshots(fetches_rows)
    t = load_tables(spark, data_dir(folder))
    as_of = {r.calendar_date: (r.snapshot_date, r.fetch_id, r.failed)
             for r in rates.rates_as_of(t.rate_fetches).collect()}
    dates = sorted(snaps)
    assert min(as_of) == dates[0] and max(as_of) == dates[-1]
    for day, (snap_date, fetch_id, failed) in as_of.items():
        expected = max(d for d in dates if d <= day)
        assert snap_date == expected and fetch_id == snaps[expected]["fetch_id"]
        assert failed == (classify(snaps[expected]["body"], snaps[expected]["error"])[0] is not None)


def test_report_equals_history_for_one_date(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    day = dt.date(2025, 6, 16)
    one = [tuple(r) for r in rates.rate_report(t.rate_fetches, t.tracked_currencies, day).collect()]
    hist = [tuple(r)[1:] for r in rates.rate_history(t.rate_fetches, t.tracked_currencies).collect()
            if r.report_date == day]
    assert one == hist


def test_history_csv_export_round_trip(spark, scratch):
    t = load_tables(spark, data_dir("sf0.001"))
    out = os.path.join(scratch, "history")
    written = exports.rate_history_csv_export(t.rate_fetches, t.tracked_currencies, out)
    back = exports.read_history_csv(spark, out)
    key = lambda r: (r[0], r[1])
    assert sorted(map(tuple, written.collect()), key=key) == sorted(map(tuple, back.collect()), key=key)
    first = sorted(glob.glob(os.path.join(out, "report_date=*", "*.csv")))[0]
    assert open(first, "rb").read().split(b"\r\n")[0] == \
        b"Currency,Today_Rate_USD,Yesterday_Rate_USD,Pct_Change,Significant"


def test_plain_number_rendering(spark):
    from pyspark.sql import functions as F
    from tallyspark.functions.rates import plain_number
    df = spark.createDataFrame([(1.0,), (0.00005,), (93.43,), (-0.0,), (1234567.5,)], "x double")
    got = [r[0] for r in df.select(plain_number(F.col("x"), 6)).collect()]
    assert got == ["1.0", "0.00005", "93.43", "0.0", "1234567.5"]


def test_ingest_shares_out_a_date_with_many_responses(spark, scratch, monkeypatch):
    monkeypatch.setattr(exports, "FETCHES_PER_FILE", 10)
    fetches = _fetches(spark, [(i, D1, dt.datetime(2024, 3, 4, 9), '{"rates":{"EUR":0.9,"GBP":0.8}}', None)
                               for i in range(60)])
    stored = exports.ingest_rate_payloads(fetches, os.path.join(scratch, "shared-out"))
    assert sorted((r["fetch_id"], r["currency"]) for r in stored.collect()) == [
        (i, code) for i in range(60) for code in ("EUR", "GBP")]
    assert 1 < len(stored.inputFiles()) <= 6


def test_ingest_is_repeatable(spark, scratch):
    t = load_tables(spark, data_dir("sf0.001"))
    out = os.path.join(scratch, "ingest")
    first = sorted(map(tuple, exports.ingest_rate_payloads(t.rate_fetches, out).collect()))
    second = sorted(map(tuple, exports.ingest_rate_payloads(t.rate_fetches, out).collect()))
    assert first == second and first


def test_streak_lengths_add_up(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    streaks = rate_analytics.significant_move_streaks(t.rate_fetches, t.tracked_currencies)
    n_sig = rates.significant_moves(t.rate_fetches, t.tracked_currencies).count()
    assert sum(r.n_days for r in streaks.collect()) == n_sig


def test_history_range_equals_slice_of_whole_history(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    start, end = dt.date(2024, 3, 1), dt.date(2024, 3, 31)
    part = [tuple(r) for r in rates.rate_history(t.rate_fetches, t.tracked_currencies,
                                                 start, end).collect()]
    whole = [tuple(r) for r in rates.rate_history(t.rate_fetches, t.tracked_currencies).collect()
             if start <= r.report_date <= end]
    assert part == whole and part


def test_results_survive_repartitioning(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    shuffled = t.rate_fetches.repartition(7, "fetch_id")
    a = [tuple(r) for r in rates.run_summary(t.rate_fetches, t.tracked_currencies).collect()]
    b = [tuple(r) for r in rates.run_summary(shuffled, t.tracked_currencies).collect()]
    assert a == b


def test_latest_summary_is_last_line_of_history(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    latest = [tuple(r) for r in rates.run_summary_latest(t.rate_fetches, t.tracked_currencies).collect()]
    history = [tuple(r) for r in rates.run_summary(t.rate_fetches, t.tracked_currencies).collect()]
    assert latest == history[-1:]


def test_aborted_date_keeps_the_earlier_csv(spark, tracked, scratch):
    good = _two_days(spark, {"INR": 80.0}, {"INR": 81.0})
    out = os.path.join(scratch, "daily")
    exports.rate_report_csv_export(good, tracked, D2, out)
    (path,) = glob.glob(os.path.join(out, "*.csv"))
    before = open(path, "rb").read()
    # A newer, failed response for the same date (made up for the test).
    failed = _two_days(spark, {"INR": 80.0}, {"INR": 81.0},
                       [(9, D2, dt.datetime(2024, 3, 5, 23), None, "HTTPError: 502")])
    rows = exports.rate_report_csv_export(failed, tracked, D2, out).collect()
    assert rows == []
    assert glob.glob(os.path.join(out, "*.csv")) == [path]
    assert open(path, "rb").read() == before


def test_history_rewrite_replaces_only_written_dates(spark, tracked, scratch):
    d3 = dt.date(2024, 3, 6)
    at = lambda d, h=16: dt.datetime.combine(d, dt.time(h))
    rows = [(1, D1, at(D1), _body({"INR": 80.0}, D1), None),
            (2, D2, at(D2), _body({"INR": 81.0}, D2), None),
            (3, d3, at(d3), _body({"INR": 82.0}, d3), None)]
    out = os.path.join(scratch, "hist")
    exports.rate_history_csv_export(_fetches(spark, rows), tracked, out)
    first = {p: open(p, "rb").read() for p in glob.glob(os.path.join(out, "*", "*.csv"))}
    assert len(first) == 2
    # A refetch of the last date changes only that date's folder.
    rows.append((4, d3, at(d3, 20), _body({"INR": 90.0}, d3), None))
    exports.rate_history_csv_export(_fetches(spark, rows).where(F.col("rate_date") >= D2),
                                    tracked, out)
    after = {p: open(p, "rb").read() for p in glob.glob(os.path.join(out, "*", "*.csv"))}
    kept = [p for p in after if "report_date=2024-03-05" in p]
    assert kept and all(after[p] == first[p] for p in kept)
    changed = [p for p in after if "report_date=2024-03-06" in p]
    assert len(changed) == 1 and b"INR,90.0,81.0" in after[changed[0]]
