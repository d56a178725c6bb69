"""A plain-Python model of the rate rules, used as a brute-force check.

It works row by row on small inputs: classify each landed response with the
``json`` module, pick each date's snapshot, resolve the as-of dates and build
the daily report, error records and run summary.
"""

from __future__ import annotations

import datetime as dt
import json
import math

DAY = dt.timedelta(days=1)


def classify(body, error):
    """(reason, rates): reason is None for a readable response."""
    if error is not None:
        return "fetch_error", None
    if body is None:
        return "no_body", None
    try:
        obj = json.loads(body)
    except ValueError:
        return "bad_json", None
    if not isinstance(obj, dict):
        return "bad_json", None
    if "rates" not in obj:
        return None, {}
    rates = obj["rates"]
    if not isinstance(rates, dict):
        return "bad_rates", None
    out = {}
    for key, value in rates.items():
        if isinstance(value, bool) or not isinstance(value, (int, float)):
            continue
        value = float(value)
        if math.isfinite(value):
            out[key] = value
    return None, out


def snapshots(fetches):
    """rate_date -> chosen row (latest fetched_at, ties to larger fetch_id)."""
    best = {}
    for row in fetches:
        key = (row["fetched_at"], row["fetch_id"])
        current = best.get(row["rate_date"])
        if current is None or key > (current["fetched_at"], current["fetch_id"]):
            best[row["rate_date"]] = row
    return best


def tracked_rates(snapshot, tracked):
    """currency -> rate for a readable snapshot (pegs applied), or None if failed."""
    reason, rates = classify(snapshot["body"], snapshot["error"])
    if reason is not None:
        return None
    out = {}
    for t in tracked:
        if t["peg_rate"] is not None:
            out[t["currency"]] = t["peg_rate"]
        elif t["currency"] in rates:
            out[t["currency"]] = rates[t["currency"]]
    return out


def as_of(dates_sorted, d):
    found = None
    for x in dates_sorted:
        if x <= d:
            found = x
        else:
            break
    return found


def py_round(x, places):
    return round(x, places) + 0.0


def change(t, y):
    return 0.0 if y == 0 else (t - y) / y * 100


def history(fetches, tracked, report_dates=None):
    """(rows, errors, summary) for every report date of the history."""
    snaps = snapshots(fetches)
    dates = sorted(snaps)
    tracked = sorted(tracked, key=lambda t: t["position"])
    if report_dates is None:
        report_dates = []
        d = dates[0] + DAY
        while d <= dates[-1]:
            report_dates.append(d)
            d += DAY
    rows, errors, summary = [], [], []
    for day in report_dates:
        sides = []
        for label, kind, when in (("Today", "today_fetch", day),
                                  ("Yesterday", "yesterday_fetch", day - DAY)):
            snap_date = as_of(dates, when)
            snap = snaps.get(snap_date)
            rates = None if snap is None else tracked_rates(snap, tracked)
            if rates is None:
                detail = ("no snapshot" if snap is None
                          else snap["error"] if snap["error"] is not None else "unreadable body")
                errors.append((day, kind, None, f"{label} fetch error: {detail}"))
            sides.append(rates)
        today, yesterday = sides
        messages = [e[3] for e in errors if e[0] == day]
        if today is None or yesterday is None:
            summary.append((day, "aborted", 0, "None", "None", ", ".join(messages) or "None"))
            continue
        codes, flagged = [], []
        for t in tracked:
            c = t["currency"]
            if c not in today or c not in yesterday:
                errors.append((day, "missing", c, f"Missing data for {c}"))
                messages.append(f"Missing data for {c}")
                continue
            move = change(today[c], yesterday[c])
            significant = abs(move) > 0.5
            rows.append((day, c, py_round(today[c], 6), py_round(yesterday[c], 6),
                         py_round(move, 4), "Yes" if significant else "No"))
            codes.append(c)
            if significant:
                flagged.append(c)
        summary.append((day, "ok", len(codes), ", ".join(codes) or "None",
                        ", ".join(flagged) or "None", ", ".join(messages) or "None"))
    return rows, errors, summary
