"""Reports as published and as known at a past moment, against the row-by-row model."""

from __future__ import annotations

import datetime as dt
import json

import pytest

import rate_model
from conftest import data_dir
from tallyspark.plans import rates
from tallyspark.plans.rate_revisions import known_before, rate_report_revisions
from tallyspark.sources.tables import RATE_FETCHES, load_tables

DAY = rate_model.DAY


def _figures(rows):
    return {(day, code): (rate, change) for day, code, rate, _, change, _ in rows}


def _model(fetches, tracked):
    dates = sorted(f["rate_date"] for f in fetches)
    days = [dates[0] + n * DAY for n in range(1, (dates[-1] - dates[0]).days + 1)]
    current = _figures(rate_model.history(fetches, tracked, days)[0])
    published = {}
    for day in days:
        hour = dt.datetime.combine(day + DAY, dt.time(7))
        known = [f for f in fetches if f["fetched_at"] < hour]
        if known:
            published |= _figures(rate_model.history(known, tracked, [day])[0])
    rows = []
    for key in current.keys() | published.keys():
        was, now = published.get(key, (None, None)), current.get(key, (None, None))
        rows.append((*key, was[0], now[0], was[1], now[1], was != now))
    return sorted(rows)


def _dicts(df):
    return [r.asDict() for r in df.collect()]


def test_revisions_of_the_stored_history(spark):
    t = load_tables(spark, data_dir("odd"))
    got = rate_report_revisions(t.rate_fetches, t.tracked_currencies).collect()
    assert list(map(tuple, got)) == _model(_dicts(t.rate_fetches), _dicts(t.tracked_currencies))
    assert any(r["revised"] for r in got)


@pytest.fixture
def late_fetches(spark):
    """Made-up responses: a refetch at the publishing hour, a backfilled date and a late failure."""
    body = lambda rate: json.dumps({"rates": {"INR": rate}})
    at = lambda day, *time: dt.datetime(2024, 3, day, *time)
    rows = [(1, dt.date(2024, 3, 4), at(4, 16), body(80.0), None), (2, dt.date(2024, 3, 5), at(5, 16), body(81.0), None),
            (3, dt.date(2024, 3, 5), at(6, 6, 59), body(82.0), None), (4, dt.date(2024, 3, 5), at(6, 7), body(83.0), None),
            (5, dt.date(2024, 3, 8), at(8, 16), body(84.0), None), (6, dt.date(2024, 3, 7), at(20, 9), body(85.0), None),
            (7, dt.date(2024, 3, 8), at(21, 9), None, "ReadTimeout"), (7, dt.date(2024, 3, 8), at(21, 9), None, "ReadTimeout")]
    return spark.createDataFrame(rows, RATE_FETCHES)


def test_revisions_around_the_publishing_hour(spark, late_fetches):
    tracked = load_tables(spark, data_dir("sf0.001")).tracked_currencies
    got = rate_report_revisions(late_fetches, tracked).collect()
    assert list(map(tuple, got)) == _model(_dicts(late_fetches), _dicts(tracked))
    inr = {r["report_date"].day: (r["published_rate"], r["current_rate"]) for r in got if r["currency"] == "INR"}
    assert inr == {5: (82.0, 83.0), 6: (83.0, 83.0), 7: (83.0, 85.0), 8: (84.0, None)}
    assert rate_report_revisions(late_fetches.limit(0), tracked).count() == 0


def test_a_report_as_known_at_a_moment(spark, late_fetches):
    tracked = load_tables(spark, data_dir("sf0.001")).tracked_currencies
    then = rates.rate_report(known_before(late_fetches, dt.datetime(2024, 3, 20)), tracked, "2024-03-08")
    assert {r["Currency"]: r["Today_Rate_USD"] for r in then.collect()}["INR"] == 84.0
    assert rates.rate_report(late_fetches, tracked, "2024-03-08").count() == 0
