"""Approximate aggregates within their bounds, basket mining against brute force,
and the data-quality checks."""

from __future__ import annotations

import itertools
import math
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from tallyspark.plans import approx, baskets, quality
from tallyspark.sources.tables import SCHEMAS, load_tables


def _rows(folder, name):
    return pq.read_table(os.path.join(data_dir(folder), f"{name}.parquet")).to_pylist()


def _nearest_rank(sorted_values, p):
    k = max(1, math.ceil(p * len(sorted_values) - 1e-12))
    return sorted_values[k - 1]


def _value(line):
    if line["unit_price"] is None:
        return None
    return line["unit_price"] * line["quantity"] * (1 - line["discount"])


def test_distinct_customers_within_five_percent(spark):
    headers = _rows("sf0.01", "order_headers")
    exact = defaultdict(set)
    for h in headers:
        if h["customer_id"] is not None:
            exact[h["order_date"].date().replace(day=1)].add(h["customer_id"])
    t = load_tables(spark, data_dir("sf0.01"))
    for r in approx.approx_distinct_customers_by_month(t.order_headers).collect():
        assert abs(r.approx_customers - len(exact[r.month])) <= 0.05 * len(exact[r.month])


def test_order_value_quantiles_within_rank_bounds(spark):
    totals = defaultdict(lambda: None)
    for line in _rows("sf0.01", "order_details"):
        v = _value(line)
        if v is not None:
            totals[line["order_id"]] = v if totals[line["order_id"]] is None else totals[line["order_id"]] + v
    values = sorted(float(v) for v in totals.values() if v is not None)
    t = load_tables(spark, data_dir("sf0.01"))
    got = {r.p: r.value for r in approx.approx_order_value_quantiles(t.order_details).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for p, v in got.items():
        assert _nearest_rank(values, p - 0.01) <= v <= _nearest_rank(values, p + 0.01)


def test_days_to_ship_quantiles_within_rank_bounds(spark):
    per_month = defaultdict(list)
    for h in _rows("sf0.01", "order_headers"):
        if h["shipped_date"] is not None:
            per_month[h["order_date"].date().replace(day=1)].append(
                (h["shipped_date"].date() - h["order_date"].date()).days)
    t = load_tables(spark, data_dir("sf0.01"))
    for r in approx.approx_days_to_ship_quantiles(t.order_headers).collect():
        values = sorted(per_month[r.month])
        for p, v in ((0.5, r.median_days), (0.9, r.p90_days)):
            assert _nearest_rank(values, p - 0.01) <= v <= _nearest_rank(values, p + 0.01)


def test_top_products_share(spark):
    lines = _rows("sf0.01", "order_details")
    counts = Counter(line["product_id"] for line in lines)
    n = len(lines)
    t = load_tables(spark, data_dir("sf0.01"))
    got = {r.product_id: r.approx_lines for r in approx.approx_top_products(t.order_details).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    for p, est in got.items():
        assert counts[p] >= 0.005 * n and abs(est - counts[p]) <= 0.001 * n


def test_frequent_sets_match_brute_force(spark):
    # A made-up basket table where several sets pass a 30% support.
    lines = [(o, p, Decimal("1"), 1, Decimal("0")) for o, items in enumerate(
        [[1, 2, 3], [1, 2], [1, 2, 3, 4], [2, 3], [1, 3], [1, 2, 3], [4], [1, 2, 2, 2]]) for p in items]
    df = spark.createDataFrame(lines, SCHEMAS["order_details"])
    got = {tuple(r.items): r.n_orders for r in baskets.frequent_product_sets(df, 0.3).collect()}
    orders = defaultdict(set)
    for o, p, *_ in lines:
        orders[o].add(p)
    want = {}
    items = sorted({p for s in orders.values() for p in s})
    for size in range(1, len(items) + 1):
        for combo in itertools.combinations(items, size):
            n = sum(set(combo) <= s for s in orders.values())
            if n >= math.ceil(0.3 * len(orders)):
                want[combo] = n
    assert got == want


def test_frequent_sets_are_closed_under_subsets(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    sets = {tuple(r.items): r.n_orders for r in baskets.frequent_product_sets(t.order_details).collect()}
    for items, n in sets.items():
        for k in range(1, len(items)):
            for sub in itertools.combinations(items, k):
                assert sets[sub] >= n


def test_product_pairs_brute_force(spark):
    per_order = defaultdict(set)
    for line in _rows("sf0.001", "order_details"):
        per_order[line["order_id"]].add(line["product_id"])
    want = Counter(pair for s in per_order.values() for pair in itertools.combinations(sorted(s), 2))
    t = load_tables(spark, data_dir("sf0.001"))
    got = {(r.product_a, r.product_b): r.n_orders
           for r in baskets.product_pairs_in_orders(t.order_details).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_quarantine_splits_every_line(spark, scratch, folder):
    t = load_tables(spark, data_dir(folder))
    path = os.path.join(scratch, "lines")
    quality.write_order_line_quarantine(t.order_details, t.order_headers, t.products, path)
    clean, bad = quality.read_clean_lines(spark, path), quality.read_quarantined_lines(spark, path)
    assert clean.columns == t.order_details.columns
    assert clean.count() + bad.count() == t.order_details.count()
    orders = {h["order_id"] for h in _rows(folder, "order_headers")}
    products = {p["product_id"] for p in _rows(folder, "products")}
    reasons = Counter()
    for line in _rows(folder, "order_details"):
        if line["order_id"] not in orders:
            reasons["unknown_order"] += 1
        elif line["product_id"] not in products:
            reasons["unknown_product"] += 1
        elif line["unit_price"] is None:
            reasons["no_price"] += 1
        elif line["unit_price"] < 0:
            reasons["bad_price"] += 1
        elif line["quantity"] <= 0:
            reasons["bad_quantity"] += 1
        elif line["discount"] < 0 or line["discount"] > 1:
            reasons["bad_discount"] += 1
    got = Counter(r.reason for r in bad.select("reason").collect())
    assert got == reasons


def test_name_collisions_and_near_matches(spark):
    # Made-up names: one exact duplicate, one differing by a trailing blank and case.
    cats = spark.createDataFrame([(1, "Tea", None), (2, "Tea", None), (3, "snacks ", None),
                                  (4, "Snacks", None), (5, "Coffee", None)], SCHEMAS["categories"])
    got = {r.folded_name: (r.category_ids, r.n_spellings)
           for r in quality.category_name_collisions(cats).collect()}
    assert got == {"tea": ([1, 2], 1), "snacks": ([3, 4], 2)}
    customers = spark.createDataFrame([("ABCDE01", "A", None, None, None, None, None)],
                                      SCHEMAS["customers"])
    import datetime as dt
    headers = spark.createDataFrame(
        [(1, "abcde01", dt.datetime(2024, 1, 1), None, None, None, None),
         (2, "ABCDE01 ", dt.datetime(2024, 1, 1), None, None, None, None),
         (3, "ABCDE01 ", dt.datetime(2024, 1, 2), None, None, None, None),
         (4, "ZZZZZ99", dt.datetime(2024, 1, 2), None, None, None, None)], SCHEMAS["order_headers"])
    got = sorted(tuple(r) for r in quality.customer_key_near_matches(headers, customers).collect())
    assert got == [("ABCDE01 ", "ABCDE01", 2), ("abcde01", "ABCDE01", 1)]


def test_order_lines_are_dealt_out_before_they_are_counted(spark, capsys):
    quality.repeated_order_lines(load_tables(spark, data_dir("sf0.001")).order_details).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
