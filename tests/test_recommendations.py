"""Product suggestions: their rules on the tables, and their scores against a loop."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from tallyspark.plans import recommendations
from tallyspark.plans.recommendations import product_recommendations, product_recommendations_job
from tallyspark.sources.tables import SCHEMAS


def _rows(folder, name):
    return pq.read_table(os.path.join(data_dir(folder), f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suggestions_fit_what_customers_bought(spark, folder):
    products = {p["product_id"]: p["discontinued"] for p in _rows(folder, "products")}
    customers = {c["customer_id"] for c in _rows(folder, "customers")}
    baskets = defaultdict(set)
    for line in _rows(folder, "order_details"):
        if line["product_id"] in products:
            baskets[line["order_id"]].add(line["product_id"])
    both = Counter((a, b) for basket in baskets.values() for a in basket for b in basket)
    bought = defaultdict(set)
    for order in _rows(folder, "order_headers"):
        if order["customer_id"] in customers and baskets.get(order["order_id"]):
            bought[order["customer_id"]] |= baskets[order["order_id"]]
    fit = lambda customer, product: sum(both[product, own] for own in bought[customer])

    got = defaultdict(list)
    for row in product_recommendations_job(spark, data_dir(folder)).collect():
        got[row["customer_id"]].append(row)
    able = {c: {p for p, gone in products.items() if gone is False} - own for c, own in bought.items()}
    assert set(got) == {c for c in able if able[c]}
    for customer, rows in got.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, min(5, len(able[customer])) + 1))
        chosen = [r["product_id"] for r in rows]
        assert len(set(chosen)) == len(chosen) and set(chosen) <= able[customer]
        scores = [r["score"] for r in rows]
        assert scores == sorted(scores, reverse=True)
    mean = lambda values: sum(values) / len(values)
    assert mean([fit(c, r["product_id"]) for c, rows in got.items() for r in rows]) >= 2 * mean(
        [fit(c, p) for c, ids in able.items() for p in ids])


def _tables(spark, orders, n_products, discontinued=()):
    """Made-up customers with one order for each list of products."""
    make = lambda name, rows: spark.createDataFrame(
        [tuple(row.get(f.name) for f in SCHEMAS[name]) for row in rows], SCHEMAS[name])
    customers = [{"customer_id": c, "company_name": c} for c in sorted({c for c, _ in orders})]
    headers = [{"order_id": i, "customer_id": c, "order_date": dt.datetime(2025, 1, 1)} for i, (c, _) in enumerate(orders)]
    lines = [{"order_id": i, "product_id": p, "quantity": 1, "discount": Decimal(0)} for i, (_, ps) in enumerate(orders) for p in ps]
    products = [{"product_id": p, "product_name": "x", "discontinued": p in discontinued} for p in range(n_products)]
    return make("customers", customers), make("order_headers", headers), make("order_details", lines), make("products", products)


def test_scores_and_filling_up(spark):
    # B bought 0, which others ordered with 1 twice and with 2 once; 3 is off sale, 4 sells on its own.
    orders = [("A", [0, 1, 1]), ("A", [0, 1, 2, 3]), ("B", [0]), ("C", [4]), ("D", [0, 1, 2, 4, 5])]
    got = defaultdict(list)
    for r in product_recommendations(*_tables(spark, orders, 6, {3}), n=3).orderBy("customer_id", "rank").collect():
        got[r["customer_id"]].append((r["product_id"], round(r["score"], 6)))
    assert got["B"] == [(1, 0.75), (2, 0.5), (4, 0.25)]
    assert got["A"] == [(4, round(1 / 4 + 1 / 3 + 1 / 2, 6)), (5, round(1 / 4 + 1 / 3 + 1 / 2, 6))]
    assert got["C"] == [(0, 0.5), (1, 0.5), (2, 0.5)]
    assert "D" not in got
    none = product_recommendations(*(t.limit(0) for t in _tables(spark, orders, 6)))
    assert none.count() == 0


def test_more_purchases_are_scored_by_more_tasks(spark, monkeypatch):
    tables = _tables(spark, [(f"C{i}", [i % 7, (i + 1) % 7, (i * i) % 7]) for i in range(40)], 9)
    whole = product_recommendations(*tables)
    monkeypatch.setattr(recommendations, "SCORED_PURCHASES", 10)
    parted = product_recommendations(*tables)
    assert parted.rdd.getNumPartitions() >= 8 > whole.rdd.getNumPartitions()
    rounded = lambda df: sorted((r[0], r[1], r[2], round(r[3], 9)) for r in df.collect())
    assert rounded(parted) == rounded(whole)
