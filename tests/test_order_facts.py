"""The reporting table of order lines, the stacked sales report and the dated rate history."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tallyspark.plans import rates, sales
from tallyspark.plans.order_facts import order_line_facts, write_order_line_facts
from tallyspark.sources.tables import load_tables


def _rows(folder, name):
    return pq.read_table(os.path.join(data_dir(folder), f"{name}.parquet")).to_pylist()


def test_order_line_facts_match_a_loop_over_the_rows(spark, scratch):
    t = load_tables(spark, data_dir("sf0.001"))
    run = lambda: write_order_line_facts(t.order_details, t.order_headers, t.customers, t.products,
                                         t.categories, scratch)
    run()
    got = Counter(map(tuple, run().collect()))  # a repeated run replaces the tables
    names = {c["customer_id"]: c["company_name"] for c in _rows("sf0.001", "customers")}
    near = defaultdict(list)
    for c in names:
        near[c.strip().lower()].append(c)
    categories = {c["category_id"]: c["category_name"] for c in _rows("sf0.001", "categories")}
    products = {p["product_id"]: (p["product_name"], categories.get(p["category_id"]))
                for p in _rows("sf0.001", "products")}
    orders = {o["order_id"]: o for o in _rows("sf0.001", "order_headers")}
    want, aside = Counter(), 0
    for line in {tuple(r.values()) for r in _rows("sf0.001", "order_details")}:
        order_id, product_id, price, quantity, discount = line
        if order_id not in orders:
            aside += 1
            continue
        written = orders[order_id]["customer_id"]
        found = [written] if written in names else near[(written or "").strip().lower()]
        customer = found[0] if len(found) == 1 else None
        want[(*line, orders[order_id]["order_date"].date(), customer, names.get(customer),
              *products.get(product_id, (None, None)),
              None if price is None else price * quantity * (1 - discount))] += 1
    assert got == want
    assert spark.read.parquet(f"{scratch}/without_order").count() == aside


def test_order_line_facts_without_any_order(spark, scratch):
    t = load_tables(spark, data_dir("sf0.001"))
    facts = write_order_line_facts(t.order_details, t.order_headers.limit(0), t.customers, t.products,
                                   t.categories, scratch)
    assert facts.count() == 0 and "revenue" in facts.columns


def test_order_lines_are_dealt_out_once(spark, capsys):
    t = load_tables(spark, data_dir("sf0.001"))
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if no table were small
    try:
        facts = order_line_facts(t.order_details, t.order_headers, t.customers, t.products.limit(0), t.categories)
        facts.select("order_id", "order_date", "discount").explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
    plan = capsys.readouterr().out
    # Once for the lines and once for the headers; none for whole lines.
    assert plan.count("hashpartitioning(order_id") == 2 and "REBALANCE" not in plan


@pytest.mark.parametrize("days", [7, 20])
def test_stacked_report_holds_the_three_reports(spark, days):
    t = load_tables(spark, data_dir("sf0.001"))
    tables = (t.order_details, t.products, t.categories, t.customers, t.order_headers)
    stacked = sales.sales_report_stacked(*tables, threshold_days=days, precision=20).collect()
    at = 0
    for number, report in enumerate(sales.sales_report(*tables, threshold_days=days), start=1):
        rows = report.collect()
        part = stacked[at:at + len(rows)]
        assert {r.result_set for r in part} == {number}
        assert [tuple(r[c] for c in report.columns) for r in part] == [tuple(r) for r in rows]
        at += len(rows)
    assert at == len(stacked)


def test_history_of_a_range_is_part_of_the_whole(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    part = rates.rate_history_as_of_range(t.rate_fetches, t.tracked_currencies, "2024-07-01", "2024-07-31")
    whole = rates.rate_history(t.rate_fetches, t.tracked_currencies)
    assert part.collect() == whole.where(F.col("report_date").between("2024-07-01", "2024-07-31")).collect()
