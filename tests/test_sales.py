"""Sales reports: edge cases on small built tables and plan properties."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from conftest import data_dir
from tallyspark.plans import sales, sales_analytics
from tallyspark.sources.tables import SCHEMAS, load_tables

T = dt.datetime
D = Decimal


@pytest.fixture(scope="module")
def book(spark):
    """A tiny order book with the traps the reports must handle (made up for the test)."""
    categories = [(1, "Tea", None), (2, "Cheese", None), (3, "Tea", "same name as 1"),
                  (4, "Empty", None)]
    products = [(10, "p10", 1, None, D("1"), False), (11, "p11", 2, None, D("1"), False),
                (12, "p12", 3, None, D("1"), False), (13, "p13", None, None, D("1"), True)]
    customers = [("A", "Alpha", "Ann", None, None, None, None),
                 ("B", "Beta", None, None, None, None, None),
                 ("C", "Gamma", "Cy", None, None, None, None)]
    lines = [(1, 10, D("10.00"), 2, D("0")), (2, 12, D("0.25"), 1, D("0.5")),
             (3, 11, D("5.00"), 4, D("0.25")), (3, 13, D("7.00"), 1, D("0")),
             (5, 11, D("1.00"), 3, D("0")), (6, 11, None, 1, D("0"))]
    headers = [(1, "A", T(2024, 1, 1), None, T(2024, 1, 8), None, None),
               (2, "A", T(2024, 1, 1, 23, 59), None, T(2024, 1, 9, 0, 1), None, None),
               (3, "B", T(2024, 2, 1), None, None, None, None),
               (4, "A", T(2024, 3, 1), None, T(2024, 3, 12), None, None),
               (5, None, T(2024, 1, 5), None, T(2024, 1, 25), None, None),
               (6, "B", T(2024, 1, 10), None, T(2024, 1, 9), None, None)]
    mk = lambda rows, name: spark.createDataFrame(rows, SCHEMAS[name])
    return {"categories": mk(categories, "categories"), "products": mk(products, "products"),
            "customers": mk(customers, "customers"), "order_details": mk(lines, "order_details"),
            "order_headers": mk(headers, "order_headers")}


def test_revenue_by_category_merges_names_and_drops_unmatched(book):
    rows = sales.revenue_by_category(book["order_details"], book["products"],
                                     book["categories"]).collect()
    assert [(r.CategoryName, r.TotalRevenue) for r in rows] == [("Tea", D("20.13")),
                                                                ("Cheese", D("18.00"))]


def test_top_customers_ignores_orders_without_lines(book):
    rows = sales.top_customers(book["customers"], book["order_headers"],
                               book["order_details"]).collect()
    assert [(r.CustomerID, r.LifetimeOrderValue, r.MostRecentOrderDate) for r in rows] == [
        ("B", D("22.00"), dt.date(2024, 2, 1)), ("A", D("20.13"), dt.date(2024, 1, 1))]


def test_delayed_orders_counts_calendar_days(book):
    rows = sales.delayed_orders(book["order_headers"], book["customers"]).collect()
    assert [(r.OrderID, r.DaysToShip) for r in rows] == [(4, 11), (2, 8)]
    ten = sales.delayed_orders(book["order_headers"], book["customers"], 10).collect()
    assert [r.OrderID for r in ten] == [4]
    assert sales.delayed_orders(book["order_headers"], book["customers"], None).count() == 0


def test_sql_table_function_default_and_named_argument(spark, book):
    name = sales.register_delayed_orders_function(spark, book["order_headers"], book["customers"],
                                                  name="late_orders_test")
    sales.register_delayed_orders_function(spark, book["order_headers"], book["customers"],
                                           name="late_orders_test")
    assert [r.OrderID for r in sales.call_delayed_orders_function(spark, name).collect()] == [4, 2]
    named = spark.sql(f"SELECT OrderID FROM {name}(DelayThresholdDays => 10)").collect()
    assert [r.OrderID for r in named] == [4]


def test_money_overflow_fails_the_job(spark):
    big = spark.createDataFrame([(1, 1, D("999999999.0000"), 20, D("0"))], SCHEMAS["order_details"])
    products = spark.createDataFrame([(1, "p", 1, None, None, False)], SCHEMAS["products"])
    categories = spark.createDataFrame([(1, "c", None)], SCHEMAS["categories"])
    with pytest.raises(PySparkException):
        sales.revenue_by_category(big, products, categories).collect()


def test_half_away_from_zero_rounding(spark):
    lines = spark.createDataFrame([(1, 1, D("0.1250"), 1, D("0")), (2, 2, D("-0.1250"), 1, D("0"))],
                                  SCHEMAS["order_details"])
    rows = {r.order_id: r.order_revenue for r in sales_analytics.order_totals(lines).collect()}
    assert rows == {1: D("0.13"), 2: D("-0.13")}


def test_higher_threshold_never_adds_rows(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    counts = [sales.delayed_orders(t.order_headers, t.customers, n).count() for n in (0, 7, 10, 30)]
    assert counts == sorted(counts, reverse=True)


def test_sales_report_returns_three_sets_in_order(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    report = sales.sales_report(t.order_details, t.products, t.categories, t.customers,
                                t.order_headers)
    assert report._fields == ("revenue_by_category", "top_customers", "delayed_orders")
    stacked = sales.sales_report_rows(report)
    sets = [r.result_set for r in stacked.select("result_set").collect()]
    assert sets == sorted(sets) and set(sets) == {1, 2, 3}


def test_top_customers_is_planned_as_top_n(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    plan = sales.top_customers(t.customers, t.order_headers, t.order_details) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_pareto_with_customers_without_priced_lines(spark):
    # Made-up customers: two with values, three whose lines all lack a price.
    ids = ["AA01", "AB02", "BA03", "BB04", "CA05"]
    customers = spark.createDataFrame([(c, c, None, None, None, None, None) for c in ids],
                                      SCHEMAS["customers"])
    headers = spark.createDataFrame([(i, c, T(2024, 1, 1), None, None, None, None)
                                     for i, c in enumerate(ids)], SCHEMAS["order_headers"])
    prices = {0: None, 1: D("3.00"), 2: None, 3: D("1.00"), 4: None}
    lines = spark.createDataFrame([(i, 1, prices[i], 1, D("0")) for i in prices],
                                  SCHEMAS["order_details"])
    rows = [tuple(r) for r in sales_analytics.customer_revenue_pareto(customers, headers,
                                                                      lines).collect()]
    assert rows == [(1, "AB02", D("3.00"), 0.75), (2, "BB04", D("1.00"), 1.0),
                    (3, "AA01", None, 1.0), (4, "BA03", None, 1.0), (5, "CA05", None, 1.0)]


def test_rfm_scores_and_segments(spark):
    # Made-up customers: orders, price of each order's line and day of the last order.
    book = {"A": (5, "10.00", 10), "B": (4, "2.50", 6), "C": (1, "40.00", 8), "D": (2, "10.00", 9),
            "E": (3, "10.00", 7)}
    customers = [(c, c, None, None, None, None, None) for c in book]
    orders = [(c, price, T(2024, 1, last - back)) for c, (n, price, last) in book.items() for back in range(n)]
    headers = [(i, c, day, None, None, None, None) for i, (c, _, day) in enumerate(orders)]
    lines = [(i, 1, D(price), 1, D("0")) for i, (_, price, _) in enumerate(orders)]
    rows = sales_analytics.customer_rfm_segments(*(
        spark.createDataFrame(data, SCHEMAS[name]) for data, name in
        ((customers, "customers"), (headers, "order_headers"), (lines, "order_details")))).collect()
    got = {r.CustomerID: (r.recency_days, r.frequency, r.monetary, r.r_score, r.f_score, r.m_score, r.segment)
           for r in rows}
    assert got == {"A": (1, 5, D("50.00"), 5, 5, 5, "champions"), "B": (5, 4, D("10.00"), 1, 4, 1, "loyal"),
                   "C": (3, 1, D("40.00"), 3, 1, 4, "big_spenders"), "D": (2, 2, D("20.00"), 4, 2, 2, "new"),
                   "E": (4, 3, D("30.00"), 2, 3, 3, "at_risk")}
