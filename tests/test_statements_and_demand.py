"""Customer statements against a loop, and the rules of the demand forecast."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tallyspark.plans.demand import product_demand_forecast
from tallyspark.plans.statements import write_customer_statements
from tallyspark.sources.tables import load_tables


def _rows(name):
    return pq.read_table(os.path.join(data_dir("sf0.001"), f"{name}.parquet")).to_pylist()


def test_statements_match_a_loop(spark, scratch):
    t = load_tables(spark, data_dir("sf0.001"))
    run = lambda: write_customer_statements(t.customers, t.order_headers, t.order_details, scratch)
    run()
    got = {(r["customer_id"], r["month"]): r for r in run().collect()}  # a repeated run replaces the statements
    cents = lambda x: x.quantize(Decimal("0.01"), ROUND_HALF_UP)
    goods = defaultdict(Decimal)
    for line in _rows("order_details"):
        goods[line["order_id"]] += (line["unit_price"] or 0) * line["quantity"] * (1 - line["discount"])
    names = {c["customer_id"]: c["company_name"] for c in _rows("customers")}
    want = defaultdict(list)
    for o in sorted(_rows("order_headers"), key=lambda o: (o["order_date"], o["order_id"])):
        if o["customer_id"] in names:
            day = o["order_date"].date()
            want[o["customer_id"], day.replace(day=1)].append(
                (o["order_id"], day, cents(goods[o["order_id"]]), cents(o["freight"] or Decimal(0))))
    totals = {key: sum(o[2] + o[3] for o in orders) for key, orders in want.items()}
    assert got.keys() == want.keys()
    for (customer, month), orders in want.items():
        row = got[customer, month]
        assert [tuple(o) for o in row["orders"]] == orders and row["company_name"] == names[customer]
        assert row["total"] == totals[customer, month]
        assert row["year_total"] == sum(total for (c, m), total in totals.items()
                                        if c == customer and m.year == month.year and m <= month)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_forecast_beats_the_last_four_weeks(spark, folder):
    t = load_tables(spark, data_dir(folder))
    rows = product_demand_forecast(t.order_details, t.order_headers, t.products).collect()
    assert {r["product_id"] for r in rows} == {r[0] for r in t.products.where("not discontinued").select("product_id").collect()}
    assert all(r["forecast_units"] >= 0 and r["backtest_units"] >= 0 for r in rows)
    last = t.order_headers.agg(F.max(F.to_date("order_date"))).first()[0]
    earlier = t.order_headers.where(F.datediff(F.lit(last), F.to_date("order_date")) >= 28)
    before = {r["product_id"]: r for r in product_demand_forecast(t.order_details, earlier, t.products).collect()}
    error = lambda expected: sum((expected(r) - r["actual_units"]) ** 2 for r in rows)
    assert error(lambda r: r["backtest_units"]) <= 0.8 * error(lambda r: before[r["product_id"]]["actual_units"])
    # What was forecast then is what the backtest says now.
    assert all(before[r["product_id"]]["forecast_units"] == pytest.approx(r["backtest_units"]) for r in rows)


def test_forecast_without_orders(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    rows = product_demand_forecast(t.order_details, t.order_headers.limit(0), t.products).collect()
    assert rows and {tuple(r)[1:] for r in rows} == {(0.0, 0.0, 0)}
