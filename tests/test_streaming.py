"""Streaming jobs equal their batch counterparts after restarts, late and repeated arrivals."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from tallyspark.plans import rates, sales
from tallyspark.sources.payloads import quarantined_fetches
from tallyspark.sources.tables import load_tables
from tallyspark.streaming import sales as sales_streams


def _parts(df, n=3, order=None):
    """Split into n parts holding every row once (ordered parts when ``order`` is given)."""
    if order is not None:
        tagged = df.withColumn("_p", F.ntile(n).over(Window.orderBy(*order)))
    else:
        tagged = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns), F.lit(n)) + 1)
    return [tagged.where(F.col("_p") == i).drop("_p") for i in range(1, n + 1)]


def _same(a, b):
    key = lambda r: tuple((x is None, str(x)) for x in r)
    return sorted(map(tuple, a.collect()), key=key) == sorted(map(tuple, b.collect()), key=key)


def test_category_revenue_stream(spark, scratch):
    t = load_tables(spark, data_dir("sf0.001"))
    landing, out, cp = (os.path.join(scratch, x) for x in ("in", "out", "cp"))
    for part in _parts(t.order_details):
        part.write.mode("append").parquet(landing)
        sales_streams.category_revenue_stream(spark, landing, t.products, t.categories, out, cp)
    # Re-running without new files changes nothing.
    sales_streams.category_revenue_stream(spark, landing, t.products, t.categories, out, cp)
    assert _same(sales_streams.read_category_revenue(spark, out),
                 sales.revenue_by_category(t.order_details, t.products, t.categories))


def test_delayed_orders_stream(spark, scratch):
    t = load_tables(spark, data_dir("sf0.001"))
    landing, out, cp = (os.path.join(scratch, x) for x in ("in", "out", "cp"))
    for part in _parts(t.order_headers):
        part.write.mode("append").parquet(landing)
        sales_streams.delayed_orders_stream(spark, landing, t.customers, out, cp)
    sales_streams.delayed_orders_stream(spark, landing, t.customers, out, cp)
    assert _same(sales_streams.read_delayed_orders(spark, out),
                 sales.delayed_orders(t.order_headers, t.customers))


def test_daily_revenue_stream_with_lines_before_headers(spark, scratch):
    t = load_tables(spark, data_dir("sf0.001"))
    lines_dir, headers_dir, work, cp = (os.path.join(scratch, x)
                                        for x in ("lines", "headers", "work", "cp"))
    lines, headers = _parts(t.order_details), _parts(t.order_headers)
    lines[0].write.parquet(lines_dir)
    t.order_headers.limit(0).write.parquet(headers_dir)
    run = lambda: sales_streams.daily_revenue_stream(spark, lines_dir, headers_dir, work, cp)
    run()
    for line_part, header_part in ((lines[1], headers[0]), (lines[2], headers[1]), (None, headers[2])):
        if line_part is not None:
            line_part.write.mode("append").parquet(lines_dir)
        header_part.write.mode("append").parquet(headers_dir)
        run()
    per_order = t.order_details.join(t.order_headers.select("order_id", "order_date"), "order_id")
    from tallyspark.functions.money import line_revenue, to_money
    want = (per_order.groupBy(F.to_date("order_date").alias("order_day"))
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum(line_revenue()).alias("exact"))
            .select("order_day", "n_lines", to_money("exact").alias("revenue")))
    assert _same(sales_streams.read_daily_revenue(spark, work), want)


def _rate_parts(t):
    # Newest responses land first, so older and repeated ones arrive late.
    return _parts(t.rate_fetches, order=[F.col("fetched_at").desc(), F.col("fetch_id").desc()])
