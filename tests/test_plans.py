"""Plan checks: no Python UDFs anywhere, filters and column pruning at the scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tallyspark.plans import (approx, quality, rate_analytics, rates, sales,
                              sales_analytics)
from tallyspark.sources.tables import load_tables

JOBS = [sales.revenue_by_category_job, sales.top_customers_job, sales.delayed_orders_job,
        sales_analytics.customer_revenue_pareto_job, sales_analytics.repeat_order_intervals_job,
        sales_analytics.top_customers_per_year_job, quality.unmatched_order_lines_job,
        approx.approx_order_value_quantiles_job, rates.rate_history_job, rates.run_summary_job,
        rate_analytics.order_values_as_of_rate_job, rate_analytics.cross_rates_job]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_udfs_and_no_cartesian_products(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_delayed_orders_prunes_columns_and_pushes_filters(spark):
    plan = _plan(sales.delayed_orders_job(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(order_date), IsNotNull(shipped_date), IsNotNull(customer_id)]" in plan
    assert "freight" not in plan and "ship_country" not in plan


def test_top_customers_per_year_limits_before_the_shuffle(spark):
    plan = _plan(sales_analytics.top_customers_per_year_job(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_rate_report_reads_only_its_two_snapshot_dates(spark):
    fetches = load_tables(spark, data_dir("sf0.001")).rate_fetches
    plan = _plan(rates.report_fetches(fetches, "2025-06-16"))
    assert "In(rate_date, [2025-06-13,2025-06-16])" in plan


def test_a_range_of_the_history_reads_no_earlier_body(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    book = rates.history_book(t.rate_fetches, t.tracked_currencies, "2025-06-16", "2025-06-20")
    plan = _plan(book.fetches)
    assert ">= 2025-06-13)" in plan and "<= 2025-06-20)" in plan
    assert "PushedFilters: [IsNotNull(rate_date), GreaterThanOrEqual(rate_date" in plan
    assert book.fetches.agg(F.min("rate_date")).first()[0].isoformat() == "2025-06-13"


def test_only_chosen_bodies_are_parsed(spark):
    """Refetches of a date compete by time alone: parsing comes after the join with the winners."""
    fetches = load_tables(spark, data_dir("sf0.001")).rate_fetches
    plan = rates.snapshots(fetches)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("from_json") < plan.index("Join")
