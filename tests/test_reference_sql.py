"""Every query with reference SQL agrees with it in DuckDB, on the odd and sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pytest

from conftest import data_dir
from tallyspark.plans import (exports, quality, rate_analytics, rates, reference_sql as R,
                              sales, sales_analytics as SA, baskets)
from tallyspark.sources.tables import SCHEMAS

CASES = {
    "revenue_by_category": (sales.revenue_by_category_job, R.REVENUE_BY_CATEGORY),
    "top_customers": (sales.top_customers_job, R.TOP_CUSTOMERS),
    "delayed_orders": (sales.delayed_orders_job, R.DELAYED_ORDERS),
    "delayed_orders_threshold_10": (sales.delayed_orders_threshold_10_job,
                                    R.DELAYED_ORDERS_THRESHOLD_10),
    "delayed_orders_sql_function": (sales.delayed_orders_sql_function_job, R.DELAYED_ORDERS),
    "customer_lifetime_values": (sales.customer_lifetime_values_job, R.CUSTOMER_LIFETIME_VALUES),
    "revenue_by_category_month": (SA.revenue_by_category_month_job, R.REVENUE_BY_CATEGORY_MONTH),
    "top_products_by_revenue": (SA.top_products_by_revenue_job, R.TOP_PRODUCTS_BY_REVENUE),
    "top_customers_per_year": (SA.top_customers_per_year_job, R.TOP_CUSTOMERS_PER_YEAR),
    "product_rank_within_category": (SA.product_rank_within_category_job,
                                     R.PRODUCT_RANK_WITHIN_CATEGORY),
    "running_daily_revenue": (SA.running_daily_revenue_job, R.RUNNING_DAILY_REVENUE),
    "category_revenue_yoy": (SA.category_revenue_yoy_job, R.CATEGORY_REVENUE_YOY),
    "discount_effect_by_category": (SA.discount_effect_by_category_job,
                                    R.DISCOUNT_EFFECT_BY_CATEGORY),
    "customer_order_stats": (SA.customer_order_stats_job, R.CUSTOMER_ORDER_STATS),
    "revenue_rollup_category_product": (SA.revenue_rollup_category_product_job,
                                        R.REVENUE_ROLLUP_CATEGORY_PRODUCT),
    "median_days_to_ship_by_month": (SA.median_days_to_ship_by_month_job,
                                     R.MEDIAN_DAYS_TO_SHIP_BY_MONTH),
    "repeat_order_intervals": (SA.repeat_order_intervals_job, R.REPEAT_ORDER_INTERVALS),
    "customer_cohort_retention": (SA.customer_cohort_retention_job, R.CUSTOMER_COHORT_RETENTION),
    "monthly_active_customers": (SA.monthly_active_customers_job, R.MONTHLY_ACTIVE_CUSTOMERS),
    "order_totals": (SA.order_totals_job, R.ORDER_TOTALS),
    "revenue_by_product": (SA.revenue_by_product_job, R.REVENUE_BY_PRODUCT),
    "days_to_ship_histogram": (SA.days_to_ship_histogram_job, R.DAYS_TO_SHIP_HISTOGRAM),
    "delayed_orders_by_customer": (SA.delayed_orders_by_customer_job, R.DELAYED_ORDERS_BY_CUSTOMER),
    "delay_rate_by_month": (SA.delay_rate_by_month_job, R.DELAY_RATE_BY_MONTH),
    "unshipped_orders": (SA.unshipped_orders_job, R.UNSHIPPED_ORDERS),
    "orders_shipped_before_ordered": (SA.orders_shipped_before_ordered_job,
                                      R.ORDERS_SHIPPED_BEFORE_ORDERED),
    "orders_without_lines": (SA.orders_without_lines_job, R.ORDERS_WITHOUT_LINES),
    "customers_without_orders": (SA.customers_without_orders_job, R.CUSTOMERS_WITHOUT_ORDERS),
    "customer_revenue_pareto": (SA.customer_revenue_pareto_job, R.CUSTOMER_REVENUE_PARETO),
    "category_revenue_share": (SA.category_revenue_share_job, R.CATEGORY_REVENUE_SHARE),
    "order_line_quarantine": (quality.order_line_quarantine_job, R.ORDER_LINE_QUARANTINE),
    "unmatched_order_lines": (quality.unmatched_order_lines_job, R.UNMATCHED_ORDER_LINES),
    "repeated_order_lines": (quality.repeated_order_lines_job, R.REPEATED_ORDER_LINES),
    "customer_key_near_matches": (quality.customer_key_near_matches_job,
                                  R.CUSTOMER_KEY_NEAR_MATCHES),
    "category_name_collisions": (quality.category_name_collisions_job, R.CATEGORY_NAME_COLLISIONS),
    "product_pairs_in_orders": (baskets.product_pairs_in_orders_job, R.PRODUCT_PAIRS_IN_ORDERS),
    "payload_quarantine": (exports.payload_quarantine_job, R.PAYLOAD_QUARANTINE),
    "rates_as_of": (rates.rates_as_of_job, R.RATES_AS_OF),
    "fetch_attempts_by_date": (rate_analytics.fetch_attempts_by_date_job, R.FETCH_ATTEMPTS_BY_DATE),
    "late_snapshots": (rate_analytics.late_snapshots_job, R.LATE_SNAPSHOTS),
    "stale_report_days": (rate_analytics.stale_report_days_job, R.STALE_REPORT_DAYS),
    "daily_snapshots": (rates.daily_snapshots_job, R.DAILY_SNAPSHOTS),
    "rate_history": (rates.rate_history_job, R.RATE_HISTORY),
    "significant_moves": (rates.significant_moves_job, R.SIGNIFICANT_MOVES),
    "rate_report": (rates.rate_report_job, R.RATE_REPORT),
    "rate_report_latest": (rates.rate_report_latest_job, R.RATE_REPORT_LATEST),
    "rate_errors": (rates.rate_errors_job, R.RATE_ERRORS),
    "run_summary": (rates.run_summary_job, R.RUN_SUMMARY),
    "run_summary_latest": (rates.run_summary_latest_job, R.RUN_SUMMARY_LATEST),
    "pct_change_histogram": (rate_analytics.pct_change_histogram_job, R.PCT_CHANGE_HISTOGRAM),
    "monthly_significant_counts": (rate_analytics.monthly_significant_counts_job,
                                   R.MONTHLY_SIGNIFICANT_COUNTS),
    "largest_daily_moves": (rate_analytics.largest_daily_moves_job, R.LARGEST_DAILY_MOVES),
    "significant_move_streaks": (rate_analytics.significant_move_streaks_job,
                                 R.SIGNIFICANT_MOVE_STREAKS),
    "cross_rates": (rate_analytics.cross_rates_job, R.CROSS_RATES),
    "order_values_as_of_rate": (rate_analytics.order_values_as_of_rate_job,
                                R.ORDER_VALUES_AS_OF_RATE),
    "rate_payload_ingest": (exports.rate_payload_ingest_job, R.RATE_PAYLOAD_INGEST),
    "peg_override_audit": (rate_analytics.peg_override_audit_job, R.PEG_OVERRIDE_AUDIT),
    "untracked_currency_counts": (rate_analytics.untracked_currency_counts_job,
                                  R.UNTRACKED_CURRENCY_COUNTS),
    "snapshot_refetch_conflicts": (rate_analytics.snapshot_refetch_conflicts_job,
                                   R.SNAPSHOT_REFETCH_CONFLICTS),
    "rate_report_csv_export": (exports.rate_report_csv_export_job, R.RATE_REPORT_CSV_EXPORT),
    "rate_history_csv_export": (exports.rate_history_csv_export_job, R.RATE_HISTORY_CSV_EXPORT),
}


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, (decimal.Decimal, dt.date, dt.datetime)):
        return (type(v).__name__, str(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", repr(v))


def _rows(rows):
    return sorted(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir(folder)}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck, folder, name):
    job, sql = CASES[name]
    df = job(spark, data_dir(folder))
    result = duck.sql(sql)
    assert df.columns == result.columns
    assert _rows(df.collect()) == _rows(result.fetchall())
