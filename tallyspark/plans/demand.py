"""Forecast of the units that customers will order, for restocking.

Sales are cut into windows of four weeks, counted back from the latest order. A product is
expected to keep its share of the past year's units. All units together are
expected to go on growing as they did between the last three windows and the three before.
Medians keep single huge orders from moving that level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.tables import load_tables

WINDOW_DAYS = 28
YEAR_WINDOWS = 13
#: Growth between two spans of three windows is taken to be within these bounds.
GROWTH_BOUNDS = (0.8, 1.25)


def _expected_total(totals: Column, first: int) -> Column:
    """Units of all products in the window before ``first``, from ``totals`` of the windows back in time."""
    median = lambda at: F.get(F.array_sort(F.transform(
        F.sequence(F.lit(at), F.lit(at + 2)), lambda i: F.coalesce(F.try_element_at(totals, i.cast("int")), F.lit(0)))), F.lit(1))
    recent, before = median(first), median(first + 3)
    low, high = GROWTH_BOUNDS
    growth = F.when(before > 0, F.least(F.greatest(recent / before, F.lit(low)), F.lit(high))).otherwise(1.0)
    return F.greatest(recent, F.lit(0)) * F.pow(growth, F.lit(2 / 3))  # the last three are centred two windows back


def product_demand_forecast(order_details: DataFrame, order_headers: DataFrame, products: DataFrame) -> DataFrame:
    """Units of every product on sale expected in the four weeks after the latest order.

    Columns: product_id, forecast_units, backtest_units (what the same method
    expected of the last four weeks before they began) and actual_units (what
    they brought). Returns count as negative units. Lines are summed per product and window
    before anything else, so only the scan and one shuffle by order grow with the data.
    """
    latest = order_headers.agg(F.max(F.to_date("order_date"))).scalar()
    back = F.floor(F.datediff(latest, F.to_date("order_date")) / WINDOW_DAYS).cast("int")
    units = (order_details.select("order_id", "product_id", F.col("quantity").cast("long").alias("quantity"))
             .join(order_headers.select("order_id", back.alias("back")).where(F.col("back") <= YEAR_WINDOWS), "order_id")
             .groupBy("product_id", "back").agg(F.sum("quantity").alias("units")))
    in_year = lambda first: F.coalesce(F.sum(F.when(
        F.col("back").between(first, first + YEAR_WINDOWS - 1), F.col("units"))), F.lit(0))
    totals = units.groupBy("back").agg(F.sum("units").alias("units")).agg(
        F.map_from_entries(F.collect_list(F.struct("back", "units"))).alias("windows"), in_year(0).alias("year"),
        in_year(1).alias("year_before")).select(
        F.struct(*(F.when(F.col(year) > 0, _expected_total(F.col("windows"), first) / F.col(year)).otherwise(0.0).alias(name)
                   for name, year, first in (("forecast", "year", 0), ("backtest", "year_before", 1))))).scalar()
    sold = units.groupBy("product_id").agg(
        in_year(0).alias("year"), in_year(1).alias("year_before"),
        F.coalesce(F.sum(F.when(F.col("back") == 0, F.col("units"))), F.lit(0)).alias("actual"))
    expected = lambda year, name: F.greatest(F.coalesce(F.col(year), F.lit(0)), F.lit(0)) * F.col("totals")[name]
    return (products.where("discontinued = false").select("product_id").join(sold, "product_id", "left")
            .withColumn("totals", totals)
            .select("product_id", F.coalesce(expected("year", "forecast"), F.lit(0.0)).alias("forecast_units"),
                    F.coalesce(expected("year_before", "backtest"), F.lit(0.0)).alias("backtest_units"),
                    F.coalesce("actual", F.lit(0)).cast("long").alias("actual_units")).orderBy("product_id"))


def product_demand_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return product_demand_forecast(t.order_details, t.order_headers, t.products)
