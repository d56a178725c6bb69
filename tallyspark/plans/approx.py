"""Approximate aggregates for dashboards over very large order books.

Sketches keep a fixed-size state per group, so these jobs cost one scan and a
small shuffle whatever the number of distinct values: HyperLogLog++ for
distinct counts and the Greenwald-Khanna summary behind ``percentile_approx``
for quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.dates import month_start
from tallyspark.functions.money import line_revenue
from tallyspark.plans.sales_analytics import shipped_days
from tallyspark.sources.tables import load_tables

DISTINCT_RSD = 0.01       # relative standard deviation of the HyperLogLog++ estimate
QUANTILE_ACCURACY = 10000  # rank error at most 1 / accuracy of the group size


def approx_distinct_customers_by_month(order_headers: DataFrame) -> DataFrame:
    """Estimated distinct ordering customer ids per order month."""
    return (order_headers.groupBy(month_start("order_date").alias("month"))
            .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double")
                 .alias("approx_customers"))
            .orderBy("month"))


def approx_order_value_quantiles(order_details: DataFrame,
                                 probabilities=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of order values (orders with at least one priced line)."""
    values = (order_details.groupBy("order_id").agg(F.sum(line_revenue()).alias("value"))
              .where(F.col("value").isNotNull()))
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    quantiles = values.agg(F.percentile_approx(F.col("value").cast("double"), ps,
                                               QUANTILE_ACCURACY).alias("q"))
    return (quantiles.select(F.inline(F.arrays_zip(ps.alias("p"), F.col("q").alias("value"))))
            .select(F.col("p").cast("double").alias("p"), F.col("value").cast("double"))
            .orderBy("p"))


def approx_days_to_ship_quantiles(order_headers: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of shipping days per order month."""
    q = F.percentile_approx("days", F.array(F.lit(0.5), F.lit(0.9)), QUANTILE_ACCURACY)
    return (shipped_days(order_headers).groupBy("month").agg(q.alias("q"))
            .select("month", F.col("q")[0].cast("double").alias("median_days"),
                    F.col("q")[1].cast("double").alias("p90_days"))
            .orderBy("month"))


def approx_top_products(order_details: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines, with their line counts.

    Counting per product id is a map-side partial aggregate whose output is one
    row per product id and partition, so the counts are exact at the cost of an
    estimate; the line total comes from a scalar subquery.
    """
    total = order_details.select(F.count(F.lit(1))).scalar()
    counts = order_details.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return (counts.where(F.col("n") >= F.lit(share) * total)
            .select("product_id", F.col("n").cast("double").alias("approx_lines"))
            .orderBy(F.col("approx_lines").desc(), "product_id"))


def approx_distinct_customers_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_customers_by_month(load_tables(spark, root).order_headers)


def approx_order_value_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_order_value_quantiles(load_tables(spark, root).order_details)


def approx_days_to_ship_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_days_to_ship_quantiles(load_tables(spark, root).order_headers)


def approx_top_products_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_products(load_tables(spark, root).order_details)
