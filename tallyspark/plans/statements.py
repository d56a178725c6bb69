"""Monthly statements of account for every customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import month_start
from tallyspark.plans.sales import order_revenue
from tallyspark.session import new_run_dir
from tallyspark.sources.tables import load_tables

COLUMNS = ["customer_id", "month", "company_name", "orders", "total", "year_total"]


def write_customer_statements(customers: DataFrame, order_headers: DataFrame, order_details: DataFrame,
                              path: str) -> DataFrame:
    """Write a statement for each customer and month with an order, in a folder for each month.

    The table at ``path`` is replaced as a whole, so a repeated run doubles nothing. Returns it:
    customer_id, month, company_name, orders (in order of time, with goods value
    and freight rounded to cents), total, and year_total from January on. Orders of ids
    that no customer has exactly are left out. Lines are summed per order before they
    meet the headers; the window over a year has twelve rows at most.
    """
    cents = lambda amount: F.round(F.coalesce(amount, F.lit(0).cast("decimal(1,0)")), 2).cast("decimal(38,2)")
    goods = order_revenue(order_details).select("order_id", "revenue")
    orders = order_headers.join(goods, "order_id", "left").select(
        "customer_id", month_start("order_date").alias("month"), F.struct(
            "order_date", "order_id", cents(F.col("revenue")).alias("goods"), cents(F.col("freight")).alias("freight")).alias("order"))
    months = orders.where("customer_id is not null").groupBy("customer_id", "month").agg(
        F.array_sort(F.collect_list("order")).alias("orders"),
        F.sum(F.col("order.goods") + F.col("order.freight")).cast("decimal(38,2)").alias("total"))
    so_far = Window.partitionBy("customer_id", F.year("month")).orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    statements = (months.withColumn("year_total", F.sum("total").over(so_far).cast("decimal(38,2)"))
                  .join(customers.select("customer_id", "company_name"), "customer_id")
                  .withColumn("orders", F.transform("orders", lambda o: F.struct(
                      o["order_id"].alias("order_id"), F.to_date(o["order_date"]).alias("order_date"),
                      o["goods"].alias("goods"), o["freight"].alias("freight")))).select(*COLUMNS))
    statements.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(path)
    return order_details.sparkSession.read.schema(statements.schema).parquet(path).select(*COLUMNS)


def customer_statements_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return write_customer_statements(t.customers, t.order_headers, t.order_details, new_run_dir(spark, "statements"))
