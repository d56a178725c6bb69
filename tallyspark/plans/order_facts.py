"""The clean reporting table of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.money import line_revenue
from tallyspark.plans.quality import LINE_COLUMNS, fold_key
from tallyspark.session import new_run_dir
from tallyspark.sources.tables import load_tables

FACT_COLUMNS = [*LINE_COLUMNS, "order_date", "customer_id", "company_name", "product_name",
                "category_name", "revenue"]
#: Order lines that one task joins and writes, whatever the size of the order book.
TASK_LINES = 1_000_000


def resolve_customers(order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """The customer meant by each id found on orders: ``written_id, customer_id, company_name``.

    An id that no customer has exactly stands for the only customer whose id equals it
    after trimming and ignoring case; if there are several, it stands for none.
    """
    written = order_headers.where("customer_id is not null").select(F.col("customer_id").alias("written_id")).distinct()
    known = customers.select("customer_id", "company_name")
    folded = (known.groupBy(fold_key("customer_id").alias("folded"))
              .agg(F.count("*").alias("n"), F.first(F.struct("customer_id", "company_name")).alias("near"))
              .where("n = 1"))
    exact = F.col("customer_id").isNotNull()
    return (written.join(known, F.col("written_id") == F.col("customer_id"), "left")
            .join(folded, fold_key("written_id") == F.col("folded"), "left")
            .select("written_id", *[F.when(exact, F.col(c)).otherwise(F.col("near")[c]).alias(c)
                                    for c in ("customer_id", "company_name")]))


def order_line_facts(order_details: DataFrame, order_headers: DataFrame, customers: DataFrame,
                     products: DataFrame, categories: DataFrame) -> DataFrame:
    """The distinct order lines that have an order, with its ``order_month``, customer, product and category.

    Lines and headers are dealt out by order once, for both removing repeats and joining.
    """
    parts = order_details.count() // TASK_LINES + 1
    lines = order_details.select(*LINE_COLUMNS).repartition(parts, "order_id").distinct()
    named = products.select("product_id", "product_name", "category_id").join(
        categories.select("category_id", "category_name"), "category_id", "left").drop("category_id")
    orders = (order_headers.select("order_id", F.col("customer_id").alias("written_id"),
                                   F.to_date("order_date").alias("order_date"))
              .join(resolve_customers(order_headers, customers), "written_id", "left").drop("written_id")
              .repartition(parts, "order_id"))
    return (lines.join(orders, "order_id").join(named, "product_id", "left")
            .withColumn("revenue", line_revenue().cast("decimal(38,8)"))
            .select(*FACT_COLUMNS, F.trunc("order_date", "month").alias("order_month")))


def write_order_line_facts(order_details: DataFrame, order_headers: DataFrame, customers: DataFrame,
                           products: DataFrame, categories: DataFrame, path: str) -> DataFrame:
    """Write the distinct order lines with their order, customer, product and category.

    ``<path>/facts`` is partitioned by order month; ``<path>/without_order`` holds the
    lines whose order is missing. Both are replaced, so a repeated run gives the same
    tables. Returns the facts. Lines are matched with headers once repeats are gone,
    and customer ids are repaired once per id, not per order. Each task writes its
    lines of every month: gathering months first would move the widest rows.
    """
    facts = order_line_facts(order_details, order_headers, customers, products, categories)
    facts.write.mode("overwrite").partitionBy("order_month").parquet(f"{path}/facts")
    (order_details.select(*LINE_COLUMNS).join(order_headers.select("order_id"), "order_id", "left_anti").distinct()
     .write.mode("overwrite").parquet(f"{path}/without_order"))
    return order_details.sparkSession.read.schema(facts.schema).parquet(f"{path}/facts").select(*FACT_COLUMNS)


def order_line_facts_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return write_order_line_facts(t.order_details, t.order_headers, t.customers, t.products,
                                  t.categories, new_run_dir(spark, "order_line_facts"))
