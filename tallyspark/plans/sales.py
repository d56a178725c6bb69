"""The three sales reports and the call that returns them together.

* revenue by category: discounted revenue per category name, highest first
* top customers: the customers with the highest lifetime discounted value
* delayed orders: shipped orders that took more than N calendar days

Plan shapes, chosen for a large order book:

- Products and categories are fixed-size dimensions. Joining them first
  gives a small table that Spark broadcasts (it is far below the broadcast
  threshold), so the line table is scanned once, joined map-side and
  partially aggregated per category before the only shuffle.
- Customer totals pre-aggregate lines per order (one shuffle on order_id),
  join order headers on the same key, aggregate per customer id (partial
  aggregation absorbs the few very large accounts), and only then join the
  customer table, one row per key on both sides, so no key is skewed.
- The top-n is a ``limit`` after an ``orderBy``, which Spark plans as a
  per-partition top-n merge without a global sort.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.dates import calendar_days
from tallyspark.functions.money import line_revenue, to_money
from tallyspark.sources.tables import load_tables

DEFAULT_DELAY_DAYS = 7
DEFAULT_TOP_N = 10


def categorised_lines(order_details: DataFrame, products: DataFrame,
                      categories: DataFrame, *line_columns: str) -> DataFrame:
    """Order lines joined to their product and category; unmatched lines drop.

    Products with a null category and lines of unknown products fall out of the
    inner joins. Returns ``category_name``, ``product_id``, ``revenue`` (exact
    line revenue) and any extra ``line_columns``.
    """
    dims = (products.select("product_id", "category_id")
            .where(F.col("category_id").isNotNull())
            .join(categories.select("category_id", "category_name"), "category_id"))
    lines = order_details.select("product_id", *line_columns,
                                 line_revenue().alias("revenue"))
    return lines.join(dims.select("product_id", "category_name"), "product_id")


def revenue_by_category(order_details: DataFrame, products: DataFrame,
                        categories: DataFrame, precision: int = 12) -> DataFrame:
    """Total discounted revenue per category name, highest first.

    Category names are compared exactly, so two ids with one name merge.
    Columns: CategoryName, TotalRevenue decimal(precision,2); a total that
    doesn't fit fails the job, so widen it for very large order books.
    """
    lines = categorised_lines(order_details, products, categories)
    return (lines.groupBy(F.col("category_name").alias("CategoryName"))
            .agg(F.sum("revenue").alias("exact"))
            .select("CategoryName", to_money("exact", precision, what="TotalRevenue").alias("TotalRevenue"))
            .orderBy(F.col("TotalRevenue").desc_nulls_last(), F.col("CategoryName").asc()))


def order_revenue(order_details: DataFrame) -> DataFrame:
    """Exact revenue, line count and units per order id found on order lines."""
    return (order_details.groupBy("order_id")
            .agg(F.sum(line_revenue()).alias("revenue"),
                 F.count(F.lit(1)).alias("n_lines"),
                 F.sum(F.col("quantity").cast("bigint")).alias("units")))


def customer_order_values(customers: DataFrame, order_headers: DataFrame,
                          order_details: DataFrame) -> DataFrame:
    """Per customer with matched lines: exact value, latest order time, order count.

    Customer ids match exactly (case and blanks matter). Orders without lines
    do not count towards the latest order.
    """
    per_order = order_revenue(order_details).select("order_id", "revenue")
    orders = order_headers.select("order_id", "customer_id", "order_date") \
        .where(F.col("customer_id").isNotNull())
    per_customer = (orders.join(per_order, "order_id")
                    .groupBy("customer_id")
                    .agg(F.sum("revenue").alias("value"),
                         F.max("order_date").alias("last_order_ts"),
                         F.count(F.lit(1)).alias("n_orders")))
    return per_customer.join(
        customers.select("customer_id", "company_name", "contact_name"), "customer_id")


def customer_lifetime_values(customers: DataFrame, order_headers: DataFrame,
                             order_details: DataFrame, precision: int = 12) -> DataFrame:
    """Lifetime discounted value, latest order date and order count per customer."""
    values = customer_order_values(customers, order_headers, order_details)
    return values.select(
        F.col("customer_id").alias("CustomerID"),
        F.col("company_name").alias("CompanyName"),
        F.col("contact_name").alias("ContactName"),
        to_money("value", precision, what="LifetimeOrderValue").alias("LifetimeOrderValue"),
        F.to_date("last_order_ts").alias("MostRecentOrderDate"),
        F.col("n_orders"),
    )


def top_customers(customers: DataFrame, order_headers: DataFrame,
                  order_details: DataFrame, n: int = DEFAULT_TOP_N, precision: int = 12) -> DataFrame:
    """The ``n`` customers with the highest lifetime discounted order value.

    Ranked by the rounded value, nulls last, ties by CustomerID.
    """
    values = customer_lifetime_values(customers, order_headers, order_details, precision)
    return (values.drop("n_orders")
            .orderBy(F.col("LifetimeOrderValue").desc_nulls_last(), F.col("CustomerID").asc())
            .limit(n))


def delayed_order_rows(order_headers: DataFrame, customers: DataFrame,
                       threshold_days: int | None = DEFAULT_DELAY_DAYS) -> DataFrame:
    """Delayed orders without a final sort (usable on a stream as well).

    Unshipped orders are never delayed; a null threshold keeps nothing. Orders
    whose customer id matches no customer exactly are dropped.
    """
    days = calendar_days("order_date", "shipped_date")
    threshold = F.lit(threshold_days).cast("int")
    late = (order_headers
            .select("order_id", "customer_id", "order_date", "shipped_date")
            .where(F.col("shipped_date").isNotNull() & F.col("customer_id").isNotNull())
            .withColumn("DaysToShip", days)
            .where(F.col("DaysToShip") > threshold))
    return (late.join(customers.select("customer_id", "company_name"), "customer_id")
            .select(F.col("order_id").alias("OrderID"),
                    F.col("customer_id").alias("CustomerID"),
                    F.col("company_name").alias("CompanyName"),
                    F.to_date("order_date").alias("OrderDate"),
                    F.to_date("shipped_date").alias("ShippedDate"),
                    F.col("DaysToShip"),
                    F.lit("DELAYED").alias("ShipmentStatus")))


def delayed_orders(order_headers: DataFrame, customers: DataFrame,
                   threshold_days: int | None = DEFAULT_DELAY_DAYS) -> DataFrame:
    """Shipped orders whose ship date is more than ``threshold_days`` calendar days
    after the order date, worst first (ties by OrderID)."""
    return (delayed_order_rows(order_headers, customers, threshold_days)
            .orderBy(F.col("DaysToShip").desc(), F.col("OrderID").asc()))


class SalesReport(NamedTuple):
    """The three sales reports of one call, in their fixed order."""

    revenue_by_category: DataFrame
    top_customers: DataFrame
    delayed_orders: DataFrame


def sales_report(order_details: DataFrame, products: DataFrame, categories: DataFrame,
                 customers: DataFrame, order_headers: DataFrame,
                 threshold_days: int | None = DEFAULT_DELAY_DAYS) -> SalesReport:
    """Category revenue, top customers and delayed orders in one call.

    The threshold reaches the delayed-order report only. Each report is a lazy
    DataFrame and runs as its own job when acted upon.
    """
    return SalesReport(
        revenue_by_category(order_details, products, categories),
        top_customers(customers, order_headers, order_details),
        delayed_orders(order_headers, customers, threshold_days),
    )


def sales_report_rows(report: SalesReport) -> DataFrame:
    """The three result sets of a sales report stacked into one table.

    Columns: ``result_set`` (1, 2, 3 in report order), ``row`` (the source row
    as JSON text) and the sort keys that keep each set's own order. The sort is
    a distributed range sort, so no set is funnelled through one task. The
    report's own tables need not be sorted.
    """
    keys = [(report.revenue_by_category, "TotalRevenue", "CategoryName", None),
            (report.top_customers, "LifetimeOrderValue", "CustomerID", None),
            (report.delayed_orders, "DaysToShip", None, "OrderID")]
    out = None
    for number, (df, value, text_tie, number_tie) in enumerate(keys, start=1):
        part = df.select(
            F.lit(number).alias("result_set"),
            F.col(value).cast("decimal(38,2)").alias("sort_value"),
            (F.col(text_tie) if text_tie else F.lit(None).cast("string")).alias("tie_text"),
            (F.col(number_tie) if number_tie else F.lit(None).cast("bigint")).alias("tie_number"),
            F.to_json(F.struct(*df.columns)).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out.orderBy(F.col("result_set"), F.col("sort_value").desc_nulls_last(),
                       F.col("tie_text"), F.col("tie_number"))


def sales_report_stacked(order_details: DataFrame, products: DataFrame, categories: DataFrame,
                         customers: DataFrame, order_headers: DataFrame,
                         threshold_days: int | None = DEFAULT_DELAY_DAYS, precision: int = 12) -> DataFrame:
    """The sales report as one typed table; columns that a report lacks are null.

    ``result_set`` is 1 for category revenue, 2 for top customers and 3 for
    delayed orders, each in its own order. One distributed sort orders all three.
    """
    parts = [revenue_by_category(order_details, products, categories, precision),
             top_customers(customers, order_headers, order_details, precision=precision),
             delayed_order_rows(order_headers, customers, threshold_days)]
    first, second, third = (part.withColumn("result_set", F.lit(n)) for n, part in enumerate(parts, start=1))
    stacked = first.unionByName(second, True).unionByName(third, True)
    return stacked.select(
        "result_set", "CategoryName", "TotalRevenue", "CustomerID", "CompanyName", "ContactName",
        "LifetimeOrderValue", "MostRecentOrderDate", "OrderID", "OrderDate", "ShippedDate", "DaysToShip",
        "ShipmentStatus").orderBy(
        "result_set", F.col("TotalRevenue").desc_nulls_last(), F.col("LifetimeOrderValue").desc_nulls_last(),
        F.col("DaysToShip").desc_nulls_last(), "CategoryName",
        F.when(F.col("result_set") == 2, F.col("CustomerID")), "OrderID")


# SQL route: a temporary SQL table function over registered views.
DELAYED_ORDERS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(DelayThresholdDays INT DEFAULT 7)
RETURNS TABLE (OrderID BIGINT, CustomerID STRING, CompanyName STRING, OrderDate DATE,
               ShippedDate DATE, DaysToShip INT, ShipmentStatus STRING)
RETURN
  SELECT o.order_id, o.customer_id, c.company_name,
         to_date(o.order_date), to_date(o.shipped_date),
         datediff(to_date(o.shipped_date), to_date(o.order_date)),
         'DELAYED'
  FROM {headers} AS o
  JOIN {customers} AS c ON c.customer_id = o.customer_id
  WHERE o.shipped_date IS NOT NULL
    AND datediff(to_date(o.shipped_date), to_date(o.order_date)) > DelayThresholdDays
"""


def register_delayed_orders_function(spark: SparkSession, order_headers: DataFrame,
                                     customers: DataFrame,
                                     name: str = "delayed_orders") -> str:
    """Register ``name(DelayThresholdDays INT DEFAULT 7)`` as a SQL table function.

    The inputs are registered as temporary views ``<name>_order_headers`` and
    ``<name>_customers``. Registering again replaces the old definition.
    Call it as ``SELECT * FROM delayed_orders()`` or
    ``SELECT * FROM delayed_orders(DelayThresholdDays => 10)``.
    """
    headers_view, customers_view = f"{name}_order_headers", f"{name}_customers"
    order_headers.createOrReplaceTempView(headers_view)
    customers.createOrReplaceTempView(customers_view)
    spark.sql(DELAYED_ORDERS_FUNCTION.format(name=name, headers=headers_view,
                                             customers=customers_view))
    return name


def call_delayed_orders_function(spark: SparkSession, name: str = "delayed_orders",
                                 threshold_days: int | None = None) -> DataFrame:
    """Call the registered table function, worst delay first."""
    args = "" if threshold_days is None else f"DelayThresholdDays => {int(threshold_days)}"
    return spark.sql(f"SELECT * FROM {name}({args}) ORDER BY DaysToShip DESC, OrderID ASC")


# ---------------------------------------------------------------------------
# Jobs over a folder of tables: (spark, tables_dir) -> DataFrame
# ---------------------------------------------------------------------------

def revenue_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return revenue_by_category(t.order_details, t.products, t.categories)


def top_customers_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return top_customers(t.customers, t.order_headers, t.order_details)


def customer_lifetime_values_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return customer_lifetime_values(t.customers, t.order_headers, t.order_details)


def delayed_orders_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return delayed_orders(t.order_headers, t.customers)


def delayed_orders_threshold_10_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return delayed_orders(t.order_headers, t.customers, threshold_days=10)


def sales_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    report = sales_report(t.order_details, t.products, t.categories, t.customers,
                          t.order_headers)
    # The stacked table is sorted as a whole: delayed orders go in unsorted.
    return sales_report_rows(report._replace(
        delayed_orders=delayed_order_rows(t.order_headers, t.customers)))


def sales_report_stacked_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return sales_report_stacked(t.order_details, t.products, t.categories, t.customers, t.order_headers)


def delayed_orders_sql_function_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    name = register_delayed_orders_function(spark, t.order_headers, t.customers)
    return call_delayed_orders_function(spark, name)
