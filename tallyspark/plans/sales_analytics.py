"""Further sales analyses over the order book.

All revenue figures use the exact line revenue of ``functions.money`` and are
rounded once, after summing. Plans follow the same rules as the core reports:
lines are pre-aggregated on the join key before any shuffle join, fixed-size
dimensions (products, categories) are joined map-side, and rankings use
window functions whose ``row_number() <= n`` filter Spark turns into a
per-partition group limit before the shuffle. Results with one row per order
or customer come unsorted unless their order is part of the result: a global
sort of such outputs is a full extra shuffle that callers rarely need.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import calendar_days, month_start
from tallyspark.functions.money import gross_revenue, line_revenue, to_money
from tallyspark.operators.storage import stored_once
from tallyspark.plans.sales import (DEFAULT_DELAY_DAYS, categorised_lines,
                                    customer_order_values, order_revenue)
from tallyspark.sources.tables import load_tables


def _order_lines_with_headers(order_details: DataFrame, order_headers: DataFrame,
                              *header_columns) -> DataFrame:
    """Per-order exact revenue and line count joined to header columns; orders
    without a header drop."""
    per_order = order_revenue(order_details)
    return per_order.join(order_headers.select("order_id", *header_columns), "order_id")


def revenue_by_category_month(order_details: DataFrame, products: DataFrame,
                              categories: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Discounted revenue per category name and order month."""
    # Lines of one order and category are about one, so pre-aggregating per
    # order would add a shuffle without shrinking the data: join the headers
    # once and aggregate per name and month (partially, map-side).
    lines = categorised_lines(order_details, products, categories, "order_id")
    months = order_headers.select("order_id", month_start("order_date").alias("month"))
    return (lines.join(months, "order_id")
            .groupBy(F.col("category_name").alias("CategoryName"), "month")
            .agg(F.sum("revenue").alias("exact"))
            .select("CategoryName", "month", to_money("exact", what="revenue").alias("revenue"))
            .orderBy("CategoryName", "month"))


def product_revenue(order_details: DataFrame, products: DataFrame) -> DataFrame:
    """Exact revenue, units and line count per known product (unknown ids drop).

    Lines are aggregated per product id first; the join then touches one row
    per product.
    """
    per_product = (order_details.groupBy("product_id")
                   .agg(F.sum(line_revenue()).alias("exact"),
                        F.sum(F.col("quantity").cast("bigint")).alias("units"),
                        F.count(F.lit(1)).alias("n_lines")))
    return per_product.join(products.select("product_id", "product_name", "category_id"),
                            "product_id")


def revenue_by_product(order_details: DataFrame, products: DataFrame) -> DataFrame:
    """Discounted revenue, units and lines per known product, highest first."""
    return (product_revenue(order_details, products)
            .select("product_id", "product_name", "category_id",
                    to_money("exact", what="revenue").alias("revenue"), "units", "n_lines")
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id")))


def top_products_by_revenue(order_details: DataFrame, products: DataFrame,
                            n: int = 10) -> DataFrame:
    """The ``n`` known products with the highest discounted revenue, ranked 1..n."""
    ranked = (product_revenue(order_details, products)
              .select("product_id", "product_name", to_money("exact", what="revenue").alias("revenue"))
              .orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id")).limit(n))
    order = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id"))
    # The window runs over the n rows left after the top-n limit.
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"),
                         "product_id", "product_name", "revenue").orderBy("rank")


def category_revenue_share(order_details: DataFrame, products: DataFrame,
                           categories: DataFrame) -> DataFrame:
    """Each category name's revenue and its share of all categorised revenue."""
    per_name = (categorised_lines(order_details, products, categories)
                .groupBy(F.col("category_name").alias("CategoryName"))
                .agg(F.sum("revenue").alias("exact")))
    # One row per category name: the total over all of them is a tiny window.
    total = F.sum("exact").over(Window.partitionBy())
    share = F.when(total.isNull() | (total == 0), F.lit(None)).otherwise(
        F.col("exact").cast("double") / total.cast("double"))
    return (per_name.select("CategoryName", to_money("exact", what="revenue").alias("revenue"),
                            share.alias("share"))
            .orderBy(F.col("revenue").desc_nulls_last(), "CategoryName"))


def customer_year_revenue(customers: DataFrame, order_headers: DataFrame,
                          order_details: DataFrame) -> DataFrame:
    """Exact revenue per known customer id and calendar year of ordering."""
    orders = _order_lines_with_headers(order_details, order_headers, "customer_id",
                                       F.year("order_date").alias("order_year"))
    per_year = (orders.where(F.col("customer_id").isNotNull())
                .groupBy("customer_id", "order_year").agg(F.sum("revenue").alias("exact")))
    return per_year.join(customers.select("customer_id"), "customer_id", "left_semi")


def top_customers_per_year(customers: DataFrame, order_headers: DataFrame,
                           order_details: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest revenue in each calendar year."""
    per_year = customer_year_revenue(customers, order_headers, order_details).select(
        "order_year", F.col("customer_id").alias("CustomerID"),
        to_money("exact", what="revenue").alias("revenue"))
    order = Window.partitionBy("order_year").orderBy(F.col("revenue").desc_nulls_last(),
                                                     F.col("CustomerID"))
    return (per_year.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= n)
            .select(F.col("order_year").cast("int").alias("order_year"), "rank", "CustomerID",
                    "revenue")
            .orderBy("order_year", "rank"))


def product_rank_within_category(order_details: DataFrame, products: DataFrame,
                                 categories: DataFrame) -> DataFrame:
    """Every product ranked by discounted revenue within its category name."""
    per_product = (categorised_lines(order_details, products, categories)
                   .groupBy(F.col("category_name").alias("CategoryName"), "product_id")
                   .agg(F.sum("revenue").alias("exact"))
                   .withColumn("revenue", to_money("exact", what="revenue")))
    order = Window.partitionBy("CategoryName").orderBy(F.col("revenue").desc_nulls_last())
    return (per_product.select("CategoryName", "product_id", "revenue",
                               F.rank().over(order).cast("int").alias("rank"))
            .orderBy("CategoryName", "rank", "product_id"))


def customer_revenue_pareto(customers: DataFrame, order_headers: DataFrame,
                            order_details: DataFrame) -> DataFrame:
    """Customers by lifetime value with their cumulative share of all customer revenue.

    A running sum over every customer would need one global ordered window,
    that is one task. Instead customers are range-partitioned by value and id,
    so equal values spread too, and stored with their partition's number. Each
    partition's running sum starts from the totals of the partitions before it.
    """
    order = [F.col("value").desc_nulls_last(), F.col("CustomerID").asc()]
    placed = stored_once(customer_order_values(customers, order_headers, order_details)
                         .select(F.col("customer_id").alias("CustomerID"), "value")
                         .repartitionByRange(*order)
                         .withColumn("part", F.spark_partition_id()))
    nothing = F.lit(0).cast("decimal(38,8)")
    # One row per partition: the prefix sums are a small ordered window.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("part_value"))
               .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
                       F.coalesce(F.sum("part_value").over(before), nothing).alias("value_before")))
    total = placed.agg(F.sum("value")).scalar()
    in_part = Window.partitionBy("part").orderBy(*order)
    running = in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = placed.select("part", "CustomerID", "value", F.row_number().over(in_part).alias("k"),
                           F.coalesce(F.sum("value").over(running), nothing).alias("run"))
    cumulative = F.col("value_before") + F.col("run")
    share = F.when(total.isNull() | (total == 0), F.lit(None)).otherwise(
        cumulative.cast("double") / total.cast("double"))
    return (ranked.join(offsets, "part")
            .select((F.col("rows_before") + F.col("k")).cast("bigint").alias("position"),
                    "CustomerID",
                    to_money("value", what="LifetimeOrderValue").alias("LifetimeOrderValue"),
                    share.alias("cumulative_share"))
            .orderBy("position"))


def running_daily_revenue(order_details: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Discounted revenue per order day and its running total."""
    per_day = (_order_lines_with_headers(order_details, order_headers,
                                         F.to_date("order_date").alias("order_day"))
               .groupBy("order_day").agg(F.sum("revenue").alias("exact")))
    # One row per calendar day: the running total is a small ordered window.
    running = Window.orderBy("order_day").rowsBetween(Window.unboundedPreceding,
                                                       Window.currentRow)
    cumulative = F.coalesce(F.sum("exact").over(running), F.lit(0).cast("decimal(38,8)"))
    return (per_day.select("order_day", to_money("exact", what="revenue").alias("revenue"),
                           to_money(cumulative, precision=18, what="cumulative_revenue")
                           .alias("cumulative_revenue"))
            .orderBy("order_day"))


def category_revenue_yoy(order_details: DataFrame, products: DataFrame,
                         categories: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Each category name's revenue per order year with the change against the year before."""
    lines = categorised_lines(order_details, products, categories, "order_id")
    years = order_headers.select("order_id", F.year("order_date").cast("int").alias("order_year"))
    per_year = (lines.join(years, "order_id")
                .groupBy(F.col("category_name").alias("CategoryName"), "order_year")
                .agg(F.sum("revenue").alias("exact"))
                .select("CategoryName", "order_year",
                        to_money("exact", what="revenue").alias("revenue")))
    before = per_year.select("CategoryName", (F.col("order_year") + 1).alias("order_year"),
                             F.col("revenue").alias("previous_revenue"))
    growth = F.when(F.col("previous_revenue").isNull() | (F.col("previous_revenue") == 0),
                    F.lit(None)).otherwise(
        (F.col("revenue") - F.col("previous_revenue")).cast("double")
        / F.col("previous_revenue").cast("double") * F.lit(100.0))
    return (per_year.join(before, ["CategoryName", "order_year"], "left")
            .select("CategoryName", "order_year", "revenue", "previous_revenue",
                    growth.alias("growth_pct"))
            .orderBy("CategoryName", "order_year"))


def discount_effect_by_category(order_details: DataFrame, products: DataFrame,
                                categories: DataFrame) -> DataFrame:
    """Gross revenue, discounted revenue and discount given per category name."""
    dims = (products.select("product_id", "category_id").where(F.col("category_id").isNotNull())
            .join(categories.select("category_id", "category_name"), "category_id"))
    lines = order_details.select("product_id", gross_revenue().alias("gross"),
                                 line_revenue().alias("net"))
    per_name = (lines.join(dims, "product_id")
                .groupBy(F.col("category_name").alias("CategoryName"))
                .agg(F.sum("gross").alias("gross"), F.sum("net").alias("net")))
    return (per_name.select("CategoryName",
                            to_money("gross", what="gross_revenue").alias("gross_revenue"),
                            to_money("net", what="net_revenue").alias("net_revenue"),
                            to_money(F.col("gross") - F.col("net"), what="discount_amount")
                            .alias("discount_amount"))
            .orderBy(F.col("net_revenue").desc_nulls_last(), "CategoryName"))


def customer_order_stats(order_headers: DataFrame) -> DataFrame:
    """Order counts and first and last order dates per customer id found on orders."""
    return (order_headers.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.count("shipped_date").alias("n_shipped"),
                 F.sum(F.when(F.col("shipped_date").isNull(), 1).otherwise(0))
                 .cast("bigint").alias("n_unshipped"),
                 F.to_date(F.min("order_date")).alias("first_order_date"),
                 F.to_date(F.max("order_date")).alias("last_order_date")))


def revenue_rollup_category_product(order_details: DataFrame, products: DataFrame,
                                    categories: DataFrame) -> DataFrame:
    """Revenue per category name and product, with category subtotals and a grand total."""
    lines = categorised_lines(order_details, products, categories)
    per_product = lines.groupBy("category_name", "product_id").agg(
        F.sum("revenue").alias("exact"))
    rolled = (per_product.rollup("category_name", "product_id")
              .agg(F.sum("exact").alias("exact"), F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, F.lit("product"))
             .when(F.col("gid") == 1, F.lit("category")).otherwise(F.lit("total")))
    return (rolled.select(level.alias("level"), F.col("category_name").alias("CategoryName"),
                          "product_id",
                          to_money("exact", precision=18, what="revenue").alias("revenue"))
            .orderBy(F.col("CategoryName").asc_nulls_last(), F.col("product_id").asc_nulls_last()))


def shipped_days(order_headers: DataFrame) -> DataFrame:
    """Shipped orders with their calendar days to ship and order month."""
    return (order_headers.where(F.col("shipped_date").isNotNull())
            .select("order_id", "customer_id", "order_date",
                    month_start("order_date").alias("month"),
                    calendar_days("order_date", "shipped_date").alias("days")))


def median_days_to_ship_by_month(order_headers: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of shipping days per order month.

    ``percentile`` keeps a count per distinct value, and days to ship take few
    distinct values, so the aggregate state stays small for any volume.
    """
    return (shipped_days(order_headers).groupBy("month")
            .agg(F.count(F.lit(1)).alias("n_shipped"),
                 F.percentile(F.col("days"), F.lit(0.5)).alias("median_days"),
                 F.percentile(F.col("days"), F.lit(0.9)).alias("p90_days"))
            .orderBy("month"))


def repeat_order_intervals(order_headers: DataFrame) -> DataFrame:
    """Days between each order and the same customer's previous order.

    A window over a whole customer would put a very large account into one
    task. Orders are instead windowed per customer and order day; the first
    order of each day takes the last order of the customer's previous ordering
    day, found by a window over one row per customer-day (bounded by the
    calendar).
    """
    orders = (order_headers.where(F.col("customer_id").isNotNull())
              .select("order_id", "customer_id", "order_date",
                      F.to_date("order_date").alias("day")))
    this = F.struct("order_date", "order_id")
    in_day = Window.partitionBy("customer_id", "day").orderBy("order_date", "order_id")
    by_day = Window.partitionBy("customer_id").orderBy("day")
    day_before = (orders.groupBy("customer_id", "day").agg(F.max(this).alias("last"))
                  .select("customer_id", "day", F.lag("last").over(by_day).alias("day_before")))
    return (orders.withColumn("same_day", F.lag(this).over(in_day))
            .join(day_before, ["customer_id", "day"], "left")
            .withColumn("previous", F.coalesce("same_day", "day_before"))
            .where(F.col("previous").isNotNull())
            .select("order_id", "customer_id", F.col("previous.order_id").alias("previous_order_id"),
                    calendar_days("previous.order_date", "order_date").alias("days_since_previous")))


def customer_cohort_retention(order_headers: DataFrame) -> DataFrame:
    """Monthly retention of customers grouped by the month of their first order."""
    active = (order_headers.where(F.col("customer_id").isNotNull())
              .select("customer_id", month_start("order_date").alias("month"))
              .distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = F.months_between("month", "cohort_month").cast("int")
    return (active.join(cohorts, "customer_id")
            .groupBy("cohort_month", months_since.alias("months_since"))
            .agg(F.count(F.lit(1)).alias("active_customers"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "active_customers", "cohort_size")
            .orderBy("cohort_month", "months_since"))


def monthly_active_customers(order_headers: DataFrame) -> DataFrame:
    """Exact number of orders and distinct ordering customer ids per order month."""
    return (order_headers.groupBy(month_start("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.count_distinct("customer_id").alias("active_customers"))
            .orderBy("month"))


def order_totals(order_details: DataFrame) -> DataFrame:
    """Discounted revenue, line count and units of every order that has lines."""
    return (order_revenue(order_details)
            .select("order_id", "n_lines", "units",
                    to_money("revenue", what="order_revenue").alias("order_revenue")))


def days_to_ship_histogram(order_headers: DataFrame) -> DataFrame:
    """Number of shipped orders per whole number of days to ship."""
    return (shipped_days(order_headers).groupBy(F.col("days").alias("DaysToShip"))
            .agg(F.count(F.lit(1)).alias("n_orders")).orderBy("DaysToShip"))


def delayed_orders_by_customer(order_headers: DataFrame, customers: DataFrame,
                               threshold_days: int = DEFAULT_DELAY_DAYS) -> DataFrame:
    """Per customer: shipped and delayed order counts and the longest shipping gap.

    Orders are aggregated per customer id before the join to customers, which
    then pairs one row per key on each side.
    """
    per_id = (shipped_days(order_headers).where(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("n_shipped"),
                   F.count(F.when(F.col("days") > threshold_days, 1)).alias("n_delayed"),
                   F.max("days").alias("max_days_to_ship")))
    return (per_id.join(customers.select("customer_id", "company_name"), "customer_id")
            .select(F.col("customer_id").alias("CustomerID"),
                    F.col("company_name").alias("CompanyName"),
                    "n_shipped", "n_delayed", F.col("max_days_to_ship").cast("int"),
                    (F.col("n_delayed") / F.col("n_shipped")).cast("double")
                    .alias("delayed_share")))


def delay_rate_by_month(order_headers: DataFrame,
                        threshold_days: int = DEFAULT_DELAY_DAYS) -> DataFrame:
    """Share of shipped orders that were delayed, per order month."""
    days = calendar_days("order_date", "shipped_date")
    per_month = (order_headers.groupBy(month_start("order_date").alias("month"))
                 .agg(F.count(F.lit(1)).alias("n_orders"),
                      F.count("shipped_date").alias("n_shipped"),
                      F.count(F.when(F.col("shipped_date").isNotNull() & (days > threshold_days), 1))
                      .alias("n_delayed")))
    share = F.when(F.col("n_shipped") == 0, F.lit(None)).otherwise(
        F.col("n_delayed").cast("double") / F.col("n_shipped").cast("double"))
    return per_month.select("month", "n_orders", "n_shipped", "n_delayed",
                            share.alias("delayed_share")).orderBy("month")


UNSHIPPED_AS_OF = dt.date(2026, 1, 1)


def unshipped_orders(order_headers: DataFrame, as_of=UNSHIPPED_AS_OF) -> DataFrame:
    """Orders not yet shipped and how many days they have been open at ``as_of``."""
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return (order_headers.where(F.col("shipped_date").isNull())
            .select("order_id", "customer_id", F.to_date("order_date").alias("order_date"),
                    F.datediff(F.lit(as_of), F.to_date("order_date")).alias("days_open"))
            .orderBy(F.col("days_open").desc(), "order_id"))


def orders_shipped_before_ordered(order_headers: DataFrame) -> DataFrame:
    """Orders whose ship date is on an earlier calendar day than their order date."""
    days = calendar_days("order_date", "shipped_date")
    return (order_headers.where(F.col("shipped_date").isNotNull() & (days < 0))
            .select("order_id", "customer_id", F.to_date("order_date").alias("order_date"),
                    F.to_date("shipped_date").alias("shipped_date"), days.alias("days_to_ship")))


def orders_without_lines(order_headers: DataFrame, order_details: DataFrame) -> DataFrame:
    """Orders that have no order lines at all."""
    return (order_headers.join(order_details.select("order_id"), "order_id", "left_anti")
            .select("order_id", "customer_id", F.to_date("order_date").alias("order_date"),
                    F.col("shipped_date").isNotNull().alias("shipped")))


def customers_without_orders(customers: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Customers with no order under their exact id."""
    return (customers.join(order_headers.select("customer_id").distinct(), "customer_id", "left_anti")
            .select("customer_id", "company_name", "country"))


RFM_CUTS = (0.2, 0.4, 0.6, 0.8)  # quintile cut points of each measure


def _score(value, cuts, higher_is_better: bool = True):
    """1..5 by how many quintile cut points ``value`` exceeds (reversed for recency)."""
    above = sum(F.when(value > cuts[i], 1).otherwise(0) for i in range(len(RFM_CUTS)))
    score = above + F.lit(1)
    return (score if higher_is_better else F.lit(6) - score).cast("int")


def customer_rfm_segments(customers: DataFrame, order_headers: DataFrame,
                          order_details: DataFrame) -> DataFrame:
    """Segment customers by recency, order frequency and lifetime value.

    Each measure is scored 1 to 5 against quintile cut points estimated over all
    customers with ``percentile_approx`` (one small aggregate, no global sort);
    recency counts days from the last order to the day after the latest order
    in the book. Segments: champions (all three scores 4+), loyal (frequency
    4+), big_spenders (value 4+), new (recent, few orders), at_risk (not
    recent, several orders), hibernating (not recent, few orders), regular.
    """
    values = customer_order_values(customers, order_headers, order_details)
    as_of = order_headers.select(F.date_add(F.to_date(F.max("order_date")), 1)).scalar()
    measures = values.select(
        F.col("customer_id").alias("CustomerID"),
        F.datediff(as_of, F.to_date("last_order_ts")).alias("recency_days"),
        F.col("n_orders").alias("frequency"),
        F.col("value").alias("exact"))
    # One row per customer, used twice (cut points, then scores): store it once.
    measures = stored_once(measures)
    probs = F.array(*[F.lit(p) for p in RFM_CUTS])
    cuts = measures.agg(F.struct(
        F.percentile_approx("recency_days", probs, 10000).alias("r"),
        F.percentile_approx("frequency", probs, 10000).alias("f"),
        F.percentile_approx(F.col("exact").cast("double"), probs, 10000).alias("m"))).scalar()
    r_cuts = [cuts["r"][i] for i in range(len(RFM_CUTS))]
    f_cuts = [cuts["f"][i] for i in range(len(RFM_CUTS))]
    m_cuts = [cuts["m"][i] for i in range(len(RFM_CUTS))]
    scored = measures.select(
        "CustomerID", "recency_days", "frequency",
        to_money("exact", what="monetary").alias("monetary"),
        _score(F.col("recency_days"), r_cuts, higher_is_better=False).alias("r_score"),
        _score(F.col("frequency"), f_cuts).alias("f_score"),
        _score(F.coalesce(F.col("exact").cast("double"), F.lit(0.0)), m_cuts).alias("m_score"))
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (F.when((r >= 4) & (f >= 4) & (m >= 4), "champions")
               .when(f >= 4, "loyal")
               .when(m >= 4, "big_spenders")
               .when((r >= 4) & (f <= 2), "new")
               .when((r <= 2) & (f >= 3), "at_risk")
               .when((r <= 2) & (f <= 2), "hibernating")
               .otherwise("regular"))
    return scored.withColumn("segment", segment)


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def revenue_by_category_month_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return revenue_by_category_month(t.order_details, t.products, t.categories, t.order_headers)


def top_products_by_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return top_products_by_revenue(t.order_details, t.products)


def revenue_by_product_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return revenue_by_product(t.order_details, t.products)


def category_revenue_share_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return category_revenue_share(t.order_details, t.products, t.categories)


def top_customers_per_year_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return top_customers_per_year(t.customers, t.order_headers, t.order_details)


def product_rank_within_category_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return product_rank_within_category(t.order_details, t.products, t.categories)


def customer_revenue_pareto_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return customer_revenue_pareto(t.customers, t.order_headers, t.order_details)


def running_daily_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return running_daily_revenue(t.order_details, t.order_headers)


def category_revenue_yoy_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return category_revenue_yoy(t.order_details, t.products, t.categories, t.order_headers)


def discount_effect_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return discount_effect_by_category(t.order_details, t.products, t.categories)


def customer_order_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_order_stats(load_tables(spark, root).order_headers)


def revenue_rollup_category_product_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return revenue_rollup_category_product(t.order_details, t.products, t.categories)


def median_days_to_ship_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return median_days_to_ship_by_month(load_tables(spark, root).order_headers)


def repeat_order_intervals_job(spark: SparkSession, root: str) -> DataFrame:
    return repeat_order_intervals(load_tables(spark, root).order_headers)


def customer_cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_cohort_retention(load_tables(spark, root).order_headers)


def monthly_active_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_active_customers(load_tables(spark, root).order_headers)


def order_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return order_totals(load_tables(spark, root).order_details)


def days_to_ship_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return days_to_ship_histogram(load_tables(spark, root).order_headers)


def delayed_orders_by_customer_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return delayed_orders_by_customer(t.order_headers, t.customers)


def delay_rate_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return delay_rate_by_month(load_tables(spark, root).order_headers)


def unshipped_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return unshipped_orders(load_tables(spark, root).order_headers)


def orders_shipped_before_ordered_job(spark: SparkSession, root: str) -> DataFrame:
    return orders_shipped_before_ordered(load_tables(spark, root).order_headers)


def orders_without_lines_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return orders_without_lines(t.order_headers, t.order_details)


def customers_without_orders_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return customers_without_orders(t.customers, t.order_headers)


def customer_rfm_segments_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return customer_rfm_segments(t.customers, t.order_headers, t.order_details)
