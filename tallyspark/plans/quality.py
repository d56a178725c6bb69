"""Data-quality checks on the order book.

These jobs explain what the reports silently drop or merge: lines whose order
or product is unknown, repeated rows, customer ids that differ only by case or
blanks, and category names that collide. The quarantine job splits order lines
into a clean table and a quarantine table with the first rule each line
breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from tallyspark.functions.money import line_revenue, to_money
from tallyspark.session import new_run_dir
from tallyspark.sources.tables import ORDER_DETAILS, load_tables

LINE_COLUMNS = [f.name for f in ORDER_DETAILS.fields]


def fold_key(col) -> Column:
    """Trim leading and trailing Unicode white space, then lower-case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def _line_checks(order_details: DataFrame, order_headers: DataFrame,
                 products: DataFrame) -> DataFrame:
    """Order lines with ``has_order`` and ``has_product`` flags.

    The flags come from left joins to the distinct key sets; order ids are
    unique in the headers and product ids in the products, so no line is
    duplicated by the joins.
    """
    orders = order_headers.select("order_id", F.lit(True).alias("has_order"))
    known = products.select("product_id", F.lit(True).alias("has_product"),
                            F.col("category_id").alias("_category_id"))
    return (order_details.join(orders, "order_id", "left")
            .join(known, "product_id", "left")
            .withColumn("has_order", F.coalesce("has_order", F.lit(False)))
            .withColumn("has_product", F.coalesce("has_product", F.lit(False))))


def line_quarantine_reason() -> Column:
    """First rule broken by a checked order line, or null when it is valid."""
    return (F.when(~F.col("has_order"), F.lit("unknown_order"))
            .when(~F.col("has_product"), F.lit("unknown_product"))
            .when(F.col("unit_price").isNull(), F.lit("no_price"))
            .when(F.col("unit_price") < 0, F.lit("bad_price"))
            .when(F.col("quantity") <= 0, F.lit("bad_quantity"))
            .when((F.col("discount") < 0) | (F.col("discount") > 1), F.lit("bad_discount")))


def classify_order_lines(order_details: DataFrame, order_headers: DataFrame,
                         products: DataFrame) -> DataFrame:
    """Every order line with ``reason`` (null for valid lines), repeats kept."""
    checked = _line_checks(order_details, order_headers, products)
    return checked.select(*LINE_COLUMNS, line_quarantine_reason().alias("reason"))


def order_line_quarantine(order_details: DataFrame, order_headers: DataFrame,
                          products: DataFrame) -> DataFrame:
    """Order lines that break a rule, with the first rule broken."""
    return classify_order_lines(order_details, order_headers, products).where(
        F.col("reason").isNotNull())


def write_order_line_quarantine(order_details: DataFrame, order_headers: DataFrame,
                                products: DataFrame, path: str) -> None:
    """Write valid lines and failing lines with their reason as two Parquet tables.

    Both are written in one pass below ``path``, which is replaced on each run.
    Read them with :func:`read_clean_lines` and :func:`read_quarantined_lines`.
    """
    (classify_order_lines(order_details, order_headers, products)
     .withColumn("valid", F.col("reason").isNull())
     .write.mode("overwrite").partitionBy("valid").parquet(path))


def _read_lines(spark: SparkSession, path: str, valid: bool) -> DataFrame:
    schema = StructType([*ORDER_DETAILS.fields, StructField("reason", StringType()),
                         StructField("valid", BooleanType())])
    return spark.read.schema(schema).parquet(path).where(F.col("valid") == valid).drop("valid")


def read_clean_lines(spark: SparkSession, path: str) -> DataFrame:
    """The valid lines that :func:`write_order_line_quarantine` stored below ``path``."""
    return _read_lines(spark, path, True).drop("reason")


def read_quarantined_lines(spark: SparkSession, path: str) -> DataFrame:
    """The failing lines stored below ``path``, with the first rule each one breaks."""
    return _read_lines(spark, path, False)


def unmatched_order_lines(order_details: DataFrame, order_headers: DataFrame,
                          products: DataFrame, categories: DataFrame) -> DataFrame:
    """Count and value of the order lines that the report joins drop, by reason."""
    checked = _line_checks(order_details, order_headers, products)
    cats = categories.select(F.col("category_id").alias("_category_id"),
                             F.lit(True).alias("has_category"))
    checked = checked.join(cats, "_category_id", "left")
    reason = (F.when(~F.col("has_order"), F.lit("unknown_order"))
              .when(~F.col("has_product"), F.lit("unknown_product"))
              .when(F.col("_category_id").isNull(), F.lit("null_category"))
              .when(F.col("has_category").isNull(), F.lit("unknown_category")))
    return (checked.select(reason.alias("reason"), line_revenue().alias("revenue"))
            .where(F.col("reason").isNotNull())
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("revenue").alias("exact"))
            .select("reason", "n_lines", to_money("exact", what="revenue").alias("revenue"))
            .orderBy("reason"))


def repeated_order_lines(order_details: DataFrame) -> DataFrame:
    """Order line rows that occur more than once, with their number of copies.

    Grouping treats two nulls as equal, so lines without a price that agree on
    every other column are copies. Lines are dealt out before they are counted: few
    repeat, so a task that counted all lines of its part of a file first would hold
    nearly every one in memory.
    """
    return (order_details.repartition(*LINE_COLUMNS).groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def customer_key_near_matches(order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Order customer ids that match no customer exactly but do after folding."""
    per_id = (order_headers.where(F.col("customer_id").isNotNull())
              .groupBy(F.col("customer_id").alias("order_customer_id"))
              .agg(F.count(F.lit(1)).alias("n_orders")))
    unmatched = per_id.join(customers.select(F.col("customer_id").alias("order_customer_id")),
                            "order_customer_id", "left_anti")
    folded = customers.select("customer_id", fold_key("customer_id").alias("fold"))
    return (unmatched.withColumn("fold", fold_key("order_customer_id"))
            .join(folded, "fold")
            .select("order_customer_id", "customer_id", "n_orders"))


def category_name_collisions(categories: DataFrame) -> DataFrame:
    """Groups of category ids whose names coincide exactly or after folding."""
    return (categories.select("category_id", "category_name",
                              fold_key("category_name").alias("folded_name"))
            .groupBy("folded_name")
            .agg(F.array_sort(F.collect_set("category_id")).alias("category_ids"),
                 F.count_distinct("category_name").cast("int").alias("n_spellings"))
            .where(F.size("category_ids") >= 2)
            .orderBy("folded_name"))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def order_line_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean and quarantine tables under a fresh run folder of the
    shared folder and return the quarantine table as stored."""
    t = load_tables(spark, root)
    path = new_run_dir(spark, "order_line_quarantine")
    write_order_line_quarantine(t.order_details, t.order_headers, t.products, path)
    return read_quarantined_lines(spark, path)


def unmatched_order_lines_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return unmatched_order_lines(t.order_details, t.order_headers, t.products, t.categories)


def repeated_order_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return repeated_order_lines(load_tables(spark, root).order_details)


def customer_key_near_matches_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return customer_key_near_matches(t.order_headers, t.customers)


def category_name_collisions_job(spark: SparkSession, root: str) -> DataFrame:
    return category_name_collisions(load_tables(spark, root).categories)
