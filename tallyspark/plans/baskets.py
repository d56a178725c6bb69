"""Market-basket analyses: products bought together.

An order's basket is the set of distinct product ids on its lines. Baskets
are bounded by the product catalogue, not by the number of lines, because
repeated lines of one product collapse before anything else happens.

- Frequent sets use Spark MLlib's parallel FP-Growth, which mines the
  conditional trees per item group on the executors.
- Pair counts list the pairs of each basket within its row and count them with
  a map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.tables import load_tables


def order_baskets(order_details: DataFrame) -> DataFrame:
    """One row per order id: ``items``, its distinct product ids."""
    return order_details.groupBy("order_id").agg(F.collect_set("product_id").alias("items"))


def frequent_product_sets(order_details: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every product set contained in at least ``min_support`` of all orders."""
    baskets = order_baskets(order_details)
    n_orders = baskets.select(F.count(F.lit(1))).scalar()
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets)
    return (model.freqItemsets
            .select(F.array_sort("items").alias("items"), F.col("freq").alias("n_orders"))
            .withColumn("support", F.col("n_orders").cast("double") / n_orders.cast("double"))
            .orderBy(F.size("items"), "items"))


def product_pairs_in_orders(order_details: DataFrame) -> DataFrame:
    """Number of orders containing each pair of distinct products (a < b)."""
    baskets = order_baskets(order_details).select(F.array_sort("items").alias("items"))
    return (baskets.select("items", F.posexplode("items").alias("place", "product_a"))
            .select("product_a", F.explode(F.slice("items", F.col("place") + 2, F.size("items")))
                    .alias("product_b"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders")))


def frequent_product_sets_job(spark: SparkSession, root: str) -> DataFrame:
    return frequent_product_sets(load_tables(spark, root).order_details)


def product_pairs_in_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return product_pairs_in_orders(load_tables(spark, root).order_details)
