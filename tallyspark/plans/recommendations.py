"""Product suggestions learned from which products are ordered together.

The model is a list of companions for every product: the products on most of the
orders that hold it, with the share of those orders. A customer's score for a product is the
sum of its shares over all products that the customer bought.

Scale: companions are bounded by the catalogue and joined to the purchases, which
were gathered per customer before. Customers are dealt out by the number of purchases
to score, so a task's candidates don't grow with the order book. No customer is paired
with the whole catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators.storage import stored
from tallyspark.plans.baskets import order_baskets
from tallyspark.sources.tables import load_tables

#: Companions kept for each product. More of them change few suggestions.
COMPANIONS = 50
SUGGESTIONS = 5
#: Purchases scored by one task; each brings up to ``COMPANIONS`` candidates.
SCORED_PURCHASES = 200_000


def shared_orders(order_details: DataFrame) -> DataFrame:
    """``n_orders`` holding both ``product_id`` and ``other_id``; with itself, the orders holding the product."""
    return (order_baskets(order_details).select(F.explode("items").alias("product_id"), "items")
            .select("product_id", F.explode("items").alias("other_id"))
            .groupBy("product_id", "other_id").agg(F.count(F.lit(1)).alias("n_orders")))


def companions(shared: DataFrame, active: DataFrame, most: int = COMPANIONS) -> DataFrame:
    """For each product the ``most`` active products found most often on its orders.

    Columns: product_id, other_id, share (of the product's orders).
    """
    own = shared.where("product_id = other_id").select("product_id", F.col("n_orders").alias("n_own"))
    best = Window.partitionBy("product_id").orderBy(F.col("n_orders").desc(), "other_id")
    return (shared.where("product_id != other_id").join(active.select(F.col("product_id").alias("other_id")), "other_id")
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= most)
            .join(own, "product_id").select("product_id", "other_id", (F.col("n_orders") / F.col("n_own")).alias("share")))


def product_recommendations(customers: DataFrame, order_headers: DataFrame, order_details: DataFrame,
                            products: DataFrame, n: int = SUGGESTIONS) -> DataFrame:
    """Up to ``n`` products for every customer with a purchase, best first.

    Suggested are products on sale that the customer never bought, none twice. Where
    the companions of a customer's purchases don't suffice, the best-selling products
    follow with score 0, so there are fewer than ``n`` only if fewer are left to buy.
    Columns: customer_id, rank, product_id, score.
    """
    shared = stored(shared_orders(order_details.join(products.select("product_id"), "product_id")), "shared-orders")
    active = products.where("discontinued = false")
    sales = active.join(shared.where("product_id = other_id"), "product_id", "left")
    # One id per product on sale: bounded by the catalogue.
    best_sellers = F.transform(F.array_sort(F.collect_list(
        F.struct(-F.coalesce("n_orders", F.lit(0)), "product_id"))), lambda p: p["product_id"])

    buyers = order_headers.join(customers.select("customer_id"), "customer_id").select("order_id", "customer_id")
    bought = stored(order_details.select("order_id", "product_id")
                    .join(products.select("product_id"), "product_id").join(buyers, "order_id")
                    .groupBy("customer_id").agg(F.collect_set("product_id").alias("bought")), "purchases")
    n_purchases = bought.agg(F.sum(F.size("bought"))).first()[0] or 0
    bought = bought.repartition(n_purchases // SCORED_PURCHASES + 1, "customer_id")
    best = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "other_id")
    # A product bought marks itself by a null share. Stored, this table has a known size: while it is
    # small, it is shipped to the purchases, which stay with their customer.
    related = stored(companions(shared, active).unionByName(products.select(
        "product_id", F.col("product_id").alias("other_id"), F.lit(None).cast("double").alias("share"))), "companions")
    found = (bought.select("customer_id", F.explode("bought").alias("product_id")).join(related, "product_id")
             .groupBy("customer_id", "other_id")
             .agg(F.sum("share").alias("score"), F.bool_or(F.col("share").isNull()).alias("owned")).where("not owned")
             .withColumn("place", F.row_number().over(best)).where(F.col("place") <= n)
             .groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("place", "other_id", "score"))).alias("found")))
    chosen = F.transform("found", lambda f: F.struct(f["other_id"].alias("product_id"), f["score"].alias("score")))
    chosen = F.coalesce(chosen, F.array().cast("array<struct<product_id:bigint,score:double>>"))
    more = F.slice(F.array_except("best_sellers", F.concat("bought", chosen["product_id"])), F.lit(1), n - F.size(chosen))
    filled = F.when(F.size(chosen) == n, chosen).otherwise(F.concat(chosen, F.transform(
        more, lambda p: F.struct(p.alias("product_id"), F.lit(0.0).alias("score")))))
    return (bought.join(found, "customer_id", "left").withColumn("best_sellers", sales.agg(best_sellers).scalar())
            .select("customer_id", F.posexplode(filled).alias("place", "suggested"))
            .select("customer_id", (F.col("place") + 1).alias("rank"), "suggested.product_id", "suggested.score"))


def product_recommendations_job(spark: SparkSession, root: str) -> DataFrame:
    """Five suggestions for every customer of the order book who bought something."""
    t = load_tables(spark, root)
    return product_recommendations(t.customers, t.order_headers, t.order_details, t.products)
