"""Customer accounts that belong to one company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.components import connected_components
from tallyspark.operators.storage import stored
from tallyspark.plans.quality import fold_key
from tallyspark.sources.tables import load_tables


def customer_account_groups(customers: DataFrame) -> DataFrame:
    """Groups of accounts linked through chains of shared company names or phone numbers.

    Names and numbers are compared without outer white space and case; missing and blank ones
    link nothing. Returns one row per row of ``customers``: customer_id, group_id (the smallest
    customer_id of the group) and n_accounts. Each account is linked to the first one
    with the same value only, so a number that very many share costs no more than others.
    """
    values = customers.select("customer_id", F.explode(F.array(
        F.struct(F.lit("name").alias("kind"), fold_key("company_name").alias("value")),
        F.struct(F.lit("phone").alias("kind"), fold_key("phone").alias("value")))).alias("shared")).select(
        "customer_id", "shared.*").where("value != ''")
    firsts = stored(values.groupBy("kind", "value").agg(F.min("customer_id").alias("first"), F.max("customer_id").alias("last"))
                    .where("first < last").drop("last"), "shared-values")
    groups = stored(connected_components(values.join(firsts, ["kind", "value"]).select(
        F.col("customer_id").alias("a"), F.col("first").alias("b"))), "account-groups")
    sizes = stored(groups.groupBy("component").agg(F.count(F.lit(1)).alias("n_accounts")), "account-groups")
    grouped = groups.join(sizes, "component").select(F.col("node").alias("customer_id"), "component", "n_accounts")
    return customers.select("customer_id").join(grouped, "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("group_id"),
        F.coalesce("n_accounts", F.lit(1)).cast("long").alias("n_accounts"))


def customer_account_groups_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_account_groups(load_tables(spark, root).customers)
