"""Declared schemas of the order book and rate tables, and their loader.

Tables are read with explicit schemas (no inference), so a file with a
different layout fails at read time instead of producing wrong reports.
Parquet scans prune columns and push filters down, so reports that touch two
columns of a wide table read only those two.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CATEGORIES = T.StructType([
    T.StructField("category_id", T.LongType(), False),
    T.StructField("category_name", T.StringType(), False),
    T.StructField("description", T.StringType(), True),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType(), False),
    T.StructField("product_name", T.StringType(), False),
    T.StructField("category_id", T.LongType(), True),
    T.StructField("quantity_per_unit", T.StringType(), True),
    T.StructField("unit_price", T.DecimalType(19, 4), True),
    T.StructField("discontinued", T.BooleanType(), False),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType(), False),
    T.StructField("company_name", T.StringType(), False),
    T.StructField("contact_name", T.StringType(), True),
    T.StructField("contact_title", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("country", T.StringType(), True),
    T.StructField("phone", T.StringType(), True),
])

ORDER_HEADERS = T.StructType([
    T.StructField("order_id", T.LongType(), False),
    T.StructField("customer_id", T.StringType(), True),
    T.StructField("order_date", T.TimestampNTZType(), False),
    T.StructField("required_date", T.TimestampNTZType(), True),
    T.StructField("shipped_date", T.TimestampNTZType(), True),
    T.StructField("freight", T.DecimalType(19, 4), True),
    T.StructField("ship_country", T.StringType(), True),
])

ORDER_DETAILS = T.StructType([
    T.StructField("order_id", T.LongType(), False),
    T.StructField("product_id", T.LongType(), False),
    T.StructField("unit_price", T.DecimalType(19, 4), True),
    T.StructField("quantity", T.ShortType(), False),
    T.StructField("discount", T.DecimalType(5, 4), False),
])

TRACKED_CURRENCIES = T.StructType([
    T.StructField("currency", T.StringType(), False),
    T.StructField("position", T.IntegerType(), False),
    T.StructField("peg_rate", T.DoubleType(), True),
])

RATE_FETCHES = T.StructType([
    T.StructField("fetch_id", T.LongType(), False),
    T.StructField("rate_date", T.DateType(), False),
    T.StructField("fetched_at", T.TimestampNTZType(), False),
    T.StructField("body", T.StringType(), True),
    T.StructField("error", T.StringType(), True),
])

SCHEMAS = {
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "order_headers": ORDER_HEADERS,
    "order_details": ORDER_DETAILS,
    "tracked_currencies": TRACKED_CURRENCIES,
    "rate_fetches": RATE_FETCHES,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the seven tables under one folder."""

    spark: SparkSession
    root: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def load_tables(spark: SparkSession, root: str) -> Tables:
    """Handles on every table under ``root``; each access builds a fresh scan."""
    return Tables(spark, root)
