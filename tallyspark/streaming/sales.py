"""Streaming versions of the sales reports.

Sources are folders where new Parquet files of order lines or order headers
land. Every job keeps its progress in a checkpoint folder, so a stopped job
restarts from the files it has not processed yet, and its sink is either
Spark's exactly-once file sink or a ``foreachBatch`` writer of versioned tables
(see ``streaming.store``), which makes a re-run batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.functions.money import line_revenue, to_money
from tallyspark.plans.sales import categorised_lines, delayed_order_rows
from tallyspark.sources.tables import ORDER_DETAILS, ORDER_HEADERS
from tallyspark.streaming.store import BatchStore, read_version, write_version

#: Neighbouring order ids that the daily revenue stream stores and recomputes together.
BLOCK_ORDERS = 1_000_000
STORED_ORDERS = "order_id bigint, order_day date, revenue decimal(38,8), n_lines bigint, order_block bigint"
DAILY_SUMS = "order_day date, n_lines bigint, exact decimal(38,8), batch_id bigint, order_block bigint"
CATEGORY_SUMS = "CategoryName string, exact decimal(38,8)"


def _finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def category_revenue_stream(spark: SparkSession, lines_dir: str, products: DataFrame,
                            categories: DataFrame, result_path: str, checkpoint: str,
                            available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Keep revenue by category name current as order-line files land in ``lines_dir``.

    The running sums live in the streaming aggregation state (exact decimals);
    each micro-batch writes the complete, still unrounded table as a new version in
    ``result_path``. Read it with :func:`read_category_revenue`, also while the stream runs.
    """
    lines = spark.readStream.schema(ORDER_DETAILS).parquet(lines_dir)
    sums = (categorised_lines(lines, products, categories)
            .groupBy(F.col("category_name").alias("CategoryName"))
            .agg(F.sum("revenue").alias("exact")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, result_path, batch_id)

    writer = (sums.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _finish(writer.start(), wait and available_now)


def read_category_revenue(spark: SparkSession, result_path: str) -> DataFrame:
    """The streamed category revenue, rounded like the batch report."""
    return (read_version(spark, result_path, CATEGORY_SUMS)
            .select("CategoryName", to_money("exact", what="TotalRevenue").alias("TotalRevenue"))
            .orderBy(F.col("TotalRevenue").desc_nulls_last(), "CategoryName"))


def delayed_orders_stream(spark: SparkSession, headers_dir: str, customers: DataFrame,
                          result_path: str, checkpoint: str, threshold_days: int = 7,
                          available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Append delayed orders to a Parquet table as order-header files land.

    The stream joins each header batch to the static customer table; the file
    sink records each batch in its log, so a restart neither loses nor repeats
    an order.
    """
    headers = spark.readStream.schema(ORDER_HEADERS).parquet(headers_dir)
    delayed = delayed_order_rows(headers, customers, threshold_days)
    writer = (delayed.writeStream.outputMode("append").format("parquet")
              .option("path", result_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _finish(writer.start(), wait and available_now)


def read_delayed_orders(spark: SparkSession, result_path: str) -> DataFrame:
    return spark.read.parquet(result_path).orderBy(F.col("DaysToShip").desc(), "OrderID")


def _added_up(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_block", "order_id", "order_day").agg(
        F.sum("revenue").alias("revenue"), F.sum("n_lines").alias("n_lines"))


def _newest_sums(sums: DataFrame) -> DataFrame:
    """The last sums of each block and day. A day stays in its block once it has an order there."""
    newest = F.max_by(F.struct("n_lines", "exact", "batch_id"), "batch_id").alias("newest")
    return sums.groupBy("order_block", "order_day").agg(newest).select("order_block", "order_day", "newest.*")


def _daily_stores(spark: SparkSession, work_dir: str) -> tuple[BatchStore, BatchStore]:
    """The orders known so far and the daily sums of their blocks."""
    return (BatchStore(spark, f"{work_dir}/orders", STORED_ORDERS, ("order_block",), _added_up),
            BatchStore(spark, f"{work_dir}/daily_revenue", DAILY_SUMS, combine=_newest_sums))


def daily_revenue_stream(spark: SparkSession, lines_dir: str, headers_dir: str,
                         work_dir: str, checkpoint: str, available_now: bool = True,
                         wait: bool = True) -> StreamingQuery:
    """Daily discounted revenue by order date as lines and headers land in any order.

    Orders are stored in blocks of neighbouring order ids. Each micro-batch adds
    its headers and its lines, summed per order, to the stored ones, then recomputes
    the daily sums of the touched blocks alone, so its work follows what arrived, not
    what is stored. Stored batches are merged as they grow in number. A line that lands
    before its header is kept and counted once the header arrives.
    """
    lines = spark.readStream.schema(ORDER_DETAILS).parquet(lines_dir).select(
        "order_id", F.lit(None).cast("date").alias("order_day"), line_revenue().alias("revenue"),
        F.lit(1).alias("n_lines"))
    headers = spark.readStream.schema(ORDER_HEADERS).parquet(headers_dir).select(
        "order_id", F.to_date("order_date").alias("order_day"),
        F.lit(None).cast("decimal(32,8)").alias("revenue"), F.lit(0).alias("n_lines"))
    arrivals = lines.unionByName(headers).where(F.col("order_id").isNotNull()).withColumn(
        "order_block", F.floor(F.col("order_id") / BLOCK_ORDERS))

    def apply(batch: DataFrame, batch_id: int) -> None:
        stored, sums = _daily_stores(batch.sparkSession, work_dir)
        stored.add(_added_up(batch), batch_id)
        # Block numbers are few for each batch: neighbouring orders land together.
        touched = [r.order_block for r in batch.select("order_block").distinct().collect()]
        orders = stored.read(batch_id + 1).where(F.col("order_block").isin(touched))
        days = orders.where(F.col("order_day").isNotNull()).select("order_id", "order_day").distinct()
        per_day = (orders.where(F.col("order_day").isNull()).drop("order_day").join(days, "order_id")
                   .groupBy("order_block", "order_day")
                   .agg(F.sum("n_lines").alias("n_lines"), F.sum("revenue").alias("exact")))
        sums.add(per_day.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)
        sums.publish(batch_id)

    writer = (arrivals.writeStream.foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _finish(writer.start(), wait and available_now)


def read_daily_revenue(spark: SparkSession, work_dir: str) -> DataFrame:
    """The streamed daily revenue: order_day, n_lines, revenue decimal(12,2)."""
    blocks = _newest_sums(_daily_stores(spark, work_dir)[1].read())
    return (blocks.groupBy("order_day").agg(F.sum("n_lines").alias("n_lines"), F.sum("exact").alias("exact"))
            .select("order_day", "n_lines", to_money("exact", what="revenue").alias("revenue"))
            .orderBy("order_day"))
