"""Jobs that store results: rate ingest, payload quarantine and CSV reports.

Each writer takes its output location as an argument. The ``*_job``
functions, which take only a session and a folder of tables, write under a
fresh run folder of the cluster's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.plans.rates import (DEFAULT_REPORT_DATE, RateBook, _single_date,
                                    format_report, render_report, report_fetches)
from tallyspark.session import new_run_dir
from tallyspark.sources.payloads import fetch_rates, quarantined_fetches
from tallyspark.sources.sinks import (one_file_per_value, write_history_csv,
                                      write_partitioned_parquet, write_report_csv)
from tallyspark.sources.tables import load_tables

RATE_ROWS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("rate_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("currency", T.StringType()),
    T.StructField("rate", T.DoubleType()),
])

REPORT_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in
                            ["Currency", "Today_Rate_USD", "Yesterday_Rate_USD", "Pct_Change",
                             "Significant"]])


#: Responses of one date that a task writes; dates with more are shared out.
FETCHES_PER_FILE = 10_000


def ingest_rate_payloads(fetches: DataFrame, path: str) -> DataFrame:
    """Parse landed responses into one row per fetch and currency, stored by rate_date.

    The table at ``path`` is replaced as a whole, so running twice on the same
    input gives the same table. Returns the stored table.
    """
    # One row per calendar date, so small enough to send to every task.
    files = fetches.groupBy("rate_date").agg(F.ceil(F.count("*") / FETCHES_PER_FILE).alias("files"))
    rows = (fetch_rates(fetches).join(F.broadcast(files), "rate_date", "left")
            .withColumn("file", F.pmod(F.xxhash64("fetch_id"), F.coalesce("files", F.lit(1)))).drop("files"))
    write_partitioned_parquet(one_file_per_value(rows, "rate_date", "file").drop("file"), path,
                              "rate_date")
    spark = fetches.sparkSession
    stored = spark.read.schema(RATE_ROWS).parquet(path)
    return stored.select(*RATE_ROWS.fieldNames())


def write_payload_quarantine(fetches: DataFrame, path: str) -> DataFrame:
    """Store the failed or unreadable responses with their reason; returns the stored table."""
    quarantined_fetches(fetches).write.mode("overwrite").parquet(path)
    return fetches.sparkSession.read.parquet(path)


def rate_report_csv_export(fetches: DataFrame, tracked: DataFrame, report_date,
                           path: str) -> DataFrame:
    """Write the report of ``report_date`` as the CSV file users receive.

    An aborted date writes nothing and leaves an earlier file in place. The
    returned rows are the file's data rows as text, in tracked order.
    """
    book = RateBook(report_fetches(fetches, report_date), tracked, _single_date(fetches, report_date))
    rendered = render_report(format_report(book.moves, with_date=False))
    runnable = book.days.where(F.col("ok")).limit(1).count() > 0
    if runnable:
        write_report_csv(rendered, path)
    return rendered.orderBy("position").drop("position")


def rate_history_csv_export(fetches: DataFrame, tracked: DataFrame, root: str) -> DataFrame:
    """Write every report date of the history as ``<root>/report_date=YYYY-MM-DD/*.csv``.

    Aborted dates get no folder; rewriting replaces only the dates written.
    Returns the written rows as text with their report_date.
    """
    book = RateBook(fetches, tracked)
    rendered = render_report(format_report(book.moves))
    write_history_csv(rendered, root)
    return rendered.orderBy("report_date", "position").drop("position")


def read_history_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read a written CSV history back, with report_date from the folder names."""
    schema = T.StructType(REPORT_TEXT.fields + [T.StructField("report_date", T.DateType())])
    return (spark.read.schema(schema).option("header", "true").csv(root)
            .select("report_date", *REPORT_TEXT.fieldNames()))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def rate_payload_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    fetches = load_tables(spark, root).rate_fetches
    return ingest_rate_payloads(fetches, new_run_dir(spark, "rate_payload_ingest"))


def payload_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    fetches = load_tables(spark, root).rate_fetches
    return write_payload_quarantine(fetches, new_run_dir(spark, "payload_quarantine"))


def rate_report_csv_export_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return rate_report_csv_export(t.rate_fetches, t.tracked_currencies, DEFAULT_REPORT_DATE,
                                  new_run_dir(spark, "rate_report_csv"))


def rate_history_csv_export_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return rate_history_csv_export(t.rate_fetches, t.tracked_currencies,
                                   new_run_dir(spark, "rate_history_csv"))
