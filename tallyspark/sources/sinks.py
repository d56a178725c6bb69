"""Writers for the rate tables and the CSV reports users receive.

CSV reports are UTF-8 with a header and CRLF line ends. A single report is
one file (one task writes a handful of rows); a history is written
partitioned by ``report_date`` with dynamic partition overwrite, so writing a
set of dates replaces exactly those dates' folders and leaves the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

CSV_OPTIONS = {"header": "true", "lineSep": "\r\n", "encoding": "UTF-8", "quoteAll": "false"}


def one_file_per_value(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition ``df`` on ``columns`` so that each combination of values is written by one task.

    Each then becomes exactly one file. Using a few tasks per core
    (rather than the shuffle default, which adaptive execution would coalesce)
    keeps file creation for many small partitions spread over the cluster.
    """
    tasks = max(1, df.sparkSession.sparkContext.defaultParallelism) * 4
    return df.repartition(tasks, *columns)


def write_report_csv(rendered: DataFrame, path: str, order_by: str = "position") -> None:
    """Write one report's rows, in ``order_by`` order, as a single CSV file under ``path``.

    The folder is replaced; a report without rows still gets its header.
    """
    (rendered.repartition(1).sortWithinPartitions(order_by).drop(order_by)
     .write.mode("overwrite").options(**CSV_OPTIONS).csv(path))


def write_history_csv(rendered: DataFrame, root: str, order_by: str = "position") -> None:
    """Write report rows as one CSV file per ``report_date`` folder under ``root``.

    Only the dates present in ``rendered`` are replaced. Each date's rows are
    written by one task, in ``order_by`` order.
    """
    (one_file_per_value(rendered, "report_date")
     .sortWithinPartitions("report_date", order_by).drop(order_by)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**CSV_OPTIONS).partitionBy("report_date").csv(root))


def write_partitioned_parquet(df: DataFrame, path: str, column: str,
                              dynamic: bool = False) -> None:
    """Write ``df`` as Parquet partitioned by ``column``.

    With ``dynamic`` only the partitions present in ``df`` are replaced;
    otherwise the whole table is.
    """
    writer = df.write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(column).parquet(path)
