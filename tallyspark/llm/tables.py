"""Reading a corpus table and ranking rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators.storage import stored

#: ``monotonically_increasing_id`` keeps a row's place in its partition in the
#: low 33 bits and the partition's number above them.
PLACE_BITS = 33


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def ranked(df: DataFrame, order: list[Column], name: str, rank: str = "rank") -> DataFrame:
    """``df`` with each row's 0-based place in the global order, exactly.

    One range exchange sorts the rows and stores them. Every row's place in
    its partition plus the row counts of the partitions before gives its rank,
    so no task sees more than its own range. End ``order`` with a column that
    tells equal rows apart, otherwise one value's rows share a partition.
    The offsets joined to the rows have one row per partition.
    """
    placed = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("_place", F.monotonically_increasing_id()), name)
    part = F.shiftright("_place", PLACE_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
               .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    return (placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(rank, F.col("_before") + F.col("_place").bitwiseAND((1 << PLACE_BITS) - 1))
            .drop("_part", "_place", "_before"))
