"""Tables that a stream changes batch by batch while others read them.

A new version never touches the folders of the last one. The number of finished
batches is published last, by an atomic rename, and tells readers which folders
count. So they find a whole table at any time, also after a stop in mid-write, and a
batch that is repeated writes the same folders again. A reader has at least until
the end of the next batch before one of its folders is written anew.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

#: Folders of one level that are merged into one of the next.
FAN = 8


def publish(spark: SparkSession, path: str, batches: int) -> None:
    """Record in ``path`` that so many batches are finished."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    conf = spark._jsc.hadoopConfiguration()
    latest, draft = hadoop.Path(path, "latest"), hadoop.Path(path, f"draft-{uuid.uuid4().hex}")
    files = latest.getFileSystem(conf)
    out = files.create(draft, True)
    out.writeBytes(str(batches))
    out.close()
    replace = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(replace, 1)
    options[0] = replace.OVERWRITE
    hadoop.FileContext.getFileContext(files.getUri(), conf).rename(draft, latest, options)


def published(spark: SparkSession, path: str) -> int:
    """How many batches readers of ``path`` may count on; 0 before the first."""
    try:
        return int(spark.read.text(f"{path}/latest").first()[0])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def write_version(table: DataFrame, path: str, batch_id: int) -> None:
    """Replace the whole table at ``path``."""
    table.write.mode("overwrite").parquet(f"{path}/version={batch_id % 2}")
    publish(table.sparkSession, path, batch_id + 1)


def read_version(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The last whole table written by :func:`write_version`; empty before the first."""
    batches = published(spark, path)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/version={(batches - 1) % 2}")


@dataclass(frozen=True)
class BatchStore:
    """Rows that a stream adds batch by batch, kept in few folders.

    The folders work like the digits of a counter: eight batches are merged into a folder of
    the next level, eight of those into one of the level above, and so on. A row is
    rewritten once for each level, and n batches lie in no more than 7 folders for each
    digit of n in base eight. ``combine`` may shrink merged rows, such as by adding up
    those of one key; readers have to do the same over what is left.
    """

    spark: SparkSession
    path: str
    schema: str
    partitions: tuple[str, ...] = ()
    combine: Callable[[DataFrame], DataFrame] = staticmethod(lambda rows: rows)

    def folders(self, batches: int) -> list[str]:
        found, level = [], 0
        while batches:
            batches, digit = divmod(batches, FAN)
            found += [f"{self.path}/level={level}/part={part}" for part in range(1, digit + 1)]
            level += 1
        return found

    def read(self, batches: int | None = None) -> DataFrame:
        """The rows of the first ``batches`` batches; by default of those published."""
        return self._rows(self.folders(published(self.spark, self.path) if batches is None else batches))

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*folders)
        return rows.drop("level", "part")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of a batch without publishing them. Batches come one after another."""
        before, after = self.folders(batch_id), self.folders(batch_id + 1)
        merged = [folder for folder in before if folder not in after]
        if merged:
            rows = self.combine(rows.unionByName(self._rows(merged)))
        target, = (folder for folder in after if folder not in before)
        rows.write.mode("overwrite").partitionBy(*self.partitions).parquet(target)

    def publish(self, batch_id: int) -> None:
        publish(self.spark, self.path, batch_id + 1)
