"""The corpus pipeline: from raw documents to a mixed, sharded training corpus.

Each stage takes the documents that the one before it left. ``run`` stores every
stage's result in the shared folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import decontaminate, mixing, ngram_join, sharding, toxicity
from tallyspark.llm.tables import read_table, stored

def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key for each row, as ids may be missing or repeated, and the key's name.

    Documents are read from Parquet files, which gives the same rows in the same
    places each time, so the key needn't be stored.
    """
    row = "_row"
    while row in docs.columns:
        row += "_"
    return docs.withColumn(row, F.monotonically_increasing_id()), row


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.keep_clean(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate class: that with the smallest id."""
    keyed, row = _keyed(docs)
    classes = ngram_join.near_duplicates(keyed, id_col=row).select(F.col("doc_id").alias(row), "class_id")
    leaders = (classes.join(keyed.select(row, "doc_id"), row).groupBy("class_id")
               .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)).alias("leader"))
               .select(F.col("leader")[row].alias(row)))
    return keyed.join(leaders, row, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    keyed, row = _keyed(docs)
    leaks = decontaminate.find_leaks(keyed, read_table(spark, sf_dir, "benchmark"), id_col=row)
    return keyed.join(leaks.select(F.col("doc_id").alias(row)).distinct(), row, "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as many times as the mix of sources takes it."""
    keyed, row = _keyed(docs)
    copies = mixing.mix_sources(keyed, row_cols=[row]).where("copies > 0").select(
        row, F.explode(F.sequence(F.lit(1), "copies")))
    return keyed.join(copies.select(row), row).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and their slot in it."""
    return sharding.shard_by_bytes(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, one after another."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
