"""Exact duplicates through an extendible-hash index kept in shared files.

Every text gets a 64-bit hash key. The index has one entry per key, however
many copies share it, so copies never overfill a bucket. Buckets own ranges of
keys, named by their leading bits: a bucket with too many entries splits on one
more bit, which doubles the directory. Texts that share a key form a chain. Owner
tasks take ranges of buckets and compare the bytes of each chain's texts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.tables import read_table, stored

KEY_BITS = 64
#: Rows of one chain that a task compares at once; longer chains are split.
CHAIN_ROWS = 1_000


def _leading(bits: int):
    """The key's leading bits as a number; 0 bits name the one bucket of all keys."""
    return F.shiftrightunsigned("key", KEY_BITS - bits) if bits else F.lit(0).cast("long")


def bucket_directory(keys: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """The directory of an extendible-hash index over the distinct ``key`` values.

    Returns rows of (entry, bucket, depth) and the directory's depth: one entry
    for each value of that many leading bits. Several entries point to one
    bucket where it did not have to split as often as others.
    """
    depth = max(0, math.ceil(math.log2(max(keys.count(), 1) / capacity)))
    loads = keys.groupBy(_leading(depth).alias("prefix")).agg(F.count("*").alias("n_keys"))
    buckets = []
    while True:
        loads = stored(loads, "bucket-loads")
        buckets.append((depth, loads.where(F.col("n_keys") <= capacity)))
        full = loads.where(F.col("n_keys") > capacity)
        if full.isEmpty():
            break
        halves = keys.withColumn("prefix", _leading(depth)).join(full, "prefix", "left_semi")
        depth += 1
        loads = halves.groupBy(_leading(depth).alias("prefix")).agg(F.count("*").alias("n_keys"))
    directory = None
    for own, rows in buckets:
        spread = 1 << (depth - own)
        entries = rows.select(
            F.explode(F.sequence(F.col("prefix") * spread, F.col("prefix") * spread + (spread - 1)))
            .alias("entry"),
            F.concat_ws("-", F.lit(own), F.col("prefix")).alias("bucket"), F.lit(own).alias("depth"))
        directory = entries if directory is None else directory.unionByName(entries)
    return directory, depth


def build_index(keyed: DataFrame, capacity: int) -> DataFrame:
    """The index in shared files: (bucket, key, n_rows), a bucket's entries side by side."""
    chains = stored(keyed.groupBy("key").agg(F.count("*").alias("n_rows")), "hash-chains")
    directory, depth = bucket_directory(chains.select("key"), capacity)
    owned = chains.withColumn("entry", _leading(depth)).join(directory.drop("depth"), "entry")
    return stored(owned.select("bucket", "key", "n_rows").repartitionByRange("bucket", "key")
                  .sortWithinPartitions("bucket", "key"), "hash-index")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bucket_capacity: int = 50_000, key_bits: int = KEY_BITS,
                     chain_rows: int = CHAIN_ROWS) -> DataFrame:
    """Groups of byte-identical texts: one row per input row.

    Returns ``doc_id``, ``keep_id`` (the group's largest id, which stays),
    ``group_size``, ``kept`` and ``text_sha256``. A null text counts as empty,
    and empty texts equal each other. Of repeated rows with one id, one is
    kept. Other columns of ``docs`` are ignored; an empty table gives no rows.

    Only texts whose key occurs again go to the tasks that own their buckets. A
    chain of more than ``chain_rows`` rows is split over several tasks, and
    only one row for each text of a part takes part in joining the parts.
    ``key_bits`` shortens the key, which makes chains of different texts likelier.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(
        F.col(id_col).alias("doc_id"), text.alias("text"),
        F.shiftleft(F.xxhash64(text), KEY_BITS - key_bits).alias("key"))
    index = build_index(keyed.select("key"), bucket_capacity)
    # The index grows with the corpus: merge with it at every size instead of sending it to all tasks.
    chains = (index.where("n_rows > 1")
              .select("key", "bucket", F.ceil(F.col("n_rows") / chain_rows).alias("n_parts")).hint("merge"))
    rows = stored(
        keyed.withColumn("row", F.monotonically_increasing_id()).join(chains, "key", "left")
        .select("doc_id", "row", "key", F.sha2("text", 256).alias("text_sha256"), "bucket", "n_parts",
                F.when(F.col("bucket").isNotNull(), F.col("text")).alias("text")), "keyed-texts")
    alone = rows.where("bucket is null").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")

    owned = (rows.where("bucket is not null").withColumn("part", F.pmod("row", "n_parts"))
             .repartitionByRange("bucket", "key", "part"))
    equal = Window.partitionBy("bucket", "key", "part", "text")
    split, is_head = F.col("n_parts") > 1, F.col("row") == F.col("head.row")
    compared = stored(
        owned.withColumn("head", F.max(F.struct("doc_id", "row")).over(equal))
        .withColumn("n_equal", F.count("*").over(equal))
        .select("doc_id", "row", "key", "text_sha256", "head", "n_equal", "n_parts",
                F.when(split & is_head, F.col("text")).alias("text")), "compared-texts")

    heads = compared.where(split & is_head).select("key", "text", "head", "n_equal")
    groups = heads.groupBy("key", "text").agg(F.max("head").alias("keep"), F.sum("n_equal").alias("group_size"))
    joined = heads.join(groups, ["key", "text"]).select(F.col("head.row").alias("head_row"), "keep", "group_size")
    whole = compared.where(~split).withColumns({"keep": F.col("head"), "group_size": F.col("n_equal")})
    parts = compared.where(split).join(joined, F.col("head.row") == F.col("head_row"))
    return alone.unionByName(_kept(whole)).unionByName(_kept(parts))


def _kept(rows: DataFrame) -> DataFrame:
    return rows.select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
                       (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicate groups over every row of ``documents``."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
