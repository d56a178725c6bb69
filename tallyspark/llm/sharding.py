"""Cutting a corpus into shards of equal bytes by histogram sort.

Documents are ordered by a hash of their text, so equal texts lie side by side.
Shard boundaries (splitters) are found by counting: each pass sums the exact
bytes between evenly spaced candidate keys and narrows every splitter's range to
the gap that holds its target, until cutting at a candidate is close enough.
Then the documents are exchanged once.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import ranked, read_table, stored

#: A key is two unsigned 32-bit halves of the text's hash and two of the id's:
#: only copies of one text that outweigh the tolerance are told apart by id.
HALF_BITS, KEY_HALVES = 32, 4
PROBE_BITS = 8  # candidates per range and pass: 2**8

#: Bytes counted for each document besides its text.
ROW_OVERHEAD = 16


def _with_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    low = (1 << HALF_BITS) - 1
    halves = []
    for value in (F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))), F.xxhash64(F.col(id_col))):
        halves += [F.shiftrightunsigned(value, HALF_BITS), value.bitwiseAND(low)]
    return docs.select(
        F.struct("*").alias("doc"), F.array(*halves).alias("key"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + ROW_OVERHEAD).cast("long").alias("size"))


def find_splitters(keyed: DataFrame, n_shards: int, tolerance: float,
                   group_tolerance: float) -> list[list[int]]:
    """``n_shards - 1`` ascending keys that cut ``keyed`` (key, size) into near-equal bytes.

    ``tolerance`` is the greatest distance of a cut from its target, as a share
    of one shard; ``group_tolerance`` is that of a cut beside the copies of one
    text, which would otherwise be divided. A single document is never divided.
    The driver sees sums only: at most ``2**PROBE_BITS`` for each splitter and pass.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    slack = tolerance * total / n_shards
    group_slack = group_tolerance * total / n_shards
    text_key = F.slice("key", 1, 2)
    targets = {k: total * k / n_shards for k in range(1, n_shards)}
    found: dict[int, list[int]] = {}
    # Ranges still open: known leading halves and bits of the key, the bytes below, the targets in it.
    open_ranges = {((), 0, 0): (0, sorted(targets))} if total else {}
    while open_ranges:
        narrower = {}
        for half, shift in {(len(known), taken) for known, taken, _ in open_ranges}:
            ranges = {(known, top): v for (known, taken, top), v in open_ranges.items()
                      if (len(known), taken) == (half, shift)}
            parent = F.array(*[F.col("key")[i] for i in range(half)],
                             F.shiftrightunsigned(F.col("key")[half], HALF_BITS - shift))
            inside = keyed.where(parent.isin(
                [F.array(*[F.lit(x).cast("long") for x in (*known, top)]) for known, top in ranges]))
            sums: dict = {}
            for row in (inside.groupBy(parent.alias("range"), F.shiftrightunsigned(
                    F.col("key")[half], HALF_BITS - shift - PROBE_BITS).alias("probe"))
                    .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"),
                         (F.min(text_key) == F.max(text_key)).alias("one_text")).collect()):
                sums.setdefault((tuple(row["range"][:-1]), row["range"][-1]), []).append(
                    (row["probe"], row["bytes"], row["rows"] == 1, row["one_text"]))
            for (known, top), (below, wanted) in ranges.items():
                gaps = sorted(sums[known, top])
                ends = list(accumulate((gap[1] for gap in gaps), initial=below))
                for k in wanted:
                    at = min(bisect_right(ends, targets[k]) - 1, len(gaps) - 1)
                    probe, _, one_row, one_text = gaps[at]
                    near, cut = min((targets[k] - ends[at], probe), (ends[at + 1] - targets[k], probe + 1))
                    bits = shift + PROBE_BITS
                    if (near <= slack or one_row or (one_text and half < 2 and near <= group_slack)
                            or (half == KEY_HALVES - 1 and bits == HALF_BITS)):
                        found[k] = [*known, cut << (HALF_BITS - bits), *[0] * (KEY_HALVES - half - 1)]
                    else:
                        nxt = ((*known, probe), 0, 0) if bits == HALF_BITS else (known, bits, probe)
                        narrower.setdefault(nxt, (ends[at], []))[1].append(k)
        open_ranges = narrower
    return [found[k] for k in sorted(found)]


def shard_by_bytes(docs: DataFrame, n_shards: int = 40, id_col: str = "doc_id",
                   text_col: str = "text", tolerance: float = 0.01,
                   group_tolerance: float = 0.05) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (0 to ``n_shards - 1``) and ``slot`` in the shard.

    A document's size is its UTF-8 bytes (null: none) plus 16. Shards hold
    near-equal sizes: each cut lies within ``tolerance`` of a shard from its
    target. Equal texts share a shard unless keeping them together would move a
    cut by more than ``group_tolerance``. Slots count from 0 without gaps. Columns of ``docs`` with one of the
    three names are replaced. Repeated rows are kept; an empty table stays empty.
    """
    keyed = _with_key(docs, id_col, text_col)
    splitters = find_splitters(stored(keyed.select("key", "size"), "shard-keys"), n_shards, tolerance,
                               group_tolerance)
    cuts = F.array(*[F.array(*[F.lit(x).cast("long") for x in s]) for s in splitters])
    shard = F.size(F.filter(cuts, lambda cut: cut <= F.col("key"))) if splitters else F.lit(0)
    rows = ranked(keyed.withColumn("shard", shard), [F.col("shard"), F.col("key")], "shards")
    starts = rows.groupBy("shard").agg(F.min("rank").alias("start"))
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in ("size", "shard", "slot")]
    return rows.join(F.broadcast(starts), "shard").select(
        *kept, "size", "shard", (F.col("rank") - F.col("start")).alias("slot"))


def shard_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each row of ``documents`` lies among 40 shards of near-equal bytes."""
    shards = shard_by_bytes(read_table(spark, tables_dir, "documents"))
    return shards.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
