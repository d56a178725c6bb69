"""Near-duplicate documents: a Jaccard self-join on word shingles with Bayesian pruning.

Documents with equal shingle sets collapse to one. Bands of MinHash values find
which of the rest may be alike, and connected candidates are compared together,
large groups block by block. A large group that hangs together loosely is compared
band by band instead, so that a long chain doesn't cost the square of its length. A pair's MinHash values are compared a few at a
time; the pair is dropped once the chance that its similarity reaches the
threshold is negligible given the matches so far. What remains is verified on
the exact shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.shingles import shingle_hashes
from tallyspark.llm.tables import read_table, stored
from tallyspark.operators.components import connected_components

THRESHOLD = 0.8
#: A pair at the threshold shares no band with probability (1 - 0.8**7)**48, about 1 in 80,000.
BANDS, BAND_VALUES = 48, 7
#: MinHash values compared between two looks at the posterior, and the chance at which a pair is dropped.
STEP_VALUES, NEGLIGIBLE = 32, 1e-7
#: Documents compared with each other in one task, and about how many shingles they may have together.
BLOCK_DOCS = 512
BLOCK_SHINGLES = 2_000_000
#: Band number of candidates that are compared whatever bands they share.
ALL_BANDS = -1

_random = np.random.default_rng(7)
MULTIPLIERS = _random.integers(0, 2**31, BANDS * BAND_VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = _random.integers(0, 2**32, BANDS * BAND_VALUES, dtype=np.uint32)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a document's shingles."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(MULTIPLIERS), 2**32 - 1, np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(least, (MULTIPLIERS[:, None] * short[at:at + 2048] + OFFSETS[:, None]).min(1), out=least)
    return least


@cache
def least_matches(n_values: int, threshold: float, negligible: float) -> int:
    """Matches among ``n_values`` below which a pair is dropped.

    With a uniform prior, the posterior chance that the similarity is at least
    the threshold is P(X <= matches) for X binomial over ``n_values + 1`` trials.
    """
    chance = 0.0
    for matches in range(n_values + 1):
        chance += comb(n_values + 1, matches) * threshold**matches * (1 - threshold)**(n_values + 1 - matches)
        if chance >= negligible:
            return matches
    return n_values


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keys, bands, sizes = [], [], []
        for text in batch["text"]:
            shingles = shingle_hashes(text)
            sizes.append(len(shingles))
            if len(shingles):
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).hexdigest())
                values = minhash(shingles).reshape(BANDS, BAND_VALUES).astype(np.uint64)
                mixed = np.arange(1, BANDS + 1, dtype=np.uint64)
                for column in values.T:
                    mixed = (mixed ^ column) * np.uint64(0x9E3779B97F4A7C15)
                    mixed ^= mixed >> np.uint64(29)
                bands.append(mixed.view(np.int64))
            else:
                keys.append(None)
                bands.append(None)
        yield pd.DataFrame({"doc_id": batch["doc_id"], "set_key": keys, "n_shingles": sizes, "bands": bands})


def similar_pairs(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray,
                  threshold: float = THRESHOLD) -> tuple[np.ndarray, np.ndarray]:
    """Places (i in ``left``, j in ``right``, i < j if both hold both) of similar shingle sets."""
    values = np.array([minhash(s) for s in sets])
    matches = np.zeros((len(left), len(right)), np.int32)
    for at in range(0, values.shape[1], STEP_VALUES):
        if at == 0:
            for column in range(STEP_VALUES):
                matches += values[left, column][:, None] == values[right, column]
            alive = matches >= least_matches(STEP_VALUES, threshold, NEGLIGIBLE)
            if left is right:
                alive &= np.arange(len(left))[:, None] < np.arange(len(right))
            i, j = np.nonzero(alive)
            count = matches[i, j]
        else:
            step = slice(at, at + STEP_VALUES)
            for part in range(0, len(i), 1 << 16):
                own = slice(part, part + (1 << 16))
                count[own] += (values[left[i[own]], step] == values[right[j[own]], step]).sum(1)
            keep = count >= least_matches(min(at + STEP_VALUES, values.shape[1]), threshold, NEGLIGIBLE)
            i, j, count = i[keep], j[keep], count[keep]
    if not len(i):
        return i, j
    i, j = left[i], right[j]
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum([len(s) for s in sets])
    parts = np.split(codes, ends[:-1])
    sizes = np.diff(ends, prepend=0)
    seen = np.zeros(codes.max() + 1, bool)
    good = np.zeros(len(i), bool)
    for a in np.unique(i):
        own = np.flatnonzero(i == a) if len(i) < 64 else np.arange(*np.searchsorted(i, [a, a + 1]))
        seen[parts[a]] = True
        partners = j[own]
        starts = np.cumsum(sizes[partners]) - sizes[partners]
        shared = np.add.reduceat(seen[np.concatenate([parts[b] for b in partners])].astype(np.int64), starts)
        good[own] = shared >= threshold * (sizes[a] + sizes[partners] - shared) - 1e-9
        seen[parts[a]] = False
    return i[good], j[good]


def first_shared(sets: list[np.ndarray], i: np.ndarray, j: np.ndarray, band: int) -> np.ndarray:
    """Whether ``band`` is the first that sets i and j share, for each pair."""
    values = np.array([minhash(s) for s in sets])[:, :(band + 1) * BAND_VALUES].reshape(len(sets), -1, BAND_VALUES)
    first = np.zeros(len(i), bool)
    for at in range(0, len(i), 1 << 14):
        own = slice(at, at + (1 << 14))
        same = (values[i[own]] == values[j[own]]).all(2)
        first[own] = same[:, band] & ~same[:, :band].any(1)
    return first


def _compare(group: pd.DataFrame) -> pd.DataFrame:
    """Links of one cell: the documents of one block, or of two blocks with each other.

    Candidates of one band may meet again in another; the first that they share counts their link.
    """
    sets = [shingle_hashes(text) for text in group["text"]]
    block = group["block"].to_numpy()
    low, high = group["low"].iloc[0], group["high"].iloc[0]
    left = np.flatnonzero(block == low)
    right = left if low == high else np.flatnonzero(block == high)
    i, j = similar_pairs(sets, left, right) if len(left) and len(right) else (left[:0], left[:0])
    band = int(group["place"].iloc[0])
    if band != ALL_BANDS and len(i):
        counted = first_shared(sets, i, j, band)
        i, j = i[counted], j[counted]
    ids, copies = group["rep"].to_numpy(), group["copies"].to_numpy()
    links = np.zeros(len(ids), np.int64)
    np.add.at(links, i, copies[j])
    np.add.at(links, j, copies[i])
    root = ids.copy()
    while len(i):  # the smallest id that each document reaches
        least = np.minimum(root[i], root[j])
        if (root[i] == least).all() and (root[j] == least).all():
            break
        np.minimum.at(root, i, least)
        np.minimum.at(root, j, least)
    linked = links > 0
    return pd.DataFrame({"rep": ids[linked], "root": root[linked], "links": links[linked]})


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Classes of documents linked by a shingle similarity of 0.8 or more.

    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest id of
    the class) and ``n_links`` (rows that are similar to this one, copies
    included). Texts that differ in case or punctuation only are copies. A
    text without words, null or empty, has no links and a class of its own.
    Of repeated rows with one id, each counts as a copy; different texts need ids of their own.
    Other columns of ``docs`` are ignored; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    # Ids travel as text: a missing one would turn its batch's numbers into doubles.
    sketches = stored(rows.withColumn("doc_id", F.col("doc_id").cast("string"))
                      .mapInPandas(_sketches, "doc_id string, set_key string, n_shingles long, bands array<long>")
                      .withColumn("doc_id", F.col("doc_id").cast("long")), "sketches")
    sets = stored(sketches.where("set_key is not null").groupBy("set_key")
                  .agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"),
                       F.max("n_shingles").alias("n_shingles")), "shingle-sets")

    banded = (sketches.join(sets.select("set_key", "rep"), "set_key").where("doc_id = rep")
              .select("rep", F.posexplode("bands").alias("place", "band")))
    heads = (banded.groupBy("band").agg(F.min("rep").alias("head"), F.max("rep").alias("last"),
                                        F.count("*").alias("n_docs")).where("head < last"))
    shared = stored(banded.join(heads, "band").select("rep", "place", "band", "head", "n_docs"), "shared-bands")
    groups = stored(connected_components(shared.select(F.col("rep").alias("a"), F.col("head").alias("b"))),
                    "candidates")

    # A block's texts are read once for each block of its group: take the way that reads fewer.
    n_blocks = F.ceil(F.col("n_docs") / BLOCK_DOCS)
    by_band = (shared.where("rep = head").join(groups, F.col("head") == F.col("node")).groupBy("component")
               .agg(F.sum(F.col("n_docs") * n_blocks).alias("band_reads")))
    loose = stored(groups.groupBy("component").agg(F.count("*").alias("n_docs"))
                   .where(F.col("n_docs") > BLOCK_DOCS).join(by_band, "component")
                   .where(F.col("band_reads") < F.col("n_docs") * n_blocks).select("component"), "loose-groups")
    compared = stored(
        groups.join(loose, "component", "left_anti").select(
            F.col("node").alias("rep"), F.lit(ALL_BANDS).alias("place"), F.col("component").alias("band"))
        .unionByName(shared.join(groups.join(loose, "component", "left_semi"), F.col("rep") == F.col("node"))
                     .select("rep", "place", "band").distinct())
        .join(sets.select("rep", "copies", "n_shingles"), "rep"), "compared")
    blocks = compared.groupBy("place", "band").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("n_blocks"))
    # Stored, its size is known: while it is small, Spark sends it to the texts instead of shuffling all of them.
    members = stored(compared.join(blocks, ["place", "band"]).select(
        "place", "band", "rep", "copies", "n_blocks", F.pmod(F.xxhash64("rep"), "n_blocks").alias("block")),
        "compared-blocks")
    cells = (rows.join(members, F.col("doc_id") == F.col("rep")).dropDuplicates(["rep", "place", "band"])
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
             .select("place", "band", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high"), "block", "rep", "copies", "text"))
    linked = stored(cells.groupBy("place", "band", "low", "high").applyInPandas(
        _compare, "rep long, root long, links long"), "links")
    classes = connected_components(linked.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    found = (sets.join(classes, F.col("rep") == F.col("node"), "left")
             .join(linked.groupBy(F.col("rep").alias("linked")).agg(F.sum("links").alias("links")),
                   F.col("rep") == F.col("linked"), "left")
             .select("set_key", F.coalesce("component", "rep").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return sketches.select("doc_id", "set_key").join(found, "set_key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes over every row of ``documents``."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
