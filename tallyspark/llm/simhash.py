"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Pairs of close fingerprints are found through anchors: the words of a covering
code, of which every fingerprint has one within the code's covering radius. That
is its home. A second fingerprint within the threshold is at most the covering
radius plus the threshold away from the same anchor. So each fingerprint is sent
to all anchors within that distance, and compared there with those at home.

The code is a pair of perfect Golay codes of length 23, radius 3, over the low 46
bits. Since they are perfect, every distance can be held block by block, and a
fingerprint goes to about 60 of 16 million anchors. The other 18 bits only take
part in the comparison.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import read_table
from tallyspark.operators.components import connected_components
from tallyspark.operators.storage import stored

SHINGLE_WORDS = 3
SEED = 42
MOST_BITS = 2

BLOCK_BITS = 23
#: Generator polynomial of the Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
RADIUS = 3

#: Texts are hashed in pieces of about this many bytes, each of which ends where a word does.
PIECES = re.compile(rb".{1,1048576}[^\x20\x09-\x0D]*", re.DOTALL)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words.

    Only A-Z are lower-cased and only ASCII white space parts words. A text with
    fewer words than a shingle has one shingle of all of them.
    """
    digest = partial(xxhash.xxh64_digest, seed=seed)
    ones = np.zeros(64, np.int64)
    n = 0
    words: list[bytes] = []
    for piece in PIECES.findall(text.encode("utf-8", "surrogatepass").lower()):
        words += piece.split()
        if len(words) >= shingle_words:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
            hashes = np.frombuffer(b"".join(map(digest, shingles)), np.uint8).reshape(-1, 8)
            ones += np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.int64)
            n += len(hashes)
            words = words[len(words) - shingle_words + 1:]
    if n == 0 and words:
        return int.from_bytes(digest(b" ".join(words)), "big")
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


@cache
def coset_patterns() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What leads from a 23-bit block to its near code words, by the block's syndrome.

    Returns each bit's syndrome, and for every syndrome the patterns of up to
    ``RADIUS + MOST_BITS`` bits to flip with the number of bits beyond ``RADIUS``.
    Unused places have a number above ``MOST_BITS``.
    """
    bits = []
    rest = 1
    for _ in range(BLOCK_BITS):
        bits.append(rest)
        rest <<= 1
        if rest >> 11:
            rest ^= GENERATOR
    found: dict[int, list[tuple[int, int]]] = {}
    for size in range(RADIUS + MOST_BITS + 1):
        for places in combinations(range(BLOCK_BITS), size):
            syndrome = pattern = 0
            for place in places:
                syndrome ^= bits[place]
                pattern |= 1 << place
            found.setdefault(syndrome, []).append((pattern, max(size - RADIUS, 0)))
    width = max(map(len, found.values()))
    patterns = np.zeros((1 << 11, width), np.int64)
    beyond = np.full((1 << 11, width), MOST_BITS + 1, np.int8)
    for syndrome, entries in found.items():
        patterns[syndrome, :len(entries)], beyond[syndrome, :len(entries)] = zip(*entries)
    return np.array(bits), patterns, beyond


def near_anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All anchors near each fingerprint: (place in ``prints``, anchor, whether it is the home).

    An anchor counts if the bits beyond the radius are ``MOST_BITS`` at most over both blocks.
    """
    bits, patterns, beyond = coset_patterns()
    words, extra = [], []
    for shift in (0, BLOCK_BITS):
        block = (prints >> shift) & ((1 << BLOCK_BITS) - 1)
        syndrome = np.bitwise_xor.reduce(np.where(block[:, None] >> np.arange(BLOCK_BITS) & 1, bits, 0), axis=1)
        words.append((block[:, None] ^ patterns[syndrome]) << shift)
        extra.append(beyond[syndrome])
    far = extra[0][:, :, None] + extra[1][:, None, :]
    row, low, high = np.nonzero(far <= MOST_BITS)
    return row, words[0][row, low] | words[1][row, high], far[row, low, high] == 0


def _fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = np.array([fingerprint(text) for text in batch["text"]], np.uint64).view(np.int64)
        yield batch[["doc_id"]].assign(print=prints)


def _anchored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = batch["print"].to_numpy()
        for start in range(0, len(prints), 2048):
            part = prints[start:start + 2048]
            row, anchor, home = near_anchors(part)
            yield pd.DataFrame({"anchor": anchor, "print": part[row], "home": home})


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of the distinct fingerprints in ``print`` that differ in two bits at most.

    A fingerprint has no more than 2,080 such partners, whatever the size of its group.
    """
    near = prints.mapInPandas(_anchored, "anchor long, print long, home boolean")
    homes = near.where("home").select("anchor", F.col("print").alias("a"))
    return (near.select("anchor", F.col("print").alias("b")).join(homes, "anchor")
            .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_BITS))
            .select("a", "b"))


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of texts linked by fingerprints that differ in two bits at most.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over such links. Null and empty texts
    have fingerprint zero, which links like any other. Rows without an id take part, and a
    component of such rows alone has a null ``component_id``. Other columns are
    ignored; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    printed = stored(rows.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
                     .mapInPandas(_fingerprints, "doc_id string, print long")
                     .select(F.col("doc_id").cast("long").alias("doc_id"), "print"), "fingerprints")
    distinct = stored(printed.groupBy("print").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    components = connected_components(close_fingerprints(distinct.select("print")))
    linked = distinct.join(components, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component"))
    least = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = stored(linked.join(least, "component").select("print", "component_id"), "fingerprints")
    return printed.join(found, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints and components of every row of ``documents``."""
    return simhash_components(read_table(spark, tables_dir, "documents"))
