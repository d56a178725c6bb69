"""Benchmark passages in documents: SimHash windows verified by weighted shingles.

A window as long as a benchmark item slides over each document. Only windows that
share a shingle with an item can be similar to it, so fingerprints are made at
those places. A Hamming index finds all items whose fingerprint lies within the
radius; the exact weighted similarity of their shingles decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.shingles import SHINGLE_WORDS, WORDS
from tallyspark.llm.tables import read_table, stored

THRESHOLD = 0.8
FINGERPRINT_BITS = 128
BLOCK_BITS = 16
#: At a similarity of 0.8, 19 of 128 bits differ on average, with a deviation of 4.
RADIUS = 31
#: Benchmark items that a pass over the documents holds in memory, and the bytes of their texts.
PASS_ITEMS, PASS_BYTES = 20_000, 32 << 20

BIT_PLANES = np.random.default_rng(3).integers(1, 2**63, FINGERPRINT_BITS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def fingerprint(shingles: Counter) -> np.ndarray:
    """SimHash: each bit is the sign of a weighted vote of the shingles' hashes."""
    keys = np.fromiter(shingles.keys(), np.uint64, len(shingles))
    weights = np.fromiter(shingles.values(), np.int64, len(shingles))
    mixed = keys[:, None] * BIT_PLANES
    mixed ^= mixed >> np.uint64(32)
    votes = ((mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(63)).astype(np.int64) * 2 - 1
    return weights @ votes > 0


class HammingIndex:
    """Finds every stored fingerprint within ``radius`` bits of a query.

    Fingerprints are cut into blocks of 16 bits. Of two that differ in at most
    ``radius`` bits, some block differs in at most the radius divided by the number
    of blocks, rounded down. Looking up all values that near to each of the
    query's blocks therefore misses none.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.radius, self.blocks = radius, self._blocks(fingerprints)
        values = np.arange(1 << BLOCK_BITS)
        self.flips = values[np.bitwise_count(values) <= radius // self.blocks.shape[1]]
        self.order = np.argsort(self.blocks, axis=0)
        counts = [np.bincount(block, minlength=len(values)) for block in self.blocks.T]
        self.starts = [np.concatenate([[0], np.cumsum(n)]) for n in counts]

    @staticmethod
    def _blocks(bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits, axis=-1).view(np.uint16)

    def candidates(self, query: np.ndarray) -> np.ndarray:
        """Places of the fingerprints with a block near to the query's."""
        found = []
        for value, starts, order in zip(self._blocks(query).tolist(), self.starts, self.order.T):
            near = self.flips ^ value
            first, end = starts[near], starts[near + 1]
            found += [order[a:b] for a, b in zip(first[first < end].tolist(), end[first < end].tolist())]
        return np.unique(np.concatenate(found)) if found else np.zeros(0, int)

    def near(self, query: np.ndarray) -> np.ndarray:
        found = self.candidates(query)
        return found[np.bitwise_count(self.blocks[found] ^ self._blocks(query)).sum(1) <= self.radius]


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity; a shingle weighs as often as it occurs."""
    shared = (a & b).total()
    return shared / (a.total() + b.total() - shared)


class _Benchmark:
    """Items of one pass: their words as numbers, shingles and fingerprints."""

    def __init__(self, items: list[tuple[int | None, str]]):
        self.words: dict[str, int] = {}
        self.ids, self.lengths, self.shingles = [], [], []
        self.places: dict[int, set[tuple[int, int]]] = {}  # of each shingle: (item length, offset)
        for item_id, text in items:
            numbers = np.array([self.words.setdefault(w, len(self.words) + 1)
                                for w in WORDS.findall(text.lower())], np.uint64)
            if not len(numbers):
                continue
            keys = self.keys(numbers).tolist()
            for offset, key in enumerate(keys):
                self.places.setdefault(key, set()).add((len(numbers), offset))
            self.ids.append(item_id)
            self.lengths.append(len(numbers))
            self.shingles.append(Counter(keys))
        self.shortest = min([SHINGLE_WORDS, *self.lengths])
        self.index = HammingIndex(np.array([fingerprint(s) for s in self.shingles]), RADIUS) if self.ids else None
        self.known = np.array(sorted(self.places), np.uint64)

    @staticmethod
    def keys(numbers: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
        """Shingles of word numbers, in order; one of all words if there are fewer than five."""
        size = min(size, len(numbers))
        total = np.full(len(numbers) - size + 1, size, np.uint64)
        for place in range(size):
            total = total * np.uint64(0x9E3779B97F4A7C15) + numbers[place:place + len(total)]
        return total ^ (total >> np.uint64(32))

    def leaks(self, text: str) -> dict[int | None, tuple[float, int, int]]:
        """For each item found: its best similarity, and that window's first word and length."""
        words = WORDS.findall(text.lower())
        if not words:
            return {}
        numbers = np.fromiter(map(self.words.get, words, repeat(0)), np.uint64, len(words))
        found: dict[int | None, tuple[float, int, int]] = {}
        windows = set()
        for size in range(min(self.shortest, len(words)), min(SHINGLE_WORDS, len(words)) + 1):
            inside = np.flatnonzero(np.convolve(numbers > 0, np.ones(size, int), "valid") == size)
            if not len(inside):
                continue
            keys = self.keys(numbers, size)[inside]
            hit = self.known[np.minimum(np.searchsorted(self.known, keys), len(self.known) - 1)] == keys
            for at, key in zip(inside[hit].tolist(), keys[hit].tolist()):
                for length, offset in self.places[key]:
                    start = max(0, min(at - offset, len(words) - length))
                    windows.add((start, min(length, len(words))))
        unknown = None
        for start, length in sorted(windows):
            if unknown is None:  # words that no item has need numbers of their own
                own: dict[str, int] = {}
                unknown = np.array([n or len(self.words) + 1 + own.setdefault(w, len(own))
                                    for n, w in zip(numbers.tolist(), words)], np.uint64)
            shingles = Counter(self.keys(unknown[start:start + length]).tolist())
            for item in self.index.near(fingerprint(shingles)).tolist():
                similarity = weighted_similarity(shingles, self.shingles[item])
                if similarity >= THRESHOLD and similarity > found.get(self.ids[item], (0,))[0]:
                    found[self.ids[item]] = (similarity, start, length)
        return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Benchmark items that occur in documents.

    Returns ``doc_id``, ``item_id``, ``similarity`` (0.8 or more) and the passage's
    place in the document's words, ``first_word`` and ``n_words``: the best
    window for each document and item. Texts are compared by lower-case words;
    texts without words, null or empty, match nothing. A benchmark of any size is
    taken in passes of about 20,000 items or 32 MB, one after another. Repeated rows
    give repeated results; items that share an id, or have none, count as one item.
    """
    items = stored(benchmark.where("text is not null").select("item_id", "text"), "benchmark-items")
    size = items.agg(F.count("*").alias("items"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    passes = max(1, -(-size["items"] // PASS_ITEMS), -(-size["bytes"] // PASS_BYTES))
    # Ids travel as text: a missing one would turn its batch's numbers into doubles.
    rows = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    schema = "doc_id string, item_id string, similarity double, first_word long, n_words long"
    found = None
    for number in range(passes):
        own = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()]

        def search(batches: Iterator[pd.DataFrame], own=own) -> Iterator[pd.DataFrame]:
            known = _Benchmark(own)
            for batch in batches:
                leaks = [(doc_id, None if item_id is None else str(item_id), *place)
                         for doc_id, text in zip(batch["doc_id"], batch["text"]) if known.ids
                         for item_id, place in known.leaks(text).items()]
                yield pd.DataFrame(leaks, columns=["doc_id", "item_id", "similarity", "first_word", "n_words"])

        # Storing a pass's few results frees its items before the next pass.
        part = stored(rows.mapInPandas(search, schema), "benchmark-leaks")
        found = part if found is None else found.unionByName(part)
    return found.withColumns({"doc_id": F.col("doc_id").cast("long"), "item_id": F.col("item_id").cast("long")})


def benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of ``benchmark`` in every row of ``documents``."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
