"""Choosing documents that look like a target set, by importance resampling.

A pre-tokeniser of the tokenizers library, a plain regular expression without any
training, parts lower-cased text into words with their offsets. Windows over
neighbouring offset pairs are the features, counted in hashed buckets. A bucket that
is fuller in the target than in the corpus has a positive gain. A document's weight
is the sum of its features' gains; with Gumbel noise added, the highest
scores are a sample without replacement in proportion to the exponentiated weights.
"""

from __future__ import annotations

import math
import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tallyspark.llm.tables import ranked, read_table
from tallyspark.operators.storage import stored

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
#: A word is a run of ASCII letters and digits and of all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Texts are parted in pieces of about this many characters, each of which ends where a word does.
PIECES = re.compile(r".{1,65536}[^\x00-\x2F\x3A-\x60\x7B-\x7F]*", re.DOTALL)
#: Buckets of features seen before are looked up; the store starts anew when it is full.
KNOWN_FEATURES = 1_000_000


@dataclass(frozen=True)
class Features:
    """Runs of 1 to ``most_words`` words in hashed buckets."""

    most_words: int = 1
    n_buckets: int = 10_000

    def buckets(self, texts: Iterator[str]) -> Iterator[tuple[int, np.ndarray]]:
        """For each text, its number of words and the bucket of every feature."""
        split = Split(Regex(WORD), behavior="removed", invert=True)
        known: dict[str, int] = {}

        def bucket(feature: str) -> int:
            found = known.get(feature)
            if found is None:
                if len(known) >= KNOWN_FEATURES:
                    known.clear()
                found = known[feature] = zlib.crc32(feature.encode()) % self.n_buckets
            return found

        for text in texts:
            found: list[int] = []
            n_words = 0
            before: list[str] = []  # the last words of the piece before, where longer runs may start
            for piece in PIECES.findall(text.translate(LOWER)):
                words = before + [piece[start:end] for _, (start, end) in split.pre_tokenize_str(piece)]
                n_words += len(words) - len(before)
                for size in range(1, self.most_words + 1):
                    new = words[max(len(before) - size + 1, 0):]  # shorter runs of ``before`` are counted
                    windows = new if size == 1 else map(" ".join, zip(*(new[i:] for i in range(size))))
                    found.extend(map(bucket, windows))
                before = words[len(words) - self.most_words + 1:] if self.most_words > 1 else []
            yield n_words, np.array(found, "<u4")


def _bucketed(texts: DataFrame, features: Features) -> DataFrame:
    """``texts`` (doc_id, text) as ``doc_id``, ``n_words`` and the packed ``buckets`` of all features."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n_words, buckets = zip(*features.buckets(batch["text"]))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": n_words,
                                "buckets": [b.tobytes() for b in buckets]})

    return (texts.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(run, "doc_id string, n_words long, buckets binary"))


def _histogram(bucketed: DataFrame, n_buckets: int) -> np.ndarray:
    """How many features each bucket holds. Every task sends one row per bucket at most."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(n_buckets, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["buckets"]), "<u4"), minlength=n_buckets)
        filled = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": filled, "n": total[filled]})

    found = (bucketed.select("buckets").mapInPandas(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(n_buckets, np.int64)
    counts[found["bucket"]] = found["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    in_corpus, in_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def resample_like(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
                  seed: int = 2024, features: Features = Features(), id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Draws ``percent`` of the documents with ``least_words`` or more that look most like ``target``.

    Returns one row per input row: ``doc_id``, ``n_features``, ``weight``, ``score`` and
    ``rank``, which counts the drawn rows from the highest score and is null for the others.
    Ties go to the smaller id; a missing id scores as an empty one and comes last. The noise
    depends on ``seed`` and the id alone, so reruns agree and rows repeated under one
    id have the same noise. Null texts, in either table, have no words. Other columns
    are ignored. Without documents there are no rows; without a target all its counts are 0.
    The driver holds one number per bucket.
    """
    rows = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
    wanted = target.select(F.lit(None).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
    bucketed = stored(_bucketed(rows, features), "feature-buckets")
    gains = bucket_gains(_histogram(bucketed, features.n_buckets),
                         _histogram(_bucketed(wanted, features), features.n_buckets))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            buckets = [np.frombuffer(b, "<u4") for b in batch["buckets"]]
            yield batch[["doc_id", "n_words"]].assign(n_features=[len(b) for b in buckets],
                                                      weight=[int(gains[b].sum()) for b in buckets])

    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce("doc_id", F.lit(""))), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(2.0**32)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(chance)))
    scored = (bucketed.mapInPandas(weigh, "doc_id string, n_words long, n_features long, weight long")
              .withColumn("score", F.col("weight") + noise).withColumn("doc_id", F.col("doc_id").cast("long"))
              .withColumn("short", F.col("n_words") < least_words))
    placed = ranked(scored, [F.col("short"), F.col("score").desc(), F.col("doc_id").asc_nulls_last()], "scores")
    drawn = placed.agg(F.count_if(~F.col("short"))).first()[0] * percent // 100
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("rank") < drawn, F.col("rank") + 1).alias("rank"))


def resample_like_benchmark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of ``documents`` that look most like the ``benchmark`` texts, among scores of all."""
    return resample_like(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
