"""Importance resampling against a plain loop over all texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyspark.llm.importance import Features, resample_like


def plain_features(text, most_words):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                       "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in range(1, most_words + 1)
                        for i in range(len(words) - n + 1)]


def plain_sample(docs, target, most_words, n_buckets):
    bucket = lambda feature: zlib.crc32(feature.encode()) % n_buckets
    in_docs = Counter(bucket(f) for _, text in docs for f in plain_features(text, most_words)[1])
    in_target = Counter(bucket(f) for text in target for f in plain_features(text, most_words)[1])
    s_all, t_all = in_docs.total(), in_target.total()
    rows = []
    for doc_id, text in docs:
        n_words, features = plain_features(text, most_words)
        weight = sum(math.floor(1000 * math.log((in_target[b] + 1) * (s_all + n_buckets)
                                                / ((in_docs[b] + 1) * (t_all + n_buckets))))
                     for b in map(bucket, features))
        named = "" if doc_id is None else doc_id
        h = int(hashlib.sha256(f"2024:{named}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(features), weight, score, n_words])
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    ranks = {id(r): i + 1 for i, r in enumerate(able[:len(able) * 10 // 100])}
    return [(*r[:4], ranks.get(id(r))) for r in rows]


def made_up_texts(rng, n):
    word = lambda: "".join(rng.choices("abÉé1Z", k=2))
    return [rng.choice([" ", "-", "\n", "\x00"]).join(word() for _ in range(rng.randrange(60))) for _ in range(n)]


@pytest.mark.parametrize("most_words, n_buckets", [(1, 10_000), (3, 50)])
def test_sample_matches_a_loop(spark, most_words, n_buckets):
    rng = random.Random(3)
    texts = made_up_texts(rng, 300) + [None, "", "?!", "Aé " * 70_000, "one two " * 20]
    docs = [(i + 2**60, text) for i, text in enumerate(texts)] + [(None, texts[0])]
    target = made_up_texts(rng, 5) + [None]
    table = (spark.createDataFrame(docs, "doc_id long, text string")
             .withColumn("rank", F.lit("x")).withColumn("short", F.lit("x")).withColumn("_place", F.lit("x")))
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = resample_like(table, wanted, features=Features(most_words, n_buckets)).collect()
    key = lambda r: str(r)
    assert sorted(map(tuple, got), key=key) == sorted(plain_sample(docs, target, most_words, n_buckets), key=key)


def test_empty_tables(spark):
    table = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert resample_like(table.limit(0), table).count() == 0
    row = resample_like(table, table.limit(0)).first()
    assert (row["n_features"], row["rank"]) == (2, None)
