"""SimHash fingerprints, anchors and components against brute force."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tallyspark.llm.simhash import RADIUS, fingerprint, near_anchors, simhash_components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text):
    words = WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def made_up_texts():
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choices("abcdé", k=3)) for _ in range(n))
    base = [prose(n) for n in (1, 2, 3, 4, 40, 300, 2000)]
    edited = [t.rsplit(" ", 1)[0] + " END" for t in base[4:] for _ in range(2)]
    return base + edited + [None, "", " \t\x0b ", "A B", "Éa ÉA", base[5].upper(), base[5], "x " * 700_000]


def test_fingerprints_of_whole_texts():
    texts = made_up_texts()[:-1] + ["one two\nthree " * 60_000]
    assert [fingerprint(t or "") for t in texts] == [plain_fingerprint(t) for t in texts]


def test_close_fingerprints_share_an_anchor():
    rng = np.random.default_rng(5)
    prints = rng.integers(-2**63, 2**63, 300)
    row, anchor, home = near_anchors(prints)
    assert (np.bincount(row[home], minlength=300) == 1).all()
    assert len(set(zip(row.tolist(), anchor.tolist()))) == len(row)
    low = (1 << 46) - 1
    assert max(int(x).bit_count() for x in (anchor ^ prints[row]) & low) <= 2 * RADIUS + 2
    homes = dict(zip(row[home].tolist(), anchor[home].tolist()))
    for flips in ([], [0], [22, 23], [5, 9], [30, 45], [46, 63], [12, 60]):
        mask = np.bitwise_xor.reduce(np.array([1 << f for f in flips], np.uint64), initial=np.uint64(0)).view(np.int64)
        row, anchor, _ = near_anchors(prints ^ mask)
        assert set(homes.items()) <= set(zip(row.tolist(), anchor.tolist()))


def test_components_match_all_pairs(spark):
    rows = [(i * 3 + 2**60, text) for i, text in enumerate(made_up_texts())] + [(None, "lone text"), (5, None), (5, "")]
    table = (spark.createDataFrame(rows, "doc_id long, text string")
             .withColumn("print", F.lit("x")).withColumn("component", F.lit("x")))
    got = simhash_components(table).collect()
    prints = [plain_fingerprint(text) for _, text in rows]
    root = [i for i, _ in rows]
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2 and root[j] is not None:
                    root[i] = root[j] if root[i] is None else min(root[i], root[j])
    key = lambda r: (str(r[0]), r[1])
    assert sorted(((r["doc_id"], r["fingerprint"], r["component_id"]) for r in got), key=key) == sorted(
        ((i, f"{p:016x}", c) for (i, _), p, c in zip(rows, prints, root)), key=key)
    assert simhash_components(table.limit(0)).count() == 0
