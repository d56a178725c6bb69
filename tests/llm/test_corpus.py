"""Dedup, mixing, sharding, decontamination and toxicity against brute force on small rows."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyspark.llm import line_templates
from tallyspark.llm.decontaminate import RADIUS, HammingIndex, find_leaks, fingerprint, weighted_similarity
from tallyspark.llm.exact_dedup import bucket_directory, exact_duplicates
from tallyspark.llm.line_templates import drop_recurring_lines
from tallyspark.llm.mixing import mix_sources
from tallyspark.llm.ngram_join import BAND_VALUES, BANDS, minhash, near_duplicates, similar_pairs
from tallyspark.llm.sharding import shard_by_bytes
from tallyspark.llm.toxicity import fit_toxicity, keep_clean, score_toxicity
from tallyspark.operators.storage import stored

DOCS = "doc_id long, text string, source string"


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=4)) for _ in range(n))


def table(spark, rows):
    """Documents with extra columns that carry names the operators use themselves."""
    return (spark.createDataFrame(rows, DOCS).withColumn("key", F.lit("x")).withColumn("size", F.lit("x"))
            .withColumn("shard", F.lit("x")).withColumn("rank", F.lit("x")))


@pytest.mark.parametrize("key_bits, chain_rows", [(64, 10_000), (64, 2), (2, 10_000), (2, 3)])
def test_exact_duplicates(spark, key_bits, chain_rows):
    texts = ["a", "b", "a", None, "", "A", "a ", "c" * 100_000, "c" * 100_000, "d", "a"]
    rows = [(i, t, "s") for i, t in enumerate(texts)] + [(4, "", "s")]
    got = exact_duplicates(table(spark, rows), bucket_capacity=2, key_bits=key_bits,
                           chain_rows=chain_rows).collect()
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[text or ""].append(i)
    of = {i: (max(g), len(g)) for g in groups.values() for i in g}
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in got) == sorted(
        (i, *of[i]) for i, _, _ in rows)
    assert Counter(r["keep_id"] for r in got if r["kept"]) == {max(g): 1 for g in groups.values()}
    assert exact_duplicates(table(spark, rows).limit(0)).count() == 0


def test_buckets_split_until_none_is_overfull(spark):
    keys = spark.range(400).select(F.when(F.col("id") < 300, F.shiftrightunsigned(F.xxhash64("id"), 4))
                                   .otherwise(F.xxhash64("id")).alias("key"))
    directory, depth = bucket_directory(keys, 40)
    entries = directory.collect()
    assert sorted(r["entry"] for r in entries if r["depth"] == depth) == sorted(
        {r["entry"] for r in entries if r["depth"] == depth})
    owned = keys.withColumn("entry", F.shiftrightunsigned("key", 64 - depth)).join(directory, "entry")
    loads = [r["count"] for r in owned.groupBy("bucket").count().collect()]
    assert sum(loads) == 400 and max(loads) <= 40 and len({r["depth"] for r in entries}) > 1


def test_near_duplicates(spark, monkeypatch):
    rng = random.Random(1)
    base = [prose(rng, 80) for _ in range(12)]
    texts = base + [t.upper() + "!" for t in base[:3]] + [None, "", "one two", "One, two.", prose(rng, 20_000)]
    for text in base[:6]:
        words = text.split()
        texts += [" ".join(words[k:]) for k in (3, 9, 14)] + [" ".join([*words, "more", "words"])]
    rows = [(i * 3, t, None) for i, t in enumerate(texts)]
    sets = []
    for _, text, _ in rows:
        words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(len(words) - 4, min(1, len(words))))})
    alike = [{j for j in range(len(rows)) if i != j and sets[i] and sets[j]
              and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in range(len(rows))]
    group = list(range(len(rows)))
    for _ in rows:
        for i, partners in enumerate(alike):
            group[i] = min([group[i], *(group[j] for j in partners)])
    want = sorted((rows[i][0], rows[group[i]][0], len(alike[i])) for i in range(len(rows)))
    assert any(len(a) != len(alike[group[i]]) for i, a in enumerate(alike))  # some links are indirect
    got = near_duplicates(table(spark, rows))
    assert sorted(map(tuple, got.collect())) == want
    monkeypatch.setattr("tallyspark.llm.ngram_join.BLOCK_DOCS", 2)  # groups over several blocks
    assert sorted(map(tuple, near_duplicates(table(spark, rows)).collect())) == want
    assert near_duplicates(table(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("block_docs, block_shingles", [(2, 2_000_000), (512, 2_000_000), (512, 300)])
def test_long_chains_of_similar_texts(spark, monkeypatch, block_docs, block_shingles):
    """Each text shares most of its words with the next one only. Small blocks make it cheaper to go band by band."""
    monkeypatch.setattr("tallyspark.llm.ngram_join.BLOCK_DOCS", block_docs)
    monkeypatch.setattr("tallyspark.llm.ngram_join.BLOCK_SHINGLES", block_shingles)
    words = prose(random.Random(21), 1000).split()
    rows = [(k, " ".join(words[10 * k:10 * k + 104]), "s") for k in range(80)] + [(80, " ".join(words[:104]), "s")]
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates(table(spark, rows)).collect()}
    # 90 of 110 shingles are shared with a neighbour, and the first text has a copy.
    assert got == {k: (0, 1 if k == 79 else 3 if k == 1 else 2) for k in range(81)}


def test_pairs_at_the_threshold_are_found():
    """Sets with a similarity of just 0.8 share a band and survive the comparison of their MinHash values."""
    rng = np.random.default_rng(4)
    for _ in range(300):
        shingles = rng.integers(0, 2**64, 100, dtype=np.uint64)
        sets = [np.sort(shingles[:90]), np.sort(shingles[10:])]
        a, b = (minhash(s).reshape(BANDS, BAND_VALUES) for s in sets)
        assert (a == b).all(1).any()
        assert [len(x) for x in similar_pairs(sets, np.array([0]), np.array([1]))] == [1, 1]


def test_recurring_lines(spark):
    rng = random.Random(5)
    rows = [(i, f"{prose(rng, 12)}\nPosted on 2024-01-{i + 10} by staff\n{prose(rng, 4)}", "s") for i in range(4)]
    rows += [(9, "Only here twice\nOnly here twice", "s"), (10, "Only here twice", "s"), (11, None, "s"), (12, "", "s")]
    got = {r["doc_id"]: r for r in drop_recurring_lines(table(spark, rows)).collect()}
    for i in range(4):
        lines = rows[i][1].split("\n")
        assert (got[i]["text"], got[i]["dropped_lines"], got[i]["dropped_words"]) == (f"{lines[0]}\n{lines[2]}", 1, 5)
    assert [got[i]["text"] for i in (9, 10, 11, 12)] == [r[1] for r in rows[4:]]
    assert drop_recurring_lines(table(spark, rows).limit(0)).count() == 0


def test_recurring_lines_with_plain_words_as_fields(spark):
    rng = random.Random(6)
    names = [("Anna", "Travel"), ("Bela", "Food"), ("Chen", "Sports"), ("Dora", "Music")]  # made up
    rows = [(i, f"{prose(rng, 12)}\nPosted by {name} in {topic}\n{name} wrote this for our readers", "s")
            for i, (name, topic) in enumerate(names)]
    rows += [(9 + i, f"We saw {prose(rng, 3)}", "s") for i in range(4)]
    got = {r["doc_id"]: r["text"] for r in drop_recurring_lines(table(spark, rows)).collect()}
    assert got == {i: text.split("\n")[0] for i, text, _ in rows}


def test_odd_lines_neither_hide_a_template_nor_go_with_it(spark):
    rng = random.Random(13)
    names = [("Anna", "Travel"), ("Bela", "Food"), ("Chen", "Sports"), ("Dora", "Music")]  # made up
    rows = [(i, f"{prose(rng, 12)}\nPosted by {name} in {topic}", "s") for i, (name, topic) in enumerate(names)]
    odd = (9, f"{prose(rng, 12)}\nPosted by mistake last night", "s")
    got = {r["doc_id"]: r["text"] for r in drop_recurring_lines(table(spark, [*rows, odd])).collect()}
    assert got == {i: text.split("\n")[0] for i, text, _ in rows} | {9: odd[1]}


def test_rare_templates_of_a_common_opening_are_found(spark):
    rng = random.Random(17)
    names = [("Anna", "Travel"), ("Bela", "Food"), ("Chen", "Sports")]  # made up
    lines = [f"Posted by {name} {word} {topic}" for word in ("in", "under") for name, topic in names]
    rows = [(i, f"{prose(rng, 12)}\n{line}", "s") for i, line in enumerate(lines)]
    others = [(100 + i, f"{prose(rng, 12)}\nPosted by {prose(rng, 3)}", "s") for i in range(60)]
    got = {r["doc_id"]: r["text"] for r in drop_recurring_lines(table(spark, rows + others)).collect()}
    assert got == {i: text.split("\n")[0] for i, text, _ in rows} | {i: text for i, text, _ in others}


def test_near_copies_add_no_choices_of_places(spark, monkeypatch):
    """Equal lines of different texts are compared with other lines once, not text by text."""
    sizes = {}

    def sized(df, name):
        result = stored(df, name)
        sizes[name] = result.count()
        return result

    monkeypatch.setattr(line_templates, "stored", sized)
    rng = random.Random(19)
    shared = "\n".join(f"Posted by {name} in {topic} on this very fine day" for name, topic in
                       [("Anna", "Travel"), ("Bela", "Food")])  # made up
    rows = [[(i, f"{shared}\n{prose(rng, 12)}", "s") for i in range(n)] for n in (4, 40)]
    choices = []
    for some in rows:
        got = {r["doc_id"]: r["text"] for r in drop_recurring_lines(table(spark, some)).collect()}
        assert got == {i: text.split("\n")[2] for i, text, _ in some}
        choices.append(sizes["line-templates"])
    assert choices[0] == choices[1] > 0


def test_passages_recur_from_two_texts_on(spark):
    rng = random.Random(7)
    passage, copied = prose(rng, 50), f"{prose(rng, 60)}\n{prose(rng, 9)}"
    rows = [(i, f"{prose(rng, 12)}\n{passage}", "s") for i in range(2)] + [(i, copied, "s") for i in range(2, 4)]
    rows += [(i, f"{prose(rng, 12)}\nonly twice {'and short ' * 20}", "s") for i in range(4, 6)]
    got = {r["doc_id"]: r["text"] for r in drop_recurring_lines(table(spark, rows)).collect()}
    assert got == {i: text.split("\n")[0] if i < 2 else text for i, text, _ in rows}


def test_exact_copies_keep_their_lines(spark):
    text = "This text was copied as it is\nand no line of it recurs elsewhere"
    rows = [(i, text, "s") for i in range(5)]
    assert {r["text"] for r in drop_recurring_lines(table(spark, rows)).collect()} == {text}


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    rows = [(i, " ".join("w" * rng.randrange(1, 60)), rng.choice(["a", "b", "b", "b", None])) for i in range(900)]
    rows += [(1000, None, "a"), (1001, "x", "tiny"), (1002, None, "void")]
    got = mix_sources(table(spark, rows)).collect()
    source = {i: s for i, _, s in rows}
    sizes, taken, targets = Counter(), Counter(), {}
    for r in got:
        assert 0 <= r["copies"] <= 2 and r["size"] == len((rows[[x[0] for x in rows].index(r["doc_id"])][1] or "").split())
        sizes[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["size"] * r["copies"]
        targets[source[r["doc_id"]]] = r["target"]
    assert len(got) == len(rows)
    weights = dict(zip(["a", "b", "tiny", "void", None], [3, 1, 2, 3, 1]))
    want, left, open_sources = {}, 1.5 * sum(sizes.values()), set(weights)
    while open_sources:
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if level * weights[s] >= 2 * sizes[s]}
        for s in full or open_sources:
            want[s] = 2 * sizes[s] if full else level * weights[s]
        left -= sum(want[s] for s in full)
        open_sources = open_sources - full if full else set()
    assert targets == pytest.approx(want)
    for s in ("a", "b", None):
        assert taken[s] == pytest.approx(want[s], abs=40)
    assert mix_sources(table(spark, rows).limit(0)).count() == 0


def test_shards_hold_equal_bytes(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["hot", "é" * rng.randrange(0, 200), None]), "s") for i in range(3000)]
    rows += [(0, "again", "s"), (0, "again", "s")]
    got = shard_by_bytes(table(spark, rows), n_shards=7).collect()
    sizes, slots = Counter(), defaultdict(list)
    for r in got:
        assert r["size"] == len((r["text"] or "").encode()) + 16
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    mean = sum(sizes.values()) / 7
    assert set(sizes) == set(range(7)) and all(abs(s - mean) < 0.11 * mean for s in sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(got) == len(rows)
    assert shard_by_bytes(table(spark, rows).limit(0)).count() == 0


def test_leaks(spark):
    rng = random.Random(6)
    items = [(i, prose(rng, n)) for i, n in enumerate([40, 60, 15, 5, 3])] + [(8, None), (9, "")]
    edited = items[1][1].split()
    edited[30] = "changed"
    docs = [(1, f"{prose(rng, 50)} {items[0][1].upper()} {prose(rng, 9)}", "s"), (2, " ".join(edited), "s"),
            (3, prose(rng, 3000) + " " + items[4][1], "s"), (4, None, "s"), (5, "", "s"),
            (6, " ".join(items[0][1].split()[:20]), "s"), (7, items[3][1] + " " + items[2][1], "s")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r for r in find_leaks(table(spark, docs), benchmark).collect()}
    assert set(got) == {(1, 0), (2, 1), (3, 4), (7, 3), (7, 2)}
    assert (got[1, 0]["similarity"], got[1, 0]["first_word"], got[1, 0]["n_words"]) == (1.0, 50, 40)
    assert got[2, 1]["similarity"] == pytest.approx(51 / 61)
    assert find_leaks(table(spark, docs), benchmark.limit(0)).count() == 0


def test_hamming_index_misses_nothing():
    rng = np.random.default_rng(1)
    prints = rng.random((200, 128)) < 0.5
    queries = prints[:50] ^ (rng.random((50, 128)) < 0.25)
    index = HammingIndex(prints, 33)
    for query in queries:
        assert index.near(query).tolist() == np.flatnonzero((prints != query).sum(1) <= 33).tolist()


def test_hamming_index_leaves_most_fingerprints_out():
    rng = np.random.default_rng(2)
    index = HammingIndex(rng.random((5000, 128)) < 0.5, RADIUS)
    assert np.mean([len(index.candidates(query)) for query in rng.random((50, 128)) < 0.5]) < 0.1 * 5000


def test_passages_at_the_threshold_lie_within_the_radius():
    """Fingerprints of two shingle sets with a similarity of just 0.8."""
    rng = np.random.default_rng(3)
    near = 0
    for _ in range(500):
        shingles = rng.integers(0, 2**63, 100).tolist()
        a, b = Counter(shingles[:90]), Counter(shingles[10:])
        assert weighted_similarity(a, b) == 0.8
        near += (fingerprint(a) != fingerprint(b)).sum() <= RADIUS
    assert near >= 0.98 * 500


def test_large_ids_beside_missing_ones(spark):
    rng = random.Random(12)
    leak = prose(rng, 40)
    ids = [None, 2**60 + 1, 2**60 + 3]
    docs = table(spark, [(i, leak, "s") for i in ids]).coalesce(1)
    benchmark = spark.createDataFrame([(None, leak), (2**60 + 5, leak)], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, benchmark).collect()} == {
        (i, item) for i in ids for item in (None, 2**60 + 5)}
    scores = score_toxicity(docs, fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int")))
    assert {r["doc_id"] for r in scores.collect()} == set(ids)
    assert {(r["doc_id"], r["class_id"]) for r in near_duplicates(docs).collect()} == {(i, ids[1]) for i in ids}


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(8)
    # Made-up words stand for insults.
    rude, rows, labels = ["zzrude", "yynasty", "xxvile"], [], []
    for i in range(600):
        words, toxic = prose(rng, 60).split(), i % 5 == 0
        for _ in range(3 * toxic):
            words[rng.randrange(60)] = rng.choice(rude)
        rows.append((i, " ".join(words), "s"))
        labels.append((i, int(toxic)))
    rows += [(900, None, "s"), (901, "", "s"), (902, "fine\nİ zzrude yynasty, ok " + "word " * 30_000, "s")]
    docs, truth = table(spark, rows), spark.createDataFrame(labels + [(900, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, truth.where("doc_id % 3 > 0 or toxic is null"))
    got = {r["doc_id"]: r for r in score_toxicity(docs, model).collect()}
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got.values())
    held = [i for i in range(600) if i % 3 == 0]
    assert sum(got[i]["predicted"] == labels[i][1] for i in held) >= 0.97 * len(held)
    assert got[900]["predicted"] == got[901]["predicted"] == 0
    assert [rows[-1][1][a:b] for a, b in got[902]["spans"]] == ["zzrude", "yynasty"] or [
        rows[-1][1][a:b] for a, b in got[902]["spans"]] == ["zzrude yynasty"]
    clean = keep_clean(docs, model)
    assert clean.columns == docs.columns and 902 not in [r["doc_id"] for r in clean.collect()]
    empty = fit_toxicity(docs, truth.limit(0))
    assert score_toxicity(docs, empty).where("predicted = 1").count() == 0


def test_pipeline_stages_tell_rows_of_one_id_apart(spark, scratch):
    rng = random.Random(11)
    leak, *texts = [prose(rng, 40) for _ in range(5)]
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    def after(stage, rows):
        folder = f"{scratch}/{stage.__name__}"
        table(spark, rows).withColumn("_row", F.lit("own")).write.parquet(folder)
        left = stage(spark, spark.read.parquet(folder), scratch).collect()
        assert {r["_row"] for r in left} == {"own"}
        return Counter(r["text"] for r in left)

    rows = [(None, texts[0], "s"), (None, texts[1], "s"), (1, texts[2], "s"), (1, texts[2], "s"), (1, texts[3], "s")]
    assert after(corpus_pipeline.drop_near_duplicates, rows) == Counter(texts)
    assert after(corpus_pipeline.drop_benchmark_leaks, [*rows, (None, leak, "s"), (1, leak, "s")]) == Counter(
        text for _, text, _ in rows)
    # Five rows of one size share 1.5 times their words: seven or eight copies, at most two of each row.
    mixed = after(corpus_pipeline.mix, rows)
    assert mixed.total() in (7, 8) and all(mixed[t] <= 2 * n for t, n in Counter(r[1] for r in rows).items())
    assert set(mixed) == set(texts)
