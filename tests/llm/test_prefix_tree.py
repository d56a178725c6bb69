"""The tree of shared turns against a plain dictionary of all prefixes."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import prefix_tree as trees
from tallyspark.llm.balanced_tree import BalancedTree


def plain_tree(conversations):
    members, ends = {}, {}
    for conv_id, turns in conversations:
        path = tuple((role or "", text or "") for role, text in turns)
        ends.setdefault(path, []).append(conv_id)
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [p for p in members if p[:len(node)] == node]
        parents = {p[:-1] for p in below if p}
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                     sum(len(p) == len(node) + 1 for p in below), sum(p not in parents for p in below),
                     sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p),
                     hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up_conversations():
    rng = random.Random(6)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["", "a", "b c", "d e f", None]))
    starts = [[turn() for _ in range(rng.randrange(6))] for _ in range(8)]
    rows = [(rng.randrange(-50, 2**62), rng.choice(starts) + [turn() for _ in range(rng.randrange(4))])
            for _ in range(150)]
    return rows + [(i, starts[0]) for i in range(1000, 1100)] + [(7, []), (8, [("user", "x y")] * 300)]


@pytest.mark.parametrize("shard_turns", [1 << 14, 200, 1])
def test_nodes_match_a_dictionary(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(trees, "SHARD_TURNS", shard_turns)
    rows = made_up_conversations()
    table = (spark.createDataFrame([*rows, (None, rows[0][1])], "conv_id long, turns array<struct<role:string,text:string>>")
             .withColumn("path", F.lit("x")).withColumn("key", F.lit("x")))
    assert sorted(map(tuple, trees.prefix_tree(table).collect()), key=str) == plain_tree(rows)
    assert trees.prefix_tree(table.limit(0)).count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, "user", "a"), (1, 0, None, "b"), (2, 0, "user", None), (1, 2, "user", "b")]
    got = trees.gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in got.collect()} == {
        1: [("user", "a"), (None, "b"), ("user", "b"), ("user", "c")], 2: [("user", None)]}


@pytest.mark.parametrize("step", [-3, 0, 1])
def test_subtrees_of_balanced_parentheses(step):
    rng = random.Random(step)
    depths = [0]
    for _ in range(3000):
        depths.append(max(1, depths[-1] + rng.randint(min(step, 1), 1)))
    tree = BalancedTree(np.array(depths))
    ends = [next((j for j in range(i + 1, len(depths)) if depths[j] <= d), len(depths)) for i, d in enumerate(depths)]
    assert tree.sizes().tolist() == [end - i for i, end in enumerate(ends)]
