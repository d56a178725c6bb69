"""The tree of turn sequences that conversations share from their start.

Training on conversations that begin alike can compute the shared turns once. Each
distinct sequence of first turns is a node; the tree tells how many conversations
share it and how many words that saves.

Conversations are sorted by their sequences of turn digests and cut into shards,
blocks of neighbours of a bounded size. A shard's tree is written as balanced
parentheses. The place where a node closes delimits its subtree, pairs that open and
close at once are leaves, and differences of running sums give a subtree's totals.
Only the nodes on a shard's first and last sequence, its spines, can go on in other
shards. They take what hangs from them along and are merged as sequences of
a smaller tree in the same way, until a single shard is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.balanced_tree import BalancedTree
from tallyspark.operators.storage import stored

DIGEST_BYTES = 16
#: A shard holds at least this many turns, and at least this many sequences so that each pass leaves fewer.
SHARD_TURNS = 1 << 14
SHARD_SEQUENCES = 16

#: What a sequence carries for each of its nodes: words of the turn, then what is known to end at
#: the node or to hang from it: conversations, smallest id, children, leaves and saved words.
WORDS, MEMBERS, LEAST, CHILDREN, LEAVES, SAVED = range(6)
NO_ID = np.iinfo(np.int64).max

NODE = "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
#: Rows are finished nodes, spines (path, carried) or the ids that end at a node of a spine (first_id, ids).
SHARD_ROWS = f"kind string, {NODE}, ends_sha256 string, key binary, parent_key binary, path binary, " \
             "carried binary, first_id long, ids string"
ARROW = pa.schema([("kind", pa.string()), *((name.split()[0], pa.int64()) for name in NODE.split(", ")),
                   ("ends_sha256", pa.string()), ("key", pa.binary()), ("parent_key", pa.binary()),
                   ("path", pa.binary()), ("carried", pa.binary()), ("first_id", pa.int64()), ("ids", pa.string())])

WORD = r"[^\x20\x09-\x0D]+"


def gather_turns(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per ``conv_id`` (and further ``keys``) with its ``turns`` as an array of role and text.

    Turns are ordered by ``turn``, null first, then by role and text.
    """
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    return rows.groupBy(*keys, "conv_id").agg(
        F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _shared(a: bytes, b: bytes) -> int:
    """How many turns two sequences share from their start."""
    n = min(len(a), len(b))
    differs = np.frombuffer(a[:n], np.uint64) != np.frombuffer(b[:n], np.uint64)
    return (int(differs.argmax()) if differs.any() else len(differs)) * 8 // DIGEST_BYTES


def _least_of_ranges(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each place, the least of so many ``values`` from there on."""
    least = values.copy()
    power = np.frexp(sizes)[1] - 1
    for k in range(int(power.max()) + 1):
        at = np.flatnonzero(power == k)
        least[at] = np.minimum(values[at], values[at + sizes[at] - (1 << k)])
        values = np.minimum(values[:-(1 << k)], values[1 << k:])
    return least


def _keys(path: bytes) -> list[bytes]:
    """The key of every node on a sequence, from the root on."""
    digest = hashlib.blake2b(digest_size=DIGEST_BYTES)
    keys = [digest.digest()]
    for at in range(0, len(path), DIGEST_BYTES):
        digest.update(path[at:at + DIGEST_BYTES])
        keys.append(digest.digest())
    return keys


def _joined(ids: list[int]) -> str:
    return ",".join(map(str, ids))


def shard_tree(paths: list[bytes], carried: list[np.ndarray], ids: list[int] | None, whole: bool) -> pa.RecordBatch:
    """The nodes that end within a shard of sorted sequences, and its spines.

    ``ids`` are those of the conversations, or None if the sequences are spines.
    With ``whole`` nothing goes on elsewhere and every node is finished.
    """
    depths, parents, tops, known = [], [], [], []
    on_path = np.zeros(0, np.int64)
    n = shared = 0
    for place, path in enumerate(paths):
        depth = len(path) // DIGEST_BYTES
        shared = _shared(paths[place - 1], path) if place else -1
        new = np.arange(n, n + depth - shared)
        parents.append(np.concatenate((on_path[shared:shared + 1] if place else [-1], new[:-1]))[:len(new)])
        on_path = np.concatenate((on_path[:shared + 1], new))
        depths.append(np.arange(shared + 1, depth + 1))
        tops.append(on_path)
        known.append(carried[place])
        n += len(new)
    depth, parent = np.concatenate(depths), np.concatenate(parents).astype(np.int64)
    node, known = np.concatenate(tops), np.concatenate(known)
    own = np.zeros((n, 6), np.int64)
    own[:, LEAST] = NO_ID
    own[node, WORDS] = known[:, WORDS]
    np.minimum.at(own[:, LEAST], node, known[:, LEAST])
    for column in (MEMBERS, CHILDREN, LEAVES, SAVED):
        np.add.at(own[:, column], node, known[:, column])

    spines = [] if whole else [0] if paths[0] == paths[-1] else [0, -1]
    is_open = np.zeros(n, bool)
    for spine in spines:
        is_open[tops[spine]] = True

    tree = BalancedTree(depth)
    closes = tree.find_closes()
    sizes = (closes - tree.opens + 1) // 2
    ranks = tree.leaf_ranks()

    def totals(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(values)))
        return sums[np.arange(n) + sizes] - sums[:n]

    children = own[:, CHILDREN] + np.bincount(parent[1:], minlength=n)
    members, least = totals(own[:, MEMBERS]), _least_of_ranges(own[:, LEAST], sizes)
    # A pair is no leaf if children hang from it or may follow in another shard.
    no_leaf = (sizes == 1) & ((own[:, CHILDREN] > 0) | is_open)
    leaves = ranks[closes] - ranks[tree.opens] + totals(own[:, LEAVES] - no_leaf)
    saved = totals(own[:, SAVED] + np.where(is_open, 0, (members - 1) * own[:, WORDS]))

    keys = {}
    for spine in range(len(paths)) if ids is None else spines:
        keys.update(zip(tops[spine].tolist(), _keys(paths[spine])))

    ends: dict[int, list[int]] = {}
    for place, conv_id in enumerate(ids or []):
        ends.setdefault(int(tops[place][-1]), []).append(conv_id)
    done = np.flatnonzero(~is_open)
    above = parent[done]
    inside = (above >= 0) & ~is_open[above]
    nothing = [None] * len(done)
    rows = [pa.array(["node"] * len(done), pa.string()), depth[done], least[done],
            pa.array(least[above], mask=~inside), members[done], children[done], leaves[done], saved[done],
            pa.array(nothing if ids is None else
                     [hashlib.sha256(_joined(ends.get(v, [])).encode()).hexdigest() for v in done.tolist()], pa.string()),
            pa.array(nothing if ids is not None else [keys[v] for v in done.tolist()], pa.binary()),
            pa.array([None if i or v < 0 else keys[v] for i, v in zip(inside.tolist(), above.tolist())], pa.binary()),
            *(pa.nulls(len(done), field.type) for field in list(ARROW)[11:])]
    batches = [pa.RecordBatch.from_arrays([r if isinstance(r, pa.Array) else pa.array(r) for r in rows], schema=ARROW)]

    # What hangs from an open node, without what its open children hold.
    hanging = np.stack([own[:, WORDS], members, least, children, leaves, saved], axis=1)
    inner = np.flatnonzero(is_open & (parent >= 0))
    for column, values in ((MEMBERS, members), (CHILDREN, np.ones(n, np.int64)), (LEAVES, leaves), (SAVED, saved)):
        np.subtract.at(hanging[:, column], parent[inner], values[inner])
    others = []
    for spine in spines:
        others.append({"kind": "spine", "path": paths[spine], "carried": hanging[tops[spine]].tobytes()})
        hanging[np.ix_(tops[spine], [MEMBERS, CHILDREN, LEAVES, SAVED])] = 0  # shared nodes hand it over once
    others += [{"kind": "ends", "key": keys[v], "first_id": found[0], "ids": _joined(found)}
               for v, found in ends.items() if is_open[v]]
    return pa.Table.from_batches([*batches, pa.RecordBatch.from_pylist(others, schema=ARROW)]).combine_chunks()


def _sharded(whole: bool, of_spines: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def carried(words: list[int], conv_id: int) -> np.ndarray:
        start = np.zeros((len(words) + 1, 6), np.int64)
        start[1:, WORDS] = words
        start[:, LEAST] = NO_ID
        start[-1, [MEMBERS, LEAST]] = 1, conv_id
        return start

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, known, ids, turns = [], [], [], 0

        def finish() -> Iterator[pa.RecordBatch]:
            yield from shard_tree(paths, known, None if of_spines else ids, whole).to_batches()

        for batch in batches:
            for path, words, conv_id, carry in zip(*(batch.column(c).to_pylist()
                                                     for c in ("path", "words", "conv_id", "carried"))):
                paths.append(path)
                ids.append(conv_id)
                known.append(np.frombuffer(carry, np.int64).reshape(-1, 6) if of_spines else carried(words, conv_id))
                turns += len(known[-1])
                if turns >= SHARD_TURNS and len(paths) >= SHARD_SEQUENCES and not whole:
                    yield from finish()
                    paths, known, ids, turns = [], [], [], 0
        if paths:
            yield from finish()

    return run


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes the ids that end at each key. They come in order and go through piece by piece."""
    key, digest = None, None
    for batch in batches:
        found = []
        for next_key, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if next_key == key:
                digest.update(b",")
            else:
                if key is not None:
                    found.append({"key": key, "ends": digest.hexdigest()})
                key, digest = next_key, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pylist(found, schema=pa.schema([("key", pa.binary()), ("ends", pa.string())]))
    if key is not None:
        yield pa.RecordBatch.from_pylist([{"key": key, "ends": digest.hexdigest()}])


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one on.

    ``conversations`` has one row per ``conv_id`` with its ``turns`` in order, an array
    of structs of ``role`` and ``text`` (see :func:`gather_turns`). Returns per node:

    - ``conv_id``: the smallest id of the conversations that start with it
    - ``depth``: its number of turns
    - ``parent_conv_id``: its parent's ``conv_id``, null for the root
    - ``n_convs``, ``n_children``: how many conversations and nodes follow from it
    - ``n_leaves``: nodes without children in its subtree, itself included
    - ``saved_tokens``: words of last turns in its subtree that needn't be computed again
    - ``ends_sha256``: digest of the comma-joined ids of conversations that end with it

    Null roles, texts and turns count as empty; conversations without turns belong to the
    root. Rows without an id are left out, and without any row there is no node.
    Other columns are ignored. A conversation's digests, not its texts, are held in one task.
    """
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    digests = F.transform(turns, lambda t: F.md5(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t))))
    sequences = stored(conversations.where("conv_id is not null").select(
        F.unhex(F.array_join(digests, "")).alias("path"),
        F.transform(turns, lambda t: F.regexp_count(text(t), F.lit(WORD))).alias("words"),
        "conv_id", F.lit(None).cast("binary").alias("carried")), "turn-sequences")
    passes = []
    while True:
        n_sequences, n_turns = sequences.agg(
            F.count("*"), F.coalesce(F.sum(F.octet_length("path") / DIGEST_BYTES), F.lit(0))).first()
        whole = n_turns <= SHARD_TURNS or n_sequences <= SHARD_SEQUENCES
        # Spines are fewer than the sequences before, so they need fewer tasks.
        tasks = [max(1, n_sequences // (4 * SHARD_SEQUENCES))] if passes else []
        dealt = sequences.coalesce(1) if whole else sequences.repartitionByRange(*tasks, "path", "conv_id")
        passes.append(stored(dealt.sortWithinPartitions("path", "conv_id").mapInArrow(
            _sharded(whole, of_spines=bool(passes)), SHARD_ROWS), "shard-trees"))
        if whole:
            break
        sequences = passes[-1].where("kind = 'spine'").select(
            "path", F.lit(None).cast("array<int>").alias("words"), F.lit(None).cast("long").alias("conv_id"), "carried")
    nodes = passes[0].where("kind = 'node'")
    for later in passes[1:]:
        nodes = nodes.unionByName(later.where("kind = 'node'"))
    if len(passes) > 1:
        ends = (passes[0].where("kind = 'ends'").select("key", "first_id", "ids").repartition("key")
                .sortWithinPartitions("key", "first_id").mapInArrow(_digested, "key binary, ends string"))
        merged = nodes.where("key is not null")
        nodes = (nodes.join(ends, "key", "left")
                 .join(merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent")),
                       "parent_key", "left")
                 .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "parent"))
                 .withColumn("ends_sha256", F.coalesce("ends_sha256", "ends", F.sha2(F.lit(""), 256))))
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                        "saved_tokens", "ends_sha256")
