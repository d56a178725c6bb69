"""An adaptive range coder for token ids, in independent, checksummed blocks.

Three predictors drive the coder. Order 2 and order 1 each name the id that last
followed the same two ids or the same one; order 0 is the distribution of the
ids seen so far. Their predictions are mixed: each gets the share of the code
space that it earned where the predictors stood as they do now. Decoding repeats
the same steps, so nothing but the codes is stored.

A block starts from an empty model. Its ids are split into lanes that are coded
side by side, one id of each lane at a time, which lets numpy do the work. Each
lane's codes are one number (range asymmetric numeral system): coding goes from
the last id to the first, so that decoding can start with the first.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np

BLOCK_IDS = 1 << 20
LANE_IDS = 256
#: Ids must be below this, half of what the order-0 distribution can tell apart.
MOST_IDS = 1 << 21

HEADER = struct.Struct("<IIIII")  # ids, lanes, order-0 size, code words, crc32 of the ids

#: Bits of the code space, of the predictors' shares in it, and of the order-0 distribution.
SPACE_BITS, CHOICE_BITS, ID_BITS = 31, 16, 22
SHARE_BITS = SPACE_BITS - CHOICE_BITS
WORD = 32
CONTEXTS = 1 << 18
#: The mixing shares and the order-0 distribution are updated after so many ids, or a quarter of those seen.
UPDATE_IDS = 1 << 15
#: Places of the order-0 distribution, as a power of 2, that share an entry in the table for finding ids.
NEAR_BITS = 5
#: What is added to the predictors' state if order 2 was right, or order 1 alone.
HIT2, HIT1 = np.int32(32), np.int32(64)


class _Model:
    """What encoder and decoder both know before each step."""

    def __init__(self, n_ids: int, n_lanes: int):
        self.last1 = np.zeros(n_lanes, np.int64)
        self.last2 = np.zeros(n_lanes, np.int64)
        # A context's predicted id times 4, plus how often in a row it was right (at most 3).
        self.order1 = np.zeros(max(n_ids, 1), np.int32)
        self.order2 = np.zeros(CONTEXTS, np.int32)
        self.counts = np.zeros(n_ids, np.int64)
        # By state of the predictors: cases, hits of order 2, hits of order 1 alone.
        self.cases = np.zeros((32, 3))
        self.waiting: list = []
        self.n_waiting, self.n_seen = 0, 0
        self._update()

    def _update(self) -> None:
        if self.waiting:
            case, ids = map(np.concatenate, zip(*self.waiting))
            cases = np.bincount(case, minlength=96).reshape(3, 32)
            self.cases += np.stack((cases.sum(0), cases[1], cases[2]), 1)
            self.counts += np.bincount(ids, minlength=len(self.counts))
            self.n_seen += len(ids)
        self.waiting, self.n_waiting = [], 0
        shares = (self.cases[:, 1:] + 0.4) / (self.cases[:, :1] + 2) * 65000
        share2, share1 = shares.T.astype(np.int64) + 1
        self.end2, self.end1 = share2, share2 + share1
        # By state and hit: where the share of the code space starts, and its size.
        self.starts = np.concatenate((self.end1, np.zeros(32, np.int64), self.end2))
        self.sizes = np.concatenate(((1 << CHOICE_BITS) - self.end1, share2, share1))
        spare = (1 << ID_BITS) - len(self.counts)
        sizes = (self.counts * (spare / self.n_seen)).astype(np.int64) + 1 if self.n_seen else np.full(
            len(self.counts), (1 << ID_BITS) // max(len(self.counts), 1))
        self.ends = np.concatenate(([0], np.cumsum(sizes)))
        self.near = None

    def predict(self) -> None:
        """Looks up the predicted ids of order 2 and 1, and the state of both predictors."""
        self.context2 = (self.last2 * 40503 + self.last1 * 9973) & (CONTEXTS - 1)
        two, one = self.order2.take(self.context2), self.order1.take(self.last1)
        self.id2, self.id1 = two >> 2, one >> 2
        self.streak2, self.streak1 = two & 3, one & 3
        self.state = self.streak2 * 4 + self.streak1 + (self.id1 == self.id2) * np.int32(16)

    def place(self, ids: np.ndarray, case: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each id's part of the code space starts, and its size; ``other`` ids were not predicted."""
        start, size = self.starts.take(case), self.sizes.take(case)
        own, share = ids[other], size[other]
        start <<= SHARE_BITS
        size <<= SHARE_BITS
        first = self.ends.take(own) * share >> ID_BITS - SHARE_BITS
        start[other] += first
        size[other] = (self.ends.take(own + 1) * share >> ID_BITS - SHARE_BITS) - first
        return start, size

    def find(self, spots: np.ndarray) -> np.ndarray:
        """The ids at these places of the order-0 distribution."""
        if self.near is None:
            firsts = (self.ends[:-1] + (1 << NEAR_BITS) - 1) >> NEAR_BITS
            self.near = np.cumsum(np.bincount(firsts, minlength=1 << ID_BITS - NEAR_BITS), dtype=np.int32) - 1
        found = self.near.take(spots >> NEAR_BITS)
        later = np.flatnonzero(self.ends.take(found + 1) <= spots)
        found[later] = np.minimum(np.searchsorted(self.ends, spots[later], side="right"), len(self.counts)) - 1
        return found

    def learn(self, ids: np.ndarray, case: np.ndarray) -> None:
        self.waiting.append((case, ids))
        self.n_waiting += len(ids)
        self.order2[self.context2] = ids * 4 + (self.id2 == ids) * np.minimum(self.streak2 + 1, 3)
        self.order1[self.last1] = ids * 4 + (self.id1 == ids) * np.minimum(self.streak1 + 1, 3)
        self.last2, self.last1 = self.last1, ids.astype(np.int64)
        if self.n_waiting >= min(max(UPDATE_IDS, self.n_seen // 4), self.n_seen + 1):
            self._update()


def encode_block(ids: np.ndarray) -> bytes:
    """One block with up to ``BLOCK_IDS`` ids."""
    n_ids = int(ids.max()) + 1 if len(ids) else 0
    if n_ids > MOST_IDS:
        raise ValueError(f"token ids must be below {MOST_IDS}")
    lanes = -(-len(ids) // LANE_IDS)
    steps = np.zeros(lanes * LANE_IDS, np.int32)
    steps[:len(ids)] = ids
    steps = np.ascontiguousarray(steps.reshape(lanes, LANE_IDS).T)
    model = _Model(n_ids, lanes)
    places = []
    for now in steps if lanes else ():
        model.predict()
        case = model.state + np.where(model.id2 == now, HIT2, (model.id1 == now) * HIT1)
        places.append(model.place(now, case, np.flatnonzero(case < HIT2)))
        model.learn(now, case)
    codes = np.full(lanes, 1 << SPACE_BITS)
    words = [np.zeros(0, np.uint32)]
    for start, size in reversed(places):
        full = np.flatnonzero(codes >> WORD >= size)
        moved = codes[full]
        words.append(moved.astype(np.uint32))
        codes[full] = moved >> WORD
        codes += codes // size * ((1 << SPACE_BITS) - size) + start
    moved = np.concatenate(words[::-1])
    return b"".join((HEADER.pack(len(ids), lanes, n_ids, len(moved), zlib.crc32(ids.astype("<u4").tobytes())),
                     codes.astype("<i8").tobytes(), moved.astype("<u4").tobytes()))


def decode_block(content: memoryview) -> tuple[np.ndarray, int]:
    """The ids of the block at the start of ``content``, and the block's length in bytes."""
    n, lanes, n_ids, n_words, checksum = HEADER.unpack_from(content)
    length = HEADER.size + 8 * lanes + 4 * n_words
    if len(content) < length:
        raise ValueError("the block is cut off")
    codes = np.frombuffer(content, "<i8", lanes, HEADER.size).astype(np.int64)
    words = np.frombuffer(content, "<u4", n_words, HEADER.size + 8 * lanes).astype(np.int64)
    read = 0
    model = _Model(n_ids, lanes)
    steps = np.zeros((LANE_IDS, lanes), np.int32)
    for now in steps if lanes else ():
        model.predict()
        spot = codes & ((1 << SPACE_BITS) - 1)
        choice = spot >> SHARE_BITS
        by2, by1 = choice < model.end2.take(model.state), choice < model.end1.take(model.state)
        case = model.state + np.where(by2, HIT2, by1 * HIT1)
        now[:] = np.where(by2, model.id2, model.id1)
        other = np.flatnonzero(~by1)
        own = case[other]
        inside = spot[other] - (model.starts.take(own) << SHARE_BITS)
        now[other] = model.find(((inside + 1 << ID_BITS - SHARE_BITS) - 1) // model.sizes.take(own))
        start, size = model.place(now, case, other)
        codes = (codes >> SPACE_BITS) * size + spot - start
        short = np.flatnonzero(codes < 1 << SPACE_BITS)
        if read + len(short) > n_words:
            raise ValueError("the block is damaged: it has too few code words")
        codes[short] = codes[short] << WORD | words[read:read + len(short)]
        read += len(short)
        model.learn(now, case)
    ids = np.ascontiguousarray(steps.T).reshape(-1)[:n].astype(np.uint32)
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("the block is damaged: its ids don't match their checksum")
    return ids, length


def encode(ids: np.ndarray) -> bytes:
    """All of ``ids``, block after block."""
    return b"".join(encode_block(ids[at:at + BLOCK_IDS]) for at in range(0, len(ids), BLOCK_IDS))


def decode(content: bytes) -> Iterator[np.ndarray]:
    """The ids of each block in ``content``."""
    rest = memoryview(content)
    while len(rest):
        ids, size = decode_block(rest)
        yield ids
        rest = rest[size:]
