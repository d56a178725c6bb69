"""A tree as balanced parentheses, with the searches that delimit its subtrees."""

from __future__ import annotations

import numpy as np

#: Places that a block of the excess index covers, and blocks that one of the next level covers.
BLOCK = 32


class BalancedTree:
    """The ordered tree whose nodes, parents before children, have the given depths.

    Each node opens a parenthesis before its subtree and closes it after. The excess
    of a place is the number of parentheses open there. Blocks hold the least excess of
    their places, and blocks of blocks theirs, up to a single one.
    """

    def __init__(self, depths: np.ndarray):
        n = len(depths)
        closed = np.append(depths[:-1] - depths[1:] + 1, depths[-1] + 1)  # after each node, before the next
        self.opens = np.arange(n) + np.cumsum(closed) - closed
        self.steps = np.full(2 * n, -1, np.int64)
        self.steps[self.opens] = 1
        self.levels = [np.cumsum(self.steps)]
        while len(self.levels[-1]) > 1:
            last = self.levels[-1]
            padded = np.full(-(-len(last) // BLOCK) * BLOCK, np.iinfo(np.int64).max)
            padded[:len(last)] = last
            self.levels.append(padded.reshape(-1, BLOCK).min(axis=1))

    def find_closes(self) -> np.ndarray:
        """For each node, the place of its closing parenthesis: the next whose excess is below its own."""
        goal = self.levels[0][self.opens] - 1
        at = self.opens + 1
        level = np.zeros(len(at), np.int64)
        found = np.zeros(len(at), bool)
        for up, excess in enumerate(self.levels):  # to the first block that goes deep enough
            waiting = np.flatnonzero(~found)
            for _ in range(BLOCK):
                inside = at[waiting] < len(excess)
                waiting = waiting[inside]
                hit = excess[at[waiting]] <= goal[waiting]
                found[waiting[hit]] = True
                level[waiting[hit]] = up
                waiting = waiting[~hit]
                at[waiting] += 1
                waiting = waiting[at[waiting] % BLOCK != 0]
                if not len(waiting):
                    break
            at[~found] = -(-at[~found] // BLOCK)
        for down in range(len(self.levels) - 1, 0, -1):  # and to the place within it
            waiting = np.flatnonzero(level >= down)
            at[waiting] *= BLOCK
            while len(waiting):
                waiting = waiting[self.levels[down - 1][at[waiting]] > goal[waiting]]
                at[waiting] += 1
        return at

    def sizes(self) -> np.ndarray:
        """Nodes in each subtree, its top included."""
        return (self.find_closes() - self.opens + 1) // 2

    def leaf_ranks(self) -> np.ndarray:
        """Before each place, how many parentheses have opened and closed at once."""
        pairs = (self.steps[:-1] == 1) & (self.steps[1:] == -1)
        return np.concatenate(([0], np.cumsum(pairs), [pairs.sum()]))
