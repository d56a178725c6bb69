"""Word shingles of texts as hash sets."""

from __future__ import annotations

import re

import numpy as np

WORDS = re.compile(r"\w+")
SHINGLE_WORDS = 5

#: Odd multipliers, one for each place in a shingle.
PLACES = np.random.default_rng(11).integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Texts are hashed in pieces of about this many characters, each of which ends where a word does.
PIECE_CHARS = 1 << 16
PIECES = re.compile(rf".{{1,{PIECE_CHARS}}}\w*", re.DOTALL)
#: Whether ``\w`` matches each code point.
IN_WORD = np.fromiter((chr(code).isalnum() or chr(code) == "_" for code in range(0x110000)), bool)
#: An odd number and its inverse modulo 2**64.
BASE = 0x5851F42D4C957F2D
INVERSE = pow(BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, base, np.uint64))


POWERS, INVERSES = _powers(BASE, 2 * PIECE_CHARS), _powers(INVERSE, 2 * PIECE_CHARS)


def _mixed(values: np.ndarray) -> np.ndarray:
    values ^= values >> np.uint64(31)
    values *= np.uint64(0x9E3779B97F4A7C15)
    return values


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word of ``text``, in order; equal words have equal hashes.

    A word's hash is a polynomial in its characters. Differences of running sums
    over the whole text, divided by the power at the word's start, give all at once.
    """
    found = [np.zeros(0, np.uint64)]
    for piece in PIECES.findall(text):
        codes = np.frombuffer(f" {piece} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        powers, inverses = (POWERS, INVERSES) if len(codes) <= len(POWERS) else (
            _powers(BASE, len(codes)), _powers(INVERSE, len(codes)))
        inside = IN_WORD[codes]
        edges = np.flatnonzero(inside[1:] != inside[:-1])  # the places before a word and at its end
        before, last = edges[::2], edges[1::2]
        sums = np.add.accumulate(codes.astype(np.uint64) * powers[:len(codes)])
        found.append(_mixed((sums[last] - sums[before]) * inverses[before]))
    return np.concatenate(found)


def shingle_hashes(text: str) -> np.ndarray:
    """The distinct shingles of a text's lower-case words, as sorted 64-bit hashes.

    A text of one to four words has one shingle of all its words; one without words has none.
    """
    hashes = word_hashes(text.lower())
    n = max(len(hashes) - SHINGLE_WORDS + 1, 1 if len(hashes) else 0)
    total = np.zeros(n, np.uint64)
    for place in range(min(SHINGLE_WORDS, len(hashes))):
        total += hashes[place:place + n] * PLACES[place]
    total = _mixed(total)
    total.sort()
    first = np.ones(n, bool)
    np.not_equal(total[1:], total[:-1], out=first[1:])
    return total[first]
