"""Order the suffixes of a block of text with a difference cover.

Positions that leave remainder 1 or 2 modulo 3 are the cover sample: from any two positions, a step
of 0, 1 or 2 leads both into it. The sample is ranked first. Then any two suffixes compare by at most
two bytes and a rank, however long the text they share, so long ties cost no more than short ones.
"""

from __future__ import annotations

import numpy as np

# Bytes after which two suffixes count as equal; at least the length of a string to be found.
DEPTH = 54
# Up to this many bytes, ranks fit in 21 bits and three of them make one sort key, else two do.
MAX_BLOCK = 3 << 20


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """A view of the eight bytes from each position on as one number."""
    return np.ndarray((len(text) - 7,), np.uint64, text, strides=(1,))


def ranks_of(keys: np.ndarray) -> np.ndarray:
    """The rank of each key; equal keys share one. Ranks start at 1."""
    order = np.argsort(keys)
    ordered = keys[order]
    step = np.ones(len(keys), np.uint64)
    step[1:] = ordered[1:] != ordered[:-1]
    out = np.empty(len(keys), np.uint64)
    out[order] = np.cumsum(step)
    return out


def cover_ranks(text: np.ndarray) -> np.ndarray:
    """Ranks of the cover sample by the ``DEPTH`` bytes from each position on; 0 elsewhere.

    The last 64 bytes of ``text`` are zero and not ranked.
    """
    sample = np.arange(len(text) - 64)
    sample = sample[sample % 3 != 0]
    key = eight_bytes(text)[sample].byteswap() >> np.uint64(16)
    rank = np.zeros(len(text), np.uint64)
    rank[sample] = ranks_of(key)
    after = lambda step: rank[np.minimum(sample + step, len(text) - 1)]
    reach = 6
    while reach < DEPTH:
        if len(text) <= MAX_BLOCK:
            key = rank[sample] << np.uint64(42) | after(reach) << np.uint64(21) | after(2 * reach)
            reach *= 3
        else:
            key = rank[sample] << np.uint64(32) | after(reach)
            reach *= 2
        rank[sample] = ranks_of(key)
    return rank


def suffix_order(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``starts`` in the order of the suffixes that begin there, compared over ``DEPTH`` bytes."""
    rank = cover_ranks(text)
    byte = text.astype(np.uint64) << np.uint64(32)
    other = starts[starts % 3 == 0]
    covered = starts[starts % 3 != 0]
    covered = covered[np.argsort(rank[covered])]
    near = byte[other] | rank[other + 1]
    turn = np.argsort(near)
    other, near = other[turn], near[turn]
    # A position of remainder 1 meets one of remainder 0 in the sample after one step, 2 after two.
    one, two = covered[covered % 3 == 1], covered[covered % 3 == 2]
    before = np.searchsorted(byte[one] | rank[one + 1], near)
    far = lambda at: byte[at] << np.uint64(8) | byte[at + 1] | rank[at + 2]
    before += np.searchsorted(far(two), far(other))
    return np.insert(covered, before, other)


def equal_to_next(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix but the last starts with the same ``length`` bytes as the next one."""
    word = eight_bytes(text)
    same = np.ones(max(len(order) - 1, 0), bool)
    for k in [*range(0, length - 8, 8), length - 8]:
        here = word[order + k]
        same &= here[1:] == here[:-1]
    return same
