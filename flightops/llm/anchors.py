"""Content-defined anchors: any two equal 50-byte strings have an anchor at the same place.

An anchor of a window is the 16-byte string in it with the smallest hash, the first one on a tie.
Consecutive windows mostly share their anchor, so runs of windows travel as one stretch of bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from flightops.llm.text import powers

GRAM = 16
SEGMENT = 1 << 16
_PLACE = np.uint64((1 << 17) - 1)  # holds any place in a segment and the window that runs out of it


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of the 16 bytes from each position on, as far as they are inside ``data``."""
    n = len(data) - GRAM + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    power, inverse = powers(len(data) + 1)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * power[: len(data)], out=prefix[1:])
    hashes = prefix[GRAM:] - prefix[:n]
    hashes *= inverse[:n]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


@dataclass
class Runs:
    """Runs of windows with one anchor: first window, number of windows, row, anchor hash."""

    start: np.ndarray
    count: np.ndarray
    row: np.ndarray
    anchor: np.ndarray


def anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Runs:
    """Cut all windows of ``length`` bytes that lie inside one row into runs that share an anchor."""
    found = []
    for at in range(0, max(len(data) - length + 1, 0), SEGMENT):
        part = data[at : at + SEGMENT + length - 1]
        hashes = gram_hashes(part)
        best = sliding_min((hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64), length - GRAM + 1)
        best = (best & _PLACE).astype(np.int32)
        low, high = np.searchsorted(offsets, [at, at + len(best)], "right")
        first = np.concatenate([[0], np.flatnonzero(best[1:] != best[:-1]) + 1, offsets[low:high] - at])
        first = np.sort(first[first < len(best)])
        row = np.searchsorted(offsets, first + at, "right") - 1
        last = np.minimum(np.append(first[1:], len(best)), offsets[row + 1] - length + 1 - at)
        full = last > first
        first, last, row = first[full], last[full], row[full]
        found.append((first + at, last - first, row, hashes[best[first]]))
    if not found:
        return Runs(*(np.zeros(0, np.int64) for _ in range(3)), np.zeros(0, np.uint64))
    return Runs(*(np.concatenate(x) for x in zip(*found)))
