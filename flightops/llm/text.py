"""Words and hashes of whole Arrow text columns at numpy speed.

A *word* is a maximal run of bytes other than the six ASCII white-space characters. Texts are
handled in pieces of about ``PIECE_BYTES``, so memory does not grow with the size of an Arrow
batch; a text longer than a piece is a piece of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
PIECE_ROWS = 512

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    tables = []
    for b in (_BASE, inverse):
        steps = np.full(size, b, np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    return tables[0], tables[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the hash base, and of its inverse."""
    return _power_table(max(2 * PIECE_BYTES, 1 << int(n).bit_length()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over all output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each row begins; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()) if not pa.types.is_large_binary(texts.type) else texts
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(texts: pa.Array, size: int = PIECE_BYTES, rows: int = PIECE_ROWS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes and row bounds of runs of whole rows, each about ``size`` bytes long."""
    data, offsets = utf8(texts)
    at = 0
    while at < len(offsets) - 1:
        to = int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1
        to = min(max(to, at + 1), at + rows, len(offsets) - 1)
        yield data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte spans given in the order of their starts, with memory for a piece at a time."""
    found = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = int(np.searchsorted(starts, base + PIECE_BYTES))
        a, b = starts[at:to] - base, ends[at:to] - base
        part = data[base : base + b.max()]
        power, inverse = powers(len(part) + 1)
        prefix = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * power[: len(part)], out=prefix[1:])
        found[at:to] = mix((prefix[b] - prefix[a]) * inverse[a])
        at = to
    return found


@dataclass
class Words:
    """The words of some texts. Row ``i`` has words ``rows[i]`` to ``rows[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    prefix: np.ndarray

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte spans; equal bytes have equal hashes wherever they stand."""
        _, inverse = powers(len(self.prefix))
        return mix((self.prefix[ends] - self.prefix[starts]) * inverse[starts])

    def hashes(self) -> np.ndarray:
        return self.hash_spans(self.starts, self.ends)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of bytes marked ``inside`` start and end; none goes on into the next row."""
    solid = np.zeros(len(inside) + 2, bool)
    solid[1:-1] = inside
    begins = solid[1:-1] & ~solid[:-2]
    stops = solid[1:-1] & ~solid[2:]
    inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(inside))]
    begins[inner] = solid[inner + 1]
    stops[inner - 1] = solid[inner]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> Words:
    """Find the words of rows of bytes. ``lower`` turns A-Z into a-z first, and nothing else."""
    if lower:
        data = LOWER[data]
    starts, ends = runs(~SPACE[data], offsets)
    power, _ = powers(len(data) + 1)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=prefix[1:])
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), prefix)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive word hashes (empty if there are fewer)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + n]
    return mix(total)
