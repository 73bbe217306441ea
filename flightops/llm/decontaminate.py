"""Find benchmark passages in documents, also where some words were changed.

A spaced seed is a window of words of which a fixed mask ignores some, so it still matches when the
ignored words differ. Documents are searched for the seeds of all benchmark passages; around each hit
the document is held against the passage word by word. Passages shorter than such an overlap are
found by a hash of all their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.llm.text import mix, pieces, shingles, words

# 1: the word counts, 0: it is ignored. Any 13 words of which two changed still match one seed.
MASKS = ("1110111", "111010011")
# Words that must line up for an overlap, and how many of them must be equal.
WINDOW = 13
SHARE = 0.8
# Benchmark words held in memory at a time; a larger benchmark is searched for in several passes.
BLOCK_WORDS = 1_000_000
_SLOTS = 22


def seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """The seed that begins at each word, for one mask."""
    n = len(hashes) - len(mask) + 1
    if n <= 0:
        return hashes[:0]
    total = np.full(n, len(mask), np.uint64)
    for k, use in enumerate(mask):
        if use == "1":
            total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + n]
    return mix(total)


class Passages:
    """The words of benchmark passages, with an index of their seeds for each mask.

    Passages of fewer than ``WINDOW`` words are indexed as a whole, by their length.
    """

    def __init__(self, items: list[int], texts: list[str]):
        found = [words(*part) for part in pieces(pa.array(texts, pa.string()))]
        self.words = [h for w in found for h in np.split(w.hashes(), w.rows[1:-1])]
        self.items = items
        self.index = []
        for mask in MASKS:
            own = [seeds(w, mask) if len(w) >= WINDOW else w[:0] for w in self.words]
            every = np.concatenate([np.zeros(0, np.uint64), *own])
            place = np.repeat(np.arange(len(own)), [len(s) for s in own])
            step = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(s)) for s in own)])
            order = np.argsort(every, kind="stable")
            slots = np.zeros(1 << _SLOTS, bool)
            slots[(every >> np.uint64(64 - _SLOTS)).astype(np.int64)] = True
            self.index.append((every[order], place[order], step[order], slots))
        self.short = {}
        for size in {len(w) for w in self.words if 0 < len(w) < WINDOW}:
            place = np.array([k for k, w in enumerate(self.words) if len(w) == size])
            every = np.concatenate([shingles(self.words[k], size) for k in place])
            order = np.argsort(every, kind="stable")
            self.short[size] = every[order], place[order]

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Distinct pairs of a passage and the word at which it would begin in the text."""
        found = [np.zeros((0, 2), np.int64)]
        for mask, (every, place, step, slots) in zip(MASKS, self.index):
            own = seeds(hashes, mask)
            at = np.flatnonzero(slots[(own >> np.uint64(64 - _SLOTS)).astype(np.int64)])
            low, high = (np.searchsorted(every, own[at], side) for side in ("left", "right"))
            count = high - low
            which = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            found.append(np.stack([place[which], np.repeat(at, count) - step[which]], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def copies(self, hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Distinct pairs of a row and a short passage that stands in it word for word."""
        found = [np.zeros((0, 2), np.int64)]
        for size, (every, place) in self.short.items():
            own = shingles(hashes, size)
            low, high = (np.searchsorted(every, own, side) for side in ("left", "right"))
            at = np.flatnonzero(high > low)
            row = np.searchsorted(rows, at, "right") - 1
            inside = at + size <= rows[row + 1]
            at, row = at[inside], row[inside]
            count = (high - low)[at]
            which = np.repeat(low[at] - np.cumsum(count) + count, count) + np.arange(count.sum())
            found.append(np.stack([np.repeat(row, count), place[which]], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def overlap(self, text: np.ndarray, passage: int, begin: int) -> int:
        """Equal words with the passage laid on the text at ``begin``.

        0 unless, of some ``WINDOW`` words in a row, at least ``SHARE`` are equal.
        """
        own = self.words[passage]
        a, b, size = max(begin, 0), min(begin + len(own), len(text)), WINDOW
        if b - a < size:
            return 0
        same = np.concatenate([[0], np.cumsum(text[a:b] == own[a - begin : b - begin])])
        return int(same[-1]) if (same[size:] - same[:-size]).max() >= SHARE * size else 0

    def search(self, texts: pa.Array) -> pa.Array:
        """For each text, the passages it overlaps with and how many words are equal."""
        made = []
        for part in pieces(texts):
            w = words(*part)
            hashes = w.hashes()
            best: list[dict[int, int]] = [{} for _ in range(len(w.rows) - 1)]
            for passage, begin in self.hits(hashes):
                first = begin + np.arange(0, len(self.words[passage]), max(len(self.words[passage]) - 1, 1))
                rows = np.searchsorted(w.rows, np.clip(first, 0, len(hashes) - 1), "right") - 1
                for row in range(int(rows.min()), int(rows.max()) + 1):
                    a, b = w.rows[row], w.rows[row + 1]
                    if n := self.overlap(hashes[a:b], passage, begin - a):
                        item = self.items[passage]
                        best[row][item] = max(n, best[row].get(item, 0))
            for row, passage in self.copies(hashes, w.rows):
                item = self.items[passage]
                best[row][item] = max(len(self.words[passage]), best[row].get(item, 0))
            made += [[{"item_id": i, "words": n} for i, n in sorted(found.items())] for found in best]
        return pa.array(made, pa.list_(pa.struct([("item_id", pa.int64()), ("words", pa.int64())])))


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``overlaps`` to every row: the benchmark passages its ``text`` holds, with equal words.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of characters other than ASCII white
    space, A-Z in lower case. An overlap is 13 words in a row of which at least four fifths are equal in
    place. A passage of fewer than 13 words overlaps where all its words stand in a row, even if it is
    a single word. Passages without words are left out; a null ``text`` overlaps with nothing. The
    benchmark is read in blocks of bounded size, each held against all documents.
    """
    counted = benchmark.select(
        F.col("item_id").cast("bigint"), "text", F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("n")
    )
    counted = counted.where(F.col("n") > 0).distinct()
    total = counted.agg(F.sum("n")).first()[0] or 0
    blocks = -(-total // BLOCK_WORDS)
    found = [F.array().cast("array<struct<item_id:bigint,words:bigint>>")]
    for k in range(blocks):
        own = counted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        own.sort(key=lambda r: (r["item_id"] is None, r["item_id"] or 0, r["text"]))
        passages = docs.sparkSession.sparkContext.broadcast(Passages([r["item_id"] for r in own], [r["text"] for r in own]))
        search = F.arrow_udf(lambda t, p=passages: p.value.search(t), "array<struct<item_id:bigint,words:bigint>>")
        found.append(search("text"))
    return docs.withColumn("overlaps", F.concat(*found))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Only the rows of ``docs`` that hold no benchmark passage, with the columns they had."""
    packed = docs.select(F.struct("*").alias("doc"), "text")
    return find_passages(packed, benchmark).where(F.size("overlaps") == 0).select("doc.*")
