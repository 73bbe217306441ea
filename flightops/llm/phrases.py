"""Find phrases whose words stand together far more often than their own frequencies suggest.

Documents are dealt into shards. Each task indexes the words of a shard by a Burrows-Wheeler transform
sorted as deep as phrases are long: from the interval of all places where a phrase stands, one step back
gives the intervals of the phrases that are a word longer on the left, and the places kept at the last
level tell which of these may be longer on the right. Counts are then added up over all shards.

A phrase is only as frequent as its parts. So longer phrases are counted in a later pass, and only where
both phrases that are one word shorter may be frequent. That is looked up in a bitmap of fixed size,
which can let a rare phrase through to be counted, but never hides a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightops.llm.corpus import stored
from flightops.llm.text import LOWER, mix, runs, span_hashes, utf8

# Bytes of text in a shard, and rows that a task hands over at a time.
SHARD_BYTES = 8 << 20
BATCH_ROWS = 50_000
# Size of the bitmap of frequent phrases, in bits, and the bits that Spark packs into one row of it.
FILTER_BITS = 1 << 27
ROW_BITS = 32_768
# Parts of a language that are ranked on their own first.
RANKED_PARTS = 64

BREAK = np.zeros(256, bool)
BREAK[[*b".,;:!?", *range(10, 14)]] = True
OUTSIDE = BREAK.copy()
OUTSIDE[[9, 32]] = True


def shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[str]]]:
    """Bytes, row bounds and languages of runs of whole rows, each about ``most`` bytes long."""
    parts, langs, size = [], [], 0
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        own, at = batch.column("lang").to_pylist(), 0
        while at < len(own):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most - size, "right")) - 1)
            parts.append((data[offsets[at] : offsets[to]].copy(), np.diff(offsets[at : to + 1])))
            langs += own[at:to]
            size += len(parts[-1][0])
            at = to
            if size >= most or at < len(own):
                yield joined(parts, langs)
                parts, langs, size = [], [], 0
    if langs:
        yield joined(parts, langs)


def joined(parts: list, langs: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    lengths = np.concatenate([p[1] for p in parts])
    return np.concatenate([p[0] for p in parts]), np.concatenate([[0], np.cumsum(lengths)]), langs


class ShardIndex:
    """The words of a shard in sorted order, and the same for every longer phrase that is asked for."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: list[str]):
        self.data = LOWER[data]
        self.langs = langs
        self.starts, self.ends = runs(~OUTSIDE[self.data], offsets)
        self.row = np.searchsorted(offsets, self.starts, "right") - 1
        salt = {x: int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in set(langs)}
        salts = np.array([salt[x] for x in langs], np.uint64)
        # A word of one language is never the same as one of another.
        self.ids = mix(span_hashes(self.data, self.starts, self.ends) ^ salts[self.row])
        piece = np.searchsorted(np.flatnonzero(BREAK[self.data]), self.starts) + self.row
        self.linked = np.zeros(len(self.ids), bool)  # whether the next word belongs to the same piece
        self.linked[:-1] = piece[1:] == piece[:-1]
        self.order = np.argsort(self.ids, kind="stable")
        self.interval = self.numbered(self.ids[self.order])
        self.word = np.empty(len(self.ids), np.int32)
        self.word[self.order] = self.interval
        self.kept = np.ones(len(self.ids), bool)  # places where the phrases of this length may be frequent

    @staticmethod
    def numbered(*keys: np.ndarray) -> np.ndarray:
        """The number of each place's interval, where a new one begins whenever a key changes."""
        new = np.zeros(len(keys[0]), bool)
        for k in keys:
            new[1:] |= k[1:] != k[:-1]
        return np.cumsum(new, dtype=np.int32)

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """A place where each phrase of the present length stands, and how often it does."""
        first = np.flatnonzero(np.diff(self.interval, prepend=-1))
        return self.order[first], np.diff(first, append=len(self.interval))

    def longer(self) -> None:
        """Go from phrases to those with one more word in front, by one step back from every place."""
        at, interval = self.order - 1, self.interval
        open_ = (at >= 0) & self.linked[at] & self.kept[at] & self.kept[self.order]
        at, interval = at[open_], interval[open_]
        by_word = np.argsort(self.word[at], kind="stable")
        self.order, interval = at[by_word], interval[by_word]
        self.interval = self.numbered(self.word[self.order], interval)

    def keep(self, size: int, frequent: np.ndarray) -> None:
        """Drop phrases of ``size`` words that the bitmap rules out."""
        first, count = self.counts()
        bit = filter_bits([self.ids[first + k] for k in range(size)], 8 * len(frequent))
        passes = np.repeat(frequent[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1, count)
        self.kept = np.zeros(len(self.ids), bool)
        self.kept[self.order[passes]] = True

    def texts(self, places: np.ndarray) -> pa.Array:
        """The words at some places."""
        bounds = np.empty(2 * len(self.starts) + 1, np.int64)  # words and the gaps between them
        bounds[:-1:2], bounds[1::2], bounds[-1] = self.starts, self.ends, len(self.data)
        every = pa.Array.from_buffers(
            pa.large_string(), 2 * len(self.starts), [None, pa.py_buffer(bounds), pa.py_buffer(self.data)]
        )
        return every.take(pa.array(2 * places)).cast(pa.string())


def filter_bits(ids: list[np.ndarray], bits: int) -> np.ndarray:
    """The bit that stands for each phrase in a bitmap of ``bits`` bits."""
    bit = ids[0]
    for more in ids[1:]:
        bit = (bit << np.uint64(1)) ^ more
    return (bit & np.uint64(bits - 1)).astype(np.int64)


def handed_over(columns: dict[str, pa.Array | np.ndarray]) -> Iterator[pa.RecordBatch]:
    whole = pa.RecordBatch.from_pydict(columns)
    return (whole.slice(at, BATCH_ROWS) for at in range(0, len(whole), BATCH_ROWS))


def words_and_pairs(index: ShardIndex) -> Iterator[pa.RecordBatch]:
    """The words of a shard with text and language, then its pairs, each with its count."""
    place, n = index.counts()
    lang = pa.array(index.langs, pa.string()).take(pa.array(index.row[place]))
    none = pa.nulls(len(n), pa.int64())
    yield from handed_over(
        {"w1": index.ids[place].view(np.int64), "w2": none, "lang": lang, "word": index.texts(place), "n": n}
    )
    index.longer()
    place, n = index.counts()
    none = pa.nulls(len(n), pa.string())
    ids = [index.ids[place + k].view(np.int64) for k in range(2)]
    yield from handed_over({"w1": ids[0], "w2": ids[1], "lang": none, "word": none, "n": n})


def longer_phrases(index: ShardIndex, size: int, filters: dict) -> Iterator[pa.RecordBatch]:
    """The phrases of ``size`` words in a shard whose parts the bitmaps let through, with their counts."""
    for depth in range(2, size):
        index.longer()
        index.keep(depth, filters[depth].value)
    index.longer()
    place, n = index.counts()
    yield from handed_over({f"w{k + 1}": index.ids[place + k].view(np.int64) for k in range(size)} | {"n": n})


def count_words_and_pairs(docs: DataFrame, min_count: int, shard_bytes: int) -> DataFrame:
    """All words with their counts, and the pairs of words found at least ``min_count`` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, shard_bytes):
            yield from words_and_pairs(ShardIndex(*shard))  # held only here, so one index is in memory

    found = docs.mapInArrow(count, "w1 long, w2 long, lang string, word string, n long")
    # Shards hold each phrase once, so adding up before the exchange would save nothing.
    found = found.repartition("w1", "w2").groupBy("w1", "w2", "lang", "word").agg(F.sum("n").alias("n"))
    return stored(found.where(F.col("w2").isNull() | (F.col("n") >= min_count)), "phrase-counts")


def count_longer(docs: DataFrame, size: int, filters: dict, min_count: int, shard_bytes: int) -> DataFrame:
    """The phrases of ``size`` words found at least ``min_count`` times; ``filters`` hold the shorter ones."""
    names = [f"w{k + 1}" for k in range(size)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, shard_bytes):
            yield from longer_phrases(ShardIndex(*shard), size, filters)

    found = docs.mapInArrow(count, ", ".join(f"{c} long" for c in [*names, "n"]))
    found = found.repartition(*names).groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    return found.select(F.array(*names).alias("ids"), "n")


def frequent_bitmap(phrases: DataFrame, size: int) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` bits in which the bit of every phrase of ``ids`` is set."""
    bit = F.col("ids")[0]
    for k in range(1, size):
        bit = F.shiftleft(bit, 1).bitwiseXOR(F.col("ids")[k])
    bit = bit.bitwiseAND(F.lit(FILTER_BITS - 1))
    bits = phrases.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / ROW_BITS).alias("part"))
    found = np.zeros((FILTER_BITS // ROW_BITS, ROW_BITS // 8), np.uint8)
    for part, bits in bits.agg(F.bitmap_construct_agg(F.col("bit") % ROW_BITS)).collect():
        found[part] = np.frombuffer(bits, np.uint8)
    return found.reshape(-1)


def weakest_cuts(counted: DataFrame, size: int, known: DataFrame) -> DataFrame:
    """Phrases of ``size`` words with text, language and the cut that holds them together least.

    ``known`` has ``ids``, ``lang``, ``phrase`` and ``n`` of everything shorter. The score of a cut is a
    million times the squared count over the product of both parts' counts, in whole numbers.
    """
    cuts = counted.select("ids", "n", F.explode(F.array(*map(F.lit, range(1, size)))).alias("k"))
    cuts = cuts.withColumn("head", F.slice("ids", 1, F.col("k"))).withColumn(
        "tail", F.slice("ids", F.col("k") + 1, F.lit(size) - F.col("k"))
    )
    head = known.select(F.col("ids").alias("head"), "lang", F.col("phrase").alias("p1"), F.col("n").alias("l"))
    tail = known.select(F.col("ids").alias("tail"), F.col("phrase").alias("p2"), F.col("n").alias("r"))
    parts = cuts.join(head, "head").join(tail, "tail")
    a, l, r = (f"cast({c} as decimal(16,0))" for c in ("n", "l", "r"))
    score = F.expr(f"({a} * {a} * 1000000bd) div ({l} * {r})")
    cut = F.struct(score.alias("score"), "k", "l", "r", "lang", F.concat_ws(" ", "p1", "p2").alias("phrase"))
    return parts.groupBy("ids", "n").agg(F.min(cut).alias("cut")).select("ids", "n", "cut.*").drop("k")


def within(longest: int) -> Column:
    """All phrases of two words or more inside a longer one given by ``ids``, of up to ``longest`` words."""
    n = F.size("ids")
    inner = [
        F.when((n > size) & (n >= start + size), F.slice("ids", start + 1, size))
        for size in range(2, longest)
        for start in range(longest - size + 1)
    ]
    return F.array_distinct(F.array_compact(F.array(*inner)))


def mine_phrases(
    docs: DataFrame,
    longest: int = 3,
    min_count: int = 10,
    top: int = 2000,
    cover_percent: int = 50,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words in each language, by how firmly they hold together.

    Texts are lower-cased (A-Z) and split at punctuation and line ends into pieces, and those at spaces
    and tabs into words; phrases lie within a piece. Every occurrence counts, in repeated rows too. A
    phrase is left out if a longer one of at least ``min_count`` occurrences holds it and is at least
    ``cover_percent`` as frequent. A null ``lang`` counts as ``und``, a null text as empty; ids and other
    columns play no part. An empty table gives an empty one.

    Returns ``lang``, ``rank`` from 1, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of the two
    parts at its weakest cut, the number ``n`` of all words of the language, and ``score``. Words are told
    apart by 64-bit hashes; should two words ever share one, the job stops with an error.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = count_words_and_pairs(docs, min_count, shard_bytes)
    words = counts.where(F.col("w2").isNull())
    if not words.groupBy("w1").count().where("count > 1").isEmpty():
        raise ArithmeticError("two words have the same hash")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    known = words.where(F.col("n") >= min_count).select(F.array("w1").alias("ids"), "lang", F.col("word").alias("phrase"), "n")
    counted = counts.where(F.col("w2").isNotNull()).select(F.array("w1", "w2").alias("ids"), "n")
    found, filters = [], {}
    for size in range(2, longest + 1):
        if size > 2:
            bitmap = frequent_bitmap(found[-1], size - 1)
            filters[size - 1] = docs.sparkSession.sparkContext.broadcast(bitmap)
            counted = count_longer(docs, size, filters, min_count, shard_bytes)
        found.append(stored(weakest_cuts(counted, size, known), "phrases"))
        known = known.unionByName(found[-1].select("ids", "lang", "phrase", "n"))
    free = found[0]
    for more in found[1:]:
        free = free.unionByName(more)
    if longest > 2:
        longer = free.select("n", F.explode(within(longest)).alias("ids")).groupBy("ids").agg(F.max("n").alias("longer"))
        held = 100 * F.coalesce("longer", F.lit(0)) >= cover_percent * F.col("n")
        free = free.join(longer, "ids", "left").where(~held)
    order = [F.desc("score"), F.desc("n"), F.asc("phrase")]
    # First the best of each part of a language, so that no task ranks all its phrases.
    part = F.pmod(F.xxhash64("ids"), F.lit(RANKED_PARTS))
    for keys in (["lang", part], ["lang"]):
        ranks = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        free = free.withColumn("rank", ranks).where(F.col("rank") <= top)
    return free.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score"
    )
