"""Draw documents that resemble a target text collection, by importance resampling.

Words and runs of words are counted in hashed buckets, once over the corpus and once over the target.
What a bucket gains is the logarithm of how much commoner it is in the target. A document's weight is
its mean gain; with Gumbel noise added, the highest scores are a random draw in proportion to the
weights. The scores are ranked by a parallel sort: runs sorted where they lie give splitters at regular
distances, rows are exchanged by splitter, and row counts before each range turn places within a range
into ranks.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightops.llm.corpus import stored
from flightops.llm.text import LOWER, pieces, runs

BUCKETS = 10_000
# Keys that every sorted run gives for choosing splitters, and the most ranges made from them.
KEYS_PER_RUN = 16
MAX_RANGES = 4096
# Groups over which documents that can't be drawn are spread.
SPREAD = 1024
# Longer words are hashed one by one.
LONG_WORD = 64

# Letters a-z, digits and all bytes of characters beyond ASCII.
IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def crc_table() -> np.ndarray:
    """The CRC-32 remainder of every byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC = crc_table()


def crc_on(before: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of byte spans, each continuing the checksum ``before`` it."""
    length = ends - starts
    order = np.argsort(-length, kind="stable")
    state, at = ~before[order], starts[order]
    longer = np.searchsorted(-length[order], -np.arange(LONG_WORD), "left")  # spans with more than k bytes
    for k in range(LONG_WORD):
        n = longer[k]
        if not n:
            break
        state[:n] = CRC[(state[:n] ^ data[at[:n] + k]) & 0xFF] ^ (state[:n] >> 8)
    found = np.empty_like(before)
    found[order] = ~state
    for i in np.flatnonzero(length > LONG_WORD):
        found[i] = zlib.crc32(data[starts[i] : ends[i]].tobytes(), int(before[i]))
    return found


def features(data: np.ndarray, offsets: np.ndarray, longest: int, buckets: int) -> tuple[np.ndarray, ...]:
    """The number of words in each row of text, and the row and bucket of every feature."""
    data = LOWER[data]
    starts, ends = runs(IN_WORD[data], offsets)
    row = np.searchsorted(offsets, starts, "right") - 1
    words = np.bincount(row, minlength=len(offsets) - 1)
    crc = crc_on(np.zeros(len(starts), np.uint32), data, starts, ends)
    rows, found = [row], [crc % buckets]
    for size in range(2, min(longest, len(starts)) + 1):
        n = len(starts) - size + 1
        space = np.zeros(n, np.int64)
        crc = crc_on(crc[:n], np.frombuffer(b" ", np.uint8), space, space + 1)
        crc = crc_on(crc, data, starts[size - 1 :], ends[size - 1 :])
        whole = row[:n] == row[size - 1 :]
        rows.append(row[:n][whole])
        found.append(crc[whole] % buckets)
    return words, np.concatenate(rows), np.concatenate(found).astype(np.int64)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``text`` fall into each bucket.

    A task adds up its texts before anything is sent, so ``buckets`` rows a task are exchanged.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in pieces(batch.column(0)):
                total += np.bincount(features(*part, longest, buckets)[2], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in found.collect():  # a row for each bucket at most
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much commoner each bucket is in the target, rounded down."""
    size, s_all, t_all = float(len(corpus)), float(corpus.sum()), float(target.sum())
    odds = ((t + 1.0) * (s_all + size) / ((s + 1.0) * (t_all + size)) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(x)) for x in odds], np.int64)


def noise(seed: str, doc_id: str = "doc_id") -> Column:
    """Gumbel noise in thousandths, the same for the same id; a null id is read as an empty one."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(float(2**32))))).cast("long")


def weigh_documents(
    docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS, seed: str = "2024"
) -> DataFrame:
    """Add ``n_words``, ``n_features``, ``weight`` and ``score`` to every row of ``docs``.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case; features are
    runs of one to ``longest`` of them. ``weight`` is the mean gain of a document's features, rounded
    down, and 0 without features (null and empty texts); ``score`` adds the noise. All rows of both
    tables are counted, repeated ones each time. An empty target has all buckets alike.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    gains = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(texts: pa.Array) -> pa.Array:
        found = [np.zeros((3, 0), np.int64)]
        for data, offsets in pieces(texts):
            words, row, bucket = features(data, offsets, longest, buckets)
            n = np.bincount(row, minlength=len(words))
            total = np.zeros(len(words), np.int64)
            np.add.at(total, row, gains.value[bucket])
            found.append(np.array([words, n, total // np.maximum(n, 1)]))
        return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(found, 1)], ["words", "features", "weight"])

    kind = "struct<words:bigint,features:bigint,weight:bigint>"
    packed = docs.select(F.struct("*").alias("doc"), F.arrow_udf(weigh, kind).asNondeterministic()("text").alias("w"))
    own = {"n_words": "w.words", "n_features": "w.features", "weight": "w.weight"}
    rest = (F.col("doc").getField(c).alias(c) for c in docs.columns if c not in (*own, "score"))
    return packed.select(
        *rest, *(F.col(c).alias(n) for n, c in own.items()), (F.col("w.weight") + noise(seed, "doc.doc_id")).alias("score")
    )


def regular_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows at regular distances from one sorted run, at least ``KEYS_PER_RUN`` if it has so many."""
    step, seen, kept = 1, 0, []
    for batch in batches:
        at = np.arange(-seen % step, len(batch), step)
        kept += batch.take(pa.array(at)).to_pylist()
        seen += len(batch)
        while len(kept) >= 2 * KEYS_PER_RUN:
            kept, step = kept[::2], 2 * step
    if kept:
        yield pa.RecordBatch.from_pylist(kept, batch.schema)


def rank_highest(scored: DataFrame, percent: int, eligible: Column) -> DataFrame:
    """Add ``rank`` to the ``percent`` of the ``eligible`` rows that score highest, from 1; null elsewhere.

    Ties go to the smaller ``doc_id``, with null first. Rows equal in both get different ranks. Rows are
    first written, so carry no columns here that can be joined later. The driver gets a few keys of
    each run and one count for each range.
    """
    columns = [c for c in scored.columns if c != "rank"]
    packed = scored.select(F.struct(*columns).alias("doc"), eligible.alias("plays"))
    laid = stored(packed.withColumn("row", F.monotonically_increasing_id()), "scored-documents")
    order = [F.desc("doc.score"), F.asc("doc.doc_id"), F.asc("row")]
    keys = laid.where("plays").sortWithinPartitions(*order).select("doc.score", "doc.doc_id", "row")
    picked = keys.mapInArrow(regular_keys, keys.schema).collect()

    def key(score, doc_id, row) -> tuple:
        return -score, doc_id is not None, doc_id, row

    splitters = sorted(key(*r) for r in picked)[:: 1 + len(picked) // MAX_RANGES]
    shared = scored.sparkSession.sparkContext.broadcast(splitters)

    def place(scores: pa.Array, ids: pa.Array, rows: pa.Array) -> pa.Array:
        every = zip(scores.to_pylist(), ids.to_pylist(), rows.to_pylist())
        return pa.array([bisect_right(shared.value, key(*r)) for r in every], pa.int32())

    place_udf = F.arrow_udf(place, "int")("doc.score", "doc.doc_id", "row")
    placed = laid.withColumn("range", F.when(F.col("plays"), place_udf))
    counts = dict(placed.where("plays").groupBy("range").count().collect())  # a row for each range
    before, drawn = 0, percent * sum(counts.values()) // 100
    starts = []
    for r in range(len(splitters) + 1):
        starts.append((r, before))
        before += counts.get(r, 0)
    starts = scored.sparkSession.createDataFrame([s for s in starts if s[1] < drawn], "range int, before long")
    ranged = placed.join(F.broadcast(starts), "range", "left")
    # Rows out of the draw need no order; they are spread so that no task gets them all.
    group = F.when(F.col("before").isNotNull(), F.col("range")).otherwise(-1 - F.pmod(F.xxhash64("row"), F.lit(SPREAD)))
    place_in_range = F.row_number().over(Window.partitionBy("group").orderBy(*order))
    rank = F.col("before") + place_in_range
    return (
        ranged.withColumn("group", group)
        .withColumn("rank", rank)
        .select(*(F.col("doc").getField(c).alias(c) for c in columns), F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    longest: int = 1,
    buckets: int = BUCKETS,
    seed: str = "2024",
) -> DataFrame:
    """Every document with its weight, and a ``rank`` for the ``percent`` of them that are drawn.

    Only documents of at least ``min_words`` words take part in the draw. An empty table gives an empty
    one. ``text`` is dropped; see ``weigh_documents`` and ``rank_highest`` for the other cases.
    """
    scored = weigh_documents(docs, target, longest, buckets, seed).drop("text")
    return rank_highest(scored, percent, F.col("n_words") >= min_words)
