"""Remove long strings that already stand in an earlier document.

Documents are dealt into blocks. Every 50-byte string has a content-defined anchor (see
``anchors``), so equal strings meet in the bucket of their anchor. First only anchor hashes are
exchanged, and a bitmap says which of them stand in several documents. Then the stretches around
those go to their bucket, each distinct one once for a block, where their suffixes are sorted one
bounded part at a time (see ``suffixes``). The bucket returns the smallest document of each string,
and the block cuts its texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.llm.anchors import anchor_runs
from flightops.llm.suffixes import MAX_BLOCK, equal_to_next, suffix_order
from flightops.llm.text import span_hashes, utf8

NO_ID = np.iinfo(np.int64).max
ASKED = "block int, bucket int, data binary"


def starts_of(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The given stretches of ``data``, one after the other."""
    bounds = starts_of(lengths)
    return data[np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])]


class Block:
    """The documents of one block with the runs of windows that share an anchor.

    Rows are sorted first, as a shuffle may deliver them in any order. So each pass over a block
    finds the same runs in the same order.
    """

    def __init__(self, rows: pa.Table, length: int, buckets: int):
        rows = rows.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.rows = rows
        self.data, self.offsets = utf8(rows["text"])
        self.ids = rows["doc_id"].combine_chunks().fill_null(NO_ID).to_numpy(zero_copy_only=False)
        self.length = length
        runs = anchor_runs(self.data, self.offsets, length)
        self.runs = runs
        self.bucket = (runs.anchor % np.uint64(buckets)).astype(np.int64)
        doc = self.ids[runs.row]
        order = np.lexsort((doc, runs.anchor, self.bucket))
        anchor, doc = runs.anchor[order], doc[order]
        new = np.ones(len(order), bool)
        new[1:] = anchor[1:] != anchor[:-1]
        self.group = np.empty(len(order), np.int64)
        self.group[order] = np.cumsum(new) - 1
        self.anchors = anchor[new]
        several = np.zeros(len(self.anchors), bool)
        several[self.group[order[1:]][~new[1:] & (doc[1:] != doc[:-1])]] = True
        self.several = several
        self.anchor_bucket = self.bucket[order][new]

    def stretches(self, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs whose anchor is repeated; the distinct stretch each one has; a run for each stretch."""
        own = np.flatnonzero(repeated[self.group])
        start, end = self.runs.start[own], self.runs.start[own] + self.runs.count[own] + self.length - 1
        text = span_hashes(self.data, start, end)
        # Bucket first, so that each bucket's stretches are one slice.
        key = np.rec.fromarrays([self.bucket[own], text, end - start])
        _, first, distinct = np.unique(key, return_index=True, return_inverse=True)
        return own, distinct, own[first]


def slices(bucket: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Bucket, start and end of each run of equal values."""
    if len(bucket):
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)]])
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield int(bucket[a]), int(a), int(b)


def parcels(block: int, made: list[tuple[int, bytes]]) -> pa.Table:
    names = ["block", "bucket", "data"]
    columns = [pa.array([block] * len(made), pa.int32()), pa.array([b for b, _ in made], pa.int32())]
    return pa.table([*columns, pa.array([d for _, d in made], pa.binary())], names)


def answers(rows: pa.Table) -> list[bytes]:
    """The parcels that came back to a block, in the order of their buckets."""
    order = np.argsort(rows["bucket"].to_numpy())
    data = rows["data"].to_pylist()
    return [data[k] for k in order]


def find_repeated(rows: pa.Table) -> pa.Table:
    """For the anchors that blocks sent to one bucket: a bit for each that several documents hold."""
    sent = [np.frombuffer(d, np.uint64) for d in rows["data"].to_pylist()]
    every = np.concatenate(sent)
    anchor = every >> np.uint64(1)
    order = np.argsort(anchor)
    ordered = anchor[order]
    same = ordered[1:] == ordered[:-1]
    repeated = (every & np.uint64(1)).astype(bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    bounds = starts_of(np.array([len(s) for s in sent]))
    bits = [np.packbits(repeated[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
    return pa.table([rows["block"], rows["bucket"], pa.array(bits, pa.binary())], ["block", "bucket", "data"])


def pack_stretches(anchor: np.ndarray, doc: np.ndarray, count: np.ndarray, text: np.ndarray) -> bytes:
    size = np.array([len(anchor)], np.int64)
    return b"".join(x.tobytes() for x in (size, anchor, doc, count.astype(np.int32), text))


def unpack_stretches(data: bytes) -> tuple[np.ndarray, ...]:
    n = int(np.frombuffer(data, np.int64, 1)[0])
    return (
        np.frombuffer(data, np.uint64, n, 8),
        np.frombuffer(data, np.int64, n, 8 + 8 * n),
        np.frombuffer(data, np.int32, n, 8 + 16 * n).astype(np.int64),
        np.frombuffer(data, np.uint8, -1, 8 + 20 * n),
    )


def smallest_docs(text: np.ndarray, start: np.ndarray, count: np.ndarray, doc: np.ndarray, length: int) -> np.ndarray:
    """For each window of each stretch, the smallest document that holds the same string."""
    text = np.concatenate([text, np.zeros(64, np.uint8)])
    windows = np.repeat(start - starts_of(count)[:-1], count) + np.arange(count.sum())
    owner = np.zeros(len(text), np.int64)
    owner[windows] = np.repeat(doc, count)
    order = suffix_order(text, windows)
    opens = np.concatenate([[True], ~equal_to_next(text, order, length)])
    least = np.minimum.reduceat(owner[order], np.flatnonzero(opens))
    owner[order] = least[np.cumsum(opens) - 1]
    return owner[windows]


def first_documents(rows: pa.Table, length: int) -> pa.Table:
    """Find the smallest document of every string in one bucket, and tell each block about its own.

    Equal stretches from several blocks are merged first. Where an anchor then has several stretches,
    their suffixes are sorted, part by part. A part has all stretches of some anchors, so equal
    strings are always in one part, and is as large as ``MAX_BLOCK`` allows. An anchor with more text
    than that is a part of its own; even for a string that all documents share it has few stretches.
    """
    sent = [unpack_stretches(d) for d in rows["data"].to_pylist()]
    anchor, doc, count = (np.concatenate([s[k] for s in sent]) for k in range(3))
    text = np.concatenate([s[3] for s in sent])
    size = count + length - 1
    start = starts_of(size)
    print_of = span_hashes(text, start[:-1], start[1:])
    order = np.lexsort((print_of, anchor))
    new = np.ones(len(order), bool)
    new[1:] = (anchor[order][1:] != anchor[order][:-1]) | (print_of[order][1:] != print_of[order][:-1])
    merged = np.empty(len(order), np.int64)
    merged[order] = np.cumsum(new) - 1
    doc = np.minimum.reduceat(doc[order], np.flatnonzero(new))
    one = order[new]
    anchor, start, windows = anchor[one], start[one], count[one]
    size = windows + length - 1
    place = starts_of(windows)
    least = np.repeat(doc, windows)

    same = anchor[1:] == anchor[:-1]
    several = np.flatnonzero(np.append(same, False) | np.append(False, same))
    bounds = starts_of(size[several])
    edges = np.append(np.flatnonzero(np.diff(anchor[several])) + 1, len(several))
    at = 0
    while at < len(several):
        fits = int(edges[np.searchsorted(bounds[edges], bounds[at] + MAX_BLOCK - 64, "right") - 1])
        to = fits if fits > at else int(edges[np.searchsorted(edges, at, "right")])
        part = several[at:to]
        found = smallest_docs(gather(text, start[part], size[part]), starts_of(size[part])[:-1], windows[part], doc[part], length)
        least[np.repeat(place[part] - starts_of(windows[part])[:-1], windows[part]) + np.arange(len(found))] = found
        at = to

    made, low = [], 0
    for s in sent:
        own = merged[low : low + len(s[0])]
        low += len(s[0])
        found = gather(least, place[own], windows[own])
        turns = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
        made.append(np.concatenate([np.diff(np.append(turns, len(found))), found[turns]]).astype(np.int64).tobytes())
    return pa.table([rows["block"], rows["bucket"], pa.array(made, pa.binary())], ["block", "bucket", "data"])


def cut_texts(block: Block, repeated: np.ndarray, replies: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The texts of a block without repeated strings, and the removed bytes and runs of each."""
    length, runs = block.length, block.runs
    least = [np.zeros(0, np.int64)]
    for reply in replies:
        pairs = np.frombuffer(reply, np.int64).reshape(2, -1)
        least.append(np.repeat(pairs[1], pairs[0]))
    least = np.concatenate(least)
    own, distinct, of = block.stretches(repeated)
    place = starts_of(runs.count[of])[:-1][distinct]
    count = runs.count[own]
    step = np.arange(count.sum()) - np.repeat(starts_of(count)[:-1], count)
    earlier = least[np.repeat(place, count) + step] < np.repeat(block.ids[runs.row[own]], count)
    window = (np.repeat(runs.start[own], count) + step)[earlier]
    cover = np.zeros(len(block.data) + 1, np.int32)
    cover[window] += 1
    np.subtract.at(cover, window + length, 1)
    gone = np.cumsum(cover[:-1]) > 0
    opens = gone.copy()
    opens[1:] &= ~gone[:-1]
    first = block.offsets[:-1][np.diff(block.offsets) > 0]
    opens[first] = gone[first]
    total = lambda flags: np.diff(starts_of(flags)[block.offsets])
    left = block.data[~gone]
    bounds = starts_of(~gone)[block.offsets]
    return [left[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], total(gone), total(opens)


def remove_repeated_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that a smaller ``doc_id`` also holds.

    Texts are read as UTF-8 bytes, a null text as empty. Strings never run across documents, and are
    judged on the input, not on what is left. ``length`` may be 24 to 54. ``doc_id`` is an integer;
    a null one comes after all others, and rows that share an id never cut each other.

    Returns one row per input row: ``doc_id``, ``kept`` (binary, as a cut may split a character),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (runs of removed bytes). Other columns are left out.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = 2 * buckets  # half as large, so that a task holds little at a time
    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int"))
    blocks = blocks.repartition(parts, "block")

    def send_anchors(table: pa.Table) -> pa.Table:
        block = Block(table, length, buckets)
        sent = block.anchors & ~np.uint64(1) | block.several
        made = [(b, sent[i:j].tobytes()) for b, i, j in slices(block.anchor_bucket)]
        return parcels(table["block"][0].as_py(), made)

    def repeated_in(replies: pa.Table, block: Block) -> np.ndarray:
        cuts = [j - i for _, i, j in slices(block.anchor_bucket)]
        bits = [np.unpackbits(np.frombuffer(d, np.uint8), count=n) for d, n in zip(answers(replies), cuts)]
        return np.concatenate([np.zeros(0, np.uint8), *bits]).astype(bool)

    def send_stretches(table: pa.Table, replies: pa.Table) -> pa.Table:
        block = Block(table, length, buckets)
        own, distinct, of = block.stretches(repeated_in(replies, block))
        doc = np.full(len(of), NO_ID)
        np.minimum.at(doc, distinct, block.ids[block.runs.row[own]])
        start, count, anchor = block.runs.start[of], block.runs.count[of], block.runs.anchor[of]
        made = []
        for b, i, j in slices(block.bucket[of]):
            text = gather(block.data, start[i:j], count[i:j] + length - 1)
            made.append((b, pack_stretches(anchor[i:j], doc[i:j], count[i:j], text)))
        return parcels(table["block"][0].as_py(), made)

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        block = Block(table, length, buckets)
        bits = replies.filter(pa.compute.equal(replies["step"], 1))
        least = replies.filter(pa.compute.equal(replies["step"], 2))
        left, removed, spans = cut_texts(block, repeated_in(bits, block), answers(least))
        columns = [block.rows["doc_id"], pa.array(left, pa.binary()), np.diff(block.offsets), removed, spans]
        return pa.table(columns, ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    asked = blocks.groupBy("block").applyInArrow(send_anchors, ASKED)
    repeated = asked.groupBy("bucket").applyInArrow(find_repeated, ASKED)
    sent = blocks.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(send_stretches, ASKED)
    least = sent.groupBy("bucket").applyInArrow(lambda t: first_documents(t, length), ASKED)
    replies = repeated.withColumn("step", F.lit(1)).unionByName(least.withColumn("step", F.lit(2)))
    return (
        blocks.groupBy("block")
        .cogroup(replies.groupBy("block"))
        .applyInArrow(cut, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
    )
