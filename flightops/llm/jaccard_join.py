"""Find all documents whose word shingles overlap enough, and group them.

Documents with equal shingle sets are merged first. The rest meet through rare shingles: in any fixed
order of all shingles, two similar sets share one of their first few, and with the rarest first, most
of those stand in no other document. Documents that share one are compared by short sketches, which tell
most unlike ones apart. The others form clusters, which are small unless there are very many near
copies. Inside a cluster a T-occurrence search finds every similar pair: the
shorter inverted lists of a set's shingles are merged, the longest are only probed for the documents
that still can reach the needed overlap.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightops.llm.components import connected_components
from flightops.llm.corpus import row_key, stored
from flightops.llm.text import mix, pieces, shingles, words
from flightops.operators.lookups import bounded_broadcast

# Shingles that one search has in memory on each side.
CHUNK_SHINGLES = 1 << 20
# Shingles in more documents than this count as equally common.
COMMON = 1000
# Bytes of a set's sketch.
SKETCH = 64
# Sets with one key that are compared by their sketches. If there are more, all of them form a cluster.
COMPARED = 1 << 15


@dataclass(frozen=True)
class Similarity:
    """Sets are similar when 100 times the intersection is at least ``percent`` times the union."""

    percent: int = 80
    words: int = 5

    def prefix(self, size: np.ndarray) -> np.ndarray:
        """How many first shingles of a set to compare; none if only an equal set can be similar."""
        length = size - -(-self.percent * size // 100) + 1
        return np.where(100 * size >= self.percent * (size + 1), length, 0)

    def possible(self, size: np.ndarray, other: np.ndarray, differ: np.ndarray) -> np.ndarray:
        """Whether sets of these sizes can be similar if ``differ`` shingles or more are in only one of them."""
        differ = np.maximum(differ, np.abs(size - other))
        return (100 + self.percent) * differ <= (100 - self.percent) * (size + other)

    @property
    def counted(self) -> np.uint64:
        """Shingles with smaller hashes come first, the rarest of them in front; others by hash.

        They are half as many again as a prefix is long, so most prefixes hold no other shingles.
        """
        return np.uint64(min(3 * (100 - self.percent) * 2**64 // 200, 2**64 - 1))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in order, and where each text's begin.

    A text with fewer words than a shingle has one shingle of all its words; without words, none.
    """
    found = words(data, offsets)
    hashes = found.hashes()
    sets = []
    for a, b in zip(found.rows[:-1], found.rows[1:]):
        own = shingles(hashes[a:b], min(size, b - a)) if b > a else hashes[:0]
        own.sort()
        sets.append(own[np.append(True, own[1:] != own[:-1])] if len(own) else own)
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    return (np.concatenate(sets) if sets else hashes[:0]), bounds


def set_sums(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The sum over each set, modulo 2**64."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(values)])[bounds]
    return pa.array((total[1:] - total[:-1]).view(np.int64))


def sketches(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A row of bits for each set, in which every shingle flips one.

    Two sets have at least as many shingles apart as their sketches have different bits.
    """
    bits, rows = 8 * SKETCH, len(bounds) - 1
    place = np.repeat(np.arange(rows) * bits, np.diff(bounds)) + (mix(values) % np.uint64(bits)).astype(np.int64)
    odd = np.bincount(place, minlength=rows * bits) % 2 == 1
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(SKETCH), rows, [None, pa.py_buffer(np.packbits(odd))]).cast(pa.binary())


def describe_texts(texts: pa.Array, rule: Similarity) -> pa.Array:
    """Number of shingles, a 128-bit print of the set and its sketch."""
    names = ["n", "s1", "s2", "sketch"]
    made = [pa.array([], pa.struct([*((c, pa.int64()) for c in names[:3]), ("sketch", pa.binary())]))]
    for data, offsets in pieces(texts):
        sets, bounds = shingle_sets(data, offsets, rule.words)
        columns = [pa.array(np.diff(bounds)), set_sums(mix(sets), bounds), set_sums(mix(~sets), bounds), sketches(sets, bounds)]
        made.append(pa.StructArray.from_arrays(columns, names))
    return pa.concat_arrays(made)


def first_shingles(texts: pa.Array, rule: Similarity) -> pa.Array:
    """The shingles of each set that may be in its prefix, and how many of them are too many.

    Which ones are, depends on how many documents have them. ``node`` is half of the set's print.
    """
    names = ["node", "spare", "keys"]
    made = [pa.array([], pa.struct(zip(names, [pa.int64(), pa.int64(), pa.list_(pa.int64())])))]
    for data, offsets in pieces(texts):
        sets, bounds = shingle_sets(data, offsets, rule.words)
        size = np.diff(bounds)
        prefix = rule.prefix(size)
        counted = np.diff(np.concatenate([[0], np.cumsum(sets < rule.counted)])[bounds])
        taken = np.where(prefix > 0, np.maximum(prefix, counted), 0)
        keys = sets[np.arange(len(sets)) - np.repeat(bounds[:-1], size) < np.repeat(taken, size)]
        listed = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *taken]), pa.int32()), pa.array(keys.view(np.int64)))
        columns = [set_sums(mix(sets), bounds), pa.array(taken - prefix), listed]
        made.append(pa.StructArray.from_arrays(columns, names))
    return pa.concat_arrays(made)


def shared_keys(batches):
    """Stream sorted rows ``key``, ``node``, ``spare`` and keep keys that several nodes have.

    Adds the number of nodes, ``COMMON`` at most. The first and last keys of a task may go on in
    another one: their rows all stay, and each is also returned without a node.
    """
    names = ["key", "node", "spare"]
    held = [np.zeros(0, np.int64)] * 3
    first = full = None
    for batch in chain(batches, [None]):
        if batch is not None:
            held = [np.append(h, batch[c].to_numpy()) for h, c in zip(held, names)]
        if not len(held[0]):
            continue
        key, node = held[:2]
        fresh = np.append(True, (key[1:] != key[:-1]) | (node[1:] != node[:-1]))
        held = [h[fresh] for h in held]
        key = held[0]
        first = key[0] if first is None else first
        begins = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        length = np.diff(np.append(begins, len(key)))
        count = np.minimum(length, COMMON)
        if full == key[0]:
            count[0] = COMMON
        # The last key may go on in the next batch. Once it is common, its rows need not wait.
        end = len(key)
        if batch is not None:
            full = key[-1] if count[-1] == COMMON else None
            end = len(key) - 1 if full is not None else begins[-1]
        count = np.repeat(count, length)[:end]
        keep = (count > 1) | (key[:end] == first) | ((key[:end] == key[-1]) & (batch is None))
        yield pa.RecordBatch.from_arrays([pa.array(x[:end][keep]) for x in (*held, count)], [*names, "count"])
        held = [h[end:] for h in held]
        if batch is None:
            ends = pa.array(np.unique([first, key[-1]]))
            none = pa.nulls(len(ends), pa.int64())
            yield pa.RecordBatch.from_arrays([ends, none, none, none], [*names, "count"])


def prefix_keys(docs: DataFrame, rule: Similarity) -> DataFrame:
    """Rows ``key``, ``node``: the shingles in the prefix of each set that other sets have too."""
    kind = "struct<node:bigint,spare:bigint,keys:array<bigint>>"
    found = F.arrow_udf(lambda t: first_shingles(t, rule), kind)
    rows = docs.select(found("text").alias("set")).select(
        F.explode("set.keys").alias("key"), "set.node", "set.spare"
    )
    rows = rows.repartitionByRange("key", "node").sortWithinPartitions("key", "node")
    shared = stored(rows.mapInArrow(shared_keys, "key long, node long, spare long, count long"), "shared-shingles")
    # Two rows for each task at most.
    split = shared.where("node is null").groupBy("key").count().where("count > 1").select("key", F.lit(True).alias("split"))
    shared = shared.where("node is not null").join(F.broadcast(split), "key", "left")
    shared = shared.withColumn("count", F.when(F.col("split"), COMMON).otherwise(F.col("count"))).where("count > 1")
    own = Window.partitionBy("node")
    ranked = shared.select(
        "key", "node", "spare", F.row_number().over(own.orderBy("count", "key")).alias("rank"), F.count("key").over(own).alias("n")
    )
    return ranked.where("rank <= n - spare").select("key", "node")


def link_possible(keys: np.ndarray, sizes: np.ndarray, sketch: np.ndarray, rule: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all rows with the same key whose sketches let them be similar. Rows go by key."""

    def possible(a, b):
        differ = np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1, dtype=np.int64)
        return rule.possible(sizes[a], sizes[b], differ)

    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    length = np.diff(np.append(begins, len(keys)))
    few = np.repeat(length <= 8, length)
    ones, others = [], []
    for apart in range(1, 8):
        a = np.flatnonzero((keys[apart:] == keys[:-apart]) & few[apart:])
        a = a[possible(a, a + apart)]
        ones.append(a)
        others.append(a + apart)
    for begin, n in zip(begins[length > 8], length[length > 8]):
        # Whatever is linked leaves the rest, so large groups of near copies are soon done.
        rest, found = np.arange(begin, begin + n), []
        while len(rest):
            if not found:
                found, rest = [rest[0]], rest[1:]
            one = found.pop()
            near = possible(slice(one, one + 1), rest)
            if near.any():
                others.append(rest[near])
                ones.append(np.full(len(others[-1]), one))
                found += others[-1].tolist()
                rest = rest[~near]
    return np.concatenate(ones), np.concatenate(others)


def link_equal_keys(rows: DataFrame, rule: Similarity) -> DataFrame:
    """Links ``a``-``b`` that connect all nodes with the same key that can be similar.

    ``rows`` has ``key``, ``node``, and the size ``n`` and ``sketch`` of the node's set. A task holds the
    rows of one key, ``COMPARED`` at most. Where a key has more, all its nodes are linked to the first.
    """

    def links(table, common):
        key, node, n = (table[c].to_numpy() for c in ("key", "node", "n"))
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(key), -1)
        whole = int(np.searchsorted(key, common, "right")) if common is not None else 0
        a, b = link_possible(key[whole:], n[whole:], sketch[whole:], rule) if whole < len(key) else (key[:0], key[:0])
        ends = [np.append(np.repeat(node[:1], whole), node[whole:][a]), np.append(node[:whole], node[whole:][b])]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in ends], ["a", "b"])

    def stream(batches):
        held, common = [], None
        for batch in chain(batches, [None]):
            if batch is not None and batch.num_rows:
                held.append(batch)
            if not held or (batch is not None and not batch.num_rows):
                continue
            first, last = held[0]["key"][0].as_py(), held[-1]["key"][-1].as_py()
            if batch is not None and first == last:
                if sum(b.num_rows for b in held) > COMPARED:
                    common = first
                    yield links(pa.Table.from_batches(held), common)
                    held = [held[0].slice(0, 1)]
                continue
            table = pa.Table.from_batches(held)
            end = table.num_rows if batch is None else int(np.searchsorted(table["key"].to_numpy(), last))
            yield links(table.slice(0, end), common if common == first else None)
            held = table.slice(end).to_batches()

    sorted_rows = rows.repartition("key").sortWithinPartitions("key")
    return stored(sorted_rows.mapInArrow(stream, "a bigint, b bigint").where("a != b").distinct(), "equal-keys")


class InvertedIndex:
    """Inverted lists of the shingles of some sets, for T-occurrence search."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        every = np.concatenate([np.zeros(0, np.uint64), *sets])
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(every, kind="stable")
        self.owners = owner[order]
        every = every[order]
        new = np.flatnonzero(np.append(len(every) > 0, every[1:] != every[:-1]))
        self.tokens = every[new]
        self.bounds = np.append(new, len(every))

    def search(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Which sets are similar to ``query``, by their place."""
        if not len(self.tokens):
            return np.zeros(0, np.int64)
        place = np.minimum(np.searchsorted(self.tokens, query), len(self.tokens) - 1)
        place = place[self.tokens[place] == query]
        needed = -(-percent * len(query) // 100)  # what any similar set shares at least
        if len(place) < needed:
            return np.zeros(0, np.int64)
        start, length = self.bounds[place], np.diff(self.bounds)[place]
        order = np.argsort(length)
        start, length = start[order], length[order]
        # Lists much longer than most are probed. Fewer than are needed, so candidates show up.
        probed = min(int((length > 16 * length[len(length) // 2]).sum()), needed - 1)
        merged = len(length) - probed
        bounds = np.concatenate([[0], np.cumsum(length[:merged])])
        listed = np.repeat(start[:merged] - bounds[:-1], length[:merged]) + np.arange(bounds[-1])
        count = np.bincount(self.owners[listed], minlength=len(self.sizes))
        able = np.flatnonzero(count >= max(needed - probed, 1))
        shared = count[able]
        for a, n in zip(start[merged:], length[merged:]):
            owners = self.owners[a : a + n]
            at = np.minimum(np.searchsorted(owners, able), n - 1)
            shared = shared + (owners[at] == able)
        union = len(query) + self.sizes[able] - shared
        return able[100 * shared >= percent * union]


def search_chunk(rows: pa.Table, rule: Similarity) -> pa.Table:
    """Find all similar pairs of one chunk, or between two chunks of a large cluster.

    Returns for each set the copies of sets that are similar to it, and a set that it is linked to.
    """
    side, low, high = (rows[c].to_numpy() for c in ("side", "low", "high"))
    sets = []
    for data, offsets in pieces(rows["text"]):
        hashes, bounds = shingle_sets(data, offsets, rule.words)
        sets += np.split(hashes, bounds[1:-1])
    copies = rows["copies"].to_numpy()
    root, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
    two = low[0] >= 0 and low[0] != high[0]
    first = np.flatnonzero(side == low[0]) if two else np.arange(len(sets))
    second = np.flatnonzero(side == high[0]) if two else first
    index = InvertedIndex([sets[k] for k in second])
    for q in first:
        near = second[index.search(sets[q], rule.percent)]
        if not two:
            near = near[near > q]
        if len(near):
            links[q] += copies[near].sum()
            links[near] += copies[q]
            roots = np.unique(root[np.append(near, q)])
            if len(roots) > 1:
                root[np.isin(root, roots)] = roots[0]
    node = rows["s1"].to_numpy()
    return pa.table([rows["s1"], rows["s2"], links, node[root]], ["s1", "s2", "links", "near"])


def group_rows(docs: DataFrame, rule: Similarity) -> DataFrame:
    """One row per input row: ``doc_id``, its row key, and what is known of its group.

    ``group`` tells groups apart, whatever ids their rows have. It is null for texts without words.
    """
    describe = F.arrow_udf(lambda t: describe_texts(t, rule), "struct<n:bigint,s1:bigint,s2:bigint,sketch:binary>")
    rows = docs.select("doc_id", *row_key(), describe("text").alias("set"))
    rows = stored(rows.select("doc_id", "k1", "k2", "set.*"), "shingle-sets")

    classes = rows.where("n > 0").groupBy("s1", "s2").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("least"), F.min(F.struct("k1", "k2")).alias("one"), F.max("n").alias("n"), F.first("sketch").alias("sketch")
    )
    classes = stored(classes, "shingle-classes")
    sketched = classes.select(F.col("s1").alias("node"), "n", "sketch")
    clusters = connected_components(link_equal_keys(prefix_keys(docs, rule).join(sketched, "node"), rule))

    # One text for each class in a cluster. Large clusters are searched chunk against chunk, small
    # ones share a search.
    members = classes.join(clusters, classes["s1"] == clusters["node"]).select("one.*", "s1", "s2", "copies", "n", "root")
    sizes = members.groupBy("root").agg(F.ceil(F.sum("n") / CHUNK_SHINGLES).cast("int").alias("chunks"))
    members = members.join(bounded_broadcast(sizes), "root").withColumn("own", F.pmod("s2", "chunks").cast("int"))
    members = stored(members, "cluster-members")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    searches = max(parts, (members.agg(F.sum("n")).first()[0] or 0) // CHUNK_SHINGLES)  # for all small clusters
    texts = docs.select("text", *row_key()).join(bounded_broadcast(members), ["k1", "k2"])
    pairs = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    small = F.col("chunks") == 1
    chunk = pairs.select(
        F.when(small, F.pmod(F.xxhash64("root"), F.lit(searches))).otherwise(F.col("root")).alias("cluster"),
        F.when(small, -1).otherwise(F.least("own", "other")).alias("low"),
        F.greatest("own", "other").alias("high"),
        F.col("own").alias("side"),
        "s1", "s2", "copies", "text",
    )
    key = ["cluster", "low", "high"]
    chunk = chunk.repartition(*key).dropDuplicates([*key, "s1", "s2"])  # rows may repeat id and text
    found = chunk.groupBy(*key).applyInArrow(
        lambda t: search_chunk(t, rule), "s1 bigint, s2 bigint, links bigint, near bigint"
    )
    found = stored(found, "similar-sets")
    roots = connected_components(found.where("s1 != near").select(F.col("s1").alias("a"), F.col("near").alias("b")))
    linked = found.groupBy("s1", "s2").agg(F.sum("links").alias("links"))
    grouped = (
        classes.join(linked, ["s1", "s2"], "left")
        .join(roots, classes["s1"] == roots["node"], "left")
        .select("s1", "s2", "copies", "least", "links", "root")
    )
    lowest = grouped.where("root is not null").groupBy("root").agg(F.min("least").alias("lowest"))
    grouped = grouped.join(lowest, "root", "left").select(
        "s1",
        "s2",
        F.coalesce("root", "s1").alias("group"),
        F.coalesce("lowest", "least").alias("lowest"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
    )
    return rows.join(grouped, ["s1", "s2"], "left").select("doc_id", "k1", "k2", "n", "group", "lowest", "links")


def similar_documents(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """Group documents linked by similar sets of word shingles; no link is missed.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. Returns one
    row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable
    over links) and ``n_links`` (how many other documents it is linked to). A text without words is
    linked with nothing. Rows that repeat an id count as documents of their own; null ids never
    become a ``component_id`` where another id is there. Other columns are left out.
    """
    return group_rows(docs, Similarity(percent, shingle_words)).select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("lowest")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(F.col("n") > 0, F.col("links")).otherwise(0).alias("n_links"),
    )


def keep_one_of_each(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """One row of each group of similar documents, with all its columns.

    The smallest ``doc_id`` stays, and a row without an id only where no other has one. Rows are told
    apart by id and text, so what shares an id with a removed row, or lacks one too, is not touched. Of
    rows equal in both, one stays. Documents without words have no group and all stay.
    """
    key = ["k1", "k2"]
    found = group_rows(docs, Similarity(percent, shingle_words)).where("group is not null")
    found = stored(found.groupBy("group", "doc_id", *key).count(), "grouped-rows")
    first = found.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *key)).alias("first"))
    first = first.select("first.k1", "first.k2")
    repeated = stored(found.where("count > 1").join(first, key, "left_semi").select(key), "repeated-rows")
    others = found.join(first, key, "left_anti").select(key)
    packed = docs.select(F.struct("*").alias("doc"), *row_key())
    single = packed.join(bounded_broadcast(others.union(repeated)), key, "left_anti")
    one = packed.join(bounded_broadcast(repeated), key, "left_semi").dropDuplicates(key)
    return single.union(one).select("doc.*")
