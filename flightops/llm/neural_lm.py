"""Score documents with a log-bilinear language model trained by noise-contrastive estimation.

Words fall into classes: each frequent word is its own class, the others are grouped by their last
letters. A log-bilinear network predicts the class of a word from the classes before it. Below each
group of rare words stands a binary tree that deals them into cells; at every fork the same context
says which way to go. The more distinct words a corpus has, the deeper the trees. A word's share of
its cell comes from counts over the whole corpus. Together they give every text a normalised
probability.

Words never reach the driver. Documents are dealt into blocks; each block asks the buckets of its
words for their counts. Every training document takes part in the counts and, once, in the training
of the network, whose parameters are averaged over the blocks of a round.
"""

from __future__ import annotations

import copy
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.llm.corpus import stored
from flightops.llm.text import PIECE_BYTES, pieces, words

ENDINGS = 64
END = np.uint64(0xFFFFFFFFFFFFFF00)  # the key of the token that closes a text
_CODE = np.uint64(ENDINGS - 1)


@dataclass(frozen=True)
class ModelShape:
    """Sizes of the network and of its training steps."""

    frequent: int = 191  # words with a class of their own; the end of a text is one more
    width: int = 16
    context: int = 3
    noise: int = 32
    batch: int = 2048
    rounds: int = 2
    rate: float = 0.05
    seed: int = 7

    @property
    def classes(self) -> int:
        return 1 + self.frequent + ENDINGS


def tree_depth(distinct: int) -> int:
    """Forks above each cell: the cells of all trees grow with the distinct words to the power 2/3."""
    return max(0, round(math.log2(max(distinct, 1)) * 2 / 3 - math.log2(ENDINGS)))


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit key for each token of each text, its end included, and where each text's begin.

    The low bits of a key tell the class of the word's last two bytes.
    """
    keys, sizes = [], []
    for data, offsets in pieces(texts, PIECE_BYTES):
        w = words(data, offsets)
        last, before = w.data[w.ends - 1].astype(np.uint64), w.data[np.maximum(w.ends - 2, w.starts)].astype(np.uint64)
        own = w.hashes() & ~_CODE | (last * np.uint64(37) + before * np.uint64(11)) & _CODE
        keys.append(np.insert(own, w.rows[1:], END))
        sizes.append(np.diff(w.rows) + 1)
    bounds = np.concatenate([[0], *sizes]).cumsum()
    return np.concatenate([np.zeros(0, np.uint64), *keys]), bounds


def ask_counts(rows: pa.Table, buckets: int) -> pa.Table:
    """A block's distinct words by bucket, with how often its training documents have each."""
    keys, bounds = token_keys(rows["text"])
    train = np.repeat(rows["train"].to_numpy(), np.diff(bounds))
    distinct = np.unique(keys)
    count = np.zeros(len(distinct), np.int64)
    learned, times = np.unique(keys[train], return_counts=True)
    count[np.searchsorted(distinct, learned)] = times
    bucket = bucket_of(distinct, buckets)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    full = np.flatnonzero(np.diff(cuts))
    sent = [(distinct[order[cuts[b] : cuts[b + 1]]].tobytes(), count[order[cuts[b] : cuts[b + 1]]].tobytes()) for b in full]
    columns = [pa.array([rows["block"][0].as_py()] * len(full), pa.int32()), pa.array(full, pa.int32())]
    return pa.table([*columns, *(pa.array([s[k] for s in sent], pa.binary()) for k in (0, 1))], ["block", "bucket", "keys", "counts"])


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(20)) % np.uint64(buckets)).astype(np.int32)


def answer_counts(rows: pa.Table, frequent: int) -> pa.Table:
    """Sum the counts of one bucket. Each block gets those of its words back, in the order it asked.

    A row without a block has what the corpus needs: the bucket's words with their counts, and the
    commonest of them.
    """
    asked = [np.frombuffer(k, np.uint64) for k in rows["keys"].to_pylist()]
    told = [np.frombuffer(c, np.int64) for c in rows["counts"].to_pylist()]
    distinct, place = np.unique(np.concatenate(asked), return_inverse=True)
    total = np.bincount(place, np.concatenate(told), len(distinct)).astype(np.int64)
    cuts = np.cumsum([len(a) for a in asked])[:-1]
    back = [total[p].tobytes() for p in np.split(place, cuts)]
    known = total > 0
    top = np.argsort(-total, kind="stable")[: frequent + 1]
    top = top[known[top]]
    none = [None] * len(rows)
    return pa.table(
        [
            pa.array([*rows["block"].to_pylist(), None], pa.int32()),
            pa.array([*rows["bucket"].to_pylist(), rows["bucket"][0].as_py()], pa.int32()),
            pa.array([*back, total[known].tobytes()], pa.binary()),
            pa.array([*none, distinct[known].tobytes()], pa.binary()),
            pa.array([*none, int(total.sum())], pa.int64()),
            pa.array([*none, int(known.sum())], pa.int64()),
            pa.array([*none, [{"key": int(k), "n": int(n)} for k, n in zip(distinct[top].view(np.int64), total[top])]], TOP),
        ],
        ["block", "bucket", "counts", "keys", "tokens", "distinct", "top"],
    )


TOP = pa.list_(pa.struct([("key", pa.int64()), ("n", pa.int64())]))


class Classes:
    """The class of every word and, for rare words, the cell below it."""

    def __init__(self, shape: ModelShape, top: list[tuple[int, int]], tokens: int, distinct: int):
        counts = {np.int64(k).view(np.uint64): n for k, n in top}
        self.ends = counts.pop(END, 0)
        chosen = sorted(list(counts.items())[: shape.frequent])
        self.keys = np.array([k for k, _ in chosen], np.uint64)
        self.own = np.array([n for _, n in chosen], np.int64)
        self.rare = 1 + shape.frequent
        self.tokens, self.distinct = tokens, distinct
        self.depth = tree_depth(distinct)
        self.cells = ENDINGS << self.depth

    def of(self, keys: np.ndarray) -> np.ndarray:
        found = self.rare + (keys & _CODE).astype(np.int64)
        if len(self.keys):
            place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            found = np.where(self.keys[place] == keys, 1 + place, found)
        return np.where(keys == END, 0, found)

    def cell(self, keys: np.ndarray) -> np.ndarray:
        """The cell of a rare word: its ending, then as many bits of its hash as there are forks."""
        bits = keys // np.uint64(ENDINGS) % np.uint64(1 << self.depth)
        return ((keys & _CODE) << np.uint64(self.depth) | bits).astype(np.int64)

    def count_cells(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Tokens of each cell, then its distinct words."""
        rare = self.of(keys) >= self.rare
        cell = self.cell(keys[rare])
        return np.concatenate([np.bincount(cell, counts[rare], self.cells), np.bincount(cell, minlength=self.cells)])

    def sizes(self, shape: ModelShape, cell_tokens: np.ndarray) -> np.ndarray:
        """Tokens of each class."""
        size = np.zeros(shape.classes)
        size[0], size[1 : 1 + len(self.own)] = self.ends, self.own
        size[self.rare :] = cell_tokens.reshape(ENDINGS, -1).sum(axis=1)
        return size


class CellTrees:
    """A binary tree for each ending; the context decides at every fork by a logistic unit.

    The forks of a tree are numbered from 1, those below fork ``i`` are ``2i`` and ``2i + 1``. They
    start with the shares that counts give. In a cell, a word has its count plus one. All words that
    training texts lack stand beside the tree of their ending, as one more word seen once.
    """

    def __init__(self, shape: ModelShape, depth: int, cell_counts: np.ndarray):
        tokens, distinct = cell_counts.reshape(2, -1)
        self.depth, self.shape = depth, shape
        self.mass = tokens + distinct
        self.unseen = 1 / (1 + self.mass.reshape(ENDINGS, -1).sum(axis=1))
        self.vectors = np.zeros((len(self.mass), shape.width), np.float32)
        bias = np.zeros((ENDINGS, 1 << depth))
        for level in range(depth):
            below = self.mass.reshape(ENDINGS, 2 << level, -1).sum(axis=2) + 1e-9  # no way into empty cells
            bias[:, 1 << level : 2 << level] = np.log(below[:, 1::2] / below[:, ::2])
        self.bias = bias.ravel().astype(np.float32)

    def forks(self, cells: np.ndarray):
        """The fork of each word on every level, and 1 or -1 for the way it takes there."""
        tree, leaf = cells >> self.depth << self.depth, cells % (1 << self.depth) + (1 << self.depth)
        for level in range(self.depth):
            down = self.depth - level
            yield tree + (leaf >> down), (2 * (leaf >> down - 1 & 1) - 1).astype(np.float32)

    def lean(self, fork: np.ndarray, hidden: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", hidden, self.vectors[fork]) + self.bias[fork]

    def parameters(self) -> np.ndarray:
        return np.concatenate([self.vectors.ravel(), self.bias])

    def with_parameters(self, flat: np.ndarray) -> "CellTrees":
        self.vectors = flat[: self.vectors.size].reshape(self.vectors.shape).astype(np.float32)
        self.bias = flat[self.vectors.size :].astype(np.float32)
        return self

    def train(self, cells: np.ndarray, before: np.ndarray, network: "LogBilinear") -> None:
        """One pass of Adagrad steps over the words in their given order."""
        state = [np.full(x.shape, 1e-2, np.float32) for x in (self.vectors, self.bias)]
        size = 8 * self.shape.batch
        for at in range(0, len(cells), size):
            past = network.predicted(before[:, at : at + size])
            vectors, bias = np.zeros(self.vectors.shape), np.zeros(self.bias.shape)
            for fork, way in self.forks(cells[at : at + size]):
                miss = way / (1 + np.exp(np.clip(way * self.lean(fork, past), -30, 30)))
                vectors += sums_by_class(fork, miss[:, None] * past, len(vectors))
                bias += np.bincount(fork, miss, len(bias))
            for value, step, seen in zip((self.vectors, self.bias), (vectors, bias), state):
                step = (step / np.sqrt(len(past))).astype(np.float32)
                seen += step * step
                value += self.shape.rate * step / np.sqrt(seen)

    def log10(self, cells: np.ndarray, counts: np.ndarray, before: np.ndarray, network: "LogBilinear") -> np.ndarray:
        """log10 of a word's probability within its ending, after its context."""
        unseen = self.unseen[cells >> self.depth]
        found = np.log(np.maximum(1 - unseen, 1e-9) * (counts + 1) / np.maximum(self.mass[cells], 1))
        size = 8 * self.shape.batch
        for at in range(0, len(cells), size):
            past, rarity = network.predicted(before[:, at : at + size]), 1.0
            for fork, way in self.forks(cells[at : at + size]):
                rarity = rarity * (1 + np.exp(np.clip(-way * self.lean(fork, past), -30, 30)).astype(float))
            found[at : at + size] -= np.log(rarity)
        return np.where(counts > 0, found, np.log(unseen)) / np.log(10)


class LogBilinear:
    """Predicts a class by the product of its vector with the summed vectors of the context."""

    def __init__(self, shape: ModelShape, size: np.ndarray):
        draw = np.random.default_rng(shape.seed)
        k, d = shape.classes, shape.width
        self.shape = shape
        self.share = (size + 1) / (size + 1).sum()
        self.context = draw.normal(0, 0.3, (shape.context, k, d)).astype(np.float32)
        self.target = np.zeros((k, d), np.float32)
        self.bias = np.log(self.share).astype(np.float32)

    def parameters(self) -> np.ndarray:
        return np.concatenate([self.context.ravel(), self.target.ravel(), self.bias])

    def with_parameters(self, flat: np.ndarray) -> "LogBilinear":
        a, b = self.context.size, self.context.size + self.target.size
        self.context = flat[:a].reshape(self.context.shape).astype(np.float32)
        self.target = flat[a:b].reshape(self.target.shape).astype(np.float32)
        self.bias = flat[b:].astype(np.float32)
        return self

    def predicted(self, before: np.ndarray) -> np.ndarray:
        return sum(self.context[j][before[j]] for j in range(self.shape.context))

    def train(self, classes: np.ndarray, before: np.ndarray) -> None:
        """One pass of noise-contrastive estimation with Adagrad steps.

        Each true class is told from ``noise`` classes drawn by their frequency; a batch shares them.
        """
        shape, draw = self.shape, np.random.default_rng(shape_seed(classes))
        order = draw.permutation(len(classes))
        log_noise = np.log(shape.noise * self.share).astype(np.float32)
        state = [np.full(x.shape, 1e-2, np.float32) for x in (self.context, self.target, self.bias)]
        for at in range(0, len(order), shape.batch):
            pick = order[at : at + shape.batch]
            true, past = classes[pick], before[:, pick]
            noise = draw.choice(shape.classes, shape.noise, p=self.share)
            hidden = self.predicted(past)
            hit = (hidden * self.target[true]).sum(axis=1) + self.bias[true] - log_noise[true]
            miss = hidden @ self.target[noise].T + self.bias[noise] - log_noise[noise]
            up = 1 / (1 + np.exp(np.clip(hit, -30, 30)))  # how far a true class is from certain
            down = -1 / (1 + np.exp(np.clip(-miss, -30, 30)))
            into_hidden = up[:, None] * self.target[true] + down @ self.target[noise]
            target = sums_by_class(true, up[:, None] * hidden, shape.classes)
            np.add.at(target, noise, down.T @ hidden)
            bias = np.bincount(true, up, shape.classes)
            np.add.at(bias, noise, down.sum(axis=0))
            context = np.stack([sums_by_class(p, into_hidden, shape.classes) for p in past])
            for value, step, seen in zip((self.context, self.target, self.bias), (context, target, bias), state):
                step = (step / np.sqrt(len(pick))).astype(np.float32)
                seen += step * step
                value += shape.rate * step / np.sqrt(seen)

    def log10(self, classes: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Normalised log10 probability of each class after its context, by batched products."""
        found, size = np.empty(len(classes)), 512  # a batch of logits fits the processor's cache
        for at in range(0, len(classes), size):
            own = classes[at : at + size]
            logits = self.predicted(before[:, at : at + size]) @ self.target.T
            logits += self.bias
            logits -= logits.max(axis=1, keepdims=True)
            true = logits[np.arange(len(own)), own]
            found[at : at + size] = true - np.log(np.exp(logits, out=logits).sum(axis=1))
        return found / np.log(10)


def shape_seed(classes: np.ndarray) -> int:
    """A seed that depends on the tokens alone, so a repeated task trains the same."""
    return int(classes[:100_000].sum()) * 1009 + len(classes)


def sums_by_class(of: np.ndarray, rows: np.ndarray, classes: int) -> np.ndarray:
    width = rows.shape[1]
    cells = (of[:, None] * width + np.arange(width)).ravel()
    return np.bincount(cells, rows.ravel(), classes * width).reshape(classes, width)


def contexts(classes: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """The classes 1, 2, ... places before each token; 0, the end, before a text begins."""
    since = np.arange(len(classes)) - np.repeat(bounds[:-1], np.diff(bounds))
    return np.stack([np.where(since >= j, np.roll(classes, j), 0) for j in range(1, size + 1)])


def added(rows: DataFrame, parts: int) -> tuple[np.ndarray | None, int]:
    """Sum the arrays in ``learned`` over all rows, and count the rows.

    They are first added up in about as many groups as each group has rows.
    """

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x) for x in table["learned"].to_pylist())
        return pa.table([pa.array([len(table)], pa.int64()), pa.array([total.tobytes()], pa.binary())], ["n", "total"])

    groups = rows.groupBy((F.col("block") % math.isqrt(parts)).alias("group"))
    sums = groups.applyInArrow(add, "n bigint, total binary").collect()
    return (sum(np.frombuffer(r["total"]) for r in sums) if sums else None), sum(r["n"] for r in sums)


def score_documents(docs: DataFrame, training: Column, shape: ModelShape = ModelShape()) -> DataFrame:
    """Score every ``text`` with a model learned from the rows where ``training`` is true.

    Tokens are runs of characters other than ASCII white space, A-Z in lower case, then one end. A
    null text is empty and has only the end. Returns one row per input row: ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens that training texts have), ``train_tokens``, ``base_score``
    (log10 probability under add-one word frequencies) and ``score`` (log10 probability under the
    network). Without training rows nothing is known and all classes are equally likely.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int").alias("block")
    rows = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("train"), block)
    blocks = rows.repartition(parts, "block")

    asked = blocks.groupBy("block").applyInArrow(
        lambda t: ask_counts(t, parts), "block int, bucket int, keys binary, counts binary"
    )
    summed = (
        "block int, bucket int, counts binary, keys binary, tokens bigint, distinct bigint, "
        "top array<struct<key:bigint,n:bigint>>"
    )
    told = stored(asked.groupBy("bucket").applyInArrow(lambda t: answer_counts(t, shape.frequent), summed), "word-counts")

    overall = told.where("block is null")
    common = overall.select(F.inline("top")).orderBy(F.desc("n"), "key").limit(shape.frequent + 1)
    size = overall.agg(F.sum("tokens").alias("tokens"), F.sum("distinct").alias("distinct")).first()
    classes = Classes(shape, [(r["key"], r["n"]) for r in common.collect()], size["tokens"] or 0, size["distinct"] or 0)

    def count_cells(batches):
        for batch in batches:
            for bucket, keys, counts in zip(*(batch[k].to_pylist() for k in ("bucket", "keys", "counts"))):
                found = classes.count_cells(np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.int64))
                yield pa.record_batch([pa.array([bucket], pa.int32()), pa.array([found.tobytes()], pa.binary())], ["block", "learned"])

    found, _ = added(overall.select("bucket", "keys", "counts").mapInArrow(count_cells, "block int, learned binary"), parts)
    cell_counts = np.zeros(2 * classes.cells) if found is None else found
    model = LogBilinear(shape, classes.sizes(shape, cell_counts[: classes.cells]))
    trees = CellTrees(shape, classes.depth, cell_counts)

    def fit(table: pa.Table) -> pa.Table:
        keys, bounds = token_keys(table["text"])
        of = classes.of(keys)
        before = contexts(of, bounds, shape.context)
        own, below = copy.deepcopy(model), copy.deepcopy(trees)
        own.train(of, before)
        rare = of >= classes.rare
        below.train(classes.cell(keys[rare]), before[:, rare], own)
        learned = np.concatenate([own.parameters(), below.parameters()]).astype(float)
        return pa.table([table["block"][:1], pa.array([learned.tobytes()], pa.binary())], ["block", "learned"])

    for turn in range(shape.rounds):
        part = blocks.where(F.col("train") & (F.col("block") % shape.rounds == turn))
        total, learners = added(part.groupBy("block").applyInArrow(fit, "block int, learned binary"), parts)
        if learners:
            mean, own = total / learners, len(model.parameters())
            model.with_parameters(mean[:own])
            trees.with_parameters(mean[own:])

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        keys, bounds = token_keys(table["text"])
        distinct = np.unique(keys)
        order = np.argsort(bucket_of(distinct, parts), kind="stable")
        sent = replies["counts"].to_pylist()
        count = np.empty(len(distinct), np.int64)
        count[order] = np.concatenate([np.frombuffer(sent[k], np.int64) for k in np.argsort(replies["bucket"].to_numpy())])
        count = count[np.searchsorted(distinct, keys)]
        of = classes.of(keys)
        base = np.log10((count + 1) / (classes.tokens + classes.distinct + 1))
        before = contexts(of, bounds, shape.context)
        neural = model.log10(of, before)
        rare = of >= classes.rare
        neural[rare] += trees.log10(classes.cell(keys[rare]), count[rare], before[:, rare], model)
        size = np.diff(bounds)
        columns = [np.add.reduceat(x, bounds[:-1]) for x in ((count > 0).astype(np.int64), base, neural)]
        total = np.full(len(size), classes.tokens)
        names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        return pa.table([table["doc_id"], size, columns[0], total, *columns[1:]], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    answers = told.where("block is not null").select("block", "bucket", "counts")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, result)
