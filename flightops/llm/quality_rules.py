"""Quality rules for documents, and verdicts on the hosts that break them too often.

A host with three documents says little about itself, one with a million says a lot. The failure
rate of each host is therefore shrunk towards the rate of all hosts, by a beta prior fitted to the
hosts themselves, before it is held against the limit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.llm.text import SPACE, Words, mix, pieces, shingles, words
from flightops.operators.lookups import bounded_broadcast

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW = 5
SYMBOL = np.zeros(256, bool)
SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each two bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def repeated_lines(w: Words) -> np.ndarray:
    """For each row, the lines with a word that equal an earlier line of the row."""
    feeds = np.flatnonzero(w.data == 10)
    inner = w.offsets[1:-1]
    starts = np.union1d(np.concatenate([[0], feeds + 1]), inner)
    ends = np.append(starts[1:], len(w.data))
    ends = ends - ((ends > starts) & (w.data[np.maximum(ends, 1) - 1] == 10))
    row = np.searchsorted(w.offsets, starts, "right") - 1
    solid = np.concatenate([[0], np.cumsum(~SPACE[w.data])])
    full = (starts < len(w.data)) & (solid[ends] > solid[starts])
    key = mix(w.hash_spans(starts[full], ends[full]) + row[full].astype(np.uint64))
    _, first = np.unique(key, return_index=True)
    n = len(w.offsets) - 1
    return np.bincount(row[full], minlength=n) - np.bincount(row[full][first], minlength=n)


def repeated_words(w: Words) -> np.ndarray:
    """For each row, the words in a window of five words that the row holds twice or more."""
    row = w.row_of_word()
    window = shingles(w.hashes(), WINDOW)
    if not len(window):
        return np.zeros(len(w.rows) - 1, np.int64)
    inside = np.flatnonzero(row[: len(window)] == row[WINDOW - 1 :])
    key = mix(window[inside] + row[inside].astype(np.uint64))
    _, group, count = np.unique(key, return_inverse=True, return_counts=True)
    twice = inside[count[group] > 1]
    cover = np.zeros(len(row) + 1, np.int64)
    cover[twice] += 1
    cover[twice + WINDOW] -= 1
    return per_row(np.cumsum(cover[:-1]) > 0, w.rows)


def measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    w = words(data, offsets, lower=False)
    opens = ((data & 0xC0) != 0x80) & ~SPACE[data]
    return [np.diff(w.rows), per_row(opens, offsets), per_row(SYMBOL[data], offsets), repeated_lines(w), repeated_words(w)]


def text_metrics(texts: pa.Array) -> pa.Array:
    found = [measure(*part) for part in pieces(texts)]
    columns = [np.concatenate([f[i] for f in found] or [np.zeros(0)]).astype(np.int64) for i in range(len(METRICS))]
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], list(METRICS))


def quality_metrics(docs: DataFrame) -> DataFrame:
    """Add word, symbol and repetition counts and ``base_failed`` to every row.

    Words are runs of characters other than ASCII white space; a null text has none. ``base_failed``
    is true with under ten words, or with over a fifth of the words in repeated five-word windows.
    """
    names = {*METRICS, "base_failed"}
    counted = F.arrow_udf(text_metrics, "struct<" + ",".join(f"{m}:bigint" for m in METRICS) + ">")
    packed = docs.select(F.struct("*").alias("doc"), counted("text").alias("m"))
    failed = (F.col("m.n_words") < 10) | (100 * F.col("m.n_repeat_words") > 20 * F.col("m.n_words"))
    rest = (F.col("doc").getField(c).alias(c) for c in docs.columns if c not in names)
    return packed.select(*rest, *(F.col(f"m.{m}").alias(m) for m in METRICS), failed.alias("base_failed"))


def host_verdicts(measured: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """One row per host: documents, failed documents, shrunk failure rate, and ``host_kept``.

    The beta prior has the mean failure rate of all documents, and a weight that fits how much the
    hosts' own rates differ (method of moments). A document fails if it breaks a base rule, or if
    over a tenth of its word characters are symbols.
    """
    failed = F.col("base_failed") | (10 * F.col("n_symbols") > F.col("word_chars"))
    hosts = measured.groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("host_docs"), F.count_if(failed).alias("host_failed")
    )
    rate = F.col("host_failed") / F.col("host_docs")
    n, mean, square, inverse = hosts.agg(
        F.count(F.lit(1)), F.sum("host_failed") / F.sum("host_docs"), F.avg(rate * rate) - F.avg(rate) ** 2, F.avg(1 / F.col("host_docs"))
    ).first()
    weight = 1.0
    if n and 0 < mean < 1:
        noise = mean * (1 - mean)
        between = max(square - noise * inverse, noise * 1e-6)  # what sampling alone doesn't explain
        weight = max(noise / between - 1, 1.0)
    shrunk = (F.col("host_failed") + F.lit(weight * (mean or 0.0))) / (F.col("host_docs") + F.lit(weight))
    return hosts.withColumn("host_rate", shrunk).withColumn("host_kept", F.col("host_rate") <= max_rate)


def apply_host_verdicts(measured: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """Add ``host_rate`` and ``kept`` to rows from ``quality_metrics``.

    ``kept`` is false for a document that failed the base rules or whose host is rejected. Rows with
    a null host form one host. ``measured`` is read twice, so store it first when it is costly.
    """
    measured = measured.drop("host_rate", "kept")
    verdicts = bounded_broadcast(host_verdicts(measured, host, max_rate).select("host", "host_rate", "host_kept"))
    packed = measured.select(F.struct("*").alias("doc"), F.col(host).alias("own_host"))
    joined = packed.join(verdicts, F.col("own_host").eqNullSafe(F.col("host")), "left")
    kept = ~F.col("doc.base_failed") & F.col("host_kept")
    return joined.select("doc.*", "host_rate", kept.alias("kept"))
