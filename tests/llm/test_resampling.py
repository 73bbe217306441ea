"""Importance resampling against a plain version, on test tables and on odd rows made up here."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightops.llm import resampling
from flightops.llm.jobs import run_resample_documents
from tests.conftest import scale_dir
from tests.llm import plain

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def grams(text: str | None, longest: int) -> tuple[int, list[int]]:
    words = WORD.findall((text or "").translate(plain.LOWER))
    runs = (" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1))
    return len(words), [zlib.crc32(r.encode()) % resampling.BUCKETS for r in runs]


def resampled(rows, target, longest=1, percent=10, least=20):
    """(id, features, weight, score, rank) of every row, straight from the definition."""
    size = resampling.BUCKETS
    found = [(i, *grams(t, longest)) for i, t in rows]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for x in target for b in grams(x, longest)[1])
    s_all, t_all = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s_all + size) / ((s[b] + 1) * (t_all + size)))) for b in range(size)]
    out, plays = [], []
    for i, words, f in found:
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        out.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
        plays.append(words >= least)
    order = sorted((k for k, p in enumerate(plays) if p), key=lambda k: (-out[k][3], out[k][0] is not None, out[k][0]))
    for rank, k in enumerate(order[: percent * len(order) // 100], 1):
        out[k][4] = rank
    return sorted(map(tuple, out), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_equal_the_plain_version(spark, folder):
    docs = spark.read.parquet(f"{scale_dir(folder)}/documents.parquet").select("doc_id", "text").collect()
    target = [r.text for r in spark.read.parquet(f"{scale_dir(folder)}/benchmark.parquet").collect()]
    found = run_resample_documents(spark, scale_dir(folder)).collect()
    assert sorted(map(tuple, found), key=repr) == resampled(docs, target)


def test_odd_rows_and_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(resampling, "MAX_RANGES", 20)
    draw = np.random.default_rng(1)
    texts = [" ".join(f"W{x}" for x in draw.integers(40, size=draw.integers(1, 30))) for _ in range(600)]
    rows = [(k % 500, t) for k, t in enumerate(texts)]  # some ids stand for two texts
    rows += [(None, texts[0]), (None, None), (700, ""), (701, "?!"), (702, "é日 x" * 9000), (703, "y" * 50_000)]
    rows += [(800, "w1 w2 w3 " * 8)] * 300  # one row again and again
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("score", F.lit("own")).withColumn("row", F.lit(1))
    target = ["W1 w2; w3", None, "z" * 100]
    found = resampling.resample(docs.repartition(5), spark.createDataFrame([(t,) for t in target], "text string"), 50, 8, 3)
    assert found.columns == ["doc_id", "row", "n_words", "n_features", "weight", "score", "rank"]
    got = [tuple(r) for r in found.select("doc_id", "n_features", "weight", "score", "rank").collect()]
    want = resampled(rows, target, 3, 50, 8)
    assert sorted((r[4] for r in got if r[4])) == list(range(1, sum(r[4] is not None for r in want) + 1))
    assert sorted(got, key=repr) == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id int, text string")
    assert resampling.resample(docs.limit(0), docs).count() == 0
    assert [r["rank"] for r in resampling.resample(docs, docs.limit(0), 100, 1).collect()] == [1]
