"""Phrase mining against a plain version, on test tables and on odd rows made up here."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from flightops.llm import phrases
from flightops.llm.jobs import run_mine_phrases
from tests.conftest import scale_dir
from tests.llm import plain


def mined(rows, longest=3, least=10, top=2000):
    """The rows that ``mine_phrases`` returns for (lang, text) pairs, straight from the definition."""
    count, total = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(plain.LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            count.update(
                (lang or "und", *words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)
            )
    found = {p: a for p, a in count.items() if a >= least and len(p) > 2}
    held = Counter()
    for (lang, *words), a in found.items():
        for n in range(2, len(words)):
            for k in range(len(words) - n + 1):
                inner = (lang, *words[k : k + n])
                held[inner] = max(held[inner], a)
    out = []
    for (lang, *words), a in found.items():
        cuts = [(count[lang, *words[:k]], count[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, (left, right) = min((10**6 * a * a // (c[0] * c[1]), k, c) for k, c in enumerate(cuts))
        if 100 * held[lang, *words] < 50 * a:
            out.append((lang, -score, -a, " ".join(words).encode(), left, right))
    ranked, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(out):
        rank[lang] += 1
        if rank[lang] <= top:
            ranked.append((lang, rank[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return ranked


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_equal_the_plain_version(spark, folder):
    docs = spark.read.parquet(f"{scale_dir(folder)}/documents.parquet").select("lang", "text").collect()
    found = run_mine_phrases(spark, scale_dir(folder))
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == mined(docs)


@pytest.mark.parametrize("longest", [2, 4])
def test_odd_rows_in_small_shards(spark, monkeypatch, longest):
    monkeypatch.setattr(phrases, "FILTER_BITS", 1 << 16)  # so small that rare phrases pass too
    draw = np.random.default_rng(2)
    texts = [" ".join(np.array(["a", "B", "c,", "d", "É\t", "f.", "x\x00\xa0y"])[draw.integers(7, size=40)]) for _ in range(300)]
    rows = [("en" if k % 3 else None, t) for k, t in enumerate(texts)]
    rows += [("und", "a b"), ("fr", None), ("fr", ""), (None, "\n;\n"), ("fr", "la la " * 9000), ("fr", "z" * 40_000)]
    rows += [("de", "one row again and again")] * 50
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, n int, w1 int").repartition(3)
    found = phrases.mine_phrases(docs, longest, 10, 30, shard_bytes=5000)
    assert sorted(map(tuple, found.collect())) == mined(rows, longest, 10, 30)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert phrases.mine_phrases(docs).count() == 0
