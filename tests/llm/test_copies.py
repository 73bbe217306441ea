"""Repeated strings, similar documents, components and benchmark passages against plain versions."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flightops.llm.components import connected_components
from flightops.llm.decontaminate import find_passages, remove_contaminated
from flightops.llm.corpus import stored
from flightops.llm.jaccard_join import similar_documents
from flightops.llm.substring_dedup import Block, remove_repeated_strings
from flightops.llm.suffixes import DEPTH, suffix_order
from tests.llm import plain

DOCS = "doc_id bigint, text string"


def words(draw: random.Random, n: int, of: int = 400) -> list[str]:
    return [f"w{draw.randrange(of)}" for _ in range(n)]


def near_copies(seed: int) -> dict[int, str | None]:
    """Made-up texts: exact copies, near copies with few or many changes, shared passages, odd rows."""
    draw = random.Random(seed)
    texts: list[str | None] = [None, "", " \n", "one", "One", "one two", "two one", "a b c", "a b c d", "é" * 60, "é" * 61]
    shared = " ".join(words(draw, 30))
    for _ in range(12):
        base = words(draw, draw.choice([8, 40, 120, 300]))
        for _ in range(draw.randrange(1, 7)):
            copy = list(base)
            for _ in range(draw.randrange(0, 4)):
                copy[draw.randrange(len(copy))] = draw.choice(base + ["new"])
            texts.append(" ".join(copy) + ("\n" + shared if draw.random() < 0.3 else ""))
    texts += ["ab" * 3000, "b" + "ab" * 40, "x" * 200, "x" * 51]
    draw.shuffle(texts)
    return dict(enumerate(texts, 5))


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_strings_match_plain_version(spark, seed):
    texts = near_copies(seed)
    docs = spark.createDataFrame(list(texts.items()), DOCS).withColumn("block", F.lit("own")).repartition(3)
    rows = remove_repeated_strings(docs).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, plain.sha(bytes(r.kept))) for r in rows}
    assert got == plain.repeated_bytes(texts)


def test_block_does_not_depend_on_row_order():
    draw = random.Random(4)
    texts = [" ".join(words(draw, 9000)) for _ in range(6)]
    table = pa.table({"doc_id": list(range(6)), "text": texts})
    one, two = Block(table, 50, 3), Block(table.take([4, 1, 5, 0, 3, 2]), 50, 3)
    assert (one.runs.start == two.runs.start).all() and (one.anchors == two.anchors).all()


def test_repeated_strings_with_repeated_and_null_ids(spark):
    text = "the same long sentence in every one of these made-up rows, more than fifty bytes"
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text), (None, None)], DOCS)
    rows = remove_repeated_strings(docs).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (0, 80), (1, 0), (1, 0), (2, 80)]
    assert remove_repeated_strings(docs.limit(0)).count() == 0


@pytest.mark.parametrize("letters", [1, 2, 200])
def test_suffix_order_is_lexicographic(letters):
    text = np.random.default_rng(letters).integers(1, 1 + letters, 3000).astype(np.uint8)
    text = np.concatenate([text, np.zeros(64, np.uint8)])
    starts = np.arange(0, 2900, 1)
    order = suffix_order(text, starts)
    found = [text[i : i + DEPTH - 4].tobytes() for i in order]
    assert sorted(order) == list(starts) and found == sorted(found)


@pytest.mark.parametrize("percent,size", [(90, 3), (80, 5), (60, 1)])
def test_similar_documents_match_plain_version(spark, percent, size):
    texts = near_copies(percent)
    docs = spark.createDataFrame(list(texts.items()), DOCS).withColumn("s1", F.lit("own")).repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similar_documents(docs, percent, size).collect()}
    assert got == plain.similar(texts, percent, size)


def test_large_cluster_is_searched_in_chunks(spark, monkeypatch):
    draw = random.Random(3)
    base = words(draw, 100)
    texts = {k: " ".join(base[: 70 + k] + words(draw, 3)) for k in range(30)}
    monkeypatch.setattr("flightops.llm.jaccard_join.CHUNK_SHINGLES", 500)
    docs = spark.createDataFrame(list(texts.items()), DOCS)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similar_documents(docs, 85, 3).collect()}
    assert got == plain.similar(texts, 85)


def test_unlike_documents_that_chain_together_are_not_searched(spark, monkeypatch):
    draw = random.Random(6)
    parts = [" ".join(words(draw, 12, 10**6)) for _ in range(41)]
    texts = {k: " ".join([parts[k], *words(draw, 80, 10**6), parts[k + 1]]) for k in range(40)}
    texts |= {k: f"{texts[k - 50]} more" for k in range(50, 53)}
    searched = []

    def spy(df, purpose):
        kept = stored(df, purpose)
        searched.extend([kept.count()] if purpose == "cluster-members" else [])
        return kept

    monkeypatch.setattr("flightops.llm.jaccard_join.stored", spy)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similar_documents(spark.createDataFrame(list(texts.items()), DOCS), 80, 3).collect()}
    assert got == plain.similar(texts, 80) and searched == [6]


@pytest.mark.parametrize("compared", [5, 1000])
def test_links_of_very_common_keys_lose_no_similar_sets(spark, monkeypatch, compared):
    draw = random.Random(8)
    base = words(draw, 60)
    texts = {k: " ".join([*base[: 40 + k % 20], *words(draw, 2)]) for k in range(60)}
    monkeypatch.setattr("flightops.llm.jaccard_join.COMPARED", compared)
    docs = spark.createDataFrame(list(texts.items()), DOCS)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    try:
        got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similar_documents(docs, 85, 3).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == plain.similar(texts, 85)


def test_similar_documents_with_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(4, "a b c d"), (4, "a b c d"), (None, "A b c  d"), (None, None), (2, "x")], DOCS)
    rows = similar_documents(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.n_links) for r in rows) == [(0, 0, 0), (0, 4, 2), (2, 2, 0), (4, 4, 2), (4, 4, 2)]
    assert similar_documents(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(k + 1, k) for k in range(100, 140)] + [(7, k) for k in range(8, 30)] + [(3, 3), (None, 4), (50, 51), (51, 50)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    nodes = sorted({x for a, b in links if a is not None for x in (a, b)})
    assert got == plain.components(nodes, [x for x in links if x[0] is not None])


def test_passages_are_found_with_changed_words(spark):
    draw = random.Random(9)
    items = {k: words(draw, 20 + k, 5000) for k in range(8)}
    bench = [(k, " ".join(w)) for k, w in items.items()] + [(90, None), (91, "too short"), (0, " ".join(items[0]))]
    body = lambda: " ".join(words(draw, 50, 5000))
    changed = list(items[2])
    changed[3] = changed[9] = changed[15] = "CHANGED"
    half = " ".join(items[3][5:18])
    docs = {
        1: f"{body()} {' '.join(items[1]).upper()}\n{body()}", 2: f"{body()} {' '.join(changed)}", 3: half, 4: body(), 5: None, 6: "",
        7: " ".join(items[4][:12]), 8: " ".join(items[5] + items[6]), 9: " ".join(items[4][12:]), 10: f"{body()} " * 500 + half,
    }
    frame = spark.createDataFrame(list(docs.items()), DOCS).withColumn("overlaps", F.lit("own")).coalesce(1)
    benchmark = spark.createDataFrame(bench, "item_id int, text string")
    found = {r.doc_id: {o.item_id: o.words for o in r.overlaps} for r in find_passages(frame, benchmark).collect()}
    assert found == {1: {1: 21}, 2: {2: 19}, 3: {3: 13}, 4: {}, 5: {}, 6: {}, 7: {}, 8: {5: 25, 6: 26}, 9: {}, 10: {3: 13}}
    clean = remove_contaminated(frame, benchmark)
    assert clean.columns == frame.columns and {r.doc_id for r in clean.collect()} == {4, 5, 6, 7, 9}
    assert all(not r.overlaps for r in find_passages(frame, benchmark.limit(0)).collect())


def test_short_passages_are_found_when_all_words_match(spark):
    bench = [(1, "Who built the old bridge?"), (2, "who built the OLD bridge?"), (3, "seven"), (4, " \n"), (5, " ".join("abcdefghijkl"))]
    docs = {
        1: "x who built\nthe old bridge? y who built the old bridge?", 2: "who built the new bridge?", 3: "and who built the", 4: "old bridge? seven",
        5: None, 6: "", 7: "z " + " ".join("abcdefghijkl"), 8: " ".join("abcdefghijk"),
    }
    frame = spark.createDataFrame(list(docs.items()), DOCS).coalesce(1)
    found = find_passages(frame, spark.createDataFrame(bench, "item_id int, text string")).collect()
    assert {r.doc_id: {o.item_id: o.words for o in r.overlaps} for r in found if r.overlaps} == {1: {1: 5, 2: 5}, 4: {3: 1}, 7: {5: 12}}
