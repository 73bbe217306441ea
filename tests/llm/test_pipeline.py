"""The staged pipeline on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline
from flightops.llm.jaccard_join import keep_one_of_each


def sentence(draw: random.Random, n: int) -> str:
    return " ".join("the and of house with river stone".split()[draw.randrange(7)] + str(draw.randrange(90)) for _ in range(n))


def test_stages_drop_what_they_should(spark, tmp_path):
    draw = random.Random(5)
    texts = {k: sentence(draw, 60) for k in range(40)}
    passage = sentence(draw, 20)
    texts |= {50: texts[3], 51: texts[4] + " end", 52: f"{texts[5][:90]} {passage}", 53: None, 54: "12 34 %"}
    texts |= {k: f"{sentence(draw, 40)}\nShared notice" for k in range(60, 72)}
    docs = [(k, t, "en", "host", len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == set(texts) - {50, 51, 52, 53, 54}
    assert kept.columns == ["doc_id", "lang", "source", "n_chars", "token_ids"]


def test_one_of_many_copies_stays_whole(spark, tmp_path):
    draw = random.Random(8)
    lines = [sentence(draw, 9) for _ in range(30)]
    lines[20] = lines[10]
    near = [[*lines[:k], sentence(draw, 9), *lines[k + 1 :]] for k in range(12)]
    copies = {k: "\n".join(x) for k, x in enumerate([lines] * 12 + near)}
    texts = copies | {k: sentence(draw, 60) for k in range(50, 70)}
    docs = [(k, t, "en", len(t)) for k, t in texts.items()]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = pipeline.run(spark, str(tmp_path)).collect()
    assert all(r.token_ids for r in kept)
    whole = [r.doc_id for r in kept if r.n_chars == len(texts[r.doc_id])]
    assert sum(k in copies for k in whole) == 1 and set(whole) - set(copies) == set(range(50, 70))


def test_one_of_each_group_stays(spark):
    same = "one two three four five six seven"
    docs = spark.createDataFrame([(3, same), (2, same), (None, same), (4, ""), (5, None), (None, "x")], "doc_id int, text string")
    assert sorted((r.doc_id or 0, r.text or "") for r in keep_one_of_each(docs).collect()) == [(0, "x"), (2, same), (4, ""), (5, "")]


def test_rows_that_share_an_id_with_a_copy_stay(spark):
    same, other = "one two three four five six seven", "eight nine ten eleven twelve"
    docs = [(1, same, "a"), (2, same, "b"), (2, "alone", "c"), (None, other, "d"), (None, other.upper(), "e"), (None, "free", "f"), (3, "again", "g"), (3, "again", "g")]
    kept = keep_one_of_each(spark.createDataFrame(docs, "doc_id int, text string, k1 string"))
    assert kept.columns == ["doc_id", "text", "k1"]
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept.collect()) == [(0, other), (0, "free"), (1, same), (2, "alone"), (3, "again")]
