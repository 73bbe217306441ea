"""Line dedup, language identification and quality rules on small, odd inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightops.llm.language import fit_language_model, identify_language
from flightops.llm import line_dedup
from flightops.llm.line_dedup import drop_common_lines
from flightops.llm.quality_rules import METRICS, apply_host_verdicts, quality_metrics
from tests.llm import plain

DOCS = "doc_id bigint, text string, source string"

# Texts made up for these tests: shared lines, odd white space, symbols, nulls, one very long text.
TEXTS = {
    1: "Menu\nfirst body line\nFooter é",
    2: " menu \t\nsecond\x85 body\n\nFOOTER é",
    3: "MENU\n\x0bFooter é\r\nthird\n",
    4: None,
    5: "",
    6: "\n\n",
    7: "menu",
    8: "a b c d e a b c d e f g\na b c d e\nx\nx\n x\n#*$ %&|<>",
    9: "É menu\nFooter É",
    10: "one two three four five\n" * 3000 + "menu\n",
    11: "x" * 70_000,
    12: "one two three four five one two three four",
    13: "five\none two three four five",
}


def rows(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "host" if i % 3 else None) for i, t in texts.items()], DOCS).repartition(3)


@pytest.mark.parametrize("least", [2, 4])
def test_common_lines_match_plain_version(spark, least):
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in drop_common_lines(rows(spark), least).collect()}
    assert got == plain.common_lines(TEXTS, least)


def test_common_lines_keep_one_when_asked(spark):
    kept = drop_common_lines(rows(spark, {1: "same\na", 2: "same\nb", 3: "Same"}), 2, keep_first=True).collect()
    assert sum("same" in r.text.lower() for r in kept) == 1


def test_common_lines_with_repeated_rows_null_ids_and_clashing_columns(spark):
    docs = spark.createDataFrame(
        [(1, "x\ny", 5), (1, "x\ny", 5), (None, "x", 6), (None, None, 7)], "doc_id bigint, text string, bits int"
    )
    docs = docs.withColumn("n_lines", F.lit("old")).withColumn("k1", F.lit("own"))
    kept = drop_common_lines(docs, 2)
    assert kept.columns == ["doc_id", "text", "bits", "n_lines", "k1", "n_dropped"]
    assert sorted((r.bits, r.text, r.n_lines, r.k1) for r in kept.collect()) == [
        (5, "y", 2, "own"), (5, "y", 2, "own"), (6, "", 1, "own"), (7, "", 1, "own"),
    ]
    assert drop_common_lines(docs.limit(0), 2).count() == 0


def test_quality_counts_match_plain_version(spark):
    got = {r.doc_id: tuple(r[m] for m in METRICS) for r in quality_metrics(rows(spark)).collect()}
    assert got == {i: plain.quality(t) for i, t in TEXTS.items()}


def test_host_verdicts_shrink_small_hosts(spark):
    good, bad = " ".join(f"w{k}" for k in range(20)), "too short"
    listed = [(good, "large")] * 40 + [(bad, "broken")] * 40 + [(bad, "tiny")] + [(good, None)] * 5 + [(good, "tiny")]
    docs = spark.createDataFrame([(i, t, h) for i, (t, h) in enumerate(listed)], DOCS)
    judged = apply_host_verdicts(quality_metrics(docs.withColumn("host", F.lit("own"))))
    kept = {(r.source, r.base_failed): (r.kept, r.host_rate) for r in judged.collect()}
    assert kept["large", False][0] and kept[None, False][0] and not kept["broken", True][0]
    assert 0 < kept["large", False][1] < 0.1 < 0.9 < kept["broken", True][1] < 1
    assert apply_host_verdicts(quality_metrics(docs.limit(0))).count() == 0


# Sentences made up for the language tests.
SPEECH = {
    "en": "the house of the north and that which was with them over there",
    "de": "das haus der nordsee und die stadt ist nicht weit von hier entfernt",
    "fr": "la maison est dans une rue avec les enfants qui jouent près des arbres",
}


def spoken(lang: str, k: int) -> str:
    words = SPEECH[lang].split()
    return " ".join(words[(k * 7 + j * (k % 5 + 1)) % len(words)] for j in range(12))


def test_language_on_held_out_texts(spark):
    train = spark.createDataFrame([(spoken(x, k), x) for x in SPEECH for k in range(40)], "text string, lang string")
    model = fit_language_model(train.union(spark.createDataFrame([(None, "en"), ("a b", None)], train.schema)))
    test = [(1000 * j + k, spoken(x, k), x) for j, x in enumerate(SPEECH) for k in range(40, 60)]
    odd = [(100, None, "und"), (101, "12 %% 3\n", "und"), (102, "", "und"), (103, "the house " * 30_000, "en")]
    docs = spark.createDataFrame(test + odd, "doc_id bigint, text string, score string")
    found = identify_language(docs.withColumn("near", F.lit(1)), model)
    got = found.join(spark.createDataFrame([(i, x) for i, _, x in test + odd], "doc_id bigint, want string"), "doc_id")
    rows = got.collect()
    assert all(r.lang_pred == r.want for r in rows)
    assert all(0 <= r.score <= 1 for r in rows) and all(r.rejected == (r.want == "und") for r in rows)


def test_language_rejects_what_is_far_from_every_centroid(spark):
    train = spark.createDataFrame([(spoken("en", k), "en") for k in range(40)], "text string, lang string")
    docs = spark.createDataFrame([(1, "жзйклмнпрст фхцчшщъыь эюя", "s"), (2, spoken("en", 50), "s")], DOCS)
    found = {r.doc_id: r.rejected for r in identify_language(docs, fit_language_model(train)).collect()}
    assert found == {1: True, 2: False}


def test_language_without_labelled_rows(spark):
    model = fit_language_model(spark.createDataFrame([], "text string, lang string"))
    assert [r.lang_pred for r in identify_language(rows(spark, {1: "any text"}), model).collect()] == ["und"]


def test_blank_lines_are_not_exchanged(spark):
    """Empty lines, which may be a third of all, stay where they are; long texts keep every line in place."""
    long = "\n".join(["", " ", "x"][k % 3] + ("" if k % 500 else str(k)) for k in range(3000))
    texts = {1: long, 2: "\n" * 5000, 3: "x", 4: None}
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in drop_common_lines(rows(spark, texts), 2).collect()}
    assert got == plain.common_lines(texts, 2)
    keyed = spark.createDataFrame([(1, 1, "\n\n \n")], "k1 long, k2 long, text string")
    found = line_dedup.line_bitmaps(keyed, 1, False).collect()
    assert [(r.n_dropped, r.bits) for r in found] == [(0, [0])]
