"""Clean a table of documents in stages, each written to the shared folder before the next begins.

Every stage takes ``(spark, docs, folder)`` and returns the documents that stay, with the columns they
came with; the last one returns their tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.llm.bpe import encode_texts
from flightops.llm.corpus import read_table, stored
from flightops.llm.decontaminate import remove_contaminated
from flightops.llm.jaccard_join import keep_one_of_each
from flightops.llm.language import fit_language_model, identify_language
from flightops.llm.line_dedup import WHITE_SPACE, drop_common_lines


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in no known language."""
    packed = docs.select(F.struct("*").alias("doc"), "text")
    found = identify_language(packed, fit_language_model(docs.select("text", "lang")))
    return found.where("not rejected").select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that stand in ten documents or more from all but one of them.

    Documents of which nothing is left are dropped. ``n_chars`` is brought up to date.
    """
    kept = drop_common_lines(docs, min_docs=10, keep_first=True)
    kept = kept.where((F.col("n_dropped") == 0) | (F.btrim("text", F.lit(WHITE_SPACE)) != ""))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return keep_one_of_each(docs, percent=80, shingle_words=5)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, by the vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).drop("text")


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the table ``documents`` of ``folder`` through all stages."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
