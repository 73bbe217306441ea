"""Corpus jobs over a folder of Parquet tables: each takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.llm import (
    bpe,
    chat,
    decontaminate,
    jaccard_join,
    language,
    line_dedup,
    neural_lm,
    phrases,
    quality_rules,
    resampling,
    sentence_pieces,
    substring_dedup,
    url_rules,
)
from flightops.llm.corpus import read_table, stored


def remainder(modulus: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``modulus``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a digest of every document after lines found in ten documents are dropped."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = line_dedup.drop_common_lines(docs, min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def run_identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = language.fit_language_model(docs.where(remainder(4) != 2).select("text", "lang"))
    found = language.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (remainder(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def run_judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the url of every page."""
    return url_rules.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what can be read back from the formatted text."""
    back = chat.read_back(chat.format_conversations(turns))
    listed = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(listed, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document, and whether it and its host are good enough to keep."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    measured = stored(quality_rules.quality_metrics(docs).drop("text"), "quality-metrics")
    columns = ("doc_id", *quality_rules.METRICS, "base_failed", "kept", "host_rate")
    return quality_rules.apply_host_verdicts(measured).select(*columns)


def run_remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once 50-byte strings of earlier documents are cut out."""
    cut = substring_dedup.remove_repeated_strings(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def run_find_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark passages, with the passages and the equal words."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, read_table(spark, folder, "benchmark")).where(F.size("overlaps") > 0)
    return found.select("doc_id", F.size("overlaps").alias("n_passages"), "overlaps")


def run_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = jaccard_join.similar_documents(docs, percent=90, shingle_words=3)
    return found.select("doc_id", "n_shingles", "component_id", "n_links")


def run_encode_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and its text decoded from them, as counts and digests.

    The tokenizer's folder comes from the environment variable ``TOKENIZER_DIR``.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_digests(bpe.round_trip(docs, path))


def run_encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Ids and decoded text of every document under a vocabulary of word pieces, as counts and digests.

    The model's folder comes from the environment variable ``TOKENIZER_DIR``.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_digests(sentence_pieces.round_trip(docs, path))


def run_mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 firmest phrases of two or three words in each language."""
    return phrases.mine_phrases(read_table(spark, folder, "documents"))


def run_resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of every document by likeness to the benchmark, and the tenth drawn by these weights."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    drawn = resampling.resample(docs, read_table(spark, folder, "benchmark").select("text"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def token_digests(coded: DataFrame) -> DataFrame:
    """Number and digest of the ids of each row, and a digest of the text decoded from them."""
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learned from six sevenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = neural_lm.score_documents(docs, remainder(7) != 2)
    return scored.select(
        "doc_id", (remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
