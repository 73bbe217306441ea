"""Drop lines that stand in many documents: menus, notices, licence lines.

Only 64-bit hashes of lines are shuffled, sorted by key, document and position; each document
gets back a bitmap of its lines, which is then applied to its text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightops.llm.corpus import lower_ascii, row_key

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Parts into which the occurrences of one line are split, so that no task has all of them.
KEY_PARTS = 32


def line_bitmaps(docs: DataFrame, min_docs: int, keep_first: bool) -> DataFrame:
    """One row per document key: the number of dropped lines, and a bit for every line, set if it is dropped.

    Empty lines are never dropped and are not exchanged. Hashes are dealt out by range with a second sort by document and position, so the first
    occurrence in a document, and in the corpus, is found while streaming over sorted rows.
    """
    lines = docs.select("k1", "k2", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).withColumn("line", lower_ascii(F.col("line")))
    lines = lines.where(F.col("line") != "").select(
        F.xxhash64("line").alias("h1"),
        F.xxhash64(F.lit(1), F.col("line")).alias("h2"),
        F.pmod("k1", F.lit(KEY_PARTS)).cast("int").alias("part"),
        "k1",
        "k2",
        "pos",
    )
    ordered = ["h1", "h2", "part", "k1", "k2", "pos"]
    lines = lines.repartitionByRange("h1", "h2", "part").sortWithinPartitions(*ordered)
    run = Window.partitionBy("h1", "h2", "part").orderBy("k1", "k2", "pos")
    before = F.lag(F.struct("k1", "k2")).over(run)
    lines = lines.withColumn("opens", before.isNull() | (before != F.struct("k1", "k2")))

    common = (
        lines.where("opens")
        .groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.min(F.struct("k1", "k2", "pos")).alias("first"))
        .where(F.col("n_docs") >= min_docs)
        .select("h1", "h2", "first")
    )
    dropped = lines.join(common, ["h1", "h2"])
    if keep_first:
        dropped = dropped.where((F.col("first.k1") != F.col("k1")) | (F.col("first.k2") != F.col("k2")))
    bits = dropped.select("k1", "k2", F.shiftright("pos", 6).alias("word"), F.expr("shiftleft(1L, pos % 64)").alias("bits"))
    last = F.shiftright(F.size(F.split("text", "\n")) - 1, 6)
    none = docs.select("k1", "k2", F.explode(F.sequence(F.lit(0), last)).alias("word"), F.lit(0).cast("long").alias("bits"))
    words = bits.union(none).groupBy("k1", "k2", "word").agg(F.bit_or("bits").alias("bits"))
    return words.groupBy("k1", "k2").agg(
        F.sum(F.bit_count("bits")).cast("long").alias("n_dropped"),
        F.sort_array(F.collect_list(F.struct("word", "bits"))).getField("bits").alias("bits"),
    )


def drop_common_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False) -> DataFrame:
    """Documents without the lines that occur in at least ``min_docs`` documents.

    Lines are the parts of ``text`` between line feeds; they are compared after trimming ASCII
    white space and lower-casing A-Z. Lines that are empty then are always kept. With
    ``keep_first`` a line stays in one of its documents, there wherever it occurs. That is the same
    document for all lines of a text and its copies, so one copy stays whole.

    Returns every row and column, ``text`` without the dropped lines, and the line counts
    ``n_lines`` (before) and ``n_dropped``. A null text is read as one empty line. Rows equal in
    id and text count as one document and get the same result. An empty table gives an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    packed = docs.withColumn("text", text).select(F.struct("*").alias("doc"), *row_key())
    slim = docs.select("doc_id", text.alias("text")).select(*row_key(), "text")
    bitmaps = line_bitmaps(slim, min_docs, keep_first)
    lines = F.split("doc.text", "\n")
    left = F.filter(lines, lambda _, i: F.getbit(F.get("bits", F.shiftright(i, 6)), i % 64) == 0)
    kept = packed.join(bitmaps.hint("shuffle_hash"), ["k1", "k2"]).select(
        "doc", F.array_join(left, "\n").alias("text"), F.size(lines).cast("long").alias("n_lines"), "n_dropped"
    )
    own = ("text", "n_lines", "n_dropped")
    return kept.select(
        *(c if c in own else F.col("doc").getField(c).alias(c) for c in docs.columns),
        *(c for c in own if c not in docs.columns),
    )
