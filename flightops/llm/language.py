"""Language identification by nearest centroid over TF-IDF vectors of byte n-grams.

Every language has several centroids, found by spherical k-means, because one language comes in
several kinds of text. A document gets the language of the centroid with the largest cosine; a
document far from its nearest centroid is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.llm.text import LOWER, SPACE, pieces

UNKNOWN = "und"
FEATURES = 2048
# A text with so few n-grams can't come near a centroid, so less is asked of it.
SHORT = 500
# Rows of each language that the fit reads, and the largest sample in all.
ROWS_PER_LANGUAGE = 500
MAX_SAMPLE = 20_000


def gram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of hashed three-byte n-grams, one row for each text. A run of symbols, digits or
    white space counts as one space."""
    letters = LOWER[data]
    plain = ~SPACE[letters] & ((letters >= 128) | ((letters >= 97) & (letters <= 122)))
    letters = np.where(plain, letters, 32).astype(np.uint32)
    keep = plain | np.r_[True, plain[:-1]]
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[keep]
    letters = letters[keep]
    n = len(letters) - 2
    if n <= 0:
        return np.zeros((len(offsets) - 1, FEATURES), np.float32)
    gram = (letters[:n] << 16) | (letters[1 : n + 1] << 8) | letters[2:]
    slot = (gram * np.uint32(2654435761)) >> np.uint32(32 - FEATURES.bit_length() + 1)
    inside = row[:n] == row[2:]
    cell = row[:n][inside] * FEATURES + slot[inside]
    return np.bincount(cell, minlength=(len(offsets) - 1) * FEATURES).reshape(-1, FEATURES).astype(np.float32)


def unit_rows(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    """Fitted centroids: unit vectors, the language of each, and the least cosine each accepts."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return unit_rows(np.log1p(counts) * self.weights)

    def classify(self, counts: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine and whether it is too far away, for each row of n-gram counts."""
        if not self.languages:
            n = len(counts)
            return [UNKNOWN] * n, np.zeros(n), np.ones(n, bool)
        cosines = self.vectors(counts) @ self.centroids.T
        best = cosines.argmax(axis=1)
        score = np.clip(cosines[np.arange(len(best)), best], 0.0, 1.0)
        grams = counts.sum(axis=1)
        floor = self.floors[best] * np.sqrt(grams / (grams + SHORT))
        return [self.languages[b] for b in best], score.astype(float), score < floor


def spherical_kmeans(x: np.ndarray, k: int, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Unit centroids of unit rows, started from rows that lie far apart, and each row's centroid."""
    centres = [unit_rows(x.mean(axis=0, keepdims=True))[0]]
    while len(centres) < min(k, len(x)):
        nearest = (x @ np.array(centres).T).max(axis=1)
        centres.append(x[nearest.argmin()])
    centres = np.array(centres)
    for _ in range(rounds):
        member = (x @ centres.T).argmax(axis=1)
        sums = np.array([x[member == c].sum(axis=0) if (member == c).any() else centres[c] for c in range(len(centres))])
        centres = unit_rows(sums)
    return centres, (x @ centres.T).argmax(axis=1)


def fit_language_model(
    labelled: DataFrame, clusters: int = 4, rows_per_language: int = ROWS_PER_LANGUAGE, slack: float = 0.5
) -> LanguageModel:
    """Fit centroids on a bounded, repeatable sample of rows with ``text`` and ``lang``.

    About ``rows_per_language`` rows of each language, picked by a hash of the text, are turned
    into n-gram counts on the executors; only those vectors reach the driver, ``MAX_SAMPLE`` at
    most. A centroid accepts cosines down to ``slack`` times the lowest percentile among its own
    rows. Rows with a null text or language are left out; without any row every text is
    ``und``.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel(np.ones(FEATURES), np.zeros((0, FEATURES)), [], np.zeros(0))
    shares = F.create_map(*(F.lit(v) for k, n in sizes.items() for v in (k, min(1.0, rows_per_language / n))))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    sample = labelled.where(draw < shares[F.col("lang")])

    @F.arrow_udf("binary")
    def vector(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for part in pieces(texts) for row in gram_counts(*part)], pa.binary())

    rows = sample.select("lang", vector("text").alias("counts")).limit(MAX_SAMPLE).collect()
    rows.sort(key=lambda r: (r["lang"], bytes(r["counts"])))
    names = np.array([r["lang"] for r in rows])
    counts = np.array([np.frombuffer(r["counts"], np.float32) for r in rows])
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    x = unit_rows(np.log1p(counts) * weights)
    centroids, languages, floors = [], [], []
    for name in sorted(sizes):
        own = x[names == name]
        own = own[own.any(axis=1)]
        if not len(own):
            continue
        centres, member = spherical_kmeans(own, clusters)
        near = (own * centres[member]).sum(axis=1)
        for c in np.unique(member):
            centroids.append(centres[c])
            languages.append(name)
            floors.append(slack * np.percentile(near[member == c], 1))
    return LanguageModel(weights, np.array(centroids).reshape(-1, FEATURES), languages, np.array(floors))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` to every row.

    Only ``text`` is looked at, and all of it. A null text or one without any letter is ``und``
    with score 0 and rejected. A rejected text still names its nearest language.
    """

    @F.arrow_udf("struct<lang:string,score:double,far:boolean>")
    def nearest(texts: pa.Array) -> pa.Array:
        langs, scores, far = [], [np.zeros(0)], [np.zeros(0, bool)]
        for part in pieces(texts):
            a, b, c = model.classify(gram_counts(*part))
            langs += a
            scores.append(b)
            far.append(c)
        columns = [pa.array(langs, pa.string()), pa.array(np.concatenate(scores)), pa.array(np.concatenate(far))]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "far"])

    known = has_letter(F.col("text"))
    names = {"lang_pred", "score", "rejected"}
    packed = docs.select(F.struct("*").alias("doc"), known.alias("known"), nearest(F.col("text")).alias("near"))
    return packed.select(
        *(F.col("doc").getField(c).alias(c) for c in docs.columns if c not in names),
        F.when(F.col("known"), F.col("near.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("known"), F.col("near.score")).otherwise(0.0).alias("score"),
        (~F.col("known") | F.col("near.far")).alias("rejected"),
    )
