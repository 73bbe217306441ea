"""The one-hot vocabulary and the layout of the feature vector.

Slots: every carrier code, then every origin code, then every destination code, each block
in ascending binary order of the code, then one slot for week and one for hour. Origin and
destination have separate vocabularies. The vocabulary is computed with a distributed
distinct; only the codes (the model's own state) reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightops.model.dataset import CLEAN_ROWS_SQL

CATEGORICAL = ("uniquecarrier", "origin", "dest")
NUMERIC = ("week", "hour")


def category_index(clean: DataFrame) -> DataFrame:
    """One row per (feature, code) with the code's rank in its feature and its vector slot.

    The two numeric features follow as rows with a null code and index 0.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("code")) for f in CATEGORICAL])
    codes = clean.select(F.inline(pairs)).distinct()
    ranked = codes.withColumn(
        "index", (F.row_number().over(Window.partitionBy("feature").orderBy("code")) - 1).cast("int")
    )
    # Offsets of the three blocks come from three per-feature counts, a bounded table.
    sizes = ranked.groupBy("feature").agg(F.count(F.lit(1)).alias("size"))
    order = F.array_position(F.array(*[F.lit(f) for f in CATEGORICAL]), F.col("feature"))
    prior = F.sum("size").over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("feature", F.coalesce(prior, F.lit(0)).alias("offset"))
    slotted = ranked.join(F.broadcast(offsets), "feature").select(
        "feature", "code", "index", (F.col("offset") + F.col("index")).cast("int").alias("slot")
    )
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("total"))
    numeric = total.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("feature"),
                        F.lit(None).cast("string").alias("code"),
                        F.lit(0).alias("index"),
                        (F.col("total") + i).cast("int").alias("slot"),
                    )
                    for i, f in enumerate(NUMERIC)
                ]
            )
        )
    )
    return slotted.unionByName(numeric).orderBy("slot")


def binary_order(codes) -> list[str]:
    """Codes sorted by their UTF-8 bytes, the order Spark and the index use for strings."""
    return sorted(codes, key=lambda c: c.encode("utf-8"))


def fit_encoding(clean: DataFrame) -> "CategoryEncoding":
    """Fit the vocabulary: one distributed distinct over the three code columns.

    Only the distinct codes reach the driver, as when an MLlib string indexer is fitted.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("code")) for f in CATEGORICAL])
    rows = clean.select(F.inline(pairs)).where(F.col("code").isNotNull()).distinct().collect()
    labels = {f: binary_order(r["code"] for r in rows if r["feature"] == f) for f in CATEGORICAL}
    return CategoryEncoding(labels)


@dataclass(frozen=True)
class CategoryEncoding:
    """Fitted vocabulary: sorted codes per categorical feature, in slot order."""

    labels: dict[str, list[str]]

    @classmethod
    def from_indexers(cls, indexers: list[StringIndexerModel]) -> "CategoryEncoding":
        """Recover the vocabulary from fitted indexers, such as those of a loaded pipeline."""
        labels = {m.getInputCol(): list(m.labels) for m in indexers}
        return cls({f: labels[f] for f in CATEGORICAL})

    def offsets(self) -> dict[str, int]:
        """First slot of each feature: the categorical blocks, then week, then hour."""
        out, pos = {}, 0
        for f in CATEGORICAL:
            out[f] = pos
            pos += len(self.labels[f])
        for f in NUMERIC:
            out[f] = pos
            pos += 1
        return out

    @property
    def size(self) -> int:
        """Length of the feature vector."""
        return sum(len(v) for v in self.labels.values()) + len(NUMERIC)

    def indexers(self, suffix: str = "_idx") -> list[StringIndexerModel]:
        """MLlib indexers that map each code to its rank; unknown codes raise."""
        return [
            StringIndexerModel.from_labels(
                self.labels[f], inputCol=f, outputCol=f + suffix, handleInvalid="error"
            )
            for f in CATEGORICAL
        ]

    def index_frame(self, spark) -> DataFrame:
        """The fitted vocabulary as a small table: feature, code, index and slot.

        Same rows as ``category_index`` of the fitted rows; plans that need slots join this
        local table, which Spark broadcasts, instead of recomputing the vocabulary.
        """
        off = self.offsets()
        rows = [
            (f, code, i, off[f] + i) for f in CATEGORICAL for i, code in enumerate(self.labels[f])
        ]
        rows += [(f, None, 0, off[f]) for f in NUMERIC]
        return spark.createDataFrame(rows, "feature string, code string, index int, slot int")

    def placeholder(self) -> dict[str, object]:
        """A valid input for every feature, used to keep invalid rows in a scoring plan."""
        out: dict[str, object] = {f: self.labels[f][0] for f in CATEGORICAL}
        out.update({"week": 1, "hour": 0})
        return out


def sparse_features(clean: DataFrame, encoding: CategoryEncoding, keys: tuple[str, ...]) -> DataFrame:
    """Feature matrix in sparse row form: ``keys``, slot and value for each non-zero entry.

    Codes become slots through the indexers' in-memory lookup, so no join is needed.
    """
    indexed = clean
    for m in encoding.indexers():
        indexed = m.transform(indexed)
    off = encoding.offsets()
    entries = F.array(
        *[
            F.struct(
                (F.lit(off[f]) + F.col(f + "_idx").cast("int")).alias("slot"),
                F.lit(1.0).alias("value"),
            )
            for f in CATEGORICAL
        ],
        *[F.struct(F.lit(off[f]).alias("slot"), F.col(f).cast("double").alias("value")) for f in NUMERIC],
    )
    return (
        indexed.select(*keys, F.inline(entries))
        .where(F.col("value") != 0)
        .select(*keys, F.col("slot").cast("int"), "value")
    )


# Reference statements in DuckDB's SQL dialect over a view named ``training_csv``, for testing.
def _category_index_sql(clean_sql: str) -> str:
    return f"""
WITH codes AS (
  SELECT DISTINCT 'uniquecarrier' AS feature, uniquecarrier AS code FROM ({clean_sql})
  UNION SELECT DISTINCT 'origin', origin FROM ({clean_sql})
  UNION SELECT DISTINCT 'dest', dest FROM ({clean_sql})
), ranked AS (
  SELECT feature, code,
         CAST(row_number() OVER (PARTITION BY feature ORDER BY code) - 1 AS INTEGER) AS index,
         CASE feature WHEN 'uniquecarrier' THEN 0 WHEN 'origin' THEN 1 ELSE 2 END AS block
  FROM codes
), sized AS (
  SELECT block, count(*) AS size FROM ranked GROUP BY block
)
SELECT feature, code, index,
       CAST(index + coalesce((SELECT sum(size) FROM sized s WHERE s.block < r.block), 0) AS INTEGER) AS slot
FROM ranked r
UNION ALL
SELECT 'week', NULL, 0, CAST((SELECT count(*) FROM ranked) AS INTEGER)
UNION ALL
SELECT 'hour', NULL, 0, CAST((SELECT count(*) FROM ranked) + 1 AS INTEGER)
ORDER BY slot
"""


def _feature_vectors_sql(clean_sql: str) -> str:
    index_sql = _category_index_sql(clean_sql)
    return f"""
WITH idx AS ({index_sql}), c AS ({clean_sql})
SELECT * FROM (
  SELECT c.file_name, c.line_no, i.slot, 1.0::DOUBLE AS value
  FROM c JOIN idx i ON i.feature = 'uniquecarrier' AND i.code = c.uniquecarrier
  UNION ALL
  SELECT c.file_name, c.line_no, i.slot, 1.0::DOUBLE FROM c JOIN idx i ON i.feature = 'origin' AND i.code = c.origin
  UNION ALL
  SELECT c.file_name, c.line_no, i.slot, 1.0::DOUBLE FROM c JOIN idx i ON i.feature = 'dest' AND i.code = c.dest
  UNION ALL
  SELECT c.file_name, c.line_no, i.slot, CAST(c.week AS DOUBLE) FROM c JOIN idx i ON i.feature = 'week'
  UNION ALL
  SELECT c.file_name, c.line_no, i.slot, CAST(c.hour AS DOUBLE) FROM c JOIN idx i ON i.feature = 'hour'
) WHERE value <> 0
"""


CATEGORY_INDEX_SQL = _category_index_sql(CLEAN_ROWS_SQL)
FEATURE_VECTORS_SQL = _feature_vectors_sql(CLEAN_ROWS_SQL)
