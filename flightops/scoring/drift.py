"""How far the requests that are served have moved from the rows the model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.model.dataset import CLEAN_ROWS_SQL
from flightops.operators.prepare import MODEL_INPUTS
from flightops.scoring.requests import PARSE_REQUESTS_SQL


def value_counts(df: DataFrame, side: str, other: str) -> DataFrame:
    """Rows per model input and value, counted in the column ``side``; ``other`` is 0."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in MODEL_INPUTS])
    counts = df.select(F.inline(pairs)).groupBy("feature", "value").agg(F.count(F.lit(1)).alias(side))
    return counts.withColumn(other, F.lit(0).cast("long"))


def input_drift(served: DataFrame, trained: DataFrame) -> DataFrame:
    """One row per model input: how different its mix of values is, and how much of it is new.

    ``drift`` is half the summed difference between the shares that each value has among served and
    among trained rows: 0 for the same mix, 1 for nothing in common. ``unseen_percent`` is the part of
    served rows whose value no trained row has. Both are null when a side has no rows. A null counts
    as a value of its own.

    Rows are reduced to counts per value before they meet, and differences are added up as whole
    numbers, so the result does not depend on the order of rows.
    """
    spark = served.sparkSession
    # One empty count per input, so that every input has a row even if both sides are empty.
    inputs = F.explode(F.array(*[F.lit(f) for f in MODEL_INPUTS]))
    none = spark.range(1).select(
        inputs.alias("feature"),
        F.lit(None).cast("string").alias("value"),
        F.lit(0).cast("long").alias("served"),
        F.lit(0).cast("long").alias("trained"),
    )
    counts = (
        value_counts(served, "served", "trained")
        .unionByName(value_counts(trained, "trained", "served"))
        .unionByName(none)
        .groupBy("feature", "value")
        .agg(F.sum("served").alias("served"), F.sum("trained").alias("trained"))
    )
    totals = counts.groupBy("feature").agg(
        F.sum("served").alias("all_served"), F.sum("trained").alias("all_trained")
    )
    big = {c: F.col(c).cast("decimal(18,0)") for c in ("served", "trained", "all_served", "all_trained")}
    apart = F.abs(big["served"] * big["all_trained"] - big["trained"] * big["all_served"])
    summed = (
        counts.join(F.broadcast(totals), "feature")  # totals has one row per model input
        .groupBy("feature", "all_served", "all_trained")
        .agg(
            F.sum(apart).cast("double").alias("apart"),
            F.sum(F.when(F.col("trained") == 0, F.col("served")).otherwise(0)).alias("unseen"),
        )
    )
    s, t = F.col("all_served").cast("double"), F.col("all_trained").cast("double")
    both = (s > 0) & (t > 0)
    return summed.select(
        "feature",
        F.when(both, F.col("apart") / (s * t * 2)).alias("drift"),
        F.when(both, F.col("unseen") / s * 100).alias("unseen_percent"),
    )


def _one_input_sql(feature: str) -> str:
    return f"""
SELECT '{feature}' AS feature,
       sum(abs(coalesce(s.n, 0) / (SELECT count(*) FROM served) - coalesce(t.n, 0) / (SELECT count(*) FROM trained))) / 2
         AS drift,
       coalesce(sum(s.n) FILTER (t.n IS NULL), 0) / (SELECT count(*) FROM served) * 100 AS unseen_percent
FROM (SELECT {feature} AS v, count(*) AS n FROM served GROUP BY v) s
FULL JOIN (SELECT {feature} AS v, count(*) AS n FROM trained GROUP BY v) t ON s.v IS NOT DISTINCT FROM t.v
"""


# Reference statement in DuckDB's SQL dialect over views ``requests`` and ``training_csv``, for testing.
INPUT_DRIFT_SQL = f"""
WITH served AS (SELECT * FROM ({PARSE_REQUESTS_SQL}) WHERE error IS NULL), trained AS ({CLEAN_ROWS_SQL})
{" UNION ALL ".join(_one_input_sql(f) for f in MODEL_INPUTS)}
"""
