"""Connected components of a graph of links, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.llm.corpus import stored


def star(links: DataFrame, small: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them.

    ``small`` looks at smaller neighbours only, else the larger ones are linked anew. No node gathers
    its neighbours; only their minimum is aggregated.
    """
    if small:
        sides = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    else:
        sides = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
        sides = sides.union(links.select("b", "a"))
    low = sides.groupBy("node").agg(F.min("near").alias("low"))
    joined = sides.join(low, "node").withColumn("low", F.least("low", "node"))
    moved = joined.select(F.col("near").alias("a"), F.col("low").alias("b"))
    if small:
        moved = moved.union(low.select("node", "low"))
    else:
        moved = moved.where(F.col("a") > joined["node"])
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of the links ``a``-``b`` with the smallest node it reaches.

    Returns ``node`` and ``root``, also for the roots themselves. Links of a node to itself and
    repeated links are fine; null ends are left out. Large-star and small-star steps alternate until
    nothing changes, each written to the shared folder.
    """
    links = links.where("a is not null and b is not null")
    alone = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    links = links.where("a != b").distinct()
    seen = None
    while True:
        links = stored(star(star(links, small=False), small=True), "components")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return alone.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
