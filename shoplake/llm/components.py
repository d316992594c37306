"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import checkpoint_root


def _to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the least node among them and itself."""
    least = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    moved = links.join(least, "u")
    if larger_only:
        return moved.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return (moved.select(F.col("v").alias("u"), F.col("least").alias("v"))
            .unionByName(least.select("u", F.col("least").alias("v"))).where("u <> v"))


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of ``links`` (a, b); the component is its smallest node.

    Each round links nodes to the least node in reach, first along all larger neighbours, then along smaller
    ones, until every component is a star. The number of rounds grows with the logarithm of a component's
    diameter. No node's neighbours are ever gathered in one place, and the links never leave the executors.
    """
    checkpoint_root(links.sparkSession)
    now = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct().checkpoint()
    before = None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _to_least(both, True).where("u <> v").distinct()
        ordered = larger.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        now = _to_least(ordered, False).distinct().checkpoint()
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = now.select(F.col("v").alias("id")).distinct().withColumn("component", F.col("id"))
    return now.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)
