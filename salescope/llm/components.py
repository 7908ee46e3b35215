"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.outputs import run_folder, write_table


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of a link; the component is its smallest node.

    Two steps take turns until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows. Each step keeps at most as many links as before
    and only aggregates minima, so a hub is never gathered in one task. Every turn is written to
    the shared folder. Links with a null end, and those of a node with itself, are ignored.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    low, high = F.least(a, b), F.greatest(a, b)
    edges = links.where(F.col(a) != F.col(b)).select(high.alias("u"), low.alias("v")).distinct()
    edges, before, turn = write_table(edges, f"{folder}/0"), None, 0

    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before, turn = state, turn + 1
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where(F.col("v") > F.col("u")).join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = write_table(smallest.select("u", F.col("m").alias("v")).union(small)
                            .where(F.col("u") != F.col("v")).distinct(), f"{folder}/{turn}")
