"""Connected components of a graph given as a table of edges, without gathering it anywhere.

Each round alternates two steps on the edges: every vertex hands its larger
neighbours to the smallest vertex it knows, then its smaller ones. Paths shrink
by half or more a round, so a chain of a million links takes about twenty.
Minima are partly computed before each shuffle, so a vertex with very many
neighbours costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _handed(edges: DataFrame, larger: bool) -> DataFrame:
    """One step: ``u`` links its larger (or its smaller) neighbours to the smallest vertex around ``u``."""
    if larger:
        around = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        around = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = around.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    linked = around.join(least, "u").filter(F.col("v") > F.col("u") if larger else F.col("v") != F.col("m"))
    handed = linked.select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not larger:
        handed = handed.unionByName(least.filter("u <> m").select("u", F.col("m").alias("v")))
    return handed.filter("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """One row per vertex of ``edges`` (columns u and v, any comparable type): vertex, component.

    The component is its smallest vertex. Loops and repeated edges change
    nothing; edges with a null end are left out. Each round is checkpointed.
    """
    edges = edges.select("u", "v").filter("u <> v").distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("digest")).first()
        if state["n"] == 0 or state == before:
            break
        before = state
        edges = _handed(_handed(edges, larger=True), larger=False).checkpoint()
    # Every edge now leads from a vertex to the smallest of its component.
    members = edges.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
    return members.unionByName(edges.select(F.col("v").alias("vertex"), F.col("v").alias("component"))).distinct()
