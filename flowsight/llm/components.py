"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a bigint, b bigint); component is its smallest id.

    Each round points the larger neighbours of every node at its smallest one, then does the
    same for the smaller neighbours, until nothing moves.  The number of links never grows
    and the rounds grow with the logarithm of the longest chain.  No links give no rows.
    """
    edges, before = saved(links.select("a", "b").filter("a <> b").distinct(), "links"), None
    while True:
        for larger in (True, False):
            both = edges.union(edges.select("b", "a")).toDF("u", "v")
            if not larger:
                both = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
            low = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
            hung = both.join(low, "u")
            if larger:
                hung = hung.filter("v > u").select(F.col("v").alias("a"), F.col("low").alias("b"))
            else:
                hung = hung.select(F.col("v").alias("a"), F.col("low").alias("b")).union(low.select("u", "low"))
            edges = hung.filter("a <> b").distinct()
        edges = saved(edges, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
