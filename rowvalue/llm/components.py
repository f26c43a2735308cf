"""Connected components of a link table, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowvalue.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``), the root being the component's smallest node.

    Each pass first points every node's larger neighbours, then its smaller ones, to the smallest node nearby,
    so that chains shorten by half and hubs never gather their neighbours in one place.  The passes end when
    every component is a star around its root.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        """Edges ``u, v`` with the smallest node among ``u`` and its neighbours as ``m``."""
        return edges.join(edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")), "u")

    edges = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        near = smallest(larger)
        edges = written(
            near.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(near.select("u", F.col("m").alias("v"))).where("u <> v").distinct(),
            "links",
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
