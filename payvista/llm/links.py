"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payvista.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """Every linked node and the smallest node that it reaches.

    ``links`` has two long columns, ``a`` and ``b``; direction and repetition
    don't matter. Nodes without links don't appear. Each pass hangs the larger
    neighbours of every node, then the smaller ones, on its smallest neighbour,
    until the links form stars. The passes needed grow with the logarithm of the
    number of nodes; only a count and a checksum leave the executors.

    Returns ``node`` and ``component``.
    """
    edges = staged(links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "links")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            return edges.selectExpr("a AS node", "b AS component").unionAll(
                edges.selectExpr("b AS node", "b AS component").distinct())
        before = now
        both = edges.unionAll(edges.selectExpr("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = staged(both.where("b > a").join(least, "a").selectExpr("b AS a", "low AS b").distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        edges = staged(large.join(least, "a").selectExpr("greatest(b, low) AS a", "low AS b").where("a <> b")
                       .unionAll(least.selectExpr("a", "low")).distinct(), "links")
