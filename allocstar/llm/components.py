"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allocstar.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has two long columns, the ends of each link. Returns ``node`` and ``root``,
    one row for each node that has a link to another one. Each pass ties all larger
    neighbours of a node to its smallest neighbour, then all smaller ones, until every
    node hangs on its root; the number of passes grows with the logarithm of the
    component's size. Links stay distributed and are written out after each pass.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                   .filter("node > root").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        nearest = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = (both.join(nearest, "node").filter("root > node")
                  .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "node").select(
            F.explode(F.array(F.struct("node", F.col("low").alias("root")),
                              F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("link"))
        edges = stored(smaller.select("link.*").filter("node > root").distinct(), "links")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first()
        if now == before or not now[0]:
            return edges
        before = now
