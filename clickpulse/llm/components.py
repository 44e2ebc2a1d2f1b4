"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.documents import staged


def _hooked(links: DataFrame) -> DataFrame:
    """Link every node, and its neighbours, to the smallest node in its neighbourhood.

    ``links`` has ``low`` < ``high``. The smallest neighbour is found by a sum
    that Spark combines before the shuffle, so no node's neighbours are gathered.
    """
    both = links.select(F.col("low").alias("node"), F.col("high").alias("other")).union(
        links.select(F.col("high").alias("node"), F.col("low").alias("other")))
    smallest = both.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    joined = both.join(smallest, "node").select(F.explode(F.array(
        F.struct(F.col("least").alias("low"), F.col("other").alias("high")),
        F.struct(F.col("least").alias("low"), F.col("node").alias("high")))).alias("link"))
    return joined.select("link.*").where("low < high").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches, for all nodes with a link.

    Each round about halves the distance to the root. It ends when every node
    hangs on a root directly, that is, when no ``low`` is also a ``high``.
    """
    while True:
        parents = links.groupBy("high").agg(F.min("low").alias("low"), F.count("*").alias("n"))
        deeper = links.join(parents.select(F.col("high").alias("low")), "low", "left_semi")
        if parents.where("n > 1").isEmpty() and deeper.isEmpty():
            roots = links.select("low").distinct()
            return staged(links.select(F.col("high").alias("node"), F.col("low").alias("root"))
                          .union(roots.select(F.col("low").alias("node"), F.col("low").alias("root"))), "roots")
        links = staged(_hooked(links), "links")
