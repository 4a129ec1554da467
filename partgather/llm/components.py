"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partgather.session import checkpoint_root


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node that is not its own root.

    ``links`` has two columns of comparable ids. Each round links all larger neighbours of
    a node to its smallest neighbour, then does the same with its smaller neighbours, until
    every node is linked to its root only; that takes about log(n) rounds. Links with a
    null end are ignored."""
    checkpoint_root(links.sparkSession)
    a, b = (F.col(c) for c in links.toDF("a", "b").columns)
    ends = links.toDF("a", "b").where(a != b)
    links = ends.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct().checkpoint()
    state = None
    while state != (state := links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()) and state[0]:
        both = links.union(links.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = both.where("root > node").join(least, "node")
        larger = larger.select(F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = smaller.union(least).distinct().checkpoint()
    return links
