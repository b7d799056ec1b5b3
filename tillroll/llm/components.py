"""Connected components of a link table, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Give every node named in ``links`` the smallest node it can reach.

    Returns ``node``, ``root``.  Links point from the larger node to the
    smaller one.  In each pass the smallest node below another takes over
    that one's other links, and links are carried on to what their end points
    to, so path lengths halve; passes go on until nothing changes.  State is
    cut by ``checkpoint()``, so a lost executor costs one pass at most.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct().checkpoint())
    while True:
        lowest = edges.groupBy("node").agg(F.min("low").alias("lowest"))
        taken = (edges.join(lowest, "node")
                 .select(F.explode(F.array("node", "low")).alias("node"), "lowest", (F.col("low") > F.col("lowest")).alias("moved")))
        beyond = lowest.select(F.col("node").alias("lowest"), F.col("lowest").alias("beyond"))
        edges = (taken.join(beyond, "lowest", "left")
                 .select("node", F.least("lowest", "beyond").alias("low"),
                         (F.col("moved") | F.coalesce(F.col("beyond") < F.col("lowest"), F.lit(False))).alias("moved"))
                 .groupBy("node", "low").agg(F.max("moved").alias("moved")).checkpoint())
        if edges.where("moved").isEmpty():
            return edges.select("node", F.col("low").alias("root"))
