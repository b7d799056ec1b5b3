"""Global ordering helpers that stay distributed.

A window without ``partitionBy`` runs in a single task, which is right only
for results of bounded size.  These helpers number and add up rows of any
number: a range-partitioned sort, then per partition what comes before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_rows(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based row number following ``order`` (which must be total)."""
    ordered = (df.orderBy(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_mono", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    offsets = sizes.withColumn(
        "_before", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (ordered.join(F.broadcast(offsets.select("_part", "_first", "_before")), "_part")
            .withColumn(name, (F.col("_before") + F.col("_mono") - F.col("_first") + 1).cast("long"))
            .drop("_part", "_mono", "_first", "_before"))


def running_total(df: DataFrame, order: list[Column], weight: str, name: str = "running") -> DataFrame:
    """Add the running sum of ``weight`` along a total ``order`` (inclusive).

    Rows are range-partitioned in order and summed per partition; each
    partition adds the totals of those before it.
    """
    ordered = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    sizes = ordered.groupBy("_part").agg(F.sum(weight).alias("_s"))
    offsets = sizes.withColumn("_before", F.coalesce(
        F.sum("_s").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ordered.join(F.broadcast(offsets.select("_part", "_before")), "_part")
            .withColumn(name, F.col("_before") + F.sum(weight).over(within)).drop("_part", "_before"))
