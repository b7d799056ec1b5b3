"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents.  A document finishes at the
virtual time at which its source has sent all words up to and including it,
if the source sends its target number of words per unit of time.  The
targets add up to the whole budget, so the budget is used up exactly at time
1: sorting by finish time and cutting there interleaves the sources by
weight.  A document that is being sent at that moment is cut, and a source
whose target exceeds its size is sent again from the start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.words import word_count
from tillroll.session import checkpoint_root

WEIGHTS = (5.0, 2.0, 1.0)
SLICES = 65_536


def share_budget(sizes: Sequence[float], weights: Sequence[float], budget: float, most: float) -> list[float]:
    """Share ``budget`` by weight; no share exceeds ``most`` times its size, and the rest is shared again."""
    out = [0.0] * len(sizes)
    open_ = [i for i, s in enumerate(sizes) if s > 0]
    left = min(budget, most * sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > most * sizes[i]]
        if not full:
            for i in open_:
                out[i] = unit * weights[i]
            break
        for i in full:
            out[i] = most * sizes[i]
            left -= out[i]
        open_ = [i for i in open_ if i not in set(full)]
    return out


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget_share: float = 1.5,
                most_repeats: float = 2.0, seed: int = 42) -> DataFrame:
    """Say how many words of each document the mix takes.

    ``docs`` has ``doc_id``, ``source``, ``text``.  Sources in code-point
    order, null last, get ``weights`` in turn.  Returns one row per input row:
    ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source``,
    ``finish`` (virtual time at which its first copy is sent; null for
    documents without words), globally sorted by ``finish``.  Null texts and
    texts without words have size 0 and take 0.  Rows with equal ids are
    separate documents.  Only one total per source reaches the driver.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    order = F.xxhash64(F.lit(seed), "doc_id")
    sized = (docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
             .select("*", order.alias("draw"), F.pmod(order, F.lit(SLICES)).alias("slice")).checkpoint())

    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")).checkpoint()
    totals = sorted(slices.groupBy("source").agg(F.sum("slice_size").alias("n")).collect(),
                    key=lambda r: (r.source is None, r.source or ""))
    sizes = [r.n for r in totals]
    targets = share_budget(sizes, [weights[i % len(weights)] for i in range(len(sizes))],
                           budget_share * sum(sizes), most_repeats)
    plan = spark.createDataFrame([(r.source, r.n, t) for r, t in zip(totals, targets)],
                                 "of string, source_size long, target double")

    # Words of the source before a document: those of earlier slices and, within its slice, of earlier draws.
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    within = (Window.partitionBy("source", "slice").orderBy("draw", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = slices.select(F.col("source").alias("of"), F.col("slice").alias("at"),
                            F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("offset"))
    queued = sized.select("*", F.coalesce(F.sum("size").over(within), F.lit(0)).alias("ahead"))
    start = F.col("offset") + F.col("ahead")
    placed = (queued.join(offsets, queued.source.eqNullSafe(offsets.of) & (queued.slice == offsets.at)).drop("of", "at")
              .withColumn("start", start))
    goal = F.round("target").cast("long")
    copies = F.ceil(F.lit(most_repeats)).cast("int")
    sent = F.aggregate(F.sequence(F.lit(0), copies - 1), F.lit(0).cast("long"),
                       lambda got, k: got + F.greatest(F.lit(0).cast("long"), F.least(
                           F.col("size"), goal - F.col("start") - k * F.col("source_size"))))
    return (placed.join(plan, placed.source.eqNullSafe(plan.of))
            .select("doc_id", "size", "source_size", "target", sent.alias("taken"), "source",
                    F.when(F.col("size") > 0, (F.col("start") + F.col("size")) / F.col("target")).alias("finish"))
            .orderBy("finish", "doc_id"))
