"""Exact quantiles by linear interpolation, computed without holding every
distinct value in one task.

Values are counted per distinct value, running totals place each value's
copies at order positions [end - count, end), and the q-quantile is
v[floor(h)] + (h - floor(h)) * (v[floor(h) + 1] - v[floor(h)]) with
h = (n - 1) q, the two order statistics being read by position.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import running_total


def exact_quantiles(df: DataFrame, column: str | Column, probabilities: list[float]) -> list[Column]:
    """Literal columns, one per probability, NULL when there are no values.

    Runs eagerly: one job counts the values, and one pass over the placed
    distinct values returns only the rows holding the needed positions (at
    most two per probability), from which the driver interpolates.
    """
    x = F.col(column) if isinstance(column, str) else column
    counts = (df.select(x.cast("double").alias("_x")).where(F.col("_x").isNotNull())
              .groupBy("_x").agg(F.count(F.lit(1)).alias("_c"))).persist()
    n = counts.agg(F.coalesce(F.sum("_c"), F.lit(0)).alias("n")).first()["n"]
    if n == 0:
        counts.unpersist()
        return [F.lit(None).cast("double") for _ in probabilities]
    spots = []
    for q in probabilities:
        h = (n - 1) * float(q)
        lo = int(math.floor(h))
        spots.append((h, lo, min(lo + 1, n - 1)))
    wanted = sorted({p for _, lo, hi in spots for p in (lo, hi)})
    placed = running_total(counts, [F.asc("_x")], "_c", "_end")
    start = F.col("_end") - F.col("_c")
    hit = None
    for pos in wanted:
        cond = (start <= F.lit(pos)) & (F.lit(pos) < F.col("_end"))
        hit = cond if hit is None else (hit | cond)
    rows = placed.where(hit).select("_x", start.alias("_start"), "_end").collect()
    counts.unpersist()

    def value_at(pos: int) -> float:
        return next(r["_x"] for r in rows if r["_start"] <= pos < r["_end"])

    return [F.lit(value_at(lo) + (h - lo) * (value_at(hi) - value_at(lo))).cast("double") for h, lo, hi in spots]
