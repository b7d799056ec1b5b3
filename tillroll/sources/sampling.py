"""Reproducible row sampling of the purchase log.

Each row occurrence is kept with probability ``fraction``.  Identical rows
are indistinguishable, so occurrences are numbered within their group of
identical rows and occurrence ``j`` of content ``r`` is kept when a hash of
``(seed, r, j)`` falls below the fraction.  The decision depends only on the
content and the occurrence number, never on file layout or partitioning.
Groups are formed with a partial aggregation, so only distinct rows shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.draws import fast_uniform


def sample_rows(df: DataFrame, fraction: float = 0.001, seed: int = 42) -> DataFrame:
    cols = df.columns
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    occurrences = groups.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_j"))
    keep = fast_uniform(seed, *[F.col(c) for c in cols], F.col("_j")) < F.lit(fraction)
    return occurrences.where(keep).select(*cols)
