"""Leave out rows that a later join wouldn't need."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of 64 bits in a table that tells which keys may be needed; it bounds the broadcast.
MARK_ROWS = 1 << 20


def possibly_in(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose key isn't in ``wanted`` before they are sent anywhere, and none whose key is.

    A table of fixed size has a bit for every possible hash of a key.  With
    very many wanted keys it drops less, and the join that follows does more.
    """
    row, bit = F.pmod(F.xxhash64(key), F.lit(MARK_ROWS)).alias("row"), F.pmod(F.hash(key), F.lit(64)).alias("bit")
    marks = wanted.select(row, bit).groupBy("row").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("marks"))
    return rows.select("*", row, bit).join(F.broadcast(marks), "row").where("getbit(marks, bit) = 1").drop("row", "bit", "marks")
