"""Reproducible random draws that do not depend on partitioning.

Every draw is a hash of a seed and the row's own key, so the same seed and
input give the same result on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = 4503599627370496.0
_TWO_53 = 9007199254740992.0


def md5_uniform(seed: int, *cols: Column) -> Column:
    """A uniform number in (0, 1) from the first 52 bits of an md5 digest.

    The text hashed is ``seed|col1|col2...``; the same digest can be taken in
    other engines, which keeps reference queries exact.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[c.cast("string") for c in cols])
    bits = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("double")
    return (bits + F.lit(0.5)) / F.lit(_TWO_52)


def md5_uniform_sql(seed: int, *cols: str) -> str:
    parts = " || '|' || ".join([f"'{seed}'"] + [f"CAST({c} AS VARCHAR)" for c in cols])
    return f"((CAST(('0x' || substr(md5({parts}), 1, 13)) AS BIGINT) + 0.5) / {_TWO_52})"


def fast_uniform(seed: int, *cols: Column) -> Column:
    """A uniform number in (0, 1) from xxhash64, for high-volume draws."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def fast_index(seed: int, n: Column, *cols: Column) -> Column:
    """A uniform integer in [0, n) from xxhash64 of the seed and the columns."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), n)
