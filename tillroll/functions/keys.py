"""Compact keys and display codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEX16 = r"^[0-9a-fA-F]{16}$"


def customer_key(col: str | Column = "customer_id") -> Column:
    """Last 16 hex digits as an unsigned number wrapped to signed 64 bits.

    Ids shorter than 16 characters, or with a non-hex tail, give NULL.
    ``conv`` with a negative target base keeps the two's-complement wrap.
    """
    c = F.col(col) if isinstance(col, str) else col
    tail = F.substring(c, -16, 16)
    return F.when((F.length(c) >= 16) & tail.rlike(HEX16),
                  F.conv(tail, 16, -10).cast("long"))


def customer_key_sql(col: str = "customer_id") -> str:
    return (f"CASE WHEN length({col}) >= 16 AND regexp_full_match(right({col}, 16), '[0-9a-fA-F]{{16}}') "
            f"THEN CAST(CAST(CAST(('0x' || right({col}, 16)) AS UBIGINT) AS HUGEINT) - "
            f"CASE WHEN CAST(('0x' || right({col}, 16)) AS UBIGINT) >= 9223372036854775808 "
            f"THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END AS BIGINT) END")


def article_code(col: str | Column = "article_id") -> Column:
    """The article id shown with one leading zero ('0' + decimal digits)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit("0"), c.cast("string"))
