"""Find the places a pattern matches in a text, with Spark expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def match_spans(text: Column, pattern: str, keep: Callable[[Column], Column] | None = None,
                group: int = 0) -> Column:
    """Leftmost non-overlapping matches as an array of (start, stop), in code points, stop exclusive.

    ``keep`` filters matches by the text of ``group``.  Offsets follow from
    the lengths of the matches and of the text between them.
    """
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.length(g))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(gaps.alias("gap"), F.transform(found, lambda m: F.length(m)).alias("size"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("shown"))
    state = "struct<at:int,out:array<struct<start:int,stop:int>>>"
    zero = F.struct(F.lit(0).alias("at"), F.array().alias("out")).cast(state)

    def step(acc: Column, part: Column) -> Column:
        start = acc["at"] + part["gap"]
        stop = start + part["size"]
        one = F.array(F.struct(start.alias("start"), stop.alias("stop")))
        hit = part["size"].isNotNull() if keep is None else part["size"].isNotNull() & keep(part["shown"])
        return F.struct(F.coalesce(stop, acc["at"]).alias("at"),
                        F.when(hit, F.concat(acc["out"], one)).otherwise(acc["out"]).alias("out")).cast(state)

    return F.aggregate(parts, zero, step, lambda acc: acc["out"])
