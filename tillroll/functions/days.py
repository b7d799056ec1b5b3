"""Purchase-day parsing.

A day is valid when its text is exactly ``YYYY-MM-DD`` (ten characters,
digits and hyphens, no blanks) and names a real calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def valid_day(col: str | Column = "t_dat") -> Column:
    """The day as a DATE, or NULL when the text is malformed or impossible."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(DAY_PATTERN), F.call_function("try_to_date", c, F.lit("yyyy-MM-dd")))


def day_valid_sql(col: str = "t_dat") -> str:
    """The same rule in DuckDB SQL, for reference queries."""
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END")


def epoch_seconds(day: str | Column) -> Column:
    """Seconds from 1970-01-01 to the day's midnight UTC, free of time zones."""
    c = F.col(day) if isinstance(day, str) else day
    return F.unix_date(c).cast("long") * F.lit(86400)
