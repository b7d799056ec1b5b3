"""Customer age bands of the best-seller analysis.

Bands are right-closed: (16, 20], (20, 30], ..., (60, 70], and above 70.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels with their upper edges, in order; the last band is open.
AGE_BANDS = [("16-20", 20.0), ("20-30", 30.0), ("30-40", 40.0), ("40-50", 50.0),
             ("50-60", 60.0), ("60-70", 70.0), ("70+", None)]
AGE_FLOOR = 16.0


def age_band(age: str | Column = "age") -> Column:
    c = F.col(age) if isinstance(age, str) else age
    expr = None
    for label, upper in AGE_BANDS:
        cond = (c > AGE_FLOOR) if upper is None else ((c > AGE_FLOOR) & (c <= upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def band_order(band: str | Column) -> Column:
    c = F.col(band) if isinstance(band, str) else band
    expr = None
    for i, (label, _) in enumerate(AGE_BANDS, start=1):
        cond = c == F.lit(label)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.cast("int")


def age_band_sql(col: str = "age") -> str:
    parts = []
    for label, upper in AGE_BANDS:
        cond = f"{col} > {AGE_FLOOR}" + ("" if upper is None else f" AND {col} <= {upper}")
        parts.append(f"WHEN {cond} THEN '{label}'")
    return "CASE " + " ".join(parts) + " END"


def bands_values_sql() -> str:
    rows = ", ".join(f"('{label}', {i})" for i, (label, _) in enumerate(AGE_BANDS, start=1))
    return f"(VALUES {rows}) AS b(age_band, band_order)"
