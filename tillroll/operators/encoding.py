"""Column-level encoders used when handing tables to other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.names import clean_name


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Delete characters outside [A-Za-z0-9_] from every column name.

    Spark resolves names without regard to case, so names that become equal
    ignoring case get a numeric suffix (_2, _3, ...) in column order.
    """
    seen: dict[str, int] = {}
    names = []
    for c in df.columns:
        base = clean_name(c) or "column"
        key = base.lower()
        seen[key] = seen.get(key, 0) + 1
        names.append(base if seen[key] == 1 else f"{base}_{seen[key]}")
    return df.toDF(*names)


def one_hot(df: DataFrame, column: str, levels: list[str], prefix: str | None = None) -> DataFrame:
    """Add one 0/1 column per level (none dropped); a null sets them all to 0.

    ``levels`` is the fitted vocabulary, so scoring data gets the same columns
    as training data whatever levels it happens to contain.
    """
    pre = column if prefix is None else prefix
    c = F.col(column)
    return df.select("*", *[F.when(c == F.lit(v), 1).otherwise(0).cast("int").alias(clean_name(f"{pre}_{v}"))
                            for v in levels])
