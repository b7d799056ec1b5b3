"""Row gate for the purchase log.

A purchase row is valid when its day text is exactly ``YYYY-MM-DD`` naming a
real calendar day and its price is present.  Invalid rows are kept, unchanged,
in a quarantine with a reason ('bad_date' wins over 'null_price').
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.days import day_valid_sql, valid_day
from tillroll.session import fresh_dir

PURCHASE_COLUMNS = ["t_dat", "customer_id", "article_id", "price", "sales_channel_id"]


def with_reason(purchases: DataFrame) -> DataFrame:
    """Raw rows plus ``day`` (typed) and ``reason`` (NULL when valid)."""
    day = valid_day("t_dat")
    reason = (F.when(day.isNull(), F.lit("bad_date"))
              .when(F.col("price").isNull(), F.lit("null_price")))
    return purchases.select(*PURCHASE_COLUMNS, day.alias("day"), reason.alias("reason"))


def valid_purchases(purchases: DataFrame) -> DataFrame:
    """Valid rows with ``t_dat`` typed as a date; other columns unchanged."""
    day = valid_day("t_dat")
    return (purchases.where(day.isNotNull() & F.col("price").isNotNull())
            .select(day.alias("t_dat"), "customer_id", "article_id", "price", "sales_channel_id"))


def quarantined_purchases(purchases: DataFrame) -> DataFrame:
    """Invalid rows, unchanged, with their reason."""
    return with_reason(purchases).where(F.col("reason").isNotNull()).select(*PURCHASE_COLUMNS, "reason")


def write_validated(spark: SparkSession, purchases: DataFrame, out_dir: str | None = None) -> dict:
    """Split the log in one pass into ``valid`` and ``quarantine`` tables.

    The rows are written once, partitioned by status, so the source is read a
    single time; counts come from the written tables.  Returns the paths and
    the recorded counts.
    """
    out_dir = out_dir or fresh_dir(spark, "validated_purchases")
    tagged = with_reason(purchases).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine")))
    tagged.write.mode("errorifexists").partitionBy("status").parquet(f"{out_dir}/rows")
    # An empty log leaves no file to take the schema from.
    stored = spark.read.schema(tagged.schema).parquet(f"{out_dir}/rows")
    counts = {r["status"]: r["n"] for r in stored.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    record = {"input": sum(counts.values()), "valid": counts.get("valid", 0),
              "quarantined": counts.get("quarantine", 0)}
    spark.createDataFrame([(json.dumps(record),)], "counts string").write.mode("errorifexists").text(f"{out_dir}/counts")
    return {"dir": out_dir, "counts": record}


def read_valid(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = spark.read.parquet(f"{out_dir}/rows").where(F.col("status") == "valid")
    return rows.select(F.col("day").alias("t_dat"), "customer_id", "article_id", "price", "sales_channel_id")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = spark.read.parquet(f"{out_dir}/rows").where(F.col("status") == "quarantine")
    return rows.select(*PURCHASE_COLUMNS, "reason")


VALID_DAY_SQL = day_valid_sql("t_dat")

VALID_PURCHASES_SQL = f"""
SELECT {VALID_DAY_SQL} AS t_dat, customer_id, article_id, price, sales_channel_id
FROM purchases WHERE ({VALID_DAY_SQL}) IS NOT NULL AND price IS NOT NULL
"""
