"""Incremental jobs over the purchase log: stream ingestion, streamed daily
counts and merge-maintained running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import fresh_dir
from tillroll.sources.tables import read_purchases, table_path
from tillroll.streaming import ingest, purchase_store, summaries, upserts

UPSERT_BATCHES = 4


def purchase_files(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """Folder and file pattern under which the purchase log is streamed, whether it is one file or a folder of parts."""
    table = table_path(tables_dir, "purchases")
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return (table, "*.parquet") if files.getFileStatus(path).isDirectory() else (tables_dir, path.getName())


def purchase_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = fresh_dir(spark, "purchase_stream_ingest")
    folder, pattern = purchase_files(spark, tables_dir)
    ingest.ingest_purchases(spark, folder, f"{run}/tables", f"{run}/checkpoint", file_glob=pattern)
    return ingest.read_ingested(spark, f"{run}/tables")


def daily_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = fresh_dir(spark, "daily_counts_stream")
    folder, pattern = purchase_files(spark, tables_dir)
    ingest.stream_daily_counts(spark, folder, f"{run}/daily", f"{run}/checkpoint", file_glob=pattern)
    return ingest.daily_table(spark, f"{run}/daily").current()


def sold_quantity_upsert(spark: SparkSession, tables_dir: str, batches: int = UPSERT_BATCHES) -> DataFrame:
    table = upserts.sold_quantity_table(spark, fresh_dir(spark, "sold_quantity_upsert"))
    for i, batch in enumerate(upserts.split_batches(read_purchases(spark, tables_dir), batches)):
        upserts.merge_sold_quantity(table, batch, f"batch-{i}")
    return table.current()


def customer_activity_upsert(spark: SparkSession, tables_dir: str, batches: int = UPSERT_BATCHES) -> DataFrame:
    table = upserts.customer_activity_table(spark, fresh_dir(spark, "customer_activity_upsert"))
    for i, batch in enumerate(upserts.split_batches(read_purchases(spark, tables_dir), batches)):
        upserts.merge_customer_activity(table, batch, f"batch-{i}")
    return table.current()


def incremental_purchase_profile(spark: SparkSession, tables_dir: str, batches: int = UPSERT_BATCHES) -> DataFrame:
    """Purchases, buyers, articles and price quartiles per month, year and overall, from one stored summary a day."""
    table = summaries.summary_table(spark, fresh_dir(spark, "purchase_summaries"))
    for i, batch in enumerate(upserts.split_batches(read_purchases(spark, tables_dir), batches)):
        summaries.merge_summaries(table, batch, f"batch-{i}")
    return summaries.period_profile(table.current())


def purchase_log_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the log by day and customer, a year at a time, and return the totals of each stored day.

    One row in a hundred arrives late, in a last batch with those that name no year.
    """
    purchases = read_purchases(spark, tables_dir)
    year = F.when(F.pmod(F.xxhash64(*purchases.columns), F.lit(100)) > 0, F.regexp_extract("t_dat", "^([0-9]{4})-", 1)).otherwise("")
    arriving = purchases.withColumn("year", F.coalesce(year, F.lit("")))
    store = purchase_store.PurchaseStore(spark, fresh_dir(spark, "purchase_log"))
    for name in sorted((r["year"] for r in arriving.select("year").distinct().collect()), reverse=True):
        store.add(arriving.where(F.col("year") == name).drop("year"), name or "late")
    return purchase_store.daily_totals(store.read())
