"""Structured Streaming jobs over arriving purchase files.

* ``ingest_purchases``: validates every micro-batch and appends valid typed
  rows to one table and invalid rows, with their reason, to a quarantine.
  Each batch writes into folders named by its batch id with overwrite, so a
  batch replayed after a failure replaces its own output: with the stream's
  checkpoint this gives exactly-once results.
* ``stream_daily_counts``: each micro-batch's valid rows are counted per
  purchase day and added into a versioned per-day table, keyed by the batch
  id so a replayed batch is skipped.  No watermark is needed because the
  running counts live in the table, not in streaming state, so a row counts
  on its own day however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.days import valid_day
from tillroll.sources.tables import PURCHASES_SCHEMA
from tillroll.sources.validation import PURCHASE_COLUMNS, with_reason
from tillroll.streaming.versioned import VersionedTable

DAILY_SCHEMA = "t_dat date, month date, purchases bigint"


def purchase_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                    files_per_batch: int | None = None) -> DataFrame:
    """The purchase files of a folder as a stream with the declared schema."""
    reader = spark.readStream.schema(PURCHASES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = with_reason(batch)
        tagged.where(F.col("reason").isNull()).select(
            F.col("day").alias("t_dat"), "customer_id", "article_id", "price", "sales_channel_id").write.mode(
            "overwrite").parquet(f"{out_dir}/valid/batch={batch_id}")
        tagged.where(F.col("reason").isNotNull()).select(*PURCHASE_COLUMNS, "reason").write.mode(
            "overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
    return write


def ingest_purchases(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                     file_glob: str | None = None, files_per_batch: int | None = None) -> None:
    """Process every file available now, then stop (resumable)."""
    stream = purchase_stream(spark, source_dir, file_glob, files_per_batch)
    query = (stream.writeStream.foreachBatch(_write_batch(out_dir))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/valid").select("t_dat", "customer_id", "article_id", "price",
                                                         "sales_channel_id")


def read_ingest_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/quarantine").select(*PURCHASE_COLUMNS, "reason")


def daily_table(spark: SparkSession, table_dir: str) -> VersionedTable:
    return VersionedTable(spark, table_dir, DAILY_SCHEMA, ["t_dat"],
                          {"month": lambda o, n: o, "purchases": lambda o, n: o + n})


def stream_daily_counts(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                        file_glob: str | None = None, files_per_batch: int | None = None) -> None:
    """Keep per-day purchase counts current as files arrive (resumable)."""
    stream = purchase_stream(spark, source_dir, file_glob, files_per_batch)
    table = daily_table(spark, table_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        days = batch.select(valid_day("t_dat").alias("t_dat")).where(F.col("t_dat").isNotNull())
        counts = days.groupBy("t_dat").agg(F.count(F.lit(1)).cast("long").alias("purchases"))
        table.merge(counts.select("t_dat", F.trunc("t_dat", "month").alias("month"), "purchases"), str(batch_id))

    query = (stream.writeStream.foreachBatch(upsert)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
