"""Streaming ingestion, streamed daily counts and merge-maintained totals."""

import os
import shutil

import pytest

from tillroll.operators import sales
from tillroll.plans import streams
from tillroll.session import fresh_dir
from tillroll.sources.tables import read_purchases
from tillroll.sources.validation import VALID_PURCHASES_SQL
from tillroll.streaming import ingest

from conftest import duck
from helpers import assert_same_rows


def _copy_files(spark, folder, names, target):
    """Place each part's single parquet file directly in the arrivals folder."""
    root = target.replace("file:", "")
    os.makedirs(root, exist_ok=True)
    for n in names:
        src_dir = f"{folder}/{n}".replace("file:", "")
        (part,) = [f for f in os.listdir(src_dir) if f.endswith(".parquet")]
        shutil.copy(os.path.join(src_dir, part), os.path.join(root, f"{n}.parquet"))


def test_daily_counts_stream_keeps_very_late_rows(spark):
    """Made-up files: a row for a day 200 days before the rows already seen still counts."""
    source = fresh_dir(spark, "late_arrivals")
    table_dir, ckpt = fresh_dir(spark, "late_daily"), fresh_dir(spark, "late_ckpt")
    schema = "t_dat string, customer_id string, article_id long, price double, sales_channel_id int"
    spark.createDataFrame([("2020-09-01", "c", 1, 0.1, 1)] * 3, schema).coalesce(1).write.parquet(f"{source}/a")
    root = source.replace("file:", "")
    first = [f for f in os.listdir(f"{root}/a") if f.endswith(".parquet")][0]
    shutil.copy(f"{root}/a/{first}", f"{root}/first.parquet")
    ingest.stream_daily_counts(spark, source, table_dir, ckpt, file_glob="*.parquet")
    spark.createDataFrame([("2020-02-14", "c", 1, 0.1, 1)], schema).coalesce(1).write.parquet(f"{source}/b")
    second = [f for f in os.listdir(f"{root}/b") if f.endswith(".parquet")][0]
    shutil.copy(f"{root}/b/{second}", f"{root}/second.parquet")
    ingest.stream_daily_counts(spark, source, table_dir, ckpt, file_glob="*.parquet")
    got = {str(r["t_dat"]): r["purchases"] for r in ingest.daily_table(spark, table_dir).current().collect()}
    assert got == {"2020-09-01": 3, "2020-02-14": 1}


def test_stream_jobs_read_a_table_of_part_files(spark, sf0001):
    folder = fresh_dir(spark, "parts")
    read_purchases(spark, sf0001).repartition(5).write.parquet(f"{folder}/purchases.parquet")
    assert_same_rows(streams.daily_counts_stream(spark, folder), duck(sf0001), sales.DAILY_COUNTS_SQL, ["t_dat"])
    assert_same_rows(streams.purchase_stream_ingest(spark, folder), duck(sf0001), VALID_PURCHASES_SQL)
