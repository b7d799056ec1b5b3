"""The stored purchase log and the summaries kept of it, against DuckDB and brute force."""

import bisect
import re

import pytest
from pyspark.sql import functions as F

from conftest import duck
from helpers import assert_same_rows
from tillroll.plans import streams
from tillroll.session import fresh_dir
from tillroll.sources.tables import PURCHASES_SCHEMA, read_purchases
from tillroll.sources.validation import VALID_PURCHASES_SQL
from tillroll.streaming.purchase_store import DAILY_TOTALS_SQL, PurchaseStore, daily_totals


def log(spark, *days):
    """Made-up purchases, one a day given, by as many customers."""
    return spark.createDataFrame([(d, f"c{i}", i, 0.5, 1) for i, d in enumerate(days)], PURCHASES_SCHEMA)


def test_job_matches_sql(spark, sf0001):
    assert_same_rows(streams.purchase_log_store(spark, sf0001), duck(sf0001), DAILY_TOTALS_SQL, ["t_dat"])


def test_a_batch_is_dealt_to_more_tasks_than_a_day_has_buckets(spark):
    store = PurchaseStore(spark, fresh_dir(spark, "store"), buckets=2)
    days = [f"2020-01-{i % 20 + 1:02d}" for i in range(200)]
    dealt = store.dealt(log(spark, *days)).select("t_dat", F.spark_partition_id().alias("task")).distinct().collect()
    assert len({r.task for r in dealt}) > 2
    assert all(sum(r.t_dat == day for r in dealt) <= 2 for day in days)


def test_late_rows_touch_only_their_day_and_unfinished_batches_nothing(spark):
    store = PurchaseStore(spark, fresh_dir(spark, "store"), buckets=2)
    store.add(log(spark, "2020-01-01", "2020-01-02", "2020-01-03", "2020-1-4"), "first")

    def files(day):
        found = spark.table(store.table).where(F.col("t_dat") == day)
        return {r[0] for r in found.select(F.input_file_name()).distinct().collect()}

    before = files("2020-01-02"), files("2020-01-03")
    store.add(log(spark, "2020-01-02"), "late")
    assert files("2020-01-02") > before[0] and files("2020-01-03") == before[1]
    # A batch that ended before its commit record left rows but no record.
    log(spark, "2020-01-03").selectExpr("customer_id", "article_id", "price", "sales_channel_id", "date(t_dat)", "'cut' AS load").write.insertInto(store.table)
    assert store.read().count() == 4 and store.quarantine().count() == 1
    spark.sql(f"DROP TABLE {store.table}")
    again = PurchaseStore(spark, store.path, buckets=2)
    assert again.read().count() == 4 and not again.add(log(spark, "2020-01-02"), "late")


def test_days_are_pruned_and_joins_by_customer_need_no_shuffle(spark, sf0001):
    store = PurchaseStore(spark, fresh_dir(spark, "store"), buckets=4)
    store.add(read_purchases(spark, sf0001), "all")
    plan = store.read().where("t_dat = '2020-03-01'")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*t_dat", plan) and "PushedFilters: []" in plan
    counts = store.read().groupBy("customer_id").count()
    joined = store.read().hint("merge").join(counts, "customer_id")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
