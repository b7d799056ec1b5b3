"""The purchase log stored by day and customer, for all jobs that come later.

The store is a Spark table with a partition per purchase day and, within it,
buckets of customers.  Jobs over some days read only these, and joins by
customer need no shuffle of the log.

A batch adds files to the days of its purchases, late ones included, and
leaves all other days and all earlier files alone.  Its rows count from the
moment at which its commit record appears, so a batch that was cut short or
delivered again changes nothing.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.days import day_valid_sql
from tillroll.sources.validation import PURCHASE_COLUMNS, quarantined_purchases, valid_purchases
from tillroll.streaming.versioned import path_exists

# A join by customer takes one task per bucket; more purchases need more buckets.
BUCKETS = 8

DAILY_TOTALS_SQL = f"""
SELECT {day_valid_sql()} AS t_dat, count(*) AS purchases, count(DISTINCT customer_id) AS customers,
       count(DISTINCT article_id) AS articles, sum(price) AS total_price
FROM purchases WHERE {day_valid_sql()} IS NOT NULL AND price IS NOT NULL GROUP BY 1
"""


class PurchaseStore:
    """The store below ``path``, created by the first batch; ``buckets`` is fixed from then on."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.path = spark, path.rstrip("/")
        self.table = f"purchase_log_{hashlib.md5(self.path.encode()).hexdigest()[:16]}"
        if not spark.catalog.tableExists(self.table):
            existed = path_exists(spark, f"{self.path}/rows")
            spark.sql(f"""CREATE TABLE {self.table} (customer_id STRING, article_id BIGINT, price DOUBLE, sales_channel_id INT,
                          t_dat DATE, load STRING) USING parquet PARTITIONED BY (t_dat, load)
                          CLUSTERED BY (customer_id) SORTED BY (customer_id) INTO {buckets} BUCKETS
                          LOCATION '{self.path}/rows'""")
            if existed:
                spark.catalog.recoverPartitions(self.table)
        self.buckets = buckets

    def loads(self) -> dict[str, str]:
        """The load that holds each finished batch; a batch is a delivery, so their number is small."""
        if not path_exists(self.spark, f"{self.path}/commits"):
            return {}
        records = self.spark.read.schema("batch string, load string").parquet(f"{self.path}/commits")
        return {r["batch"]: r["load"] for r in records.groupBy("batch").agg(F.min("load").alias("load")).collect()}

    def dealt(self, valid: DataFrame) -> DataFrame:
        """Purchases dealt by day and bucket: a day gets one file for each bucket, and larger batches take more tasks."""
        # With a fixed number of tasks small batches aren't written by a single one.
        tasks = max(self.buckets, int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        return valid.repartition(tasks, "t_dat", F.pmod(F.hash("customer_id"), F.lit(self.buckets)))

    def add(self, purchases: DataFrame, batch_id: str) -> bool:
        """Store one batch of raw purchase rows, invalid ones in the quarantine.  False if it was stored before."""
        if batch_id in self.loads():
            return False
        load = uuid.uuid4().hex
        (self.dealt(valid_purchases(purchases))
         .select("customer_id", "article_id", "price", "sales_channel_id", "t_dat", F.lit(load).alias("load"))
         .write.insertInto(self.table))
        quarantined_purchases(purchases).withColumn("load", F.lit(load)).write.mode("append").parquet(f"{self.path}/quarantine")
        (self.spark.createDataFrame([(batch_id, load)], "batch string, load string").coalesce(1)
         .write.mode("append").parquet(f"{self.path}/commits"))
        return True

    def read(self) -> DataFrame:
        """All valid purchases of finished batches; filters on ``t_dat`` choose the days that are read."""
        return self.spark.table(self.table).where(F.col("load").isin(*self.loads().values())).select(*PURCHASE_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Invalid rows of finished batches as they came, with their ``reason``."""
        schema = "t_dat string, customer_id string, article_id bigint, price double, sales_channel_id int, reason string, load string"
        if not self.loads():
            return self.spark.createDataFrame([], schema).drop("load")
        rows = self.spark.read.schema(schema).parquet(f"{self.path}/quarantine")
        return rows.where(F.col("load").isin(*self.loads().values())).drop("load")


def daily_totals(purchases: DataFrame) -> DataFrame:
    """Purchases, buyers, articles and turnover of each day."""
    return purchases.groupBy("t_dat").agg(
        F.count(F.lit(1)).alias("purchases"), F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("article_id").alias("articles"), F.sum("price").alias("total_price"))
