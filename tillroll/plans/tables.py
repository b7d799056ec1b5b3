"""Jobs that read, gate, sample, denormalise and compact the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.keys import customer_key
from tillroll.operators import profiling
from tillroll.operators.cleaning import assert_unique_keys
from tillroll.session import fresh_dir
from tillroll.sources import csv_io, sampling, validation
from tillroll.sources.tables import ARTICLES_SCHEMA, read_all, read_articles, read_customers, read_purchases

SAMPLE_FRACTION = 0.001
SAMPLE_SEED = 42
INT32_MAX = 2 ** 31 - 1


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the catalogue as headered CSV to a fresh folder and read it back."""
    path = fresh_dir(spark, "catalogue_csv")
    csv_io.write_csv(read_articles(spark, tables_dir), path)
    return csv_io.read_csv(spark, path, ARTICLES_SCHEMA)


def load_csv_exports(spark: SparkSession, exports_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Load the three CSV exports into typed tables, in a fresh folder unless one is given, and report every column."""
    tables_dir = tables_dir or fresh_dir(spark, "loaded_tables")
    csv_io.load_exports(spark, exports_dir, tables_dir)
    return profiling.column_report(read_all(spark, tables_dir))


def sample_rows(spark: SparkSession, tables_dir: str, fraction: float = SAMPLE_FRACTION,
                seed: int = SAMPLE_SEED) -> DataFrame:
    return sampling.sample_rows(read_purchases(spark, tables_dir), fraction, seed)


def purchase_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate the purchase log; valid rows are returned, the rest quarantined."""
    result = validation.write_validated(spark, read_purchases(spark, tables_dir))
    return validation.read_valid(spark, result["dir"])


def enrich(valid: DataFrame, articles: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchases of known articles and customers with all columns of both.

    Both dimension tables are joined by key; AQE broadcasts them when their
    runtime size is small and otherwise keeps sort-merge joins, whose skewed
    partitions (a staple article, a heavy customer) it splits.  The long
    texts of the catalogue come last, so they aren't moved with every purchase.
    """
    joined = valid.join(customers, "customer_id").join(articles, "article_id")
    cols = (["t_dat", "customer_id", "article_id", "price", "sales_channel_id"]
            + [c for c in articles.columns if c != "article_id"] + [c for c in customers.columns if c != "customer_id"])
    return joined.select(*cols)


def enriched_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid purchases with every catalogue and register column, written once."""
    valid = validation.valid_purchases(read_purchases(spark, tables_dir))
    path = fresh_dir(spark, "enriched_purchases")
    enrich(valid, read_articles(spark, tables_dir), read_customers(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def compact_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid purchases with a 64-bit customer key and a 32-bit article id."""
    valid = validation.valid_purchases(read_purchases(spark, tables_dir))
    too_wide = valid.where((F.col("article_id") > INT32_MAX) | (F.col("article_id") < -INT32_MAX - 1)).limit(1).collect()
    if too_wide:
        raise ValueError(f"article_id {too_wide[0]['article_id']} does not fit in 32 bits")
    keyed = valid.select("customer_id", customer_key("customer_id").alias("customer_key"))
    assert_unique_keys(keyed, "customer_key", "customer_id")
    compact = valid.select("t_dat", customer_key("customer_id").alias("customer_key"),
                           F.col("article_id").cast("int").alias("article_id"), "price", "sales_channel_id")
    path = fresh_dir(spark, "compact_purchases")
    compact.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)



def _reference_sql():
    from tillroll.functions.keys import customer_key_sql
    from tillroll.sources.tables import ARTICLES_SCHEMA, CUSTOMERS_SCHEMA

    art = ", ".join(f"a.{c}" for c in ARTICLES_SCHEMA.fieldNames() if c != "article_id")
    cust = ", ".join(f"c.{c}" for c in CUSTOMERS_SCHEMA.fieldNames() if c != "customer_id")
    enriched = f"""
SELECT v.t_dat, v.customer_id, v.article_id, v.price, v.sales_channel_id, {art}, {cust}
FROM ({validation.VALID_PURCHASES_SQL}) v JOIN articles a ON a.article_id = v.article_id
JOIN customers c ON c.customer_id = v.customer_id
"""
    compact = f"""
SELECT t_dat, {customer_key_sql('customer_id')} AS customer_key, CAST(article_id AS INTEGER) AS article_id,
       price, sales_channel_id
FROM ({validation.VALID_PURCHASES_SQL})
"""
    return enriched, compact


ENRICHED_PURCHASES_SQL, COMPACT_PURCHASES_SQL = _reference_sql()
