"""Declared schemas and readers of the catalogue, the register and the log.

Schemas are declared, never inferred, so that a malformed file fails loudly
instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _D, _I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()

# Catalogue columns in file order, with their declared types.
ARTICLES_SCHEMA = T.StructType([
    T.StructField("article_id", _L), T.StructField("product_code", _L),
    T.StructField("prod_name", _S), T.StructField("product_type_no", _L),
    T.StructField("product_type_name", _S), T.StructField("product_group_name", _S),
    T.StructField("graphical_appearance_no", _L), T.StructField("graphical_appearance_name", _S),
    T.StructField("colour_group_code", _L), T.StructField("colour_group_name", _S),
    T.StructField("perceived_colour_value_id", _L), T.StructField("perceived_colour_value_name", _S),
    T.StructField("perceived_colour_master_id", _L), T.StructField("perceived_colour_master_name", _S),
    T.StructField("department_no", _L), T.StructField("department_name", _S),
    T.StructField("index_code", _S), T.StructField("index_name", _S),
    T.StructField("index_group_no", _L), T.StructField("index_group_name", _S),
    T.StructField("section_no", _L), T.StructField("section_name", _S),
    T.StructField("garment_group_no", _L), T.StructField("garment_group_name", _S),
    T.StructField("detail_desc", _S),
])

# Customer register columns in file order.
CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("customer_id", _S), T.StructField("FN", _D),
    T.StructField("Active", _D), T.StructField("club_member_status", _S),
    T.StructField("fashion_news_frequency", _S), T.StructField("age", _D),
    T.StructField("postal_code", _S),
])

# Purchase log columns in file order; the day stays text until validated.
PURCHASES_SCHEMA = T.StructType([
    T.StructField("t_dat", _S), T.StructField("customer_id", _S),
    T.StructField("article_id", _L), T.StructField("price", _D),
    T.StructField("sales_channel_id", _I),
])

SCHEMAS = {"articles": ARTICLES_SCHEMA, "customers": CUSTOMERS_SCHEMA,
           "purchases": PURCHASES_SCHEMA}
TABLE_ORDER = ("articles", "customers", "purchases")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "articles")


def read_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customers")


def read_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchases")


def read_all(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in TABLE_ORDER}
