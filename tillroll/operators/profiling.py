"""Table profiles: shapes, nulls, cardinalities, value counts and shares.

Each profile is a single aggregation per table (one scan), turned from wide to
long with ``unpivot``; percentages divide by a scalar subquery total, so no
join or single-task window touches unaggregated rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.numeric import percent
from tillroll.operators.cleaning import clean_customers
from tillroll.operators.quantiles import exact_quantiles
from tillroll.operators.ranking import rank_rows
from tillroll.sources.tables import SCHEMAS, TABLE_ORDER


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_info(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and, per column, position, declared type and non-null count."""
    frames = []
    for name in TABLE_ORDER:
        df = tables[name]
        cols = df.columns
        wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)])
        meta = df.sparkSession.createDataFrame(
            [(i, c, df.schema[c].dataType.simpleString()) for i, c in enumerate(cols)],
            "idx int, column_name string, data_type string")
        long = wide.unpivot("_rows", [f"_nn{i}" for i in range(len(cols))], "_key", "non_null")
        long = long.withColumn("idx", F.regexp_extract("_key", r"(\d+)$", 1).cast("int"))
        frames.append(long.join(F.broadcast(meta), "idx").select(
            F.lit(name).alias("table_name"), "column_name",
            (F.col("idx") + 1).cast("int").alias("position"), "data_type",
            F.col("_rows").cast("long").alias("rows"), F.col("non_null").cast("long").alias("non_null")))
    return _union(frames)


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count and null percent for every column of the three tables."""
    info = table_info(tables)
    nulls = F.col("rows") - F.col("non_null")
    return info.select("table_name", "column_name", nulls.alias("nulls"),
                       percent(nulls, F.col("rows")).alias("percent"))


def distinct_counts(tables: dict[str, DataFrame], approximate: bool = False,
                    rsd: float = 0.01) -> DataFrame:
    """Distinct non-null values per column, exact or by HyperLogLog++."""
    frames = []
    for name in TABLE_ORDER:
        df = tables[name]
        cols = df.columns
        if approximate:
            aggs = [F.approx_count_distinct(F.col(c), rsd).alias(f"_d{i}") for i, c in enumerate(cols)]
        else:
            aggs = [F.count_distinct(F.col(c)).alias(f"_d{i}") for i, c in enumerate(cols)]
        wide = df.agg(*aggs)
        meta = df.sparkSession.createDataFrame(list(enumerate(cols)), "idx int, column_name string")
        long = (wide.unpivot([], [f"_d{i}" for i in range(len(cols))], "_key", "n")
                .withColumn("idx", F.regexp_extract("_key", r"(\d+)$", 1).cast("int")))
        out_name = "approx_distinct" if approximate else "distinct_values"
        frames.append(long.join(F.broadcast(meta), "idx").select(
            F.lit(name).alias("table_name"), "column_name", F.col("n").cast("long").alias(out_name)))
    return _union(frames)


def value_text(df: DataFrame, column: str):
    """A column's values as text: integers in plain digits, doubles via cast."""
    return F.col(column).cast("string")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct non-null value, most frequent first, with a rank."""
    counts = (df.where(F.col(column).isNotNull())
              .groupBy(value_text(df, column).alias("value"))
              .agg(F.count(F.lit(1)).alias("rows")))
    return rank_rows(counts, [F.desc("rows"), F.asc("value")]).select(
        "value", "rows", F.col("rank").cast("int").alias("rank"))


# Catalogue attributes profiled by the distribution report.
ARTICLE_ATTRIBUTES = ["index_group_name", "index_name", "product_group_name", "product_type_name",
                      "perceived_colour_value_name", "perceived_colour_master_name",
                      "colour_group_name", "graphical_appearance_name"]


def article_distributions(articles: DataFrame, attributes: list[str] = ARTICLE_ATTRIBUTES) -> DataFrame:
    """Count and percent of all catalogue rows by each attribute's values."""
    total = articles.select(F.count(F.lit(1))).scalar()
    long = articles.select(*attributes).unpivot([], attributes, "attribute", "value")
    counts = (long.where(F.col("value").isNotNull()).groupBy("attribute", "value")
              .agg(F.count(F.lit(1)).alias("articles")))
    w = Window.partitionBy("attribute").orderBy(F.desc("articles"), F.asc("value"))
    return counts.select("attribute", "value", "articles",
                         percent(F.col("articles"), total).alias("percent"),
                         F.row_number().over(w).cast("int").alias("rank"))


CUSTOMER_ATTRIBUTES = ["FN", "Active", "club_member_status", "fashion_news_frequency"]


def customer_distributions(customers: DataFrame) -> DataFrame:
    """Percent of customers by flag and status values, after cleaning."""
    clean = clean_customers(customers)
    total = clean.select(F.count(F.lit(1))).scalar()
    texts = clean.select(
        F.col("FN").cast("bigint").cast("string").alias("FN"),
        F.col("Active").cast("bigint").cast("string").alias("Active"),
        "club_member_status", "fashion_news_frequency")
    long = texts.unpivot([], CUSTOMER_ATTRIBUTES, "attribute", "value")
    counts = long.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("customers"))
    return counts.select("attribute", "value", "customers",
                         percent(F.col("customers"), total).alias("percent"))


def hierarchy_counts(articles: DataFrame) -> DataFrame:
    """Distinct articles per (index group, index) pair."""
    return (articles.groupBy("index_group_name", "index_name")
            .agg(F.count_distinct("article_id").alias("articles")))


def top_product_types(articles: DataFrame, k: int = 20) -> DataFrame:
    """The k product types with the most catalogue rows."""
    counts = (articles.where(F.col("product_type_name").isNotNull())
              .groupBy("product_type_name").agg(F.count(F.lit(1)).alias("articles")))
    top = counts.orderBy(F.desc("articles"), F.asc("product_type_name")).limit(k)
    w = Window.orderBy(F.desc("articles"), F.asc("product_type_name"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_type_name", "articles")


def channel_share(purchases: DataFrame) -> DataFrame:
    """Percent of purchase rows per sales channel id."""
    total = purchases.select(F.count(F.lit(1))).scalar()
    counts = purchases.groupBy("sales_channel_id").agg(F.count(F.lit(1)).alias("purchases"))
    return counts.select("sales_channel_id", "purchases",
                         percent(F.col("purchases"), total).alias("percent"))


def describe_numeric(purchases: DataFrame, columns=("article_id", "price", "sales_channel_id")) -> DataFrame:
    """Count, mean, sample std, min, linear-interpolated quartiles and max."""
    frames = []
    for c in columns:
        x = F.col(c).cast("double")
        q1, q2, q3 = exact_quantiles(purchases, c, [0.25, 0.5, 0.75])
        frames.append(purchases.agg(
            F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
            F.min(x).alias("min"), F.max(x).alias("max")).select(
            F.lit(c).alias("column_name"), F.col("count").cast("long").alias("count"), "mean", "std", "min",
            q1.alias("p25"), q2.alias("p50"), q3.alias("p75"), "max"))
    return _union(frames)


def _sql_union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _columns(name: str) -> list[str]:
    return SCHEMAS[name].fieldNames()


def _type_name(name: str, col: str) -> str:
    return SCHEMAS[name][col].dataType.simpleString()


TABLE_INFO_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position, "
    f"'{_type_name(t, c)}' AS data_type, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(\"{c}\") AS BIGINT) AS non_null FROM {t}"
    for t in TABLE_ORDER for i, c in enumerate(_columns(t))])

NULL_PROFILE_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) - count(\"{c}\") AS BIGINT) AS nulls, "
    f"CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(\"{c}\")) / count(*) END AS percent FROM {t}"
    for t in TABLE_ORDER for c in _columns(t)])

DISTINCT_COUNTS_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(DISTINCT \"{c}\") AS BIGINT) AS distinct_values FROM {t}"
    for t in TABLE_ORDER for c in _columns(t)])

VALUE_COUNTS_SQL = """
SELECT value, rows, CAST(row_number() OVER (ORDER BY rows DESC, value ASC) AS INTEGER) AS rank
FROM (SELECT CAST(fashion_news_frequency AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows
      FROM customers WHERE fashion_news_frequency IS NOT NULL GROUP BY 1)
"""

ARTICLE_DISTRIBUTIONS_SQL = "SELECT attribute, value, articles, 100.0 * articles / (SELECT count(*) FROM articles) AS percent,\n" \
    "CAST(row_number() OVER (PARTITION BY attribute ORDER BY articles DESC, value ASC) AS INTEGER) AS rank FROM (\n" + \
    _sql_union([f"SELECT '{a}' AS attribute, {a} AS value, CAST(count(*) AS BIGINT) AS articles "
                f"FROM articles WHERE {a} IS NOT NULL GROUP BY {a}" for a in ARTICLE_ATTRIBUTES]) + ")"

CUSTOMER_DISTRIBUTIONS_SQL = """
WITH c AS (
  SELECT CAST(CAST(coalesce(FN, 0.0) AS BIGINT) AS VARCHAR) AS FN,
         CAST(CAST(coalesce(Active, 0.0) AS BIGINT) AS VARCHAR) AS Active,
         coalesce(club_member_status, 'N/A') AS club_member_status,
         CASE WHEN fashion_news_frequency IS NULL OR fashion_news_frequency = 'NONE' THEN 'None'
              ELSE fashion_news_frequency END AS fashion_news_frequency
  FROM customers)
SELECT attribute, value, customers, 100.0 * customers / (SELECT count(*) FROM customers) AS percent FROM (
  SELECT 'FN' AS attribute, FN AS value, CAST(count(*) AS BIGINT) AS customers FROM c GROUP BY 2
  UNION ALL SELECT 'Active', Active, count(*) FROM c GROUP BY 2
  UNION ALL SELECT 'club_member_status', club_member_status, count(*) FROM c GROUP BY 2
  UNION ALL SELECT 'fashion_news_frequency', fashion_news_frequency, count(*) FROM c GROUP BY 2)
"""

HIERARCHY_COUNTS_SQL = """
SELECT index_group_name, index_name, CAST(count(DISTINCT article_id) AS BIGINT) AS articles
FROM articles GROUP BY 1, 2
"""

TOP_PRODUCT_TYPES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY articles DESC, product_type_name) AS INTEGER) AS rank,
       product_type_name, articles
FROM (SELECT product_type_name, CAST(count(*) AS BIGINT) AS articles FROM articles
      WHERE product_type_name IS NOT NULL GROUP BY 1)
QUALIFY rank <= 20
"""

CHANNEL_SHARE_SQL = """
SELECT sales_channel_id, CAST(count(*) AS BIGINT) AS purchases,
       100.0 * count(*) / (SELECT count(*) FROM purchases) AS percent
FROM purchases GROUP BY 1
"""

DESCRIBE_NUMERIC_SQL = _sql_union([
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS std, CAST(min({c}) AS DOUBLE) AS min, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.25) AS p25, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS p50, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM purchases"
    for c in ("article_id", "price", "sales_channel_id")])


def column_report(tables: dict[str, DataFrame]) -> DataFrame:
    """What every column of some tables holds, one row per column.

    ``non_null`` and ``distinct_values`` are exact, ``total`` is the sum of a
    numeric column or of a text column's lengths, 0 without values.  Rows are
    first counted per column and value, so a frequent value is sent on once
    per task and a column's many values are spread over all tasks.
    """
    def report(name: str, table: DataFrame) -> DataFrame:
        def measured(field) -> Column:
            text = isinstance(field.dataType, T.StringType)
            size = F.length(field.name) if text else F.col(field.name)
            # Numbers print exactly, so their text tells them apart as well.
            return F.struct(F.lit(field.name).alias("column_name"), F.col(field.name).cast("string").alias("value"),
                            size.cast("double").alias("size"))

        columns = [f.name for f in table.schema]
        values = (table.select(F.inline(F.array(*map(measured, table.schema))))
                  .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"), F.first("size").alias("size")))
        counted = values.groupBy("column_name").agg(
            F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("non_null"),
            F.count("value").alias("distinct_values"), F.coalesce(F.sum(F.col("size") * F.col("n")), F.lit(0.0)).alias("total"))
        listed = table.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns, 1)], "column_name string, position int")
        zero = {"rows": 0, "non_null": 0, "distinct_values": 0, "total": 0.0}
        return listed.join(counted, "column_name", "left").fillna(zero).select(
            F.lit(name).alias("table_name"), "column_name", "position", *zero)

    return _union([report(name, table) for name, table in tables.items()])
