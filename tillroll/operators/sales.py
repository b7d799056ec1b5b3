"""Sales reports over the purchase log: volumes, periods, concentration and
best sellers.

Every report aggregates before it joins: per-article and per-customer counts
are built with partial (map-side) aggregation, so a hot article or customer
never concentrates raw rows in one task, and rankings run on those counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.bands import AGE_BANDS, age_band, age_band_sql, bands_values_sql
from tillroll.functions.days import day_valid_sql, valid_day
from tillroll.functions.keys import article_code
from tillroll.functions.numeric import cents, cents_sql, percent, shop_price
from tillroll.operators.cleaning import union_all
from tillroll.operators.quantiles import exact_quantiles
from tillroll.sources.validation import valid_purchases

TOP_SELLERS = 150
TOP_NAME_SHARE = 15
TOP_CUSTOMERS = 10
RANK_CURVE_LENGTH = 300_000
PARETO_SHARE = (4, 5)          # the 80% target as an exact fraction
SELLER_MIX_ATTRIBUTES = ["product_type_name", "index_name", "colour_group_name", "product_group_name"]


def sold_quantity(purchases: DataFrame) -> DataFrame:
    """Purchase rows per article id (every row, whatever its day or price)."""
    return purchases.groupBy("article_id").agg(F.count(F.lit(1)).alias("sold_qty"))


def customer_purchase_counts(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("customer_id").agg(F.count(F.lit(1)).alias("purchases"))


def summary_stats(df: DataFrame, column: str, count_name: str) -> DataFrame:
    x = F.col(column).cast("double")
    q1, q2, q3 = exact_quantiles(df, column, [0.25, 0.5, 0.75])
    return df.agg(F.count(x).alias(count_name), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
                  F.min(x).alias("min"), F.max(x).alias("max")).select(
        F.col(count_name).cast("long"), "mean", "std", "min", q1.alias("p25"), q2.alias("p50"), q3.alias("p75"),
        "max")


def sold_quantity_summary(purchases: DataFrame) -> DataFrame:
    return summary_stats(sold_quantity(purchases), "sold_qty", "articles")


def top_k(counts: DataFrame, value: str, key: str, k: int, rank_type: str = "int") -> DataFrame:
    """The k rows with the largest ``value``, ties by ascending ``key``.

    ``orderBy().limit()`` plans as a per-partition top-k and a final merge of
    k rows per partition, so no full sort happens.
    """
    order = [F.desc(value), F.asc(key)]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast(rank_type))


def top_sellers(purchases: DataFrame, k: int = TOP_SELLERS) -> DataFrame:
    return top_k(sold_quantity(purchases), "sold_qty", "article_id", k).select("rank", "article_id", "sold_qty")


def top_customers(purchases: DataFrame, k: int = TOP_CUSTOMERS) -> DataFrame:
    counts = customer_purchase_counts(purchases)
    return top_k(counts, "purchases", "customer_id", k).select("rank", "customer_id", "purchases")


def _count_buckets(purchases: DataFrame) -> DataFrame:
    """Customers per purchase count, with running totals in descending order.

    The table has one row per distinct count; distinct counts c1 < c2 < ...
    sum to at most the number of rows, so it holds at most sqrt(2 * rows)
    entries, and its single-task window stays small.
    """
    buckets = (customer_purchase_counts(purchases).groupBy("purchases")
               .agg(F.count(F.lit(1)).alias("customers")))
    before = Window.orderBy(F.desc("purchases")).rowsBetween(Window.unboundedPreceding, -1)
    return buckets.select(
        "purchases", "customers",
        F.coalesce(F.sum("customers").over(before), F.lit(0)).alias("customers_before"),
        F.coalesce(F.sum(F.col("customers") * F.col("purchases")).over(before), F.lit(0)).alias("purchases_before"))


def purchase_rank_curve(purchases: DataFrame, length: int = RANK_CURVE_LENGTH) -> DataFrame:
    """Purchase count at each descending rank 1 .. min(length, buyers)."""
    b = _count_buckets(purchases).where(F.col("customers_before") < length)
    last = F.least(F.col("customers_before") + F.col("customers"), F.lit(length)).cast("long")
    first = (F.col("customers_before") + 1).cast("long")
    return b.select(F.explode(F.sequence(first, last)).alias("rank"),
                    F.col("purchases").cast("long").alias("purchases"))


def pareto_share(purchases: DataFrame, share=PARETO_SHARE) -> DataFrame:
    """Smallest k whose top-k customers hold at least ``share`` of purchases."""
    num, den = share
    counts = customer_purchase_counts(purchases)
    totals = counts.agg(F.count(F.lit(1)).alias("customers"),
                        F.coalesce(F.sum("purchases"), F.lit(0)).alias("purchases"))
    total = totals.select("purchases").scalar()
    b = _count_buckets(purchases)
    need = F.lit(num) * total - F.lit(den) * F.col("purchases_before")
    crossing = b.where((need > 0) & (F.lit(den) * (F.col("purchases_before") + F.col("customers") * F.col("purchases"))
                                     >= F.lit(num) * total))
    take = F.ceil(need / (F.lit(den) * F.col("purchases")))
    found = crossing.select((F.col("customers_before") + take).alias("k"),
                            (F.col("purchases_before") + take * F.col("purchases")).alias("top"))
    k = found.select("k").scalar()
    top = found.select("top").scalar()
    return totals.select(
        F.col("customers").cast("long"), F.col("purchases").cast("long"),
        k.cast("long").alias("k"), top.cast("long").alias("top_k_purchases"),
        cents(F.try_divide(F.lit(100.0) * k, F.col("customers"))).alias("k_percent"),
        F.try_divide(top.cast("double"), F.col("purchases")).alias("top_k_share"))


def daily_counts(purchases: DataFrame) -> DataFrame:
    valid = purchases.select(_day().alias("t_dat")).where(F.col("t_dat").isNotNull())
    return valid.groupBy("t_dat").agg(F.count(F.lit(1)).alias("purchases")).select(
        "t_dat", F.trunc("t_dat", "month").alias("month"), "purchases")


def _day():
    return valid_day("t_dat")


def date_range(purchases: DataFrame) -> DataFrame:
    d = purchases.select(_day().alias("d"))
    return d.agg(F.min("d").alias("first_day"), F.max("d").alias("last_day")).select(
        "first_day", "last_day", (F.datediff("last_day", "first_day") + 1).cast("int").alias("days"))


def yearly_counts(purchases: DataFrame) -> DataFrame:
    d = purchases.select(_day().alias("d")).where(F.col("d").isNotNull())
    return d.groupBy(F.year("d").cast("int").alias("year")).agg(F.count(F.lit(1)).alias("purchases"))


def _price_stats(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("purchases"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"), F.avg("price").alias("mean_price"),
        F.stddev_samp("price").alias("std_price"))


def monthly_price_stats(purchases: DataFrame) -> DataFrame:
    v = valid_purchases(purchases)
    return _price_stats(v, [F.year("t_dat").cast("int").alias("year"), F.month("t_dat").cast("int").alias("month")])


def seasonal_price_stats(purchases: DataFrame) -> DataFrame:
    v = valid_purchases(purchases)
    return _price_stats(v, [F.month("t_dat").cast("int").alias("month")])


def peak_trough_days(purchases: DataFrame) -> DataFrame:
    days = daily_counts(purchases)
    hi = days.select(F.max("purchases")).scalar()
    lo = days.select(F.min("purchases")).scalar()
    peak = days.where(F.col("purchases") == hi).select(F.lit("peak").alias("kind"), "t_dat", "purchases")
    trough = days.where(F.col("purchases") == lo).select(F.lit("trough").alias("kind"), "t_dat", "purchases")
    return peak.unionByName(trough)


def price_points(purchases: DataFrame) -> DataFrame:
    priced = purchases.where(F.col("price").isNotNull())
    return priced.groupBy("article_id", shop_price("price").alias("shop_price")).agg(
        F.count(F.lit(1)).alias("purchases"))


def bands_table(spark) -> DataFrame:
    """The seven age bands with their order (a fixed, seven-row table)."""
    return spark.createDataFrame([(label, i) for i, (label, _) in enumerate(AGE_BANDS, start=1)],
                                 "age_band string, band_order int")


def age_group_share(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Percent of purchases per customer age band (ages not imputed).

    Purchases are counted per customer first, so the join with the register
    moves one row per customer instead of every purchase row.
    """
    per_customer = customer_purchase_counts(purchases)
    banded = (per_customer.join(customers.select("customer_id", "age"), "customer_id")
              .select(age_band("age").alias("age_band"), "purchases")
              .where(F.col("age_band").isNotNull())
              .groupBy("age_band").agg(F.sum("purchases").alias("n")))
    full = F.broadcast(bands_table(purchases.sparkSession)).join(banded, "age_band", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    total = banded.select(F.coalesce(F.sum("n"), F.lit(0))).scalar()
    return full.select("age_band", "band_order", n.alias("purchases"), percent(n, total).alias("percent"))


def joined_best_sellers(purchases: DataFrame, articles: DataFrame, k: int = TOP_SELLERS) -> DataFrame:
    """Top-k sellers joined to the catalogue; the k-row side is broadcast."""
    top = top_sellers(purchases, k)
    return articles.join(F.broadcast(top), "article_id")


def top_product_share(purchases: DataFrame, articles: DataFrame, first: int = TOP_NAME_SHARE) -> DataFrame:
    joined = joined_best_sellers(purchases, articles)
    head = joined.orderBy("rank").limit(first)
    units = head.groupBy("prod_name").agg(F.sum("sold_qty").alias("units"))
    total = head.select(F.sum("sold_qty")).scalar()
    return units.select("prod_name", F.col("units").cast("long"), percent(F.col("units"), total).alias("percent"))


def top_seller_mix(purchases: DataFrame, articles: DataFrame, attributes=SELLER_MIX_ATTRIBUTES) -> DataFrame:
    joined = joined_best_sellers(purchases, articles).select("sold_qty", *attributes)
    total = joined.select(F.sum("sold_qty")).scalar()
    long = joined.unpivot("sold_qty", attributes, "attribute", "value")
    units = long.groupBy("attribute", "value").agg(F.sum("sold_qty").alias("units"))
    return units.select("attribute", "value", F.col("units").cast("long"), percent(F.col("units"), total).alias("percent"))


def best_seller_age_report(purchases: DataFrame, articles: DataFrame, customers: DataFrame) -> DataFrame:
    """Age-band purchase shares plus the make-up of the best sellers."""
    ages = age_group_share(purchases, customers).select(
        F.lit("age_band").alias("report"), F.col("age_band").alias("level"),
        F.col("purchases").alias("units"), "percent")
    names = top_product_share(purchases, articles).select(
        F.lit("top_15_prod_name").alias("report"), F.col("prod_name").alias("level"), "units", "percent")
    mix = top_seller_mix(purchases, articles).select(
        F.concat(F.lit("top_150_"), F.col("attribute")).alias("report"), F.col("value").alias("level"),
        "units", "percent")
    return union_all([ages, names, mix])


def article_price_history(purchases: DataFrame, article_ids: list[int] | DataFrame) -> DataFrame:
    """Dated price rows of chosen articles with the shop price and code."""
    v = valid_purchases(purchases)
    if isinstance(article_ids, DataFrame):
        chosen = v.join(F.broadcast(article_ids.select("article_id").distinct()), "article_id")
    else:
        chosen = v.where(F.col("article_id").isin(list(article_ids)))
    return chosen.select("article_id", article_code("article_id").alias("article_code"), "t_dat", "price",
                         shop_price("price").alias("shop_price"))


# Reference SQL (DuckDB) for the reports above, over the raw tables.

_DAY = day_valid_sql("t_dat")
_VALID = f"(SELECT {_DAY} AS t_dat, customer_id, article_id, price, sales_channel_id FROM purchases " \
         f"WHERE ({_DAY}) IS NOT NULL AND price IS NOT NULL)"

SOLD_QUANTITY_SQL = "SELECT article_id, CAST(count(*) AS BIGINT) AS sold_qty FROM purchases GROUP BY 1"

CUSTOMER_PURCHASE_COUNTS_SQL = "SELECT customer_id, CAST(count(*) AS BIGINT) AS purchases FROM purchases GROUP BY 1"

SOLD_QUANTITY_SUMMARY_SQL = f"""
SELECT CAST(count(sold_qty) AS BIGINT) AS articles, avg(sold_qty) AS mean, stddev_samp(sold_qty) AS std,
       CAST(min(sold_qty) AS DOUBLE) AS min, quantile_cont(sold_qty, 0.25) AS p25,
       quantile_cont(sold_qty, 0.5) AS p50, quantile_cont(sold_qty, 0.75) AS p75, CAST(max(sold_qty) AS DOUBLE) AS max
FROM ({SOLD_QUANTITY_SQL})
"""

TOP_SELLERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sold_qty DESC, article_id) AS INTEGER) AS rank, article_id, sold_qty
FROM ({SOLD_QUANTITY_SQL}) QUALIFY rank <= {TOP_SELLERS}
"""

TOP_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY purchases DESC, customer_id) AS INTEGER) AS rank, customer_id, purchases
FROM ({CUSTOMER_PURCHASE_COUNTS_SQL}) QUALIFY rank <= {TOP_CUSTOMERS}
"""

PURCHASE_RANK_CURVE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY purchases DESC, customer_id) AS BIGINT) AS rank, purchases
FROM ({CUSTOMER_PURCHASE_COUNTS_SQL}) QUALIFY rank <= {RANK_CURVE_LENGTH}
"""

PARETO_SHARE_SQL = f"""
WITH c AS ({CUSTOMER_PURCHASE_COUNTS_SQL}),
r AS (SELECT row_number() OVER (ORDER BY purchases DESC, customer_id) AS k,
             sum(purchases) OVER (ORDER BY purchases DESC, customer_id ROWS UNBOUNDED PRECEDING) AS cum FROM c),
t AS (SELECT count(*) AS customers, coalesce(sum(purchases), 0) AS purchases FROM c),
f AS (SELECT min(k) AS k FROM r, t WHERE {PARETO_SHARE[1]} * cum >= {PARETO_SHARE[0]} * t.purchases AND t.purchases > 0)
SELECT CAST(t.customers AS BIGINT) AS customers, CAST(t.purchases AS BIGINT) AS purchases, CAST(f.k AS BIGINT) AS k,
       CAST((SELECT cum FROM r WHERE r.k = f.k) AS BIGINT) AS top_k_purchases,
       {cents_sql('100.0 * f.k / t.customers')} AS k_percent,
       CAST((SELECT cum FROM r WHERE r.k = f.k) AS DOUBLE) / t.purchases AS top_k_share
FROM t, f
"""

DAILY_COUNTS_SQL = f"""
SELECT d AS t_dat, CAST(date_trunc('month', d) AS DATE) AS month, CAST(count(*) AS BIGINT) AS purchases
FROM (SELECT {_DAY} AS d FROM purchases) WHERE d IS NOT NULL GROUP BY 1, 2
"""

DATE_RANGE_SQL = f"""
SELECT min(d) AS first_day, max(d) AS last_day, CAST(max(d) - min(d) + 1 AS INTEGER) AS days
FROM (SELECT {_DAY} AS d FROM purchases)
"""

YEARLY_COUNTS_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS purchases
FROM (SELECT {_DAY} AS d FROM purchases) WHERE d IS NOT NULL GROUP BY 1
"""

MONTHLY_PRICE_STATS_SQL = f"""
SELECT CAST(year(t_dat) AS INTEGER) AS year, CAST(month(t_dat) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS purchases,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price, stddev_samp(price) AS std_price
FROM {_VALID} GROUP BY 1, 2
"""

SEASONAL_PRICE_STATS_SQL = f"""
SELECT CAST(month(t_dat) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS purchases,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price, stddev_samp(price) AS std_price
FROM {_VALID} GROUP BY 1
"""

PEAK_TROUGH_DAYS_SQL = f"""
WITH d AS ({DAILY_COUNTS_SQL})
SELECT 'peak' AS kind, t_dat, purchases FROM d WHERE purchases = (SELECT max(purchases) FROM d)
UNION ALL
SELECT 'trough' AS kind, t_dat, purchases FROM d WHERE purchases = (SELECT min(purchases) FROM d)
"""

PRICE_POINTS_SQL = f"""
SELECT article_id, {cents_sql('price * 590')} AS shop_price, CAST(count(*) AS BIGINT) AS purchases
FROM purchases WHERE price IS NOT NULL GROUP BY 1, 2
"""

AGE_GROUP_SHARE_SQL = f"""
WITH j AS (SELECT {age_band_sql('c.age')} AS age_band FROM purchases p JOIN customers c ON p.customer_id = c.customer_id),
n AS (SELECT age_band, count(*) AS n FROM j WHERE age_band IS NOT NULL GROUP BY 1),
t AS (SELECT coalesce(sum(n), 0) AS total FROM n)
SELECT b.age_band, CAST(b.band_order AS INTEGER) AS band_order, CAST(coalesce(n.n, 0) AS BIGINT) AS purchases,
       CASE WHEN t.total = 0 THEN 0.0 ELSE 100.0 * coalesce(n.n, 0) / t.total END AS percent
FROM {bands_values_sql()} LEFT JOIN n ON n.age_band = b.age_band CROSS JOIN t
"""

_JOINED_TOP = f"(SELECT a.*, s.rank, s.sold_qty FROM ({TOP_SELLERS_SQL}) s JOIN articles a ON a.article_id = s.article_id)"

TOP_PRODUCT_SHARE_SQL = f"""
WITH h AS (SELECT * FROM {_JOINED_TOP} ORDER BY rank LIMIT {TOP_NAME_SHARE})
SELECT prod_name, CAST(sum(sold_qty) AS BIGINT) AS units, 100.0 * sum(sold_qty) / (SELECT sum(sold_qty) FROM h) AS percent
FROM h GROUP BY 1
"""

TOP_SELLER_MIX_SQL = f"WITH j AS {_JOINED_TOP}\nSELECT attribute, value, CAST(units AS BIGINT) AS units, " \
    "100.0 * units / (SELECT sum(sold_qty) FROM j) AS percent FROM (\n" + "\nUNION ALL\n".join(
        f"SELECT '{a}' AS attribute, {a} AS value, sum(sold_qty) AS units FROM j GROUP BY 2"
        for a in SELLER_MIX_ATTRIBUTES) + ")"

BEST_SELLER_AGE_REPORT_SQL = f"""
SELECT 'age_band' AS report, age_band AS level, purchases AS units, percent FROM ({AGE_GROUP_SHARE_SQL})
UNION ALL
SELECT 'top_15_prod_name', prod_name, units, percent FROM ({TOP_PRODUCT_SHARE_SQL})
UNION ALL
SELECT 'top_150_' || attribute, value, units, percent FROM ({TOP_SELLER_MIX_SQL})
"""

# The price history job follows the four best sellers by default.
PRICE_HISTORY_ARTICLES = 4

ARTICLE_PRICE_HISTORY_SQL = f"""
SELECT v.article_id, '0' || CAST(v.article_id AS VARCHAR) AS article_code, v.t_dat, v.price,
       {cents_sql('v.price * 590')} AS shop_price
FROM {_VALID} v WHERE v.article_id IN (SELECT article_id FROM ({TOP_SELLERS_SQL}) WHERE rank <= {PRICE_HISTORY_ARTICLES})
"""
