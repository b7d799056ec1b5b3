"""Articles bought together, compared with what chance would give.

A basket is what one customer buys on one day.  Baskets are brought together
as sorted arrays of distinct articles, so repeated rows and busy articles
shrink before they are sent on.  A basket with more than ``CHUNK`` articles is
cut into chunks, and its pairs of chunks are dealt to all tasks: nobody's
shopping spree makes one task slow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.days import day_valid_sql, valid_day
from tillroll.session import checkpoint_root

CHUNK = 200

BOUGHT_TOGETHER_SQL = f"""
WITH items AS (SELECT DISTINCT customer_id, {day_valid_sql()} AS day, article_id FROM purchases WHERE {day_valid_sql()} IS NOT NULL),
     sold AS (SELECT article_id, count(*) AS baskets FROM items GROUP BY article_id),
     pairs AS (SELECT a.article_id AS article_a, b.article_id AS article_b, count(*) AS baskets
               FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.day = b.day AND a.article_id < b.article_id
               GROUP BY a.article_id, b.article_id)
SELECT article_a, article_b, p.baskets, a.baskets AS baskets_a, b.baskets AS baskets_b,
       p.baskets * (SELECT count(*) FROM (SELECT DISTINCT customer_id, day FROM items)) / (a.baskets * b.baskets)::DOUBLE AS lift
FROM pairs p JOIN sold a ON a.article_id = article_a JOIN sold b ON b.article_id = article_b
"""


def baskets(purchases: DataFrame) -> DataFrame:
    """One sorted array ``articles`` per customer and valid day; prices and channels don't matter."""
    return (purchases.select("customer_id", valid_day("t_dat").alias("day"), "article_id").where("day IS NOT NULL")
            .groupBy("customer_id", "day").agg(F.array_sort(F.collect_set("article_id")).alias("articles")))


def basket_pairs(found: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """(article_a, article_b), the smaller first, for every two articles of every basket."""
    later = F.expr("slice(articles, place + 2, size(articles))")
    small = (found.where(F.size("articles") <= chunk).select("articles", F.posexplode("articles").alias("place", "article_a"))
             .select("article_a", F.explode(later).alias("article_b")))
    # A given number of partitions isn't merged again, however few bytes the chunks have.
    tasks = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = F.sequence(F.lit(1), F.size("articles"), F.lit(chunk))
    blocks = (found.where(F.size("articles") > chunk)
              .select(F.transform(starts, lambda i: F.slice("articles", i, F.lit(chunk))).alias("chunks"))
              .select("chunks", F.posexplode("chunks").alias("place", "left"))
              .select("left", F.explode(F.expr("slice(chunks, place + 1, size(chunks))")).alias("right")).repartition(tasks))
    large = (blocks.select(F.explode("left").alias("article_a"), "right")
             .select("article_a", F.explode("right").alias("article_b")).where("article_a < article_b"))
    return small.union(large)


def bought_together(purchases: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Pairs of articles that share a basket, with their lift: how many times more often than by chance."""
    checkpoint_root(purchases.sparkSession)
    found = baskets(purchases).checkpoint()
    sold = found.select(F.explode("articles").alias("article_id")).groupBy("article_id").agg(F.count(F.lit(1)).alias("sold"))
    pairs = basket_pairs(found, chunk).groupBy("article_a", "article_b").agg(F.count(F.lit(1)).alias("baskets"))
    lift = F.col("baskets") * F.lit(found.count()) / (F.col("baskets_a") * F.col("baskets_b")).cast("double")
    return (pairs.join(sold.toDF("article_a", "baskets_a"), "article_a").join(sold.toDF("article_b", "baskets_b"), "article_b")
            .select("article_a", "article_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift")))
