"""End-to-end profile reports and next-week recommendations.

A report is one long table (section, name, level, metric, value) so that
profiles of different shapes stack into a single result; each section is a
query from the operators modules, computed by Spark, with only the final
aggregates in the output.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import percent
from tillroll.operators import distributions, profiling, sales
from tillroll.session import checkpoint_root
from tillroll.sources.tables import read_articles, read_customers, read_purchases
from tillroll.sources.validation import valid_purchases

REPORT_SCHEMA = "section string, name string, level string, metric string, value double"
# Null catalogue text is filled with this marker by the catalogue profile.
CATALOGUE_FILL = "NA"
RECOMMENDATIONS = 12
RECENT_WEEKS = 4


def _rows(df: DataFrame, section: str, name: Column | str, level: Column | str | None,
          metrics: list[str]) -> DataFrame:
    """Unpivot ``metrics`` of ``df`` into report rows."""
    n = F.lit(name) if isinstance(name, str) else name
    lv = F.lit(None).cast("string") if level is None else (F.col(level) if isinstance(level, str) else level)
    base = df.select(n.cast("string").alias("name"), lv.cast("string").alias("level"),
                     *[F.col(m).cast("double").alias(m) for m in metrics])
    return base.unpivot(["name", "level"], metrics, "metric", "value").select(
        F.lit(section).alias("section"), "name", "level", "metric", "value")


def _stack(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def catalogue_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    articles = read_articles(spark, tables_dir)
    info = profiling.table_info({"articles": articles, "customers": read_customers(spark, tables_dir).limit(0),
                                 "purchases": read_purchases(spark, tables_dir).limit(0)}).where(
        F.col("table_name") == "articles")
    nulls = info.select("column_name", "data_type", "position", "rows", "non_null",
                        (F.col("rows") - F.col("non_null")).alias("nulls"),
                        percent(F.col("rows") - F.col("non_null"), F.col("rows")).alias("null_percent"))
    filled = articles.agg(F.count_if(F.col("detail_desc").isNull()).alias("filled"),
                          F.count_if(F.col("detail_desc") == "").alias("empty"))
    parts = [
        _rows(nulls, "columns", "column_name", "data_type", ["position", "rows", "non_null", "nulls", "null_percent"]),
        _rows(filled, "fill_missing_description", "detail_desc", F.lit(CATALOGUE_FILL), ["filled", "empty"]),
        _rows(profiling.article_distributions(articles), "distribution", "attribute", "value",
              ["articles", "percent", "rank"]),
        _rows(profiling.hierarchy_counts(articles), "hierarchy", "index_group_name", "index_name", ["articles"]),
        _rows(profiling.top_product_types(articles), "top_product_types", "product_type_name", None,
              ["rank", "articles"]),
    ]
    return _stack(parts)


def customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers = read_customers(spark, tables_dir)
    news = F.col("fashion_news_frequency")
    fixes = customers.agg(
        F.count_if(F.col("FN").isNull()).alias("FN"), F.count_if(F.col("Active").isNull()).alias("Active"),
        F.count_if(F.col("club_member_status").isNull()).alias("club_member_status"),
        F.count_if(news.isNull() | (news == "NONE")).alias("fashion_news_frequency"),
        F.count_if(F.col("age").isNull()).alias("age_missing"))
    cleaned = fixes.unpivot([], ["FN", "Active", "club_member_status", "fashion_news_frequency", "age_missing"],
                            "column", "changed")
    hist = distributions.age_histogram(customers)
    by_group = distributions.age_histogram_by_group(customers)
    parts = [
        _rows(cleaned, "cleaning", "column", None, ["changed"]),
        _rows(profiling.customer_distributions(customers), "distribution", "attribute", "value",
              ["customers", "percent"]),
        _rows(hist, "age_histogram", F.col("bin").cast("string"), None, ["lower", "upper", "customers", "percent"]),
        _rows(by_group, "age_histogram_by_group", F.concat_ws("=", "grouping", "group_value"),
              F.col("bin").cast("string"), ["lower", "upper", "customers", "percent"]),
    ]
    return _stack(parts)


def purchase_log_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    purchases = read_purchases(spark, tables_dir)
    articles = read_articles(spark, tables_dir)
    tables = {"articles": articles.limit(0), "customers": read_customers(spark, tables_dir).limit(0),
              "purchases": purchases}
    nulls = profiling.null_profile(tables).where(F.col("table_name") == "purchases")
    distinct = profiling.distinct_counts(tables).where(F.col("table_name") == "purchases")
    top4 = sales.top_sellers(purchases, sales.PRICE_HISTORY_ARTICLES).select("article_id")
    trend = distributions.price_trend(purchases).join(F.broadcast(top4), "article_id")
    parts = [
        _rows(nulls, "nulls", "column_name", None, ["nulls", "percent"]),
        _rows(profiling.describe_numeric(purchases), "describe", "column_name", None,
              ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]),
        _rows(distinct, "distinct", "column_name", None, ["distinct_values"]),
        _rows(sales.sold_quantity_summary(purchases), "sold_quantity", "sold_qty", None,
              ["articles", "mean", "std", "min", "p25", "p50", "p75", "max"]),
        _rows(sales.date_range(purchases).select("days", F.col("first_day").cast("string").alias("f")),
              "date_range", "f", None, ["days"]),
        _rows(sales.yearly_counts(purchases), "yearly", F.col("year").cast("string"), None, ["purchases"]),
        _rows(sales.monthly_price_stats(purchases), "monthly_price",
              F.format_string("%04d-%02d", "year", "month"), None,
              ["purchases", "min_price", "max_price", "mean_price", "std_price"]),
        _rows(sales.peak_trough_days(purchases), "peak_trough", "kind", F.col("t_dat").cast("string"), ["purchases"]),
        _rows(distributions.box_stats(purchases), "price_box", "price", None,
              ["rows", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers_low", "outliers_high"]),
        _rows(distributions.price_histogram(purchases), "price_histogram", F.col("bin").cast("string"), None,
              ["lower", "upper", "rows", "percent"]),
        _rows(sales.pareto_share(purchases), "customer_concentration", "top_customers", None,
              ["customers", "purchases", "k", "top_k_purchases", "k_percent", "top_k_share"]),
        _rows(profiling.channel_share(purchases), "channel", F.col("sales_channel_id").cast("string"), None,
              ["purchases", "percent"]),
        _rows(trend, "price_trend", F.col("article_id").cast("string"), None,
              ["rows", "mean_x", "sxx", "slope", "intercept", "resid_std"]),
    ]
    return _stack(parts)


def last_day(purchases: DataFrame) -> date | None:
    """The latest valid purchase day."""
    return valid_purchases(purchases).agg(F.max("t_dat")).first()[0]


def recent_purchases(purchases: DataFrame, end: date, days: int) -> DataFrame:
    """Valid purchases of the ``days`` up to ``end``, written once for all that reads them.

    Valid days sort as text, so older files and row groups aren't read.
    """
    checkpoint_root(purchases.sparkSession)
    start = end - timedelta(days=days)
    return valid_purchases(purchases.where((F.col("t_dat") > start.isoformat()) & (F.col("t_dat") <= end.isoformat()))).checkpoint()


def score_candidates(purchases: DataFrame, articles: DataFrame, customers: DataFrame, end: date,
                     k: int = RECOMMENDATIONS, recent_weeks: int = RECENT_WEEKS) -> DataFrame:
    """Articles that each registered customer may buy in the seven days after ``end``, with a score.

    Each candidate gets an estimated probability that the customer buys it
    next week, summed over three sources:

    * rebuy: articles the customer bought in the last ``recent_weeks`` weeks,
      at the rebuy rate measured on the log itself (pairs bought before the
      last week that were bought again during it);
    * group best sellers: the k articles with the largest share of buyers
      last week among customers sharing the customer's main index group;
    * best sellers: the k articles with the largest share of all registered
      customers buying them last week.

    Candidate lists hold k rows per group, so every customer gets at most a
    few times k candidates besides their own purchases; the overall list
    reaches each customer through a generator over a k-entry array, never
    through a join with every customer.
    """
    span = 7 * recent_weeks
    recent = recent_purchases(purchases, end, span + 7)
    catalogue = articles.select("article_id", "index_group_name")
    everyone = customers.select("customer_id").distinct()
    n_customers = everyone.select(F.count(F.lit(1))).scalar()

    def pairs(lo_days: int, hi_days: int) -> DataFrame:
        """Distinct (customer, article) bought in (end - lo_days, end - hi_days]."""
        return (recent.where((F.col("t_dat") > F.lit(end - timedelta(days=lo_days)))
                             & (F.col("t_dat") <= F.lit(end - timedelta(days=hi_days))))
                .select("customer_id", "article_id").distinct())

    last_week = pairs(7, 0)
    earlier = pairs(span + 7, 7)
    rebuy_rate = earlier.join(last_week, ["customer_id", "article_id"], "left_semi").select(F.count(F.lit(1))).scalar() \
        / F.greatest(earlier.select(F.count(F.lit(1))).scalar(), F.lit(1))
    own = pairs(span, 0).select("customer_id", "article_id", rebuy_rate.alias("score"))

    main_group = (recent.where(F.col("t_dat") > F.lit(end - timedelta(days=span))).join(catalogue, "article_id")
                  .groupBy("customer_id", "index_group_name").agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("o", F.row_number().over(
                      Window.partitionBy("customer_id").orderBy(F.desc("n"), "index_group_name")))
                  .where(F.col("o") == 1).select("customer_id", "index_group_name"))
    group_size = main_group.groupBy("index_group_name").agg(F.count(F.lit(1)).alias("members"))
    group_buyers = (last_week.join(main_group, "customer_id").groupBy("index_group_name", "article_id")
                    .agg(F.count(F.lit(1)).alias("buyers")).join(group_size, "index_group_name")
                    .select("index_group_name", "article_id", (F.col("buyers") / F.col("members")).alias("share")))
    group_top = (group_buyers.withColumn("r", F.row_number().over(
        Window.partitionBy("index_group_name").orderBy(F.desc("share"), "article_id"))).where(F.col("r") <= k))
    by_group = main_group.join(group_top, "index_group_name").select(
        "customer_id", "article_id", F.col("share").alias("score"))

    overall = (last_week.groupBy("article_id").agg((F.count(F.lit(1)) / n_customers).alias("share"))
               .orderBy(F.desc("share"), "article_id").limit(k))
    top_list = overall.agg(F.collect_list(F.struct("share", "article_id")).alias("top")).scalar()
    fallback = everyone.select("customer_id", F.explode(top_list).alias("t")).select(
        "customer_id", F.col("t.article_id").alias("article_id"), F.col("t.share").alias("score"))

    return (own.unionByName(by_group).unionByName(fallback).join(everyone, "customer_id", "left_semi")
            .groupBy("customer_id", "article_id").agg(F.sum("score").alias("score")))


def rank_by(score: str) -> Column:
    """A customer's candidates from the highest score on; ties go to the smaller article_id."""
    return F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc(score), "article_id")).cast("int")


def recommend_next_week(purchases: DataFrame, articles: DataFrame, customers: DataFrame, end: date | None = None,
                        k: int = RECOMMENDATIONS, recent_weeks: int = RECENT_WEEKS) -> DataFrame:
    """The k best candidates per registered customer for the seven days after ``end``, by default the log's last day."""
    # Without any valid purchase there is no last day, nor a candidate on any other.
    end = end or last_day(purchases) or date(1970, 1, 1)
    scored = score_candidates(purchases, articles, customers, end, k, recent_weeks)
    return (scored.withColumn("rank", rank_by("score")).where(F.col("rank") <= k)
            .select("customer_id", "rank", "article_id", "score"))


def next_week_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend_next_week(read_purchases(spark, tables_dir), read_articles(spark, tables_dir),
                               read_customers(spark, tables_dir))


def recommendation_backtest(spark: SparkSession, tables_dir: str, k: int = RECOMMENDATIONS) -> DataFrame:
    """Replay the recommender a week before the log ends and score that week.

    Recommendations are built from rows dated up to ``last_day - 7`` only and
    compared with the distinct (customer, article) pairs bought in the final
    seven days.  The same is done for a baseline giving every customer the
    previous week's k best sellers.  One row per method: buyers in the held-out
    week, recommended pairs, hits, precision (hits / recommended pairs) and
    recall (hits / bought pairs).
    """
    purchases = read_purchases(spark, tables_dir)
    articles, customers = read_articles(spark, tables_dir), read_customers(spark, tables_dir)
    last = last_day(purchases) or date(1970, 1, 8)
    cut = last - timedelta(days=7)
    truth = recent_purchases(purchases, last, 7).select("customer_id", "article_id").distinct()
    recs = recommend_next_week(purchases, articles, customers, cut, k=k).select("customer_id", "article_id")
    last_week = recent_purchases(purchases, cut, 7)
    top = (last_week.groupBy("article_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), "article_id").limit(k))
    top_list = top.agg(F.collect_list("article_id").alias("a")).scalar()
    baseline = customers.select("customer_id").distinct().select("customer_id", F.explode(top_list).alias("article_id"))
    buyers = truth.select(F.count_distinct("customer_id")).scalar()
    bought = truth.select(F.count(F.lit(1))).scalar()

    def score(method: str, pairs: DataFrame) -> DataFrame:
        hits = pairs.join(truth, ["customer_id", "article_id"], "left_semi").select(F.count(F.lit(1))).scalar()
        return pairs.agg(F.count(F.lit(1)).alias("recommended")).select(
            F.lit(method).alias("method"), buyers.alias("buyers"), F.col("recommended"),
            hits.alias("hits"), F.try_divide(hits.cast("double"), F.col("recommended")).alias("precision"),
            F.try_divide(hits.cast("double"), bought).alias("recall"))

    return score("recommender", recs).unionByName(score("best_sellers", baseline))
