"""Profiling, cleaning and sales jobs over the three raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import baskets, cleaning, distributions, profiling, retention, sales
from tillroll.sources.tables import read_all, read_articles, read_customers, read_purchases

# The column profiled by the value-count job unless another is asked for.
VALUE_COUNTS_DEFAULT = ("customers", "fashion_news_frequency")


def table_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.table_info(read_all(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.null_profile(read_all(spark, tables_dir))


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.distinct_counts(read_all(spark, tables_dir))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.distinct_counts(read_all(spark, tables_dir), approximate=True)


def value_counts(spark: SparkSession, tables_dir: str, table: str = VALUE_COUNTS_DEFAULT[0],
                 column: str = VALUE_COUNTS_DEFAULT[1]) -> DataFrame:
    return profiling.value_counts(read_all(spark, tables_dir)[table], column)


def article_distributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.article_distributions(read_articles(spark, tables_dir))


def customer_distributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.customer_distributions(read_customers(spark, tables_dir))


def hierarchy_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.hierarchy_counts(read_articles(spark, tables_dir))


def top_product_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.top_product_types(read_articles(spark, tables_dir))


def channel_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.channel_share(read_purchases(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.describe_numeric(read_purchases(spark, tables_dir))


def clean_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_customers(read_customers(spark, tables_dir))


def fill_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.fill_mean(read_customers(spark, tables_dir))


def age_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.age_bands(read_customers(spark, tables_dir))


def collapse_rare(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.collapse_rare(read_articles(spark, tables_dir))


def prepare_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.prepare_articles(read_articles(spark, tables_dir))


def prepare_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.prepare_customers(read_customers(spark, tables_dir))


def compact_customer_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.compact_customer_ids(read_customers(spark, tables_dir))


def sold_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sold_quantity(read_purchases(spark, tables_dir))


def sold_quantity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sold_quantity_summary(read_purchases(spark, tables_dir))


def customer_purchase_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.customer_purchase_counts(read_purchases(spark, tables_dir))


def top_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.top_sellers(read_purchases(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.top_customers(read_purchases(spark, tables_dir))


def purchase_rank_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.purchase_rank_curve(read_purchases(spark, tables_dir))


def pareto_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.pareto_share(read_purchases(spark, tables_dir))


def daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.daily_counts(read_purchases(spark, tables_dir))


def date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.date_range(read_purchases(spark, tables_dir))


def yearly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.yearly_counts(read_purchases(spark, tables_dir))


def monthly_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.monthly_price_stats(read_purchases(spark, tables_dir))


def seasonal_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.seasonal_price_stats(read_purchases(spark, tables_dir))


def peak_trough_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.peak_trough_days(read_purchases(spark, tables_dir))


def price_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.price_points(read_purchases(spark, tables_dir))


def age_group_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.age_group_share(read_purchases(spark, tables_dir), read_customers(spark, tables_dir))


def top_product_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.top_product_share(read_purchases(spark, tables_dir), read_articles(spark, tables_dir))


def top_seller_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.top_seller_mix(read_purchases(spark, tables_dir), read_articles(spark, tables_dir))


def best_seller_age_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.best_seller_age_report(read_purchases(spark, tables_dir), read_articles(spark, tables_dir),
                                        read_customers(spark, tables_dir))


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.bought_together(read_purchases(spark, tables_dir))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.customer_retention(read_purchases(spark, tables_dir))


def article_price_history(spark: SparkSession, tables_dir: str, article_ids: list[int] | None = None) -> DataFrame:
    """Price rows of the given articles; by default the four best sellers."""
    purchases = read_purchases(spark, tables_dir)
    if article_ids is None:
        chosen = sales.top_sellers(purchases, sales.PRICE_HISTORY_ARTICLES).select("article_id")
        return sales.article_price_history(purchases, chosen)
    return sales.article_price_history(purchases, article_ids)


def price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.price_histogram(read_purchases(spark, tables_dir))


def low_price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.low_price_histogram(read_purchases(spark, tables_dir))


def age_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.age_histogram(read_customers(spark, tables_dir))


def age_histogram_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.age_histogram_by_group(read_customers(spark, tables_dir))


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.box_stats(read_purchases(spark, tables_dir))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.price_outliers(read_purchases(spark, tables_dir))


def monthly_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.monthly_box_stats(read_purchases(spark, tables_dir))


def price_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.price_density(read_purchases(spark, tables_dir))


def price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.price_trend(read_purchases(spark, tables_dir))


def discount_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.discount_bands(read_purchases(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.approx_price_quantiles(read_purchases(spark, tables_dir))
