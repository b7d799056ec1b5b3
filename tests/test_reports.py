"""Profile reports and next-week recommendations."""

import datetime as dt

from pyspark.sql import functions as F

from tillroll.plans import reports
from tillroll.sources.tables import read_articles, read_customers, read_purchases
from tillroll.sources.validation import valid_purchases


def test_reports_cover_their_sections(spark, sf001):
    want = {
        reports.catalogue_profile: {"columns", "fill_missing_description", "distribution", "hierarchy",
                                    "top_product_types"},
        reports.customer_profile: {"cleaning", "distribution", "age_histogram", "age_histogram_by_group"},
        reports.purchase_log_profile: {"nulls", "describe", "distinct", "sold_quantity", "date_range", "yearly",
                                       "monthly_price", "peak_trough", "price_box", "price_histogram",
                                       "customer_concentration", "channel", "price_trend"},
    }
    for job, sections in want.items():
        df = job(spark, sf001)
        assert df.schema.simpleString() == "struct<section:string,name:string,level:string,metric:string,value:double>"
        assert {r[0] for r in df.select("section").distinct().collect()} == sections


def test_recommendations_shape(spark, sf001):
    recs = reports.next_week_recommendations(spark, sf001)
    customers = read_customers(spark, sf001).count()
    per = recs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("article_id").alias("d"))
    assert per.count() == customers
    assert per.where((F.col("n") != 12) | (F.col("d") != 12)).count() == 0


def test_recommendations_beat_popularity_on_held_out_week(spark, data_root):
    tables = f"{data_root}/sf0.1"
    purchases, articles, customers = (read_purchases(spark, tables), read_articles(spark, tables),
                                      read_customers(spark, tables))
    last = valid_purchases(purchases).agg(F.max("t_dat")).first()[0]
    cut = last - dt.timedelta(days=7)
    history = purchases.where(F.col("t_dat") <= F.lit(cut.isoformat()))
    truth = (valid_purchases(purchases).where(F.col("t_dat") > F.lit(cut)).select("customer_id", "article_id")
             .distinct())
    recs = reports.recommend_next_week(history, articles, customers, cut)
    hits = recs.join(truth, ["customer_id", "article_id"]).count()
    popular = (valid_purchases(history).where(F.col("t_dat") > F.lit(cut - dt.timedelta(days=7)))
               .groupBy("article_id").count().orderBy(F.desc("count"), "article_id").limit(12))
    buyers = truth.select("customer_id").distinct()
    baseline = truth.join(popular.select("article_id"), "article_id").count()
    assert buyers.count() > 0
    assert hits >= baseline


def test_backtest_reports_both_methods(spark, data_root):
    rows = {r["method"]: r for r in reports.recommendation_backtest(spark, f"{data_root}/sf0.1").collect()}
    assert set(rows) == {"recommender", "best_sellers"}
    for r in rows.values():
        assert r["buyers"] > 0 and 0 <= r["precision"] <= 1 and 0 <= r["recall"] <= 1
        assert r["recommended"] == 12 * 20000
    assert rows["recommender"]["hits"] >= rows["best_sellers"]["hits"]
