"""Examples at every purchase day against brute force and the one-pivot features."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fixtures import day, frames
from tillroll.operators import cleaning, features
from tillroll.plans import training_set as T
from tillroll.sources.tables import PURCHASES_SCHEMA, read_articles, read_customers, read_purchases


def bought_after(rows, cutoff=day(features.CUTOFF)):
    """Brute force: (customer, pivot) -> articles of the six days after it."""
    out = {}
    for customer, pivot in {(r["customer_id"], r["t_dat"]) for r in rows if r["t_dat"] < cutoff}:
        found = sorted(r["article_id"] for r in rows if r["customer_id"] == customer and 1 <= (r["t_dat"] - pivot).days <= 6)
        if found:
            out[customer, pivot] = found
    return out


@pytest.fixture(scope="module")
def prepared(spark):
    """Made-up purchases of three customers of the small hand-built catalogue, many days apart or close together."""
    rng = random.Random(4)
    start = dt.date(2020, 8, 20)
    rows = [(str(start + dt.timedelta(rng.randint(0, 31))), rng.choice(["c1", "c2", "c3", "gone"]), rng.randint(1, 8),
             rng.randint(1, 9) / 100, rng.randint(1, 2)) for _ in range(150)]
    articles, customers, _ = frames(spark)
    log = spark.createDataFrame(rows + rows[:20] + [("2020-08-32", "c1", 1, 0.1, 1)], PURCHASES_SCHEMA)
    ready = cleaning.prepare_articles(articles)
    return (articles, cleaning.prepare_customers(customers, 36.0), log,
            features.prepare_transactions(log, ready).drop("pivot").checkpoint())


def test_job_on_the_generated_tables(spark, sf001):
    found = T.multi_pivot_training_set(spark, sf001).cache()
    assert found.count() == found.select("customer_id", "pivot").distinct().count() > 1000
    assert found.where("size(positives) <> size(negatives) OR size(array_distinct(negatives)) <> size(negatives)").count() == 0
    drawn = found.select("customer_id", F.explode("negatives").alias("article_id"))
    assert drawn.join(read_purchases(spark, sf001), ["customer_id", "article_id"], "left_semi").count() == 0
    assert drawn.join(read_articles(spark, sf001), "article_id", "left_anti").count() == 0
    assert found.join(read_customers(spark, sf001), "customer_id", "left_anti").count() == 0
    by_customer = found.groupBy("customer_id").agg(F.count_distinct("split").alias("splits"), F.first("split").alias("split")).collect()
    n = len(by_customer)
    assert all(r["splits"] == 1 for r in by_customer)
    assert abs(sum(r["split"] == "validation" for r in by_customer) - 0.2 * n) <= 4 * (0.16 * n) ** 0.5 + 1
    assert found.select(F.size("customer_features")).distinct().count() == 1
