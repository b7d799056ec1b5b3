"""Properties of the sampled training-set stages on the generated tables."""

import pytest
from pyspark.sql import functions as F

from helpers import plan_of
from tillroll.operators import features
from tillroll.plans import training_set as T
from tillroll.sources.tables import read_articles, read_purchases


@pytest.fixture(scope="module")
def built(spark, sf001):
    return T.build_training_set(spark, sf001)


def test_negatives_are_distinct_unbought_and_sized(spark, sf001, built):
    negs = built.negatives
    purchases = read_purchases(spark, sf001)
    articles = read_articles(spark, sf001)
    assert negs.groupBy("customer_id", "article_id").count().where("count > 1").count() == 0
    assert negs.join(purchases.select("customer_id", "article_id"), ["customer_id", "article_id"], "left_semi").count() == 0
    assert negs.join(articles, "article_id", "left_anti").count() == 0
    k = built.positives.groupBy("customer_id").agg(F.count(F.lit(1)).alias("k"))
    m = negs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("m"))
    assert k.join(m, "customer_id", "full").where(F.col("k") != F.col("m")).count() == 0


def test_negatives_ignore_partitioning(spark, sf001, built):
    purchases = read_purchases(spark, sf001).repartition(3)
    articles = read_articles(spark, sf001).repartition(5)
    again = features.negative_samples(built.positives.repartition(7), articles, purchases)
    a = sorted(map(tuple, built.negatives.collect()))
    b = sorted(map(tuple, again.collect()))
    assert a == b


def test_negative_draws_are_uniform(spark):
    """Many customers with the same history: each eligible article is drawn
    about m / eligible of the time (made-up customers and articles)."""
    n_customers, catalogue = 1500, list(range(1, 11))
    bought = [1, 2, 3]
    arts = spark.createDataFrame([(a,) for a in catalogue], "article_id long")
    rows = [(f"cust{i}", a) for i in range(n_customers) for a in bought]
    purchases = spark.createDataFrame(rows, "customer_id string, article_id long")
    positives = spark.createDataFrame([(f"cust{i}", 1) for i in range(n_customers) for _ in range(2)],
                                      "customer_id string, article_id long")
    negs = features.negative_samples(positives, arts, purchases, seed=7)
    freq = {r["article_id"]: r["n"] / n_customers
            for r in negs.groupBy("article_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(freq) == set(range(4, 11))
    for a in range(4, 11):
        assert abs(freq[a] - 2 / 7) < 0.05


def test_examples_are_balanced_and_numbered(built):
    ex = built.examples
    per = ex.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos"),
                                        F.max("example_no").alias("last"), F.min("example_no").alias("first"))
    assert per.where((F.col("n") != F.col("last")) | (F.col("first") != 1)).count() == 0
    assert ex.where("label = 1").count() == built.positives.count()


def test_assembled_widths(built):
    row = built.assembled.first()
    assert len(row["customer_features"]) == 2 * len(built.vocabulary) + 9
    assert len(row["article_features"]) == built.article_width
    assert built.assembled.count() <= built.examples.count()


def test_split_share_and_stability(built):
    split = built.split
    n = split.count()
    v = split.where("split = 'validation'").count()
    assert abs(v - 0.2 * n) <= 4 * (0.16 * n) ** 0.5 + 1
    again = features.train_val_split(built.assembled.repartition(5))
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))


def test_sample_pivot_frequencies(spark):
    """Row-weighted pivot draw: a made-up customer with 3 rows on one day and 1 on another."""
    import datetime as dt
    rows = []
    for i in range(1200):
        rows += [(dt.date(2020, 1, 1), f"c{i}"), (dt.date(2020, 1, 1), f"c{i}"), (dt.date(2020, 1, 1), f"c{i}"),
                 (dt.date(2020, 1, 2), f"c{i}")]
    joined = spark.createDataFrame(rows, "t_dat date, customer_id string")
    got = features.sample_pivot(joined, cutoff="2020-09-15", seed=3)
    share = got.where(F.col("pivot") == F.lit(dt.date(2020, 1, 1))).count() / 1200
    assert abs(share - 0.75) < 0.05


def test_exact_split_has_exact_share(built):
    split = features.train_val_split(built.assembled, exact=True)
    n = split.count()
    v = split.where("split = 'validation'").count()
    assert v == int(0.2 * n + 0.5)
    again = features.train_val_split(built.assembled.repartition(3), exact=True)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))


def test_example_numbering_matches_brute_force(built):
    pos = built.positives.toPandas().sort_values(["customer_id", "t_dat", "article_id"], kind="stable")
    neg = built.negatives.toPandas().sort_values(["customer_id", "article_id"], kind="stable")
    expected = []
    for cid, grp in pos.groupby("customer_id"):
        arts = list(grp["article_id"])
        expected += [(cid, i + 1, a, 1) for i, a in enumerate(arts)]
        negs = list(neg.loc[neg["customer_id"] == cid, "article_id"])
        expected += [(cid, len(arts) + j + 1, a, 0) for j, a in enumerate(negs)]
    got = [(r["customer_id"], r["example_no"], r["article_id"], r["label"]) for r in built.examples.collect()]
    assert sorted(got) == sorted(expected)


def test_purchases_are_brought_together_once_for_profiles(built):
    profiles = features.customer_profiles(built.prepared, built.vocabulary)
    assert plan_of(profiles).count("Exchange") == 1


def test_split_is_drawn_without_building_features(built):
    assert "Generate explode" not in plan_of(built.split)
    assert built.labelled.count() == built.assembled.count()


def test_purchases_move_to_their_customer_once(spark, sf0001):
    """The pivot is drawn where a customer's purchases are, and is the one of ``sample_pivot``."""
    got = T.prepare_transactions(spark, sf0001)
    assert plan_of(got).count("hashpartitioning(customer_id") == 1
    pivots = T.sample_pivot(spark, sf0001).select("customer_id", "pivot")
    assert sorted(map(tuple, got.select("customer_id", "pivot").distinct().collect())) == sorted(map(tuple, pivots.collect()))
