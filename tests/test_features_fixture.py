"""Hand-worked boundary cases of the training-set stages."""

import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning, features
from fixtures import day, frames

SECTION_ONLY = [("section_name", 2, "modified_section_name")]


def fixture_mapping(articles):
    """Section rarity at threshold 2; the other attributes at their defaults."""
    section = cleaning.collapse_rare(articles, SECTION_ONLY, base_rows=8)
    others = cleaning.collapse_rare(articles).where(F.col("attribute") != "section_name")
    return section.unionByName(others)


@pytest.fixture(scope="module")
def tables(spark):
    return frames(spark)


@pytest.fixture(scope="module")
def prepared(spark, tables):
    articles, _, purchases = tables
    base = cleaning.prepare_articles(articles, fixture_mapping(articles))
    joined = features.joined_purchases(purchases, base)
    fixed = spark.createDataFrame([("c1", day("2020-09-10"))], "customer_id string, pivot date")
    return joined.join(fixed, "customer_id").select(
        "t_dat", "customer_id", "article_id", "price", F.col("sales_channel_id").cast("string").alias("sales_channel_id"),
        *features.CATALOGUE_FEATURES, "pivot")


def test_collapse_rare_section(tables):
    articles, _, _ = tables
    got = {r["value"]: (r["articles"], r["mapped_value"])
           for r in cleaning.collapse_rare(articles, SECTION_ONLY, base_rows=8).collect()}
    assert got == {"Basics": (3, "Basics"), "Denim": (2, "other"), "Swim": (2, "other")}


def test_fill_mean_and_bands(tables):
    _, customers, _ = tables
    ages = {r["customer_id"]: r["age"] for r in cleaning.fill_mean(customers).collect()}
    assert ages["c3"] == pytest.approx(36.0)
    bands = {r["customer_id"]: r["age_band"] for r in cleaning.age_bands(customers).collect()}
    assert bands == {"c1": None, "c2": "16-20", "c3": None, "c4": "70+"}


def test_unknown_article_drops_out(tables):
    articles, _, purchases = tables
    joined = features.joined_purchases(purchases, cleaning.prepare_articles(articles))
    assert joined.count() == 10


def test_pivot_eligibility(tables):
    articles, _, purchases = tables
    joined = features.joined_purchases(purchases, cleaning.prepare_articles(articles))
    pivots = {r["customer_id"]: r for r in features.sample_pivot(joined).collect()}
    assert set(pivots) == {"c1", "c2"}
    assert pivots["c2"]["pivot"] == day("2020-09-01")
    assert pivots["c1"]["eligible_rows"] == 6


def test_profiles_for_fixed_pivot(prepared):
    vocab = features.collect_vocabulary(features.feature_vocabulary(prepared))
    hist = {r["name"]: r["value"] for r in features.history_profile(prepared, vocab).collect()}
    assert hist["num_purchase"] == 4
    assert hist["avg_price"] == pytest.approx(0.0225)
    assert hist["sales_channel_id_1"] == pytest.approx(0.25)
    assert hist["index_group_name_Men"] == pytest.approx(0.75)
    assert hist["modified_section_name_Basics"] == pytest.approx(0.5)
    recent = {r["name"]: r["value"] for r in features.recent_profile(prepared, vocab).collect()}
    assert recent["num_purchase_7d"] == 3
    assert recent["avg_price_7d"] == pytest.approx(0.08 / 3)
    assert recent["sales_channel_id_1_7d"] == pytest.approx(0.0)
    assert recent["index_group_name_Men_7d"] == pytest.approx(1.0)
    assert recent["modified_section_name_Basics_7d"] == pytest.approx(1 / 3)


def test_labels_and_negatives(prepared, tables):
    articles, _, purchases = tables
    positives = features.positive_labels(prepared)
    assert sorted(r["article_id"] for r in positives.collect()) == [1, 2, 2]
    for seed in (1, 2, 3):
        negs = features.negative_samples(positives, articles, purchases, seed=seed)
        assert sorted(r["article_id"] for r in negs.collect()) == [6, 7, 8]
    examples = features.labelled_examples(positives, negs).orderBy("example_no").collect()
    assert [(r["example_no"], r["label"], r["article_id"]) for r in examples] == [
        (1, 1, 2), (2, 1, 2), (3, 1, 1), (4, 0, 6), (5, 0, 7), (6, 0, 8)]


def test_article_with_null_section_has_zero_indicators(spark, prepared, tables):
    articles, _, _ = tables
    pa = cleaning.prepare_articles(articles, fixture_mapping(articles))
    tvocab = features.collect_vocabulary(features.target_vocabulary(pa))
    names = [n for n, _ in features.distinct_names(tvocab)]
    block = {r["article_id"]: r["article_features"] for r in features.article_blocks(pa, tvocab).collect()}
    section = [i for i, n in enumerate(names) if n.startswith("modified_section_name_")]
    assert section and all(block[7][i] == 0.0 for i in section)
    assert all(sum(block[a][i] for i in section) == 1.0 for a in (1, 2, 3, 4, 5, 6, 8))
