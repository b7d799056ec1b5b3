"""Jobs that build the point-in-time training table from the raw tables.

``build_training_set`` fits the small artefacts once (rare-level mapping,
mean age, both vocabularies), builds every intermediate table lazily and
checkpoints the two that are reused many times (the prepared purchases and
the labelled examples).  The query jobs below each return one stage.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning, features, pivots
from tillroll.session import checkpoint_root, fresh_dir
from tillroll.sources.tables import read_articles, read_customers, read_purchases


@dataclass
class TrainingSet:
    """The stages of one training-set build and its fitted artefacts."""

    rare_mapping: DataFrame
    mean_age: float | None
    prepared_articles: DataFrame
    prepared_customers: DataFrame
    prepared: DataFrame
    vocabulary: list = field(default_factory=list)
    target_vocabulary: list = field(default_factory=list)
    positives: DataFrame | None = None
    negatives: DataFrame | None = None
    examples: DataFrame | None = None
    assembled: DataFrame | None = None
    split: DataFrame | None = None
    labelled: DataFrame | None = None

    @property
    def customer_width(self) -> int:
        return features.feature_width(len(self.vocabulary))

    @property
    def article_width(self) -> int:
        return len(features.distinct_names(self.target_vocabulary))

    def artefacts(self) -> dict:
        return {"mean_age": self.mean_age, "vocabulary": self.vocabulary,
                "target_vocabulary": self.target_vocabulary,
                "customer_width": self.customer_width, "article_width": self.article_width}


def prepared_tables(spark: SparkSession, tables_dir: str, cutoff: str = features.CUTOFF,
                    seed: int = features.SEED, purchases: DataFrame | None = None):
    articles = read_articles(spark, tables_dir)
    customers = read_customers(spark, tables_dir)
    purchases = read_purchases(spark, tables_dir) if purchases is None else purchases
    mapping = cleaning.collapse_rare(articles).checkpoint(eager=True)
    prepared_articles = cleaning.prepare_articles(articles, mapping)
    mean = customers.agg(F.avg("age")).first()[0]
    prepared_customers = cleaning.prepare_customers(customers, mean)
    checkpoint_root(spark)
    prepared = features.prepare_transactions(purchases, prepared_articles, cutoff, seed).checkpoint(eager=True)
    return articles, customers, purchases, mapping, mean, prepared_articles, prepared_customers, prepared


def build_training_set(spark: SparkSession, tables_dir: str, cutoff: str = features.CUTOFF,
                       seed: int = features.SEED, stop_after: str | None = None,
                       exact_split: bool = False, purchases: DataFrame | None = None) -> TrainingSet:
    """Build all stages; ``purchases`` stands in for the whole log of ``tables_dir``."""
    (articles, _customers, purchases, mapping, mean, prepared_articles,
     prepared_customers, prepared) = prepared_tables(spark, tables_dir, cutoff, seed, purchases)
    ts = TrainingSet(mapping, mean, prepared_articles, prepared_customers, prepared)
    ts.vocabulary = features.collect_vocabulary(features.feature_vocabulary(prepared))
    ts.target_vocabulary = features.collect_vocabulary(features.target_vocabulary(prepared_articles))
    ts.positives = features.positive_labels(prepared)
    if stop_after == "positives":
        return ts
    ts.negatives = features.negative_samples(ts.positives, articles, purchases, seed)
    ts.examples = features.labelled_examples(ts.positives, ts.negatives).checkpoint(eager=True)
    if stop_after == "examples":
        return ts
    customer_block = features.customer_blocks(prepared, prepared_customers, ts.vocabulary)
    article_block = features.article_blocks(prepared_articles, ts.target_vocabulary)
    ts.assembled = features.assemble_features(ts.examples, customer_block, article_block)
    # The same rows as the assembled ones, without the features that a split doesn't look at.
    known = (ts.examples.join(prepared_articles.select("article_id"), "article_id")
             .join(prepared_customers.select("customer_id"), "customer_id"))
    ts.split = features.train_val_split(known, seed, exact=exact_split)
    ts.labelled = features.assemble_features(ts.examples.join(ts.split, ["customer_id", "example_no"]), customer_block, article_block)
    return ts


def write_training_set(spark: SparkSession, ts: TrainingSet, out_dir: str | None = None,
                       overwrite: bool = False) -> str:
    """Write the assembled, split examples and the artefacts for model fitting."""
    out_dir = out_dir or fresh_dir(spark, "training_set")
    mode = "overwrite" if overwrite else "errorifexists"
    ts.labelled.write.mode(mode).parquet(f"{out_dir}/examples")
    write_artefacts(spark, ts, out_dir, mode)
    return out_dir


def write_artefacts(spark: SparkSession, ts: TrainingSet, out_dir: str, mode: str = "errorifexists") -> None:
    """Write what features of new examples are built from: rare levels, vocabularies and the mean age."""
    ts.rare_mapping.write.mode(mode).parquet(f"{out_dir}/rare_levels")
    spark.createDataFrame([(json.dumps(ts.artefacts()),)], "artefacts string").coalesce(1).write.mode(
        mode).text(f"{out_dir}/artefacts")


def read_artefacts(spark: SparkSession, out_dir: str) -> dict:
    return json.loads(spark.read.text(f"{out_dir}/artefacts").first()[0])


# Query jobs, one per stage.

def sample_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    joined = features.valid_purchases(read_purchases(spark, tables_dir)).join(
        read_articles(spark, tables_dir).select("article_id"), "article_id")
    return features.sample_pivot(joined)


def prepare_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    articles = read_articles(spark, tables_dir)
    return features.prepare_transactions(read_purchases(spark, tables_dir), cleaning.prepare_articles(articles))


def pivot_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.pivot_windows(prepare_transactions(spark, tables_dir))


def feature_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.feature_vocabulary(prepare_transactions(spark, tables_dir))


def target_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.target_features(cleaning.prepare_articles(read_articles(spark, tables_dir)))


def _profile_inputs(spark: SparkSession, tables_dir: str):
    """Prepared purchases (checkpointed: they feed the vocabulary and the profile) and the vocabulary."""
    checkpoint_root(spark)
    prepared = prepare_transactions(spark, tables_dir).checkpoint(eager=True)
    vocab = features.collect_vocabulary(features.feature_vocabulary(prepared))
    return prepared, vocab


def history_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared, vocab = _profile_inputs(spark, tables_dir)
    return features.history_profile(prepared, vocab)


def recent_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared, vocab = _profile_inputs(spark, tables_dir)
    return features.recent_profile(prepared, vocab)


def positive_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.positive_labels(prepare_transactions(spark, tables_dir))


def negative_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = build_training_set(spark, tables_dir, stop_after="positives")
    articles, purchases = read_articles(spark, tables_dir), read_purchases(spark, tables_dir)
    return features.negative_samples(ts.positives, articles, purchases)


def labelled_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_training_set(spark, tables_dir, stop_after="examples").examples


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_training_set(spark, tables_dir).assembled


def train_val_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_training_set(spark, tables_dir).split


def training_set_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, write and read back the labelled training table."""
    ts = build_training_set(spark, tables_dir)
    out_dir = write_training_set(spark, ts)
    return spark.read.parquet(f"{out_dir}/examples")


def multi_pivot_training_set(spark: SparkSession, tables_dir: str, cutoff: str = features.CUTOFF,
                             seed: int = features.SEED) -> DataFrame:
    """Build, write and read back training rows at every purchase day of every customer."""
    (articles, _, purchases, mapping, mean, prepared_articles, prepared_customers,
     prepared) = prepared_tables(spark, tables_dir, cutoff, seed)
    ts = TrainingSet(mapping, mean, prepared_articles, prepared_customers, prepared.drop("pivot"))
    ts.vocabulary = features.collect_vocabulary(features.feature_vocabulary(prepared))
    ts.target_vocabulary = features.collect_vocabulary(features.target_vocabulary(prepared_articles))
    rows = pivots.examples_by_pivot(ts.prepared, prepared_customers, articles, purchases, ts.vocabulary, cutoff, seed)
    out_dir = fresh_dir(spark, "multi_pivot_training_set")
    rows.write.parquet(f"{out_dir}/examples")
    write_artefacts(spark, ts, out_dir)
    return spark.read.parquet(f"{out_dir}/examples")
