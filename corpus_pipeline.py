"""Turn raw documents into a training mix, one written stage after another.

Every stage takes the documents that its predecessor kept and returns those
that it keeps, with the columns of ``documents``; the last adds how much of
each the mix takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import queries
from tillroll.llm.decontamination import find_benchmark_text
from tillroll.llm.mixing import mix_sources
from tillroll.llm.near_dedup import group_near_duplicates
from tillroll.llm.quality_classifier import score_quality
from tillroll.llm.secret_scan import find_secrets
from tillroll.session import fresh_dir


# Stands for a missing id when documents are matched, so that equality also finds those.
NO_ID = -(1 << 63)


def matching(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Documents whose id is (``left_semi``) or isn't (``left_anti``) in ``ids``; ``id_key`` is left on them."""
    ids = ids.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id_key"))
    return docs.withColumn("id_key", F.coalesce("doc_id", F.lit(NO_ID))).join(ids, "id_key", how)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for poor."""
    scored = score_quality(docs, queries.corpus_table(spark, sf_dir, "labels"), ~queries.held_out(F.col("doc_id")))
    return matching(docs, scored.where("predicted = 0"), "left_anti").drop("id_key")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: 80% of their five-word shingles are the same."""
    kept = matching(docs, group_near_duplicates(docs, percent=80, width=5).where("kept"), "left_semi")
    return kept.dropDuplicates(["id_key", "text"]).drop("id_key")


def drop_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return matching(docs, find_benchmark_text(docs, queries.corpus_table(spark, sf_dir, "benchmark")), "left_anti").drop("id_key")


def drop_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a credential."""
    return matching(docs, find_secrets(docs).where(F.size("found") > 0), "left_anti").drop("id_key")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents of the training mix, with the number of their words it takes, in mixing order."""
    taken = (mix_sources(docs).groupBy(F.coalesce("doc_id", F.lit(NO_ID)).alias("id_key"))
             .agg(F.max("taken").alias("taken"), F.min("finish").alias("finish")).where("taken > 0"))
    return (docs.withColumn("id_key", F.coalesce("doc_id", F.lit(NO_ID))).join(taken, "id_key").drop("id_key")
            .orderBy("finish"))


STAGES = [("quality", keep_good), ("near duplicates", keep_distinct), ("benchmarks", drop_benchmarks),
          ("secrets", drop_secrets), ("mix", mix)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written before the next stage reads it."""
    folder = fresh_dir(spark, "corpus-pipeline")
    docs = queries.corpus_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
