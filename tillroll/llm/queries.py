"""The operators applied to the corpus tables of a folder.

Each function takes ``(spark, tables_dir)``; the folder holds
``documents.parquet`` (doc_id, text, lang, source), ``labels.parquet``
(doc_id, quality, toxic), ``benchmark.parquet`` (item_id, text) and
``pages.parquet`` (page_id, url).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.byte_bpe import ByteCoder, decode_tokens, encode_texts
from tillroll.llm.decontamination import find_benchmark_text
from tillroll.llm.filter_audit import audit_filters
from tillroll.llm.mixing import mix_sources
from tillroll.llm.near_dedup import group_near_duplicates
from tillroll.llm.passages import find_repeated_passages
from tillroll.llm.pseudonyms import pseudonymise
from tillroll.llm.quality_classifier import score_quality
from tillroll.llm.quality_rules import judge_quality
from tillroll.llm.secret_scan import BASE_RULES, find_secrets, span_list
from tillroll.llm.token_totals import TokenTotals, read_ranks, signed_totals
from tillroll.llm.url_filter import judge_urls
from tillroll.session import fresh_dir
from tillroll.sources.tables import table_path

VOCABULARY = "byte_bpe_50k"
MANY_LANGUAGES = "byte_bpe_multi_50k"


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from, a third of all."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 3 == 1


def token_totals(spark: SparkSession, tables_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Documents and tokens per source, language and tokenizer, after loading all documents as one batch."""
    folder = vocabulary_dir or os.environ["TOKENIZER_DIR"]
    docs = corpus_table(spark, tables_dir, "documents").select("text", "source", "lang", F.lit(1).alias("sign"))
    totals = TokenTotals(spark, fresh_dir(spark, "token-totals"))
    totals.commit("initial-load", signed_totals(docs, read_ranks(f"{folder}/{VOCABULARY}.tiktoken"), VOCABULARY))
    return totals.read()


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return group_near_duplicates(corpus_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned quality of every document; a third of the labels is held out for measuring."""
    scored = score_quality(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "labels"),
                           ~held_out(F.col("doc_id")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def quality_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts behind the quality rules and their joint verdict on every document."""
    judged = judge_quality(corpus_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "p_good")


def private_data(spark: SparkSession, tables_dir: str, key: str = "change-me") -> DataFrame:
    """Every document with pseudonyms in place of personal data."""
    return pseudonymise(corpus_table(spark, tables_dir, "documents"), key)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to fetch or keep each page, by its address alone."""
    return judge_urls(corpus_table(spark, tables_dir, "pages"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share a passage of 50 words or more with another document."""
    return find_repeated_passages(corpus_table(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts and digest of the base kinds, and all spans."""
    found = find_secrets(corpus_table(spark, tables_dir, "documents"))
    base = F.filter("found", lambda s: s["kind_no"] < len(BASE_RULES))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(r.kind) for r in BASE_RULES], F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(F.col("found")).alias("spans"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_benchmark_text(corpus_table(spark, tables_dir, "documents"),
                               corpus_table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into the training mix."""
    return mix_sources(corpus_table(spark, tables_dir, "documents"))


def token_round_trip(spark: SparkSession, tables_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the bytes they decode to."""
    folder = vocabulary_dir or os.environ["TOKENIZER_DIR"]
    coder = ByteCoder(read_ranks(f"{folder}/{MANY_LANGUAGES}.tiktoken"))
    decoded = decode_tokens(encode_texts(corpus_table(spark, tables_dir, "documents"), coder), coder)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("data", 256).alias("decoded_sha256"))


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove at every step of every order, per language."""
    return audit_filters(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "labels"))
