"""Allow or block web addresses by rules and, where none fits, by their spelling.

A logistic regression on hashed character n-grams of host and path is
trained on a small labelled table and judges every address that no rule
covers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = 1 << 14
# How much more a wrongly blocked site costs than an unwanted one let through.
ORDINARY_WEIGHT = 5.0

# Words that hosts of unwanted sites are made of, and those of ordinary sites, for the labelled table.
UNWANTED = ("casino", "poker", "slots", "jackpot", "bets", "betting", "lottery", "gamble", "adult", "porn", "xxx",
            "escort", "webcams", "pills", "pharma", "viagra", "meds", "spam", "malware", "phishing", "warez", "crack",
            "ads", "adserver", "tracker", "tracking", "clicks", "popup", "payday", "loans", "replica")
ORDINARY = ("news", "library", "museum", "school", "university", "research", "weather", "garden", "kitchen", "recipes",
            "travel", "history", "science", "music", "theatre", "sports", "health", "council", "community", "archive",
            "journal", "nature", "mountain", "river", "bridge", "market", "village", "hospital", "railway", "software",
            "there", "other", "mention", "station", "lighter", "thinking", "northern", "healthy", "method", "rather")
UNWANTED_SIDE = ("free", "cheap", "win", "best", "farm", "x", "online", "hot")
ORDINARY_SIDE = ("the", "city", "our", "open", "national", "home", "old", "daily")
PATHS = ("/en/{n}", "/de/{n}.html", "/fr/{n}/", "/es/{n}", "/", "/{w}/{n}", "/{w}.html", "/about")
ENDINGS = ("example.com", "example.org", "example.net", "test", "example")


@dataclass(frozen=True)
class UrlRule:
    """Block or allow a host with its subdomains, below a path."""

    host: str
    path: str
    verdict: str


RULES = (UrlRule("net", "/", "block"), UrlRule("example.net", "/en/", "allow"),
         UrlRule("example.com", "/de/", "block"), UrlRule("org", "/fr/", "allow"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and where ``://`` is missing."""
    rest = F.when(F.contains(url, F.lit("://")), F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"\A([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct ``rule``, ``verdict``; null if none does."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host, r.path))
    fits = [((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path) for r in ordered]
    found = [F.when(f, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
             for f, r in zip(fits, ordered)]
    return F.coalesce(*found)


def labelled_urls() -> list[tuple[str, str, float]]:
    """The labelled table: host, path and 1.0 for unwanted, put together from the word lists by turns."""
    out = []
    for words, sides, label in ((UNWANTED, UNWANTED_SIDE, 1.0), (ORDINARY, ORDINARY_SIDE, 0.0)):
        for i, word in enumerate(words):
            for j, name in enumerate((word, f"{word}-{sides[i % len(sides)]}", f"{sides[(i + 3) % len(sides)]}{word}")):
                k = i + j
                host = ("", "www.", "blog.", "m.")[k % 4] + name + "." + ENDINGS[k % len(ENDINGS)]
                out.append((host, PATHS[k % len(PATHS)].format(n=17 * i + j, w=word), label))
    return out


def _with_grams(urls: DataFrame) -> DataFrame:
    """Add ``letters``: the characters of host and path, the host's ends marked."""
    return urls.withColumn("letters", F.split(F.concat(F.lit("^"), "host", F.lit("$"), "path"), ""))


def train_url_model(spark: SparkSession, labelled: Sequence[tuple[str, str, float]]):
    """Fit the regression on (host, path, label) rows; the table is small by contract."""
    rows = _with_grams(spark.createDataFrame(labelled, "host string, path string, label double").coalesce(1))
    rows = rows.withColumn("weight", F.when(F.col("label") == 0, ORDINARY_WEIGHT).otherwise(1.0))
    sizes = (3, 4, 5)
    grams = [NGram(n=n, inputCol="letters", outputCol=f"grams{n}") for n in sizes]
    hashed = [HashingTF(numFeatures=FEATURES, binary=True, inputCol=f"grams{n}", outputCol=f"hashed{n}") for n in sizes]
    joined = VectorAssembler(inputCols=[f"hashed{n}" for n in sizes], outputCol="features")
    fit = LogisticRegression(regParam=0.01, standardization=False, maxIter=20, weightCol="weight")
    return Pipeline(stages=[*grams, *hashed, joined, fit]).fit(rows)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = RULES,
               labelled: Sequence[tuple[str, str, float]] | None = None) -> DataFrame:
    """Give every row of ``pages`` (``page_id``, ``url``) a verdict.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``
    (null if none fits), ``verdict`` and ``p_block``, the model's probability
    that the address is unwanted.  Addresses without a host have nothing to
    object to: they are allowed, with probability 0.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    model = train_url_model(pages.sparkSession, labelled if labelled is not None else labelled_urls())
    ruled = longest_rule(F.col("host"), F.col("path"), rules)
    scored = model.transform(_with_grams(parts))
    return (scored.select("page_id", "host", "path", ruled.alias("found"),
                          F.when(F.col("host") == "", 0.0).otherwise(vector_to_array("probability")[1]).alias("p_block"))
            .select("page_id", "host", "path", "found.rule",
                    F.coalesce("found.verdict", F.when(F.col("p_block") >= 0.5, "block").otherwise("allow"))
                    .alias("verdict"), "p_block"))
