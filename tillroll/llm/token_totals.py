"""Keep token totals of a corpus up to date from batches of signed changes.

Totals by source, language and tokenizer version are sums, so a batch only
adds what it changes: inserted documents count positive, deleted ones
negative, and a revised document is its old text deleted and its new one
inserted.  A batch counts once however often it is sent or retried.
"""

from __future__ import annotations

import base64
import re
import uuid

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import ship_package

# How the byte-level vocabularies split a text before merging bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


class TokenCounter:
    """Counts the tokens of whole texts under a byte-pair vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("corpus", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})

    def count(self, text: str | None) -> int:
        text = (text or "").encode("utf-8", "replace").decode("utf-8")
        total = at = 0
        # Very long white space overflows the splitter's stack; it is one piece, less the blank that a word takes.
        for run in LONG_SPACE.finditer(text):
            stop = run.end() - (run.end() < len(text))
            total += len(self.encoding.encode_ordinary(text[at:run.start()]))
            total += len(self.encoding._encode_single_piece(text[run.start():stop]))
            at = stop
        return total + len(self.encoding.encode_ordinary(text[at:]))


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def signed_totals(changes: DataFrame, ranks: dict[bytes, int], tokenizer: str) -> DataFrame:
    """Sum a batch of changes per source, language and tokenizer.

    ``changes`` has ``text``, ``source``, ``lang`` and ``sign`` (1 inserted,
    -1 deleted).  Null and empty texts are documents without tokens; null
    sources and languages are groups of their own.
    """
    spark = changes.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)

    def count(batches):
        counter = TokenCounter(shared.value)
        for batch in batches:
            yield pd.DataFrame({"source": batch["source"], "lang": batch["lang"], "sign": batch["sign"],
                                "n": [counter.count(t) for t in batch["text"]]})

    return (changes.select("text", "source", "lang", F.col("sign").cast("long").alias("sign"))
            .mapInPandas(count, "source string, lang string, sign long, n long")
            .groupBy("source", "lang", F.lit(tokenizer).alias("tokenizer"))
            .agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("n")).alias("tokens")))


class TokenTotals:
    """Totals kept in a shared folder, as the signed sums of every committed batch.

    A batch is written under a name of its own and counts from the moment its
    commit record exists.  The record's name is the batch id.  It is written
    elsewhere and then renamed, never over another one, so of repeated or
    competing runs of a batch one counts, and a crash leaves no half a record.
    An empty record commits nothing, and the next run of its batch replaces it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _path(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def is_committed(self, batch_id: str) -> bool:
        files, path = self._path(f"commits/{batch_id}")
        return files.exists(path) and files.getFileStatus(path).getLen() > 0

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Add the signed sums of a batch; False if the batch already counts."""
        if not re.fullmatch(r"\w[\w.-]*", batch_id):
            raise ValueError(f"batch id {batch_id!r} must consist of letters, digits, '.', '_' and '-'")
        if self.is_committed(batch_id):
            return False
        attempt = uuid.uuid4().hex
        deltas.write.parquet(f"{self.folder}/deltas/attempt={attempt}")
        files, draft = self._path(f"drafts/{attempt}")
        record = files.create(draft, False)
        record.write(bytearray(attempt, "ascii"))
        record.close()
        _, path = self._path(f"commits/{batch_id}")
        files.mkdirs(path.getParent())
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        choice = getattr(hadoop, "Options$Rename")
        choices = self.spark.sparkContext._gateway.new_array(choice, 1)
        choices[0] = choice.OVERWRITE if files.exists(path) and not self.is_committed(batch_id) else choice.NONE
        try:
            hadoop.FileContext.getFileContext(path.toUri(), self.spark._jsc.hadoopConfiguration()).rename(draft, path, choices)
        except Exception:
            if self.is_committed(batch_id):
                return False
            raise
        return True

    def read(self) -> DataFrame:
        """Present totals: ``source``, ``lang``, ``tokenizer``, ``documents``, ``tokens``; groups at zero are gone."""
        if not all(files.exists(path) for files, path in map(self._path, ("commits", "deltas"))):
            return self.spark.createDataFrame([], TOTALS)
        counted = self.spark.read.text(f"{self.folder}/commits").select(F.col("value").alias("attempt"))
        deltas = self.spark.read.schema(f"{TOTALS}, attempt string").parquet(f"{self.folder}/deltas")
        return (deltas.join(counted, "attempt", "left_semi").groupBy("source", "lang", "tokenizer")
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents <> 0 OR tokens <> 0"))
