"""Score texts for quality with a support vector machine on naive Bayes features.

Every n-gram indicator is scaled by the log ratio of its frequency in good
and in poor texts; a linear model with hinge loss is then fitted to the
scaled indicators by dual coordinate descent.  N-grams run over word shapes
(letter case, marks, repetition) besides the words themselves, and each has
one indicator for every power of two that its share of the text reaches, so
long texts are not flagged for what they contain once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import mix, word_bounds, word_hashes
from tillroll.session import ship_package

FEATURES = 1 << 18
MOST_EXAMPLES = 8_000
LEVELS = 6
_CLASS = np.zeros(256, np.uint64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 1, 2, 3, 1
for _i, _c in enumerate(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"):
    _CLASS[_c] = 4 + _i


def word_shapes(text: str) -> np.ndarray:
    """A small code per word: classes of its first two and last two bytes."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    starts, ends = word_bounds(data)
    c = _CLASS[data]
    last = ends - 1
    out = c[starts]
    for at in (np.minimum(starts + 1, last), np.maximum(last - 1, starts), last):
        out = out * np.uint64(64) + c[at] if len(out) else out
    return out


def features(text: str | None) -> np.ndarray:
    """Sorted distinct indicator numbers of a whole text; none without words."""
    words = word_hashes(text or "")
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    shapes = word_shapes(text)
    # Whether a word has just been used says more about repetition than which word it is.
    again = np.zeros(n, np.uint64)
    for back in (1, 2, 3):
        again[back:] |= (words[back:] == words[:-back]).astype(np.uint64) << np.uint64(back)
    marked = shapes * np.uint64(16) + again
    grams = [words, mix(marked) + np.uint64(1)]
    if n > 1:
        grams += [mix(marked[:-1]) * np.uint64(3) + mix(marked[1:]), mix(words[:-1]) * np.uint64(5) + words[1:]]
    values, counts = np.unique(np.concatenate(grams), return_counts=True)
    level = np.clip(np.floor(np.log2(counts / n)) + LEVELS, 0, LEVELS).astype(np.uint64)
    reached = [mix(values[level >= k] ^ (np.uint64(k + 1) << np.uint64(56))) for k in range(LEVELS + 1)]
    return np.unique(np.concatenate(reached) % np.uint64(FEATURES)).astype(np.int64)


@dataclass
class QualityModel:
    """Weight per indicator (naive Bayes scale included), and how a margin becomes a probability."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def score(self, text: str | None) -> float:
        x = features(text)
        margin = self.weights[x].sum() / np.sqrt(max(len(x), 1)) + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, cost: np.ndarray,
              passes: int = 20, seed: int = 7) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for a linear model with L2 penalty and hinge loss.

    Row i is ``scale[rows[i]] / sqrt(len)`` plus a constant 1 for the bias;
    ``labels`` are -1 and 1; ``cost[i]`` bounds the row's dual variable.
    """
    w, bias = np.zeros(len(scale)), 0.0
    alpha = np.zeros(len(rows))
    values = [scale[x] / np.sqrt(max(len(x), 1)) for x in rows]
    square = np.array([v @ v + 1 for v in values])
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            x, v, y = rows[i], values[i], labels[i]
            slack = y * (w[x] @ v + bias) - 1
            new = min(max(alpha[i] - slack / square[i], 0.0), cost[i])
            step = (new - alpha[i]) * y
            if step:
                w[x] += step * v
                bias += step
                alpha[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-4:
            break
    return w * scale, bias


def fit_quality(texts: list[str | None], labels: np.ndarray) -> QualityModel:
    """Fit on texts with labels 0 (poor) and 1 (good); one class alone gives a constant score."""
    labels = np.asarray(labels, int)
    rows = [features(t) for t in texts]
    if len(set(labels.tolist())) < 2:
        share = float(labels.mean()) if len(labels) else 1.0
        return QualityModel(np.zeros(FEATURES), 0.0, 0.0, 3.0 if share >= 0.5 else -3.0)
    counts = np.ones((2, FEATURES))
    for x, y in zip(rows, labels):
        counts[y, x] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    # Both classes weigh the same in total, so the rare class is not ignored.
    share = labels.mean()
    cost = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) * 0.1
    weights, bias = fit_hinge(rows, 2 * labels - 1, ratio, cost)
    return QualityModel(weights, bias, 3.0)


def score_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                  most_examples: int = MOST_EXAMPLES) -> DataFrame:
    """Learn quality from ``labels`` and score every whole text.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``quality``.  ``usable``, a condition on ``doc_id``, limits which labels
    are learned from.  The model is fitted on at most ``most_examples``
    labelled texts, chosen by a hash of the id; this bounds what the driver
    holds.  Returns one row per input row: ``doc_id``, ``score`` (0 to 1) and
    ``predicted`` (1 from a score of 0.5).  Null and empty texts are scored as
    texts without any indicator.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = labels.where(F.col("quality").isin(0, 1) & (usable if usable is not None else F.lit(True)))
    chosen = (known.groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_examples))
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(most_examples).toPandas())
    model = spark.sparkContext.broadcast(fit_quality(sample["text"].tolist(), sample["quality"].to_numpy()))

    def rows(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [model.value.score(t) for t in batch["text"]]})

    return (docs.select("doc_id", "text").mapInPandas(rows, "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
