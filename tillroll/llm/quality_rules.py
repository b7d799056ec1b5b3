"""Judge texts by rules that vote, weighted by accuracies learned without labels.

Every rule votes for or against a document or abstains.  Expectation
maximisation estimates how often each rule is right from how the rules agree
over the whole corpus, and a document is kept if it is more probably good
than bad given its votes.  Only the number of documents per combination of
votes, at most 3 to the number of rules, leaves the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.spans import with_value
from tillroll.llm.words import SPACE_RUN, SPACES, WORD
from tillroll.session import checkpoint_root

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
FALSE_ALARMS = 0.002


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the array ``words``."""
    def windows(w: Column) -> Column:
        heads = F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0)))
        return F.sort_array(F.transform(heads, lambda x, i: F.struct(
            F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("window"), i.alias("at"))))

    def twins(s: Column) -> Column:
        def same(x, i):
            return F.coalesce(F.get(s, i)["window"] == x["window"], F.lit(False))
        return F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1))

    covered = F.transform(with_value(with_value(words, windows), twins),
                          lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2))
    return F.size(F.array_distinct(F.flatten(covered)))


def line_counts(text: Column) -> Column:
    """Lines with a word (``n``), and those of them that equal an earlier one (``again``)."""
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD))
    return with_value(lines, lambda x: F.struct(F.size(x).alias("n"),
                                                (F.size(x) - F.size(F.array_distinct(x))).alias("again")))


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts that the rules look at, one row per input row; all 0 for null and empty texts."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, SPACE_RUN, -1), "")

    def left(drop: str) -> Column:
        return F.length(F.translate(text, drop, ""))

    return docs.select(
        "doc_id",
        with_value(words, lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("again"))).alias("w"),
        left(SPACES).alias("word_chars"), (F.length(text) - left(SYMBOLS)).alias("n_symbols"),
        line_counts(text).alias("lines"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
        (F.length(text) - left("!?")).alias("n_shouts"),
    ).select("doc_id", *[F.col(c).cast("long").alias(a) for c, a in (
        ("w.n", "n_words"), ("word_chars",) * 2, ("n_symbols",) * 2, ("lines.again", "n_dup_lines"), ("w.again", "n_repeat_words"),
        ("n_capitals",) * 2, ("n_shouts",) * 2, ("lines.n", "n_lines"))])


def rule_votes() -> dict[str, Column]:
    """The rules: 1 speaks for a document, -1 against it, 0 abstains."""
    def band(value: Column, good: float, bad: float) -> Column:
        return F.when(value > bad, -1).when(value <= good, 1).otherwise(0)

    words, letters = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    mean = letters / words
    return {
        "symbols": band(F.col("n_symbols") / words, 0.05, 0.2),
        "capitals": band(F.col("n_capitals") / letters, 0.1, 0.3),
        "shouts": band(F.col("n_shouts") / words, 0.03, 0.15),
        "repeats": band(F.col("n_repeat_words") / words, 0.1, 0.3),
        "lines": band(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)), 0.1, 0.5),
        "word_length": F.when(mean.between(3, 9), 1).when((mean < 2) | (mean > 14), -1).otherwise(0),
    }


@dataclass(frozen=True)
class VoteModel:
    """Share of good documents, and how often each rule votes -1, 0 and 1 on good and on bad ones."""

    share: float
    good: tuple[tuple[float, float, float], ...]
    bad: tuple[tuple[float, float, float], ...]

    def weights(self) -> tuple[float, list[tuple[float, float, float]]]:
        """Log odds of "good" before any vote, and what each vote of each rule adds to them."""
        return (math.log(self.share / (1 - self.share)),
                [tuple(math.log(g / b) for g, b in zip(gs, bs)) for gs, bs in zip(self.good, self.bad)])

    def posterior(self, votes: Sequence[int]) -> float:
        """Probability that a document with these votes is good."""
        start, per_rule = self.weights()
        odds = start + sum(w[v + 1] for v, w in zip(votes, per_rule))
        return 1 / (1 + math.exp(-odds))


def learn_votes(patterns: Sequence[tuple[Sequence[int], int]], passes: int = 200) -> VoteModel:
    """Fit the model by expectation maximisation on vote combinations and their counts.

    Rules err independently of each other within good and within bad
    documents.  The start takes documents with a vote against them for bad.
    Three imagined votes smooth each side, so an unseen vote is never proof.
    Thresholds are set so that good text rarely trips them; holding false
    alarms to ``FALSE_ALARMS`` keeps "bad" the union of the defects instead
    of the defect that most rules happen to notice together.
    """
    rules = range(len(patterns[0][0]) if patterns else 0)
    belief = [0.1 if min(votes, default=0) < 0 else 0.9 for votes, _ in patterns]

    def fit(belief: Sequence[float]) -> VoteModel:
        sides = []
        for side in (belief, [1 - p for p in belief]):
            counts = [[1.0, 1.0, 1.0] for _ in rules]
            for (votes, n), p in zip(patterns, side):
                for j in rules:
                    counts[j][votes[j] + 1] += n * p
            sides.append([[x / sum(c) for x in c] for c in counts])
        good, bad = sides
        for g in good:
            alarm = min(g[0], FALSE_ALARMS)
            rest = (1 - alarm) / (g[1] + g[2])
            g[:] = alarm, g[1] * rest, g[2] * rest
        total = sum(n for _, n in patterns)
        share = (1 + sum(n * p for (_, n), p in zip(patterns, belief))) / (2 + total)
        return VoteModel(share, tuple(map(tuple, good)), tuple(map(tuple, bad)))

    model = fit(belief)
    for _ in range(passes):
        new = [model.posterior(votes) for votes, _ in patterns]
        if max((abs(a - b) for a, b in zip(new, belief)), default=0) < 1e-9:
            break
        belief, model = new, fit(new)
    return model


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measure every text and decide by weighted votes whether to keep it.

    ``docs`` has ``doc_id`` and ``text``.  Returns one row per input row with
    the counts of :func:`text_measures`, ``base_failed`` (fewer than 50 words,
    or over half of the words in repeated windows), ``p_good`` and ``kept``.
    Null and empty texts have counts 0 and are not kept.
    """
    checkpoint_root(docs.sparkSession)
    measured = text_measures(docs).checkpoint()
    votes = rule_votes()
    counts = (measured.where("n_words > 0").select(*[v.alias(k) for k, v in votes.items()])
              .groupBy(*votes).agg(F.count("*").alias("n")).collect())
    start, weights = learn_votes(sorted((tuple(r[k] for k in votes), r["n"]) for r in counts)).weights()
    odds = F.lit(start)
    for vote, (against, none, for_) in zip(votes.values(), weights or [(0.0, 0.0, 0.0)] * len(votes)):
        odds = odds + F.when(vote < 0, against).when(vote > 0, for_).otherwise(none)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select(
        "*", failed.alias("base_failed"),
        F.when(F.col("n_words") > 0, 1 / (1 + F.exp(-odds))).otherwise(0.0).alias("p_good"),
    ).select("*", (~F.col("base_failed") & (F.col("p_good") >= 0.5)).alias("kept"))
