"""Audit how quality filters interact: what each removes in every order of applying them.

Every document gets a mask of the filters that it fails, and documents are
counted per part and mask.  A decision diagram over the filters holds these
counts: a node asks one filter, its branches lead to the passing and the
failing documents.  The path on which all filters pass shows what each removes
and leaves.  Other orders follow by swapping neighbouring levels, which
changes only the nodes of these two levels.
"""

from __future__ import annotations

from math import factorial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root, ship_package

FILTERS = "ABCDE"
COPY = FILTERS.index("E")
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
COUNTS = ("docs", "good", "toxic")
STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def text_failures(text: str) -> int:
    """The filters that a text fails by itself, as bits: A short, B repetitive, C capitals, D symbols."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    failed = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * len(text),
              len(data.translate(None, SYMBOLS)) < len(data))
    return sum(1 << i for i, f in enumerate(failed) if f)


def failure_masks(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (language) and ``mask`` of failed filters for every document.

    A null text counts as empty.  Copies of a text fail filter E unless they
    have its smallest id; rows without an id are never copies, and neither
    does a null id make others copies.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_package(spark)

    def judge(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "part": batch["part"], "text_key": batch["text_key"],
                                "mask": [text_failures(t) for t in batch["text"]]})

    text = F.coalesce("text", F.lit(""))
    judged = (docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"),
                          F.unhex(F.sha2(text, 256)).alias("text_key"))
              .mapInPandas(judge, "doc_id long, part string, text_key binary, mask int").checkpoint())
    # Only the first of each group of copies goes back to the documents, so no group meets in one task.
    firsts = (judged.where("doc_id IS NOT NULL").groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
              .withColumn("is_first", F.lit(True)))
    copy = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return (judged.join(firsts, ["doc_id", "text_key"], "left")
            .select("doc_id", "part", F.col("mask").bitwiseOR(F.when(copy, 1 << COPY).otherwise(0)).alias("mask")))


class Diagram:
    """Counts by failure mask under a changeable order of filters.

    A node is a pair (passing, failing) of nodes one level below, a leaf the
    tuple of counts of one mask.  Equal nodes are one object.
    """

    def __init__(self, counts: dict[int, tuple], n_filters: int):
        self.order = list(range(n_filters))
        self.nodes: dict[tuple, tuple] = {}
        self.sums: dict[int, tuple] = {}
        none = self._shared((0,) * len(COUNTS))
        level = [self._shared(counts[m]) if m in counts else none for m in range(1 << n_filters)]
        while len(level) > 1:
            # The last filter's bit is the highest: its branches lie half the level apart.
            half = len(level) // 2
            level = [self._shared((level[i], level[i + half])) for i in range(half)]
        self.root = level[0]

    def _shared(self, node: tuple) -> tuple:
        key = node if isinstance(node[0], int) else (id(node[0]), id(node[1]))
        return self.nodes.setdefault(key, node)

    def total(self, node: tuple) -> tuple:
        """Counts of all documents below a node."""
        if isinstance(node[0], int):
            return node
        if id(node) not in self.sums:
            self.sums[id(node)] = tuple(map(sum, zip(*map(self.total, node))))
        return self.sums[id(node)]

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the one below it."""
        done: dict[int, tuple] = {}

        def renewed(node: tuple, depth: int) -> tuple:
            if id(node) not in done:
                if depth == level:
                    (a, b), (c, d) = node
                    done[id(node)] = self._shared((self._shared((a, c)), self._shared((b, d))))
                else:
                    done[id(node)] = self._shared(tuple(renewed(n, depth + 1) for n in node))
            return done[id(node)]

        self.root = renewed(self.root, 0)
        self.order[level:level + 2] = self.order[level + 1], self.order[level]

    def steps(self):
        """Yield (filter, counts removed, counts kept) along the path on which all filters pass."""
        node = self.root
        for which in self.order:
            node, failing = node
            yield which, self.total(failing), self.total(node)


def level_swaps(n: int) -> list[int]:
    """Swaps of neighbours that lead through all orders of ``n`` elements: the last one wanders through each order of the rest."""
    if n < 2:
        return []
    out, up = [], False
    for swap in [*level_swaps(n - 1), None]:
        out += range(n - 1) if up else range(n - 2, -1, -1)
        if swap is not None:
            # The wanderer stands before the others after going down, behind them after going up.
            out.append(swap if up else swap + 1)
        up = not up
    return out


def order_steps(counts: dict[int, tuple]) -> pd.DataFrame:
    """The steps of all filter orders for one part, from its counts by failure mask."""
    diagram = Diagram(counts, len(FILTERS))
    failing = [sum(c[0] for m, c in counts.items() if m >> i & 1) for i in range(len(FILTERS))]
    alone = [counts.get(1 << i, (0,))[0] for i in range(len(FILTERS))]
    rows, swaps = [], iter(level_swaps(len(FILTERS)))
    for _ in range(factorial(len(FILTERS))):
        order = "".join(FILTERS[i] for i in diagram.order)
        for step, (i, (removed, good, toxic), kept) in enumerate(diagram.steps(), 1):
            rows.append((order, step, kept[0], removed, failing[i] - removed, alone[i], good, toxic, i))
        swap = next(swaps, None)
        if swap is not None:
            diagram.swap(swap)
    out = pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                                      "good_lost", "toxic_lost", "filter"])
    out["shapley"] = out.groupby("filter")["removed"].transform("sum")
    return out.drop(columns="filter")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes at every step of every order, per language.

    ``docs`` has ``doc_id``, ``text`` and ``lang``, ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``; unlabelled documents count as neither good nor
    toxic, and of several labels of one id the highest of each kind counts.
    Returns a row per part, order and step: documents ``kept`` after it and
    ``removed`` by it, ``redundant`` (failing the filter but removed before),
    ``unique_fails`` (failing no other filter), good and toxic documents
    removed, and ``shapley``, what the filter removes summed over all orders.
    """
    marks = (labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("bad")))
    counted = (failure_masks(docs).join(marks, "doc_id", "left").groupBy("part", "mask")
               .agg(F.count("*").alias("docs"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                    F.coalesce(F.sum("bad"), F.lit(0)).alias("toxic")))

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        counts = {int(r.mask): (int(r.docs), int(r.good), int(r.toxic)) for r in part.itertuples()}
        out = order_steps(counts)
        out.insert(0, "part", part["part"].iloc[0])
        return out

    return counted.groupBy("part").applyInPandas(audit, STEPS)
