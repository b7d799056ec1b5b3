"""Find stretches of words that repeat themselves, and collapse them.

Recompression turns the words of a text into a run-length grammar, level by
level: neighbouring equal symbols become one block, then neighbouring
different symbols become pairs, where a symbol's side, first or second, is
drawn anew on each level.  Equal stretches get equal symbols except near their
ends, so how far two places agree is found by comparing a few symbols on each
level.

A run of period q and at least four periods covers a point of any grid with
steps of 3q.  The grids of all periods together have n log n points; where the
words q apart are equal, the grammar tells exactly how far this goes on in
both directions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import mix
from tillroll.session import ship_package

LEAST_WORDS = 6
LEAST_PERIODS = 4
RUNS = "array<struct<start:long,length:long,period:long>>"
# Words of one grammar and grid points looked at together; both bound memory, not what is found.
GRAMMAR_WORDS = 200_000
GRID_POINTS = 1_000_000


class Grammar:
    """Levels of blocks over a sequence of symbols; those from ``first_wall`` on are unique and stay by themselves."""

    def __init__(self, symbols: np.ndarray, first_wall: int):
        self.n = len(symbols)
        names, sizes = symbols.astype(np.int64), np.ones(self.n, np.int64)
        free = int(names.max()) + 1
        is_wall = np.arange(free) >= first_wall
        starts = np.arange(self.n)
        levels = []
        while True:
            edge = np.flatnonzero(np.diff(names, prepend=-1))
            copies = np.diff(edge, append=len(names))
            starts, base, size = starts[edge], names[edge], sizes[edge]
            levels.append((starts, base, size))
            names, sizes = base.copy(), size * copies
            many = np.flatnonzero(copies > 1)
            names[many], free = self._renamed(base[many], copies[many], free)
            second = (mix(names.astype(np.uint64) + np.uint64(len(levels) << 40)) & np.uint64(1)).astype(bool)
            wall = (names < len(is_wall)) & is_wall[np.minimum(names, len(is_wall) - 1)]
            if np.all(wall[1:] | wall[:-1]):
                break
            left = np.flatnonzero(~second[:-1] & second[1:] & ~wall[:-1] & ~wall[1:])
            names[left], free = self._renamed(names[left], names[left + 1], free)
            sizes[left] += sizes[left + 1]
            stay = np.ones(len(names), bool)
            stay[left + 1] = False
            names, sizes, starts = names[stay], sizes[stay], starts[stay]
        self.top = len(levels) - 1
        self.base, self.size = (np.concatenate([level[k] for level in levels]) for k in (1, 2))
        self.start = np.concatenate([level[0] for level in levels])
        self.stop = np.concatenate([np.append(level[0][1:], self.n) for level in levels])
        self.places = np.concatenate([level[0] + i * self.n for i, level in enumerate(levels)])

    @staticmethod
    def _renamed(a: np.ndarray, b: np.ndarray, free: int) -> tuple[np.ndarray, int]:
        """A new name for every distinct pair, from ``free`` on."""
        distinct, which = np.unique(a << 32 | b, return_inverse=True)
        return free + which, free + len(distinct)

    def common(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """How many symbols are equal from places ``a`` and ``b`` on, or before them if not ``forward``."""
        begin, a, b = a, a.copy(), b.copy()
        level = np.zeros(len(a), np.int64)
        live = np.arange(len(a))
        while len(live):
            x, y, up = a[live], b[live], level[live]
            i, j = (np.searchsorted(self.places, up * self.n + p - (not forward), "right") - 1 for p in (x, y))
            left, right = (self.stop[i] - x, self.stop[j] - y) if forward else (x - self.start[i], y - self.start[j])
            same = (self.base[i] == self.base[j]) & (left % self.size[i] == 0) & (right % self.size[i] == 0)
            step = np.where(same, np.minimum(left, right), 0)
            a[live], b[live] = (x + step, y + step) if forward else (x - step, y - step)
            level[live] = np.where(same, np.minimum(up + 1, self.top), up - 1)
            live = live[level[live] >= 0]
        return np.abs(a - begin)


def grid_points(first: np.ndarray, count: np.ndarray):
    """Yield (places, periods) of the grids of all periods, for texts that start at ``first`` and have ``count`` words."""
    most = count // LEAST_PERIODS
    text = np.repeat(np.arange(len(first)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    step = (LEAST_PERIODS - 1) * period
    points = -(-(count[text] - period) // step)
    ends = np.cumsum(points)
    at = 0
    while at < len(text):
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] - points[at] + GRID_POINTS, "right")))
        rows = np.repeat(np.arange(at, stop), points[at:stop])
        turn = np.arange(len(rows)) - (ends[rows] - points[rows] - ends[at] + points[at])
        yield first[text[rows]] + turn * step[rows], period[rows]
        at = stop


def runs_of(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of every text as rows (start, length, period), by start and period."""
    count = np.array([len(t) for t in texts], np.int64)
    codes, known = pd.factorize(np.array([w for t in texts for w in t], object))
    # A unique wall before, between and after the texts keeps every comparison within its text.
    first = np.cumsum(count + 1) - count
    symbols = np.empty(count.sum() + len(texts) + 1, np.int64)
    walls = np.append(first - 1, len(symbols) - 1)
    inner = np.ones(len(symbols), bool)
    inner[walls] = False
    symbols[inner], symbols[walls] = codes, len(known) + np.arange(len(walls))
    grammar = Grammar(symbols, len(known))
    found = [np.zeros((0, 3), np.int64)]
    for place, period in grid_points(first, count):
        equal = symbols[place] == symbols[place + period]
        place, period = place[equal], period[equal]
        ahead = grammar.common(place, place + period, True)
        behind = grammar.common(place, place + period, False)
        runs = np.stack([place - behind, ahead + behind + period, period], axis=1)
        found.append(np.unique(runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)], axis=0))
    # Multiples of a run's period find the same stretch again; the smallest comes first.
    runs = np.unique(np.concatenate(found), axis=0)
    fresh = np.any(np.diff(runs[:, :2], axis=0, prepend=-1), axis=1)
    runs = runs[fresh]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    text = np.searchsorted(first, runs[:, 0], "right") - 1
    runs[:, 0] -= first[text]
    return np.split(runs, np.searchsorted(text, np.arange(1, len(texts)))) if len(texts) else []


def collapse(words: list[bytes], runs: np.ndarray) -> str:
    """The words joined by blanks, of every run only its first period."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words).decode("utf-8", "replace")


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of every document and its text without their repetitions.

    A run is a stretch of at least six words and four periods in which words
    one period apart are equal, which no neighbouring word continues; its
    period is the smallest such.  ``docs`` has ``doc_id`` and ``text``.
    Returns for each of its rows ``doc_id``, ``runs`` (start, length, period;
    by start, then period) and ``collapsed``, the words outside the runs and
    the first period of each run.  Null and empty texts have no words, no runs
    and an empty ``collapsed``.
    """
    ship_package(docs.sparkSession)

    def part(ids: list, texts: list) -> pd.DataFrame:
        found = runs_of(texts)
        return pd.DataFrame({"doc_id": pd.array(ids, "Int64"),
                             "runs": [[{"start": s, "length": n, "period": p} for s, n, p in r.tolist()] for r in found],
                             "collapsed": [collapse(t, r) for t, r in zip(texts, found)]})

    def find(batches):
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = text.encode("utf-8", "surrogatepass").split() if text else []
                if ids and size + len(words) > GRAMMAR_WORDS:
                    yield part(ids, texts)
                    ids, texts, size = [], [], 0
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append(words)
                size += len(words)
            if ids:
                yield part(ids, texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(find, f"doc_id long, runs {RUNS}, collapsed string")


def summarise_runs(found: DataFrame) -> DataFrame:
    """One line per document: its most repeated run and digests of all runs and of the collapsed text.

    The most repeated run has the greatest length in periods; of equal ones
    the first counts, then the shortest period.  Without runs it is null.
    """
    def better(a, b):
        return F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a)

    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    best = F.when(F.size("runs") > 0, F.aggregate("runs", F.col("runs")[0], better))
    return (found.withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"),
                    *[F.col(f"best.{c}").alias(c) for c in ("start", "length", "period")],
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
