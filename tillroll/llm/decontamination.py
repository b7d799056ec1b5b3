"""Find benchmark passages in documents, allowing a bounded number of edits.

By the q-gram lemma, a stretch of text within ``e`` edits of an item of
``m`` characters shares at least ``m - q + 1 - q * e`` of the item's q-grams
with it, and these lie on neighbouring diagonals.  Shared q-grams are counted
in overlapping diagonal bands; bands that meet the bound are aligned.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tillroll.llm.words import running_hash, slice_hash, mix
from tillroll.session import ship_package

GRAM = 8
EDIT_RATE = 0.1
BLOCK_CHARS = 4_000_000
_SPACES = re.compile(r"[\x20\x09-\x0D]+")


def normalise(text: str | None) -> np.ndarray:
    """Code points of the text in lower case, each run of white space as one blank."""
    plain = _SPACES.sub(" ", (text or "").lower()).strip(" ")
    return np.frombuffer(plain.encode("utf-32-le", "surrogatepass"), np.uint32)


def gram_hashes(codes: np.ndarray, q: int) -> np.ndarray:
    if len(codes) < q:
        return np.zeros(0, np.uint64)
    at = np.arange(len(codes) - q + 1)
    return slice_hash(running_hash(mix(codes.astype(np.uint64) + np.uint64(1))), at, at + q)


def banded_distance(item: np.ndarray, text: np.ndarray, first: int, last: int) -> tuple[int, int]:
    """Least edits that turn ``item`` into a slice of ``text``, and where that slice ends.

    Only diagonals (text position minus item position) from ``first`` to
    ``last`` are looked at.  Places outside the text match nothing.
    """
    width, size = last - first + 1, len(item)
    near = np.full(width + size, 0xFFFFFFFF, np.uint32)
    low, high = max(first, 0), min(last + size + 1, len(text))
    near[low - first:high - first] = text[low:high]
    at = near.tobytes().find(item.tobytes())
    if at >= 0 and at % 4 == 0:
        return 0, first + at // 4 + size
    lanes, cost = np.arange(width), np.zeros(width, np.int64)
    for i in range(size):
        step = cost + (near[i:i + width] != item[i])
        # From the next diagonal: a character of the item left out; along the row: one of the text left over.
        np.minimum(step[:-1], cost[1:] + 1, out=step[:-1])
        cost = np.minimum.accumulate(step - lanes) + lanes
    best = int(cost.argmin())
    return int(cost[best]), min(best + first + size, len(text))


@dataclass
class ItemIndex:
    """The q-grams of a block of benchmark items, sorted by hash."""

    ids: list
    texts: list[np.ndarray]
    edits: np.ndarray
    least: np.ndarray
    hashes: np.ndarray
    items: np.ndarray
    places: np.ndarray
    sieve: np.ndarray
    longest: int

    @classmethod
    def build(cls, rows: list[tuple], q: int = GRAM, rate: float = EDIT_RATE) -> ItemIndex:
        rows = [(i, t) for i, t in ((i, normalise(t)) for i, t in rows) if len(t) >= q]
        size = np.array([len(t) for _, t in rows], np.int64)
        # No more edits than leave one shared q-gram that the lemma can ask for.
        edits = np.minimum((rate * size).astype(np.int64), (size - q) // q)
        grams = [gram_hashes(t, q) for _, t in rows]
        hashes = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(hashes, kind="stable")
        sieve = np.zeros(1 << 20, bool)
        sieve[hashes & np.uint64(len(sieve) - 1)] = True
        return cls([i for i, _ in rows], [t for _, t in rows], edits, size - q + 1 - q * edits, hashes[order],
                   np.repeat(np.arange(len(rows)), [len(g) for g in grams])[order],
                   np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])[order], sieve,
                   max((len(t) for _, t in rows), default=1))

    def search(self, text: str | None, q: int = GRAM) -> list[tuple]:
        """(item id, edits, start, stop) of the best place of every item found, offsets in the normalised text."""
        codes = normalise(text)
        grams = gram_hashes(codes, q)
        at = np.flatnonzero(self.sieve[grams & np.uint64(len(self.sieve) - 1)])
        low, high = (np.searchsorted(self.hashes, grams[at], side) for side in ("left", "right"))
        at, low, times = at[high > low], low[high > low], (high - low)[high > low]
        if not len(at):
            return []
        entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, where = self.items[entry], np.repeat(at, times)
        # Items with too few shared q-grams in the whole text can't have enough in a band.
        enough = np.bincount(item, minlength=len(self.ids)) >= self.least
        near = enough[item]
        item, place, where = item[near], self.places[entry[near]], where[near]
        longest = self.longest
        diagonal = where - place + longest
        width = 2 * self.edits[item] + 1
        bands = len(codes) + 2 * longest
        found: dict[int, tuple] = {}
        # Bands are twice as wide as the edits allow and overlap by half, so one band holds every match whole.
        for shift in (0, 1) if len(item) else ():
            cell = item * bands + (diagonal + shift * width) // (2 * width)
            distinct = np.unique(cell * longest + place) // longest
            keys, counts = np.unique(distinct, return_counts=True)
            for key in keys[counts >= self.least[keys // bands]]:
                i, b = divmod(int(key), bands)
                e = int(self.edits[i])
                first = (2 * b - shift) * (2 * e + 1) - longest
                cost, stop = banded_distance(self.texts[i], codes, first - e, first + 2 * (2 * e + 1) - 1 + e)
                if cost <= e and (i not in found or cost < found[i][1]):
                    found[i] = (self.ids[i], cost, max(stop - len(self.texts[i]), 0), stop)
        return [found[i] for i in sorted(found)]


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find every benchmark item in every document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Returns one row per document and item found: ``doc_id``,
    ``item_id``, ``edits``, ``start``, ``stop``.  Case and the width of white
    space don't count.  Items of fewer than 8 characters, null ones included,
    say nothing about their origin and are never reported.  The items go to
    the tasks in blocks of bounded size, each of which passes over all
    documents, so memory doesn't grow with the benchmark.
    """
    spark = docs.sparkSession
    ship_package(spark)
    out = None
    for rows in _blocks(benchmark):
        index = spark.sparkContext.broadcast(rows)

        def search(batches, index=index):
            built = ItemIndex.build(index.value)
            for batch in batches:
                hits = [(d, *hit) for d, t in zip(batch["doc_id"], batch["text"]) for hit in built.search(t)]
                yield pd.DataFrame(hits, columns=["doc_id", "item_id", "edits", "start", "stop"])

        part = docs.select("doc_id", "text").mapInPandas(
            search, "doc_id long, item_id long, edits long, start long, stop long")
        out = part if out is None else out.union(part)
    return out


def _blocks(benchmark: DataFrame):
    """The items in blocks of at most ``BLOCK_CHARS`` characters (or one item); at least one, maybe empty, block."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").distinct().toLocalIterator():
        if block and size + len(row.text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += len(row.text)
    yield block
