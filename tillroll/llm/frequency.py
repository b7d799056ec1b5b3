"""How often shingles occur over all texts, counted in a table of fixed size."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tillroll.llm.words import shingles, word_hashes

# Shingles are counted by hash in so many slots, which are added up in parts.
SLOTS = 1 << 21
PART = 1 << 15
# A shingle is frequent if more texts have it than these and twice the average of all slots together.
FEW = 2


def slot_of(shingle_hashes: np.ndarray) -> np.ndarray:
    return (shingle_hashes & np.uint64(SLOTS - 1)).astype(np.int64)


def text_counts(texts: DataFrame, width: int) -> np.ndarray:
    """For every slot the number of rows of ``texts`` with a shingle there; a task counts up to 65,535 of them.

    Shingles that share a slot are counted together, so a count is never too
    low.
    """
    def count(batches):
        seen = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                seen[slot_of(shingles(word_hashes(text or ""), width))] += 1
        parts = np.minimum(seen, 65_535).astype(np.uint16).reshape(-1, PART)
        used = np.flatnonzero(parts.any(axis=1))
        yield pd.DataFrame({"part": used, "seen": [parts[i].tobytes() for i in used]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(PART, np.uint32)
        for seen in rows["seen"]:
            total += np.frombuffer(seen, np.uint16)
        return pd.DataFrame({"part": rows["part"].iloc[:1], "seen": [total.tobytes()]})

    out = np.zeros((SLOTS // PART, PART), np.uint32)
    for row in (texts.select("text").mapInPandas(count, "part int, seen binary")
                .groupBy("part").applyInPandas(add, "part int, seen binary").toLocalIterator()):
        out[row["part"]] = np.frombuffer(row["seen"], np.uint32)
    return out.ravel()


def frequent_slots(counts: np.ndarray) -> np.ndarray:
    """Which slots hold frequent shingles."""
    return counts > 2 * counts.mean() + FEW
