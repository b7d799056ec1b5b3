"""Group near-duplicate texts with an LSH forest of MinHash signatures.

Every tree of the forest sorts all texts by a MinHash signature of its own.
The longer the common prefix of two signatures, the more similar the texts are
likely to be, and those with the longest one are neighbours in the sorted
order.  Each text is thus compared with its neighbours, in sparse regions over
a short common prefix and in crowded ones over a long one.  First every text is
compared with the neighbour that it shares most with over all trees, then the
groups so found with each other; every link is confirmed on the full shingle
sets.

The forest can leave links open, so an exact search follows.  All texts order
their shingles in one way, the rare ones first.  Two similar texts then share
a shingle among the first few of each, and both have enough left from there
on to be similar.  Texts that meet so and aren't in one component yet are
compared as well, which finds every link that still joins two components.

In large groups of texts that are alike but not similar enough, nearly all
pairs meet.  So each text has a bit for each of 256 parts of its shingle set,
set if the part's size is odd.  Every bit in which two texts differ stands for
a shingle that only one of them has, and pairs with too many aren't compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.frequency import slot_of, text_counts
from tillroll.llm.words import mix, shingles, word_hashes
from tillroll.operators.lookups import possibly_in
from tillroll.session import checkpoint_root, ship_package

WIDTH = 3
SIMILARITY_PERCENT = 85
TREES = 16
# Values of a signature, 16 bits each.
DEPTH = 8
# Parts of a shingle set that have a bit each, in words of 64.
PARTS = 256
_FACTORS = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(1001, TREES * DEPTH + 1001, dtype=np.uint64))
_CHUNK = 2048


def shingle_set(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct shingle hashes of a text; A-Z count as lower case."""
    return np.unique(shingles(word_hashes(text or ""), width))


def signatures(shingle_hashes: np.ndarray) -> bytes:
    """The signatures of all trees in one row; as bytes they sort like their values."""
    low = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingle_hashes), _CHUNK):
        part = (shingle_hashes[None, i:i + _CHUNK] ^ _SHIFTS[:, None]) * _FACTORS[:, None]
        np.minimum(low, part.min(axis=1), out=low)
    return (mix(low + _SHIFTS) >> np.uint64(48)).astype(">u2").tobytes()


def odd_parts(shingle_hashes: np.ndarray) -> np.ndarray:
    """Which parts of a shingle set have an odd size, as bits of 64-bit integers."""
    part = (shingle_hashes >> np.uint64(32)) & np.uint64(PARTS - 1)
    return np.packbits((np.bincount(part.astype(np.int64), minlength=PARTS) & 1).astype(np.uint8)).view(np.int64)


def near_enough(size_a, size_b, differing, percent: int):
    """Whether sets of these sizes can be similar if at least ``differing`` elements are in one of them only."""
    return differing * (100 + percent) <= (size_a + size_b) * (100 - percent)


def common_depth(percent: int) -> int:
    """The longest prefix of two signatures that similar texts share in every other tree."""
    depth = 1
    while depth < DEPTH and (percent / 100) ** (depth + 1) >= 0.5:
        depth += 1
    return depth


def neighbours(batches, least_depth: int, percent: int | None = None):
    """Texts next to each other in a sorted tree and the length of their common prefix, at least ``least_depth``.

    With ``percent``, those whose sets can't be that similar are left out.
    """
    last = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
        last = batch.slice(len(batch) - 1) if len(batch) else last
        if len(table) < 2:
            continue
        tree, text = (table[c].to_numpy() for c in ("tree", "text_key"))
        values = np.frombuffer(b"".join(table["signature"].to_pylist()), ">u2").reshape(-1, DEPTH)
        depth = np.logical_and.accumulate(values[1:] == values[:-1], axis=1).sum(axis=1)
        near = (depth >= least_depth) & (tree[1:] == tree[:-1])
        if percent is not None:
            size, odd = table["n_shingles"].to_numpy(), np.stack(table["odd"].to_numpy()).view(np.uint64)
            differing = np.bitwise_count(odd[1:] ^ odd[:-1]).sum(axis=1, dtype=np.int64)
            near &= near_enough(size[1:], size[:-1], differing, percent)
        a, b = text[:-1][near], text[1:][near]
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(depth[near])],
                                         ["a", "b", "depth"])


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the sets share at least ``percent`` of their union."""
    if min(len(a), len(b)) * 100 < percent * max(len(a), len(b)):
        return False
    shared = len(a) + len(b) - len(np.unique(np.concatenate([a, b])))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def half_set(shingle_hashes: np.ndarray) -> bytes:
    """16 bits of every shingle with an even hash, after the number of the others."""
    half = shingle_hashes[shingle_hashes & np.uint64(1) == 0]
    rest = np.array([len(shingle_hashes) - len(half)], np.uint32)
    return rest.tobytes() + (half >> np.uint64(1)).astype(np.uint16).tobytes()


def bits_of(half: bytes) -> np.ndarray:
    """Which 16-bit values a half set has."""
    known = np.zeros(1 << 16, bool)
    known[np.frombuffer(half[4:], np.uint16)] = True
    return known


def may_be_similar(a: bytes, b: bytes, bits_b: np.ndarray, percent: int) -> bool:
    """Whether two texts can be similar by their half sets; never false for similar ones.

    Equal bits of different shingles can only raise what is counted as shared,
    and of the other halves the smaller one bounds it.
    """
    rest_a, rest_b = (int.from_bytes(x[:4], "little") for x in (a, b))
    half_a = np.frombuffer(a[4:], np.uint16)
    shared = min(rest_a, rest_b) + int(np.count_nonzero(bits_b[half_a]))
    return 100 * shared >= percent * (rest_a + len(half_a) + rest_b + (len(b) - 4) // 2 - shared)


def first_shingles(shingle_hashes: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles of a text, of which any text with ``percent`` of similarity shares one.

    ``levels`` says how frequent the shingles of a slot are.  Ties go by hash.
    """
    order = np.argsort(levels[slot_of(shingle_hashes)], kind="stable")
    return shingle_hashes[order[:len(shingle_hashes) * (100 - percent) // 100 + 1]]


def group_near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT, width: int = WIDTH) -> DataFrame:
    """Give every document the smallest id that it reaches over near-duplicate links.

    ``docs`` has ``doc_id`` and ``text``.  Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` (the document
    is the one that stands for its component).  Null texts and texts without
    words have no shingles and stand alone.  Rows that share an id are judged
    by their own texts; a null id never stands for a component that has
    another one.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    # Exact copies have one text key, so each distinct text counts once.
    texts = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), "text")
    # Eighths of a power of two are a quarter as large as counts. They still tell rare shingles from others
    # when many share a slot and all counts are high.
    levels = np.rint(8 * np.log2(1.0 + text_counts(texts, width))).astype(np.uint8)

    def sketch(batches):
        for batch in batches:
            sets = [shingle_set(t, width) for t in batch["text"]]
            yield pd.DataFrame({"text_key": batch["text_key"], "n_shingles": [len(s) for s in sets],
                                "odd": [odd_parts(s) for s in sets],
                                "forest": [signatures(s) if len(s) else b"" for s in sets],
                                "rare": [first_shingles(s, levels, percent).view(np.int64) if len(s) else [] for s in sets]})

    sketches = (texts.select("text_key", "text")
                .mapInPandas(sketch, "text_key long, n_shingles long, odd array<long>, forest binary, rare array<long>")
                .groupBy("text_key").agg(*[F.first(c).alias(c) for c in ("n_shingles", "odd", "forest", "rare")]).checkpoint())
    full = sketches.where("n_shingles > 0")

    candidates = forest_pairs(full, common_depth(percent), percent)
    best = (candidates.select(F.explode(F.array("a", "b")).alias("text_key"), "a", "b", "depth")
            .groupBy("text_key").agg(F.max(F.struct("depth", "a", "b")).alias("best")).select("best.a", "best.b").distinct().checkpoint())
    roots = connected_components(confirmed(best, texts, percent, width))

    def between() -> DataFrame:
        """One comparison for each pair of groups that are neighbours somewhere."""
        return (rooted(rooted(candidates, roots, "a"), roots, "b").where("root_a <> root_b")
                .groupBy(F.least("root_a", "root_b"), F.greatest("root_a", "root_b"))
                .agg(F.max(F.struct("depth", "a", "b")).alias("best")).select("best.a", "best.b")
                .join(best, ["a", "b"], "left_anti").checkpoint())

    def still_open() -> DataFrame:
        return confirmed(open_pairs(full, roots, percent).checkpoint(), texts, percent, width, short=True)

    for pairs in (between, still_open):
        more = confirmed(pairs(), texts, percent, width)
        if not more.isEmpty():
            roots = connected_components(roots.toDF("a", "b").union(more))

    grouped = rooted(sketches.select("text_key", "n_shingles"), roots, "text_key").withColumnRenamed("root_text_key", "root")
    placed = texts.select("doc_id", "text_key").join(grouped, "text_key").checkpoint()
    smallest = placed.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("least_id")).otherwise(F.col("doc_id"))
    return (placed.join(smallest, "root", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def rooted(pairs: DataFrame, roots: DataFrame, side: str) -> DataFrame:
    """Add the component of one side of the pairs; a text without links is its own."""
    return (pairs.join(roots.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}")), side, "left")
            .withColumn(f"root_{side}", F.coalesce(f"root_{side}", side)))


def forest_pairs(sketches: DataFrame, least_depth: int, percent: int | None = None) -> DataFrame:
    """Neighbours over all trees, with the summed lengths of their common prefixes.

    With ``percent``, those that can't be that similar are left out.
    Neighbours on both sides of a partition's end aren't looked at; the exact
    search covers them.
    """
    trees = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)),
                        lambda i: F.substring(F.col("forest"), i * (2 * DEPTH) + 1, F.lit(2 * DEPTH)))
    places = sketches.select("text_key", *(["n_shingles", "odd"] if percent is not None else []), F.posexplode(trees).alias("tree", "signature"))
    return (places.repartitionByRange("tree", "signature", "text_key").sortWithinPartitions("tree", "signature", "text_key")
            .mapInArrow(lambda batches: neighbours(batches, least_depth, percent), "a long, b long, depth long")
            .groupBy("a", "b").agg(F.sum("depth").alias("depth")).checkpoint())


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int, width: int, short: bool = False) -> DataFrame:
    """The pairs of text keys whose full shingle sets are similar; ``pairs`` is read more than once.

    ``short`` compares half sets, which are much shorter to send than texts,
    and keeps all pairs that may be similar by them.
    """
    # Only texts that may be in a pair are sent on.
    used = pairs.select(F.explode(F.array("a", "b")).alias("text_key"))
    needed = possibly_in(texts.select("text_key", "text"), used, "text_key")

    def shorten(batches):
        for batch in batches:
            yield pd.DataFrame({"text_key": batch["text_key"],
                                "text": [half_set(shingle_set(t, width)) for t in batch["text"]]})

    if short:
        needed = needed.mapInPandas(shorten, "text_key long, text binary")
    needed = needed.groupBy("text_key").agg(F.first("text").alias("text"))

    def confirm(batches):
        last_key, last_set = None, None
        for batch in batches:
            keep = []
            for key, a, b in zip(batch["b"], batch["text_a"], batch["text_b"]):
                if key != last_key:
                    last_key, last_set = key, bits_of(b) if short else shingle_set(b, width)
                keep.append(may_be_similar(a, b, last_set, percent) if short
                            else similar(shingle_set(a, width), last_set, percent))
            yield batch.loc[keep, ["a", "b"]]

    return (pairs.join(needed.toDF("a", "text_a"), "a").join(needed.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b").mapInPandas(confirm, "a long, b long").checkpoint())


def open_pairs(sketches: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs of texts from different components that may be similar, by their rarest shingles."""
    grouped = rooted(sketches.select(F.col("text_key").alias("t"), F.col("n_shingles").alias("n"), "odd", "rare"), roots, "t").checkpoint()
    # Most shingles are within one component and join nothing; they aren't sent on.
    apart = (grouped.select("root_t", F.explode("rare").alias("shingle"))
             .groupBy("shingle").agg(F.min("root_t").alias("low"), F.max("root_t").alias("high"))
             .where("low < high").select("shingle").checkpoint())
    places = grouped.select("t", "root_t", "n", "odd", F.posexplode("rare").alias("place", "shingle"))
    meeting = possibly_in(places, apart, "shingle").repartition("shingle")
    one, two = (meeting.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("t", "root_t", "n", "odd", "place")])
                for side in "ab")
    # Similar texts share this part of both sizes; what precedes the first shared shingle is in one text only.
    wanted = F.lit(percent) * (F.col("n_a") + F.col("n_b"))
    differing = sum(F.bit_count(F.get("odd_a", F.lit(i)).bitwiseXOR(F.get("odd_b", F.lit(i)))) for i in range(PARTS // 64))
    return (one.join(two, "shingle").where("t_a < t_b AND root_t_a <> root_t_b")
            .where(near_enough(F.col("n_a"), F.col("n_b"), differing, percent))
            .where(F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b")) * (100 + percent) >= wanted)
            .select(F.col("t_a").alias("a"), F.col("t_b").alias("b")).distinct())
