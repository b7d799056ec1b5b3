"""Find passages that several documents share, exactly or nearly.

A passage is a run of five-word shingles.  For each of several hash functions
the shingle with the least hash stands for every passage it is the minimum
of; a Cartesian tree over the hashes gives these compact windows.  Where the
windows of two hash functions overlap far enough, all passages in the overlap
have the same two minima, which becomes the key on which documents meet.
Every document that shares a key is compared with the first one there and, if
they have no passage in common, with its predecessor.  The passages are
confirmed word by word.

A notice in very many documents would hide longer passages around it, as all
minima may lie in the notice.  Some hash functions therefore put frequent
shingles last: what two documents share beyond the notice then makes a key
that only these two have.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.frequency import frequent_slots, slot_of, text_counts
from tillroll.llm.words import mix, shingles, word_count, word_hashes
from tillroll.operators.lookups import possibly_in
from tillroll.session import checkpoint_root, ship_package

WIDTH = 5
LEAST_WORDS = 50
SIMILARITY = 0.8
# With six pairs 99.9% of the 50-word passages with one word changed share a key, with two only 87%.
PAIRS = 6
# So many of the pairs put frequent shingles last.
RARE_FIRST = 2
# Shingles of several texts are searched together up to this number.
CHUNK = 1 << 17
_SALTS = mix(np.arange(1, 2 * PAIRS + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Least value of every window of ``width`` elements."""
    out, span = x, 1
    while span < width:
        step = min(span, width - span)
        out = np.minimum(out[:len(out) - step], out[step:])
        span += step
    return out


def compact_windows(x: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The compact windows (left, place, right) of ``x`` that hold a run of ``width`` elements.

    All runs within [left, right) that contain ``place`` have their least
    value there; of equal values the first counts.  Elements that are the
    least of no such run can't bound a window that holds one, so the
    Cartesian tree is built on the others alone.
    """
    n = len(x)
    if n < width:
        return (np.zeros(0, np.int64),) * 3
    edge = np.full(width - 1, np.iinfo(np.uint64).max, np.uint64)
    highest = ~sliding_minimum(np.concatenate([edge, ~sliding_minimum(x, width), edge]), width)
    place = np.flatnonzero(highest == x)
    left, right = np.zeros(len(place), np.int64), np.full(len(place), n, np.int64)
    path: list[int] = []
    values, places = x[place].tolist(), place.tolist()
    for i, value in enumerate(values):
        while path and values[path[-1]] > value:
            right[path.pop()] = places[i]
        if path:
            left[i] = places[path[-1]] + 1
        path.append(i)
    fits = right - left >= width
    return left[fits], place[fits], right[fits]


def passage_keys(texts: list[np.ndarray], width: int, often: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key for every set of passages of ``width`` shingles that share the minima of a pair of hash functions.

    ``texts`` are shingle hashes, at least ``width`` each, and ``often`` says
    which slots hold frequent shingles; it may be empty.  Returns the place in
    ``texts`` and the key, each such row once.
    """
    # A zero after each text is less than any hash, so no window reaches into the next text.
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    joined = np.concatenate([part for t in texts for part in (t, np.zeros(1, np.uint64))])
    frequent = np.zeros(len(joined), np.uint64)
    if len(often):
        frequent[often[slot_of(joined)]] = 1 << 63
    owners, keys = [], []
    for k in range(0, 2 * PAIRS, 2):
        starts, minima = [], []
        for salt in _SALTS[k:k + 2]:
            hashes = (joined ^ salt) * (salt | np.uint64(1)) | np.uint64(1)
            if k < 2 * RARE_FIRST:
                hashes = hashes >> np.uint64(1) | np.uint64(1) | frequent
            hashes[ends] = 0
            left, place, right = compact_windows(hashes, width)
            # First start of the passages of this width in each window; windows in order of place cover all starts.
            first = np.maximum(left, place - width + 1)
            shown = (first <= np.minimum(place, right - width)) & (hashes[place] > 0)
            starts.append(first[shown])
            minima.append(hashes[place[shown]])
        both = np.union1d(*starts)
        a, b = (m[np.searchsorted(s, both, "right") - 1] for s, m in zip(starts, minima))
        owners.append(np.searchsorted(ends, both))
        keys.append(mix(a * np.uint64(3) + b + np.uint64(k)))
    return distinct_rows(np.concatenate(owners), np.concatenate(keys).view(np.int64))


def distinct_rows(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different rows of two columns, sorted by the second and then the first."""
    order = np.lexsort((a, b))
    a, b = a[order], b[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return a[new], b[new]


def meetings(text: np.ndarray, key: np.ndarray) -> tuple[pd.DataFrame, np.ndarray]:
    """Pair every text with the first one of its key and with its predecessor there; rows are sorted by key and text.

    Returns different pairs ``a``, ``b`` with the first text as ``leader``,
    and which rows are the first of their key.
    """
    first = np.ones(len(key), bool)
    first[1:] = key[1:] != key[:-1]
    leader = text[np.maximum.accumulate(np.where(first, np.arange(len(key)), 0))]
    later = np.flatnonzero(~first)
    pairs = pd.DataFrame({"a": np.tile(text[later], 2), "b": np.concatenate([leader[later], text[later - 1]]),
                          "leader": np.tile(leader[later], 2)})
    return pairs[pairs["a"] != pairs["b"]].drop_duplicates(), first


def places_in(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Where each shingle of ``a`` stands in ``b``, or -1.

    Of several places that one counts which continues the nearest shingle
    before or after it with a single place, else the first.
    """
    order = np.argsort(b, kind="stable")
    ranked = b[order]
    low, high = np.searchsorted(ranked, a), np.searchsorted(ranked, a, "right")
    at = np.where(high > low, order[np.minimum(low, len(b) - 1)], -1)
    here = np.arange(len(a))
    single, many = high - low == 1, high - low > 1
    if many.any() and single.any():
        before = np.maximum.accumulate(np.where(single, here, -1))
        after = np.minimum.accumulate(np.where(single, here, len(a))[::-1])[::-1]
        for near in (after, before):
            known = many & (near >= 0) & (near < len(a))
            near = np.where(known, near, 0)
            guess = at[near] + here - near
            fits = known & (guess >= 0) & (guess < len(b))
            fits &= b[np.where(fits, guess, 0)] == a
            at = np.where(fits, guess, at)
    return at


def shared_passages(a: np.ndarray, b: np.ndarray, width: int, similarity: float = SIMILARITY) -> list[tuple[int, int]]:
    """Stretches of ``a``, in shingles, all of whose runs of ``width`` are similar enough to one stretch of ``b``."""
    if min(len(a), len(b)) < width:
        return []
    # Two sets of one size with a similarity s share 2s / (1 + s) of their elements.
    least = 2 * similarity / (1 + similarity) * width
    at = places_in(a, b)
    known = np.flatnonzero(at >= 0)
    if len(known) < least:
        return []
    # Where the text goes on elsewhere in b, another stretch begins; repeated shingles may stand still.
    moved, gone = np.diff(at[known]), np.diff(known)
    cuts = np.flatnonzero((np.abs(moved - gone) > width - least) & (moved != 0)) + 1
    out: list[tuple[int, int]] = []
    for part in np.split(known, cuts):
        # A short text repeated in a needs as much repetition in b.
        if len(part) < least or len(np.unique(at[part])) < least and np.isin(b, a[part]).sum() < least:
            continue
        # The runs may begin before the first shared shingle and end after the last.
        low, high = max(0, part[0] - width), min(len(a), part[-1] + width + 1)
        sums = np.zeros(high - low + 1, np.int64)
        sums[part - low + 1] = 1
        sums = np.cumsum(sums)
        good = sums[width:] - sums[:-width] >= least
        edge = np.diff(good.astype(np.int8), prepend=0, append=0)
        for start, stop in zip(np.flatnonzero(edge == 1) + low, np.flatnonzero(edge == -1) + low + width - 1):
            inside = part[(part >= start) & (part < stop)]
            start, stop = int(inside[0]), int(inside[-1]) + 1
            if out and start <= out[-1][1]:
                start = out.pop()[0]
            out.append((start, stop))
    return out


def find_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Find the documents that share a passage of ``least_words`` or more with another document.

    ``docs`` has ``doc_id`` and ``text``.  Returns a row for each such row of
    ``docs``, none for the others: ``doc_id``, ``class_id`` (smallest id
    reached over shared passages), ``class_texts`` (different texts in that
    class) and ``passages``, an array of (start, stop) in words, stop
    exclusive.  Null, empty and shorter texts have no passages.  Repetition
    within one document alone doesn't count; two rows with equal texts share
    all of it.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    run = least_words - WIDTH + 1
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").where("text IS NOT NULL")
    often = frequent_slots(text_counts(keyed, WIDTH))

    def deal(batches):
        for batch in batches:
            owners, keys, group, members = [], [], [], []
            texts = batch.drop_duplicates("text_key")
            for text_key, text in [*zip(texts["text_key"], texts["text"]), (None, "")]:
                found = shingles(word_hashes(text), WIDTH)
                if text_key is not None and len(found) >= run:
                    group.append(found)
                    members.append(text_key)
                if group and (text_key is None or sum(map(len, group)) >= CHUNK):
                    owner, key = passage_keys(group, run, often)
                    owners.append(np.array(members, np.int64)[owner])
                    keys.append(key)
                    group, members = [], []
            if not keys:
                continue
            text, key = distinct_rows(np.concatenate(owners), np.concatenate(keys))
            # Texts that meet here already go on as pairs, and only one of them with the key.
            pairs, first = meetings(text, key)
            # Rows of one text together take less room.
            sent = np.flatnonzero(first)[np.argsort(text[first], kind="stable")]
            yield pd.DataFrame({"key": key[sent], "text_key": text[sent], "other": text[sent]})
            yield pd.DataFrame({"key": pairs["leader"], "text_key": pairs["a"], "other": pairs["b"]})

    def meet(batches):
        rest = None
        for batch in batches:
            key, text, other = (batch[c].to_numpy() for c in ("key", "text_key", "other"))
            paired = text != other
            yield pa.RecordBatch.from_arrays([pa.array(c[paired]) for c in (text, other, key)], ["a", "b", "leader"])
            key, text = key[~paired], text[~paired]
            if rest:
                key, text = np.concatenate([rest[0], key]), np.concatenate([rest[1], text])
            if len(key):
                pairs, first = meetings(text, key)
                # The key may go on in the next batch.
                rest = key[[-1, -1]], text[[np.flatnonzero(first)[-1], -1]]
                yield pa.RecordBatch.from_pandas(pairs, preserve_index=False)

    met = (keyed.select("text_key", "text").mapInPandas(deal, "key long, text_key long, other long")
           .repartition("key").sortWithinPartitions("key", "text_key")
           .mapInArrow(meet, "a long, b long, leader long").distinct().checkpoint())
    leading = met.where("b = leader").select("a", "b")
    links = confirmed(leading, keyed, run)
    settled = links.select(F.col("text_key").alias("a"), F.col("other").alias("leader"))
    links = links.union(confirmed(met.where("b <> leader").join(settled, ["a", "leader"], "left_anti").select("a", "b").distinct()
                                  .join(leading, ["a", "b"], "left_anti"), keyed, run))
    linked = links.groupBy("text_key").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("passages")))).alias("passages"))

    copied = (keyed.select("doc_id", "text_key", word_count(F.col("text")).alias("n_words")).groupBy("text_key")
              .agg(F.count("*").alias("copies"), F.min("doc_id").alias("least_id"), F.first("n_words").alias("n_words"))
              .where(F.col("n_words") >= least_words))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_words").alias("stop")))
    roots = connected_components(links, "text_key", "other").select(F.col("node").alias("text_key"), "root")
    texts = (copied.join(linked, "text_key", "left").where("copies > 1 OR passages IS NOT NULL")
             .join(roots, "text_key", "left").withColumn("root", F.coalesce("root", "text_key"))
             .select("text_key", "root", "least_id",
                     F.when(F.col("copies") > 1, whole).otherwise(merged("passages")).alias("passages")).checkpoint())
    classes = texts.groupBy("root").agg(F.min("least_id").alias("class_id"), F.count("*").alias("class_texts"))
    return (keyed.select("doc_id", "text_key").join(texts.join(classes, "root"), "text_key")
            .select("doc_id", "class_id", "class_texts", "passages"))


def confirmed(pairs: DataFrame, texts: DataFrame, run: int) -> DataFrame:
    """The passages of ``run`` shingles or more that the texts of each pair share, for either text.

    Texts are sent as 16 bits a word.  One in 65,536 changed words thus goes
    unnoticed, which can only matter at the very edge of the similarity.
    """
    def shorten(batches):
        for batch in batches:
            yield pd.DataFrame({"text_key": batch["text_key"],
                                "words": [(word_hashes(t) >> np.uint64(48)).astype(np.uint16).tobytes() for t in batch["text"]]})

    def sent_shingles(words: bytes) -> np.ndarray:
        return shingles(np.frombuffer(words, np.uint16).astype(np.uint64), WIDTH)

    def confirm(batches):
        last, theirs = None, None
        for batch in batches:
            out = []
            for a, b, words_a, words_b in zip(batch["a"], batch["b"], batch["words_a"], batch["words_b"]):
                if b != last:
                    last, theirs = b, sent_shingles(words_b)
                mine = sent_shingles(words_a)
                for key, other, x, y in ((a, b, mine, theirs), (b, a, theirs, mine)):
                    found = shared_passages(x, y, run)
                    if found:
                        out.append((key, other, [{"start": s, "stop": e + WIDTH - 1} for s, e in found]))
            yield pd.DataFrame(out, columns=["text_key", "other", "passages"])

    pairs = pairs.checkpoint()
    # Only texts that may be in a pair are sent on.
    needed = (possibly_in(texts.select("text_key", "text"), pairs.select(F.explode(F.array("a", "b")).alias("text_key")), "text_key")
              .mapInPandas(shorten, "text_key long, words binary").groupBy("text_key").agg(F.first("words").alias("words")))
    return (pairs.join(needed.toDF("a", "words_a"), "a").join(needed.toDF("b", "words_b"), "b")
            .select("a", "b", "words_a", "words_b")
            .mapInPandas(confirm, "text_key long, other long, passages array<struct<start:long,stop:long>>").checkpoint())


def merged(passages: str) -> Column:
    """Overlapping and adjoining stretches of a sorted array joined into one."""
    def add(done: Column, new: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["stop"], new["stop"]).alias("stop"))
        return F.when(last["stop"] >= new["start"], F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))
                      ).otherwise(F.concat(done, F.array(new)))
    return F.aggregate(F.col(passages), F.array().cast("array<struct<start:long,stop:long>>"), add)
