"""The filter audit against applying every order of filters to plain rows."""

import random
from collections import Counter
from itertools import permutations

from helpers_llm import WORDS, frame, prose
from tillroll.llm import filter_audit


def made_up(rng):
    """Made-up texts that fail few or many of the filters."""
    text = prose(rng, rng.choice([3, 99, 100, 130]))
    if rng.random() < 0.4:
        text = " ".join(rng.choices(text.split()[:40], k=rng.choice([60, 120])))
    if rng.random() < 0.3:
        text = text[:len(text) // 8].upper() + text[len(text) // 8:]
    return text + rng.choice(["", "", " #", "|", "é" * 30])


def test_audit_matches_filtering_in_every_order(spark):
    rng = random.Random(1)
    texts = [made_up(rng) for _ in range(150)]
    texts += rng.choices(texts, k=60) + ["", "", " \n"]
    rows = [(i, t, rng.choice(["en", "de", None]), "s", "x", "y") for i, t in enumerate(texts)] + [(500, None, "en", "s", "x", "y")]
    labels = {i: (rng.randint(0, 1), rng.randint(0, 1)) for i in range(0, 200, 2)}
    docs = spark.createDataFrame(rows, frame(spark, [(1, "a")]).schema)
    got = filter_audit.audit_filters(docs, spark.createDataFrame(
        [(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")).collect()
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got}
    assert len(got) == len(found) == 3 * 120 * 5

    fails, seen = {}, set()
    for i, text, lang, *_ in rows:
        text = text or ""
        words = WORDS.findall(text)
        fails[i] = {c for c, bad in zip("ABCDE", (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words),
            100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), any(c in "#$%&*|" for c in text), text in seen)) if bad}
        seen.add(text)
    for part in ("en", "de", ""):
        mine = [i for i, _, lang, *_ in rows if (lang or "") == part]
        removed = Counter()
        for order in permutations("ABCDE"):
            left = mine
            for step, c in enumerate(order, 1):
                gone = [i for i in left if c in fails[i]]
                left = [i for i in left if c not in fails[i]]
                removed[c] += len(gone)
                want = (len(left), len(gone), sum(c in fails[i] for i in mine) - len(gone), sum(fails[i] == {c} for i in mine),
                        sum(labels.get(i, (0, 0))[0] for i in gone), sum(labels.get(i, (0, 0))[1] for i in gone))
                assert found[part, "".join(order), step][:6] == want
        assert all(found[part, "".join(o), k][6] == removed[c] for o in permutations("ABCDE") for k, c in enumerate(o, 1))


def test_repeated_and_missing_ids_are_no_copies(spark):
    got = filter_audit.failure_masks(frame(spark, [(3, "a"), (3, "a"), (None, "a"), (4, "a"), (None, "b"), (5, "b")])).collect()
    assert sorted((r.doc_id or 0, r.mask >> filter_audit.COPY) for r in got) == [(0, 0), (0, 0), (3, 0), (3, 0), (4, 1), (5, 0)]


def test_neighbour_swaps_reach_every_order():
    order, seen = list(range(5)), {tuple(range(5))}
    for i in filter_audit.level_swaps(5):
        order[i:i + 2] = order[i + 1], order[i]
        seen.add(tuple(order))
    assert len(seen) == 120 and len(filter_audit.level_swaps(5)) == 119


def test_no_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(frame(spark, [(1, "a")]).limit(0), labels).count() == 0
