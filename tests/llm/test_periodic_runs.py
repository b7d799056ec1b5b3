"""Periodic runs against a brute-force search."""

import random

import numpy as np

from helpers_llm import frame
from tillroll.llm import periodic_runs


def plain_runs(words):
    """Every maximal run, by trying all periods."""
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(6, 4 * q):
                found.setdefault((start, i - start + q), q)
            i += 1
    return sorted(((s, length, q) for (s, length), q in found.items()), key=lambda r: (r[0], r[2]))


def plain_collapse(words, runs):
    gone = {i for s, length, q in runs for i in range(s + q, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repetitive(rng):
    """Made-up words with runs inside runs."""
    words = []
    for _ in range(rng.randint(0, 6)):
        unit = rng.choices("abcde", k=rng.randint(1, 7))
        if rng.random() < 0.3:
            unit = unit * rng.randint(2, 6) + rng.choices("abc", k=1)
        words += (unit * rng.randint(1, 9))[:rng.randint(1, 80)]
        words += rng.choices("abcdefgh", k=rng.randint(0, 5))
    return words


def test_runs_match_brute_force(spark, monkeypatch):
    rng = random.Random(1)
    texts = [repetitive(rng) for _ in range(600)] + [rng.choices("ab", k=60) for _ in range(200)] + [["x"] * 3000, [], ["a"] * 5]
    rows = [(i, rng.choice([" ", "\n", " \t "]).join(t)) for i, t in enumerate(texts)] + [(None, None)]
    got = periodic_runs.find_periodic_runs(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        words = texts[r.doc_id] if r.doc_id is not None else []
        want = plain_runs(words)
        assert [tuple(x) for x in r.runs] == want and r.collapsed == plain_collapse(words, want)


def test_small_parts_give_the_same_runs(monkeypatch):
    rng = random.Random(2)
    texts = [[w.encode() for w in repetitive(rng)] for _ in range(50)]
    want = periodic_runs.runs_of(texts)
    monkeypatch.setattr(periodic_runs, "GRID_POINTS", 7)
    assert all(np.array_equal(a, b) for a, b in zip(want, periodic_runs.runs_of(texts)))
    assert periodic_runs.runs_of([]) == []


def test_summary_takes_the_most_repeated_run(spark):
    text = "a b " * 4 + "x " + "c " * 8 + "y " + "d " * 8 + "z"
    found = periodic_runs.find_periodic_runs(frame(spark, [(1, text), (2, "nothing here"), (3, None)]))
    one, two, three = sorted(periodic_runs.summarise_runs(found).collect())
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (3, 9, 8, 1, 8000)
    assert two.n_runs == 0 and two.start is two.exponent_milli is None and two.runs_sha256 == three.collapsed_sha256


def test_no_documents(spark):
    assert periodic_runs.find_periodic_runs(frame(spark, [(1, "a")]).limit(0)).count() == 0
