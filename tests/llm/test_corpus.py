"""The corpus operators on small made-up documents, against plain versions of the same rules."""

import random
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import (components, decontamination, frequency, mixing, near_dedup, passages, pseudonyms, quality_classifier,
                          quality_rules, secret_scan, token_totals, url_filter)
from tillroll.llm.words import shingles, word_hashes
from tillroll.session import fresh_dir

sys.path.insert(0, str(Path(__file__).parent))
from helpers_llm import DOCS, WORDS, frame, prose, shingle_set

ODD = [(900, None), (901, ""), (902, " \n "), (903, "one"), (903, "one"), (None, "two words"), (904, "long " * 20_000)]


def edited(rng, text, changes):
    words = text.split(" ")
    for i in rng.sample(range(len(words)), changes):
        words[i] = "changed"
    return " ".join(words)


def test_components_reach_the_smallest_node(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(rng.randint(50, 90), rng.randint(50, 90)) for _ in range(30)] + [(95, 95)]
    root = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.root for r in got.collect()} == root


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(2)
    texts = [(i, prose(rng, 120)) for i in range(20)]
    # Copies of one original that resemble it more than each other.
    texts += [(100 + i, edited(rng, texts[0][1], 3)) for i in range(40)] + [(200, texts[3][1].upper())] + ODD
    sets = [shingle_set(t) for _, t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    want = [(i, min((x for (x, _), g in zip(texts, group) if g == mine and x is not None), default=None), len(s))
            for (i, _), mine, s in zip(texts, group, sets)]
    got = near_dedup.group_near_duplicates(frame(spark, texts)).collect()
    assert sorted(map(repr, want)) == sorted(repr((r.doc_id, r.component_id, r.n_shingles)) for r in got)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_find_links_between_edited_copies_of_a_missing_original(spark):
    rng = random.Random(5)
    original = prose(rng, 200).split(" ")
    texts = []
    for i in range(400):
        words = list(original)
        for place in rng.sample(range(len(words)), rng.randint(4, 6)):
            words[place] = prose(rng, 1)
        texts.append((i, " ".join(words)))
    sets = [shingle_set(t) for _, t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = near_dedup.group_near_duplicates(frame(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group))


def test_neighbours_with_a_short_common_prefix_are_not_compared(spark):
    value = lambda same: bytes([0, 1]) * same + bytes(np.random.default_rng(same).integers(2, 255, 2 * (near_dedup.DEPTH - same)).tolist())
    rows = [(same, bytearray(value(same) * near_dedup.TREES)) for same in (3, 4, 5)]
    sketches = spark.createDataFrame(rows, "text_key long, forest binary").coalesce(1)
    got = near_dedup.forest_pairs(sketches, near_dedup.common_depth(85)).collect()
    assert {(r.a, r.b) for r in got} <= {(4, 5)}
    assert near_dedup.common_depth(80) == 3 and near_dedup.common_depth(100) == near_dedup.DEPTH


def test_odd_parts_keep_every_similar_pair_and_leave_out_most_others():
    rng = np.random.default_rng(3)
    kept = {True: [], False: []}
    for changes in range(0, 60, 2):
        a = np.unique(rng.integers(0, 1 << 63, 200).astype(np.uint64))
        b = np.unique(np.concatenate([a[changes:], rng.integers(0, 1 << 63, changes).astype(np.uint64)]))
        differing = int(np.bitwise_count((near_dedup.odd_parts(a) ^ near_dedup.odd_parts(b)).view(np.uint64)).sum())
        assert differing <= len(np.setxor1d(a, b))
        kept[near_dedup.similar(a, b, 85)].append(near_dedup.near_enough(len(a), len(b), differing, 85))
    assert all(kept[True]) and sum(kept[False]) < len(kept[False]) / 3


def test_texts_alike_but_not_similar_are_hardly_compared(spark):
    """Made-up copies of one text, each with words of its own in a tenth of the places."""
    rng = random.Random(11)
    base = prose(rng, 150).split(" ")
    texts = [" ".join(f"own{i}x{j}" if rng.random() < 0.1 else w for j, w in enumerate(base)) for i in range(60)]
    sets = [near_dedup.shingle_set(t) for t in texts]
    rows = [(i, len(s), near_dedup.odd_parts(s).tolist(), s.view(np.int64).tolist()) for i, s in enumerate(sets)]
    sketches = spark.createDataFrame(rows, "text_key long, n_shingles long, odd array<long>, rare array<long>")
    alone = spark.createDataFrame([], "node long, root long")
    assert not any(near_dedup.similar(a, b, 85) for i, a in enumerate(sets) for b in sets[:i])
    assert near_dedup.open_pairs(sketches, alone, 85).count() < 60


def test_half_sets_keep_every_similar_pair():
    rng = np.random.default_rng(3)
    kept = dropped = 0
    for _ in range(2000):
        n, changed = int(rng.integers(1, 900)), rng.random() / 2
        a = rng.integers(0, 2**63, n).astype(np.uint64)
        b = np.where(rng.random(n) < changed, rng.integers(0, 2**63, n).astype(np.uint64), a)[:int(n * (1 - rng.random() / 9)) or 1]
        a, b = np.unique(a), np.unique(b)
        half_a, half_b = near_dedup.half_set(a), near_dedup.half_set(b)
        may = near_dedup.may_be_similar(half_a, half_b, near_dedup.bits_of(half_b), 85)
        assert may or not near_dedup.similar(a, b, 85)
        kept, dropped = kept + may, dropped + (not may)
    assert dropped > kept


def test_pipeline_drops_a_copy_with_a_paragraph_added(spark):
    rng = random.Random(6)
    text = prose(rng, 100)
    docs = frame(spark, [(1, text), (2, f"{text}\n\n{prose(rng, 20)}"), (3, prose(rng, 100))])
    assert {r.doc_id for r in corpus_pipeline.keep_distinct(spark, docs, "").collect()} == {1, 3}


def test_passages_are_found_and_clean_documents_left_alone(spark):
    rng = random.Random(3)
    shared = prose(rng, 60)
    texts = [(i, prose(rng, 90)) for i in range(12)] + ODD
    texts += [(50 + i, f"{prose(rng, 20 * i)} {shared} {prose(rng, 30)}") for i in range(5)]
    texts += [(70, prose(rng, 30) + " " + edited(rng, shared, 1)), (80, texts[1][1]), (81, prose(rng, 60) + " " + " ".join(shared.split()[:30]))]
    got = {r.doc_id: r for r in passages.find_repeated_passages(frame(spark, texts)).collect()}
    assert set(got) == {1, 80, 50, 51, 52, 53, 54, 70}
    assert {got[i].class_id for i in (50, 54, 70)} == {50} and got[80].class_id == 1
    assert any(s.start <= 40 and s.stop >= 100 for s in got[52].passages)


def test_passages_with_a_changed_word_share_a_key():
    rng = random.Random(7)
    missed = 0
    for _ in range(500):
        text = prose(rng, 50)
        both = [shingles(word_hashes(t), passages.WIDTH) for t in (text, edited(rng, text, 1))]
        owners, keys = passages.passage_keys(both, 46, np.zeros(0, np.uint64))
        missed += not np.intersect1d(keys[owners == 0], keys[owners == 1]).size
    assert missed <= 5


def test_passages_around_a_frequent_notice_are_found(spark):
    rng = random.Random(8)
    notice = prose(rng, 44)
    texts = [(i, f"{prose(rng, 30)} {notice} {prose(rng, 30)}") for i in range(300)]
    want = {}
    for i in range(1000, 1060, 2):
        shared = f"{prose(rng, 4)} {notice} {prose(rng, 4)}"
        texts += [(i + k, f"{prose(rng, 40)} {shared} {prose(rng, 20)}") for k in (0, 1)]
        want |= {i: i, i + 1: i}
    got = passages.find_repeated_passages(frame(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in got} == want and all(r.class_texts == 2 for r in got)
    assert all([tuple(p) for p in r.passages] == [(40, 92)] for r in got)


def test_frequent_shingles_are_counted_over_all_texts(spark):
    rng = random.Random(11)
    notice = prose(rng, 5)
    texts = [f"{prose(rng, 3)} {notice}" if i % 9 == 0 else prose(rng, 8) for i in range(900)] + [None, "", notice]
    counts = frequency.text_counts(spark.createDataFrame([(t,) for t in texts], "text string").repartition(7), 5)
    want = np.zeros(frequency.SLOTS, np.int64)
    for text in texts:
        want[np.unique(frequency.slot_of(shingles(word_hashes(text or ""), 5)))] += 1
    assert np.array_equal(counts, want)
    slot = frequency.slot_of(shingles(word_hashes(notice), 5))
    assert counts[slot] == 101 and frequency.frequent_slots(counts)[slot]


def test_scattered_quotes_are_no_passage(spark):
    rng = random.Random(9)
    one, two = prose(rng, 42), prose(rng, 42)
    texts = [(1, f"{prose(rng, 20)} {one} {two} {prose(rng, 20)}"), (2, f"{one} {prose(rng, 400)} {two}")]
    assert passages.find_repeated_passages(frame(spark, texts)).count() == 0


def test_shared_passages_in_repeated_text():
    rng = random.Random(10)
    hashed = lambda text: shingles(word_hashes(text), passages.WIDTH)
    shared = prose(rng, 60)
    a = hashed(f"{prose(rng, 30)} {shared} {prose(rng, 30)}")
    assert passages.shared_passages(a, hashed(f"{shared} {prose(rng, 90)} {shared}"), 46) == [(30, 86)]
    assert passages.shared_passages(a, hashed(f"{' '.join(shared.split()[:20])} {prose(rng, 90)} {shared}"), 46) == [(30, 86)]
    assert passages.shared_passages(hashed("long " * 900), hashed("long " * 400), 46) == [(0, 896)]
    assert passages.shared_passages(hashed("go on " * 40), hashed(f"{'go on ' * 4} {prose(rng, 90)}"), 46) == []


def test_compact_windows_match_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(100):
        n, width = int(rng.integers(1, 40)), int(rng.integers(1, 9))
        x = rng.integers(0, int(rng.integers(2, 30)), n).astype(np.uint64)
        want = set()
        for c in range(n):
            left = c
            while left > 0 and x[left - 1] > x[c]:
                left -= 1
            right = c + 1
            while right < n and x[right] >= x[c]:
                right += 1
            if right - left >= width:
                want.add((left, c, right))
        assert {tuple(map(int, w)) for w in zip(*passages.compact_windows(x, width))} == want


def test_quality_is_learned(spark):
    rng = random.Random(4)
    texts = [(i, prose(rng, 80) if i % 3 else " ".join(w + "###" for w in prose(rng, 80).split())) for i in range(150)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(100)], "doc_id long, quality int")
    got = quality_classifier.score_quality(frame(spark, texts + ODD), labels).collect()
    assert len(got) == len(texts) + len(ODD) and all(0 <= r.score <= 1 for r in got)
    assert all(r.predicted == int(r.doc_id % 3 > 0) for r in got if r.doc_id is not None and 100 <= r.doc_id < 150)
    none = quality_classifier.score_quality(frame(spark, ODD), labels.limit(0)).collect()
    assert len(none) == len(ODD)


def test_quality_counts_match_plain_rules(spark):
    rng = random.Random(5)
    line = prose(rng, 6)
    texts = [(i, "\n".join(rng.choice([line, prose(rng, 5), "", " ", "# a | b"]) for _ in range(rng.randint(1, 14)))) for i in range(60)]
    got = {r.doc_id: r for r in quality_rules.judge_quality(frame(spark, texts + ODD)).collect()}
    for i, t in texts + [o for o in ODD if o[0] not in (None, 903)]:
        t = t or ""
        w = WORDS.findall(t)
        grams = [tuple(w[j:j + 3]) for j in range(len(w) - 2)]
        again = {j + k for j, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)} if len(w) < 1000 else range(len(w))
        lines = [x for x in t.split("\n") if WORDS.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), sum(t.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(w) < 50 or 100 * len(again) > 50 * len(w)) and not (r.base_failed and r.kept)


def test_votes_reject_each_defect_and_keep_clean_text():
    clean, a, b = (1, 1, 1), (-1, 1, 1), (1, -1, -1)
    model = quality_rules.learn_votes([(clean, 900), (a, 50), (b, 50)])
    assert model.posterior(clean) > 0.9 and model.posterior(a) < 0.5 and model.posterior(b) < 0.5


def test_pseudonyms_keep_format_and_links(spark):
    # Invented numbers and addresses.
    text = "card 4111 1111 1111 1111, on 2020-02-29 from 10.0.0.1, +1 (212) 555-0199, ann@mail.example"
    plain = "order 4111111111111112 of 2020-02-30 version 1.2.3"
    got = [r.text for r in pseudonyms.pseudonymise(frame(spark, [(1, text), (2, text + "!"), (3, plain)]), "k").collect()]
    assert got[1] == got[0] + "!" and got[2] == plain
    assert not any(x in got[0] for x in ("1111 1111", "2020-02-29", "10.0.0.1", "555-0199", "ann@"))
    assert pseudonyms.pseudonymise(frame(spark, ODD), "k").where("n_replaced > 0").count() == 0
    size = spark.range(92 * 397).select(pseudonyms.permute(F.floor(F.col("id") / 397), F.col("id") % 397, F.lit(92), F.lit(397), "k", "t").alias("x"))
    assert size.distinct().count() == 92 * 397


def test_url_rules_and_parts(spark):
    urls = [None, "no scheme", "http://A.Net/x?y", "http://a.example.net/en/1", "x://example.org/fr/a://b?c", "http://net",
            "http://free-casino-bets.test/win", "http://www.citylibrary.test/en/4"]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    got = [(r.host, r.path, r.rule, r.verdict) for r in sorted(rows)]
    assert got[:5] == [("", "", None, "allow"), ("", "", None, "allow"), ("a.net", "/x", "net/", "block"),
                       ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.org", "/fr/a://b", "org/fr/", "allow")]
    assert got[5][:3] == ("net", "", None) and [g[3] for g in got[6:]] == ["block", "allow"]


def test_secrets_match_plain_search(spark):
    # Invented credentials.
    texts = [(1, 'é PassWord: "abcdefgh1" and token=short, api_key = ' + "0af" * 12), (2, "AKIA" + "X1" * 8 + " AKIA12"),
             (3, "apikey=token:longvaluehere"), (4, "-----BEGIN RSA PRIVATE KEY-----")] + ODD
    got = {r.doc_id: r.spans for r in secret_scan.find_secrets(frame(spark, texts)).select(
        "doc_id", secret_scan.span_list(F.col("found")).alias("spans")).collect()}
    assert got[1] == "assign:2:22,assign:41:87,hex:51:87" and got[2] == "access:0:20"
    assert got[3] == "" and got[4] == "private_key:0:31" and got[900] == got[904] == ""


def test_every_matching_text_satisfies_its_trigram_query():
    import re
    samples = {"assign": "API_KEY=abcdefgh", "access": "AKIA1234567890123", "chat_token": "xoxb-1234567890"}
    for rule in secret_scan.BASE_RULES + secret_scan.FURTHER_RULES:
        if rule.kind in samples:
            text = samples[rule.kind]
            assert re.search(rule.pattern, text)
            assert any(all(g in text.lower() for g in grams) for grams in secret_scan.trigram_query(rule.pattern))
    assert secret_scan.trigram_query("[0-9a-f]+") == {frozenset()}


def test_benchmark_items_are_found_despite_edits(spark):
    rng = random.Random(6)
    items = [(i, prose(rng, 25)) for i in range(8)] + [(20, None), (21, "ab"), (22, "")]
    near = items[1][1].replace(items[1][1][40:43], "zz", 1)
    texts = [(1, prose(rng, 40) + "\n" + items[0][1].upper().replace(" ", "  ")), (2, near + " " + prose(rng, 9)), (3, prose(rng, 300))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_benchmark_text(frame(spark, texts + ODD), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 0), (2, 1)]
    assert decontamination.find_benchmark_text(frame(spark, texts), bench.limit(0)).count() == 0


def test_mix_meets_its_targets(spark):
    rng = random.Random(7)
    docs = frame(spark, [(i, prose(rng, rng.randint(1, 60))) for i in range(200)] + ODD[:-1])
    got = mixing.mix_sources(docs).collect()
    assert len(got) == 200 + len(ODD) - 1 and all(0 <= r.taken <= 2 * r.size for r in got)
    for source in {r.source for r in got}:
        mine = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 1 and mine[0].source_size == sum(r["size"] for r in mine)
    assert mixing.share_budget([10, 10, 10], [5, 2, 1], 45, 2) == pytest.approx([20, 50 / 3, 25 / 3])
    assert sorted(map(repr, got)) == sorted(map(repr, mixing.mix_sources(docs.repartition(5)).collect()))


def test_batches_count_once_and_deletes_undo_inserts(spark):
    ranks = {bytes([i]): i for i in range(256)} | {b"ab": 256}
    def batch(rows):
        changes = spark.createDataFrame(rows, "text string, source string, lang string, sign int")
        return token_totals.signed_totals(changes, ranks, "small")
    totals = token_totals.TokenTotals(spark, fresh_dir(spark, "totals"))
    assert totals.read().count() == 0
    first = [("abc", "s", "en", 1), ("x" * 9, "s", "en", 1), (None, None, "en", 1), (" " * 5000 + "a", "t", "fr", 1)]
    assert totals.commit("b1", batch(first)) and not totals.commit("b1", batch(first))
    assert totals.commit("b2", batch([("abc", "s", "en", -1), ("ab", "s", "en", 1), (" " * 5000 + "a", "t", "fr", -1)]))
    assert {(r.source, r.documents, r.tokens) for r in totals.read().collect()} == {("s", 2, 10), (None, 1, 0)}


def test_a_batch_with_an_empty_record_counts_when_retried(spark):
    changes = spark.createDataFrame([("abc", "s", "en", 1)], "text string, source string, lang string, sign int")
    deltas = token_totals.signed_totals(changes, {bytes([i]): i for i in range(256)}, "bytes")
    totals = token_totals.TokenTotals(spark, fresh_dir(spark, "totals"))
    files, path = totals._path("commits/b1")
    files.create(path, False).close()
    assert not totals.is_committed("b1") and totals.read().count() == 0
    assert totals.commit("b1", deltas) and not totals.commit("b1", deltas)
    assert [(r.documents, r.tokens) for r in totals.read().collect()] == [(1, 3)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    for result in (near_dedup.group_near_duplicates(docs), passages.find_repeated_passages(docs), quality_rules.judge_quality(docs),
                   pseudonyms.pseudonymise(docs, "k"), secret_scan.find_secrets(docs), mixing.mix_sources(docs)):
        assert result.count() == 0
