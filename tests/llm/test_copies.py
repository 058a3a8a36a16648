"""Exact and near duplicates, shared lines, benchmark passages and source mixing on small built tables."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from tarmac.llm import decontamination, exact_dedup, line_dedup, mixing, near_dedup
from tarmac.llm.words import hash_words, words_of
from tarmac.session import Stages

# All texts below are made up for the tests.
SCHEMA = "doc_id long, text string, lang string, source string, node long, keep_id string, shard int"


def table(spark, rows):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "en", s, 1, "x", 2) for i, t, s in rows], SCHEMA)


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows, number = [], 0
    for group in range(12):
        base = prose(group, 120)
        for changes in (0, 0, 1, 3, 5, 8, 12):
            words = list(base)
            for at in rng.sample(range(len(words)), changes):
                words[at] = "zz" + str(rng.random())
            rows.append((number, " ".join(words).upper() if changes == 1 else " ".join(words), f"s{group % 4}"))
            number += 1
    rows += [(900, None, None), (901, "", "s1"), (902, " \n\t ", "s1"), (903, "one two", None), (904, "One  two", "s2"),
             (905, "long " * 50_000, "s2"), (906, "long " * 50_000, "s3"), (None, "no id at all here today", "s1"),
             (None, None, None), (907, "é É", "s0"), (907, "é É", "s0")]
    return rows


def test_near_copies_equal_brute_force(spark, docs):
    def shingles(text):
        words = (text or "").encode().lower().split()
        size = min(5, len(words))
        return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()

    known = {i: shingles(t) for i, t, _ in docs if i is not None}
    root = {i: i for i in known}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a, b in combinations(known, 2):
        both = len(known[a] & known[b])
        if both and 100 * both >= 75 * len(known[a] | known[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    rows = near_dedup.find_near_copies(table(spark, docs)).collect()
    assert len(rows) == len(docs)
    for r in rows:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(known[r.doc_id]), find(r.doc_id), find(r.doc_id) == r.doc_id)


def test_families_of_many_blocks_are_connected(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "CHUNK", 4)
    base = prose(5, 100)
    rows = [(i, " ".join(base[:i] + ["other"] + base[i + 1:]), "s") for i in range(30)]
    assert {r.component_id for r in near_dedup.find_near_copies(table(spark, rows)).collect()} == {0}


def test_near_copies_meet_although_an_earlier_text_shares_their_bucket(spark):
    passage = prose(80, 60)
    texts = {0: passage}
    for k in range(1, 6):
        own = prose(80 + k, 200)
        texts |= {2 * k: passage + own, 2 * k + 1: passage + own[:-4]}
    sketches = near_dedup.sketch_sets([near_dedup.shingle_set(" ".join(words)) for words in texts.values()])
    rows = [(i, [1], bytearray(s.astype("uint8").tobytes())) for i, s in zip(texts, sketches)]
    nodes = spark.createDataFrame(rows, "node long, bands array<long>, sketch binary")
    ties = near_dedup._bucket_ties(nodes, Stages(spark, "ties")).collect()
    assert {tuple(sorted(t)) for t in ties} == {(2 * k, 2 * k + 1) for k in range(1, 6)}


def test_sketches_fill_every_bin_and_agree_as_often_as_sets_overlap():
    sets = [near_dedup.shingle_set(" ".join(prose(1, 400))), near_dedup.shingle_set(" ".join(prose(1, 400)[:330])),
            near_dedup.shingle_set("a single short text")]
    sketches = near_dedup.sketch_sets(sets)
    assert (sketches != 2**64 - 1).all()
    assert abs((sketches[0] == sketches[1]).mean() - 326 / 396) < 0.15


@pytest.mark.parametrize("keep, pick", [("largest", max), ("smallest", min)])
def test_exact_copies_equal_brute_force(spark, docs, keep, pick):
    groups = {}
    for i, t, _ in docs:
        groups.setdefault(t or "", []).append(i)
    rows = exact_dedup.find_exact_copies(table(spark, docs), keep).collect()
    assert len(rows) == len(docs)
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in rows:
        ids = by_hash[r.text_sha256]
        best = pick((i for i in ids if i is not None), default=None)
        assert (r.keep_id, r.group_size, r.kept) == (best, len(ids), r.doc_id == best)
    left = exact_dedup.drop_exact_copies(table(spark, docs), keep)
    assert left.columns == table(spark, docs).columns
    assert sorted(r.text or "" for r in left.collect()) == sorted(groups)


def test_shared_lines_go_and_others_stay(spark):
    rows = [(i, f"Menu \n own line {i}\n\n\tMENU\nrare{i % 5}", "s") for i in range(12)]
    rows += [(50, None, "s"), (51, "", "s"), (None, "menu\nkept", "s"), (52, "x" * 300_000 + "\nmenu\r", "s")]
    got = {(r.doc_id, r.text, r.n_lines, r.n_dropped)
           for r in line_dedup.drop_common_lines(table(spark, rows), min_documents=10).collect()}
    want = {(i, f" own line {i}\n\nrare{i % 5}", 5, 2) for i in range(12)}
    assert got == want | {(50, "", 1, 0), (51, "", 1, 0), (None, "kept", 2, 1), (52, "x" * 300_000, 2, 1)}


def test_line_index_is_minimal_and_exact():
    keys = line_dedup.line_keys("\n".join(map(str, range(5_000))))
    counts = (keys % 1_000).astype("int64")
    index = line_dedup.LineIndex(keys[:4_000], counts[:4_000])
    assert sorted(index._places(keys[:4_000])) == list(range(4_000))
    assert (index.documents(keys[:4_000]) == counts[:4_000]).all()
    assert not index.documents(keys[4_000:]).any()


def test_benchmark_passages_with_changed_words_are_found(spark, docs):
    item, other = prose(70, 40), prose(71, 9)
    changed = [w if k % 7 else "changed" for k, w in enumerate(item)]
    rows = docs + [(1000, "start " + " ".join(item) + " end", "s"), (1001, " ".join(prose(1, 30) + changed), "s"),
                   (1002, " ".join(item[:6]), "s"), (1003, " ".join(other), "s"), (None, " ".join(item), "s")]
    benchmark = spark.createDataFrame([(1, " ".join(item).upper()), (2, " ".join(other)), (3, None), (4, "one two")],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_passages(table(spark, rows), benchmark).collect()}
    assert found == {(1000, 1), (1001, 1), (1003, 2), (None, 1), (903, 4), (904, 4)}
    left = decontamination.drop_contaminated(table(spark, rows), benchmark)
    assert left.count() == len(rows) - 6
    assert left.where("doc_id IS NULL").count() == 2


def test_short_benchmark_items_need_nearly_all_their_words(spark):
    question = "what is the capital of france and spain"
    texts = ["we ask what is the capital of peru and what it costs", f"so {question} he said"]
    texts += [" ".join("other" if k == at else w for k, w in enumerate(question.split())) for at in range(8)]
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    found = decontamination.find_benchmark_passages(table(spark, rows), benchmark).collect()
    assert {r.doc_id: r.n_equal for r in found} == {1: 8} | {i: 7 for i in range(2, 10)}


def test_benchmark_items_of_few_words_are_found_word_for_word(spark):
    questions = ["who wrote the first symphony", "who wrote the very first symphony", "who wrote the very first long symphony"]
    texts = [f"quiz {q} answer" for q in questions] + [q.replace("first", "last") for q in questions]
    benchmark = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    found = decontamination.find_benchmark_passages(table(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.n_equal) for r in found} == {(0, 0, 5), (1, 1, 6), (2, 2, 7)}


def test_a_longer_item_never_needs_fewer_words():
    needed = [decontamination.least_equal(n) for n in range(1, 2_000)]
    assert needed == sorted(needed)
    assert needed[:7] == [1, 2, 3, 4, 5, 6, 7]


def test_items_of_one_to_four_words_are_found_whole(spark):
    words = "salt of the earth".split()
    benchmark = spark.createDataFrame([(n, " ".join(words[:n])) for n in range(1, 5)], "item_id long, text string")
    rows = table(spark, [(n, "here " + " ".join(words[:n]) + " and more", "s") for n in range(5)])
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_passages(rows, benchmark).collect()}
    assert found == {(d, i) for d in range(5) for i in range(1, d + 1)}
    assert decontamination.drop_contaminated(rows, benchmark, shortest_item=4).count() == 4


def test_passages_equal_a_comparison_of_every_alignment():
    rng = random.Random(8)
    vocabulary = [f"w{k}" for k in range(60)]
    items = [(i, rng.choices(vocabulary, k=rng.choice((3, 6, 9, 14, 15, 16, 30, 90)))) for i in range(60)]
    block = decontamination.BenchmarkBlock([(i, " ".join(words)) for i, words in items])
    n_found = 0
    for _, item in items:
        part = item[:rng.randint(len(item) // 2, len(item))] if rng.random() < 0.5 else item
        text = rng.choices(vocabulary, k=20) + [w if rng.random() < 0.93 else "new" for w in part] + rng.choices(vocabulary, k=20)
        expected = {}
        for item_id, words in items:
            for offset in range(-len(words) + 1, len(text)):
                a, b = max(0, -offset), min(len(words), len(text) - offset)
                equal = decontamination.best_overlap(np.array([words[k] == text[k + offset] for k in range(a, b)]))[2]
                if equal >= decontamination.least_equal(len(words)):
                    expected[item_id] = max(equal, expected.get(item_id, 0))
        hashed = hash_words(words_of(" ".join(text)))
        assert {i: place[3] for i, place in block.overlaps(hashed).items()} == expected
        n_found += len(expected)
    assert n_found > 30


def brute_targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Share all words by weight; cap, and share again what the caps leave, until nothing is above."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        rest = sum(weight[s] for s in order if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / rest for s in order}
        above = {s for s in order if s not in full and target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


def test_mix_reaches_targets_and_agrees_between_runs(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(0, 9), rng.choice(["a", "b", "c", "d", "d", "d", "d", None])) for i in range(4_000)]
    rows += [(9_000, "tiny source", "0"), (9_001, None, "empty"), (None, "x y z", "a"), (1, "w", "a")]
    data = table(spark, rows)
    got = mixing.mix_sources(data).join(spark.createDataFrame([(i, s) for i, _, s in rows[:4_001]], "doc_id long, s string"), "doc_id").collect()
    sizes: dict = {}
    for _, t, s in rows:
        sizes[s] = sizes.get(s, 0) + len((t or "").split())
    want = brute_targets(sizes)
    taken: dict = {}
    for r in got:
        taken[r.s] = taken.get(r.s, 0) + r.taken
        assert r.taken <= 3 * r.size
        if r.doc_id != 1:
            assert r.target == pytest.approx(want[r.s])
    assert all(abs(taken[s] - want[s]) < 40 for s in taken)
    again = mixing.mix_sources(data.repartition(7))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, mixing.mix_sources(data).collect()))


def test_taken_documents_keep_their_columns(spark):
    data = table(spark, [(i, "w " * (i % 9), "abbbbbbbbb"[i % 10]) for i in range(500)] + [(None, "x y", None)])
    mix = {r.doc_id: (r.taken, r.repeats) for r in mixing.mix_sources(data).collect() if r.repeats}
    taken = corpus_pipeline.mixing_stage(spark, data, "")
    assert taken.columns == [*data.columns, "taken", "repeats"] and 0 < len(mix) < 501
    texts = {r.doc_id: r.text for r in data.collect()}
    rows = taken.collect()
    assert {r.doc_id: (r.taken, r.repeats) for r in rows} == mix and all(r.text == texts[r.doc_id] for r in rows)
    clashing = mixing.take_mix(data.withColumnsRenamed({"node": "Repeats", "shard": "taken"}))
    assert {r.doc_id: (r.taken, r.repeats) for r in clashing.collect()} == mix


def test_empty_tables_give_empty_results(spark):
    none = table(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_dedup.find_near_copies(none).count() == 0
    assert exact_dedup.find_exact_copies(none).count() == 0
    assert line_dedup.drop_common_lines(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert decontamination.find_benchmark_passages(none, benchmark).count() == 0
