"""Phrase mining against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tarmac.llm import collocations

# All texts are made up for the tests.
SCHEMA = "doc_id long, text string, lang string, phrase string, n long, words int"


def counted_plainly(docs, least, longest, top, absorb):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", low):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(" ".join(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least and " " in p}
        covered = set()
        for p, a in frequent.items():
            words = p.split(" ")
            inner = {" ".join(words[i:j]) for i in range(len(words)) for j in range(i + 2, len(words) + 1)} - {p}
            covered |= {q for q in inner if 100 * a >= absorb * f[q]}
        rows = []
        for p, a in frequent.items():
            if p not in covered:
                words = p.split(" ")
                parts = [(f[" ".join(words[:k])], f[" ".join(words[k:])]) for k in range(1, len(words))]
                score, k = min((1000 * a * total[lang] // (l * r), k) for k, (l, r) in enumerate(parts))
                rows.append((-score, -a, p.encode(), p, a, *parts[k], total[lang], score))
        result += [(lang, rank, *row[3:]) for rank, row in enumerate(sorted(rows)[:top], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(8)
    words = ["Alpha", "beta", "gamma", "delta", "éa", "É", "zeta x", "eta"]
    rows = []
    for _ in range(150):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ".", "\x0b", ";"]) for _ in range(60))
        rows.append((text + " new york city hall steps today", rng.choice(["en", "de", None])))
    return rows + rows[:20] + [(None, "en"), ("", None), (" , .. \n", "de"), ("one", "xx"), ("big " * 30_000, "yy")]


@pytest.mark.parametrize("least, longest, top, absorb", [(20, 5, 2000, 100), (6, 3, 40, 60)])
def test_phrases_equal_a_plain_count(spark, docs, least, longest, top, absorb):
    table = spark.createDataFrame([(None, t, l, "x", 1, 2) for t, l in docs], SCHEMA)
    found = collocations.find_collocations(table, least, longest, top, absorb)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == counted_plainly(docs, least, longest, top, absorb)


def test_phrases_that_the_sample_misses_are_found(spark, docs, monkeypatch):
    monkeypatch.setattr(collocations, "SAMPLE_SHARE", 0.0)
    table = spark.createDataFrame([(1, t, l, "x", 1, 2) for t, l in docs[:60]], SCHEMA)
    assert sorted(map(tuple, collocations.find_collocations(table, 15).collect())) == counted_plainly(docs[:60], 15, 5, 2000, 100)


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    # Counts as a very large corpus would have them.
    a, l, r, n = 3_000_000_000_019, 5_000_000_000_003, 7_000_000_000_001, 900_000_000_000_007
    counts = [("en", "p q", 2, a), ("en", "p", 1, l), ("en", "q", 1, r), ("en", None, 0, n)]
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: spark.createDataFrame(counts, "lang string, phrase string, words int, n long"))
    row = collocations.find_collocations(spark.createDataFrame([], SCHEMA)).first()
    assert (row.score, row.a, row.l, row.r, row.n) == (1000 * a * n // (l * r), a, l, r, n)


def test_no_documents_have_no_phrases(spark):
    assert collocations.find_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
