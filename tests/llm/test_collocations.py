"""Phrase scores against counting every phrase of every length."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from stockflow.llm import collocations as co


def all_phrases(rows, best, min_count):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in (1, 2, 3, 4):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        total = sum(n for p, n in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = defaultdict(int)
        for p, a in candidates.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    covered[p[i : i + n]] = max(covered[p[i : i + n]], a)
        ranked = []
        for p, a in candidates.items():
            if 100 * covered[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total, -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:best])]
    return sorted(out)


def corpus():
    rng = random.Random(12)
    rows = []
    for lang, vocabulary in (("en", 60), ("de", 25), (None, 12)):
        words = [f"{lang}{i}" for i in range(vocabulary)] + ["The", "the", "Ärger", "ärger", "-"]
        idioms = [" ".join(rng.choices(words, k=rng.randint(2, 6))) for _ in range(25)]
        for _ in range(120):
            parts = [rng.choice(idioms) if rng.random() < 0.4 else rng.choice(words) for _ in range(40)]
            rows.append((lang, "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for p in parts)))
    rows += [("en", "one copied passage with words of its own")] * 40
    return rows + [("en", None), ("en", ""), ("fr", "seul"), ("und", "None1 None2 None3"), (None, " . , ")]


@pytest.mark.parametrize("best,opening", [(30, 1), (12, 2), (5000, 4)])
def test_same_phrases_as_counting_all(spark, monkeypatch, best, opening):
    monkeypatch.setattr(co, "OPENING", max(opening, 1.5) if opening == 1 else opening)
    rows = corpus()
    docs = spark.createDataFrame([(lang, text, 0) for lang, text in rows], "lang string, text string, n int").repartition(5)
    got = co.collocations(spark, docs, best=best, min_count=8)
    assert sorted(tuple(r) for r in got.collect()) == all_phrases(rows, best, 8)


def test_full_bit_maps_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(co, "MAX_BITS", 6)
    rows = corpus()[:150]
    got = co.collocations(spark, spark.createDataFrame(rows, "lang string, text string"), best=20, min_count=5)
    assert sorted(tuple(r) for r in got.collect()) == all_phrases(rows, 20, 5)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert co.collocations(spark, docs).count() == 0
