"""Quality measures against a plain per-text version, and the rule fit on invented votes."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from stockflow.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Invented texts: odd white space, no words, non-ASCII, repeats, and lines that differ only in spaces.
ODD = [
    None, "", " \n\t ", "a", "a b c a b c", "x\nx\n\nx \nx", "é ü b\x0bc\r\nd", "#* | <b>", "  a\x1cb",
    "one two three\none two three\nfour", "a a a a a", "z\n" * 5, "ab", "ab ", " ab",
]


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    grams = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i, g in enumerate(zip(words, words[1:], words[2:], strict=False)) if grams[g] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered),
    )


def random_texts(n=200):
    rng = random.Random(5)
    return ["".join(rng.choice(["a", "b", "ü", " ", " ", "\n", "#", "A!"]) for _ in range(rng.randrange(120))) for _ in range(n)]


def test_measures_match_the_plain_version(spark):
    texts = ODD + random_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.key: tuple(r[m] for m in quality.MEASURES) for r in quality.measure(docs).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_fit_recovers_good_documents_from_disagreeing_votes():
    rng = np.random.default_rng(1)
    good = rng.random(5000) < 0.7
    right = rng.random((5000, 8)) < [0.95, 0.9, 0.85, 0.8, 0.8, 0.75, 0.7, 0.7]
    votes = np.where(rng.random((5000, 8)) < 0.2, 0, np.where(right == good[:, None], 1, -1))
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    prior, weights = quality.fit_rules(patterns, counts.astype(float))
    odds = prior + weights[np.arange(8), votes + 1].sum(axis=1)
    assert ((odds > 0) == good).mean() > 0.95


def test_filter_agrees_with_verdicts_and_keeps_every_column(spark):
    words = " ".join(f"word{i} is" for i in range(120))
    rows = [(1, words, 7), (1, words, 7), (2, "spam " * 200, 1), (3, None, 2), (None, words + " end", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    kept = quality.keep_good(docs)
    assert kept.schema == docs.schema
    judged = quality.judge(quality.measure(docs)).filter("kept")
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == sorted(map(str, (r.key for r in judged.collect())))
    assert {r.kept for r in kept.collect()} == {7, None}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality.judge(quality.measure(docs)).count() == 0
    assert quality.keep_good(docs).count() == 0
