"""Language-model scores: word counts against a plain version, normalisation and held-out gain."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockflow.llm import maxent


def text(i):
    rng = random.Random(i)
    word, out = rng.choice("abcd"), []
    for _ in range(60):
        word = {"a": "b", "b": "c", "c": "d", "d": "a"}[word] if rng.random() < 0.9 else rng.choice("abcd")
        out.append(word if rng.random() < 0.9 else f"{word}{rng.randrange(300)}ing")
    return " ".join(out)


@pytest.mark.parametrize("frequent", [3, 1 << 19])
def test_counts_match_and_the_model_beats_them_on_held_out_texts(spark, monkeypatch, frequent):
    monkeypatch.setattr(maxent, "FREQUENT", frequent)
    texts = [text(i) for i in range(300)] + [None, "", "A a\x1cb\né A", "same same", "same same"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, score int").repartition(3)
    rows = {r.key: r for r in maxent.score_texts(spark, docs, F.col("doc_id") % 5 != 1).collect()}
    cut = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\n"] for t in texts]
    counts = Counter(w for i, c in enumerate(cut) if i % 5 != 1 for w in c)
    total = sum(counts.values())
    for i, words in enumerate(cut):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert rows[i].base_score == pytest.approx(base)
    held = [r for i, r in rows.items() if i % 5 == 1 and i < 300]
    gain = sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held)
    assert gain > 0.15


def test_class_probabilities_sum_to_one():
    rng = np.random.default_rng(2)
    weights = rng.normal(size=(maxent._OFFSETS[-1] + maxent.PAIRS, maxent.CLASSES)).astype(np.float32)
    features = rng.integers(0, 2000, (50, 4)) + maxent._OFFSETS
    assert np.allclose(maxent._probabilities(features, weights, np.zeros(maxent.CLASSES, np.float32)).sum(axis=1), 1, atol=1e-5)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert maxent.score_texts(spark, docs, F.lit(True)).count() == 0


def test_pairs_kept_apart_grow_with_the_corpus():
    assert [maxent.pair_slots(n) for n in (0, 10**6, 7 * 10**7, 7 * 10**9)] == [1 << 13, 1 << 13, 1 << 14, 1 << 17]
