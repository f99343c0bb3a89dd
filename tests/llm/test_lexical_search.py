"""Word search of many queries against scoring every query and document one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from stockflow.llm import lexical_search as ls

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, best):
    counted = [(key, Counter(terms(text))) for key, text in docs]
    sizes = [c.total() for _, c in counted]
    n_docs, all_terms = sum(n > 0 for n in sizes), sum(sizes)
    held_by = Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in items:
        scores = []
        for (key, c), n in zip(counted, sizes, strict=True):
            m = 75 + 25 * n * n_docs // max(all_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in terms(text) if c[t]
            )
            if score > 0:
                scores.append((-score, key is None, key))
        rows += [(item, k + 1, key, -s) for k, (s, _, key) in enumerate(sorted(scores)[:best])]
    return sorted(rows, key=lambda r: r[:2])


def corpus():
    rng = random.Random(4)
    words = [f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(4000)] + ["Élan", "été", "A1", "a1", "x_y"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    docs = [(i, text(rng.randint(0, 60))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, "w1 " * 30_000), (5, docs[5][1])]
    shared = [text(8) for _ in range(5)]
    items = [(i, f"{rng.choice(shared)} {text(4)}, {rng.choice(shared)}!") for i in range(40)]
    return docs, items + [(90, None), (91, ""), (92, "nowhere"), (93, docs[7][1])]


@pytest.mark.parametrize("cells", [1 << 22, 5000])
def test_same_ranks_as_one_by_one(spark, monkeypatch, cells):
    monkeypatch.setattr(ls, "_CELLS", cells)
    docs, items = corpus()
    table = spark.createDataFrame([(k, t, 0.0) for k, t in docs], "doc_id long, text string, score double").repartition(5)
    asked = spark.createDataFrame(items + items[:3], "item_id long, text string")
    got = sorted((tuple(r) for r in ls.search(table, asked, 7).collect()), key=lambda r: r[:2])
    assert got == plain_search(docs, items, 7)


def test_queries_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(ls, "BLOCK_CHARS", 700)
    docs, items = corpus()
    got = ls.search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[:2]) == plain_search(docs, items, ls.BEST)


def test_graph_adds_up_every_query():
    _, items = corpus()
    queries = ls.Queries([text for _, text in items])
    known = ls.Queries([" ".join(sorted(set(terms(text))))  for _, text in items])
    assert queries.layers and queries.n_nodes < sum(len(set(terms(t))) for _, t in items)
    rng = np.random.default_rng(1)
    value = rng.integers(0, 1000, len(queries.vocabulary))
    term = np.arange(len(value))
    got = queries.add_up(1, np.zeros(len(term), np.int64), term, value)[:, 0]
    assert (known.vocabulary == queries.vocabulary).all()
    by_hash = dict(zip(queries.vocabulary.tolist(), value.tolist(), strict=True))
    each = []
    for _, text in items:
        if words := terms(text):
            alone = [int(ls.Queries([w]).vocabulary[0]) for w in words]
            each.append(sum(by_hash[h] for h in alone))
    assert got.tolist() == each


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ls.search(none, items).count() == 0
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert ls.search(some, items.limit(0)).count() == 0
    assert [tuple(r) for r in ls.search(some, items).collect()] == plain_search([(1, "a b")], [(1, "a b")], 20)
