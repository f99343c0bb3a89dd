"""Near duplicates against all-pairs comparison of the shingle multisets."""

from __future__ import annotations

import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from stockflow.llm import near_duplicates as nd
from stockflow.llm.spans import chunks


@cache
def shingle_counts(text):
    words = (text or "").split()
    if len(words) < 5:
        return Counter([tuple(words)] if words else [])
    return Counter(zip(*(words[k:] for k in range(5)), strict=False))


def similarity(a, b):
    x, y = shingle_counts(a), shingle_counts(b)
    return sum((x & y).values()) / max(sum((x | y).values()), 1)


def changed(words, rng, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return words


def corpus():
    rng = random.Random(11)
    texts = []
    for family in range(25):
        base = [f"f{family}w{rng.randrange(60)}" for _ in range(rng.randint(60, 300))]
        texts += [" ".join(changed(base, rng, k)) for k in (0, 0, 1, 2, 4, 12)]
    return [*texts, "one two", "one  two", "two one", "a b c d e", None, "", "", "x " * 500, "x " * 480]


def all_pairs_classes(texts):
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(texts):
        for j in range(i):
            if (a or "") == (texts[j] or "") or similarity(a, texts[j]) >= 0.8:
                x, y = root(i), root(j)
                parent[max(x, y)] = min(x, y)
    return {i: root(i) for i in range(len(texts))}


def found_classes(rows, labelled):
    return {r.key: r.class_id for r in rows.join(labelled, "content").collect()}


def test_classes_match_all_pairs(spark):
    texts = corpus()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = found_classes(*nd.classes(spark, docs))
    assert got == all_pairs_classes(texts)
    assert sorted(r.doc_id for r in nd.keep_one(spark, docs).collect()) == sorted(set(got.values()))


def test_no_link_inside_a_bucket_is_lost(spark, monkeypatch):
    # One bucket for all texts, few of them similar, and small blocks, so that it spans several.
    sketch = nd._sketch
    monkeypatch.setattr(nd, "_sketch", lambda *a: sketch(*a).withColumn("bands", F.array(F.lit(1).cast("long"))))
    monkeypatch.setattr(nd, "BLOCK_BYTES", 60_000)
    rng = random.Random(8)
    texts = [" ".join(f"t{i}w{k}" for k in range(100)) for i in range(300)]
    texts += [" ".join(changed(text.split(), rng, 1)) for text in texts[:5]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert found_classes(*nd.classes(spark, docs)) == {i: i if i < 300 else i - 300 for i in range(305)}


def test_links_between_texts_that_are_no_hubs(spark):
    # Edits of one text share all buckets, though few of them are similar enough to each other.
    rng = random.Random(5)
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join(changed(base, rng, 3)) for _ in range(250)]
    expected = all_pairs_classes(texts)
    assert 10 < len(set(expected.values())) < 250
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert found_classes(*nd.classes(spark, docs)) == expected


def test_signatures_estimate_weighted_similarity():
    rng = random.Random(3)
    pairs = []
    for _ in range(60):
        words = [f"w{rng.randrange(40)}" for _ in range(40)]
        pairs.append((" ".join(words * 3 + changed(words, rng, 3)), " ".join(words * 2 + changed(words, rng, 2) * 2)))
    left, right = map(pa.array, zip(*pairs, strict=True))
    exact = nd.overlaps(left, right)
    assert np.allclose(exact, [similarity(a, b) for a, b in pairs])
    signed = [np.concatenate([nd.signatures(c)[0] for c in chunks(x)]) for x in (left, right)]
    assert abs((signed[0] == signed[1]).mean() - exact.mean()) < 0.02


def test_texts_that_are_not_compared_stay_where_they_are(spark):
    rows = spark.range(3000).select(nd.content_hash(F.col("id").cast("string")).alias("content"), "id")
    some = rows.where("id % 3 = 0").select("content")
    near = nd._possible(rows, some)
    assert near.columns == rows.columns
    found = {r.id for r in near.collect()}
    assert found >= set(range(0, 3000, 3))
    assert len(found) < 1010


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(7, text, "a"), (7, text, "a"), (7, text + " more", "b"), (9, text, "c"), (None, "other words here", "d"), (None, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, content string")
    kept = nd.keep_one(spark, docs)
    assert kept.schema == docs.schema
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 7]


def test_components_of_long_chains_and_stars(spark):
    chain = [(bytes([i // 256, i % 256]), bytes([(i + 1) // 256, (i + 1) % 256])) for i in range(40)]
    star = [(b"z", b"z%d" % i) for i in range(200)]
    found = nd.components(spark, spark.createDataFrame(chain + star, "a binary, b binary")).collect()
    assert len(found) == 41 + 201
    assert {bytes(r.component) for r in found} == {b"\0\0", b"z"}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert nd.keep_one(spark, docs).count() == 0
