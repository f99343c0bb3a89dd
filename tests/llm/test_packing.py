"""Packing: an exact round trip of the token ids, no gaps, and close to the fewest sequences."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations_with_replacement

import numpy as np
from tokenizers import Tokenizer

from stockflow.llm import packing
from stockflow.llm.byte_tokens import vocabulary_path


def test_pieces_hold_the_tokens_of_the_published_tokeniser(spark):
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rng = random.Random(2)
    texts = [None, "", "  a \n\n b's 12<|endoftext|>", "word " * 5000, "same text", "same text"]
    texts += ["".join(rng.choice(["ab", " ", "\n", "é", "7", "!", " the"]) for _ in range(rng.randrange(400))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = packing.pack_texts(spark, docs).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        found = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in found] == list(range(len(found)))
        assert sum(r.length for r in found) == len(ids) and len(found) == -(-len(ids) // 2048)
        assert all(ids[r.start : r.start + r.length].tobytes() == bytes(r.ids) for r in found)
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 2048


def test_fullest_combination_is_optimal():
    rng = random.Random(3)
    for _ in range(200):
        available = {rng.randint(1, 12): rng.randint(1, 3) for _ in range(4)}
        space = rng.randint(0, 25)
        best = max(
            sum(c) for n in range(13) for c in combinations_with_replacement(sorted(available), n)
            if sum(c) <= space and all(c.count(k) <= available[k] for k in c)
        )
        chosen = packing.fullest(available, space)
        assert sum(k * v for k, v in chosen.items()) == best
        assert all(v <= available[k] for k, v in chosen.items())


def test_plan_stays_small_and_close_to_the_bound():
    rng = np.random.default_rng(4)
    lengths = np.minimum(rng.lognormal(5.5, 1.2, 300_000).astype(int) + 1, 2048)
    counts = {int(k): int(v) for k, v in zip(*np.unique(lengths, return_counts=True), strict=True)}
    steps = packing.plan(counts, 2048)
    assert len(steps) < 40_000
    assert steps[:, 3].max() + 1 <= 1.01 * lengths.sum() / 2048 + 1


def test_empty_table(spark):
    assert packing.pack_texts(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
