"""Byte-pair encoding against the tiktoken library, and exact round trips."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken

from stockflow.llm import byte_pairs
from stockflow.llm.byte_tokens import SPLIT, ranks, vocabulary_path


@pytest.mark.parametrize("name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def test_ids_equal_the_library(name):
    path = vocabulary_path(name)
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks(path), special_tokens={})
    rng = random.Random(6)
    parts = ["a", "aa", "the", "ing", "tion", " ", " ", "  ", "\n", "'s", "é", "ß", "中文", "🙂", "12", "!!", "\x1c", " ", "=" * 7, "Ab"]
    texts = ["", " ", "   ", "a" * 5001, "ab" * 3000, " x" * 50]
    texts += ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(3000)]
    texts += ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(400))) for _ in range(500)]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in byte_pairs.encode_texts(texts, path)]
    assert found == [library.encode_ordinary(t) for t in texts]


def test_round_trip_of_odd_rows(spark):
    path = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    texts = [None, "", "same", "same", "\x00 tab\t\n", "ñandú " * 4000]
    docs = spark.createDataFrame([(t, "x") for t in texts], "ids string, decoded string")
    got = byte_pairs.encode_documents(docs, path, id_column="ids", text_column="ids").collect()
    assert [(r.key or "").encode() for r in got] == [bytes(r.decoded) for r in got]
    assert byte_pairs.encode_documents(docs.limit(0), path, "ids", "ids").count() == 0


def test_queue_gives_the_lowest_rank_first():
    queue, rng = byte_pairs.RankQueue(), random.Random(1)
    put = [rng.randrange(60_000) for _ in range(500)]
    for rank in put:
        queue.push(rank, np.array([rank]))
    got = []
    while popped := queue.pop():
        got.append(popped[0])
    assert got == sorted(set(put))
