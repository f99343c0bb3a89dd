"""Secret scanning against plain counting.  All credentials here are made up for the tests."""

from __future__ import annotations

import math
import random
import string
from collections import Counter

from stockflow.llm import secret_scan as secrets

BASE64 = string.ascii_letters + string.digits + "+/"


def random_string(rng, n, characters=BASE64):
    return "".join(rng.choice(characters) for _ in range(n))


def entropy(text):
    return sum(n / len(text) * math.log2(len(text) / n) for n in Counter(text).values())


def test_random_windows_match_plain_entropy():
    rng = random.Random(6)
    for _ in range(60):
        text = random_string(rng, rng.randint(0, 90), rng.choice(["abcd", string.ascii_lowercase, BASE64]))
        window, bits = rng.choice([5, 12, 20]), rng.choice([1.5, 2.2, 3.4])
        covered = set()
        for i in range(len(text) - window + 1):
            if entropy(text[i : i + window]) >= bits + 1e-9:
                covered |= set(range(i, i + window))
        got = [i for a, b in secrets.random_windows(text, window, bits) for i in range(a, b)]
        near = any(abs(entropy(text[i : i + window]) - bits) < 1e-9 for i in range(len(text) - window + 1))
        assert near or (set(got) == covered and len(got) == len(covered))


def test_known_forms():
    # Made-up credentials: values of 7 and 8 characters, a key of 15 and of 16, 31 and 32 digits.
    text = "Token: 'abc.d-1' PASSWORD=abcdefg8 api_key\" : x+/=_.-9; AKIA12345678901 AKIA123456789012 " + "a" * 31 + " " + "0f" * 16
    found = [(kind, text[a:b]) for kind, a, b in secrets.known_forms(text)]
    assert found == [
        ("assign", "PASSWORD=abcdefg8"), ("assign", 'api_key" : x+/=_.-9'), ("access", "AKIA123456789012"), ("hex", "0f" * 16),
    ]
    # A short match takes its text along, so what it covers is not matched again.
    assert not list(secrets.known_forms("token: token:abcdefgh"))
    assert not list(secrets.known_forms("toKen=abcdefgh"))


def test_random_strings_and_allow_list():
    rng = random.Random(2)
    key = random_string(rng, 44)
    assert secrets.random_strings(f"use {key} here") == [(4, 48)]
    for text in [
        f"sha256-{key}", f"src=data:image/png;base64,{key}", f"{key}EXAMPLE", string.ascii_letters + string.digits,
        "donaudampfschifffahrtsgesellschaftskapitaen", "how-to-write-good-tests-for-large-programs-2024", "3" * 50,
        random_string(rng, 60, string.digits), "550e8400-e29b-41d4-a716-446655440000",
    ]:
        assert secrets.random_strings(text) == [], text
    digits = random_string(rng, 40, "0123456789abcdef")
    assert [k for k, _, _ in secrets.find(f"see {digits}")] == ["hex", "entropy"]
    assert [k for k, _, _ in secrets.find(f"commit {digits}")] == ["hex"]


def test_rows_with_nulls_repeats_and_long_texts(spark):
    rng = random.Random(9)
    long = "wörter " * 200_000 + "password = " + random_string(rng, 30)
    rows = [(1, None, "x"), (2, "", "x"), (3, long, "x"), (3, long, "x"), (None, "ä" * 40 + "secret=12345678", "x"), (5, random_string(rng, 300_000), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = {r.key: [tuple(s) for s in r.spans] for r in secrets.scan(docs).collect()}
    assert got == {key: secrets.find(text or "") for key, text, _ in rows}
    assert got[1] == got[2] == [] and got[None] == [("assign", 40, 55)]
    assert [s[0] for s in got[3]] == ["assign", "entropy"] and got[5][0][0] == "entropy"
    assert secrets.scan(docs.limit(0)).count() == 0
