"""Licence scanning against plain searches, on invented texts around licence notices."""

from __future__ import annotations

import random
import re

import pytest

from stockflow.llm import licences


def test_longest_runs_match_a_plain_search():
    rng = random.Random(4)
    for _ in range(150):
        sequences = [[rng.randrange(4) for _ in range(rng.randint(1, 14))] for _ in range(3)]
        automaton = licences.SuffixAutomaton(sequences)
        text = [rng.randrange(5) for _ in range(40)]
        places = lambda run: {(k, i + len(run) - 1) for k, s in enumerate(sequences) for i in range(len(s)) if s[i : i + len(run)] == run}
        longest = [max(n for n in range(i + 1) if not n or places(text[i - n : i])) for i in range(len(text) + 1)]
        want = [(i, n) for i, n in enumerate(longest) if n and (i == len(text) or longest[i + 1] != n + 1)]
        got = list(automaton.longest_runs(text))
        assert [(i, n) for i, n, _ in got] == want
        assert all(automaton.ends[s] == places(text[i - n : i]) for i, n, s in got)


def test_places_and_labels(spark):
    texts = {
        1: "Some words. Licensed under CC BY-NC 4.0. more cc  by; end",
        2: "THIS WORK IS LICENSED under the GNU General Public License, version 3.",
        3: "Permission is hereby granted, free of charge, to any (natural) person obtaining a copy of this software and documentation files",
        4: "all rights\nreserved", 5: None, 6: "", 7: "under the license of the terms to use", 8: "ccby général",
        9: "filler " * 70_000 + "all rights reserved",
    }
    docs = spark.createDataFrame([(k, t, "x") for k, t in [*texts.items(), (4, texts[4])]], "doc_id long, text string, label string")
    rows = {r.key: r for r in licences.scan(docs).collect()}
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for k, text in texts.items():
        words = word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(label, i) for p, label in licences.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        assert rows[k].n_words == len(words)
        assert sorted((p.label, p.start) for p in rows[k].places) == sorted(places)
    labels = {k: {s.label for s in r.spans if s.coverage >= licences.MIN_COVERAGE} for k, r in rows.items()}
    assert labels == {1: {"cc-by-nc-4.0"}, 2: {"gpl-3.0"}, 3: {"mit"}, 4: set(), 5: set(), 6: set(), 7: set(), 8: set(), 9: set()}


def test_licences_that_share_wording_are_told_apart():
    notices = {
        "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "cc-by-sa-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "cc-by-nc-nd-4.0": "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        "cc-by-nc-sa-3.0": "Photo: CC BY-NC-SA 3.0",
        "cc0-1.0": "Published as CC0 1.0 Universal",
        "isc": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided",
        "epl-2.0": "This program is made available under the terms of the Eclipse Public License 2.0 which is available at",
        "lgpl": "redistribute it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "gpl-2.0": "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option)",
    }
    known = licences.prepared(tuple(licences.TEMPLATES))
    rows = licences.scan_chunk(next(licences.chunks(licences.pa.array(list(notices.values())))), known)
    found = [{s["label"] for s in row["spans"] if s["coverage"] >= licences.MIN_COVERAGE} for row in rows]
    assert found == [{label} for label in notices]


def test_chained_coverage_matches_plain_alignment():
    # Templates of different words, written into a text with words changed, left out and put in between.
    rng = random.Random(7)
    templates = tuple((f"t{k}", " ".join(f"t{k}w{i}" for i in range(rng.randint(8, 20)))) for k in range(12))
    known = licences.Templates(templates)
    for label, wording in templates:
        words = wording.split()
        gone = rng.randrange(4, len(words) - 3)
        text = " ".join(["x", *words[:gone], *["y"] * rng.randint(0, 2), *words[gone + 1 :], "z"])
        (row,) = licences.scan_chunk(next(licences.chunks(licences.pa.array([text]))), known)
        left, right = gone, len(words) - gone - 1
        matched = sum(n for n in (left, right) if n >= licences.MIN_RUN)
        assert sum(s["coverage"] for s in row["spans"]) * len(words) == pytest.approx(matched)
        assert {s["label"] for s in row["spans"]} == {label}


def test_empty_table(spark):
    assert licences.scan(spark.createDataFrame([], "doc_id long, text string")).count() == 0
