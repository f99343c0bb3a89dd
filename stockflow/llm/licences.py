"""Licence statements in texts, also incomplete or edited ones.

The words of all licence templates form one generalised suffix automaton.  A
text streamed through it yields, at every word, the longest run of words that
also stands in some template.  Long runs that follow each other in a template
are chained into one span, which tells how much of the template the text
covers; a template covered well enough labels the text.  Licences share most of
their wording, so of spans that overlap only the closest template counts: the one
with the fewest words left out or put in between.

Only runs of at least MIN_RUN template words can hold such a match, so all other
words are passed over without entering the automaton.

Defined cases: a null text counts as empty; a text without words has no places
and no labels; repeated rows are scanned alike; other columns are ignored; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.batches import bound_batches
from stockflow.llm.spans import Chunk, Spans, byte_set, chunks
from stockflow.sources.tables import read_table

# Phrases that label a text wherever their words stand together.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Creative Commons licences: code, name, and what follows the version number.
CC_LICENCES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CC_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}

# Label and wording of common licences: the notices put into works, and passages that only one licence has.
NOTICES = [
    ("agpl-3.0", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("bsd-3-clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsl-1.0", "to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("cc0-1.0", "has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law"),
    ("cc0-1.0", "CC0 1.0 Universal"),
    ("cddl-1.0", "The contents of this file are subject to the terms of the Common Development and Distribution License"),
    ("epl-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("epl-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("epl-2.0", "made available under the terms of the Eclipse Public License v. 2.0"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("gpl-2.0", "GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or"),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2"),
    ("gpl-3.0", "GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("zlib", "In no event will the authors be held liable for any damages arising from the use of this software"),
]


def cc_notices() -> list[tuple[str, str]]:
    """Short and long notice of every Creative Commons licence and version."""
    out = []
    for code, name in CC_LICENCES.items():
        for version, port in CC_VERSIONS.items():
            label = f"cc-{code.lower()}-{version}"
            out.append((label, f"CC {code} {version}"))
            out.append((label, f"licensed under a Creative Commons {name} {version} {port} License"))
    return out


TEMPLATES = NOTICES + cc_notices()
MIN_RUN = 4
MAX_GAP = 3
MIN_COVERAGE = 0.8

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_SEPARATOR = byte_set(bytes(i for i in range(128) if not chr(i).isalnum()))


def _words(chunk: Chunk) -> tuple[Spans, np.ndarray]:
    words = chunk.cut(_SEPARATOR)
    return words, chunk.hashes(words, lower=True)


def _hashes(text: str) -> np.ndarray:
    return _words(next(chunks(pa.array([text]))))[1]


class SuffixAutomaton:
    """All runs of words of several sequences, each state with the places where its runs end."""

    def __init__(self, sequences: list[list[int]]):
        self.next, self.link, self.length, self.ends = [{}], [-1], [0], [set()]
        for k, sequence in enumerate(sequences):
            last = 0
            for i, word in enumerate(sequence):
                last = self._extend(last, word)
                self.ends[last].add((k, i))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The target of ``word`` from ``state`` as a state of exactly one word more."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state != -1 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last != -1:
            self.link[new] = self._split(last, word)
        return new

    def longest_runs(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """End, length and state of every run that cannot be extended to the right."""
        state, length = 0, 0
        for i, word in enumerate(words):
            if word not in self.next[state]:
                if length:
                    yield i, length, state
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
        if length:
            yield len(words), length, state


class Templates:
    """Licence templates prepared for scanning."""

    def __init__(self, templates: tuple[tuple[str, str], ...]):
        self.labels = [label for label, _ in templates]
        hashed = [_hashes(text) for _, text in templates]
        self.sizes = [len(h) for h in hashed]
        self.vocabulary = np.unique(np.concatenate(hashed))
        self.automaton = SuffixAutomaton([np.searchsorted(self.vocabulary, h).tolist() for h in hashed])

    def spans(self, words: list[int], first: int) -> list[tuple[int, int, int, int]]:
        """Template, start, end and number of template words covered, for matches in a run of known words."""
        found = []
        for end, length, state in self.automaton.longest_runs(words):
            if length >= MIN_RUN:
                found += [(k, first + end - length, first + end, length, at) for k, at in self.automaton.ends[state]]
        return found

    def chain(self, matches: list[tuple[int, int, int, int, int]]) -> list[tuple[int, int, int, float]]:
        """Matches joined where they follow each other in text and template: template, start, end, coverage."""
        out, chained = [], {}
        for k, start, end, length, at in sorted(matches, key=lambda m: (m[0], m[1], m[4])):
            before = chained.get(k)
            if before and start - before[1] <= MAX_GAP and before[3] < at - length + 1 <= before[3] + 1 + MAX_GAP and start >= before[1]:
                chained[k] = (before[0], end, before[2] + length, at)
            else:
                if before:
                    out.append((k, *before[:3]))
                chained[k] = (start, end, length, at)
        return self.closest(out + [(k, a, b, n) for k, (a, b, n, _) in chained.items()])

    def closest(self, spans: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, float]]:
        """Of overlapping spans (template, start, end, words matched) the one most alike its template."""

        def likeness(span: tuple[int, int, int, int]) -> tuple[float, int]:
            k, start, end, n = span
            return n / (self.sizes[k] + end - start - n), n

        kept: list[tuple[int, int, int, int]] = []
        for span in sorted(spans, key=lambda s: (s[1], s[2])):
            if not kept or span[1] >= kept[-1][2]:
                kept.append(span)
            elif likeness(span) > likeness(kept[-1]):
                kept[-1] = span
        return [(k, start, end, n / self.sizes[k]) for k, start, end, n in kept]


@cache
def prepared(templates: tuple[tuple[str, str], ...]) -> Templates:
    """Templates ready for scanning; one set per process."""
    return Templates(templates)


def scan_chunk(chunk: Chunk, templates: Templates) -> list[dict]:
    """Word count, phrase places and template spans of each document."""
    words, hashes = _words(chunk)
    n_words = np.bincount(words.doc, minlength=len(chunk))
    begins = np.cumsum(n_words) - n_words
    out = [{"n_words": int(n), "places": [], "spans": []} for n in n_words]
    for phrase, label in PHRASES.items():
        parts = _hashes(phrase)
        last = len(hashes) - len(parts) + 1
        if last > 0:
            here = words.doc[:last] == words.doc[len(parts) - 1 :]
            for k, part in enumerate(parts):
                here &= hashes[k : k + last] == part
            for i in np.flatnonzero(here).tolist():
                doc = int(words.doc[i])
                out[doc]["places"].append({"label": label, "start": i - int(begins[doc])})
    at = np.minimum(np.searchsorted(templates.vocabulary, hashes), len(templates.vocabulary) - 1)
    known = templates.vocabulary[at] == hashes
    new = np.ones(len(known) + 1, bool)
    new[1:-1] = (known[1:] != known[:-1]) | (words.doc[1:] != words.doc[:-1])
    edges = np.flatnonzero(new)
    long = np.flatnonzero(np.diff(edges) >= MIN_RUN)
    matches: dict[int, list] = {}
    for a, b in zip(edges[long].tolist(), edges[long + 1].tolist(), strict=True):
        if known[a] and (found := templates.spans(at[a:b].tolist(), a - int(begins[words.doc[a]]))):
            matches.setdefault(int(words.doc[a]), []).extend(found)
    for doc, found in matches.items():
        out[doc]["spans"] = [
            {"label": templates.labels[k], "start": a, "end": b, "coverage": c} for k, a, b, c in templates.chain(found)
        ]
    return out


_PLACES = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))
_SPANS = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("coverage", pa.float64())]))


def scan(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """key, n_words, places (label, start) of phrases and spans (label, start, end, coverage) of templates, in words."""
    wanted = tuple(templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = prepared(wanted)
        for batch in batches:
            rows = [row for chunk in chunks(batch.column(1)) for row in scan_chunk(chunk, known)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([r["n_words"] for r in rows], pa.int64()),
                    pa.array([r["places"] for r in rows], _PLACES),
                    pa.array([r["spans"] for r in rows], _SPANS),
                ],
                names=["key", "n_words", "places", "spans"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("key"), F.col(text_column).cast("string").alias("text"))
    places, spans = "array<struct<label:string,start:bigint>>", "array<struct<label:string,start:bigint,end:bigint,coverage:double>>"
    return rows.mapInArrow(run, f"key {kind}, n_words bigint, places {places}, spans {spans}")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    bound_batches(spark)
    found = scan(read_table(spark, tables_dir, "documents"))
    good = F.filter("spans", lambda s: s["coverage"] >= MIN_COVERAGE)["label"]
    base = F.col("places")["label"]
    start = F.col("places")["start"]
    return found.select(
        F.col("key").alias("doc_id"),
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(start).alias("first_word"),
        F.array_max(start).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, good)), ",").alias("labels"),
        F.coalesce(F.array_max(F.col("spans")["coverage"]), F.lit(0.0)).alias("score"),
    )
