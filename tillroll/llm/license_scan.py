"""Licence scan: matching statistics of whole texts against licence notices.

All notices go into one generalised suffix automaton over words. A text is
streamed through it once: after each word the automaton's state and match
length tell the longest run of words, ending there, that occurs anywhere in a
notice. Runs that cannot be extended are chained, in order, into spans of a
notice; a notice that is mostly covered gives its label.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm import words as W
from tillroll.llm.tables import id_and_text, record_batch, spark_schema

#: Phrases that give a label wherever their words stand consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Notices as they are put into works, by label.
NOTICES: dict[str, Sequence[str]] = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ),
    "mit": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    "mpl-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "cc-by": ("This work is licensed under a Creative Commons Attribution 4.0 International License",),
    "cc0": ("To the extent possible under law, the author has waived all copyright and related rights to this work",),
}

SPAN = pa.struct({"label": pa.string(), "start": pa.int32(), "end": pa.int32(), "coverage": pa.float64()})
RESULT = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_base": pa.int64(),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "base_labels": pa.string(),
        "labels": pa.string(),
        "score": pa.float64(),
        "spans": pa.list_(SPAN),
    }
)


class NoticeAutomaton:
    """Generalised suffix automaton of word sequences.

    ``step[s]`` maps a word to the next state, ``link[s]`` is the suffix link,
    ``size[s]`` the longest run of the state and ``ends[s]`` every place
    (sequence, index after its last word) where the state's runs end.
    """

    def __init__(self, sequences: Sequence[Sequence[bytes]]):
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.size = [-1], [0]
        self.sequences = sequences
        places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for number, sequence in enumerate(sequences):
            last = 0
            for at, word in enumerate(sequence, 1):
                last = self._append(last, word)
                places[last].append((number, at))
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.step]
        for state in sorted(places, key=self.size.__getitem__):
            above = state
            while above > 0:
                self.ends[above] += places[state]
                above = self.link[above]

    def _state(self, size: int, step: dict[bytes, int], link: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.size.append(size)
        return len(self.step) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """A copy of ``target`` for the runs that also end at ``state``'s."""
        copy = self._state(self.size[state] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def _append(self, last: int, word: bytes) -> int:
        known = self.step[last].get(word)
        if known is not None:
            return known if self.size[known] == self.size[last] + 1 else self._split(last, word, known)
        new, state = self._state(self.size[last] + 1, {}, 0), last
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.step[state][word]
            exact = self.size[target] == self.size[state] + 1
            self.link[new] = target if exact else self._split(state, word, target)
        return new

    def runs(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(state, length, index after the last word) wherever a word ends a run."""
        step, link, size = self.step, self.link, self.size
        state = length = 0
        for at, word in enumerate(words, 1):
            to = step[state].get(word)
            while to is None and state:
                state = link[state]
                length = size[state]
                to = step[state].get(word)
            if to is None:
                continue
            state = to
            length += 1
            yield state, length, at


def _chains(
    runs: list[tuple[int, int, int]], gap: int, size: int, coverage: float
) -> list[tuple[int, int, int]]:
    """All chains of (start in text, start in notice, length) that cover the
    share ``coverage`` of a notice of ``size`` words: both starts rise and the
    text has at most ``gap`` words between links. Returns first and last text
    position and words covered; of overlapping chains the fullest counts."""
    taken: list[tuple[int, int, int]] = []

    def free(first: int, last: int) -> bool:
        at = bisect_left(taken, (first,))
        return (at == len(taken) or taken[at][0] >= last) and (at == 0 or taken[at - 1][1] <= first)

    while True:
        best: list[tuple[int, int, int]] = []
        for k, (text_at, notice_at, length) in enumerate(runs):
            mine = (length, text_at, text_at + length)
            for (t, n, m), (covered, first, _) in zip(runs[max(0, k - 50) : k], best[max(0, k - 50) : k]):
                if t + m <= text_at <= t + m + gap and n + m <= notice_at and covered + length > mine[0]:
                    mine = (covered + length, first, text_at + length)
            best.append(mine)
        found = len(taken)
        for covered, first, last in sorted((c for c in best if c[0] / size >= coverage), reverse=True):
            if free(first, last):
                insort(taken, (first, last, covered))
        if len(taken) == found:
            return taken
        # A chain may have been hidden by a fuller one that began in a taken one.
        runs = [r for r in runs if free(r[0], r[0] + r[2])]


class LicenseScanner:
    def __init__(
        self, phrases: Mapping[str, str], notices: Mapping[str, Sequence[str]], least_run: int, coverage: float
    ):
        self.least_run, self.coverage = least_run, coverage
        self.labels = [*phrases.values(), *(label for label, texts in notices.items() for _ in texts)]
        texts = [*phrases, *(text for texts in notices.values() for text in texts)]
        self.automaton = NoticeAutomaton([W.words(t.encode(), W.ALNUM) for t in texts])
        self.phrase_count = len(phrases)
        self.phrase_ends = self._phrase_ends()

    def _phrase_ends(self) -> list[list[tuple[int, int]]]:
        """For each state, the (phrase, length) that end wherever its runs end:
        those of its own and those of the shorter runs up its suffix links."""
        automaton = self.automaton
        found: list[list[tuple[int, int]]] = [[] for _ in automaton.step]
        for number, phrase in enumerate(automaton.sequences[: self.phrase_count]):
            state = 0
            for word in phrase:
                state = automaton.step[state][word]
            found[state].append((number, len(phrase)))
        for state in sorted(range(1, len(found)), key=automaton.size.__getitem__):
            found[state] += found[automaton.link[state]]
        return found

    def scan(self, text: bytes) -> tuple:
        """The result columns after ``doc_id`` for one text."""
        words = W.words(text, W.ALNUM)
        base: list[tuple[int, int]] = []
        runs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        pending: tuple[int, int, int] | None = None

        def keep(run: tuple[int, int, int] | None) -> None:
            if run and run[1] >= self.least_run:
                state, length, end = run
                for number, at in self.automaton.ends[state]:
                    if number >= self.phrase_count and at >= length:
                        runs[number].append((end - length, at - length, length))

        for state, length, end in self.automaton.runs(words):
            for number, size in self.phrase_ends[state]:
                if size <= length:
                    base.append((end - size, number))
            if pending and (end != pending[2] + 1 or length != pending[1] + 1):
                keep(pending)
            pending = (state, length, end)
        keep(pending)

        spans = []
        for number, found in runs.items():
            size = len(self.automaton.sequences[number])
            for first, last, covered in _chains(found, 5, size, self.coverage):
                share = min(1.0, covered / size)
                spans.append({"label": self.labels[number], "start": first, "end": last, "coverage": share})
        base_labels = {self.labels[number] for _, number in base}
        return (
            len(words),
            len(base),
            min(base)[0] if base else None,
            max(base)[0] if base else None,
            ",".join(sorted(base_labels)),
            ",".join(sorted(base_labels | {s["label"] for s in spans})),
            1.0 if base else max((s["coverage"] for s in spans), default=0.0),
            sorted(spans, key=lambda s: (s["start"], s["label"])),
        )


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    least_run: int = 4,
    coverage: float = 0.7,
) -> DataFrame:
    """Licence phrases and notices of every document, one row for each input row.

    ``n_base`` counts the places of ``phrases``, ``first_word`` and
    ``last_word`` are their smallest and largest start (null without any),
    ``labels`` also has the notices of which runs of at least ``least_run``
    words cover the share ``coverage``; ``spans`` has every such place. A null or empty
    text has no words, no labels and score 0; a null ``doc_id`` stays null.
    """
    scanner = LicenseScanner(phrases, notices, least_run, coverage)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            rows = [scanner.scan(t) for t in W.texts_as_bytes(batch["text"])]
            yield record_batch(RESULT, [batch["doc_id"], *zip(*rows)])

    return id_and_text(docs).mapInArrow(scan, spark_schema(RESULT))
