"""Collocations against a plain count of all phrases, on made-up texts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillroll.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, a int, n string"


def plain(rows, least, top, longest=5):
    said, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                said[lang].update(" ".join(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, counts in said.items():
        often = {p: a for p, a in counts.items() if a >= least and " " in p}
        covered = set()
        for phrase, a in often.items():
            words = phrase.split(" ")
            inner = {" ".join(words[i:j]) for i in range(len(words)) for j in range(i + 2, len(words) + 1)} - {phrase}
            covered |= {p for p in inner if a >= often[p]}
        ranked = []
        for phrase in often.keys() - covered:
            words, a = phrase.split(" "), often[phrase]
            cuts = []
            for k in range(1, len(words)):
                left, right = counts[" ".join(words[:k])], counts[" ".join(words[k:])]
                cuts.append((1000 * a * total[lang] // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            ranked.append((-score, -a, phrase.encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(4)
    words = ["Of", "the", "é", "a\x00b", "longer-than-eight-bytes", "longer-than-eight-bites", "x y", "Straße", "ß", "w"]
    marks = [" ", "  ", "\t", ", ", ".", "\r\n", " ; "]
    rows = []
    for i in range(300):
        text = "".join(str(random.choice(words)) + str(random.choice(marks, p=[0.7, 0.05, 0.05, 0.05, 0.05, 0.05, 0.05])) for _ in range(int(random.integers(1, 60))))
        rows.append((i, text, ["en", "fr", None, ""][i % 4], "p", 1, "n"))
    rows += [(1_000, "New York City hall " * 40, "en", "p", 1, "n")] * 2
    return [*rows, (None, None, None, None, None, None), (5, "", "xx", None, None, None), (6, " . ", "yy", None, None, None)]


@pytest.mark.parametrize("least, top", [(8, 50), (3, 100_000)])
def test_phrases_scores_and_ranks(spark, rows, least, top):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = collocations.mine_collocations(docs, least, top)
    assert sorted(tuple(r)[:8] for r in got.collect()) == plain(rows, least, top)


def test_colliding_fingerprints_do_not_mix_phrases(spark, rows, monkeypatch):
    """With all fingerprints of eight values only the texts tell phrases apart."""
    own = collocations.Runs.of
    monkeypatch.setattr(collocations.Runs, "of", lambda self, size: (lambda at, f: (at, f % np.uint64(8)))(*own(self, size)))
    runs = collocations.Runs([(r[1] or "").encode() for r in rows], [r[2] or "und" for r in rows])
    at, found = runs.of(2)
    _, first, group = np.unique(found, return_index=True, return_inverse=True)
    same = runs.equal(at, at[first][group], 2)
    text = [runs.text[runs.start[i] : runs.end[i + 1]] for i in at.tolist()]
    assert same.tolist() == [
        text[i] == text[first[g]] and runs.seed[at[i]] == runs.seed[at[first[g]]] for i, g in enumerate(group.tolist())
    ]


def test_no_documents(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
