"""The training-data operators against plain Python on small made-up tables,
with null, empty, repeated and very long texts, and columns that clash."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillroll.llm import (
    decontamination,
    fingerprints,
    license_scan,
    lm_scoring,
    ngram_join,
    packing,
    pii,
    repeated_text,
    toxicity,
)
from tillroll.llm.suffix_order import suffix_array
from tillroll.llm.token_counts import count_tokens

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score double, labels string, row long, label string"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def spaced(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", lower(text)) if w]


def make_texts():
    """Invented words; near copies, shared passages and invented contact data."""
    random = np.random.default_rng(3)
    words = ["".join(random.choice(list("abcdeéß"), 5)) for _ in range(400)]
    texts = [" ".join(random.choice(words, int(n))) for n in random.integers(5, 120, 40)]
    passage = " ".join(random.choice(words, 30))
    texts += [t + " changed end" for t in texts[:8]] + [f"{t}\n{passage}" for t in texts[8:16]]
    texts += [" ".join(random.choice(words, 9_000)), texts[0], texts[0]]
    texts += ["Licensed under CC BY 4.0, all rights reserved; the GNU General Public License", "Released under the MIT License."]
    texts += ["mail a.b@c-d.org.x@y.zz or +1 (555) 010-9999, card 4111 1111 1111 1111, host 10.0.0.256 10.0.0.25.7"]
    return texts + ["<|endoftext|> A<|ENDOFTEXT|>  two  spaces \t\n x\x1cy z İΣ ", "ha " * 60, " ", "", None], passage


@pytest.fixture(scope="module")
def rows():
    texts, _ = make_texts()
    return [(i, t, 0.5, "x", 1, "y") for i, t in enumerate(texts)] + [(None, texts[1], 0.5, "x", 1, "y")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_licence_phrases_and_notices(docs, empty, rows):
    got = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    for doc_id, text, *_ in rows[:-1]:
        words = WORD.findall(lower(text))
        places = [
            i
            for phrase in license_scan.PHRASES
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        assert (got[doc_id].n_words, got[doc_id].n_base) == (len(words), len(places))
        assert got[doc_id].first_word == min(places, default=None)
    labels = {r.labels for r in got.values()}
    assert {"cc-by,gpl,reserved", "mit", ""} == labels
    assert license_scan.scan_licenses(empty).count() == 0


def test_every_place_of_a_notice():
    scanner = license_scan.LicenseScanner({}, license_scan.NOTICES, 4, 0.7)
    notice = license_scan.NOTICES["mit"][2]
    size, damaged = len(WORD.findall(notice)), notice.replace("person", "body")
    for between in ("", " code" * 3, " code" * 500):
        text = between.join(f" {n} " for n in (notice, damaged, notice))
        step = size + len(between.split())
        spans = scanner.scan(text.encode())[-1]
        assert [(s["label"], s["start"], s["end"]) for s in spans] == [("mit", i * step, i * step + size) for i in range(3)]
    assert len(scanner.scan(f"{notice} ".encode() * 5_000)[-1]) == 5_000


def test_benchmark_leaks(spark, docs, empty, rows, monkeypatch):
    _, passage = make_texts()
    items = [(1, passage), (1, passage), (2, "ha " * 12), (3, "two spaces"), (4, ""), (5, None), (None, "ha")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items[:-1]:
        words = WORD.findall(lower(text))
        for i in range(len(words) - min(10, len(words)) + 1 if words else 0):
            windows[tuple(words[i : i + 10])].add(str(item))
    whole = {r.doc_id: r for r in decontamination.find_leaks(docs, benchmark).collect()}
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 1)
    blocks = {r.doc_id: r for r in decontamination.find_leaks(docs, benchmark).collect()}
    leaking = 0
    for doc_id, text, *_ in rows[:-1]:
        words, hit, found = WORD.findall(lower(text)), set(), set()
        for window, ids in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= ids
        for got in (whole[doc_id], blocks[doc_id]):
            assert (got.n_words, got.n_hit, got.item_ids) == (len(words), len(hit), sorted(found))
        leaking += bool(hit)
    kept = decontamination.remove_leaked(docs, benchmark)
    assert leaking > 8 and kept.count() == len(rows) - leaking and kept.columns == docs.columns
    assert decontamination.find_leaks(docs, benchmark.limit(0)).where("contaminated").count() == 0
    assert decontamination.find_leaks(empty, benchmark).count() == 0


def test_token_counts_and_cache(spark, docs, empty, rows, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    want = Counter((i, len((t or "").encode()), len(plain.encode(t or "").ids)) for i, t, *_ in rows)
    cache = f"file://{tmp_path}/counts"
    for _ in range(2):
        got = count_tokens(docs, path, cache_dir=cache).collect()
        assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == want
    assert spark.read.parquet(cache).count() == len({t or "" for _, t, *_ in rows})
    assert count_tokens(empty, path).count() == 0


def test_packing(docs, empty, rows):
    from tokenizers import Tokenizer

    path, capacity = tokenizer("word_bpe_49k.json"), 256
    plain, want, total = Tokenizer.from_file(path), Counter(), 0
    for doc_id, text, *_ in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        total += len(ids)
        for piece, at in enumerate(range(0, len(ids), capacity)):
            part = ids[at : at + capacity]
            want[doc_id, piece, at, len(part), zlib.crc32(part.tobytes())] += 1
    got = packing.pack_documents(docs, path, capacity).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert len(sequences) <= math.ceil(total / capacity) + 1
    assert packing.pack_documents(empty, path).count() == 0


def test_packing_merges_groups(docs, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ITEMS", 7)
    got = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), 1024).collect()
    total = sum(r.length for r in got)
    assert len({r.sequence_id for r in got}) <= math.ceil(total / 1024) * 1.2


def test_fixed_patterns(docs, empty, rows):
    got = {r.doc_id: r for r in pii.find_personal_data(docs).collect()}
    text = next(t for _, t, *_ in rows if t and t.startswith("mail"))
    found = got[[t for _, t, *_ in rows].index(text)]
    spans = [(s.split(":")[0], text[slice(*map(int, s.split(":")[1:]))]) for s in found.spans.split(",")]
    assert spans[:4] == [
        ("email", "a.b@c-d.org.x"),
        ("ip", "10.0.0.25"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"),
    ]
    assert "4111" not in " ".join(r.text or "" for r in pii.mask_personal_data(docs).collect())
    assert pii.find_personal_data(empty).count() == 0


def test_short_announced_numbers(spark):
    """The numbers are made up; file names are ordinary words to compare with."""
    rest = [f" and {i} apples in {1990 + i % 30}, file{i} v{i}" for i in range(200)]
    texts = [(i, f"my pin: {1000 + i}{r}") for i, r in enumerate(rest)]
    masked = pii.mask_personal_data(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in masked} == {i: f"my pin: <identifier>{r}" for i, r in enumerate(rest)}


def test_long_runs_are_linear():
    assert pii.pattern_spans("a" * 300_000 + "1" * 300_000) == []


def test_fingerprints(docs, empty, rows):
    got = fingerprints.fingerprint_documents(docs).collect()
    order = sorted(rows[:-1], reverse=True, key=lambda r: r[0]) + rows[-1:]
    by_id = {r.doc_id: r for r in got}
    assert len(got) == len(rows)
    for (doc_id, text, *_), (_, after, *_) in zip(order, order[1:] + order[:1]):
        text, half = text or "", len(text or "") // 2
        edited = text[: len(text) - half] + (after or "")[:half]
        assert by_id[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert by_id[None].fingerprint == by_id[1].fingerprint
    assert fingerprints.fingerprint_documents(empty).count() == 0


@pytest.mark.parametrize("n, percent, task", [(3, 90, 10**6), (5, 80, 10**6), (2, 60, 300)])
def test_similarity_groups(docs, rows, monkeypatch, n, percent, task):
    monkeypatch.setattr(ngram_join.shingle_groups, "__defaults__", (task,))
    sets = []
    for _, text, *_ in rows:
        words = spaced(text)
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= percent * len(one | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicate_groups(docs, n, percent).collect()}
    assert got == {r[0]: (len(s), g if s else r[0]) for r, s, g in zip(rows, sets, group)}
    kept = ngram_join.drop_near_duplicates(docs.unionAll(docs), n, percent)
    wordless = sum(not s for s in sets)
    assert kept.count() == len({g for g, s in zip(group, sets) if s}) + 2 * wordless


def test_similarity_of_no_documents(empty):
    assert ngram_join.near_duplicate_groups(empty).count() == 0
    assert ngram_join.drop_near_duplicates(empty).count() == 0


@pytest.mark.parametrize("alphabet", ["a", "ab", "abc", "abcdefghijklmnop"])
def test_suffix_arrays(alphabet):
    random = np.random.default_rng(5)
    for size in range(60):
        data = "".join(random.choice(list(alphabet), size)).encode()
        assert suffix_array(data).tolist() == sorted(range(size), key=lambda i: data[i:])


@pytest.mark.parametrize("per_task", [20_000, 1])
def test_repeated_text(spark, docs, empty, rows, monkeypatch, per_task):
    monkeypatch.setattr(repeated_text, "TASK_CONTEXTS", per_task)
    # A passage between different texts, and twice in a document between equal ones.
    line = "a made-up passage of over fifty bytes that several documents have in common"
    around = "0123456789" * 9
    texts = [f"one {line} two", f"{around} {line} {around}\n{around} {line} {around}", line[5:], line[:49]]
    extra = [(1000 + i, t) for i, t in enumerate(texts)]
    rows = [r[:2] for r in rows] + extra
    docs = docs.select("doc_id", "text").unionAll(spark.createDataFrame(extra, "doc_id long, text string"))
    got = {r.doc_id: r for r in repeated_text.remove_repeats(docs).collect()}
    first = {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        order, data = 1 << 62 if doc_id is None else doc_id, (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first.setdefault(data[i : i + 50], order) < order:
                gone[i : i + 50] = b"\1" * 50
        assert bytes(got[doc_id].kept) == bytes(b for b, g in zip(data, gone) if not g)
    assert repeated_text.remove_repeats(empty).count() == 0


def test_sets_with_a_common_passage_are_compared_apart(monkeypatch):
    """Pairs of near copies that all hold one passage: each pair has its own tree."""
    pairs = [np.arange(1000 * k, 1000 * k + 80, dtype=np.uint64) for k in range(1, 31)]
    passage = np.arange(20, dtype=np.uint64)
    sets = [np.concatenate([passage, own[cut:]]) for cut in (0, 5) for own in pairs]
    compared, tree = [], ngram_join.PrefixTree
    monkeypatch.setattr(ngram_join, "PrefixTree", lambda sets, sizes: compared.append(len(sets)) or tree(sets, sizes))
    assert ngram_join.link_sets(sets, 80).tolist() == [*range(30), *range(30)]
    assert compared == [2] * 30


def test_language_model(docs, empty, rows):
    got = {r.doc_id: r for r in lm_scoring.score_documents(docs).collect()}

    def fold(i):
        return zlib.crc32(str("" if i is None else i).encode()) % 5

    tokens = {r[0]: [*spaced(r[1]), None] for r in rows}
    count = Counter(w for i, ws in tokens.items() if fold(i) != 1 for w in ws)
    total = sum(count.values())
    for doc_id, words in tokens.items():
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in words)
        assert (got[doc_id].n_tokens, got[doc_id].train_tokens) == (len(words), total)
        assert got[doc_id].base_score == pytest.approx(base)
        assert got[doc_id].score < 0
    assert lm_scoring.score_documents(empty).count() == 0


def test_language_model_learns_from_every_document(spark):
    """Each long document alone shows what follows its own made-up word."""
    folds = [zlib.crc32(str(i).encode()) % 5 for i in range(400)]
    taught, asked = ([i for i, f in enumerate(folds) if (f == 1) == held][:40] for held in (False, True))
    texts = [(i, f"a{k} b{k} " * 9_000) for k, i in enumerate(taught)] + [(i, f"a{k} b{k} " * 50) for k, i in enumerate(asked)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.score / r.n_tokens for r in lm_scoring.score_documents(docs).collect()}
    assert min(got[i] for i in asked) > -0.5


def test_documents_teach_as_often_in_a_large_corpus(spark, monkeypatch):
    """By how many words a corpus has in all, nothing is left out."""
    learnt, mean = [], lm_scoring._mean
    monkeypatch.setattr(lm_scoring, "_mean", lambda parts: learnt.append(mean(parts)) or learnt[-1])
    docs = spark.createDataFrame([(i, "a b c") for i in range(50)], "doc_id long, text string")
    end = np.array([0], np.uint64)
    for total in (200, 8_000_000):
        learnt.clear()
        lm_scoring.train(docs, lm_scoring.Vocabulary(end, np.array([50]), total, 4))
        assert sum(words for words, _ in learnt) == 2 * 200


def test_toxicity_of_unseen_documents(spark, empty):
    random = np.random.default_rng(1)
    words = ["".join(random.choice(list("abcdefgh"), 4)) for _ in range(300)]
    # "grukwort..." stands for a toxic word in this made-up language.
    texts = [random.choice(words, 80).tolist() for _ in range(300)]
    for i in range(0, 300, 3):
        for at in random.integers(0, 80, 4):
            texts[i][at] = "grukwort" + random.choice(words)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(300, None), (301, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(300, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels, held_out=0)
    held_out = toxicity.score_toxicity(docs.where((toxicity.fold() == 0) & (docs.doc_id < 300)), model).collect()
    right = [(r.score >= 0.5) == (r.doc_id % 3 == 0) for r in held_out]
    assert sum(right) >= 0.95 * len(right)
    assert toxicity.drop_toxic(docs.where("doc_id >= 300"), model).count() == 2
    assert toxicity.score_toxicity(empty, model).count() == 0


def test_longest_match_stays_within_one_item(spark):
    """A shorter item inside a match does not cut it, and neighbours do not join."""
    long = [f"l{i}" for i in range(20)]
    items = [("a", " ".join(long)), ("b", " ".join(long[4:8])), ("c", " ".join(f"c{i}" for i in range(10))), ("d", " ".join(f"d{i}" for i in range(10)))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    texts = [(1, " ".join(["x", *long, "y"])), (2, " ".join(f"{k}{i}" for k in "cd" for i in range(10))), (3, "nothing")]
    got = decontamination.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), benchmark)
    assert {r.doc_id: (r.longest_match, r.longest_at) for r in got.collect()} == {1: (20, 1), 2: (10, 0), 3: (0, None)}
