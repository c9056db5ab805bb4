"""Personal data: fixed patterns, and identifiers found by weak supervision.

E-mail addresses, IP addresses, card and phone numbers follow from patterns.
Other words with digits are candidates for account numbers, keys and the like.
Three labelers vote on each candidate: its form, a list of words that announce
such data, and what stands around it. No candidate has a known label, so
expectation-maximisation estimates how reliable each labeler is from how they
agree over all documents; the resulting probabilities train the classifier that
decides.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import words as W
from tillroll.llm.tables import id_and_text, record_batch, spark_schema

KINDS = ("email", "ip", "card", "phone", "identifier")
_LOCAL = string.ascii_letters + string.digits + "._%+-"
_WORD = string.ascii_letters + string.digits + "_-"
# Possessive repeats and look-behinds keep long runs linear; the matches are
# those of the plain patterns.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9][A-Za-z0-9_-]*+")
_NOT_DIGIT = re.compile(r"[^0-9]+")

#: Words that announce a secret or an account.
ANNOUNCING = frozenset(
    "account api_key apikey iban id key passport password passwd pin secret ssn tax token user username".split()
)
#: Years, sizes and versions look like this.
_PLAIN_NUMBER = re.compile(r"[0-9]{1,8}|[0-9]+[a-z]{1,3}|v[0-9]+")

Span = tuple[int, int, int]

RESULT = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_email": pa.int64(),
        "n_ip": pa.int64(),
        "n_card": pa.int64(),
        "n_phone": pa.int64(),
        "base_sha256": pa.string(),
        "spans": pa.string(),
        "n_identifier": pa.int64(),
    }
)
VOTES = pa.schema({"votes": pa.int32(), "features": pa.int32(), "count": pa.int64()})


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ back to where its local part can start."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        match = _EMAIL.match(text, start) if start < at else None
        if match:
            yield match.span()
        done = match.end() if match else at + 1
        at = text.find("@", done)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _is_byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or 0) < 256


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of the fixed patterns, leftmost and without overlaps
    in each kind, in order of kind and place."""
    spans = [(0, *span) for span in _emails(text)]
    spans += [(1, *m.span()) for m in _IP.finditer(text) if all(_is_byte(p) for p in m[0].split("."))]
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 13:
            digits = _NOT_DIGIT.sub("", match[0])
            if 13 <= len(digits) <= 19 and _luhn(digits):
                spans.append((2, *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
            spans.append((3, *match.span()))
    return spans


def candidates(text: str, known: list[Span]) -> Iterator[tuple[int, int, int, int]]:
    """(start, end, votes, features) of every word with a digit that no fixed
    pattern covers; one under 6 characters only after an announcing word. Votes
    are base 3: 0 none, 1 against, 2 for."""
    covered = sorted((start, end) for _, start, end in known)
    done = next_span = 0
    for match in _DIGIT.finditer(text):
        start = done + len(text[done : match.start()].rstrip(_WORD))
        end = done = match.end()
        while next_span < len(covered) and covered[next_span][1] <= start:
            next_span += 1
        if next_span < len(covered) and covered[next_span][0] < end:
            continue
        word = text[start:end]
        before = re.findall(r"\w+", text[max(0, start - 24) : start].lower())[-2:]
        if len(word) < 6 and ANNOUNCING.isdisjoint(before):
            continue
        letters = sum(c.isalpha() for c in word)
        digits = len(word) - letters - word.count("-") - word.count("_")
        announced = not ANNOUNCING.isdisjoint(before)
        assigned = text[max(0, start - 3) : start].rstrip("\"' ")[-1:] in ("=", ":")
        mixed = letters > 0 and digits > 3
        form = 1 if _PLAIN_NUMBER.fullmatch(word) else 2 if len(word) >= 16 and mixed else 0
        listed = 2 if announced else 1 if before and len(word) < 12 else 0
        around = 2 if assigned else 1 if text[end : end + 1] in ("%", ".") else 0
        features = min(len(word) // 8, 7) | mixed << 3 | announced << 4 | assigned << 5 | (digits == len(word)) << 6
        yield start, end, form + 3 * listed + 9 * around, int(features)


def _expand(features: np.ndarray) -> np.ndarray:
    """Features as numbers: length, four marks and a constant."""
    marks = [(features >> bit) & 1 for bit in (3, 4, 5, 6)]
    return np.stack([(features & 7) / 7, *marks, np.ones(len(features))], 1)


#: Votes (none, against, for) of a labeler on ordinary words and on personal
#: data before any are seen: labelers are taken to be better than chance.
_SUPPOSED = np.array([[5.0, 4.0, 1.0], [3.0, 1.0, 6.0]])


def estimate_labels(votes: np.ndarray, count: np.ndarray, passes: int = 50) -> np.ndarray:
    """For each combination of three votes, the probability of personal data, by
    expectation-maximisation over labeler reliabilities."""
    each = np.stack([votes // 3**i % 3 for i in range(3)], 1)
    prior = 0.1
    table = np.array([_SUPPOSED / _SUPPOSED.sum(1, keepdims=True)] * 3)
    for _ in range(passes):
        joint = np.log([1 - prior, prior]) + sum(np.log(table[i][:, each[:, i]]).T for i in range(3))
        share = np.exp(joint - joint.max(1, keepdims=True))
        share /= share.sum(1, keepdims=True)
        weight = share * count[:, None]
        prior = float(np.clip((weight[:, 1].sum() + 1) / (count.sum() + 10), 1e-4, 0.5))
        for i in range(3):
            table[i] = _SUPPOSED + np.stack([weight[each[:, i] == vote].sum(0) for vote in range(3)], 1)
            table[i] /= table[i].sum(1, keepdims=True)
    return share[:, 1]


def fit_classifier(votes: np.ndarray, features: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Weights of a logistic classifier of features, by Newton steps on the
    estimated labels. Without candidates nothing is personal data."""
    if not len(count):
        return np.array([0, 0, 0, 0, 0, -10.0])
    label, x = estimate_labels(votes, count), _expand(features)
    scale, weights = count / count.sum(), np.zeros(x.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (scale * (chance - label)) + 1e-4 * weights
        curve = (x * (scale * chance * (1 - chance))[:, None]).T @ x + 1e-4 * np.eye(x.shape[1])
        weights -= np.linalg.solve(curve, slope)
    return weights


def fit_identifiers(docs: DataFrame) -> np.ndarray:
    """The identifier classifier for these documents. Tasks count the few
    thousand possible combinations of votes and features over all candidates."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in W.slices(batches):
            for text in filter(None, batch["text"].to_pylist()):
                found.update((v, f) for _, _, v, f in candidates(text, pattern_spans(text)))
        yield record_batch(VOTES, [[v for v, _ in found], [f for _, f in found], list(found.values())])

    counted = id_and_text(docs).select("text").mapInArrow(vote, spark_schema(VOTES))
    rows = counted.groupBy("votes", "features").agg(F.sum("count").alias("count")).toPandas()
    rows = rows.sort_values(["votes", "features"])
    return fit_classifier(*(rows[c].to_numpy(np.int64) for c in ("votes", "features", "count")))


def all_spans(text: str, classifier: np.ndarray) -> list[Span]:
    """Spans of the fixed patterns, then of identifiers."""
    spans = pattern_spans(text)
    found = list(candidates(text, spans))
    if found:
        chosen = _expand(np.array([f for *_, f in found])) @ classifier > 0
        spans += [(4, start, end) for (start, end, *_), good in zip(found, chosen) if good]
    return spans


def _named(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every document, one row for each input row.

    ``spans`` lists kind:start:end in code points, by kind and start;
    ``base_sha256`` is the digest of those of the fixed patterns. A null or
    empty text has none.
    """
    classifier = fit_identifiers(docs)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            rows = []
            for text in batch["text"].to_pylist():
                spans = all_spans(text or "", classifier)
                count = [sum(s[0] == kind for s in spans) for kind in range(5)]
                digest = hashlib.sha256(_named([s for s in spans if s[0] < 4]).encode()).hexdigest()
                rows.append((*count[:4], digest, _named(spans), count[4]))
            yield record_batch(RESULT, [batch["doc_id"], *zip(*rows)])

    return id_and_text(docs).mapInArrow(find, spark_schema(RESULT))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, each span in ``text`` replaced by
    its kind in angle brackets. Of overlapping spans the first counts."""
    classifier = fit_identifiers(docs)

    def masked(text: str | None) -> str | None:
        if not text:
            return text
        parts, done = [], 0
        for start, end, kind in sorted((s, e, k) for k, s, e in all_spans(text, classifier)):
            if end > done:
                parts += [text[done:start], f"<{KINDS[kind]}>"] if start >= done else []
                done = end
        return "".join([*parts, text[done:]])

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            at = batch.schema.get_field_index("text")
            texts = pa.array([masked(t) for t in batch["text"].to_pylist()], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(mask, docs.schema)
