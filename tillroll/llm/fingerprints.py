"""Document fingerprints by consistent weighted sampling.

A document is a set of words weighted by 1 + ln(count). For each of the
signature's places every word draws, from its own hash, two gamma variables and
a uniform one, which give its weight a score; the place keeps the lowest. Two
documents keep the same with a probability equal to their generalised Jaccard
similarity: the sum of smaller weights over the sum of larger ones.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import words as W
from tillroll.llm.tables import id_and_text, record_batch, saved, spark_schema

PLACES = 64
_SEEDS = W.mix(np.arange(1, PLACES + 1, dtype=np.uint64))
_PART = np.uint64((1 << 21) - 1)

COMPARED = {
    "doc_id": pa.int64(),
    "n_chars": pa.int64(),
    "edited_sha256": pa.string(),
    "fingerprint": pa.string(),
    "edited_fingerprint": pa.string(),
    "near_edited": pa.float64(),
    "near_next": pa.float64(),
}
RESULT = pa.schema(COMPARED)
#: With the first and last text of each partition, whose neighbours lie in others.
ORDERED = pa.schema(COMPARED | {"part": pa.int32(), "edge": pa.string(), "text": pa.string()})


def _uniform(bits: np.ndarray) -> Iterator[np.ndarray]:
    """Three numbers between 0 and 1 from each 64-bit value."""
    for shift in (1, 22, 43):
        yield (((bits >> np.uint64(shift)) & _PART).astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-21)


def _draws(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word and place: ln(c) - r + r * b, r, and b, where c and r are
    gamma(2, 1) and b is uniform."""
    bits = W.mix(words[:, None] ^ _SEEDS)
    u1, u2, b = _uniform(bits)
    u3, u4, _ = _uniform(W.mix(bits + np.uint64(1)))
    r = -np.log(u1 * u2)
    return np.log(-np.log(u3 * u4)) - r + r * b, r, b


def signatures(texts: list[bytes]) -> np.ndarray:
    """A row of PLACES 16-bit samples for each text; without words, zeros."""
    hashes, at = W.word_hashes(texts, W.ALNUM)
    out = np.zeros((len(texts), PLACES), np.uint16)
    if not len(hashes):
        return out
    words, number = np.unique(hashes, return_inverse=True)
    text = np.repeat(np.arange(len(texts)), np.diff(at))
    pairs, count = np.unique(text * len(words) + number, return_counts=True)
    text, number = pairs // len(words), pairs % len(words)
    base, r, b = (np.concatenate(d) for d in zip(*(_draws(words[a : a + 4096]) for a in range(0, len(words), 4096))))
    weight = np.log1p(np.log(count)).astype(np.float32)
    starts = np.append(np.flatnonzero(np.diff(text, prepend=-1)), len(text))
    lowest = np.full((len(texts), PLACES), np.inf, np.float32)
    at_once = 16_384
    for a in range(0, len(text), at_once):
        own = slice(a, min(a + at_once, len(text)))
        score = base[number[own]]
        heavy = np.flatnonzero(count[own] > 1)
        n = number[own][heavy]
        score[heavy] -= r[n] * np.floor(weight[own][heavy, None] / r[n] + b[n])
        first = np.flatnonzero(np.diff(text[own], prepend=-1))
        which = text[own][first]
        lowest[which] = np.minimum(lowest[which], np.minimum.reduceat(score, first))
    some = text[starts[:-1]]
    # The lowest score names its word and weight step; 16 bits of it are kept.
    out[some] = W.mix(lowest[some].view(np.uint32).astype(np.uint64)) >> np.uint64(48)
    return out


def _compare(doc_ids: list, texts: list[str], following: list[str]) -> list[tuple]:
    """Result columns of documents, given the text that follows each. Each
    distinct text is sampled once: most are both a document and the next one."""
    edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, following)]
    number: dict[str, int] = {}
    which = [number.setdefault(t, len(number)) for t in [*texts, *edited, *following]]
    own, changed, after = np.split(signatures([t.encode() for t in number])[which], 3)
    spell = [base64.b64encode(s.astype("<u2").tobytes()).decode() for s in np.concatenate([own, changed])]
    near_edited, near_next = (own == changed).mean(1), (own == after).mean(1)
    digests = [hashlib.sha256(e.encode()).hexdigest() for e in edited]
    return [doc_ids, [len(t) for t in texts], digests, spell[: len(texts)], spell[len(texts) :], near_edited, near_next]


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document with the next of its partition; the partition's first and
    last text are passed on."""
    part, last = TaskContext.get().partitionId(), None
    for batch in W.slices(batches):
        ids, texts = batch["doc_id"].to_pylist(), [t or "" for t in batch["text"].to_pylist()]
        if last is None:
            yield _edge(part, "first", ids[0], texts[0])
        else:
            ids, texts = [last[0], *ids], [last[1], *texts]
        last = ids[-1], texts[-1]
        if len(ids) > 1:
            columns, none = _compare(ids[:-1], texts[:-1], texts[1:]), [None] * (len(ids) - 1)
            yield record_batch(ORDERED, [*columns, [part] * len(none), none, none])
    if last:
        yield _edge(part, "last", *last)


def _edge(part: int, edge: str, doc_id: int | None, text: str) -> pa.RecordBatch:
    return record_batch(ORDERED, [[x] for x in (doc_id, *[None] * 6, part, edge, text)])


def _compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield record_batch(RESULT, _compare(*(c.to_pylist() for c in batch.columns)))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of its edited text, one row for each
    input row.

    The edited text ends in the start of the next document by falling doc_id
    instead of its own second half; after the last document comes the first.
    Null ids come last, equal ids by a hash of the text. ``near_edited`` and
    ``near_next`` estimate the similarity with the edited text and with the next
    document. Texts without words have equal fingerprints.
    """
    order = [F.desc_nulls_last("doc_id"), F.asc("tie")]
    rows = id_and_text(docs).withColumn("tie", F.xxhash64("text"))
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("tie")
    compared = saved(ordered.mapInArrow(_compare_neighbours, spark_schema(ORDERED)), "fingerprints")

    firsts = compared.where("edge = 'first'").select("part", F.col("text").alias("following"))
    lasts = compared.where("edge = 'last'").select("part", "doc_id", "text")
    by_part = Window.orderBy("part")  # one number for each partition
    after = F.coalesce(F.lead("part").over(by_part), F.min("part").over(Window.partitionBy()))
    parts = firsts.select("part").select("part", after.alias("next_part"))
    pairs = lasts.join(parts, "part").join(firsts.withColumnRenamed("part", "next_part"), "next_part")
    joined = pairs.select("doc_id", "text", "following").mapInArrow(_compare_pairs, spark_schema(RESULT))
    return compared.where("edge is null").select(*RESULT.names).unionAll(joined)
