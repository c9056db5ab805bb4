"""Collocations: phrases whose words meet more often than their parts suggest.

Prefix polynomials over a text's bytes give the fingerprint of every run of
words. Fingerprints are counted first: of words and pairs, then of longer runs
whose pairs are all frequent. Only phrases whose fingerprint is frequent are
read out of the texts, each occurrence compared with the text that it stands
for, and counted anew by what they say, so no collision enters a count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import words as W
from tillroll.llm.tables import record_batch, saved, spark_schema

#: Words that a phrase has at most.
LONGEST = 5
#: Fingerprints counted together in a task before they are handed on.
COUNTED = 2_000_000
#: Bits of the filter of frequent fingerprints, 8 MB whatever their number. Where
#: it is full, more passes it; counts decide in the end.
FILTER_BITS = 1 << 26

#: Copies of a language's row, so that its phrases meet it in several tasks.
COPIES = 32

#: What parts a text into pieces becomes a full stop, blanks become spaces.
_PARTED = bytes(b + 32 if 65 <= b <= 90 else 46 if b in b".,;:!?\n\v\f\r" else b for b in range(256))

COUNTS = pa.schema({"fingerprint": pa.int64(), "rows": pa.int64()})
PHRASES = pa.schema({"lang": pa.string(), "phrase": pa.string(), "rows": pa.int64(), "doc_id": pa.int64()})


class Runs:
    """The words of some texts, and fingerprints of all runs of them."""

    def __init__(self, texts: list[bytes], langs: list[str]):
        parts = [b" ".join(t.translate(_PARTED).replace(b".", b" . ").split()) + b" . " for t in texts]
        #: Eight bytes more than needed, so that eight can be read at any place.
        self.text = b"".join(parts) + bytes(8)
        data = np.frombuffer(self.text, np.uint8)[:-8]
        edges = np.flatnonzero(np.diff(data != 32, prepend=False))
        self.start, self.end = edges[::2], edges[1::2]
        self.parting = data[self.start] == 46
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(W.BYTE_CODE[data] * W.powers(W.STEP, len(data)), out=self.sums[1:])
        self.inverse = W.powers(W.STEP_INVERSE, len(data))
        first = np.searchsorted(self.start, np.cumsum([0] + [len(p) for p in parts]))
        self.doc = np.repeat(np.arange(len(texts)), np.diff(first))
        seeds = {lang: int.from_bytes(hashlib.sha256(lang.encode()).digest()[:8], "little") for lang in set(langs)}
        self.seed = np.array([seeds[lang] for lang in langs], np.uint64)[self.doc]

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, fingerprint) of every run of ``size`` words in a piece."""
        whole = np.ones(max(0, len(self.start) - size + 1), bool)
        for i in range(size):
            whole &= ~self.parting[i : i + len(whole)]
        at = np.flatnonzero(whole)
        start = self.start[at]
        value = (self.sums[self.end[at + size - 1]] - self.sums[start]) * self.inverse[start]
        return at, W.mix(value ^ self.seed[at])

    def equal(self, a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
        """Whether the runs from word a and from word b on read the same."""
        from_a, from_b, length = self.start[a], self.start[b], self.end[a + size - 1] - self.start[a]
        same = (length == self.end[b + size - 1] - from_b) & (self.seed[a] == self.seed[b])
        same[same] = W.same_text(self.text, from_a[same], from_b[same], length[same])
        return same


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Runs]]:
    for batch in W.slices(batches, size=1 << 20):
        yield batch, Runs(W.texts_as_bytes(batch["text"]), batch["lang"].to_pylist())


def _frequent(docs: DataFrame, least: int, sizes: range, known=None) -> DataFrame:
    """Fingerprints that at least ``least`` runs of ``sizes`` words have. With a
    filter of frequent pairs, only runs of such pairs are counted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for _, runs in _runs(batches):
            if known is not None:
                at, pairs = runs.of(2)
                frequent = np.zeros(len(runs.start), bool)
                frequent[at] = _passes(known.value, pairs)
            for size in sizes:
                at, found = runs.of(size)
                if known is not None:
                    for i in range(size - 1):
                        among = frequent[at + i]
                        at, found = at[among], found[among]
                waiting.append(found)
                held += len(found)
            if held >= COUNTED:
                yield _counted(waiting)
                waiting, held = [], 0
        if waiting:
            yield _counted(waiting)

    rows = docs.mapInArrow(count, spark_schema(COUNTS)).groupBy("fingerprint").agg(F.sum("rows").alias("rows"))
    return rows.where(F.col("rows") >= least).select("fingerprint")


def _counted(found: list[np.ndarray]) -> pa.RecordBatch:
    values, rows = np.unique(np.concatenate(found), return_counts=True)
    return record_batch(COUNTS, [values.view(np.int64), rows])


def _filter(fingerprints: DataFrame) -> np.ndarray:
    """A bit for every fingerprint, in 64-bit words; at most ``FILTER_BITS``."""
    bit = F.col("fingerprint").bitwiseAND(F.lit(FILTER_BITS - 1))
    words = (
        fingerprints.select(F.shiftright(bit, 6).alias("word"), F.expr("shiftleft(1L, cast(fingerprint & 63 as int))").alias("bits"))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out.view(np.uint64)


def _passes(bits: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    word = bits[(fingerprints & np.uint64(FILTER_BITS - 1)) >> np.uint64(6)]
    return (word >> (fingerprints & np.uint64(63))) & np.uint64(1) == 1


def frequent_phrases(docs: DataFrame, least: int, longest: int = LONGEST) -> DataFrame:
    """(lang, phrase, a, doc_id): every phrase of up to ``longest`` words that is
    said at least ``least`` times in its language, how often, and the smallest
    doc_id of a document among those that a task names for it. The empty phrase
    has the number of all words."""
    docs = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string")
    )
    context = docs.sparkSession.sparkContext
    short = saved(_frequent(docs, least, range(1, 3)), "frequent")
    pairs = context.broadcast(_filter(short))
    every = short.unionAll(_frequent(docs, least, range(3, longest + 1), pairs))
    known = context.broadcast(_filter(every))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, runs in _runs(batches):
            langs, ids = batch["lang"].to_pylist(), batch["doc_id"].to_pylist()
            out = []
            words = np.bincount(runs.doc[~runs.parting], minlength=len(langs)).tolist()
            out += [(lang, "", count, None) for lang, count in zip(langs, words) if count]
            for size in range(1, longest + 1):
                at, found = runs.of(size)
                passing = _passes(known.value, found)
                at, found = at[passing], found[passing]
                while len(at):
                    _, first, group = np.unique(found, return_index=True, return_inverse=True)
                    same = runs.equal(at, at[first][group], size)
                    rows = np.bincount(group[same])
                    for word, count in zip(at[first].tolist(), rows.tolist()):
                        phrase = runs.text[runs.start[word] : runs.end[word + size - 1]].decode()
                        out.append((langs[runs.doc[word]], phrase, count, ids[runs.doc[word]]))
                    at, found = at[~same], found[~same]
            if out:
                yield record_batch(PHRASES, list(zip(*out)))

    said = docs.mapInArrow(read, spark_schema(PHRASES)).groupBy("lang", "phrase")
    return said.agg(F.sum("rows").alias("a"), F.min("doc_id").alias("doc_id")).where((F.col("a") >= least) | (F.col("phrase") == ""))


def _exact(name: str) -> Column:
    return F.col(name).cast("decimal(17,0)")


def mine_collocations(docs: DataFrame, least: int = 100, top: int = 2_000, longest: int = LONGEST) -> DataFrame:
    """The ``top`` phrases of two words and more in each language, by score.

    A phrase cut in two scores 1000 times its count by what the counts of both
    parts suggest, rounded down; the cut with the lowest score counts. A phrase
    inside a longer one that is said as often is left out. A null text has no
    words, a null language is "und"; repeated rows count each time."""
    phrases = saved(frequent_phrases(docs, least, longest), "phrases")
    said = phrases.where("phrase <> ''").withColumn("size", F.size(F.split("phrase", " ")))
    whole = phrases.where("phrase = ''").select("lang", F.col("a").alias("n"), F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("copy"))
    candidates = said.where("size > 1")

    inside = (
        candidates.where("size > 2")
        .select("lang", F.col("a").alias("longer"), "size", F.split("phrase", " ").alias("words"), F.explode(F.expr("sequence(1, size - 1)")).alias("at"))
        .select("lang", "longer", "words", "size", "at", F.explode(F.expr("sequence(2, size - 1)")).alias("length"))
        .where("at + length <= size + 1")
        .groupBy("lang", F.array_join(F.slice("words", F.col("at"), F.col("length")), " ").alias("phrase"))
        .agg(F.max("longer").alias("longer"))
    )
    parts = said.select("lang", F.col("phrase").alias("part"), F.col("a").alias("said"))
    score = F.expr("(cast(1000 as decimal(4,0)) * a17 * n17) div (l17 * r17)").alias("score")
    scored = (
        candidates.select("lang", "phrase", "a", "doc_id", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
        .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
        .withColumn("rest", F.expr("substring_index(phrase, ' ', k - size)"))
        .join(parts.select("lang", F.col("part").alias("first"), F.col("said").alias("l")), ["lang", "first"])
        .join(parts.select("lang", F.col("part").alias("rest"), F.col("said").alias("r")), ["lang", "rest"])
        .withColumn("copy", F.pmod(F.xxhash64("phrase"), F.lit(COPIES)).cast("int"))
        .join(whole, ["lang", "copy"])
        .withColumns({f"{c}17": _exact(c) for c in "anlr"})
        .select("lang", "phrase", "a", "n", "doc_id", F.struct(score, "k", "l", "r").alias("cut"))
        .groupBy("lang", "phrase", "a", "n", "doc_id")
        .agg(F.min("cut").alias("cut"))
    )
    kept = scored.join(inside, ["lang", "phrase"], "left").where("longer is null or longer < a")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return (
        kept.withColumn("rank", rank)
        .where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score", F.col("doc_id").alias("example_doc_id"))
    )
