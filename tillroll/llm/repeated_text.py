"""Removes text that an earlier document already has, byte by byte.

1. Anchors. Every string of ``length`` bytes holds short pieces; the one with the
   smallest hash is its anchor, chosen by content alone, so equal strings in
   different documents have equal anchors. Where an anchor's surroundings are the
   same in an earlier document, all strings there are repeats.
2. Suffix arrays. Where they differ, as they do at the ends of a repeat, the
   strings are compared. Those around equal anchors that also agree in half of
   what is beside them meet in one task, whose suffix array brings equal strings
   together.
3. Surroundings that too many documents share for one task are compared string
   by string, by a grouping that Spark spreads over the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import words as W
from tillroll.llm.suffix_order import suffix_array
from tillroll.llm.tables import id_and_text, parts_of, record_batch, saved, spark_schema

#: Bytes of the pieces that anchors are.
PIECE = 16
#: Text hashed at a time: the arrays, eight bytes for each byte, stay in a cache.
SLICE_BYTES = 256 << 10
#: Contexts of one core that a task compares at most; it has about as many in all.
TASK_CONTEXTS = 20_000

ANCHORS = pa.schema({"doc": pa.int64(), "place": pa.int64(), "anchor": pa.int64(), "around": pa.int64()})
#: ``around`` holds the bytes from ``place`` on that strings are taken from.
CONTEXTS = pa.schema({"core": pa.int64(), "doc": pa.int64(), "tag": pa.int64(), "place": pa.int64(), "around": pa.binary()})
#: Bytes from ``low`` to ``high`` of a text that go.
SPANS = pa.schema({"doc": pa.int64(), "tag": pa.int64(), "low": pa.int64(), "high": pa.int64()})
RESULT = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "n_removed": pa.int64(),
        "n_spans": pa.int64(),
        "kept_sha256": pa.string(),
        "kept": pa.binary(),
    }
)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each run of ``width`` values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


class _Bytes:
    """Texts end to end, with hashes of any of their parts."""

    def __init__(self, texts: list[bytes]):
        self.joined = b"".join(texts)
        data = np.frombuffer(self.joined, np.uint8)
        sizes = np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(W.BYTE_CODE[data] * W.powers(W.STEP, len(data)), out=self.sums[1:])
        self.inverse = W.powers(W.STEP_INVERSE, len(data) + 1)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return W.mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def lowest(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all pieces, and for each string the lowest of its own;
        0 where a string would not lie inside one text."""
        sums = self.sums[PIECE:] - self.sums[:-PIECE]
        pieces = W.mix(sums * self.inverse[: len(sums)]) | np.uint64(1)
        lowest = _sliding(pieces, length - PIECE + 1, np.minimum)
        for start, end in zip(self.starts.tolist(), self.ends.tolist()):
            lowest[max(start, end - length + 1) : end] = 0
        return pieces, lowest

    def anchors(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, place and hash of the anchors of all strings."""
        if len(self.joined) < length:
            return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),)
        pieces, lowest = self.lowest(length)
        edge = np.zeros(length - PIECE, np.uint64)
        chosen = _sliding(np.concatenate([edge, lowest, edge]), length - PIECE + 1, np.maximum) == pieces
        at = np.flatnonzero(chosen)
        return np.searchsorted(self.ends, at, side="right"), at, pieces[at]

    def strings_of(self, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First and last start of the strings whose anchors are at ``at``."""
        pieces, lowest = self.lowest(length)
        reach = length - PIECE
        edge = np.zeros(reach, np.uint64)
        near = np.lib.stride_tricks.sliding_window_view(np.concatenate([edge, lowest, edge]), reach + 1)
        own = near[at] == pieces[at][:, None]
        return at - reach + own.argmax(axis=1), at - own[:, ::-1].argmax(axis=1)


def _surroundings(at: np.ndarray, start: np.ndarray, end: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """From the first to the last byte of the strings that hold an anchor."""
    return np.maximum(start, at - (length - PIECE)), np.minimum(end, at + length)


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Every document without the bytes that lie in a ``length``-byte string
    which also starts in a document with a smaller doc_id; one row for each
    input row, with the UTF-8 bytes that stay in ``kept``.

    Strings are judged on the input. A null or empty text has no bytes. Rows
    with one doc_id do not count as repeats of each other; rows without one
    come after all others.
    """
    order = F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc")
    # Tells rows with one doc_id apart; it shares a number with the place.
    tag = F.pmod(F.xxhash64("text"), F.lit(1 << 30)).alias("tag")
    rows = id_and_text(docs).select("doc_id", order, tag, "text")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, size=SLICE_BYTES):
            data = _Bytes(W.texts_as_bytes(batch["text"]))
            text, at, anchor = data.anchors(length)
            doc, tag = (batch[c].to_numpy()[text] for c in ("doc", "tag"))
            low, high = _surroundings(at, data.starts[text], data.ends[text], length)
            around = data.hashes(low, high) + W.mix(((at - low) << 32 | (high - at)).astype(np.uint64))
            place = tag << 32 | (at - data.starts[text])
            yield record_batch(ANCHORS, [doc, place, anchor.astype(np.int64), around.astype(np.int64)])

    same_anchor, same_around = Window.partitionBy("anchor"), Window.partitionBy("anchor", "around")
    found = (
        rows.mapInArrow(find, spark_schema(ANCHORS))
        .repartition("anchor")  # serves both windows
        .withColumn("first", F.min("doc").over(same_around))
        .withColumns({"least": F.min("doc").over(same_anchor), "most": F.max("doc").over(same_anchor)})
        .withColumns({"one": F.min("around").over(same_anchor), "other": F.max("around").over(same_anchor)})
        .where("least < most")
    )
    # Of equal surroundings those of the earliest document stand for all.
    repeated = F.col("first") < F.col("doc")
    marks = found.where(repeated | (F.col("one") < F.col("other")))
    marks = saved(marks.select("doc", *_tag_and_place(), repeated.alias("repeated")), "anchors")

    def cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, size=SLICE_BYTES):
            data = _Bytes(W.texts_as_bytes(batch["text"]))
            text = np.repeat(np.arange(batch.num_rows), batch["places"].value_lengths().to_numpy())
            at = data.starts[text] + batch["places"].flatten().to_numpy()
            for core, first, end, which in _contexts(data, at, length):
                own = text[which]
                around = [data.joined[a:b] for a, b in zip(first.tolist(), end.tolist())]
                doc, tag = (batch[c].to_numpy()[own] for c in ("doc", "tag"))
                yield record_batch(CONTEXTS, [core, doc, tag, first - data.starts[own], around])

    places = marks.where("not repeated").groupBy("doc", "tag").agg(F.collect_list("place").alias("places"))
    contexts = saved(rows.join(places, ["doc", "tag"]).mapInArrow(cores, spark_schema(CONTEXTS)), "contexts")
    low, high = F.greatest(F.col("place") - (length - PIECE), F.lit(0)), F.col("place") + length
    spans = marks.where("repeated").select("doc", "tag", low.alias("low"), high.alias("high"))
    spans = spans.unionAll(_repeats(contexts, length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, size=SLICE_BYTES):
            texts = W.texts_as_bytes(batch["text"])
            out = [_without(t, np.array(s or [], np.int64)) for t, s in zip(texts, batch["spans"].to_pylist())]
            yield record_batch(RESULT, [batch["doc_id"], *zip(*out)])

    packed = F.collect_list(F.shiftleft("low", 32) + F.col("high")).alias("spans")
    return rows.join(spans.groupBy("doc", "tag").agg(packed), ["doc", "tag"], "left").mapInArrow(cut, spark_schema(RESULT))


def _tag_and_place() -> tuple:
    return F.shiftright("place", 32).alias("tag"), F.col("place").bitwiseAND(F.lit((1 << 32) - 1)).alias("place")


def _contexts(data: _Bytes, at: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(hash of the core, start, end, index in ``at``) of the strings that have
    their anchors at ``at``.

    A string has half of its other bytes or more before the anchor, or after it.
    Either way it holds a core, the anchor with so many bytes on that side, and
    equal strings have equal cores."""
    half = (length - PIECE + 1) // 2
    first, last = data.strings_of(at, length)
    before = first, np.minimum(last, at - half), at - half, at + PIECE
    after = np.maximum(first, at - half + 1), last, at, at + PIECE + half
    for side, (first, last, low, high) in enumerate((before, after)):
        some = np.flatnonzero(first <= last)
        core = W.mix(data.hashes(low[some], high[some]) + np.uint64(side))
        yield core.astype(np.int64), first[some], last[some] + length, some


def _repeats(contexts: DataFrame, length: int) -> DataFrame:
    """SPANS of the strings in contexts that an earlier document has too."""
    cores = contexts.groupBy("core").count().where(F.col("count") > TASK_CONTEXTS)
    common = saved(cores.select("core"), "common-cores")
    some_common = common.limit(1).count() > 0
    tasks = F.pmod("core", F.lit(parts_of(contexts.count(), TASK_CONTEXTS))).alias("task")

    def compare(task: pa.Table) -> pa.Table:
        return _repeats_of_task(task, length)

    few = contexts.join(common, "core", "left_anti") if some_common else contexts
    few = few.groupBy(tasks).applyInArrow(compare, spark_schema(SPANS))
    if not some_common:
        return few
    strings = contexts.join(common, "core", "left_semi").select(
        "doc", "tag", "place", "around", F.explode(F.expr(f"sequence(0, length(around) - {length})")).alias("start")
    )
    string = F.expr(f"substring(around, start + 1, {length})").alias("string")
    strings = strings.select("doc", "tag", (F.col("place") + F.col("start")).alias("low"), string)
    least = strings.groupBy("string").agg(F.min("doc").alias("least"))
    many = strings.join(least, "string").where("least < doc")
    return few.unionAll(many.select("doc", "tag", "low", (F.col("low") + length).alias("high")))


def _shared_parts(task: pa.Table, length: int) -> tuple:
    """(doc, tag, place, distinct parts, part number) of the parts of contexts
    whose strings two documents have, going by the strings' hashes. What one
    document alone has need not be sorted, and cut so, the contexts on both
    sides of a repeat's end are mostly equal."""
    doc = task["doc"].to_numpy()
    coded = task["around"].combine_chunks().dictionary_encode()
    around, kind = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    least = np.full(len(around), np.iinfo(np.int64).max)
    most = np.full(len(around), np.iinfo(np.int64).min)
    np.minimum.at(least, kind, doc)
    np.maximum.at(most, kind, doc)
    data = _Bytes(around)
    many = data.ends - data.starts - length + 1
    owner = np.repeat(np.arange(len(around)), many)
    start = np.arange(len(owner)) + np.repeat(data.starts - (np.cumsum(many) - many), many)
    hashes = data.hashes(start, start + length)
    order = np.argsort(hashes)
    ranked = hashes[order]
    runs = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    several = np.minimum.reduceat(least[owner[order]], runs) < np.maximum.reduceat(most[owner[order]], runs)
    shared = np.empty(len(order), bool)
    shared[order] = np.repeat(several, np.diff(runs, append=len(order)))
    start, owner = start[shared], owner[shared]
    # Strings that start one after the other in a context are one part.
    opens = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
    closes = np.append(opens[1:], len(start))[: len(opens)] - 1
    low, high, owner = start[opens], start[closes] + length, owner[opens]
    parts = pa.array([data.joined[a:b] for a, b in zip(low.tolist(), high.tolist())], pa.binary()).dictionary_encode()
    # Every context has the parts of its kind.
    count = np.bincount(owner, minlength=len(around))
    row = np.repeat(np.arange(len(doc)), count[kind])
    first = np.cumsum(count) - count
    part = np.arange(len(row)) + np.repeat(first[kind] - (np.cumsum(count[kind]) - count[kind]), count[kind])
    place = task["place"].to_numpy()[row] + low[part] - data.starts[owner[part]]
    return doc[row], task["tag"].to_numpy()[row], place, parts.dictionary.to_pylist(), parts.indices.to_numpy()[part]


def _repeats_of_task(task: pa.Table, length: int) -> pa.Table:
    # Cores that only one document has say nothing.
    core, doc = task["core"].to_numpy(), task["doc"].to_numpy()
    order = np.lexsort((doc, core))
    runs = np.flatnonzero(np.diff(core[order], prepend=core[order[0]] ^ 1))
    ends = np.append(runs[1:], len(order))
    shared = doc[order[runs]] < doc[order[ends - 1]]
    task = task.take(pa.array(np.sort(order[np.repeat(shared, ends - runs)])))
    if not len(task):
        return SPANS.empty_table()
    doc, tag, place, around, kind = _shared_parts(task, length)
    if not len(doc):
        return SPANS.empty_table()
    earliest = np.full(len(around), np.iinfo(np.int64).max)
    np.minimum.at(earliest, kind, doc)
    # Strings of the distinct contexts, in the order of their suffixes.
    data = b"".join(around)
    sizes = np.array([len(a) for a in around])
    ends = np.cumsum(sizes)
    order = suffix_array(data)
    owner = np.searchsorted(ends, order, side="right")
    inside = order + length <= ends[owner]
    order, owner = order[inside], owner[inside]
    strings = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, np.uint8), length)
    new = np.ones(len(order), bool)
    for at in range(1, len(order), 1 << 16):
        to = min(at + (1 << 16), len(order))
        new[at:to] = (strings[order[at:to]] != strings[order[at - 1 : to - 1]]).any(axis=1)
    first = np.full(len(data), np.iinfo(np.int64).max)
    runs = np.flatnonzero(new)
    first[order] = np.repeat(np.minimum.reduceat(earliest[owner], runs), np.diff(runs, append=len(order)))
    # Every context, those that are equal too, against the first with the string.
    many = sizes[kind] - length + 1
    row = np.repeat(np.arange(len(doc)), many)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
    gone = first[(ends - sizes)[kind[row]] + offset] < doc[row]
    row, offset = row[gone], offset[gone]
    # Strings that start one after the other are one span.
    opens = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(offset, prepend=-2) != 1))
    closes = np.append(opens[1:], len(row))[: len(opens)] - 1
    own = row[opens]
    columns = [doc[own], tag[own], place[own] + offset[opens], place[own] + offset[closes] + length]
    return pa.table([pa.array(c, pa.int64()) for c in columns], schema=SPANS)


def _without(text: bytes, spans: np.ndarray) -> tuple:
    """Result columns of a text, given the spans that go (start and end packed)."""
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, spans >> 32, 1)
    np.add.at(change, np.minimum(spans & 0xFFFFFFFF, len(text)), -1)
    gone = np.cumsum(change[:-1]) > 0
    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
    edges = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
    return len(text), int(gone.sum()), edges, hashlib.sha256(kept).hexdigest(), kept
