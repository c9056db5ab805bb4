"""Benchmark decontamination by suffix arrays over the training documents.

Each slice of the documents is a shard: the suffixes of its texts, as word
sequences, are sorted, and every suffix of the benchmark texts is looked up by
binary search. A suffix can only match where enough benchmark words follow one
another, so only those training suffixes are sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import words as W
from tillroll.llm.tables import id_and_text, record_batch, saved, spark_schema

#: Words in a match that counts as a leak.
WINDOW = 10
#: Benchmark words held at a time; a larger benchmark is searched in blocks.
BLOCK_WORDS = 2_000_000

LONGEST = {"longest_match": pa.int32(), "longest_at": pa.int32(), "longest_item": pa.string()}
#: What is known of a document after some blocks of the benchmark.
STATE = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "hits": pa.binary(), "item_ids": pa.list_(pa.string()), **LONGEST}
)
RESULT = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "n_items": pa.int64(),
        "items_sha256": pa.string(),
        "contaminated": pa.bool_(),
        "item_ids": pa.list_(pa.string()),
        **LONGEST,
    }
)


class BenchmarkBlock:
    """Suffixes of benchmark texts, cut to ``window`` words, as sorted keys."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.window = window
        self.item_ids = np.array([i for i, _ in items], object)
        hashes, at = W.word_hashes([t for _, t in items], W.ALNUM)
        self.vocabulary = np.unique(hashes)
        words = np.append(np.searchsorted(self.vocabulary, hashes) + 1, np.zeros(window, np.int64))
        sizes = np.diff(at)
        item = np.repeat(np.arange(len(items)), sizes)
        length = np.minimum(sizes, window)[item]  # a shorter item is one window
        place = np.arange(len(hashes))
        starts = np.flatnonzero(place + length <= at[1:][item])
        self.shortest = int(length.min(initial=window))
        self.by_length = []
        for size in np.unique(length[starts]):
            own = starts[length[starts] == size]
            keys = _keys(words, own, int(size))
            order = np.argsort(keys, kind="stable")
            unique, first = np.unique(keys[order], return_index=True)
            self.by_length.append((int(size), unique, np.append(first, len(own)), own[order]))
        self.item = item


def _keys(words: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` words from each place as byte strings that sort as the
    word sequences do."""
    block = words[at[:, None] + np.arange(size)].astype(">u4")
    return np.ascontiguousarray(block).view(f"S{4 * size}").ravel()


def _known_ahead(known: np.ndarray) -> np.ndarray:
    """For each place, how many benchmark words follow one another from it."""
    place = np.arange(len(known))
    stop = np.where(known, len(known), place)
    return np.minimum.accumulate(stop[::-1])[::-1] - place


def search_shard(texts: list[bytes], block: BenchmarkBlock) -> Iterator[tuple[np.ndarray, set[str], tuple]]:
    """For each text: which of its words lie in a match, the items matched, and
    the longest verbatim match (words, place in the text, item)."""
    hashes, at = W.word_hashes(texts, W.ALNUM)
    words = np.searchsorted(block.vocabulary, hashes)
    words[words == len(block.vocabulary)] = 0
    known = block.vocabulary[words] == hashes if len(block.vocabulary) else np.zeros(len(hashes), bool)
    known = np.append(known, False)
    words = np.append(np.where(known[:-1], words + 1, 0), np.zeros(block.window, np.int64))
    text_end = np.repeat(at[1:], np.diff(at))  # a match may not run on into the next text
    ahead = np.minimum(_known_ahead(known)[:-1], text_end - np.arange(len(hashes)))

    hit = np.zeros(len(hashes) + 1, np.int64)
    found: list[tuple[int, int, np.ndarray]] = []
    suffixes = np.flatnonzero(ahead >= block.shortest)
    for size, keys, first, places in block.by_length:
        own = suffixes[ahead[suffixes] >= size]
        if not len(own):
            continue
        shard = _keys(words, own, size)
        order = np.argsort(shard, kind="stable")
        shard, own = shard[order], own[order]
        low, high = np.searchsorted(shard, keys, "left"), np.searchsorted(shard, keys, "right")
        for k in np.flatnonzero(high > low):
            starts = own[low[k] : high[k]]
            np.add.at(hit, starts, 1)
            np.add.at(hit, starts + size, -1)
            found += [(int(s), size, places[first[k] : first[k + 1]]) for s in starts]
    covered = np.cumsum(hit[:-1]) > 0
    found.sort(key=lambda f: f[0])
    of_text = np.searchsorted(at, [s for s, _, _ in found], side="right") - 1
    bounds = np.searchsorted(of_text, np.arange(len(texts) + 1))
    for n in range(len(texts)):
        own = found[bounds[n] : bounds[n + 1]]
        items = {i for _, _, places in own for i in block.item_ids[np.unique(block.item[places])]}
        yield covered[at[n] : at[n + 1]], items, _longest(own, int(at[n]), block)


def _longest(found: list[tuple[int, int, np.ndarray]], text_at: int, block: BenchmarkBlock) -> tuple:
    """Matches of one item that start one word apart in both the text and the item
    are one longer match."""
    best, before = (0, None, None), None
    earlier: dict[int, int] = {}
    running: dict[int, int] = {}
    for start, size, places in found:
        if start != before:
            earlier = running if start - 1 == before else {}
            running, before = {}, start
        for place in places.tolist():
            continues = place - 1 in earlier and block.item[place - 1] == block.item[place]
            running[place] = earlier[place - 1] + 1 if continues else 1
            length = running[place] - 1 + size
            if length > best[0]:
                best = (length, start + size - length - text_at, str(block.item_ids[block.item[place]]))
    return best


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, bytes]]]:
    """Benchmark items in blocks of bounded size, streamed to the driver."""
    items, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where(
        "item_id is not null and text is not null"
    )
    for item_id, text in rows.toLocalIterator():
        data = text.encode()
        items.append((item_id, data))
        size += len(data) // 4 + 1
        if size >= BLOCK_WORDS:
            yield items
            items, size = [], 0
    yield items


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Benchmark passages in every document, one row for each input row.

    A match is ``window`` consecutive words of an item, or a whole shorter
    item. ``n_hit`` counts the document's words inside any match, ``item_ids``
    are the items with matches, ``longest_match`` is the longest verbatim run
    and ``longest_at`` its first word. A null or empty text has no words and no
    matches; items without an id or text, and those without words, match
    nothing; repeated items count once.
    """
    rows = id_and_text(docs).selectExpr(
        "doc_id",
        "text",
        "cast(null as binary) hits",
        "cast(null as array<string>) item_ids",
        "0 longest_match",
        "cast(null as int) longest_at",
        "cast(null as string) longest_item",
    )
    for number, items in enumerate(_blocks(benchmark)):
        if number:
            rows = saved(rows, "benchmark-search")
        shared = docs.sparkSession.sparkContext.broadcast(items)
        rows = rows.mapInArrow(_search_step(shared, window), spark_schema(STATE))
    return rows.mapInArrow(_summarise, spark_schema(RESULT))


def _search_step(shared: Broadcast, window: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = BenchmarkBlock(shared.value, window)
        for batch in W.slices(batches):
            earlier = batch.drop_columns(["doc_id", "text"]).to_pylist()
            rows = []
            for (hit, items, longest), old in zip(search_shard(W.texts_as_bytes(batch["text"]), block), earlier):
                if old["hits"] is not None:
                    hit = hit | np.unpackbits(np.frombuffer(old["hits"], np.uint8), count=len(hit)).astype(bool)
                    items = items.union(old["item_ids"])
                    longest = max(longest, tuple(old[c] for c in LONGEST), key=lambda found: found[0])
                rows.append((np.packbits(hit).tobytes(), sorted(items), *longest))
            yield record_batch(STATE, [batch["doc_id"], batch["text"], *zip(*rows)])

    return search


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in W.slices(batches):
        rows = []
        for text, found in zip(W.texts_as_bytes(batch["text"]), batch.drop_columns(["doc_id", "text"]).to_pylist()):
            n_hit = int(np.unpackbits(np.frombuffer(found["hits"], np.uint8)).sum())
            ids = found["item_ids"]
            digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
            longest = [found[c] for c in LONGEST]
            rows.append((len(W.words(text, W.ALNUM)), n_hit, len(ids), digest, n_hit > 0, ids, *longest))
        yield record_batch(RESULT, [batch["doc_id"], *zip(*rows)])


def remove_leaked(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark match."""

    def keep(shared: Broadcast):
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = BenchmarkBlock(shared.value, window)
            for batch in W.slices(batches):
                found = search_shard(W.texts_as_bytes(batch["text"]), block)
                yield batch.filter(pa.array([not items for _, items, _ in found]))

        return clean

    for items in _blocks(benchmark):
        docs = docs.mapInArrow(keep(docs.sparkSession.sparkContext.broadcast(items)), docs.schema)
    return docs
