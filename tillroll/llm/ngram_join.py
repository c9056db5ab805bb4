"""Similarity join of documents on their sets of word n-grams.

Finds every pair of sets whose Jaccard similarity reaches a threshold, and
returns the groups that such links connect.

1. Signatures. Two linked sets differ in few n-grams. Each set is dealt by hash
   into more parts than that, so linked sets have parts in common; a part's hash
   is a signature. Sets that have fewer signatures in common with others than a
   link needs are done; most that only share a passage are among them. The rest,
   connected by common signatures of one size class, form blocks.
2. Prefix tree. Linked sets have one of their rarest n-grams in common, so a block
   falls apart into sets that such n-grams connect. These, in one order of n-grams,
   are stored in a trie. Each set is compared with whole subtrees at once: the overlap with a
   shared prefix is counted once, and a subtree is left as soon as the n-grams
   that remain cannot reach the threshold.
3. Blocks too large for one task are dealt into parts that share some sets; if
   that leaves a block unconnected, all pairs of its parts are compared.

Identical sets are one set from the start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import words as W
from tillroll.llm.components import connected_components
from tillroll.llm.tables import id_and_text, record_batch, saved, spark_schema

#: N-grams of a block that one task compares.
TASK_SHINGLES = 4_000_000
#: Sets of a divided block that all of its parts share, about.
SHARED_SETS = 32

SETS = pa.schema(
    {
        "doc_id": pa.int64(),
        "row_key": pa.int64(),
        "n_shingles": pa.int64(),
        "set_id": pa.int64(),
        "signatures": pa.list_(pa.int64()),
        "needed": pa.list_(pa.int64()),
    }
)
SHINGLES = pa.schema({"set_id": pa.int64(), "block": pa.int64(), "parts": pa.int64(), "shingles": pa.binary()})
LINKS = "node long, root long"


class Signatures:
    """Part hashes of a set, for links of at least ``percent`` similarity.

    Linked sets differ in at most ``smaller * (100 - percent) / percent``
    n-grams. Sizes fall into classes, a class's parts are one more than its
    largest set may differ by, plus spare ones. A set has the signatures of its
    own class and, if a smaller partner may be in the class below, of that. The
    lowest bit of a signature is that of its class's number.
    Parts of one n-gram, or none, say little. They give no signature unless the
    set has more of them than the class may leave out: of the parts that linked
    sets have in common, as many as the class needs are then left that both give.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.ratio = 100 / percent
        self.starts = [1]
        while self.starts[-1] < 1 << 40:
            self.starts.append(max(self.starts[-1] + 1, math.ceil(self.starts[-1] * self.ratio)))

    def of(self, shingles: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """The signatures, and how many of them a partner has at least: of those
        with an even class, and of those with an odd one."""
        size = len(shingles)
        own = int(np.searchsorted(self.starts, size, side="right")) - 1
        below = own and math.ceil(size * self.percent / 100) < self.starts[own]
        found, needed = [], [1, 1]
        for number in [own, own - 1] if below else [own]:
            signatures = self._of_class(shingles, number)
            found.append((signatures & ~np.uint64(1)) | np.uint64(number & 1))
            needed[number & 1] = self._parts(number)[2]
        return np.concatenate(found), needed

    def _parts(self, number: int) -> tuple[int, int, int]:
        """Parts of a class, how many of them may be left out, and how many that
        both sets of a link then give."""
        differ = (self.starts[number + 1] - 1) * (100 - self.percent) // self.percent
        if not differ:  # only identical sets are linked, and those are one set
            return 0, 0, 1
        expected = self.starts[number] / (differ + 1)
        empty = 2 * (differ + 1) * math.exp(-expected)
        spare, omitted = 1 + int(empty * (1 + expected)), 1 + int(empty)
        return differ + 1 + spare, omitted, 1 + spare - omitted

    def _of_class(self, shingles: np.ndarray, number: int) -> np.ndarray:
        parts, omitted, _ = self._parts(number)
        if not parts:
            return np.empty(0, np.uint64)
        # The set is sorted, so the parts, by leading bits, are runs of it.
        part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        first = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
        sums = np.add.reduceat(W.mix(shingles), first)
        count = np.diff(first, append=len(shingles))
        named = W.mix(sums + W.mix(part[first] + np.uint64(number << 32)))
        for least in (2, 1):
            if parts - np.count_nonzero(count >= least) <= omitted:
                return named[count >= least]
        empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), part)
        return np.concatenate([named, W.mix(W.mix(empty + np.uint64(number << 32)))])


def _shingle_sets(texts: list[bytes], n: int) -> Iterator[np.ndarray]:
    hashes, at = W.word_hashes(texts, W.SPACED)
    for start, end in zip(at, at[1:]):
        yield np.unique(W.shingle_hashes(hashes[start:end], n))


def _set_id(shingles: np.ndarray) -> int:
    """A hash of the set, always even."""
    named = W.mix(np.array([W.mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))
    return int(named[0].astype(np.int64)) & ~1


class PrefixTree:
    """Trie over sets of ranks, each sorted; chains of single children are one
    node. ``nodes`` holds (first set, end, tokens of the node, depth, children,
    smallest and largest full size below)."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        self.sets, self.sizes = sets, sizes
        common = [0] + [self._common(a, b) for a, b in zip(sets, sets[1:])]
        self.common = np.array(common + [0])
        self.nodes: list[tuple] = []
        waiting = [(0, len(sets), 0, None)]
        while waiting:
            low, high, depth, parent = waiting.pop()
            inner = self.common[low + 1 : high]
            end = int(inner.min()) if len(inner) else len(sets[low])
            children: list[int] = []
            if parent is not None:
                parent.append(len(self.nodes))
            own = sizes[low:high]
            self.nodes.append((low, high, sets[low][depth:end], end, children, int(own.min()), int(own.max())))
            if len(inner):
                cuts = [low, *(low + 1 + np.flatnonzero(inner == end)), high]
                waiting += [(int(a), int(b), end, children) for a, b in zip(cuts, cuts[1:])]

    @staticmethod
    def _common(a: np.ndarray, b: np.ndarray) -> int:
        n = min(len(a), len(b))
        differ = a[:n] != b[:n]
        return int(differ.argmax()) if differ.any() else n

    def links(self, percent: int, group: np.ndarray) -> None:
        """Give linked sets the same number in ``group``, smallest first.
        Subtrees wholly in the set's own group are passed over."""
        inside = np.zeros(max((int(s[-1]) for s in self.sets if len(s)), default=0) + 1, bool)
        for k, own in enumerate(self.sets):
            inside[own] = True
            size, waiting = int(self.sizes[k]), [(0, 0)]
            while waiting:
                number, overlap = waiting.pop()
                low, high, tokens, depth, children, least, most = self.nodes[number]
                if low >= k or (group[low:high] == group[k]).all():
                    continue
                if len(tokens):
                    overlap += int(np.count_nonzero(inside[tokens]))
                    left = len(own) - int(np.searchsorted(own, tokens[-1], side="right"))
                else:
                    left = size
                if high - low == 1:
                    if 100 * overlap >= percent * (size + least - overlap):
                        group[group == max(group[k], group[low])] = min(group[k], group[low])
                    continue
                best = overlap + min(left, most - depth)
                if 100 * best >= percent * (size + least - best):
                    waiting += [(child, overlap) for child in children]
            inside[own] = False


def _near_parts(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """Indices of sets that links may connect, apart from all others. A link leaves
    out few n-grams of a set: of one more than that, the rarest, the sets that it
    joins have one in common."""
    sizes = np.array([len(s) for s in sets])
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.lexsort((token, count[token], owner))
    place = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rare = order[place <= (sizes * (100 - percent) // 100)[owner]]
    rare = rare[np.argsort(token[rare], kind="stable")]
    owner, first = owner[rare], np.flatnonzero(np.diff(token[rare], prepend=-1))
    holders, least = np.diff(first, append=len(rare)), np.arange(len(sets))
    while True:
        now = least.copy()
        np.minimum.at(now, owner, np.repeat(np.minimum.reduceat(least[owner], first), holders))
        now = now[now]
        if (now == least).all():
            break
        least = now
    order = np.argsort(least, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(least[order])) + 1)


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the smallest index of those it is connected with by links."""
    group = np.arange(len(sets))
    for part in _near_parts(sets, percent):
        if len(part) > 1:
            group[part] = part[_link_part([sets[k] for k in part], percent)]
    return group


def _link_part(sets: list[np.ndarray], percent: int) -> np.ndarray:
    group = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    kept = np.arange(len(sets))
    while True:
        # An n-gram that no other set has is a difference from all of them.
        tokens, ranks, count = np.unique(
            np.concatenate([sets[k] for k in kept]), return_inverse=True, return_counts=True
        )
        owner = np.repeat(np.arange(len(kept)), sizes[kept])
        shared = np.bincount(owner, weights=count[ranks] > 1, minlength=len(kept))
        near = 100 * shared >= percent * sizes[kept]
        if near.all():
            break
        kept = kept[near]
        if len(kept) < 2:
            return group
    # Frequent n-grams first, so that near copies share long prefixes.
    order = np.empty(len(tokens), np.int64)
    order[np.lexsort((tokens, -count))] = np.arange(len(tokens))
    common = count[ranks] > 1
    ends = np.cumsum(np.bincount(owner[common], minlength=len(kept)))
    ranked = [np.sort(r) for r in np.split(order[ranks[common]], ends[:-1])]
    by_prefix = sorted(range(len(kept)), key=lambda i: ranked[i].astype(">u4").tobytes())
    found = np.arange(len(kept))
    PrefixTree([ranked[i] for i in by_prefix], sizes[kept][by_prefix]).links(percent, found)
    members = kept[by_prefix]
    for number in np.unique(found):
        group[members[found == number]] = members[found == number].min()
    return group


def _link_task(percent: int):
    def link(task: pd.DataFrame) -> pd.DataFrame:
        task = task.drop_duplicates("set_id").sort_values("set_id")
        ids = task["set_id"].to_numpy()
        group = link_sets([np.frombuffer(s, np.uint64) for s in task["shingles"]], percent)
        moved = group != np.arange(len(ids))
        return pd.DataFrame({"node": ids[moved], "root": ids[group[moved]]})

    return link


def shingle_groups(docs: DataFrame, n: int, percent: int, task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """(doc_id, row_key, n_shingles, group): rows with the same ``group`` are
    connected by links of at least ``percent`` similarity on distinct ``n``-word
    shingles. A text of fewer words is one shingle; one without words, or null,
    has none and a null group. ``row_key`` is a hash of doc_id and text."""
    rows = id_and_text(docs).withColumn("row_key", F.xxhash64("doc_id", "text"))
    signatures = Signatures(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # a set that a task meets again gives no more signatures
        for batch in W.slices(batches):
            found = []
            for shingles in _shingle_sets(W.texts_as_bytes(batch["text"]), n):
                set_id = _set_id(shingles) if len(shingles) else None
                own, needed = np.empty(0, np.uint64), None
                if set_id is not None and set_id not in seen:
                    own, needed = signatures.of(shingles)
                    seen.add(set_id)
                found.append((len(shingles), set_id, own.astype(np.int64), needed))
            yield record_batch(SETS, [batch["doc_id"], batch["row_key"], *zip(*found)])

    sets = saved(rows.mapInArrow(describe, spark_schema(SETS)), "shingle-sets")
    blocks = connected_components(_near_sets(sets))

    # One row of the documents for each set that shares a block with another.
    blocks = blocks.unionAll(blocks.select(F.col("root").alias("node"), "root").distinct())
    wanted = (
        sets.join(blocks.select(F.col("node").bitwiseAND(-2).alias("set_id"), "root"), "set_id")
        .groupBy("set_id", F.col("root").alias("block"))
        .agg(F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n_shingles"))
    )
    wanted = saved(wanted, "blocks")
    volume = wanted.groupBy("block").agg(F.ceil(F.sum("n_shingles") / task_shingles).alias("parts"))
    wanted = saved(wanted.join(volume, "block").select("row_key", "set_id", "block", "parts"), "blocks")

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            shingles = [s.tobytes() for s in _shingle_sets(W.texts_as_bytes(batch["text"]), n)]
            yield record_batch(SHINGLES, [batch["set_id"], batch["block"], batch["parts"], shingles])

    # The wanted rows grow with the documents, so they are never broadcast.
    texts = rows.select("row_key", "text").join(wanted.hint("merge"), "row_key").drop("row_key")
    spelled = texts.mapInArrow(spell, spark_schema(SHINGLES))
    links = _links(spelled, wanted, percent)
    grouped = sets.join(links.withColumnRenamed("node", "set_id"), "set_id", "left")
    return grouped.select("doc_id", "row_key", "n_shingles", F.coalesce("root", "set_id").alias("group"))


def _near_sets(sets: DataFrame) -> DataFrame:
    """(node, root): sets that may have links, each with the smallest such set of
    each of its signatures. A set is two nodes, its id for signatures of an even
    size class and the number after it for those of an odd one."""
    members = sets.select("set_id", F.explode("signatures").alias("signature"))
    same = Window.partitionBy("signature")
    others = members.withColumn("least", F.min("set_id").over(same)).withColumn("most", F.max("set_id").over(same))
    common = saved(others.where("least <> most").select("set_id", "signature"), "signatures")
    odd = F.col("signature").bitwiseAND(1).alias("odd")
    # A set that several tasks met is counted for each, which keeps it.
    counts = common.groupBy("set_id", odd).agg(F.count("*").alias("common"))
    needed = sets.where("needed is not null").select("set_id", F.posexplode("needed").alias("odd", "needed"))
    near = counts.join(needed.distinct(), ["set_id", "odd"]).where("common >= needed").select("set_id", "odd")
    common = common.withColumn("odd", odd).join(near, ["set_id", "odd"], "left_semi")
    roots = common.groupBy("signature").agg(F.min("set_id").alias("root"))
    node, root = F.col("set_id") + F.col("odd"), F.col("root") + F.col("odd")
    return common.join(roots, "signature").select(node.alias("node"), root.alias("root")).where("node <> root").distinct()


def _links(spelled: DataFrame, wanted: DataFrame, percent: int) -> DataFrame:
    """(node, root) for every set that is linked with a smaller one."""
    divided = wanted.where("parts > 1")
    large = divided.limit(1).count() > 0
    if large:
        spelled = saved(spelled, "spelled")
    part = F.pmod("set_id", "parts")
    shared = F.pmod(F.xxhash64("set_id"), F.col("parts") * 1000) < SHARED_SETS
    everywhere = F.when(shared, F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array(part))
    task = spelled.select("*", F.explode(everywhere).alias("part")) if large else spelled.withColumn("part", F.lit(0))
    # Sets of two blocks connect what is linked in either.
    links = connected_components(task.groupBy("block", "part").applyInPandas(_link_task(percent), LINKS))
    if not large:
        return links
    # A divided block is settled if all its sets are connected by now.
    label = F.coalesce("root", "set_id")
    open_blocks = (
        divided.join(links.withColumnRenamed("node", "set_id"), "set_id", "left")
        .groupBy("block")
        .agg(F.min(label).alias("least"), F.max(label).alias("most"))
        .where("least <> most")
        .select("block")
    )
    others = F.expr("filter(sequence(0L, parts - 1), other -> other <> pmod(set_id, parts))")
    pairs = (
        spelled.join(saved(open_blocks, "blocks"), "block")
        .select("*", F.explode(others).alias("other"))
        .select("set_id", "block", "shingles", F.least(part, "other").alias("one"), F.greatest(part, "other").alias("two"))
    )
    more = pairs.groupBy("block", "one", "two").applyInPandas(_link_task(percent), LINKS)
    return connected_components(links.unionAll(more))


def near_duplicate_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row for each input row: doc_id, its number of distinct shingles and
    component_id, the smallest doc_id that links reach, its own included. A text
    without words, or null, is linked with nothing. Rows without a doc_id take
    part; a component of only such rows has a null id."""
    groups = saved(shingle_groups(docs, n, percent), "groups")
    least = groups.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return groups.join(least, "group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The documents, with all their columns, but of each group of near copies
    only the row with the smallest doc_id. Rows without words all stay."""
    groups = saved(shingle_groups(docs, n, percent), "groups").where("group is not null")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    keys = groups.groupBy("group", "row_key").agg(F.min(order).alias("order"), F.count("*").alias("copies"))
    first = keys.groupBy("group").agg(F.min("order").alias("first"), F.count("*").alias("keys"))
    judged = keys.join(first.where("keys > 1").drop("keys"), "group", "left")
    judged = judged.select("row_key", (F.col("order") > F.col("first")).alias("dropped"), "copies")
    judged = saved(judged.where("dropped or copies > 1").select("row_key", F.coalesce("dropped", F.lit(False)).alias("dropped")), "judged")
    name = "_" + "_".join(docs.columns)  # differs from every column there is
    keyed = docs.withColumn(name, F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    judged = judged.withColumnRenamed("row_key", name)
    alone = keyed.join(judged, name, "left_anti")
    # Rows repeated in full: one of them stays.
    repeated = keyed.join(judged.where("not dropped"), name, "left_semi").dropDuplicates([name])
    return alone.unionAll(repeated).drop(name)
