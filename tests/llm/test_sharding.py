"""Shards of equal size, on small made-up documents."""

from __future__ import annotations

import tempfile
import zlib
from collections import defaultdict

import pytest

from tillroll.llm import sharding

SCHEMA = "doc_id long, text string, shard string, place long, size string"


@pytest.fixture(scope="module")
def rows():
    made = [(i, f"é{i} " * (i % 50), "x", 1, "y") for i in range(3_000)]
    return [*made, (7, "é7 ", "x", 1, "y"), (None, "no id", "x", 1, "y"), (None, None, None, None, None), (9_001, None, "x", 1, "y"), (9_002, "", "x", 1, "y")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def by_shard(placed):
    shards = defaultdict(list)
    for row in placed:
        shards[row["shard"]].append(row)
    return shards


def test_shards_are_near_equal_and_places_have_no_gaps(docs, rows):
    placed = sharding.shard_documents(docs, 7).collect()
    want = sorted((r[0] or -1, len((r[1] or "").encode()) + 8, zlib.crc32((r[1] or "").encode())) for r in rows)
    assert sorted((r["doc_id"] or -1, r["size"], r["text_crc32"]) for r in placed) == want
    shards = by_shard(placed)
    assert sorted(shards) == list(range(7))
    for own in shards.values():
        assert sorted(r["place"] for r in own) == list(range(len(own)))
    sizes = [sum(r["size"] for r in own) for own in shards.values()]
    assert max(sizes) - min(sizes) <= max(r[1] for r in want)


def test_a_new_map_version_moves_few_records(docs, spark):
    folder = tempfile.mkdtemp(prefix="run-") + "/map"
    runs = [sharding.shard_documents(docs, n, folder).collect() for n in (7, 7, 8, 5)]
    assert [{r["map_version"] for r in run} for run in runs] == [{1}, {2}, {3}, {4}]
    held = [{r["virtual_slot"]: r["shard"] for r in run} for run in runs]
    moved = [sum(a[s] != b[s] for s in a) / len(a) for a, b in zip(held, held[1:])]
    assert moved[0] < 0.03
    assert moved[1] < 2 / 8
    assert sorted(set(held[3].values())) == list(range(5))
    for run in runs:
        sizes = [sum(r["size"] for r in own) for own in by_shard(run).values()]
        assert max(sizes) < 1.05 * min(sizes)
    assert sharding.latest_map(spark, folder).count() >= len(held[3])


def test_one_huge_record_and_no_records(spark):
    docs = spark.createDataFrame([(1, "x" * 3_000_000), *((i, "small") for i in range(2, 300))], "doc_id long, text string")
    shards = by_shard(sharding.shard_documents(docs, 3).collect())
    # Only records of the same slot keep the huge one company.
    assert min(len(own) for own in shards.values()) < 5
    assert sharding.shard_documents(docs.limit(0), 3).count() == 0
