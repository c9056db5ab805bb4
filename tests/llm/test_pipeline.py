"""The corpus pipeline on small folders of made-up documents."""

from __future__ import annotations

import tempfile

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"


def made_up():
    """"grukwort..." stands for a toxic word in this made-up language."""
    plain = [" ".join(f"w{(i * 7 + j * j) % 997}" for j in range(30 + i % 40)) for i in range(240)]
    texts = [t + (f" grukwort{i % 5} grukwort{i % 3}" if i % 4 == 0 else "") for i, t in enumerate(plain)]
    passage = "one two three four five six seven eight nine ten eleven"
    return [*texts, plain[1], plain[1] + " end", f"{plain[2][:40]} {passage}", "mail someone@example.org now", "", None], passage


def folder_of(spark, texts, labels, passage):
    folder = tempfile.mkdtemp(prefix="run-")
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_take_out_what_they_should(spark):
    texts, passage = made_up()
    labels = [(i, 1, int(i % 4 == 0)) for i in range(200)]
    packed = corpus_pipeline.run(spark, folder_of(spark, texts, labels, passage)).collect()
    kept = {r["doc_id"] for r in packed}
    assert not kept & {i for i in range(0, 240, 4)}
    assert len(kept & {1, 240, 241}) == 1
    assert 242 not in kept
    assert {243, 244, 245} <= kept
    assert len(kept) == 180 + 3
    room = {}
    for r in packed:
        room.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in room.values():
        ends = [at + length for at, length in sorted(own)]
        assert [0, *ends[:-1]] == [at for at, _ in sorted(own)] and ends[-1] <= 4096


def test_nothing_labelled_and_nothing_at_all(spark):
    texts, passage = made_up()
    packed = corpus_pipeline.run(spark, folder_of(spark, texts[:12], [], passage))
    assert packed.select("doc_id").distinct().count() == 12
    assert corpus_pipeline.run(spark, folder_of(spark, [], [], passage)).count() == 0
