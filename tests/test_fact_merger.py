"""Batches merged one by one give the nightly build's fact."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.operators.fact import build_fact
from tillroll.sources import read_inputs
from tillroll.streaming.fact_stream import RAW, FactMerger, with_several_lines


def _landed(inputs, batch: int, batches: int):
    """A share of the raw rows, in the shape of the stream over the landing area.
    Uploads are dealt by line, so that files arrive in pieces."""
    parts = []
    for name, schema in RAW.items():
        table = getattr(inputs, name)
        share = F.pmod(F.xxhash64(*[f.name for f in schema.fields]), F.lit(batches)) == batch
        columns = [
            (F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in s.fields]) if other == name else F.lit(None).cast(s)).alias(other)
            for other, s in RAW.items()
        ]
        parts.append(table.where(share).select(F.lit(name).alias("table"), *columns))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def test_merged_batches_equal_the_build(spark, data_root, tmp_path):
    inputs = read_inputs(spark, f"{data_root}/sf0.001")
    merger = FactMerger(spark, inputs.dim_products, str(tmp_path), buckets=3)
    merger.lines.merged_after = 1
    merger.merge(_landed(inputs, 0, 3).limit(0), 0)
    assert merger.fact().count() == 0
    for batch in range(3):
        merger.merge(_landed(inputs, batch, 3), batch + 1)
    merger.merge(_landed(inputs, 2, 3), 3)  # again, as after a stop
    fact, built = merger.fact(), build_fact(inputs)
    assert fact.exceptAll(built).count() == 0
    assert built.exceptAll(fact).count() == 0


def test_a_batch_is_not_held_in_memory(spark, data_root, tmp_path, monkeypatch):
    inputs = read_inputs(spark, f"{data_root}/sf0.001")
    merger, held = FactMerger(spark, inputs.dim_products, str(tmp_path), buckets=3), []
    before = set(spark.sparkContext._jsc.getPersistentRDDs())
    monkeypatch.setattr(merger, "_record_inputs", lambda *_: held.append(set(spark.sparkContext._jsc.getPersistentRDDs())))
    merger.merge(_landed(inputs, 0, 3), 0)
    assert held == [before]


def test_a_batch_is_staged_for_many_tasks(spark, data_root, tmp_path):
    inputs = read_inputs(spark, f"{data_root}/sf0.001")
    copies = inputs.api_responses.crossJoin(spark.range(50))  # made up: the same pages under other ids
    pages = copies.withColumn("response_id", F.col("response_id") * 50 + F.col("id")).drop("id").coalesce(1)
    merger = FactMerger(spark, inputs.dim_products, str(tmp_path), buckets=3)
    least = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(least, "1b")
    try:
        merger.merge(_landed(inputs.with_tables(api_responses=pages), 0, 2), 0)
    finally:
        spark.conf.unset(least)
    staged = spark.read.parquet(f"{tmp_path}/_stage/pages/batch_id=0")
    assert len(staged.inputFiles()) > 1
    # Lines of batch files stay in the raw rows and are not written a second time.
    sources = spark.read.parquet(f"{tmp_path}/_stage/lines/batch_id=0").select("source").distinct()
    assert {r[0] for r in sources.collect()} == {"api", "upload"}


def test_ids_with_one_line_are_not_compared(spark):
    def ids(*values):
        return spark.createDataFrame([(v,) for v in values], "transaction_id string")

    several = with_several_lines(ids("a", "b", "old", "old", None), ids("a", "new", "twice", "twice", None), ids("b"))
    assert {r[0] for r in several.collect()} == {"a", "b", "twice", None}
