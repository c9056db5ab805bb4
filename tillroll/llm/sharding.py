"""Shards of near equal size, by way of a fixed number of virtual slots.

A record's key decides its slot for good; a small table says which shard holds
which slot. Balancing edits that table only: most slots stay where they are, and
a new version is stored. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import saved
from tillroll.plans.workspace import new_run_folder

#: Virtual slots; never changed once records have been dealt by them.
SLOTS = 4096
#: Parts in which the records of a slot are numbered, so that none is large.
PARTS = 8
#: Bytes that a record takes beside its text.
RECORD_BYTES = 8

SLOT_MAP = "version long, virtual_slot int, shard int, bytes long"


def records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Size, checksum and virtual slot of every document, one row for each row.
    A null text has no bytes. A row without ``doc_id`` is dealt by its text; rows
    that share a ``doc_id`` share a slot."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + F.lit(RECORD_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), text)), F.lit(slots)).cast("int").alias("virtual_slot"),
        F.pmod(F.monotonically_increasing_id(), F.lit(PARTS)).cast("int").alias("part"),
    )


def _placed(shards: int) -> Column:
    """(virtual_slot, shard, bytes) of all ``items``: those that stay, then the
    others from the largest on, each into the shard with the fewest bytes."""

    def place(state: Column, item: Column) -> Column:
        loads = state["loads"]
        least = (F.array_position(loads, F.array_min(loads)) - 1).cast("int")
        shard = F.coalesce(item["stays"], least)
        return F.struct(
            F.transform(loads, lambda load, i: F.when(i == shard, load + item["bytes"]).otherwise(load)).alias("loads"),
            F.concat(
                state["placed"],
                F.array(F.struct(item["virtual_slot"].alias("virtual_slot"), shard.alias("shard"), item["bytes"].alias("bytes"))),
            ).alias("placed"),
        )

    start = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"),
        F.array().cast("array<struct<virtual_slot:int,shard:int,bytes:long>>").alias("placed"),
    )
    return F.aggregate("items", start, place, lambda state: state["placed"])


def assign_slots(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """The shard of every slot of ``sizes`` (virtual_slot, bytes), so that shards
    hold near equal bytes.

    With a ``current`` map only as many slots move as balance asks for: a shard
    keeps slots up to an equal share, and slots of shards that are no
    more, or that the map lacks, are placed anew. Both tables have at most a row
    for each slot."""
    if current is None:
        slots = sizes.withColumn("shard", F.lit(None).cast("int"))
    else:
        slots = sizes.join(current.select("virtual_slot", "shard"), "virtual_slot", "left")
    in_shard = Window.partitionBy("shard").orderBy("virtual_slot")
    before = F.sum("bytes").over(in_shard) - F.col("bytes")
    share = F.sum("bytes").over(Window.partitionBy()) / shards
    fits = (F.col("shard") < shards) & ((before == 0) | (before + F.col("bytes") <= share))
    item = F.struct(
        F.col("stays").isNull().alias("moves"), (-F.col("bytes")).alias("order"), "virtual_slot", "stays", "bytes"
    )
    return (
        slots.withColumn("stays", F.when(fits, F.col("shard")))
        .agg(F.array_sort(F.collect_list(item)).alias("items"))
        .select(F.inline(_placed(shards)))
    )


def latest_map(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest version of the slot map stored in ``folder``; None if none is."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return None
    stored = spark.read.schema(SLOT_MAP).parquet(folder)
    newest = stored.agg(F.max("version")).first()[0]
    return None if newest is None else stored.where(F.col("version") == newest)


def rebalance(sizes: DataFrame, shards: int, folder: str) -> DataFrame:
    """Stores a new version of the map in ``folder``, edited from the newest one
    there, and returns it. Slots without records keep their shard."""
    spark = sizes.sparkSession
    current, version = latest_map(spark, folder), 1
    if current is not None:
        version += current.agg(F.max("version")).first()[0]
        known = current.select("virtual_slot", F.lit(0).cast("long").alias("bytes"))
        sizes = sizes.unionByName(known).groupBy("virtual_slot").agg(F.sum("bytes").alias("bytes"))
    new = assign_slots(sizes, shards, current).withColumn("version", F.lit(version).cast("long"))
    new.select("version", "virtual_slot", "shard", "bytes").coalesce(1).write.mode("append").parquet(folder)
    return spark.read.schema(SLOT_MAP).parquet(folder).where(F.col("version") == version)


def shard_documents(docs: DataFrame, shards: int, map_folder: str | None = None) -> DataFrame:
    """The shard of every document and its place there, without gaps from 0.

    ``map_folder`` is a shared folder with the versions of the slot map; the
    newest is edited for today's sizes and number of shards. Without it the run
    starts a map of its own. Shards differ by about a slot's bytes, unless one
    record is larger than a shard's share. An empty table gives no rows."""
    dealt = saved(records(docs), "records")
    counts = saved(dealt.groupBy("virtual_slot", "part").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")), "slots")
    sizes = counts.groupBy("virtual_slot").agg(F.sum("bytes").alias("bytes"))
    slot_map = rebalance(sizes, shards, map_folder or new_run_folder(docs.sparkSession, "slot-map"))

    # SLOTS x PARTS rows at most.
    in_shard = Window.partitionBy("shard").orderBy("virtual_slot", "part")
    starts = counts.join(F.broadcast(slot_map.drop("bytes")), "virtual_slot").select(
        "virtual_slot", "part", "shard", "version", (F.sum("rows").over(in_shard) - F.col("rows")).alias("start")
    )
    in_part = Window.partitionBy("virtual_slot", "part").orderBy("doc_id", "text_crc32", "size")
    return (
        dealt.withColumn("number", F.row_number().over(in_part) - 1)
        .join(F.broadcast(starts), ["virtual_slot", "part"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            "shard",
            (F.col("start") + F.col("number")).alias("place"),
            "virtual_slot",
            F.col("version").alias("map_version"),
        )
    )
