"""Best-fit packing of documents into sequences of bounded length.

Documents longer than a sequence are cut. Groups of pieces are packed best fit,
longest first; nearly full sequences are final, the others become the items of
the next round, in fewer and newly mixed groups, until one group is left or
hardly anything fits together any more.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import words as W
from tillroll.llm.tables import id_and_text, parts_of, record_batch, saved, spark_schema
from tillroll.llm.tokenizing import id_encoder, read_tokenizer

#: Items packed together.
GROUP_ITEMS = 20_000
#: A sequence with at most this share free is final.
NEARLY_FULL = 0.005
#: Rounds end when one joins less than this share of its items.
WORTHWHILE = 0.01

PIECES = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids_crc32": pa.int64(),
    }
)
MEMBER = "struct<doc_id:long,piece:int,start:long,length:long,ids_crc32:long,offset:long>"
BINS = f"round int, grp long, number long, final boolean, used long, members array<{MEMBER}>"


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 1) -> DataFrame:
    """Pieces of at most ``capacity`` ids of every document, ended by ``end_id``.
    A null or empty text is the end id alone."""
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = id_encoder(shared.value)
        for batch in W.slices(batches):
            rows = []
            texts = [t or "" for t in batch["text"].to_pylist()]
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), ids_of(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)))
            yield record_batch(PIECES, list(zip(*rows)))

    return id_and_text(docs).mapInArrow(cut, spark_schema(PIECES))


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indexes of the items in each bin: longest first, each into the fullest
    bin that has room. ``free`` has a bit for every amount of free room at
    which there is a bin."""
    bins: list[list[int]] = []
    at_room: dict[int, list[int]] = {}
    free = 0
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        fitting = free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = at_room[room].pop()
            if not at_room[room]:
                free ^= 1 << room
        else:
            room, number = capacity, len(bins)
            bins.append([])
        bins[number].append(item)
        room -= length
        if room:
            if not at_room.setdefault(room, []):
                free |= 1 << room
            at_room[room].append(number)
    return bins


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Where each piece of every document lies: ``sequence_id`` and ``offset``,
    without gaps from 0, with the piece's place in its document and the CRC-32
    of its ids. Rows with a null or repeated ``doc_id`` are packed like others.
    """
    pieces = saved(cut_documents(docs, tokenizer_path, capacity, end_id), "pieces")
    member = F.struct(*PIECES.names, F.lit(0).cast("long").alias("offset"))
    items = pieces.select(F.col("length").alias("used"), F.array(member).alias("members"))
    done, count, last = [], pieces.count(), False
    while not last:
        groups = parts_of(count, GROUP_ITEMS)
        grouped = items.withColumn("grp", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
        bins = saved(grouped.groupBy("grp").applyInPandas(_packer(len(done), capacity), BINS), "bins")
        packed, open_ = bins.agg(F.count("*"), F.count_if(~F.col("final"))).first()
        last = groups == 1 or packed > (1 - WORTHWHILE) * count
        done.append(bins if last else bins.where("final"))
        items, count = bins.where("not final").select("used", "members"), open_
    final = done[0]
    for more in done[1:]:
        final = final.unionAll(more)
    # Rounds, groups and bins all fit: 2^6 rounds, 2^33 groups, 2^24 bins.
    sequence = F.expr("(cast(round as long) << 57) + (grp << 24) + number").alias("sequence_id")
    return final.select(sequence, F.explode("members").alias("m")).select(
        *(F.col(f"m.{c}").alias(c) for c in PIECES.names), "sequence_id", F.col("m.offset").alias("offset")
    )


def _packer(number: int, capacity: int):
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        used, members = group["used"].tolist(), group["members"].tolist()
        rows = []
        for items in best_fit(used, capacity):
            together, at = [], 0
            for item in items:
                together += [{**m, "offset": m["offset"] + at} for m in members[item]]
                at += used[item]
            final = at >= capacity * (1 - NEARLY_FULL)
            rows.append((number, group["grp"].iloc[0], len(rows), final, at, together))
        return pd.DataFrame(rows, columns=["round", "grp", "number", "final", "used", "members"])

    return pack
