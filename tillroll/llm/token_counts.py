"""Token counts with a cache of digests.

A text is known by the digest of its content and a tokenizer by the digest of
its file. Counts that the cache has are joined in; of the other texts each
distinct one is encoded once and its count appended to the cache.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import words as W
from tillroll.llm.tables import id_and_text, record_batch, spark_schema
from tillroll.llm.tokenizing import encoder, read_tokenizer
from tillroll.plans.workspace import new_run_folder

COUNTS = pa.schema({"digest": pa.binary(), "n_tokens": pa.int64()})
CACHE = "tokenizer string, digest binary, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024, cache_dir: str | None = None) -> DataFrame:
    """UTF-8 bytes and tokens of every document, one row for each input row.

    A null text counts as empty: no bytes, no tokens. Special strings inside
    texts are handled as the tokenizer does by default; none are added.
    ``cache_dir`` is a folder that all executors share; counts found there are
    reused and new ones appended. Without it the run starts with no counts.
    """
    spark = docs.sparkSession
    source = read_tokenizer(tokenizer_path)
    tokenizer = hashlib.sha256(source.encode()).hexdigest()
    cache_dir = cache_dir or new_run_folder(spark, "token-counts")

    rows = id_and_text(docs).withColumn("text", F.coalesce("text", F.lit("")))
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    # Map tasks keep one text per digest, so a large group of copies shuffles a few.
    distinct = rows.groupBy("digest").agg(F.first("text").alias("text"))
    known = _cached(spark, cache_dir, tokenizer)
    if known is not None:
        distinct = distinct.join(known, "digest", "left_anti")

    shared = spark.sparkContext.broadcast(source)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = encoder(shared.value, len, sum)
        for batch in W.slices(batches):
            yield record_batch(COUNTS, [batch["digest"], count(batch["text"].to_pylist())])

    new = distinct.mapInArrow(encode, spark_schema(COUNTS))
    new.select(F.lit(tokenizer).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache_dir)
    return (
        rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest")
        .join(_cached(spark, cache_dir, tokenizer), "digest")
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )


def _cached(spark, cache_dir: str, tokenizer: str) -> DataFrame | None:
    """Counts stored for the tokenizer, one per digest though runs may have
    appended the same; None if the folder has none yet."""
    path = spark._jvm.org.apache.hadoop.fs.Path(cache_dir)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return None
    stored = spark.read.schema(CACHE).parquet(cache_dir).where(F.col("tokenizer") == tokenizer)
    return stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
