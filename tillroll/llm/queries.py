"""The operators as queries: functions of (spark, folder of input tables).

The folder holds ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text) and
``embeddings`` (vec_id, embedding) as Parquet. Tokenizer files are taken from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    collocations,
    decontamination,
    fingerprints,
    license_scan,
    lm_scoring,
    ngram_join,
    packing,
    pii,
    repeated_text,
    sharding,
    toxicity,
    whitening,
)
from tillroll.llm.tables import read_table
from tillroll.llm.token_counts import count_tokens


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_spans(spark: SparkSession, folder: str) -> DataFrame:
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    documents, benchmark = (read_table(spark, folder, t) for t in ("documents", "benchmark"))
    return decontamination.find_leaks(documents, benchmark)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    return count_tokens(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return packing.pack_documents(read_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores by a model of the labelled documents outside fold 0."""
    documents, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    scores = toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels, held_out=0))
    return scores.select(
        "doc_id",
        (toxicity.fold() == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "n_windows",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    return pii.find_personal_data(read_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return fingerprints.fingerprint_documents(read_table(spark, folder, "documents"))


def ngram_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word shingles."""
    return ngram_join.near_duplicate_groups(read_table(spark, folder, "documents"), n=3, percent=90)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    return lm_scoring.score_documents(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What goes from each document if no 50 bytes of an earlier one stay."""
    return repeated_text.remove_repeats(read_table(spark, folder, "documents"), length=50).drop("kept")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """24 shards with near equal numbers of bytes; ``slot`` is the place in one."""
    placed = sharding.shard_documents(read_table(spark, folder, "documents"), shards=24)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    return collocations.mine_collocations(read_table(spark, folder, "documents"), least=100, top=2_000)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return whitening.whiten(read_table(spark, folder, "embeddings"), components=16)
