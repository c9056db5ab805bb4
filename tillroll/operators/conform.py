"""Stacking, deduplication, validity filtering and time parsing of sale lines.

The stacked lines carry precedence columns ``_rank`` (source), ``_at`` (API
fetch time) and ``_rid`` (API response id) which, followed by origin and
position, order copies in dedup order:
batch before API before upload; within batch by file then line; within API by
fetch time, response id, then element; within upload by file then line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schemas as S
from tillroll.functions.timeparse import parse_sale_time
from tillroll.sources.api import api_sale_lines
from tillroll.sources.batch import batch_sale_lines
from tillroll.sources.tables import SalesInputs
from tillroll.sources.uploads import upload_sale_lines

SOURCED_COLUMNS = S.SALE_COLUMNS + ["source", "origin", "position"]
PRECEDENCE = ["_rank", "_at", "_rid", "origin", "position"]


def stacked_sales(inputs: SalesInputs) -> DataFrame:
    """Every sale line of every source, aligned by name, with the precedence
    columns."""
    return (
        batch_sale_lines(inputs.batch_sales)
        .unionByName(api_sale_lines(inputs.api_responses))
        .unionByName(upload_sale_lines(inputs.upload_lines))
    )


def union_sales_sources(inputs: SalesInputs) -> DataFrame:
    """Batch, API and upload sale lines stacked by column name, tagged with
    their source, origin and position; nothing removed."""
    return stacked_sales(inputs).select(*SOURCED_COLUMNS)


def dedup_transactions(stacked: DataFrame, keep_precedence: bool = False) -> DataFrame:
    """One row per distinct ``transaction_id`` (exact; NULL ids form one
    group): the first in precedence order, kept whole even when invalid.

    Planned as a window group limit: each map task first keeps only its best
    row per id, so a hot id or the NULL group never reaches one reducer with
    all its copies.
    """
    w = Window.partitionBy("transaction_id").orderBy(*PRECEDENCE)
    out = stacked.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return out if keep_precedence else out.select(*SOURCED_COLUMNS)


def filter_valid_sales(deduped: DataFrame) -> DataFrame:
    """Rows with quantity > 0 and total_amount > 0; NULL in either drops."""
    return deduped.where((F.col("quantity") > 0) & (F.col("total_amount") > 0))


def parse_timestamps(stacked: DataFrame) -> DataFrame:
    """Per input row: the parsed zoneless time and whether the text is valid."""
    parsed = parse_sale_time(F.col("transaction_timestamp"))
    return stacked.select(
        "source",
        "origin",
        "position",
        "transaction_timestamp",
        parsed.alias("parsed"),
        parsed.isNotNull().alias("valid"),
    )


def with_parsed_time(valid: DataFrame) -> DataFrame:
    return valid.withColumn("_parsed", parse_sale_time(F.col("transaction_timestamp")))


def rejected_sales(valid: DataFrame) -> DataFrame:
    """Valid, deduplicated rows whose sale time is not a valid time, with a
    reason; they never reach the fact."""
    return (
        with_parsed_time(valid)
        .where(F.col("_parsed").isNull())
        .select(*SOURCED_COLUMNS, F.lit("invalid_timestamp").alias("reason"))
    )


def timed_sales(valid: DataFrame) -> DataFrame:
    """Valid rows with a valid time; ``transaction_timestamp`` becomes the
    parsed ``timestamp_ntz``."""
    return (
        with_parsed_time(valid)
        .where(F.col("_parsed").isNotNull())
        .withColumn("transaction_timestamp", F.col("_parsed"))
        .drop("_parsed")
    )


def duplicate_transactions(stacked: DataFrame) -> DataFrame:
    """Rows that deduplication dropped, except exact repeats of the kept row,
    each with the kept row's source, origin and position and whether any sale
    field differs from it.

    The kept rows are at most one per id; joining all lines back to them is an
    equi-join on ``transaction_id`` that adaptive execution splits when an id
    is hot. NULL ids match the single kept NULL-id row through a null-safe key.
    """
    kept = dedup_transactions(stacked, keep_precedence=True).select(
        F.col("transaction_id").alias("_kid"),
        *[F.col(c).alias(f"_k_{c}") for c in S.SALE_COLUMNS if c != "transaction_id"],
        F.col("source").alias("kept_source"),
        F.col("origin").alias("kept_origin"),
        F.col("position").alias("kept_position"),
    )
    j = stacked.join(kept, stacked["transaction_id"].eqNullSafe(kept["_kid"]), "inner")
    fields_equal = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in S.SALE_COLUMNS if c != "transaction_id"]
    same_fields = fields_equal[0]
    for e in fields_equal[1:]:
        same_fields = same_fields & e
    same_place = (
        (F.col("source") == F.col("kept_source"))
        & F.col("origin").eqNullSafe(F.col("kept_origin"))
        & F.col("position").eqNullSafe(F.col("kept_position"))
    )
    is_kept_copy = same_place & same_fields
    return j.where(~is_kept_copy).select(
        "transaction_id",
        "source",
        "origin",
        "position",
        "kept_source",
        "kept_origin",
        "kept_position",
        (~same_fields).alias("differs"),
    )
