"""Batch sale files.

Batch lines arrive as one row per file line with the file name and line
number. The same file can land twice and a later file can resend a line, so
scanning the batches keeps one row per transaction id: the first by file name,
then line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schemas as S


def scan_sales_batches(batch_sales: DataFrame) -> DataFrame:
    """One row per distinct ``transaction_id`` (NULL ids form one group),
    keeping the first by ``source_file`` then ``line_number``.

    ``row_number() = 1`` is planned as a window group limit whose partial stage
    runs before the shuffle, so repeated copies of a hot id are cut down on the
    map side instead of landing in a single task.
    """
    cols = S.SALE_COLUMNS + ["source_file", "line_number"]
    w = Window.partitionBy("transaction_id").orderBy("source_file", "line_number")
    return (
        batch_sales.select(*cols)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def batch_sale_lines(batch_sales: DataFrame) -> DataFrame:
    """Every batch line in the stacked-source shape (repeats kept)."""
    return batch_sales.select(
        *S.SALE_COLUMNS,
        F.lit("batch").alias("source"),
        F.col("source_file").alias("origin"),
        F.col("line_number").cast("bigint").alias("position"),
        F.lit(0).alias("_rank"),
        F.lit(None).cast("timestamp_ntz").alias("_at"),
        F.lit(None).cast("bigint").alias("_rid"),
    )
