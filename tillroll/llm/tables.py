"""Intermediate tables and document columns shared by the operators."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillroll.plans.workspace import new_run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """The DataFrame written to a new folder in the shared checkpoint folder
    and read back: later jobs neither recompute it nor lose it with an
    executor."""
    spark = df.sparkSession
    path = new_run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only the columns that the operators read; others, whatever their names,
    never meet the operators' own columns."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def parts_of(rows: int, per_part: int) -> int:
    return max(1, math.ceil(rows / per_part))


def spark_schema(schema: pa.Schema) -> StructType:
    return from_arrow_schema(schema)


def record_batch(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    """A record batch of the columns, which are Arrow arrays or sequences."""
    arrays = [
        c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type)
        for c, f in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
