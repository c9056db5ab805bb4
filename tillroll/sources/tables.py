"""The raw inputs of one build, read from a folder of Parquet tables.

Each table is read with its declared schema, so Parquet column pruning and
filter pushdown reach the scan and a drifted source cannot change the shape
of anything downstream.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas as S

TABLE_SCHEMAS = {
    "batch_sales": S.BATCH_SALES,
    "api_responses": S.API_RESPONSES,
    "upload_lines": S.UPLOAD_LINES,
    "dim_products": S.DIM_PRODUCTS,
    "dim_customers": S.DIM_CUSTOMERS,
    "dim_stores": S.DIM_STORES,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with its declared schema; a missing
    table raises."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class SalesInputs:
    """Raw sale lines of the three sources plus the three dimensions."""

    batch_sales: DataFrame
    api_responses: DataFrame
    upload_lines: DataFrame
    dim_products: DataFrame
    dim_customers: DataFrame
    dim_stores: DataFrame

    def with_tables(self, **tables: DataFrame) -> "SalesInputs":
        return replace(self, **tables)


def read_inputs(spark: SparkSession, folder: str) -> SalesInputs:
    """All six input tables of a build from one folder."""
    return SalesInputs(**{name: read_table(spark, folder, name) for name in TABLE_SCHEMAS})
