"""The three dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scan_dimensions(products: DataFrame, customers: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per dimension row (duplicates kept) with the dimension name,
    its key and the dimension's row count. Counts come from a per-dimension
    aggregate joined back on the dimension name (three rows)."""
    rows = (
        products.select(F.lit("products").alias("dimension"), F.col("product_id").alias("key_value"))
        .unionByName(customers.select(F.lit("customers").alias("dimension"), F.col("customer_id").alias("key_value")))
        .unionByName(stores.select(F.lit("stores").alias("dimension"), F.col("store_id").alias("key_value")))
    )
    counts = rows.groupBy("dimension").agg(F.count(F.lit(1)).alias("row_count"))
    return rows.join(F.broadcast(counts), "dimension", "inner")
