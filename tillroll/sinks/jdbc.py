"""Loading the warehouse tables into a relational database over JDBC.

Dimensions are written before the fact and summaries so that a database
enforcing foreign keys sees the parents first. Each table is replaced whole;
column types are declared so the database does not fall back to generic text
and double columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

LOAD_ORDER = [
    "dim_stores",
    "dim_products",
    "dim_customers",
    "fact_sales",
    "agg_daily_sales",
    "agg_category_performance",
]

# Declared database column types, as in the warehouse DDL.
COLUMN_TYPES = {
    "dim_stores": "store_id VARCHAR(20), store_name VARCHAR(100), city VARCHAR(50), region VARCHAR(50), "
    "square_feet INT, opened_date DATE",
    "dim_products": "product_id VARCHAR(20), product_name VARCHAR(150), category VARCHAR(50), "
    "unit_price DECIMAL(10,2), cost_price DECIMAL(10,2), supplier VARCHAR(100)",
    "dim_customers": "customer_id VARCHAR(20), customer_name VARCHAR(100), gender VARCHAR(10), "
    "loyalty_tier VARCHAR(20), join_date DATE",
    "fact_sales": "transaction_id VARCHAR(50), store_id VARCHAR(20), customer_id VARCHAR(20), "
    "product_id VARCHAR(20), quantity INT, unit_price DECIMAL(10,2), discount_pct DECIMAL(7,4), "
    "net_unit_price DECIMAL(19,6), calculated_total DECIMAL(12,2), total_cost DECIMAL(12,2), "
    "gross_profit DECIMAL(12,2), payment_method VARCHAR(30), sales_channel VARCHAR(30)",
    "agg_daily_sales": "store_id VARCHAR(20), sales_channel VARCHAR(30), total_revenue DECIMAL(22,2), "
    "total_gross_profit DECIMAL(22,2), avg_order_value DECIMAL(16,2)",
    "agg_category_performance": "category VARCHAR(50), category_revenue DECIMAL(22,2), category_profit DECIMAL(22,2)",
}


def load_jdbc_warehouse(
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
    num_partitions: int = 8,
) -> list[str]:
    """Replace each present table in the database, dimensions first; a table
    missing from ``tables`` is skipped. Returns the names loaded, in order.
    ``num_partitions`` bounds the concurrent connections per table."""
    loaded = []
    for name in LOAD_ORDER:
        df = tables.get(name)
        if df is None:
            continue
        (
            df.write.mode("overwrite")
            .option("createTableColumnTypes", COLUMN_TYPES[name])
            .option("batchsize", batch_size)
            .option("numPartitions", num_partitions)
            .option("truncate", False)
            .jdbc(url, name, properties=dict(properties or {}))
        )
        loaded.append(name)
    return loaded
