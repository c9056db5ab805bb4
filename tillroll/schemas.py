"""Declared schemas and canonical names of the sales warehouse.

Every reader applies one of these schemas instead of inferring one, so a
column that is missing or mistyped at the source shows up as NULL rather than
silently changing the shape of the fact.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
LINE_AMOUNT = T.DecimalType(12, 2)
DISCOUNT = T.DecimalType(7, 4)
NET_PRICE = T.DecimalType(19, 6)
TOTAL = T.DecimalType(22, 2)
AVERAGE = T.DecimalType(16, 2)

# The eleven fields of a sale line, in their canonical order.
SALE_FIELDS: list[tuple[str, T.DataType]] = [
    ("transaction_id", T.StringType()),
    ("transaction_timestamp", T.StringType()),
    ("store_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("product_id", T.StringType()),
    ("quantity", T.IntegerType()),
    ("unit_price", MONEY),
    ("discount_pct", DISCOUNT),
    ("total_amount", LINE_AMOUNT),
    ("payment_method", T.StringType()),
    ("sales_channel", T.StringType()),
]
SALE_COLUMNS = [name for name, _ in SALE_FIELDS]

# The seven columns an upload must carry to be usable.
REQUIRED_UPLOAD_COLUMNS = [
    "transaction_id",
    "transaction_timestamp",
    "store_id",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
]

# Source precedence used by deduplication: earlier wins.
SOURCES = ["batch", "api", "upload"]


def struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BATCH_SALES = struct(
    SALE_FIELDS
    + [
        ("source_file", T.StringType()),
        ("line_number", T.IntegerType()),
        ("ingested_at", T.TimestampNTZType()),
    ]
)

API_RESPONSES = struct(
    [
        ("response_id", T.LongType()),
        ("endpoint", T.StringType()),
        ("requested_at", T.TimestampNTZType()),
        ("http_status", T.IntegerType()),
        ("body", T.StringType()),
    ]
)

UPLOAD_LINES = struct(
    [
        ("file_name", T.StringType()),
        ("uploaded_at", T.TimestampNTZType()),
        ("line_no", T.IntegerType()),
        ("line", T.StringType()),
    ]
)

DIM_PRODUCTS = struct(
    [
        ("product_id", T.StringType()),
        ("product_name", T.StringType()),
        ("category", T.StringType()),
        ("unit_price", MONEY),
        ("cost_price", MONEY),
        ("supplier", T.StringType()),
    ]
)

DIM_CUSTOMERS = struct(
    [
        ("customer_id", T.StringType()),
        ("customer_name", T.StringType()),
        ("gender", T.StringType()),
        ("loyalty_tier", T.StringType()),
        ("join_date", T.DateType()),
    ]
)

DIM_STORES = struct(
    [
        ("store_id", T.StringType()),
        ("store_name", T.StringType()),
        ("city", T.StringType()),
        ("region", T.StringType()),
        ("square_feet", T.IntegerType()),
        ("opened_date", T.DateType()),
    ]
)

# One element of the API envelope's data array.
API_SALE = struct(SALE_FIELDS + [("api_ingestion_flag", T.BooleanType())])

# Sale lines of any source after stacking, before deduplication.
SOURCED_SALES = struct(
    SALE_FIELDS
    + [("source", T.StringType()), ("origin", T.StringType()), ("position", T.LongType())]
)

FACT_FIELDS: list[tuple[str, T.DataType]] = [
    ("transaction_id", T.StringType()),
    ("transaction_timestamp", T.TimestampNTZType()),
    ("store_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("product_id", T.StringType()),
    ("quantity", T.IntegerType()),
    ("unit_price", MONEY),
    ("discount_pct", DISCOUNT),
    ("total_amount", LINE_AMOUNT),
    ("payment_method", T.StringType()),
    ("sales_channel", T.StringType()),
    ("sale_date", T.DateType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("day_of_week", T.StringType()),
    ("category", T.StringType()),
    ("cost_price", MONEY),
    ("net_unit_price", NET_PRICE),
    ("calculated_total", LINE_AMOUNT),
    ("total_cost", LINE_AMOUNT),
    ("gross_profit", LINE_AMOUNT),
    ("source", T.StringType()),
]
FACT_COLUMNS = [name for name, _ in FACT_FIELDS]
FACT_SALES = struct(FACT_FIELDS)

# Fact columns that the warehouse declares NOT NULL.
FACT_NOT_NULL = [
    "transaction_id",
    "transaction_timestamp",
    "sale_date",
    "store_id",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "net_unit_price",
    "calculated_total",
    "total_cost",
    "gross_profit",
]

# The six published tables and their primary keys.
PUBLISHED_TABLES = [
    "fact_sales",
    "dim_stores",
    "dim_products",
    "dim_customers",
    "agg_daily_sales",
    "agg_category_performance",
]
