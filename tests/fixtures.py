"""Small hand-made inputs covering the cleaning rules. All rows are made up
for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

from pyspark.sql import SparkSession

from tillroll import schemas as S
from tillroll.sources.tables import SalesInputs

TS = "2024-02-29 10:00:00"
LANDED = dt.datetime(2024, 3, 1, 6, 0, 0)


def _batch(rows):
    out = []
    for i, (tid, ts, store, prod, qty, price, disc, total) in enumerate(rows, start=1):
        out.append(
            (tid, ts, store, "C1", prod, qty, price, disc, total, "UPI", "In-Store", "sales_batch_1.csv", i, LANDED)
        )
    return out


def _api_body(elements):
    return json.dumps({"status": "success", "count": len(elements), "data": elements})


def _api_sale(tid, qty, price, total):
    return {
        "transaction_id": tid,
        "transaction_timestamp": TS,
        "store_id": "SA",
        "customer_id": "C1",
        "product_id": "PA",
        "quantity": qty,
        "unit_price": price,
        "discount_pct": 0.0,
        "total_amount": total,
        "payment_method": "UPI",
        "sales_channel": "Online",
        "api_ingestion_flag": True,
    }


def edge_inputs(spark: SparkSession, with_full_discount: bool = True) -> SalesInputs:
    """Batch T1..T7, API copies of T1 and T2, upload T6, two products, one store."""
    batch = [
        ("T1", TS, "SA", "PA", 2, D("10.00"), D("0.1000"), D("18.00")),
        ("T2", TS, "SA", "PA", 0, D("10.00"), D("0.0000"), D("0.00")),
        ("T3", TS, "SA", "PB", 1, D("0.25"), D("0.5000"), D("0.13")),
        ("T4", TS, "SA", "PX", 1, D("5.00"), D("0.0000"), D("5.00")),
        ("T7", "junk", "SA", "PA", 1, D("10.00"), D("0.0000"), D("10.00")),
    ]
    if with_full_discount:
        batch.append(("T5", TS, "SX", "PA", 1, D("10.00"), D("1.0000"), D("10.00")))
    api = [
        (1, "https://api.example.invalid/sales?page=1", dt.datetime(2024, 3, 1, 7), 200,
         _api_body([_api_sale("T1", 9, 10.0, 90.0), _api_sale("T2", 1, 10.0, 10.0)])),
        (2, "https://api.example.invalid/sales?page=2", dt.datetime(2024, 3, 1, 8), 500, '{"status": "error"}'),
        (3, "https://api.example.invalid/sales?page=2", dt.datetime(2024, 3, 1, 9), 200, '{"status": "success", "count": 3, "data": [{"transaction_id"'),
    ]
    uploads = [
        ("partner_a.csv", dt.datetime(2024, 3, 2), 0, "order_id,date,store,cust_id,sku,qty,price"),
        ("partner_a.csv", dt.datetime(2024, 3, 2), 1, f"T6,{TS},SA,C1,PA,3,10.00"),
        ("partner_a.csv", dt.datetime(2024, 3, 2), 2, "   "),
    ]
    products = [
        ("PA", "Hammer", "Tools", D("12.00"), D("6.00"), "Acme"),
        ("PB", "Ball", "Toys", D("0.25"), D("0.10"), "Bolt"),
    ]
    stores = [("SA", "Alpha Store", "Springfield", "North", 1000, dt.date(2020, 1, 1))]
    customers = [("C1", "Pat Example", "F", "Gold", dt.date(2021, 5, 5))]
    return SalesInputs(
        batch_sales=spark.createDataFrame(_batch(batch), S.BATCH_SALES),
        api_responses=spark.createDataFrame(api, S.API_RESPONSES),
        upload_lines=spark.createDataFrame(uploads, S.UPLOAD_LINES),
        dim_products=spark.createDataFrame(products, S.DIM_PRODUCTS),
        dim_customers=spark.createDataFrame(customers, S.DIM_CUSTOMERS),
        dim_stores=spark.createDataFrame(stores, S.DIM_STORES),
    )


def upload_lines(spark: SparkSession, files: dict[str, list[str]], at: dt.datetime = dt.datetime(2024, 3, 2)):
    """upload_lines rows for whole files given as lists of text lines."""
    rows = [(name, at, i, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, S.UPLOAD_LINES)
