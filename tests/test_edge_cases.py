"""Cleaning, pricing and gating rules on small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from decimal import Decimal as D

import pytest

from tests import fixtures
from tillroll.operators import conform, reports
from tillroll.operators.fact import build_fact, valid_sales
from tillroll.plans import  queries
from tillroll.sources import uploads


def test_invalid_first_copy_hides_valid_copy(spark):
    valid = {r.transaction_id for r in valid_sales(fixtures.edge_inputs(spark)).collect()}
    assert "T2" not in valid


def test_rejects_and_counts(spark):
    inputs = fixtures.edge_inputs(spark)
    rejected = conform.rejected_sales(valid_sales(inputs)).collect()
    assert [(r.transaction_id, r.reason) for r in rejected] == [("T7", "invalid_timestamp")]
    counts = {r.stage: (r.rows, r.removed) for r in reports.row_counts(inputs).collect()}
    assert counts["raw_batch"] == (6, None) and counts["raw_api"] == (2, None) and counts["raw_upload"] == (1, None)
    assert counts["deduplicated"] == (7, 2) and counts["valid"] == (6, 1)
    assert counts["rejected"][0] == 1 and counts["fact"][0] == 5


def test_duplicates_report_the_winner(spark):
    dups = conform.duplicate_transactions(conform.stacked_sales(fixtures.edge_inputs(spark))).collect()
    got = sorted((r.transaction_id, r.source, r.kept_source, r.differs) for r in dups)
    assert got == [("T1", "api", "batch", True), ("T2", "api", "batch", True)]


def test_upload_headers(spark):
    lines = fixtures.upload_lines(spark, {
        "a.csv": [" ID ,Order_Date,Location_ID,User_ID,Prod_ID, QTY ,Rate,Category", "U1,2024-01-05,S1,C1,P1,3.0,2.50,Toys"],
        "b.csv": ["order_id,id,created_at,store_id,customer_id,product_id,Quantity,cost_per_unit,channel,total_amount",
                  'U2,X2,2024-01-05 10:00:00,S1,C1,P1,2,"1,000.00",Web,'],
        "c.csv": ["sales_id,datetime,store,cust_id,sku,price", "U3,2024-01-05,S1,C1,P1,2.00"],
    })
    mapped = {(r.file_name, r.header): r.canonical for r in uploads.map_column_synonyms(lines).collect()}
    assert mapped[("a.csv", " ID ")] == "transaction_id" and mapped[("a.csv", " QTY ")] == "quantity"
    assert mapped[("a.csv", "Category")] is None
    assert mapped[("b.csv", "order_id")] == "transaction_id" and mapped[("b.csv", "id")] is None
    assert mapped[("b.csv", "channel")] == "sales_channel"
    missing = {r.file_name: r.missing for r in uploads.require_columns(lines).collect()}
    assert missing == {"c.csv": ["quantity"]}
    defaults = sorted((r.file_name, r.column_name) for r in uploads.fill_default_columns(lines).collect())
    assert defaults == [("a.csv", "discount_pct"), ("a.csv", "payment_method"), ("a.csv", "sales_channel"),
                        ("b.csv", "discount_pct"), ("b.csv", "payment_method")]
    rows = {r.transaction_id: r for r in uploads.scan_uploads(lines).collect()}
    assert sorted(rows) == ["U1", "U2"]
    assert rows["U1"].quantity == 3 and rows["U1"].total_amount == D("7.50")
    assert rows["U2"].unit_price is None and rows["U2"].total_amount is None and rows["U2"].sales_channel == "Web"


def test_newer_upload_version_replaces_older(spark):
    old = fixtures.upload_lines(spark, {"f.csv": ["txn_id,timestamp,store,cust_id,sku,qty,price", "V1,2024-01-05,S1,C1,P1,1,1.00"]},
                                at=dt.datetime(2024, 1, 1))
    new = fixtures.upload_lines(spark, {"f.csv": ["txn_id,timestamp,store,cust_id,sku,qty,price", "V2,2024-01-05,S1,C1,P1,1,1.00"]},
                                at=dt.datetime(2024, 2, 1))
    assert [r.transaction_id for r in uploads.scan_uploads(old.unionByName(new)).collect()] == ["V2"]


def test_slice_parameters(spark):
    inputs = fixtures.edge_inputs(spark)
    labelled = reports.fill_report_labels(build_fact(inputs), inputs.dim_stores)
    assert reports.slice_sales(labelled, channels=[]).count() == 0
    assert reports.slice_sales(labelled, categories=["General Retail"]).count() == 1
    assert reports.slice_sales(labelled, regions=["Other / Custom"]).count() == 1
    assert reports.slice_sales(labelled, start=dt.date(2024, 3, 1)).count() == 0
    assert reports.slice_sales(labelled, start=dt.date(2024, 2, 29), end=dt.date(2024, 2, 29)).count() == 5
    kpi = reports.kpi_summary(reports.slice_sales(labelled, channels=[])).first()
    assert (kpi.total_revenue, kpi.total_orders, kpi.avg_order_value, kpi.profit_margin_pct) == (D("0"), 0, 0.0, 0.0)
