"""Values at the edge of what a sale line may hold, with answers by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.functions import line_revenue, parse_sale_time, share_of
from tillroll.functions.csvline import csv_fields
from tillroll.sources.api import api_fetch_health, scan_json_envelope


def test_long_quoted_field_is_split(spark):
    field = 'a ""b"", ' * 5_000
    row = spark.createDataFrame([(f'x,"{field}",,z',)], "line string").select(csv_fields(F.col("line"))).first()
    assert row[0] == ["x", field.replace('""', '"'), "", "z"]


def test_amount_too_large_is_null(spark):
    sales = spark.createDataFrame([(2_000_000_000, "99999.00"), (2, "1.25")], "quantity int, price string")
    sales = sales.select("quantity", F.col("price").cast("decimal(19,6)").alias("net_unit_price"))
    assert [str(r[0]) for r in sales.select(line_revenue()).collect()] == ["None", "2.50"]


def test_time_followed_by_a_line_break_is_invalid(spark):
    times = spark.createDataFrame([("2024-01-05\n",), (" 2024-01-05 ",)], "t string")
    assert [r[0] is None for r in times.select(parse_sale_time(F.col("t"))).collect()] == [True, False]


def test_share_is_zero_only_for_the_whole(spark):
    rows = spark.createDataFrame([(None, 4.0), (1.0, 0.0), (1.0, None), (1.0, 4.0)], "part double, whole double")
    assert [r[0] for r in rows.select(share_of("part", "whole")).collect()] == [None, 0.0, 0.0, 0.25]


def test_json_value_of_another_kind_is_null(spark):
    # Made-up sales; each field of the second has the wrong JSON kind.
    body = """{"data": [{"transaction_id": "A1", "quantity": 3, "unit_price": 12.345, "api_ingestion_flag": true},
      {"transaction_id": 123, "store_id": true, "product_id": {"a": 1}, "quantity": "3", "unit_price": "12.5"}]}"""
    pages = spark.createDataFrame([(1, None, 200, body)], "response_id long, requested_at timestamp_ntz, http_status int, body string")
    columns = ["transaction_id", "store_id", "product_id", "quantity", "unit_price", "api_ingestion_flag"]
    first, second = scan_json_envelope(pages).orderBy("element_index").select(columns).collect()
    assert [str(v) for v in first] == ["A1", "None", "None", "3", "12.35", "True"]
    assert list(second) == [None] * 6


def test_elements_and_bodies_of_other_kinds(spark):
    """Made-up pages: an element that is no sale costs the others nothing, and text
    after the page makes it invalid."""
    bodies = [
        '{"data": [{"transaction_id": "A1", "quantity": 3.0}, 5, {"quantity": 2.5}], "count": 3}',
        '{"data": [{"transaction_id": "A2"}]} and more',
        '{"data": [{"transaction_id": "A3"}]} {"data": []}',
        '{"data": {}}',
        '[{"data": []}]',
        '{"data": [], "count": "0"}',
    ]
    rows = [(i, str(i), None, 200, b) for i, b in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "response_id long, endpoint string, requested_at timestamp_ntz, http_status int, body string")
    sales = scan_json_envelope(pages).orderBy("response_id", "element_index")
    assert [tuple(r) for r in sales.select("response_id", "element_index", "transaction_id", "quantity").collect()] == [
        (0, 0, "A1", 3), (0, 1, None, None), (0, 2, None, 3)]
    health = {r.endpoint: (r.bad_bodies, r.count_mismatch, r.ok) for r in api_fetch_health(pages).collect()}
    assert health == {"0": (0, 0, True), "5": (0, 1, True), **{i: (1, 0, False) for i in "1234"}}
