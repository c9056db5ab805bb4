"""Live page fetching with an injected fetch function; the pages are made up
for the test."""

from __future__ import annotations

import json
import tempfile

from tillroll.sources import api


def _page(*ids):
    data = [
        {"transaction_id": i, "transaction_timestamp": "2024-01-02 10:00:00", "store_id": "S1", "customer_id": "C1",
         "product_id": "P1", "quantity": 1, "unit_price": 2.5, "discount_pct": 0.0, "total_amount": 2.5,
         "payment_method": "UPI", "sales_channel": "Online", "api_ingestion_flag": True}
        for i in ids
    ]
    return json.dumps({"status": "success", "count": len(data), "data": data})


def fake_fetch(url, timeout):
    assert timeout == 10.0
    if url.endswith("page=1"):
        return 200, _page("A1", "A2")
    if url.endswith("page=2"):
        return 200, _page()
    if url.endswith("page=3"):
        raise TimeoutError("read timed out")
    return 500, '{"status": "error"}'


def test_fetch_fallback_and_landing(spark):
    requests = spark.createDataFrame(
        [
            ("https://api.example.invalid/sales?page=1", _page("SAVED1")),
            ("https://api.example.invalid/sales?page=2", _page("SAVED2")),
            ("https://api.example.invalid/sales?page=3", _page("SAVED3")),
            ("https://api.example.invalid/sales?page=4", _page("SAVED4")),
            ("https://api.example.invalid/sales?page=5", None),
        ],
        "endpoint string, fallback_body string",
    ).repartition(3)
    log = api.fetch_api_pages(requests, fetch=fake_fetch)
    landed = api.land_fetch_log(log, tempfile.mkdtemp(prefix="run-") + "/fetch_log")
    errors = {r.endpoint[-1]: r.error for r in landed.where("http_status IS NULL").collect()}
    assert list(errors) == ["3"] and errors["3"].startswith("TimeoutError")
    sales = api.payload_sales(api.used_payloads(landed)).collect()
    got = sorted((r.endpoint[-1], r.transaction_id) for r in sales)
    assert got == [("1", "A1"), ("1", "A2"), ("3", "SAVED3"), ("4", "SAVED4")]
    health = {r.endpoint[-1]: r for r in api.api_fetch_health(landed.where("NOT from_fallback")).collect()}
    assert health["3"].timeouts == 1 and not health["3"].ok
    assert health["4"].failures == 1 and health["2"].ok and health["2"].count_mismatch == 0
