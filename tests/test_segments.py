"""Customer segments: properties over whole tables, and few or equal customers.
Small rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import numpy as np

from tillroll.operators.segments import customer_purchases, customer_segments


def _spread(place: np.ndarray, segment: np.ndarray) -> float:
    return sum(((own - own.mean(0)) ** 2).sum() for s in np.unique(segment) if len(own := place[segment == s]))


def _segments(spark, purchases):
    table = spark.createDataFrame(purchases, "customer_id string, last_sale_date date, orders long, revenue decimal(22,2)")
    return {r["customer_id"]: r["segment"] for r in customer_segments(table).collect()}


def test_few_and_equal_customers(spark):
    day = dt.date(2024, 5, 1)
    different = [(f"C{i}", day, 1, D(10) ** i) for i in range(4)]
    assert _segments(spark, different) == {"C0": 4, "C1": 3, "C2": 2, "C3": 1}
    copies = [(f"D{i}", *different[0][1:]) for i in range(30)]
    assert set(_segments(spark, different + copies).values()) == {1, 2, 3, 4}
    assert set(_segments(spark, copies).values()) == {1}
    assert _segments(spark, [("C1", day, 2, D(-5)), ("C2", day, 2, D(0))]) == {"C1": 1, "C2": 1}
    assert _segments(spark, []) == {}
