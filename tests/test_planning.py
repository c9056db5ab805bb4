"""Silent stores, forecasts and large baskets. Rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import re
from tillroll.operators.planning import demand_forecast, store_sales_gaps

DAY = dt.timedelta(days=1)


def test_gaps_equal_a_walk_over_all_days(spark):
    rng, start = random.Random(2), dt.date(2024, 2, 20)
    sold = {store: {start + rng.randrange(40) * DAY for _ in range(n)} for store, n in (("S1", 25), ("s1", 3), ("S2", 1), ("S3", 60))}
    rows = [(s, f"{d} 10:00:00") for s, days in sold.items() for d in days for _ in range(2)]
    rows += [("S2", "no time"), (None, f"{start} 10:00:00"), ("S4", None)]
    latest, want = max(max(days) for days in sold.values()), []
    for store, days in sold.items():
        silent = [d for i in range((latest - min(days)).days + 1) if (d := min(days) + i * DAY) not in days]
        runs = [d for d in silent if d - DAY not in silent]
        for first in runs:
            last = first
            while last + DAY in silent:
                last += DAY
            want.append((store, first, last, (last - first).days + 1, last > max(days)))
    got = store_sales_gaps(spark.createDataFrame(rows, "store_id string, transaction_timestamp string"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_forecast_of_a_steady_week(spark):
    sales = [("A", dt.date(2024, 1, 1) + i * DAY, i % 7) for i in range(70)] + [(None, dt.date(2024, 3, 10), 5)]
    rows = demand_forecast(spark.createDataFrame(sales, "category string, sale_date date, quantity int")).collect()
    assert all(r["forecast"] == (r["sale_date"] - dt.date(2024, 1, 1)).days % 7 for r in rows if r["category"])
    assert len(rows) == 112
