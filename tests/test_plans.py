"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import datetime as dt
import tempfile
from tillroll.operators import marts, reports
from tillroll.operators.conform import dedup_transactions, stacked_sales, timed_sales
from tillroll.operators.fact import build_fact, valid_sales
from tillroll.plans import queries
from tillroll.sources import read_inputs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_stay_in_the_jvm(spark, sf001):
    inputs = read_inputs(spark, sf001)
    fact = build_fact(inputs)
    for df in (fact, marts.daily_sales(fact), reports.filter_options(reports.fill_report_labels(fact, inputs.dim_stores))):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_dedup_limits_before_the_shuffle(spark, sf001):
    plan = _plan(dedup_transactions(stacked_sales(read_inputs(spark, sf001))))
    # The plan prints top-down: the final limit, the shuffle, then the partial
    # limit that runs in the map tasks.
    final, partial = plan.index("WindowGroupLimit"), plan.rindex("WindowGroupLimit")
    shuffle = plan.index("Exchange hashpartitioning(transaction_id")
    assert final < shuffle < partial
    assert "Partial" in plan[partial:].splitlines()[0]


def test_daily_summary_prunes_unused_columns(spark, sf001):
    plan = _plan(marts.daily_sales(build_fact(read_inputs(spark, sf001))))
    batch_scan = [line for line in plan.splitlines() if "batch_sales.parquet" in line][0]
    assert "ingested_at" not in batch_scan
