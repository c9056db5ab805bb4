"""Every query of the library as a function of (spark, input folder).

The input folder holds the six raw tables as Parquet (``batch_sales``,
``api_responses``, ``upload_lines``, ``dim_products``, ``dim_customers``,
``dim_stores``). Each function returns a lazy DataFrame; the jobs that write
(build, export, publish, register) do so into a new folder under the
session's shared checkpoint folder unless given one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas as S
from tillroll.operators import conform, marts, planning, reports, segments
from tillroll.operators import fact as fact_ops
from tillroll.plans.workspace import new_run_folder
from tillroll.sources import api, batch, uploads
from tillroll.sources.dimensions import scan_dimensions as _scan_dimensions
from tillroll.sources.tables import SalesInputs, read_inputs


def _fact(spark: SparkSession, input_dir: str, extra: tuple[str, ...] = ()) -> tuple[SalesInputs, DataFrame]:
    inputs = read_inputs(spark, input_dir)
    return inputs, fact_ops.build_fact(inputs, extra)


def _timed(spark: SparkSession, input_dir: str) -> tuple[SalesInputs, DataFrame]:
    inputs = read_inputs(spark, input_dir)
    return inputs, conform.timed_sales(fact_ops.valid_sales(inputs))


def _labelled(spark: SparkSession, input_dir: str) -> DataFrame:
    inputs, fact = _fact(spark, input_dir)
    return reports.fill_report_labels(fact, inputs.dim_stores)


# Sources and conforming.


def scan_sales_batches(spark: SparkSession, input_dir: str) -> DataFrame:
    return batch.scan_sales_batches(read_inputs(spark, input_dir).batch_sales)


def scan_json_envelope(spark: SparkSession, input_dir: str) -> DataFrame:
    return api.scan_json_envelope(read_inputs(spark, input_dir).api_responses)


def scan_uploads(spark: SparkSession, input_dir: str) -> DataFrame:
    return uploads.scan_uploads(read_inputs(spark, input_dir).upload_lines)


def map_column_synonyms(spark: SparkSession, input_dir: str) -> DataFrame:
    return uploads.map_column_synonyms(read_inputs(spark, input_dir).upload_lines)


def require_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    return uploads.require_columns(read_inputs(spark, input_dir).upload_lines)


def fill_default_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    return uploads.fill_default_columns(read_inputs(spark, input_dir).upload_lines)


def scan_dimensions(spark: SparkSession, input_dir: str) -> DataFrame:
    i = read_inputs(spark, input_dir)
    return _scan_dimensions(i.dim_products, i.dim_customers, i.dim_stores)


def api_fetch_health(spark: SparkSession, input_dir: str) -> DataFrame:
    return api.api_fetch_health(read_inputs(spark, input_dir).api_responses)


def fetch_api_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sales of the payload used per endpoint: its latest HTTP 200 page."""
    log = read_inputs(spark, input_dir).api_responses
    return api.payload_sales(api.latest_ok_payloads(log))


def union_sales_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    return conform.union_sales_sources(read_inputs(spark, input_dir))


def dedup_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    return conform.dedup_transactions(conform.stacked_sales(read_inputs(spark, input_dir)))


def duplicate_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    return conform.duplicate_transactions(conform.stacked_sales(read_inputs(spark, input_dir)))


def filter_valid_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    return fact_ops.valid_sales(read_inputs(spark, input_dir))


def parse_timestamps(spark: SparkSession, input_dir: str) -> DataFrame:
    return conform.parse_timestamps(conform.stacked_sales(read_inputs(spark, input_dir)))


def rejected_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    return conform.rejected_sales(fact_ops.valid_sales(read_inputs(spark, input_dir)))


# Fact steps.


def add_calendar_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    _, timed = _timed(spark, input_dir)
    return fact_ops.add_calendar_columns(timed).select(
        "transaction_id", "transaction_timestamp", "sale_date", "year", "month", "day_of_week"
    )


def add_net_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    _, timed = _timed(spark, input_dir)
    return fact_ops.add_net_revenue(timed).select("transaction_id", "net_unit_price", "calculated_total")


def join_product_cost(spark: SparkSession, input_dir: str) -> DataFrame:
    inputs, timed = _timed(spark, input_dir)
    return fact_ops.join_product_cost(timed, inputs.dim_products).select(
        "transaction_id", "product_id", "category", "cost_price"
    )


def add_cost_and_profit(spark: SparkSession, input_dir: str) -> DataFrame:
    _, fact = _fact(spark, input_dir)
    return fact.select("transaction_id", "product_id", "total_cost", "gross_profit")


# Summaries, views and extracts.


def daily_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    return marts.daily_sales(_fact(spark, input_dir)[1])


def daily_sales_sorted(spark: SparkSession, input_dir: str) -> DataFrame:
    return marts.daily_sales_sorted(daily_sales(spark, input_dir))


def category_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    return marts.category_performance(_fact(spark, input_dir)[1])


def category_performance_sorted(spark: SparkSession, input_dir: str) -> DataFrame:
    return marts.category_performance_sorted(category_performance(spark, input_dir))


def regional_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    inputs, fact = _fact(spark, input_dir)
    return marts.regional_summary(fact, inputs.dim_stores)


def sales_detailed(spark: SparkSession, input_dir: str) -> DataFrame:
    i, fact = _fact(spark, input_dir)
    return marts.sales_detailed(fact, i.dim_stores, i.dim_products, i.dim_customers)


def bi_fact_extract(spark: SparkSession, input_dir: str) -> DataFrame:
    return marts.bi_fact_extract(_fact(spark, input_dir)[1])


def bi_daily_extract(spark: SparkSession, input_dir: str) -> DataFrame:
    return marts.bi_daily_extract(daily_sales(spark, input_dir))


# Dashboard.


def fill_report_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    return _labelled(spark, input_dir)


def slice_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.slice_sales(_labelled(spark, input_dir))


def kpi_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.kpi_summary(slice_sales(spark, input_dir))


def revenue_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.revenue_trend(slice_sales(spark, input_dir))


def revenue_by_category(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.revenue_by_category(slice_sales(spark, input_dir))


def revenue_by_store(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.revenue_by_store(slice_sales(spark, input_dir))


def revenue_by_channel_payment(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.revenue_by_channel_payment(slice_sales(spark, input_dir))


def date_bounds(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.date_bounds(_fact(spark, input_dir)[1])


def filter_options(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.filter_options(_labelled(spark, input_dir))


def row_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.row_counts(read_inputs(spark, input_dir))


# Measures.


# Quality.


# Publishing.


# Further analyses.


def customer_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stores what each customer bought first, as the clustering reads it often."""
    path = f"{new_run_folder(spark, 'segments')}/purchases"
    segments.customer_purchases(_fact(spark, input_dir)[1]).write.parquet(path)
    return segments.customer_segments(spark.read.parquet(path))


def demand_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    return planning.demand_forecast(_fact(spark, input_dir)[1])


def store_sales_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    return planning.store_sales_gaps(union_sales_sources(spark, input_dir))
