"""Dashboard queries: labelled fact rows, slices and the figures drawn from them.

``slice_sales`` is the single filter step; every chart aggregates its output.
When a date range is given it also adds predicates on ``year`` and ``month``,
which prune partitions of a fact read back from its partitioned Parquet
layout (a range on ``sale_date`` alone would not).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schemas as S
from tillroll.functions import parse_sale_time
from tillroll.operators.conform import dedup_transactions, stacked_sales
from tillroll.operators.fact_sql import FACT_CTES
from tillroll.sources.tables import SalesInputs

# Labels shown for rows whose label is missing.
REPORT_DEFAULTS = {
    "region": "Other / Custom",
    "category": "General Retail",
    "sales_channel": "Direct",
}


def fill_report_labels(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Fact rows left-joined to store labels on exact store_id, with report
    defaults for missing region, store name, category and channel."""
    j = fact.join(stores.select("store_id", "store_name", "region", "city"), "store_id", "left")
    return j.select(
        *[c for c in S.FACT_COLUMNS if c not in ("category", "sales_channel")],
        "store_name",
        "region",
        "city",
        "category",
        "sales_channel",
    ).select(
        *[
            F.coalesce(F.col(c), F.lit(REPORT_DEFAULTS[c])).alias(c) if c in REPORT_DEFAULTS else F.col(c)
            for c in S.FACT_COLUMNS
        ],
        F.coalesce(F.col("store_name"), F.col("store_id")).alias("store_name"),
        F.coalesce(F.col("region"), F.lit(REPORT_DEFAULTS["region"])).alias("region"),
        "city",
    )


def _month_index(year: Column, month: Column) -> Column:
    return year * 12 + month


def slice_sales(
    labelled: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    channels: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
    store_names: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    payment_methods: Sequence[str] | None = None,
) -> DataFrame:
    """Rows within [start, end] whose labels are in the given lists. ``None``
    filters nothing; an empty list matches nothing."""
    out = labelled
    if start is not None:
        out = out.where(
            (F.col("sale_date") >= F.lit(start))
            & (_month_index(F.col("year"), F.col("month")) >= start.year * 12 + start.month)
            & (F.col("year") >= start.year)
        )
    if end is not None:
        out = out.where(
            (F.col("sale_date") <= F.lit(end))
            & (_month_index(F.col("year"), F.col("month")) <= end.year * 12 + end.month)
            & (F.col("year") <= end.year)
        )
    for column, values in (
        ("sales_channel", channels),
        ("region", regions),
        ("store_name", store_names),
        ("category", categories),
        ("payment_method", payment_methods),
    ):
        if values is not None:
            out = out.where(F.col(column).isin(list(values)) if len(values) else F.lit(False))
    return out


def kpi_summary(sliced: DataFrame) -> DataFrame:
    """Headline numbers of a slice in one row."""
    agg = sliced.agg(
        F.coalesce(F.sum("calculated_total"), F.lit(0)).cast(S.TOTAL).alias("total_revenue"),
        F.coalesce(F.sum("gross_profit"), F.lit(0)).cast(S.TOTAL).alias("total_profit"),
        F.count(F.lit(1)).alias("total_orders"),
    )
    rev = F.col("total_revenue").cast("double")
    return agg.select(
        "total_revenue",
        "total_profit",
        F.when(F.col("total_revenue") > 0, F.col("total_profit").cast("double") / rev * 100)
        .otherwise(F.lit(0.0))
        .alias("profit_margin_pct"),
        "total_orders",
        F.when(F.col("total_orders") > 0, rev / F.col("total_orders")).otherwise(F.lit(0.0)).alias("avg_order_value"),
    )


def _revenue_by(sliced: DataFrame, *keys: str) -> DataFrame:
    return sliced.groupBy(*keys).agg(F.sum("calculated_total").cast(S.TOTAL).alias("revenue"))


def revenue_trend(sliced: DataFrame) -> DataFrame:
    """Revenue per sale_date; days without sales are absent."""
    return _revenue_by(sliced, "sale_date")


def revenue_by_category(sliced: DataFrame) -> DataFrame:
    return _revenue_by(sliced, "category")


def revenue_by_store(sliced: DataFrame) -> DataFrame:
    """Per region and store name as stored; stores sharing a name merge."""
    return _revenue_by(sliced, "region", "store_name")


def revenue_by_channel_payment(sliced: DataFrame) -> DataFrame:
    """Channel x payment revenue with per-channel subtotals (level 1) and a
    grand total (level 3); detail rows are level 0."""
    return (
        sliced.rollup("sales_channel", "payment_method")
        .agg(F.grouping_id().cast("int").alias("level"), F.sum("calculated_total").cast(S.TOTAL).alias("revenue"))
        .select("sales_channel", "payment_method", "level", "revenue")
    )


def date_bounds(fact: DataFrame) -> DataFrame:
    return fact.agg(F.min("sale_date").alias("min_date"), F.max("sale_date").alias("max_date"))


FILTERS = [("channel", "sales_channel"), ("region", "region"), ("store_name", "store_name"), ("category", "category")]


def filter_options(labelled: DataFrame) -> DataFrame:
    """Distinct filled labels per filter, numbered in code point order. One
    scan unpivots the four columns; the distinct runs with partial
    aggregation, and only the small distinct set is ranked."""
    long = labelled.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("filter"), F.col(col).alias("value")) for name, col in FILTERS])
        ).alias("o")
    ).select("o.filter", "o.value")
    distinct = long.where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("filter").orderBy("value")
    return distinct.withColumn("ordinal", F.row_number().over(w).cast("int"))


def row_counts(inputs: SalesInputs) -> DataFrame:
    """Rows at each stage of the build, and the rows each stage removed."""
    stacked = stacked_sales(inputs)
    raw = stacked.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
    raw = raw.select(F.concat(F.lit("raw_"), F.col("source")).alias("stage"), "rows")
    # Every raw stage appears even when its source is empty.
    stages = (
        stacked.sparkSession.createDataFrame([("raw_batch",), ("raw_api",), ("raw_upload",)], "stage string")
        .join(raw, "stage", "left")
        .select("stage", F.coalesce("rows", F.lit(0)).alias("rows"))
    )

    # All later stages from one pass; a sale is in the fact once for each time
    # its product is listed, at least once.
    listed = inputs.dim_products.groupBy("product_id").agg(F.count(F.lit(1)).alias("_listed"))
    valid = F.coalesce((F.col("quantity") > 0) & (F.col("total_amount") > 0), F.lit(False))
    timed = parse_sale_time(F.col("transaction_timestamp")).isNotNull()
    judged = dedup_transactions(stacked).select("product_id", valid.alias("_valid"), (valid & timed).alias("_timed"))
    later = judged.join(listed, "product_id", "left").agg(
        F.count(F.lit(1)).alias("deduplicated"),
        F.count_if("_valid").alias("valid"),
        F.count_if(F.col("_valid") & ~F.col("_timed")).alias("rejected"),
        F.coalesce(F.sum(F.when(F.col("_timed"), F.coalesce("_listed", F.lit(1)))), F.lit(0)).alias("fact"),
    )
    counts = stages.unionByName(later.unpivot([], later.columns, "stage", "rows"))
    total = F.sum(F.when(F.col("stage").startswith("raw_"), F.col("rows"))).over(Window.partitionBy())
    dedup_rows = F.max(F.when(F.col("stage") == "deduplicated", F.col("rows"))).over(Window.partitionBy())
    return counts.select(
        "stage",
        F.col("rows").cast("bigint"),
        F.when(F.col("stage") == "deduplicated", total - F.col("rows"))
        .when(F.col("stage") == "valid", dedup_rows - F.col("rows"))
        .cast("bigint")
        .alias("removed"),
    )


LABELLED_CTES = FACT_CTES.rstrip() + """,
labelled AS (
  SELECT f.transaction_id, f.transaction_timestamp, f.store_id, f.customer_id, f.product_id, f.quantity,
    f.unit_price, f.discount_pct, f.total_amount, f.payment_method,
    coalesce(f.sales_channel, 'Direct') AS sales_channel, f.sale_date, f.year, f.month, f.day_of_week,
    coalesce(f.category, 'General Retail') AS category, f.cost_price, f.net_unit_price, f.calculated_total,
    f.total_cost, f.gross_profit, f.source,
    coalesce(s.store_name, f.store_id) AS store_name, coalesce(s.region, 'Other / Custom') AS region, s.city
  FROM fact f LEFT JOIN dim_stores s ON f.store_id = s.store_id
)
"""

FILL_REPORT_LABELS_SQL = LABELLED_CTES + "SELECT * FROM labelled"
SLICE_SALES_SQL = FILL_REPORT_LABELS_SQL

KPI_SUMMARY_SQL = LABELLED_CTES + """
SELECT CAST(coalesce(sum(calculated_total), 0) AS DECIMAL(22,2)) AS total_revenue,
  CAST(coalesce(sum(gross_profit), 0) AS DECIMAL(22,2)) AS total_profit,
  CASE WHEN coalesce(sum(calculated_total), 0) > 0
       THEN CAST(coalesce(sum(gross_profit), 0) AS DOUBLE) / CAST(sum(calculated_total) AS DOUBLE) * 100 ELSE 0 END
    AS profit_margin_pct,
  count(*) AS total_orders,
  CASE WHEN count(*) > 0 THEN CAST(coalesce(sum(calculated_total), 0) AS DOUBLE) / count(*) ELSE 0 END
    AS avg_order_value
FROM labelled
"""

REVENUE_TREND_SQL = LABELLED_CTES + (
    "SELECT sale_date, CAST(sum(calculated_total) AS DECIMAL(22,2)) AS revenue FROM labelled GROUP BY sale_date"
)
REVENUE_BY_CATEGORY_SQL = LABELLED_CTES + (
    "SELECT category, CAST(sum(calculated_total) AS DECIMAL(22,2)) AS revenue FROM labelled GROUP BY category"
)
REVENUE_BY_STORE_SQL = LABELLED_CTES + (
    "SELECT region, store_name, CAST(sum(calculated_total) AS DECIMAL(22,2)) AS revenue "
    "FROM labelled GROUP BY region, store_name"
)
REVENUE_BY_CHANNEL_PAYMENT_SQL = LABELLED_CTES + """
SELECT sales_channel, payment_method, CAST(grouping(sales_channel, payment_method) AS INTEGER) AS level,
  CAST(sum(calculated_total) AS DECIMAL(22,2)) AS revenue
FROM labelled GROUP BY ROLLUP (sales_channel, payment_method)
"""
DATE_BOUNDS_SQL = FACT_CTES + "SELECT min(sale_date) AS min_date, max(sale_date) AS max_date FROM fact"
FILTER_OPTIONS_SQL = LABELLED_CTES + """,
opts AS (
  SELECT DISTINCT 'channel' AS filter, sales_channel AS value FROM labelled WHERE sales_channel IS NOT NULL
  UNION SELECT DISTINCT 'region', region FROM labelled WHERE region IS NOT NULL
  UNION SELECT DISTINCT 'store_name', store_name FROM labelled WHERE store_name IS NOT NULL
  UNION SELECT DISTINCT 'category', category FROM labelled WHERE category IS NOT NULL
)
SELECT filter, value, CAST(row_number() OVER (PARTITION BY filter ORDER BY value) AS INTEGER) AS ordinal FROM opts
"""
ROW_COUNTS_SQL = FACT_CTES.rstrip() + """,
rejected AS (SELECT * FROM parsed WHERE ts IS NULL),
counts AS (
  SELECT 'raw_batch' AS stage, (SELECT count(*) FROM stacked WHERE source = 'batch') AS rows
  UNION ALL SELECT 'raw_api', (SELECT count(*) FROM stacked WHERE source = 'api')
  UNION ALL SELECT 'raw_upload', (SELECT count(*) FROM stacked WHERE source = 'upload')
  UNION ALL SELECT 'deduplicated', (SELECT count(*) FROM deduped)
  UNION ALL SELECT 'valid', (SELECT count(*) FROM valid)
  UNION ALL SELECT 'rejected', (SELECT count(*) FROM rejected)
  UNION ALL SELECT 'fact', (SELECT count(*) FROM fact)
)
SELECT stage, CAST(rows AS BIGINT) AS rows,
  CAST(CASE WHEN stage = 'deduplicated' THEN (SELECT count(*) FROM stacked) - rows
       WHEN stage = 'valid' THEN (SELECT count(*) FROM deduped) - rows END AS BIGINT) AS removed
FROM counts
"""
