"""Summary tables, warehouse views and BI extracts derived from the fact.

All aggregates are two-phase hash aggregations (partial sums before the
shuffle), so a hot store or day costs no more than its share of map tasks.
Sums of money stay exact: decimal(12,2) lines sum to decimal(22,2).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import schemas as S
from tillroll.operators.fact_sql import FACT_CTES


def rounded_mean(c: str) -> Column:
    """Mean of the non-NULL values of a money column, rounded half up to
    cents: the exact sum divided by the count, so no intermediate rounding
    changes the result. NULL when there are no values."""
    return F.round(F.try_divide(F.sum(c), F.count(c)), 2).cast(S.AVERAGE)


def daily_sales(fact: DataFrame) -> DataFrame:
    """Per sale_date, store_id and sales_channel (NULL keys are groups)."""
    return fact.groupBy("sale_date", "store_id", "sales_channel").agg(
        F.count("transaction_id").alias("total_transactions"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        F.sum("calculated_total").cast(S.TOTAL).alias("total_revenue"),
        F.sum("gross_profit").cast(S.TOTAL).alias("total_gross_profit"),
        rounded_mean("calculated_total").alias("avg_order_value"),
    )


def daily_sales_sorted(daily: DataFrame) -> DataFrame:
    """Export order: sale_date, store_id, sales_channel ascending, NULLs first."""
    return daily.orderBy(
        F.asc_nulls_first("sale_date"), F.asc_nulls_first("store_id"), F.asc_nulls_first("sales_channel")
    )


def category_performance(fact: DataFrame) -> DataFrame:
    """Per category, year and month; NULL category is its own group."""
    return fact.groupBy("category", "year", "month").agg(
        F.count("transaction_id").alias("transactions_count"),
        F.sum("calculated_total").cast(S.TOTAL).alias("category_revenue"),
        F.sum("gross_profit").cast(S.TOTAL).alias("category_profit"),
    )


def category_performance_sorted(perf: DataFrame) -> DataFrame:
    """Highest revenue first (NULL last), then category, year, month."""
    return perf.orderBy(
        F.desc_nulls_last("category_revenue"),
        F.asc_nulls_first("category"),
        F.asc_nulls_first("year"),
        F.asc_nulls_first("month"),
    )


def regional_summary(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales of known stores per region and city as stored. The store list is
    an inner join, so unknown stores drop out and a store listed twice counts
    twice."""
    j = fact.join(stores.select("store_id", "region", "city"), "store_id", "inner")
    return j.groupBy("region", "city").agg(
        F.count_distinct("transaction_id").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_items_sold"),
        F.sum("calculated_total").cast(S.TOTAL).alias("total_revenue"),
        F.sum("gross_profit").cast(S.TOTAL).alias("total_profit"),
        F.try_divide(F.sum("calculated_total").cast("double"), F.count("calculated_total")).alias(
            "avg_order_value"
        ),
    )


def sales_detailed(fact: DataFrame, stores: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Each fact row with store, product and customer attributes. The three
    ids come from the dimension side, so orphans show NULL ids."""
    f = fact.alias("f")
    s = stores.select("store_id", "store_name", "city", "region").alias("s")
    p = products.select("product_id", "product_name", "category").alias("p")
    c = customers.select("customer_id", "customer_name", "loyalty_tier").alias("c")
    j = (
        f.join(s, F.col("f.store_id") == F.col("s.store_id"), "left")
        .join(p, F.col("f.product_id") == F.col("p.product_id"), "left")
        .join(c, F.col("f.customer_id") == F.col("c.customer_id"), "left")
    )
    return j.select(
        "f.transaction_id",
        "f.transaction_timestamp",
        "f.sale_date",
        "f.payment_method",
        "f.sales_channel",
        "f.quantity",
        "f.unit_price",
        "f.discount_pct",
        F.col("f.calculated_total").alias("revenue"),
        "f.total_cost",
        "f.gross_profit",
        F.col("s.store_id").alias("store_id"),
        "s.store_name",
        F.col("s.city").alias("store_city"),
        F.col("s.region").alias("store_region"),
        F.col("p.product_id").alias("product_id"),
        "p.product_name",
        F.col("p.category").alias("product_category"),
        F.col("c.customer_id").alias("customer_id"),
        "c.customer_name",
        "c.loyalty_tier",
    )


BI_FACT_COLUMNS = [
    "transaction_id",
    "transaction_timestamp",
    "sale_date",
    "store_id",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "discount_pct",
    "revenue",
    "total_cost",
    "gross_profit",
    "payment_method",
    "sales_channel",
]


def bi_fact_extract(fact: DataFrame) -> DataFrame:
    """The fact's BI columns, calculated_total named revenue."""
    return fact.withColumnRenamed("calculated_total", "revenue").select(*BI_FACT_COLUMNS)


def bi_daily_extract(daily: DataFrame) -> DataFrame:
    """All eight columns of the daily summary."""
    return daily.select(
        "sale_date",
        "store_id",
        "sales_channel",
        "total_transactions",
        "total_units_sold",
        "total_revenue",
        "total_gross_profit",
        "avg_order_value",
    )


# Mean of money rounded half up to cents, computed in integer cents.
_ROUNDED_MEAN_SQL = """CAST(CASE WHEN count({c}) = 0 THEN NULL
      WHEN sum({c}) >= 0 THEN ((2 * CAST(sum({c}) * 100 AS HUGEINT) + count({c})) // (2 * count({c}))) / 100
      ELSE -((2 * CAST(-sum({c}) * 100 AS HUGEINT) + count({c})) // (2 * count({c}))) / 100 END AS DECIMAL(16,2))"""

DAILY_SALES_SQL = FACT_CTES + f"""
SELECT sale_date, store_id, sales_channel,
  count(transaction_id) AS total_transactions,
  CAST(sum(quantity) AS BIGINT) AS total_units_sold,
  CAST(sum(calculated_total) AS DECIMAL(22,2)) AS total_revenue,
  CAST(sum(gross_profit) AS DECIMAL(22,2)) AS total_gross_profit,
  {_ROUNDED_MEAN_SQL.format(c="calculated_total")} AS avg_order_value
FROM fact GROUP BY sale_date, store_id, sales_channel
"""

DAILY_SALES_SORTED_SQL = (
    "SELECT * FROM (" + DAILY_SALES_SQL + ") d ORDER BY sale_date NULLS FIRST, store_id NULLS FIRST, sales_channel NULLS FIRST"
)

CATEGORY_PERFORMANCE_SQL = FACT_CTES + """
SELECT category, year, month,
  count(transaction_id) AS transactions_count,
  CAST(sum(calculated_total) AS DECIMAL(22,2)) AS category_revenue,
  CAST(sum(gross_profit) AS DECIMAL(22,2)) AS category_profit
FROM fact GROUP BY category, year, month
"""

CATEGORY_PERFORMANCE_SORTED_SQL = (
    "SELECT * FROM (" + CATEGORY_PERFORMANCE_SQL + ") c ORDER BY category_revenue DESC NULLS LAST, "
    "category NULLS FIRST, year NULLS FIRST, month NULLS FIRST"
)

REGIONAL_SUMMARY_SQL = FACT_CTES + """
SELECT s.region, s.city,
  count(DISTINCT f.transaction_id) AS total_orders,
  CAST(sum(f.quantity) AS BIGINT) AS total_items_sold,
  CAST(sum(f.calculated_total) AS DECIMAL(22,2)) AS total_revenue,
  CAST(sum(f.gross_profit) AS DECIMAL(22,2)) AS total_profit,
  avg(CAST(f.calculated_total AS DOUBLE)) AS avg_order_value
FROM fact f JOIN dim_stores s ON f.store_id = s.store_id
GROUP BY s.region, s.city
"""

SALES_DETAILED_SQL = FACT_CTES + """
SELECT f.transaction_id, f.transaction_timestamp, f.sale_date, f.payment_method, f.sales_channel, f.quantity,
  f.unit_price, f.discount_pct, f.calculated_total AS revenue, f.total_cost, f.gross_profit,
  s.store_id, s.store_name, s.city AS store_city, s.region AS store_region,
  p.product_id, p.product_name, p.category AS product_category,
  c.customer_id, c.customer_name, c.loyalty_tier
FROM fact f
LEFT JOIN dim_stores s ON f.store_id = s.store_id
LEFT JOIN dim_products p ON f.product_id = p.product_id
LEFT JOIN dim_customers c ON f.customer_id = c.customer_id
"""

BI_FACT_EXTRACT_SQL = FACT_CTES + """
SELECT transaction_id, transaction_timestamp, sale_date, store_id, customer_id, product_id, quantity, unit_price,
  discount_pct, calculated_total AS revenue, total_cost, gross_profit, payment_method, sales_channel
FROM fact
"""

BI_DAILY_EXTRACT_SQL = DAILY_SALES_SQL
