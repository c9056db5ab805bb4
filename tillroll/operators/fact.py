"""From valid sale lines to the priced sales fact.

    stacked -> dedup -> validity filter -> time parse (rejects aside)
            -> calendar columns -> net revenue -> product cost (left join)
            -> cost and profit

The chain is one lazy plan. The product join is a plain left equi-join:
Spark broadcasts the catalogue when its measured size is under the
broadcast threshold and otherwise shuffles, with adaptive execution splitting
hot products.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas as S
from tillroll.functions.money import line_cost, line_revenue, net_unit_price, profit
from tillroll.operators.conform import dedup_transactions, filter_valid_sales, stacked_sales, timed_sales
from tillroll.sources.tables import SalesInputs


def add_calendar_columns(timed: DataFrame) -> DataFrame:
    """sale_date, year, month and the full English weekday name."""
    ts = F.col("transaction_timestamp")
    return timed.withColumns(
        {
            "sale_date": F.to_date(ts),
            "year": F.year(ts),
            "month": F.month(ts),
            "day_of_week": F.date_format(ts, "EEEE"),
        }
    )


def add_net_revenue(df: DataFrame) -> DataFrame:
    """net_unit_price (exact) and calculated_total (rounded to cents) from the
    sale's own price and discount; total_amount plays no part."""
    return df.withColumn("net_unit_price", net_unit_price()).withColumn("calculated_total", line_revenue())


def join_product_cost(df: DataFrame, products: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Left join to the catalogue on exact product_id, adding category and
    cost_price (and any ``extra`` product columns). A product listed n times
    gives n rows; unknown and NULL products keep one row with NULLs."""
    dim = products.select("product_id", "category", "cost_price", *extra)
    return df.join(dim, "product_id", "left")


def add_cost_and_profit(df: DataFrame) -> DataFrame:
    """total_cost and gross_profit, NULL when the cost is unknown."""
    return df.withColumn("total_cost", line_cost()).withColumn("gross_profit", profit())


def fact_from_timed(timed: DataFrame, products: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    priced = add_net_revenue(add_calendar_columns(timed))
    costed = add_cost_and_profit(join_product_cost(priced, products, extra))
    return costed.select(*S.FACT_COLUMNS, *extra)


def fact_by_month(timed: DataFrame, products: DataFrame) -> DataFrame:
    """The fact with the rows of each month together, as its writer needs them.
    Rows move before the columns that follow from others are added."""
    ts = F.col("transaction_timestamp")
    moved = join_product_cost(timed, products).withColumns({"year": F.year(ts), "month": F.month(ts)})
    priced = add_net_revenue(add_calendar_columns(moved.drop("origin", "position").hint("rebalance", "year", "month")))
    return add_cost_and_profit(priced).select(*S.FACT_COLUMNS)


def valid_sales(inputs: SalesInputs) -> DataFrame:
    """Deduplicated lines with positive quantity and amount."""
    return filter_valid_sales(dedup_transactions(stacked_sales(inputs)))


def build_fact(inputs: SalesInputs, extra: Sequence[str] = ()) -> DataFrame:
    """The priced sales fact, as a lazy plan over the raw inputs."""
    return fact_from_timed(timed_sales(valid_sales(inputs)), inputs.dim_products, extra)
