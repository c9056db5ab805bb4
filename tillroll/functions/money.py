"""Exact decimal pricing expressions.

Money stays decimal end to end; ``round`` on decimals rounds half away from
zero, so 0.125 becomes 0.13 and -0.125 becomes -0.13. None of these
expressions can raise, whatever the session's ANSI mode: an amount too large
for its type is NULL, and a division by zero gives 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import LINE_AMOUNT, NET_PRICE



def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_unit_price(unit_price: Column | str = "unit_price", discount: Column | str = "discount_pct") -> Column:
    """unit_price x (1 - discount), exact and never rounded: decimal(19,6)."""
    return (_c(unit_price) * (F.lit(1).cast("decimal(1,0)") - _c(discount))).cast(NET_PRICE)


def line_revenue(quantity: Column | str = "quantity", net_price: Column | str = "net_unit_price") -> Column:
    """round(quantity x net unit price, 2): decimal(12,2)."""
    return F.round(_c(quantity).cast("decimal(10,0)") * _c(net_price), 2).try_cast(LINE_AMOUNT)


def line_cost(quantity: Column | str = "quantity", cost_price: Column | str = "cost_price") -> Column:
    """round(quantity x unit cost, 2): decimal(12,2); NULL for unknown cost."""
    return F.round(_c(quantity).cast("decimal(10,0)") * _c(cost_price), 2).try_cast(LINE_AMOUNT)


def profit(revenue: Column | str = "calculated_total", cost: Column | str = "total_cost") -> Column:
    """round(revenue - cost, 2): decimal(12,2)."""
    return F.round(_c(revenue) - _c(cost), 2).try_cast(LINE_AMOUNT)


def share_of(part: Column | str, whole: Column | str) -> Column:
    """part / whole as a double; 0 when the whole is 0 or NULL, and NULL when
    only the part is."""
    w = _c(whole).cast("double")
    return F.when(w.isNull() | (w == 0), F.lit(0.0)).otherwise(_c(part).cast("double") / w)


def safe_div(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; 0 when either side is NULL or the
    denominator is 0."""
    n = _c(numerator).cast("double")
    d = _c(denominator).cast("double")
    return F.when(n.isNull() | d.isNull() | (d == 0), F.lit(0.0)).otherwise(n / d)
