"""Column expressions shared by the operators; all JVM-side built-ins."""

from tillroll.functions.money import line_cost, line_revenue, net_unit_price, profit, safe_div, share_of
from tillroll.functions.timeparse import parse_sale_time, valid_sale_time_text

__all__ = [
    "line_cost",
    "line_revenue",
    "net_unit_price",
    "parse_sale_time",
    "profit",
    "safe_div",
    "share_of",
    "valid_sale_time_text",
]
