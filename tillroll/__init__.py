"""tillroll: a PySpark engine for multi-channel retail sales analytics.

Raw sale lines arrive from daily batch files, an online-sales API and partner
uploads with free-form headers. The library conforms them into one priced
sales fact with product cost and profit, checks its quality, publishes a star
schema with summary tables and views, and answers dashboard and BI questions
as composable ``DataFrame -> DataFrame`` functions that Catalyst plans.
"""

__all__ = ["schemas"]
