"""Silent stores and the demand of the next weeks, from daily totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.timeparse import parse_sale_time

#: Days that are forecast, and as many that test it.
HORIZON = 28
#: Weeks whose same weekday a forecast averages.
WEEKS = 8


def store_sales_gaps(lines: DataFrame) -> DataFrame:
    """Runs of days on which a store sent no sale line at all, of any quantity or
    amount, from the day after one of its sale days to the day before the next.
    A store that has not sold again is silent up to the latest sale day of any."""
    day = F.to_date(parse_sale_time(F.col("transaction_timestamp")))
    dated = lines.where("store_id is not null").select("store_id", day.alias("day")).where("day is not null")
    days = dated.groupBy("store_id", "day").agg(F.count("*").alias("lines"))
    latest = days.agg(F.max(F.struct("day", "store_id", "lines"))["day"]).scalar()
    following = F.lead("day").over(Window.partitionBy("store_id").orderBy("day"))
    gaps = days.select(
        "store_id",
        F.date_add("day", 1).alias("gap_start"),
        F.coalesce(F.date_sub(following, 1), latest).alias("gap_end"),
        following.isNull().alias("ongoing"),
    )
    return gaps.where("gap_end >= gap_start").select(
        "store_id", "gap_start", "gap_end", (F.datediff("gap_end", "gap_start") + 1).alias("days"), "ongoing"
    )


def demand_forecast(fact: DataFrame, horizon: int = HORIZON, weeks: int = WEEKS) -> DataFrame:
    """Units per category and day: for the last ``horizon`` known days as they would
    have been forecast before them, with the ``actual`` ones, and for as many days
    to come. A forecast is the mean of the same weekday in the last ``weeks`` known
    weeks; days without sales count as 0, days before the first sale do not."""
    daily = fact.groupBy("category", "sale_date").agg(F.sum("quantity").alias("units"))
    total = F.struct("sale_date", "units")
    ends = daily.agg(F.struct(F.min(total)["sale_date"].alias("first"), F.max(total)["sale_date"].alias("last"))).scalar()
    # A category has one entry for each day.
    series = daily.groupBy("category").agg(F.map_from_entries(F.collect_list(total)).alias("units")).withColumn("ends", ends)
    day, last, first = F.col("sale_date"), F.col("ends.last"), F.col("ends.first")
    dates = F.sequence(F.date_sub(last, horizon - 1), F.date_add(last, horizon))
    days = series.select("category", "units", "ends", F.explode(dates).alias("sale_date"))
    known = F.when(day > last, last).otherwise(F.date_sub(last, horizon))
    nearest = F.ceil(F.datediff(day, known) / 7).cast("int")

    def sold(on: Column) -> Column:
        return F.coalesce(F.try_element_at("units", on), F.lit(0))

    earlier = F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda week: F.date_sub(day, (nearest + week) * 7))
    earlier = F.filter(earlier, lambda date: date >= first)
    mean = F.aggregate(earlier, F.lit(0).cast("double"), lambda sum_, date: sum_ + sold(date)) / F.size(earlier)
    return days.select(
        "category",
        "sale_date",
        F.when(day > last, "future").otherwise("test").alias("period"),
        F.when(day <= last, sold(day)).cast("long").alias("actual"),
        F.when(F.size(earlier) > 0, mean).otherwise(0.0).alias("forecast"),
    )
