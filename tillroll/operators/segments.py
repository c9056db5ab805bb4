"""Customers in four segments by how recently, how often and for how much they buy."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schemas as S
from tillroll.operators.customers import known_customers

SEGMENTS = 4
FIGURES = ["recency_days", "orders", "revenue"]


def customer_purchases(fact: DataFrame) -> DataFrame:
    """Per known customer: the last sale date, the number of sale lines and revenue."""
    return known_customers(fact).groupBy("customer_id").agg(
        F.max("sale_date").alias("last_sale_date"),
        F.count("*").alias("orders"),
        F.coalesce(F.sum("calculated_total"), F.lit(0)).cast(S.TOTAL).alias("revenue"),
    )


def customer_segments(purchases: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """Each customer of ``customer_purchases`` with a segment, 1 for that of the
    highest average revenue.

    Segments are the clusters of k-means over the logarithms of the three figures,
    each scaled to one deviation. Customers with equal figures share a segment, so
    there are fewer segments where fewer customers differ. ``purchases`` is read
    several times and should be a stored table.
    """
    latest = purchases.agg(F.max("last_sale_date")).first()[0]
    figures = purchases.select(
        "customer_id", F.datediff(F.lit(latest).cast("date"), "last_sale_date").alias("recency_days"), "orders", "revenue"
    )
    if latest is None:
        return figures.withColumn("segment", F.lit(1))
    logs = {name: F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))) for name in FIGURES}
    spread = figures.agg(
        *(F.avg(log).alias(f"{name}_mean") for name, log in logs.items()),
        *(F.stddev_pop(log).alias(f"{name}_deviation") for name, log in logs.items()),
    ).first()
    # A figure in which customers differ by rounding alone tells nothing.
    scaled = {
        f"scaled_{name}": (log - spread[f"{name}_mean"]) / spread[f"{name}_deviation"]
        if spread[f"{name}_deviation"] > 1e-9
        else F.lit(0.0)
        for name, log in logs.items()
    }
    placed = VectorAssembler(inputCols=list(scaled), outputCol="place").transform(figures.withColumns(scaled))
    # Equal customers are one weighted point: a start never takes a point twice.
    points = placed.groupBy(*scaled).agg(F.first("place").alias("place"), F.count("*").cast("double").alias("customers"))
    different = points.limit(segments).count()
    if different > 1:
        means = KMeans(
            k=different, featuresCol="place", weightCol="customers", predictionCol="cluster", initSteps=5, maxIter=200, tol=1e-6, seed=1
        ).fit(points)
        placed = means.transform(placed)
    else:
        placed = placed.withColumn("cluster", F.lit(0))
    clustered = placed.select("customer_id", *FIGURES, "cluster")
    order = Window.orderBy(F.desc("average"), "cluster")
    ranked = clustered.groupBy("cluster").agg(F.avg("revenue").alias("average"))
    ranked = ranked.select("cluster", F.row_number().over(order).alias("segment"))
    # One row for each segment.
    return clustered.join(F.broadcast(ranked), "cluster").select("customer_id", *FIGURES, "segment")
