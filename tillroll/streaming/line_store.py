"""Sale lines received so far, kept in buckets of their transaction id.

A batch that touches few ids reads few buckets, however many lines came before
it. Each batch adds one folder for each bucket it has lines for. Once a bucket
has gathered ``merged_after`` folders, the next batch that adds to it writes the
bucket as a whole, and later batches start reading there.

Of batch files and API pages only the first line in dedup order is kept for each
id: such lines are never taken back, so a later line of the id can only meet
the best one. Lines of an upload are replaced as a whole by those of its next version.
They carry the batch that read the file, ``file_batch``, and count while no later
batch has read the file again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.conform import dedup_transactions

#: Buckets of a new store: small batches then read about a 64th for each id.
BUCKETS = 64
#: Folders of a bucket that one batch reads at most.
MERGED_AFTER = 16


class LineStore:
    """Sale lines under ``location``, with the precedence columns of dedup.

    A store keeps the number of buckets that it began with; ``buckets`` is the
    number for a new one.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int = BUCKETS, merged_after: int = MERGED_AFTER):
        self.spark = spark
        self.lines_path, self.list_path = f"{location}/lines", f"{location}/buckets"
        self.buckets, self.merged_after = buckets, merged_after

    def bucket_of(self, column: str = "transaction_id"):
        return F.pmod(F.xxhash64(column), F.lit(self.buckets)).cast("int")

    def _listed(self, batch_id: int) -> DataFrame:
        """(bucket, since, buckets, batch_id) of all folders of earlier batches."""
        schema = "bucket int, since bigint, buckets int, batch_id bigint"
        return self.spark.read.schema(schema).parquet(self.list_path).where(F.col("batch_id") < batch_id)

    def open(self, batch_id: int, exists: bool) -> None:
        """Take over the number of buckets of the lines before ``batch_id``."""
        first = self._listed(batch_id).select("buckets").first() if exists else None
        if first:
            self.buckets = first[0]

    def folders(self, touched: list[int], batch_id: int, exists: bool) -> dict[int, list[int]]:
        """For each touched bucket that has lines, the earlier batches whose
        folders hold them: at most ``merged_after`` for each bucket."""
        if not exists or not touched:
            return {}
        listed = self._listed(batch_id).where(F.col("bucket").isin(touched))
        since = listed.groupBy("bucket").agg(F.max("since").alias("start"))
        current = listed.join(since, "bucket").where("batch_id >= start").select("bucket", "batch_id")
        found: dict[int, list[int]] = {}
        for bucket, batch in current.collect():
            found.setdefault(bucket, []).append(batch)
        return found

    def read(self, folders: dict[int, list[int]], like: DataFrame) -> DataFrame:
        """The lines in some folders, with the columns of ``like``."""
        paths = [f"{self.lines_path}/batch_id={n}/bucket={b}" for b, batches in folders.items() for n in batches]
        if not paths:
            return like.limit(0)
        return self.spark.read.schema(like.schema).parquet(*paths)

    def add(self, new: DataFrame, current: DataFrame, folders: dict[int, list[int]], batch_id: int) -> None:
        """Keep the ``first_lines`` of a batch. ``current`` holds them and all
        earlier ones that still count, of the touched buckets."""
        full = [b for b, batches in folders.items() if len(batches) >= self.merged_after]
        bucket = self.bucket_of()
        rows = new
        if full:
            rows = new.where(~bucket.isin(full)).unionByName(first_lines(current.where(bucket.isin(full))))
        path = f"{self.lines_path}/batch_id={batch_id}"
        rows.withColumn("bucket", bucket).hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)

        # At most one row for each bucket.
        starts = {b: min(batches) for b, batches in folders.items() if b not in full}
        added = [r[0] for r in self._written(path, new).collect()]
        listed = [(b, starts.get(b, batch_id), self.buckets) for b in added]
        entries = self.spark.createDataFrame(listed, "bucket int, since bigint, buckets int")
        entries.coalesce(1).write.mode("overwrite").parquet(f"{self.list_path}/batch_id={batch_id}")

    def _written(self, path: str, like: DataFrame) -> DataFrame:
        schema = like.select("transaction_id").withColumn("bucket", F.lit(0)).schema
        return self.spark.read.schema(schema).parquet(path).select("bucket").distinct()


def first_lines(lines: DataFrame) -> DataFrame:
    """Upload lines, and of the others the first of each id."""
    others = lines.where("file_batch is null").drop("file_batch")
    first = dedup_transactions(others, keep_precedence=True).withColumn("file_batch", F.lit(None).cast("bigint"))
    return lines.where("file_batch is not null").unionByName(first)
