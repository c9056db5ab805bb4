"""Streaming and incremental maintenance of the sales fact.

Raw inputs land as Parquet files in three folders (``batch_sales``,
``api_responses``, ``upload_lines``) of a landing area. One streaming query
reads all three, and each micro-batch is merged into the fact by
``FactMerger.merge``:

1. Uploads are conformed from all lines of the files that the batch has lines of,
   since a file may arrive over several batches and a newer version replaces it
   as a whole.
2. The touched transaction ids are those of the batch's lines and those that the
   files it touched gave before. Sale lines are kept in buckets of the id
   (``line_store``), and only the buckets of touched ids are read. Most ids have one
   line, so the ids alone tell first which lines are to be compared and which fact
   rows may change. The fact rows of touched ids are computed with the same dedup,
   validity, time parsing and pricing as the nightly build.
3. The months that held or now hold a touched id are written anew, with their
   summaries, under the batch's id. Last comes the list of these months. Readers
   take each month from the newest batch that lists it.

Nothing that readers see changes before the list is written, and a batch only
builds on earlier ones. So a stop at any point is recovered by restarting the
query from its checkpoint, and applying a batch twice gives the same fact.
``FactMerger.merged_inputs`` tells which files each batch merged, and which batches
were merged again after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll import schemas as S
from tillroll.operators.conform import SOURCED_COLUMNS, dedup_transactions, filter_valid_sales, timed_sales
from tillroll.operators.fact import fact_from_timed
from tillroll.operators.fact_sql import FACT_CTES
from tillroll.operators.marts import category_performance, daily_sales
from tillroll.sinks.files import read_fact_parquet
from tillroll.sources.api import api_sale_lines
from tillroll.sources.batch import batch_sale_lines
from tillroll.sources.uploads import upload_sale_lines
from tillroll.streaming.line_store import BUCKETS, LineStore, first_lines

RAW = {"batch_sales": S.BATCH_SALES, "api_responses": S.API_RESPONSES, "upload_lines": S.UPLOAD_LINES}
MONTH = ["year", "month"]
#: What a landed row came from: the name of its source and the column that names the file.
INPUT_FILES = {
    "batch_sales": ("batch", "source_file"),
    "api_responses": ("api", "response_id"),
    "upload_lines": ("upload", "file_name"),
}
#: Folders that raw upload lines are dealt into by file name. Stored lines depend on it.
FILE_BUCKETS = 16
#: Rows of a staged file. A task that reads staged rows sorts them by month in memory. Spark
#: counts 4 MB for opening a file, so a task of 128 MB gets some 30 files, however small.
STAGED_ROWS = 50_000


def read_landing(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream over the three landing folders. Each row carries its table
    name and the raw row in the struct column of that table."""
    parts = []
    for name, schema in RAW.items():
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(f"{landing.rstrip('/')}/{name}")
        cols = [F.lit(name).alias("table")]
        for other, other_schema in RAW.items():
            if other == name:
                cols.append(F.struct(*[F.col(f.name) for f in schema.fields]).alias(other))
            else:
                cols.append(F.lit(None).cast(other_schema).alias(other))
        parts.append(stream.select(*cols))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def hourly_channel_revenue(fact: DataFrame) -> DataFrame:
    """Orders and revenue per sales channel and one-hour window of sale time.
    The window comes from the zoneless date and hour, not the session's zone."""
    start = F.to_date("transaction_timestamp").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour("transaction_timestamp")
    )
    return fact.groupBy(start.alias("window_start"), "sales_channel").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("calculated_total").cast(S.TOTAL).alias("revenue")
    )


def _with_month(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumn("year", F.year(date_col)).withColumn("month", F.month(date_col))


#: Tables kept per month, each from the fact rows of whole months.
MAINTAINED = {
    "fact_sales": lambda fact: fact,
    "agg_daily_sales": lambda fact: _with_month(daily_sales(fact), "sale_date"),
    "agg_category_performance": category_performance,
    "agg_hourly_channel_revenue": lambda fact: _with_month(hourly_channel_revenue(fact), "window_start"),
}


class FactMerger:
    """Merges batches of raw inputs into a fact kept under ``location``."""

    def __init__(self, spark: SparkSession, dim_products: DataFrame, location: str, buckets: int = BUCKETS):
        self.spark = spark
        self.products = dim_products
        self.location = location.rstrip("/")
        self.months_path = f"{self.location}/_months"
        self.uploads_path = f"{self.location}/_upload_lines"
        self.files_path = f"{self.location}/_upload_files"
        self.inputs_path = f"{self.location}/_inputs"
        self.lines = LineStore(spark, f"{self.location}/_sale_lines", buckets)
        self.run: int | None = None

    # Reading the maintained tables.

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return bool(p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p))

    def _table(self, name: str, before: int | None = None) -> DataFrame:
        """Each month of a table from the newest batch that lists the month,
        or the newest one before a given batch."""
        empty = MAINTAINED[name](self.spark.createDataFrame([], S.FACT_SALES))
        if not self._exists(self.months_path):
            return empty
        listed = self.spark.read.schema("year int, month int, batch_id bigint").parquet(self.months_path)
        if before is not None:
            listed = listed.where(F.col("batch_id") < before)
        newest = listed.groupBy(*MONTH).agg(F.max("batch_id").alias("batch_id"))
        schema = empty.withColumn("batch_id", F.lit(0).cast("bigint")).schema
        rows = self.spark.read.schema(schema).parquet(f"{self.location}/{name}")
        # One row per calendar month.
        return rows.join(F.broadcast(newest), [*MONTH, "batch_id"], "left_semi").select(*empty.columns)

    def fact(self) -> DataFrame:
        return self._table("fact_sales")

    def daily(self) -> DataFrame:
        return self._table("agg_daily_sales").drop(*MONTH)

    def category(self) -> DataFrame:
        return self._table("agg_category_performance")

    def hourly(self) -> DataFrame:
        return self._table("agg_hourly_channel_revenue").drop(*MONTH)

    # Merging one batch.

    def _conformed_uploads(self, own: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Sale lines of the upload files that a batch has lines of, and the ids
        that these files gave before."""
        bucket = F.pmod(F.xxhash64("file_name"), F.lit(FILE_BUCKETS)).cast("int")
        path = f"{self.uploads_path}/batch_id={batch_id}"
        own.withColumn("bucket", bucket).write.mode("overwrite").partitionBy("bucket").parquet(path)
        files = self._staged(own.select("file_name").distinct(), batch_id, "files")
        files.write.mode("overwrite").parquet(f"{self.files_path}/batch_id={batch_id}")

        touched = [r[0] for r in files.select(bucket).distinct().collect()]
        schema = own.withColumn("batch_id", F.lit(0).cast("bigint")).withColumn("bucket", F.lit(0)).schema
        received = self.spark.read.schema(schema).parquet(self.uploads_path)
        received = received.where((F.col("batch_id") <= batch_id) & F.col("bucket").isin(touched))
        theirs = received.join(files, "file_name", "left_semi")
        before = theirs.where(F.col("batch_id") < batch_id).select(*own.columns)
        lines = upload_sale_lines(theirs.select(*own.columns))
        return lines, upload_sale_lines(before).select("transaction_id")

    def _current(self, lines: DataFrame, before: int) -> DataFrame:
        """Without upload lines whose file a later batch, earlier than
        ``before``, has read again."""
        files = self.spark.read.schema("file_name string, batch_id bigint").parquet(self.files_path)
        newest = files.where(F.col("batch_id") < before).groupBy("file_name").agg(F.max("batch_id").alias("newest"))
        latest = (F.col("origin") == F.col("file_name")) & (F.col("file_batch") == F.col("newest"))
        uploads = lines.where("file_batch is not null").join(newest, latest, "left_semi")
        return lines.where("file_batch is null").unionByName(uploads)

    def merge(self, raw: DataFrame, batch_id: int) -> None:
        """Apply one batch of raw rows (the union stream's shape)."""
        # Several steps read the batch, each only some columns. It may be larger than memory.
        raw = self._staged(raw, batch_id, "raw")

        def table(name: str) -> DataFrame:
            return raw.where(F.col("table") == name).select(f"{name}.*")

        uploads, given_before = self._conformed_uploads(table("upload_lines"), batch_id)
        no_file = F.lit(None).cast("bigint")
        # A few small files hold many sales. Dealt anew, their pages are parsed by all tasks.
        pages = self._staged(table("api_responses").repartition("response_id"), batch_id, "pages")
        parsed = api_sale_lines(pages).withColumn("file_batch", no_file)
        parsed = parsed.unionByName(uploads.withColumn("file_batch", F.lit(batch_id).cast("bigint")))
        # Lines of batch files need no parsing: they are read from the raw rows.
        lines = batch_sale_lines(table("batch_sales")).withColumn("file_batch", no_file)
        new = lines.unionByName(self._staged(parsed, batch_id, "lines"))
        given_before = self._staged(given_before.distinct(), batch_id, "given_before")
        touched = new.select("transaction_id").unionByName(given_before)

        stored = self._exists(self.lines.list_path)
        self.lines.open(batch_id, stored)
        # At most one row for each bucket.
        buckets = [r[0] for r in touched.select(self.lines.bucket_of()).distinct().collect()]
        folders = self.lines.folders(buckets, batch_id, stored)
        earlier = self.lines.read(folders, new)
        several = self._staged(with_several_lines(earlier, new, given_before), batch_id, "several")
        alone = _only(new, several, "left_anti")
        beside = self._staged(first_lines(_only(new, several)), batch_id, "beside")
        kept = alone.unionByName(beside)
        self.lines.add(kept, self._current(earlier.unionByName(kept), batch_id + 1), folders, batch_id)

        earlier = self._staged(_only(earlier, several), batch_id, "earlier")
        compared = self._current(earlier.unionByName(beside), batch_id + 1)
        first = dedup_transactions(compared).unionByName(alone.select(*SOURCED_COLUMNS))

        # The folder takes the new rows first, and then the other rows of their months.
        path = f"{self.location}/fact_sales/batch_id={batch_id}"
        new_rows = fact_from_timed(timed_sales(filter_valid_sales(first)), self.products)
        new_rows.write.mode("overwrite").partitionBy(*MONTH).parquet(path)
        held = timed_sales(filter_valid_sales(dedup_transactions(self._current(earlier, batch_id))))
        months = _with_month(held, "transaction_timestamp").select(*MONTH)
        months = months.unionByName(read_fact_parquet(self.spark, path).select(*MONTH)).distinct()
        months = self._staged(months, batch_id, "months")
        # One number for each calendar month, so that other months' files are not read.
        numbers = [r[0] for r in months.select(F.col("year") * 12 + F.col("month")).collect()]
        fact = self._table("fact_sales", before=batch_id).where((F.col("year") * 12 + F.col("month")).isin(numbers))
        _only(fact, several, "left_anti").write.mode("append").partitionBy(*MONTH).parquet(path)
        rewritten = read_fact_parquet(self.spark, path)
        for name, rows_of in MAINTAINED.items():
            if name != "fact_sales":
                path = f"{self.location}/{name}/batch_id={batch_id}"
                rows_of(rewritten).write.mode("overwrite").partitionBy(*MONTH).parquet(path)
        self._record_inputs(raw, batch_id)
        months.write.mode("overwrite").parquet(f"{self.months_path}/batch_id={batch_id}")

    # Which inputs were merged.

    def _record_inputs(self, raw: DataFrame, batch_id: int) -> None:
        """Note the input files of a batch under the number of this run, which is
        one more than that of the last run that merged anything."""
        if self.run is None:
            earlier = self._inputs().agg(F.max("run")).first()[0] if self._exists(self.inputs_path) else None
            self.run = (earlier or 0) + 1
        source, file = F.lit(None).cast("string"), F.lit(None).cast("string")
        for name, (label, column) in INPUT_FILES.items():
            source = F.when(F.col("table") == name, F.lit(label)).otherwise(source)
            file = F.when(F.col("table") == name, F.col(f"{name}.{column}").cast("string")).otherwise(file)
        counted = raw.select(source.alias("source"), file.alias("input_file")).groupBy("source", "input_file")
        path = f"{self.inputs_path}/run={self.run}/batch_id={batch_id}"
        counted.agg(F.count("*").alias("rows")).write.mode("overwrite").parquet(path)

    def _inputs(self) -> DataFrame:
        schema = "source string, input_file string, rows bigint, run int, batch_id bigint"
        return self.spark.read.schema(schema).parquet(self.inputs_path)

    def merged_inputs(self) -> DataFrame:
        """One row per run, batch, source and input file, with the rows read
        from it. ``replayed`` marks what an earlier run had merged already, but
        stopped before the stream's checkpoint recorded the batch as done."""
        inputs = self._inputs()
        first = inputs.groupBy("batch_id", "source").agg(F.min("run").alias("first_run"))
        return inputs.join(first, ["batch_id", "source"]).select(
            "run", "batch_id", "source", "input_file", "rows", (F.col("run") > F.col("first_run")).alias("replayed")
        )

    def _staged(self, df: DataFrame, batch_id: int, name: str) -> DataFrame:
        path = f"{self.location}/_stage/{name}/batch_id={batch_id}"
        df.write.mode("overwrite").options(maxRecordsPerFile=STAGED_ROWS, compression="zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def with_several_lines(earlier: DataFrame, new: DataFrame, given_before: DataFrame) -> DataFrame:
    """The touched ids that have more than one line. All others are in one new
    line, which needs no comparison and has no fact row yet."""
    ids = new.select("transaction_id").unionByName(given_before).withColumn("touched", F.lit(True))
    ids = ids.unionByName(earlier.select("transaction_id", F.lit(False).alias("touched")))
    counted = ids.groupBy("transaction_id").agg(F.count("*").alias("lines"), F.bool_or("touched").alias("touched"))
    return counted.where("touched and lines > 1").select("transaction_id")


def _only(rows: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    ids = ids.select(F.col("transaction_id").alias("_id"))
    return rows.join(ids, F.col("transaction_id").eqNullSafe(F.col("_id")), how)


def run_increment(
    spark: SparkSession, landing: str, dim_products: DataFrame, location: str, checkpoint: str, buckets: int = BUCKETS
) -> FactMerger:
    """Merge everything landed since the last increment and stop. The stream
    checkpoint is the durable record of processed input files, so increments
    can be run at any cadence, and a stopped increment resumes where the last
    committed batch ended."""
    query = start_fact_stream(spark, landing, dim_products, location, checkpoint, available_now=True, buckets=buckets)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return FactMerger(spark, dim_products, location)


def start_fact_stream(
    spark: SparkSession,
    landing: str,
    dim_products: DataFrame,
    location: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Start the streaming merge of the landing area into the fact under
    ``location``; progress is kept in ``checkpoint``. With ``available_now``
    the query processes what has landed and stops. ``buckets`` is the number of
    buckets of sale lines at a new location."""
    merger = FactMerger(spark, dim_products, location, buckets)
    writer = read_landing(spark, landing, max_files_per_trigger).writeStream.foreachBatch(
        lambda df, batch_id: merger.merge(df, batch_id)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Hourly revenue per channel over the fact, as SQL for tests.
HOURLY_CHANNEL_REVENUE_SQL = FACT_CTES + """
SELECT CAST(date_trunc('hour', transaction_timestamp) AS TIMESTAMP) AS window_start, sales_channel, count(*) AS orders,
  CAST(sum(calculated_total) AS DECIMAL(22,2)) AS revenue
FROM fact GROUP BY ALL
"""
