"""Partner uploads: CSV files with free-form headers.

An upload arrives as one row per physical line (``line_no`` 0 is the header).
Headers are resolved once per file version on a small table of headers, then
joined to the data lines, so the work per line is one regex split and a few
array lookups. A later upload with the same file name replaces the earlier
version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas as S
from tillroll.functions.csvline import csv_fields
from tillroll.functions.money import line_revenue, net_unit_price

# Header synonyms per canonical column, in priority order.
SYNONYMS: dict[str, list[str]] = {
    "transaction_id": ["txn_id", "order_id", "id", "sales_id"],
    "transaction_timestamp": ["timestamp", "order_date", "date", "datetime", "created_at"],
    "store_id": ["store", "branch_id", "location_id"],
    "customer_id": ["client_id", "user_id", "cust_id"],
    "product_id": ["item_id", "sku", "prod_id"],
    "quantity": ["qty", "count", "units", "items_sold"],
    "unit_price": ["price", "item_price", "rate", "cost_per_unit"],
    "discount_pct": ["discount"],
    "payment_method": ["payment_type"],
    "sales_channel": ["channel"],
    "total_amount": [],
}

# Values given to optional columns that an upload's header lacks.
DEFAULTS: dict[str, str] = {
    "discount_pct": "0.0",
    "payment_method": "Credit Card",
    "sales_channel": "Custom Upload",
}

VERSION = ["file_name", "uploaded_at"]


def synonym_table(spark: SparkSession, synonyms: dict[str, list[str]] | None = None) -> DataFrame:
    """(name, canonical, priority): priority 0 for the canonical name itself,
    then 1, 2, ... for its synonyms in list order. A fixed, small table."""
    rows = []
    for canon, alts in (synonyms or SYNONYMS).items():
        rows.append((canon, canon, 0))
        rows.extend((alt, canon, i + 1) for i, alt in enumerate(alts))
    return spark.createDataFrame(rows, "name string, canonical string, priority int")


def header_fields(upload_lines: DataFrame) -> DataFrame:
    """(file_name, uploaded_at, field_index, header): one row per field of
    each file version's header line, counting from 0."""
    return (
        upload_lines.where(F.col("line_no") == 0)
        .select(*VERSION, F.posexplode(csv_fields(F.col("line"))).alias("field_index", "header"))
        .withColumn("field_index", F.col("field_index").cast("int"))
    )


def chosen_fields(upload_lines: DataFrame, synonyms: dict[str, list[str]] | None = None) -> DataFrame:
    """(file_name, uploaded_at, canonical, field_index) for every canonical
    column a file version's header provides.

    Header fields are compared lower-cased and trimmed against the synonym
    table; per canonical column the best match wins: the canonical name
    itself, else the earliest synonym in list order, else the earlier field.
    The synonym table has a fixed size, so it is broadcast.
    """
    fields = header_fields(upload_lines).withColumn("_name", F.lower(F.trim(F.col("header"))))
    syn = F.broadcast(synonym_table(upload_lines.sparkSession, synonyms))
    cand = fields.join(syn, fields["_name"] == syn["name"], "inner")
    return (
        cand.groupBy(*VERSION, "canonical")
        .agg(F.min(F.struct("priority", "field_index")).alias("_best"))
        .select(*VERSION, "canonical", F.col("_best.field_index").alias("field_index"))
    )


def header_mapping(upload_lines: DataFrame, synonyms: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per file version with ``idx``: a map from each canonical
    column its header provides to the 1-based field position. A version
    whose header maps nothing has an empty map."""
    versions = upload_lines.where(F.col("line_no") == 0).select(*VERSION).distinct()
    chosen = (
        chosen_fields(upload_lines, synonyms)
        .groupBy(*VERSION)
        .agg(F.map_from_entries(F.collect_list(F.struct("canonical", (F.col("field_index") + 1).alias("pos")))).alias("idx"))
    )
    return versions.join(chosen, VERSION, "left").select(
        *VERSION, F.coalesce("idx", F.create_map().cast("map<string,int>")).alias("idx")
    )


def map_column_synonyms(upload_lines: DataFrame, synonyms: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per file version and header field with the canonical name it
    maps to (NULL when unmapped); ``field_index`` counts from 0."""
    fields = header_fields(upload_lines)
    chosen = chosen_fields(upload_lines, synonyms)
    return fields.join(chosen, [*VERSION, "field_index"], "left").select(
        *VERSION, "field_index", "header", "canonical"
    )


def _has(idx: Column, c: str) -> Column:
    return F.coalesce(F.map_contains_key(idx, F.lit(c)), F.lit(False))


def _missing(idx: Column) -> Column:
    return F.filter(F.array(*[F.lit(c) for c in S.REQUIRED_UPLOAD_COLUMNS]), lambda c: ~F.coalesce(F.map_contains_key(idx, c), F.lit(False)))


def require_columns(upload_lines: DataFrame) -> DataFrame:
    """File versions whose mapped header lacks a required column, naming the
    missing ones in canonical order."""
    m = header_mapping(upload_lines)
    return m.select(*VERSION, _missing(F.col("idx")).alias("missing")).where(F.size("missing") > 0)


def fill_default_columns(upload_lines: DataFrame) -> DataFrame:
    """Per usable file version, each optional column absent from its header
    together with the default value it receives."""
    m = header_mapping(upload_lines).where(F.size(_missing(F.col("idx"))) == 0)
    rows = F.array(
        *[
            F.when(~_has(F.col("idx"), c), F.struct(F.lit(c).alias("column_name"), F.lit(v).alias("default_value")))
            for c, v in DEFAULTS.items()
        ]
    )
    return (
        m.select(*VERSION, F.explode(F.filter(rows, lambda x: x.isNotNull())).alias("d"))
        .select(*VERSION, "d.column_name", "d.default_value")
    )


def latest_versions(upload_lines: DataFrame) -> DataFrame:
    """(file_name, uploaded_at) of the newest version of every file name."""
    return (
        upload_lines.where(F.col("line_no") == 0)
        .groupBy("file_name")
        .agg(F.max("uploaded_at").alias("uploaded_at"))
    )


def _whole_number(text: Column) -> Column:
    """'3' or '3.0' -> 3; a fraction, a non-number or out of int range -> NULL."""
    d = text.try_cast("decimal(38,10)")
    return F.when(d == F.floor(d), d.try_cast("int"))


def scan_uploads(upload_lines: DataFrame) -> DataFrame:
    """Conformed sale rows of the latest version of each uploaded file.

    Files lacking a required column give no rows. Absent optional columns get
    their defaults, and an absent ``total_amount`` is derived as
    round(quantity x unit_price x (1 - discount), 2). Empty or missing trailing
    fields are NULL; repeated lines are kept.
    """
    versions = header_mapping(upload_lines).where(F.size(_missing(F.col("idx"))) == 0)
    versions = versions.join(latest_versions(upload_lines), VERSION, "left_semi").select(*VERSION, "idx")
    body = upload_lines.where((F.col("line_no") > 0) & ~F.col("line").rlike(r"^\s*$"))
    lines = body.join(versions, VERSION, "inner").withColumn("_f", csv_fields(F.col("line")))

    def raw(c: str) -> Column:
        v = F.nullif(F.try_element_at(F.col("_f"), F.try_element_at(F.col("idx"), F.lit(c))), F.lit(""))
        if c in DEFAULTS:
            v = F.when(~_has(F.col("idx"), c), F.lit(DEFAULTS[c])).otherwise(v)
        return v

    typed = {
        "transaction_id": raw("transaction_id"),
        "transaction_timestamp": raw("transaction_timestamp"),
        "store_id": raw("store_id"),
        "customer_id": raw("customer_id"),
        "product_id": raw("product_id"),
        "quantity": _whole_number(raw("quantity")),
        "unit_price": raw("unit_price").try_cast(S.MONEY),
        "discount_pct": raw("discount_pct").try_cast(S.DISCOUNT),
        "total_amount": raw("total_amount").try_cast(S.LINE_AMOUNT),
        "payment_method": raw("payment_method"),
        "sales_channel": raw("sales_channel"),
    }
    out = lines.select(*[v.alias(k) for k, v in typed.items()], "file_name", "line_no", "idx")
    derived = line_revenue("quantity", net_unit_price("unit_price", "discount_pct"))
    out = out.withColumn(
        "total_amount", F.when(~_has(F.col("idx"), "total_amount"), derived).otherwise(F.col("total_amount"))
    )
    return out.select(*S.SALE_COLUMNS, "file_name", "line_no")


def upload_sale_lines(upload_lines: DataFrame) -> DataFrame:
    """Conformed upload rows in the stacked-source shape (repeats kept)."""
    return scan_uploads(upload_lines).select(
        *S.SALE_COLUMNS,
        F.lit("upload").alias("source"),
        F.col("file_name").alias("origin"),
        F.col("line_no").cast("bigint").alias("position"),
        F.lit(2).alias("_rank"),
        F.lit(None).cast("timestamp_ntz").alias("_at"),
        F.lit(None).cast("bigint").alias("_rid"),
    )
