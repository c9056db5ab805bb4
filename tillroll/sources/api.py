"""The online-sales API.

A fetch returns a JSON envelope ``{status, count, data: [sale, ...]}``. The
fetch log (one row per attempt with endpoint, time, HTTP status and body) is
the landed, unchanged record of every page; everything else is derived from
it by parsing the whole body once, so a body that is not JSON, lacks a ``data``
array, or carries a field of the wrong kind yields no row or a NULL field
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas as S

#: A page's sales with every field as it stands in the JSON, and its elements of
#: whatever kind.
_SALE = "struct<" + ", ".join(f"{f.name}: variant" for f in S.API_SALE.fields) + ">"
_SALES, _ELEMENTS = f"data array<{_SALE}>", "data array<variant>, count variant"

#: The kinds of JSON value that a column takes.
_NUMBER = "(BIGINT|DECIMAL|DOUBLE|FLOAT).*"
_KINDS = {"string": "STRING", "boolean": "BOOLEAN", "int": _NUMBER, "decimal": _NUMBER}


def _typed(field: T.StructField) -> Column:
    """A sale's field in its column's type, numbers rounded half up; NULL if its
    JSON kind is another."""
    value, sql_type = F.col(f"_sale.{field.name}"), field.dataType.simpleString()
    fits = F.schema_of_variant(value).rlike(f"^{_KINDS[sql_type.split('(')[0]]}$")
    if sql_type == "int":
        typed = F.round(F.try_variant_get(value, "$", "decimal(38,10)")).try_cast("int")
    else:
        typed = F.try_variant_get(value, "$", sql_type)
    return F.when(fits, typed).alias(field.name)


def _valid() -> Column:
    """Whether the body as a whole is JSON, without anything after it."""
    # In brackets, text after the first value is an error or a second element.
    inside = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    return F.coalesce(F.array_size(F.try_variant_get(inside, "$", "array<variant>")) == 1, F.lit(False))


def _sales() -> Column:
    """The sales of a page. An element that is no object, which would leave the
    page without any, is a sale without values."""
    fields = [f.name for f in S.API_SALE.fields]
    elements = F.transform(
        F.from_json("body", _ELEMENTS)["data"],
        lambda e: F.struct(*[F.try_variant_get(e, f"$.{name}", "variant").alias(name) for name in fields]),
    )
    return F.coalesce(F.from_json("body", _SALES)["data"], elements)


def _unnest(responses: DataFrame, *keep: str) -> DataFrame:
    """One row per element of each response's data array."""
    # The outer form keeps the optimizer from inferring a filter on the
    # parsed array, which it would push below the parse and so parse every
    # body again; empty and missing arrays are dropped by the index test.
    return (
        responses.where(_valid())
        .select(*keep, F.posexplode_outer(_sales()).alias("element_index", "_sale"))
        .where(F.col("element_index").isNotNull())
        .select(*[_typed(f) for f in S.API_SALE.fields], *keep, "element_index")
    )


def scan_json_envelope(api_responses: DataFrame) -> DataFrame:
    """Sale rows of every HTTP 200 response whose body is a JSON object with a
    ``data`` array; ``status`` and ``count`` are ignored."""
    ok = api_responses.where(F.col("http_status") == 200).select("response_id", "requested_at", "body")
    return _unnest(ok, "response_id", "requested_at").drop("requested_at")


def api_sale_lines(api_responses: DataFrame) -> DataFrame:
    """API sale elements in the stacked-source shape (repeats kept)."""
    ok = api_responses.where(F.col("http_status") == 200).select("response_id", "requested_at", "body")
    rows = _unnest(ok, "response_id", "requested_at")
    return rows.select(
        *S.SALE_COLUMNS,
        F.lit("api").alias("source"),
        F.col("response_id").cast("string").alias("origin"),
        F.col("element_index").cast("bigint").alias("position"),
        F.lit(1).alias("_rank"),
        F.col("requested_at").alias("_at"),
        F.col("response_id").alias("_rid"),
    )


def latest_ok_payloads(fetch_log: DataFrame) -> DataFrame:
    """Per endpoint, the body of its latest HTTP 200 response.

    An endpoint whose fetches all failed has no row, so it contributes no
    sales; a 200 with an empty ``data`` array is still the payload used.
    """
    ok = fetch_log.where(F.col("http_status") == 200)
    return ok.groupBy("endpoint").agg(
        F.max_by(
            F.struct("body", "response_id"), F.struct("requested_at", "response_id")
        ).alias("_latest")
    ).select("endpoint", F.col("_latest.body").alias("body"), F.col("_latest.response_id").alias("response_id"))


def payload_sales(payloads: DataFrame) -> DataFrame:
    """Sale rows of the chosen payload per endpoint, with the element index."""
    rows = _unnest(payloads.select("endpoint", "body"), "endpoint")
    return rows.select(*S.API_SALE.fieldNames(), "endpoint", F.col("element_index").cast("int"))


def api_fetch_health(fetch_log: DataFrame) -> DataFrame:
    """Per endpoint: attempts, failures, timeouts, unusable bodies, count
    mismatches and whether a usable page was finally fetched."""
    status, size, stated = F.col("http_status"), F.col("_size"), F.col("_page.count")
    count = F.when(F.schema_of_variant(stated).rlike(f"^{_NUMBER}$"), F.try_variant_get(stated, "$", "decimal(38,10)"))
    usable = (status == 200) & size.isNotNull()
    return (
        fetch_log.select("endpoint", "http_status", "requested_at", F.when(_valid(), F.from_json("body", _ELEMENTS)).alias("_page"))
        .select("endpoint", "http_status", "requested_at", F.array_size("_page.data").alias("_size"), count.alias("_count"))
        .groupBy("endpoint")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(status.isNotNull() & (status != 200)).alias("failures"),
            F.count_if(status.isNull()).alias("timeouts"),
            F.count_if((status == 200) & size.isNull()).alias("bad_bodies"),
            F.count_if(usable & ~F.coalesce(F.col("_count") == size, F.lit(False))).alias("count_mismatch"),
            F.coalesce(F.bool_or(usable), F.lit(False)).alias("ok"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )


FETCH_LOG_SCHEMA = (
    "endpoint string, requested_at timestamp_ntz, http_status int, body string, from_fallback boolean, error string"
)


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """One GET; returns (status, body text). Raises on timeouts and network
    errors."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def fetch_api_pages(requests: DataFrame, fetch=http_get, timeout: float = 10.0) -> DataFrame:
    """Fetch every requested page on the executors.

    ``requests`` has ``endpoint`` and an optional ``fallback_body`` (the saved
    payload for that page). Each page is fetched once with ``timeout``
    seconds; a timeout or error gives a log row with NULL status and the
    error, a non-200 answer a row with its status. When the fetch did not
    return 200 and a saved payload exists, a second row carries the saved
    payload marked ``from_fallback``. A 200 with an empty ``data`` array is a
    success and uses no fallback. Pages are spread over the tasks of the
    request table, so many pages are fetched in parallel.
    """
    import datetime as _dt

    import pandas as pd

    has_fallback = "fallback_body" in requests.columns
    req = requests.select("endpoint", (F.col("fallback_body") if has_fallback else F.lit(None).cast("string")).alias("fallback_body"))

    def run(batches):
        for pdf in batches:
            rows = []
            for url, saved in zip(pdf["endpoint"], pdf["fallback_body"]):
                at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
                try:
                    status, body = fetch(url, timeout)
                    error = None
                except Exception as exc:
                    status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                rows.append((url, at, status, body, False, error))
                if status != 200 and saved is not None and not pd.isna(saved):
                    rows.append((url, at, 200, saved, True, None))
            yield pd.DataFrame(
                rows, columns=["endpoint", "requested_at", "http_status", "body", "from_fallback", "error"]
            ).astype({"http_status": "Int32"})

    return req.mapInPandas(run, FETCH_LOG_SCHEMA)


def land_fetch_log(log: DataFrame, path: str) -> DataFrame:
    """Append the fetched pages, unchanged, to the fetch log at ``path`` and
    return what was landed, read back from storage, so parsing never
    refetches."""
    landed = log.withColumn("response_id", F.xxhash64(F.expr("uuid()")))
    landed.write.mode("append").parquet(path)
    return log.sparkSession.read.parquet(path)


def used_payloads(landed: DataFrame) -> DataFrame:
    """Per endpoint, the payload used: the latest live HTTP 200 page, else the
    latest saved payload."""
    ok = landed.where(F.col("http_status") == 200)
    return ok.groupBy("endpoint").agg(
        F.max_by(
            F.struct("body", "response_id"),
            F.struct((~F.col("from_fallback")).alias("live"), "requested_at", "response_id"),
        ).alias("_used")
    ).select("endpoint", F.col("_used.body").alias("body"), F.col("_used.response_id").alias("response_id"))
