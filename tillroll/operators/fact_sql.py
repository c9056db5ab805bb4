"""The sales fact stated as plain SQL over the six raw tables.

This is an independent statement of what the fact contains, written for an
embedded SQL engine (DuckDB dialect) with the raw tables registered as views
under their own names. Tests compare the Spark plans against it; it is not
used by the Spark jobs. ``FACT_CTES`` ends with a CTE named ``fact``; the
other CTEs (``stacked``, ``deduped``, ``valid``, ``timed``) are usable too.
"""

FACT_CTES = r"""
WITH
api_ok AS (
  SELECT response_id, requested_at, json_extract(body, '$.data') AS data
  FROM api_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
),
api_arr AS (
  SELECT response_id, requested_at, CAST(data AS JSON[]) AS arr
  FROM api_ok WHERE json_type(data) = 'ARRAY'
),
api_el AS (
  SELECT response_id, requested_at, unnest(arr) AS el, generate_subscripts(arr, 1) - 1 AS element_index
  FROM api_arr
),
api_rows AS (
  SELECT
    CASE WHEN json_type(el, '$.transaction_id') = 'VARCHAR' THEN el ->> '$.transaction_id' END AS transaction_id,
    CASE WHEN json_type(el, '$.transaction_timestamp') = 'VARCHAR' THEN el ->> '$.transaction_timestamp' END AS transaction_timestamp,
    CASE WHEN json_type(el, '$.store_id') = 'VARCHAR' THEN el ->> '$.store_id' END AS store_id,
    CASE WHEN json_type(el, '$.customer_id') = 'VARCHAR' THEN el ->> '$.customer_id' END AS customer_id,
    CASE WHEN json_type(el, '$.product_id') = 'VARCHAR' THEN el ->> '$.product_id' END AS product_id,
    CASE WHEN json_type(el, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(el ->> '$.quantity' AS INTEGER) END AS quantity,
    CASE WHEN json_type(el, '$.unit_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(el ->> '$.unit_price' AS DECIMAL(10,2)) END AS unit_price,
    CASE WHEN json_type(el, '$.discount_pct') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(el ->> '$.discount_pct' AS DECIMAL(7,4)) END AS discount_pct,
    CASE WHEN json_type(el, '$.total_amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(el ->> '$.total_amount' AS DECIMAL(12,2)) END AS total_amount,
    CASE WHEN json_type(el, '$.payment_method') = 'VARCHAR' THEN el ->> '$.payment_method' END AS payment_method,
    CASE WHEN json_type(el, '$.sales_channel') = 'VARCHAR' THEN el ->> '$.sales_channel' END AS sales_channel,
    CASE WHEN json_type(el, '$.api_ingestion_flag') = 'BOOLEAN' THEN (el ->> '$.api_ingestion_flag') = 'true' END AS api_ingestion_flag,
    response_id, requested_at, CAST(element_index AS INTEGER) AS element_index
  FROM api_el
),
up_split AS (
  SELECT file_name, uploaded_at, line_no, line,
    list_transform(
      regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END
    ) AS fields
  FROM upload_lines
),
up_hdr AS (
  SELECT file_name, uploaded_at, list_transform(fields, lambda h: lower(trim(h))) AS h
  FROM up_split WHERE line_no = 0
),
up_idx AS (
  SELECT file_name, uploaded_at,
    coalesce(nullif(coalesce(list_position(h, 'transaction_id'), 0), 0), nullif(coalesce(list_position(h, 'txn_id'), 0), 0), nullif(coalesce(list_position(h, 'order_id'), 0), 0), nullif(coalesce(list_position(h, 'id'), 0), 0), nullif(coalesce(list_position(h, 'sales_id'), 0), 0)) AS i_transaction_id,
    coalesce(nullif(coalesce(list_position(h, 'transaction_timestamp'), 0), 0), nullif(coalesce(list_position(h, 'timestamp'), 0), 0), nullif(coalesce(list_position(h, 'order_date'), 0), 0), nullif(coalesce(list_position(h, 'date'), 0), 0), nullif(coalesce(list_position(h, 'datetime'), 0), 0), nullif(coalesce(list_position(h, 'created_at'), 0), 0)) AS i_transaction_timestamp,
    coalesce(nullif(coalesce(list_position(h, 'store_id'), 0), 0), nullif(coalesce(list_position(h, 'store'), 0), 0), nullif(coalesce(list_position(h, 'branch_id'), 0), 0), nullif(coalesce(list_position(h, 'location_id'), 0), 0)) AS i_store_id,
    coalesce(nullif(coalesce(list_position(h, 'customer_id'), 0), 0), nullif(coalesce(list_position(h, 'client_id'), 0), 0), nullif(coalesce(list_position(h, 'user_id'), 0), 0), nullif(coalesce(list_position(h, 'cust_id'), 0), 0)) AS i_customer_id,
    coalesce(nullif(coalesce(list_position(h, 'product_id'), 0), 0), nullif(coalesce(list_position(h, 'item_id'), 0), 0), nullif(coalesce(list_position(h, 'sku'), 0), 0), nullif(coalesce(list_position(h, 'prod_id'), 0), 0)) AS i_product_id,
    coalesce(nullif(coalesce(list_position(h, 'quantity'), 0), 0), nullif(coalesce(list_position(h, 'qty'), 0), 0), nullif(coalesce(list_position(h, 'count'), 0), 0), nullif(coalesce(list_position(h, 'units'), 0), 0), nullif(coalesce(list_position(h, 'items_sold'), 0), 0)) AS i_quantity,
    coalesce(nullif(coalesce(list_position(h, 'unit_price'), 0), 0), nullif(coalesce(list_position(h, 'price'), 0), 0), nullif(coalesce(list_position(h, 'item_price'), 0), 0), nullif(coalesce(list_position(h, 'rate'), 0), 0), nullif(coalesce(list_position(h, 'cost_per_unit'), 0), 0)) AS i_unit_price,
    coalesce(nullif(coalesce(list_position(h, 'discount_pct'), 0), 0), nullif(coalesce(list_position(h, 'discount'), 0), 0)) AS i_discount_pct,
    coalesce(nullif(coalesce(list_position(h, 'payment_method'), 0), 0), nullif(coalesce(list_position(h, 'payment_type'), 0), 0)) AS i_payment_method,
    coalesce(nullif(coalesce(list_position(h, 'sales_channel'), 0), 0), nullif(coalesce(list_position(h, 'channel'), 0), 0)) AS i_sales_channel,
    nullif(coalesce(list_position(h, 'total_amount'), 0), 0) AS i_total_amount
  FROM up_hdr
),
up_latest AS (
  SELECT file_name, max(uploaded_at) AS uploaded_at FROM up_hdr GROUP BY file_name
),
up_ok AS (
  SELECT i.* FROM up_idx i JOIN up_latest l USING (file_name, uploaded_at)
  WHERE i_transaction_id IS NOT NULL AND i_transaction_timestamp IS NOT NULL AND i_store_id IS NOT NULL
    AND i_customer_id IS NOT NULL AND i_product_id IS NOT NULL AND i_quantity IS NOT NULL AND i_unit_price IS NOT NULL
),
up_raw AS (
  SELECT s.file_name, s.line_no,
    nullif(s.fields[i_transaction_id], '') AS transaction_id,
    nullif(s.fields[i_transaction_timestamp], '') AS transaction_timestamp,
    nullif(s.fields[i_store_id], '') AS store_id,
    nullif(s.fields[i_customer_id], '') AS customer_id,
    nullif(s.fields[i_product_id], '') AS product_id,
    nullif(s.fields[i_quantity], '') AS q_text,
    nullif(s.fields[i_unit_price], '') AS p_text,
    CASE WHEN i_discount_pct IS NULL THEN '0.0' ELSE nullif(s.fields[i_discount_pct], '') END AS d_text,
    CASE WHEN i_total_amount IS NULL THEN NULL ELSE nullif(s.fields[i_total_amount], '') END AS t_text,
    i_total_amount IS NULL AS derive_total,
    CASE WHEN i_payment_method IS NULL THEN 'Credit Card' ELSE nullif(s.fields[i_payment_method], '') END AS payment_method,
    CASE WHEN i_sales_channel IS NULL THEN 'Custom Upload' ELSE nullif(s.fields[i_sales_channel], '') END AS sales_channel
  FROM up_split s JOIN up_ok o USING (file_name, uploaded_at)
  WHERE s.line_no > 0 AND NOT regexp_full_match(s.line, '\s*')
),
up_typed AS (
  SELECT file_name, line_no, transaction_id, transaction_timestamp, store_id, customer_id, product_id,
    CASE WHEN TRY_CAST(q_text AS DECIMAL(38,10)) = floor(TRY_CAST(q_text AS DECIMAL(38,10)))
         THEN TRY_CAST(TRY_CAST(q_text AS DECIMAL(38,10)) AS INTEGER) END AS quantity,
    TRY_CAST(p_text AS DECIMAL(10,2)) AS unit_price,
    TRY_CAST(d_text AS DECIMAL(7,4)) AS discount_pct,
    TRY_CAST(t_text AS DECIMAL(12,2)) AS t_given,
    derive_total, payment_method, sales_channel
  FROM up_raw
),
upload_rows AS (
  SELECT transaction_id, transaction_timestamp, store_id, customer_id, product_id, quantity, unit_price, discount_pct,
    CASE WHEN derive_total
         THEN CAST(round(CAST(quantity AS DECIMAL(10,0)) * CAST(unit_price * (1 - discount_pct) AS DECIMAL(19,6)), 2) AS DECIMAL(12,2))
         ELSE t_given END AS total_amount,
    payment_method, sales_channel, file_name, line_no
  FROM up_typed
),
stacked AS (
  SELECT transaction_id, transaction_timestamp, store_id, customer_id, product_id, quantity, unit_price, discount_pct,
         total_amount, payment_method, sales_channel, 'batch' AS source, source_file AS origin,
         CAST(line_number AS BIGINT) AS position, 0 AS r0, CAST(NULL AS TIMESTAMP) AS r1, CAST(NULL AS BIGINT) AS r2
  FROM batch_sales
  UNION ALL
  SELECT transaction_id, transaction_timestamp, store_id, customer_id, product_id, quantity, unit_price, discount_pct,
         total_amount, payment_method, sales_channel, 'api', CAST(response_id AS VARCHAR),
         CAST(element_index AS BIGINT), 1, requested_at, response_id
  FROM api_rows
  UNION ALL
  SELECT transaction_id, transaction_timestamp, store_id, customer_id, product_id, quantity, unit_price, discount_pct,
         total_amount, payment_method, sales_channel, 'upload', file_name, CAST(line_no AS BIGINT), 2, NULL, NULL
  FROM upload_rows
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY r0, r1, r2, origin, position) AS rn
  FROM stacked
),
deduped AS (
  SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
),
valid AS (
  SELECT * FROM deduped WHERE quantity > 0 AND total_amount > 0
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(transaction_timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?')
         THEN TRY_CAST(trim(transaction_timestamp) AS TIMESTAMP) END AS ts
  FROM valid
),
timed AS (
  SELECT * EXCLUDE (transaction_timestamp, ts), ts AS transaction_timestamp FROM parsed WHERE ts IS NOT NULL
),
priced AS (
  SELECT t.*, CAST(t.transaction_timestamp AS DATE) AS sale_date,
    CAST(year(t.transaction_timestamp) AS INTEGER) AS year, CAST(month(t.transaction_timestamp) AS INTEGER) AS month,
    dayname(t.transaction_timestamp) AS day_of_week,
    CAST(t.unit_price * (1 - t.discount_pct) AS DECIMAL(19,6)) AS net_unit_price
  FROM timed t
),
fact_wide AS (
  SELECT p.*, d.category, d.cost_price, d.supplier,
    CAST(round(CAST(p.quantity AS DECIMAL(10,0)) * p.net_unit_price, 2) AS DECIMAL(12,2)) AS calculated_total,
    CAST(round(CAST(p.quantity AS DECIMAL(10,0)) * d.cost_price, 2) AS DECIMAL(12,2)) AS total_cost
  FROM priced p LEFT JOIN dim_products d ON p.product_id = d.product_id
),
fact_sup AS (
  SELECT transaction_id, transaction_timestamp, store_id, customer_id, product_id, quantity, unit_price, discount_pct,
    total_amount, payment_method, sales_channel, sale_date, year, month, day_of_week, category, cost_price,
    net_unit_price, calculated_total, total_cost,
    CAST(round(calculated_total - total_cost, 2) AS DECIMAL(12,2)) AS gross_profit, source, supplier
  FROM fact_wide
),
fact AS (
  SELECT * EXCLUDE (supplier) FROM fact_sup
)
"""

FACT_SALES_SQL = FACT_CTES + "SELECT * FROM fact"

_SOURCED = (
    "transaction_id, transaction_timestamp, store_id, customer_id, product_id, quantity, unit_price, "
    "discount_pct, total_amount, payment_method, sales_channel, source, origin, position"
)

UNION_SALES_SOURCES_SQL = FACT_CTES + f"SELECT {_SOURCED} FROM stacked"
DEDUP_TRANSACTIONS_SQL = FACT_CTES + f"SELECT {_SOURCED} FROM deduped"
FILTER_VALID_SALES_SQL = FACT_CTES + f"SELECT {_SOURCED} FROM valid"
REJECTED_SALES_SQL = FACT_CTES + f"SELECT {_SOURCED}, 'invalid_timestamp' AS reason FROM parsed WHERE ts IS NULL"
PARSE_TIMESTAMPS_SQL = FACT_CTES + r"""
SELECT source, origin, position, transaction_timestamp, ts AS parsed, ts IS NOT NULL AS valid FROM (
  SELECT source, origin, position, transaction_timestamp,
    CASE WHEN regexp_full_match(trim(transaction_timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?')
         THEN TRY_CAST(trim(transaction_timestamp) AS TIMESTAMP) END AS ts
  FROM stacked)
"""
ADD_CALENDAR_COLUMNS_SQL = FACT_CTES + (
    "SELECT transaction_id, transaction_timestamp, sale_date, year, month, day_of_week FROM priced"
)
ADD_NET_REVENUE_SQL = FACT_CTES + """
SELECT transaction_id, net_unit_price,
  CAST(round(CAST(quantity AS DECIMAL(10,0)) * net_unit_price, 2) AS DECIMAL(12,2)) AS calculated_total
FROM priced
"""
JOIN_PRODUCT_COST_SQL = FACT_CTES + "SELECT transaction_id, product_id, category, cost_price FROM fact"
ADD_COST_AND_PROFIT_SQL = FACT_CTES + "SELECT transaction_id, product_id, total_cost, gross_profit FROM fact"
SCAN_JSON_ENVELOPE_SQL = FACT_CTES + """
SELECT transaction_id, transaction_timestamp, store_id, customer_id, product_id, quantity, unit_price, discount_pct,
  total_amount, payment_method, sales_channel, api_ingestion_flag, response_id, element_index
FROM api_rows
"""
SCAN_UPLOADS_SQL = FACT_CTES + """
SELECT transaction_id, transaction_timestamp, store_id, customer_id, product_id, quantity, unit_price, discount_pct,
  total_amount, payment_method, sales_channel, file_name, line_no
FROM upload_rows
"""
DUPLICATE_TRANSACTIONS_SQL = FACT_CTES + """
SELECT s.transaction_id, s.source, s.origin, s.position, k.source AS kept_source, k.origin AS kept_origin,
  k.position AS kept_position,
  NOT (s.transaction_timestamp IS NOT DISTINCT FROM k.transaction_timestamp AND s.store_id IS NOT DISTINCT FROM k.store_id
   AND s.customer_id IS NOT DISTINCT FROM k.customer_id AND s.product_id IS NOT DISTINCT FROM k.product_id
   AND s.quantity IS NOT DISTINCT FROM k.quantity AND s.unit_price IS NOT DISTINCT FROM k.unit_price
   AND s.discount_pct IS NOT DISTINCT FROM k.discount_pct AND s.total_amount IS NOT DISTINCT FROM k.total_amount
   AND s.payment_method IS NOT DISTINCT FROM k.payment_method AND s.sales_channel IS NOT DISTINCT FROM k.sales_channel) AS differs
FROM stacked s JOIN deduped k ON s.transaction_id IS NOT DISTINCT FROM k.transaction_id
WHERE NOT (s.source = k.source AND s.origin IS NOT DISTINCT FROM k.origin AND s.position IS NOT DISTINCT FROM k.position
   AND s.transaction_timestamp IS NOT DISTINCT FROM k.transaction_timestamp AND s.store_id IS NOT DISTINCT FROM k.store_id
   AND s.customer_id IS NOT DISTINCT FROM k.customer_id AND s.product_id IS NOT DISTINCT FROM k.product_id
   AND s.quantity IS NOT DISTINCT FROM k.quantity AND s.unit_price IS NOT DISTINCT FROM k.unit_price
   AND s.discount_pct IS NOT DISTINCT FROM k.discount_pct AND s.total_amount IS NOT DISTINCT FROM k.total_amount
   AND s.payment_method IS NOT DISTINCT FROM k.payment_method AND s.sales_channel IS NOT DISTINCT FROM k.sales_channel)
"""
SCAN_SALES_BATCHES_SQL = """
SELECT transaction_id, transaction_timestamp, store_id, customer_id, product_id, quantity, unit_price, discount_pct,
  total_amount, payment_method, sales_channel, source_file, line_number
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY source_file, line_number) AS rn FROM batch_sales)
WHERE rn = 1
"""
REQUIRE_COLUMNS_SQL = FACT_CTES + """
SELECT file_name, uploaded_at, list_filter([
    CASE WHEN i_transaction_id IS NULL THEN 'transaction_id' END,
    CASE WHEN i_transaction_timestamp IS NULL THEN 'transaction_timestamp' END,
    CASE WHEN i_store_id IS NULL THEN 'store_id' END,
    CASE WHEN i_customer_id IS NULL THEN 'customer_id' END,
    CASE WHEN i_product_id IS NULL THEN 'product_id' END,
    CASE WHEN i_quantity IS NULL THEN 'quantity' END,
    CASE WHEN i_unit_price IS NULL THEN 'unit_price' END], lambda x: x IS NOT NULL) AS missing
FROM up_idx
WHERE i_transaction_id IS NULL OR i_transaction_timestamp IS NULL OR i_store_id IS NULL OR i_customer_id IS NULL
   OR i_product_id IS NULL OR i_quantity IS NULL OR i_unit_price IS NULL
"""
FILL_DEFAULT_COLUMNS_SQL = FACT_CTES.rstrip() + """,
usable AS (
  SELECT * FROM up_idx
  WHERE i_transaction_id IS NOT NULL AND i_transaction_timestamp IS NOT NULL AND i_store_id IS NOT NULL
    AND i_customer_id IS NOT NULL AND i_product_id IS NOT NULL AND i_quantity IS NOT NULL AND i_unit_price IS NOT NULL
)
SELECT file_name, uploaded_at, 'discount_pct' AS column_name, '0.0' AS default_value FROM usable WHERE i_discount_pct IS NULL
UNION ALL SELECT file_name, uploaded_at, 'payment_method', 'Credit Card' FROM usable WHERE i_payment_method IS NULL
UNION ALL SELECT file_name, uploaded_at, 'sales_channel', 'Custom Upload' FROM usable WHERE i_sales_channel IS NULL
"""
MAP_COLUMN_SYNONYMS_SQL = FACT_CTES.rstrip() + """,
hdr_fields AS (
  SELECT file_name, uploaded_at, CAST(generate_subscripts(fields, 1) - 1 AS INTEGER) AS field_index, unnest(fields) AS header
  FROM up_split WHERE line_no = 0
),
idx_long AS (
  UNPIVOT up_idx ON i_transaction_id, i_transaction_timestamp, i_store_id, i_customer_id, i_product_id, i_quantity,
    i_unit_price, i_discount_pct, i_payment_method, i_sales_channel, i_total_amount
  INTO NAME col VALUE pos
)
SELECT h.file_name, h.uploaded_at, h.field_index, h.header, substr(i.col, 3) AS canonical
FROM hdr_fields h LEFT JOIN idx_long i
  ON h.file_name = i.file_name AND h.uploaded_at = i.uploaded_at AND h.field_index + 1 = i.pos
"""
API_FETCH_HEALTH_SQL = """
WITH r AS (
  SELECT endpoint, requested_at, http_status, body,
    CASE WHEN http_status = 200 AND json_valid(body)
         THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.data') = 'ARRAY', false) ELSE false END AS usable
  FROM api_responses
),
u AS (
  SELECT *, CASE WHEN usable THEN TRY_CAST(json_extract_string(body, '$.count') AS BIGINT) END AS n_claimed,
    CASE WHEN usable THEN json_array_length(body, '$.data') END AS n_data
  FROM r
)
SELECT endpoint, count(*) AS attempts,
  count(*) FILTER (WHERE http_status IS NOT NULL AND http_status <> 200) AS failures,
  count(*) FILTER (WHERE http_status IS NULL) AS timeouts,
  count(*) FILTER (WHERE http_status = 200 AND NOT usable) AS bad_bodies,
  count(*) FILTER (WHERE usable AND n_claimed IS DISTINCT FROM n_data) AS count_mismatch,
  coalesce(bool_or(usable), false) AS ok,
  max(requested_at) AS last_requested_at
FROM u GROUP BY endpoint
"""
FETCH_API_SALES_SQL = FACT_CTES.rstrip() + """,
latest AS (
  SELECT endpoint, response_id FROM (
    SELECT endpoint, response_id, row_number() OVER (PARTITION BY endpoint ORDER BY requested_at DESC, response_id DESC) AS rn
    FROM api_responses WHERE http_status = 200) WHERE rn = 1
)
SELECT a.transaction_id, a.transaction_timestamp, a.store_id, a.customer_id, a.product_id, a.quantity, a.unit_price,
  a.discount_pct, a.total_amount, a.payment_method, a.sales_channel, a.api_ingestion_flag, l.endpoint, a.element_index
FROM api_rows a JOIN latest l ON a.response_id = l.response_id
"""
SCAN_DIMENSIONS_SQL = """
SELECT 'products' AS dimension, product_id AS key_value, count(*) OVER () AS row_count FROM dim_products
UNION ALL SELECT 'customers', customer_id, count(*) OVER () FROM dim_customers
UNION ALL SELECT 'stores', store_id, count(*) OVER () FROM dim_stores
"""
