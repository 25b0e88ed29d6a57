"""DuckDB SQL for the expected results of the single-file exports."""

AMOUNT_TOTALS = "count(row_id) AS n_rows, sum(amount)::DECIMAL(22,2) AS amount_sum"


def _trim_sql(column: str) -> str:
    return rf"nullif(regexp_replace({column}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS {column}"


def _quote_sql(expr: str) -> str:
    return f"""'"' || replace(translate(coalesce({expr}, ''), chr(13) || chr(10), '  '), '"', '""') || '"'"""


ROWS_AFTER_DEFAULT_CSV = f"""
SELECT row_id, feed_id, {_trim_sql("member_code")}, {_trim_sql("segment")}, {_trim_sql("note")},
       amount, score, opted_in, joined_on, date_trunc('millisecond', event_time) AS event_time
FROM outbound_rows"""

ROWS_AFTER_JSON = """
SELECT row_id, note, amount, date_trunc('millisecond', event_time) AS event_time, tags,
       device.kind AS device_kind, to_base64(token) AS token_base64,
       list_count([UNPACK(COLUMNS(*)::VARCHAR)])::INT AS n_keys
FROM outbound_rows"""

ROWS_AFTER_PARQUET = """
SELECT * EXCLUDE (device, token), device IS NOT NULL AS has_device, device.kind AS device_kind,
       device.app_version AS app_version, hex(token) AS token_hex
FROM outbound_rows"""

GZIP_FILE_TOTALS = f"""
SELECT unnest(['rows.csv.gz', 'rows.json.gz', 'rows.parquet.gz']) AS file_name, feed_id,
       unnest(['1F8B', '1F8B', '5041']) AS magic, {AMOUNT_TOTALS}
FROM outbound_rows GROUP BY feed_id"""

ROWS_AFTER_LOSSLESS_CSV = r"""
SELECT row_id, nullif(member_code, '\N') AS member_code, nullif(segment, '\N') AS segment,
       nullif(note, '\N') AS note, amount, score, event_time
FROM outbound_rows"""

DIALECT_LINES = f"""
SELECT '"row_id";"member_code";"note";"amount";"joined_on";"event_time"' AS line, true AS is_first
UNION ALL
SELECT concat_ws(';', {_quote_sql("row_id::VARCHAR")}, {_quote_sql("member_code")}, {_quote_sql("note")},
                 {_quote_sql("amount::VARCHAR")}, {_quote_sql("strftime(joined_on, '%Y/%m/%d')")},
                 {_quote_sql("strftime(event_time, '%Y/%m/%d %H:%M:%S')")}), false
FROM outbound_rows"""

RECORDS_IN_TIME_ORDER = """
SELECT row_number() OVER (ORDER BY event_time NULLS LAST, row_id) AS record_no, row_id, event_time, amount
FROM outbound_rows"""

TOTALS_AFTER_OVERWRITE = f"""
SELECT 'audience.csv' AS file_name, feed_id, {AMOUNT_TOTALS}, 2 AS n_entries
FROM outbound_rows WHERE opted_in GROUP BY feed_id
UNION ALL
SELECT 'audience.csv.gz', feed_id, {AMOUNT_TOTALS}, 2 FROM outbound_rows GROUP BY feed_id"""

LINE_ITEM_TOTALS = """
SELECT date_trunc('month', l_shipdate)::DATE AS ship_month, count(*) AS n_items,
       sum(round(l_extendedprice * 100)::BIGINT)::BIGINT AS total_cents
FROM lineitem GROUP BY ship_month"""

ORDER_SUMMARY = """
SELECT o_orderpriority, count(*) AS n_orders,
       sum(CASE WHEN isfinite(o_totalprice) THEN round(o_totalprice * 100)::BIGINT END)::BIGINT AS total_cents
FROM orders GROUP BY o_orderpriority"""
