"""DuckDB SQL for the expected results of the multi-file exports."""

from filedrop.plans.exports_sql import AMOUNT_TOTALS
from filedrop.plans.sandbox_sql import (
    normalize_path_sql,
    is_ancestor_or_self_sql,
    has_extension_sql,
)

FEED_FILE_TOTALS = rf"""
WITH named AS (
    SELECT feed_id, compression, sep, replace(file_name, '{{date}}', '20250315') AS name,
           regexp_extract(name, '\.(csv|json|parquet)(\.gz)?$', 1) AS format
    FROM feeds WHERE direction = 'outbound'),
written AS (
    SELECT feed_id, format,
           CASE WHEN compression IS NOT NULL THEN compression WHEN name LIKE '%.gz' THEN 'gzip'
                WHEN format = 'parquet' THEN 'snappy' ELSE 'none' END AS codec,
           {AMOUNT_TOTALS}
    FROM named LEFT JOIN outbound_rows USING (feed_id)
    WHERE format != '' AND {normalize_path_sql("name")} IS NOT NULL AND NOT contains(name, '/')
      AND (compression IS NULL OR compression IN ('none', 'gzip') OR (compression = 'bzip2' AND format != 'parquet'))
      AND (format = 'csv' AND regexp_matches(sep, '^"|[\r\n]')) IS NOT TRUE
    GROUP BY ALL)
SELECT feed_id, name, CASE WHEN codec IS NULL THEN 'rejected' ELSE 'done' END AS status,
       written.format, codec, n_rows, amount_sum
FROM named LEFT JOIN written USING (feed_id)"""

BUCKET_OBJECT_TOTALS = f"""
SELECT feed_id, scheme || '://' || host || '/' || rtrim(remote_dir, '/') || '/feed_' || feed_id || '.parquet' AS uri,
       {AMOUNT_TOTALS}, max(event_time) AS last_event_time
FROM feeds JOIN endpoints USING (endpoint_id) LEFT JOIN outbound_rows USING (feed_id)
WHERE direction = 'outbound' AND scheme IN ('s3a', 'gs') AND {normalize_path_sql("remote_dir")} IS NOT NULL
GROUP BY ALL"""

DELIVERED_DAILY_TOTALS = f"""
WITH targets AS (
    SELECT feed_id, endpoint_id,
           rtrim(remote_dir, '/') || '/' || replace(file_name, '{{date}}', strftime(loaded_at, '%Y%m%d')) AS path,
           {AMOUNT_TOTALS}
    FROM feeds JOIN endpoints USING (endpoint_id) JOIN outbound_rows USING (feed_id)
    WHERE direction = 'outbound' AND scheme = 'sftp'
    GROUP BY ALL),
checked AS (
    SELECT *, {normalize_path_sql("path")} IS NOT NULL AND {has_extension_sql("path")}
              AND 1 = (SELECT count(*) FROM targets o
                       WHERE o.endpoint_id = t.endpoint_id AND {is_ancestor_or_self_sql("t.path", normalize_path_sql("o.path"))}) AS ok
    FROM targets t)
SELECT feed_id, path, if(ok, 'done', 'rejected') AS status, if(ok, n_rows, NULL) AS n_rows,
       if(ok, amount_sum, NULL) AS amount_sum
FROM checked"""

NUMBERED_FILE_TOTALS = """
SELECT printf('rows_%06d.csv.gz', (place - 1) // 1000 + 1) AS file_name, count(*) AS n_rows,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id, sum(amount)::DECIMAL(22,2) AS amount_sum
FROM (SELECT row_id, amount, row_number() OVER (ORDER BY row_id) AS place FROM outbound_rows)
GROUP BY ALL"""

INCREMENT_TOTALS = """
WITH runs(run_no, since, until) AS (
    VALUES (1, '-infinity'::TIMESTAMP, TIMESTAMP '2025-02-22'), (2, '2025-02-22', '2025-03-01'),
           (3, '2025-03-01', '2025-03-08'), (4, '2025-03-08', 'infinity'), (5, 'infinity', 'infinity'))
SELECT run_no, count(row_id) AS n_rows, count(*) FILTER (event_time < since) AS n_late,
       sum(amount)::DECIMAL(22,2) AS amount_sum
FROM runs LEFT JOIN (SELECT DISTINCT row_id, amount, event_time, loaded_at FROM outbound_rows)
  ON loaded_at >= since AND loaded_at < until
GROUP BY run_no"""

DAILY_FILE_STATES = f"""
WITH days AS (
    SELECT 'rows_' || coalesce(strftime(event_time, '%Y%m%d'), 'undated') || '.csv.gz' AS file_name,
           count(*) FILTER (loaded_at < '2025-03-08') AS n_before, {AMOUNT_TOTALS}
    FROM (SELECT DISTINCT row_id, amount, event_time, loaded_at FROM outbound_rows) GROUP BY ALL)
SELECT file_name, CASE n_before WHEN 0 THEN 'new' WHEN n_rows THEN 'kept' ELSE 'replaced' END AS state,
       n_before, n_rows, amount_sum
FROM days"""

JSON_EXPORT_SIZES = """
SELECT feed_id, count(*) AS n_rows,
       sum(strlen(concat('{"row_id":', row_id, ',"member_code":' || to_json(member_code),
                         ',"segment":' || to_json(segment), ',"note":' || to_json(note), '}')) + 1)::BIGINT AS bytes
FROM outbound_rows GROUP BY feed_id"""
