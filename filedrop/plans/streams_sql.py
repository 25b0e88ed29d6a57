"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from filedrop.plans.sandbox_sql import TREES_CTE, normalize_path_sql, known

FEED_TOTALS = """
SELECT feed_id, count(*) AS n_rows, count(DISTINCT row_id) AS n_distinct, sum(amount)::DECIMAL(22,2) AS amount_sum
FROM outbound_rows GROUP BY feed_id"""

DEDUPLICATED_INBOX_FILES = f"""
WITH {TREES_CTE},
usable AS (
    SELECT DISTINCT dest_endpoint_id AS endpoint_id, string_split(rtrim(dest, '/'), '/')[-1] AS inbox_name,
           request_id, requested_at, size, sha256
    FROM transfer_requests JOIN files ON tree = 'store' AND path = {normalize_path_sql("src")}
    WHERE op = 'put' AND {known("dest_endpoint_id")} AND {normalize_path_sql("dest")} IS NOT NULL)
SELECT endpoint_id, inbox_name AS name, request_id, size AS bytes, sha256, count(*) OVER rivals AS n_requests
FROM usable WINDOW rivals AS (PARTITION BY endpoint_id, inbox_name)
QUALIFY row_number() OVER (rivals ORDER BY requested_at DESC, request_id DESC) = 1"""

HOURLY_HEALTH = """
SELECT endpoint_id, date_trunc('hour', started_at) AS hour_start, count(*) AS n_attempts,
       count(*) FILTER (coalesce(status, '') NOT IN ('done', 'missing')) AS n_failed,
       coalesce(sum(bytes) FILTER (status = 'done'), 0)::BIGINT AS bytes_done,
       n_failed >= 3 AND n_failed >= n_attempts / 2 AS alert
FROM (SELECT DISTINCT * FROM transfer_log WHERE endpoint_id IS NOT NULL) GROUP BY endpoint_id, hour_start"""

UPLOAD_STATUSES = """
SELECT attempt_id,
       CASE WHEN bool_or(s.size = u.bytes) THEN 'confirmed'
            WHEN count(listed_at) > 0 THEN 'unverified' ELSE 'unseen' END AS verdict,
       min(listed_at) FILTER (s.size = u.bytes) AS confirmed_at
FROM transfer_log u LEFT JOIN (FROM remote_listings WHERE NOT is_dir) s
  ON s.endpoint_id = u.endpoint_id AND s.path = u.dest AND listed_at BETWEEN ended_at AND ended_at + INTERVAL 48 HOUR
WHERE op = 'put' AND status = 'done' AND ended_at IS NOT NULL GROUP BY attempt_id"""
