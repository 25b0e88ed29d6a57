"""DuckDB SQL for the expected results of the exact (non-approximate) listing and transfer reports."""

from filedrop.plans.sandbox_sql import has_extension_sql

_ATTEMPTS_CTE = "attempts AS (SELECT DISTINCT * FROM transfer_log)"
_LISTED_FILES_CTE = (
    "sightings AS (SELECT DISTINCT * FROM remote_listings WHERE NOT is_dir)"
)
_SCANS_CTE = """scans AS (
    SELECT *, lag(listed_at) OVER polls AS previous_at, lead(listed_at) OVER polls IS NULL AS is_last
    FROM (SELECT DISTINCT feed_id, listed_at FROM remote_listings)
    WINDOW polls AS (PARTITION BY feed_id ORDER BY listed_at))"""

ARRIVAL_STATUSES = f"""
WITH {_LISTED_FILES_CTE},
days AS (
    SELECT *, greatest(starts_on, DATE '2025-02-15') AS first_day,
           unnest(generate_series(first_day, DATE '2025-03-14', INTERVAL 1 DAY))::DATE AS due_day
    FROM feeds WHERE direction = 'inbound' AND contains(file_name, '{{date}}')),
owed AS (
    SELECT feed_id, due_day, replace(file_name, '{{date}}', strftime(due_day, '%Y%m%d')) AS name,
           epoch(due_day)::BIGINT + coalesce(due_minute, 1440)::BIGINT * 60 AS deadline
    FROM days)
SELECT feed_id, due_day, name, min(modified_time) AS arrived_time,
       CASE WHEN count(listed_at) = 0 THEN 'missing' WHEN arrived_time IS NULL THEN 'unknown'
            WHEN arrived_time > deadline THEN 'late' ELSE 'on_time' END AS verdict,
       if(arrived_time > deadline, arrived_time - deadline, NULL) AS seconds_late
FROM owed LEFT JOIN sightings USING (feed_id, name) GROUP BY feed_id, due_day, name, deadline"""

CHANGES_BETWEEN_SCANS = f"""
WITH {_LISTED_FILES_CTE}, {_SCANS_CTE},
later AS (
    SELECT s.*, name, size, modified_time FROM scans s JOIN sightings USING (feed_id, listed_at)
    WHERE previous_at IS NOT NULL),
earlier AS (
    SELECT s.*, name, size, modified_time
    FROM scans s JOIN sightings f ON f.feed_id = s.feed_id AND f.listed_at = previous_at)
SELECT feed_id, listed_at, name, previous_at,
       CASE WHEN e.name IS NULL THEN 'added' WHEN l.name IS NULL THEN 'removed'
            WHEN e.size != l.size OR e.modified_time != l.modified_time THEN 'changed' END AS kind,
       e.size AS old_size, l.size AS new_size
FROM later l FULL JOIN earlier e USING (feed_id, listed_at, previous_at, name) WHERE kind IS NOT NULL"""

FILE_CATALOG = f"""
WITH {_LISTED_FILES_CTE}, {_SCANS_CTE}
SELECT feed_id, name, min(listed_at) AS first_seen, max(listed_at) AS last_seen, count(*) AS n_scans,
       arg_max(size, listed_at) AS size, arg_max(modified_time, listed_at) AS modified_time, bool_or(is_last) AS present
FROM sightings JOIN scans USING (feed_id, listed_at) GROUP BY feed_id, name"""

FILE_STATES = f"""
WITH {_LISTED_FILES_CTE}, {_SCANS_CTE}
SELECT l.feed_id, l.name, l.path, l.size,
       CASE WHEN e.name IS NULL THEN 'new'
            WHEN l.size IS NULL OR e.size IS NULL OR l.modified_time IS NULL OR e.modified_time IS NULL THEN 'unknown'
            WHEN l.size = e.size AND l.modified_time = e.modified_time THEN 'settled' ELSE 'changing' END AS state
FROM sightings l JOIN scans USING (feed_id, listed_at) JOIN feeds USING (feed_id)
LEFT JOIN sightings e ON e.feed_id = l.feed_id AND e.listed_at = previous_at AND e.name = l.name
WHERE is_last AND direction = 'inbound'"""

SIZE_CHECK_RESULTS = f"""
WITH sized AS (
    SELECT feed_id, name, arg_max(size, listed_at) AS last_size,
           arg_max(size, listed_at) FILTER (listed_at < '2025-03-08') AS known
    FROM remote_listings WHERE NOT is_dir AND size IS NOT NULL AND {has_extension_sql("name")} GROUP BY ALL),
norms AS (
    SELECT feed_id, median(known::DOUBLE) AS median_size, mad(known::DOUBLE) AS mad FROM sized
    GROUP BY feed_id HAVING count(known) >= 5)
SELECT feed_id, name, last_size AS size, median_size, mad,
       CASE WHEN median_size IS NULL THEN 'unknown'
            WHEN abs(last_size - median_size) <= greatest(5 * mad, median_size / 4) THEN 'usual'
            WHEN last_size < median_size THEN 'too_small' ELSE 'too_large' END AS verdict
FROM sized LEFT JOIN norms USING (feed_id) WHERE known IS NULL"""

DAILY_TRANSFER_VOLUMES = f"""
WITH {_ATTEMPTS_CTE}
SELECT endpoint_id, op, started_at::DATE AS log_day, scheme, count(*) AS n_attempts,
       count(DISTINCT transfer_id) AS n_transfers,
       count(*) FILTER (status = 'done') AS n_done, count(*) FILTER (status = 'missing') AS n_missing,
       n_attempts - n_done - n_missing AS n_failed,
       coalesce(sum(bytes) FILTER (status = 'done'), 0)::BIGINT AS bytes_done,
       coalesce(sum(bytes), 0)::BIGINT - bytes_done AS bytes_wasted
FROM attempts LEFT JOIN endpoints USING (endpoint_id)
WHERE op IN ('get', 'put') AND endpoint_id IS NOT NULL GROUP BY endpoint_id, op, log_day, scheme"""

UNFINISHED_TRANSFERS = f"""
WITH {_ATTEMPTS_CTE}
SELECT transfer_id, op, endpoint_id, src, dest, status AS last_status, started_at AS last_started_at,
       count(*) OVER transfer AS n_attempts, if(status = 'missing' OR n_attempts >= 5, 'give_up', 'retry') AS decision
FROM attempts WINDOW transfer AS (PARTITION BY transfer_id)
QUALIFY row_number() OVER (transfer ORDER BY started_at DESC, attempt_id DESC) = 1
    AND count(*) FILTER (status = 'done') OVER transfer = 0"""

DAILY_PEAK_LOAD = f"""
WITH {_ATTEMPTS_CTE},
spans AS (SELECT * FROM attempts JOIN endpoints USING (endpoint_id) WHERE ended_at > started_at),
loads AS (
    SELECT a.attempt_id, a.endpoint_id, a.started_at, a.max_connections, count(*) AS n_open
    FROM spans a JOIN spans b
      ON a.endpoint_id = b.endpoint_id AND b.started_at <= a.started_at AND a.started_at < b.ended_at
    GROUP BY ALL)
SELECT endpoint_id, started_at::DATE AS log_day, max(n_open) AS peak,
       first(started_at ORDER BY n_open DESC, started_at) AS peak_at,
       count(*) FILTER (n_open > max_connections) AS n_over_limit
FROM loads GROUP BY ALL"""

OUTAGES = f"""
WITH {_ATTEMPTS_CTE},
numbered AS (
    SELECT *, lead(started_at) OVER every AS next_at, row_number() OVER every AS place,
           row_number() OVER (PARTITION BY endpoint_id, status ORDER BY started_at, attempt_id) AS place_among_alike
    FROM attempts WHERE endpoint_id IS NOT NULL AND status IN ('done', 'failed')
    WINDOW every AS (PARTITION BY endpoint_id ORDER BY started_at, attempt_id))
SELECT endpoint_id, arg_min(attempt_id, place) AS first_attempt_id, min(started_at) AS began_at,
       max(started_at) AS last_failed_at,
       count(*) AS n_attempts, count(DISTINCT transfer_id) AS n_transfers, arg_max_null(next_at, place) AS recovered_at
FROM numbered WHERE status = 'failed' GROUP BY endpoint_id, place - place_among_alike HAVING count(*) >= 5"""

STAGING_COLLISIONS = f"""
WITH {_ATTEMPTS_CTE},
spans AS (
    SELECT *, string_split(if(op = 'get', src, dest), '/')[-1] AS staging_name
    FROM attempts WHERE op IN ('get', 'put') AND ended_at > started_at)
SELECT a.attempt_id, staging_name, count(*) AS n_collisions
FROM spans a JOIN spans b USING (staging_name)
WHERE a.status = 'done' AND a.attempt_id != b.attempt_id AND a.started_at < b.ended_at AND b.started_at < a.ended_at
GROUP BY ALL"""

DOWNLOAD_LINEAGE = f"""
WITH RECURSIVE {_ATTEMPTS_CTE},
steps AS (SELECT * FROM attempts WHERE status = 'done'),
links AS (
    SELECT DISTINCT ON (s.attempt_id) s.attempt_id AS step, m.attempt_id AS next_step, m.dest, m.started_at
    FROM steps s JOIN steps m ON m.op = 'move' AND m.src = s.dest AND m.started_at > s.started_at
    ORDER BY m.started_at, m.attempt_id),
trails AS (
    SELECT attempt_id, attempt_id AS step, 0::BIGINT AS n_moves, dest AS final_path, NULL::TIMESTAMP AS last_moved_at
    FROM steps WHERE op = 'get'
    UNION ALL
    SELECT attempt_id, next_step, n_moves + 1, dest, started_at FROM trails JOIN links USING (step))
SELECT attempt_id, n_moves, final_path, last_moved_at FROM trails ANTI JOIN links USING (step)"""

DURATION_REGRESSIONS = f"""
WITH {_ATTEMPTS_CTE},
points AS (
    SELECT endpoint_id, bytes / 1e9 AS x, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS y
    FROM attempts WHERE status = 'done' AND endpoint_id IS NOT NULL AND bytes >= 0 AND ended_at > started_at),
fitted AS (
    SELECT endpoint_id, regr_intercept(y, x) AS overhead_seconds, regr_slope(y, x) AS seconds_per_gb
    FROM points GROUP BY endpoint_id HAVING count(*) >= 10 AND count(DISTINCT x) > 1)
SELECT endpoint_id, count(*) AS n_attempts, overhead_seconds, seconds_per_gb,
       sqrt(avg((y - overhead_seconds - seconds_per_gb * x) ** 2)) AS rmse_seconds
FROM points LEFT JOIN fitted USING (endpoint_id) GROUP BY endpoint_id, overhead_seconds, seconds_per_gb"""
