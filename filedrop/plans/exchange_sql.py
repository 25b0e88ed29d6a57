"""DuckDB SQL for the expected results of the feed directory exchange jobs."""

from filedrop.plans.sandbox_sql import (
    FEED_FOLDERS_CTE,
    normalize_path_sql,
    is_ancestor_or_self_sql,
    has_extension_sql,
)

_DATA_FILES_CTE = f"""{FEED_FOLDERS_CTE},
data_files AS (
    SELECT * FROM remote_entries WHERE direction = 'inbound' AND NOT is_dir AND {has_extension_sql("name", "csv|json")})"""

_FILE_PAIRS_CTE = f"""{FEED_FOLDERS_CTE},
pairs AS (
    SELECT feed_id, direction, name, l.size AS local_bytes, r.size AS remote_bytes, r.sha256,
           CASE WHEN r.size IS NULL THEN 'local_only' WHEN l.size IS NULL THEN 'remote_only'
                WHEN l.content = r.content THEN 'same' ELSE 'different' END AS verdict
    FROM (FROM local_entries WHERE NOT is_dir) l
    FULL JOIN (FROM remote_entries WHERE NOT is_dir) r USING (feed_id, direction, name))"""

CONTROL_FILES = f"""
WITH {FEED_FOLDERS_CTE}
SELECT feed_id, name, size AS bytes, md5(content) || '  ' || name || chr(10) AS control_text, true AS src_left
FROM local_entries WHERE direction = 'outbound' AND NOT is_dir AND {has_extension_sql("name")} AND strlen(name) <= 251"""

COLLECTED_FILES = f"""
WITH {_DATA_FILES_CTE},
remaining AS (
    SELECT feed_id, count(*) AS n FROM remote_entries ANTI JOIN data_files USING (tree, path) GROUP BY feed_id)
SELECT feed_id, name, size AS bytes, sha256, false AS remote_left, coalesce(n, 0) AS n_left
FROM data_files LEFT JOIN remaining USING (feed_id)"""

UPLOADED_OUTBOXES = f"""
WITH {FEED_FOLDERS_CTE}
SELECT feed_id, name, 'done' AS status, size AS bytes, sha256, 1::BIGINT AS n_receipts, false AS src_left
FROM local_entries WHERE direction = 'outbound' AND NOT is_dir"""

UNSEEN_FILES = f"""
WITH {_DATA_FILES_CTE},
downloads AS (
    SELECT endpoint_id::VARCHAR AS tree, src AS path, bytes, started_at FROM transfer_log
    WHERE op = 'get' AND status = 'done')
SELECT feed_id, name, if(count(started_at) = 0, 'new', 'changed') AS reason, size AS bytes, sha256
FROM data_files LEFT JOIN downloads d USING (tree, path)
GROUP BY feed_id, name, size, sha256
HAVING count(*) FILTER (d.bytes = size AND epoch_us(started_at) >= modified_time * 1000000) = 0"""

MIRROR_OUTCOMES = f"""
WITH {_FILE_PAIRS_CTE},
places AS (
    SELECT feed_id, direction, endpoint_id::VARCHAR AS remote_tree, {normalize_path_sql("remote_dir")} AS there,
           {normalize_path_sql("local_dir")} AS here
    FROM feeds),
mirrored AS (
    SELECT feed_id FROM places p JOIN folders f ON f.tree = remote_tree AND f.path = there
    WHERE direction = 'inbound' AND (SELECT count(*) FROM places o WHERE {is_ancestor_or_self_sql("p.here", "o.here")}) = 1
      AND NOT EXISTS (FROM files s WHERE s.tree = 'store' AND {is_ancestor_or_self_sql("s.path", "p.here")}))
SELECT feed_id, name,
       CASE WHEN is_dir THEN 'failed' WHEN verdict = 'remote_only' THEN 'added'
            WHEN verdict = 'local_only' THEN 'removed'
            WHEN verdict = 'different' THEN 'replaced' ELSE 'kept' END AS outcome,
       if(is_dir, NULL, pairs.sha256) AS sha256
FROM pairs JOIN mirrored USING (feed_id) LEFT JOIN local_entries USING (feed_id, name)"""

DELIVERY_STATUSES = f"""
WITH {_FILE_PAIRS_CTE}
SELECT feed_id, name, local_bytes, remote_bytes, verdict FROM pairs WHERE direction = 'outbound'"""
