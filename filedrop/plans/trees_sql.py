"""DuckDB SQL for the expected results of the file tree inventory and maintenance plans."""

from filedrop.plans.sandbox_sql import (
    FEED_FOLDERS_CTE,
    TREES_CTE,
    is_ancestor_or_self_sql,
    known,
)

_STORE_CTE = f"{TREES_CTE}, store AS (SELECT * FROM entries WHERE tree = 'store')"

ARCHIVE_OUTCOMES = f"""
WITH {_STORE_CTE},
landed AS (
    SELECT *, 'archive/' || strftime(make_timestamp(modified_time * 1000000), '%Y/%m/%d') || path[8:] AS target
    FROM store WHERE NOT is_dir AND starts_with(path, 'landing/')),
decided AS (
    SELECT *, CASE WHEN modified_time >= epoch(DATE '2025-03-12') THEN 'recent'
                   WHEN EXISTS (FROM store e WHERE if(e.is_dir, e.path = target, starts_with(target, e.path || '/')))
                        THEN 'blocked'
                   ELSE 'archived' END AS outcome
    FROM landed)
SELECT path AS old_path, if(outcome = 'archived', target, path) AS path, outcome, size AS bytes, sha256 FROM decided"""

RETENTION_REPORT = f"""
WITH {FEED_FOLDERS_CTE},
fates AS (
    SELECT *, epoch(DATE '2025-03-15') - retention_days::BIGINT * 86400 AS cutoff,
           count(*) FILTER (retention_days >= 0 AND modified_time < cutoff) OVER (PARTITION BY tree, path) > 0 AS gone
    FROM remote_entries WHERE NOT is_dir)
SELECT feed_id, count(gone) AS n_before, count(*) FILTER (NOT gone) AS n_left,
       coalesce(sum(size) FILTER (gone), 0)::BIGINT AS bytes_freed, min(modified_time) FILTER (NOT gone) AS oldest_left
FROM feeds LEFT JOIN fates USING (feed_id) GROUP BY feed_id"""

PRUNED_PATHS = f"""
WITH RECURSIVE {_STORE_CTE},
climbed AS (
    SELECT path, folder, is_dir::INT AS height, is_dir OR modified_time < epoch(DATE '2025-03-01') AS may_go FROM store
    UNION
    SELECT s.path, s.folder, height + 1, may_go FROM climbed c JOIN store s ON s.path = c.folder)
SELECT path, is_dir, size AS bytes, max(height) AS round_no
FROM climbed JOIN store USING (path) GROUP BY ALL HAVING bool_and(may_go)"""

RECOVERY_OUTCOMES = rf"""
WITH {_STORE_CTE},
candidates AS (SELECT path FROM store WHERE is_dir AND regexp_matches(name, '\.(csv|json|parquet)_tmp$')),
staging AS (
    SELECT path AS folder FROM candidates c
    WHERE NOT EXISTS (FROM candidates o WHERE starts_with(c.path, o.path || '/'))),
joined AS (
    SELECT folder, count(name) AS n_pieces, folder[:-5] || if(contains(min(name), '.gz'), '.gz', '') AS place,
           unhex(string_agg(hex(content), '' ORDER BY name)) AS content
    FROM staging LEFT JOIN (FROM store WHERE NOT is_dir AND starts_with(name, 'part')) USING (folder) GROUP BY folder),
decided AS (
    SELECT *, CASE WHEN n_pieces = 0 OR folder || '/_SUCCESS' NOT IN (SELECT path FROM store WHERE NOT is_dir)
                        THEN 'discarded'
                   WHEN place IN (SELECT path FROM store WHERE is_dir)
                        OR (ends_with(folder, '.parquet_tmp') AND n_pieces > 1) THEN 'kept'
                   ELSE 'published' END AS outcome
    FROM joined)
SELECT folder, n_pieces, outcome, if(outcome = 'published', place, NULL) AS target,
       if(outcome = 'published', octet_length(content), NULL) AS bytes,
       if(outcome = 'published', sha256(content), NULL) AS sha256, outcome = 'kept' AS folder_left
FROM decided"""

STORE_INVENTORY = f"""
WITH {_STORE_CTE}
SELECT row_number() OVER (ORDER BY path) AS line_no, path, size, modified_time, sha256 FROM store WHERE NOT is_dir"""

REMOTE_ENTRIES = f"""
WITH {TREES_CTE}
SELECT tree::BIGINT AS endpoint_id, path, len(string_split(path, '/'))::INT AS depth, is_dir, size, modified_time,
       if(is_dir, (SELECT count(*) FROM entries c WHERE c.tree = e.tree AND c.folder = e.path), NULL) AS n_entries
FROM entries e WHERE {known("try_cast(tree AS BIGINT)")}"""

BACKUP_COPIES = f"""
WITH {TREES_CTE}
SELECT endpoint_id, path, 'done' AS status, size AS bytes, sha256
FROM files JOIN endpoints ON tree = endpoint_id::VARCHAR"""

FOLDER_USAGE = f"""
WITH {_STORE_CTE}
SELECT f.path AS folder, len(string_split(f.path, '/'))::INT AS depth, count(*) FILTER (e.folder = f.path) AS n_entries,
       count(*) FILTER (NOT e.is_dir) AS n_files, sum(e.size)::BIGINT AS bytes, max(e.modified_time) AS newest_time
FROM store f JOIN store e ON {is_ancestor_or_self_sql("f.path", "e.path")} WHERE f.is_dir GROUP BY f.path"""

DUPLICATE_FILES = """
SELECT endpoint_id, path, first(path) OVER (copies ORDER BY modified_time, path) AS original_path,
       octet_length(content) AS bytes, count(*) OVER copies AS n_copies
FROM remote_files WHERE NOT is_dir AND octet_length(content) > 0
WINDOW copies AS (PARTITION BY endpoint_id, content) QUALIFY path != original_path"""

COLLIDING_NAMES = """
SELECT path, lower(nfc_normalize(path)) AS folded_path, count(*) OVER alike AS n_files,
       count(DISTINCT coalesce(content, ''::BLOB)) OVER alike = 1 AS same_bytes
FROM store_files WHERE NOT is_dir WINDOW alike AS (PARTITION BY lower(nfc_normalize(path))) QUALIFY n_files > 1"""

MIGRATED_OBJECTS = f"""
WITH {TREES_CTE},
target AS (
    SELECT endpoint_id::VARCHAR AS target_tree, host AS target_host FROM endpoints WHERE scheme = 's3a'
    ORDER BY endpoint_id DESC LIMIT 1),
moves AS (
    SELECT *, 'migrated/' || tree || '/' || path AS dest
    FROM files JOIN endpoints ON tree = endpoint_id::VARCHAR JOIN target ON tree != target_tree
    WHERE scheme IN ('s3a', 'gs')),
judged AS (
    SELECT *, EXISTS (FROM entries e WHERE e.tree = target_tree
                      AND if(e.is_dir, e.path = dest, starts_with(dest, e.path || '/'))) AS blocked
    FROM moves)
SELECT endpoint_id, path, 's3a://' || target_host || '/' || dest AS uri, if(blocked, 'failed', 'done') AS status,
       if(blocked, NULL, size) AS bytes, if(blocked, NULL, sha256) AS sha256, blocked AS src_left
FROM judged"""
