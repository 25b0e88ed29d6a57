"""DuckDB SQL for the expected results of the path and transfer requests."""

from filedrop.plans.sandbox_sql import (
    TREES_CTE,
    normalize_path_sql,
    is_ancestor_or_self_sql,
    known,
)


def _path_requests_cte(op: str) -> str:
    tree = "endpoint_id::VARCHAR" if op.startswith("remote") else "'store'"
    return f"""requests AS (
    SELECT DISTINCT *, {tree} AS tree, {normalize_path_sql("path")} AS place FROM path_requests WHERE op = '{op}')"""


_TRANSFERS_CTE = f"""
transfers AS (
    SELECT DISTINCT request_id, op, remove_source, {normalize_path_sql("src")} AS source, {normalize_path_sql("dest")} AS target,
           if(op IN ('get', 'relay'), src_endpoint_id::VARCHAR, 'store') AS src_tree,
           if(op IN ('put', 'relay'), dest_endpoint_id::VARCHAR, 'store') AS dest_tree,
           (op NOT IN ('get', 'relay') OR {known("src_endpoint_id")})
           AND (op NOT IN ('put', 'relay') OR {known("dest_endpoint_id")}) AS reachable
    FROM transfer_requests)"""

_TARGET_IS_BLOCKED = """EXISTS (
    FROM entries e
    WHERE e.tree = r.dest_tree AND if(e.is_dir, e.path = r.target, starts_with(r.target, e.path || '/')))"""


def _receipts_cte(op: str) -> str:
    def has_conflict_sql(tree: str, path: str) -> str:
        return f"(SELECT count(*) FROM claims c WHERE c.tree = {tree} AND {is_ancestor_or_self_sql(path, 'c.path')}) > 1"

    return f"""{TREES_CTE}, {_TRANSFERS_CTE},
requests AS (SELECT * FROM transfers WHERE op = '{op}'),
claims AS (SELECT src_tree AS tree, source AS path FROM requests UNION ALL SELECT dest_tree, target FROM requests),
assessed AS (
    SELECT r.*, s.size, s.sha256 AS source_sha256, coalesce(NOT s.is_dir, false) AS source_is_file,
           CASE WHEN NOT reachable OR source IS NULL OR target IS NULL OR {has_conflict_sql("dest_tree", "target")}
                     OR (op = 'move' AND {has_conflict_sql("src_tree", "source")}) THEN 'rejected'
                WHEN s.path IS NULL THEN 'missing'
                WHEN s.is_dir OR {_TARGET_IS_BLOCKED} THEN 'failed'
                ELSE 'done' END AS status
    FROM requests r LEFT JOIN entries s ON s.tree = src_tree AND s.path = source),
receipts AS (
    SELECT *, if(status = 'done', size, NULL) AS bytes, if(status = 'done', source_sha256, NULL) AS sha256
    FROM assessed)"""


STORE_LISTINGS = f"""
WITH {TREES_CTE}, {_path_requests_cte("list")}
SELECT DISTINCT place AS listed_path, e.path, name, size, modified_time, is_dir
FROM requests r JOIN entries e ON e.tree = r.tree AND (folder = place OR (e.path = place AND NOT is_dir))"""

PATH_EXISTENCE = f"""
WITH {TREES_CTE}, {_path_requests_cte("exists")}
SELECT request_id, r.path, e.path IS NOT NULL AS path_exists
FROM requests r LEFT JOIN entries e ON e.tree = r.tree AND e.path = place"""

DELETION_RECEIPTS = f"""
WITH {TREES_CTE}, {_path_requests_cte("delete")},
assessed AS (
    SELECT request_id, place,
           CASE WHEN place IS NULL THEN 'rejected' WHEN e.path IS NULL THEN 'missing'
                WHEN NOT recurse AND place IN (SELECT folder FROM entries WHERE tree = 'store') THEN 'failed'
                ELSE 'done' END AS status
    FROM requests r LEFT JOIN entries e ON e.tree = r.tree AND e.path = place),
counted AS (
    SELECT request_id, place, status, count(path) AS n_files, coalesce(sum(size), 0)::BIGINT AS bytes
    FROM assessed LEFT JOIN (FROM files WHERE tree = 'store') ON status = 'done' AND {is_ancestor_or_self_sql("place", "path")}
    GROUP BY ALL)
SELECT request_id, status, n_files, bytes,
       status = 'failed'
       AND NOT EXISTS (FROM assessed d WHERE d.status = 'done' AND {is_ancestor_or_self_sql("d.place", "c.place")}) AS exists_after
FROM counted c"""

REMOTE_LISTINGS = f"""
WITH {TREES_CTE}, {_path_requests_cte("remote_list")}
SELECT DISTINCT endpoint_id, place AS listed_path, name, e.path, size, modified_time, is_dir
FROM requests r JOIN entries e ON e.tree = r.tree AND folder = place WHERE {known("r.endpoint_id")}"""

REMOTE_DELETION_RECEIPTS = f"""
WITH {TREES_CTE}, {_path_requests_cte("remote_delete")},
assessed AS (
    SELECT request_id, size,
           CASE WHEN place IS NULL OR NOT {known("r.endpoint_id")} THEN 'rejected' WHEN e.path IS NULL THEN 'missing'
                WHEN is_dir THEN 'failed' ELSE 'done' END AS status
    FROM requests r LEFT JOIN entries e ON e.tree = r.tree AND e.path = place)
SELECT request_id, status, if(status = 'done', size, NULL) AS bytes, status = 'failed' AS exists_after FROM assessed"""

MOVE_RECEIPTS = f"""
WITH {_receipts_cte("move")}
SELECT request_id, status, bytes, sha256, source_is_file AND status != 'done' AS src_left FROM receipts"""

DOWNLOAD_RECEIPTS = f"WITH {_receipts_cte('get')} SELECT request_id, status, bytes, sha256 FROM receipts"

RELAY_RECEIPTS = f"WITH {_receipts_cte('relay')} SELECT request_id, status, bytes, sha256 FROM receipts"

UPLOAD_RECEIPTS = f"""
WITH {_receipts_cte("put")}
SELECT request_id, status, bytes, sha256,
       source_is_file
       AND NOT (bool_and(status = 'done') OVER same AND bool_or(coalesce(remove_source, true)) OVER same) AS src_left
FROM receipts WINDOW same AS (PARTITION BY source)"""

ROTATION_WAVES = f"""
WITH RECURSIVE {TREES_CTE}, {_TRANSFERS_CTE},
moves AS (SELECT * FROM transfers WHERE op = 'move'),
sound AS (
    SELECT r.*, sha256 FROM moves r JOIN files f ON f.tree = 'store' AND f.path = source
    WHERE (SELECT count(*) FROM moves o WHERE o.source = r.source) = 1
      AND (SELECT count(*) FROM moves o WHERE {is_ancestor_or_self_sql("r.target", "o.target")}) = 1
      AND NOT {_TARGET_IS_BLOCKED}),
waves AS (
    SELECT request_id, source, sha256, 1 AS wave FROM sound s WHERE NOT EXISTS (FROM moves m WHERE m.source = s.target)
    UNION ALL
    SELECT s.request_id, s.source, s.sha256, wave + 1 FROM sound s JOIN waves w ON s.target = w.source)
SELECT request_id, request_id IN (SELECT request_id FROM sound) AS sound, wave, sha256
FROM moves LEFT JOIN waves USING (request_id)"""

MANIFEST_VALIDATION_RESULTS = f"""
WITH {_TRANSFERS_CTE},
screened AS (
    SELECT *, CASE WHEN op NOT IN ('move', 'get', 'put', 'relay') THEN 'bad_op'
                   WHEN source IS NULL OR target IS NULL THEN 'bad_path'
                   WHEN NOT reachable THEN 'bad_endpoint' END AS fault
    FROM transfers),
passed AS (SELECT * FROM screened WHERE fault IS NULL)
SELECT request_id, op,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN (SELECT count(*) FROM passed o WHERE o.dest_tree = r.dest_tree AND o.target = r.target) > 1
                 THEN 'dest_repeated'
            WHEN EXISTS (FROM passed o WHERE o.src_tree = r.dest_tree AND o.source = r.target) THEN 'dest_is_source'
            WHEN op = 'move'
                 AND (SELECT count(*) FROM passed o WHERE o.src_tree = r.src_tree AND o.source = r.source) > 1
                 THEN 'source_contested'
            ELSE 'ok' END AS verdict
FROM screened r"""
