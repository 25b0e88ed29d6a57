"""DuckDB SQL fragments that model paths and the restored trees using only the input tables."""


def normalize_path_sql(path: str) -> str:
    """Return SQL that strips trailing slashes from a path, or yields null if the path is invalid."""
    is_valid_segment = (
        "n NOT IN ('', '.', '..') AND NOT contains(n, chr(0)) AND strlen(n) <= 255"
    )
    trimmed = f"rtrim({path}, '/')"
    return f"CASE WHEN list_bool_and([{is_valid_segment} FOR n IN string_split({trimmed}, '/')]) THEN {trimmed} END"


def is_ancestor_or_self_sql(ancestor: str, descendant: str) -> str:
    """Return a SQL predicate that checks whether ``ancestor`` equals or is an ancestor of ``descendant``."""
    return f"starts_with({descendant} || '/', {ancestor} || '/')"


def known(endpoint_id: str) -> str:
    return f"coalesce({endpoint_id} IN (SELECT endpoint_id FROM endpoints), false)"


def has_extension_sql(name: str, formats: str = "csv|json|parquet") -> str:
    return rf"regexp_matches({name}, '\.({formats})(\.gz)?$')"


# "entries" holds the files and folders of all trees, including implicit folders; "files" holds only the files.
TREES_CTE = """
snapshot AS (
    SELECT 'store' AS tree, path, is_dir, modified_time, coalesce(content, ''::BLOB) AS content FROM store_files
    UNION ALL
    SELECT endpoint_id::VARCHAR, path, is_dir, modified_time, coalesce(content, ''::BLOB) FROM remote_files),
folders AS (
    SELECT DISTINCT tree, array_to_string(names[:n], '/') AS path
    FROM (SELECT tree, string_split(path, '/') AS names, unnest(range(1, len(names) + is_dir::INT)) AS n
          FROM snapshot)),
entries AS (
    SELECT *, string_split(path, '/')[-1] AS name, array_to_string(string_split(path, '/')[:-2], '/') AS folder
    FROM (SELECT tree, path, is_dir, octet_length(content) AS size, modified_time, content, sha256(content) AS sha256
          FROM snapshot WHERE NOT is_dir
          UNION ALL
          SELECT tree, path, true, 0, NULL, NULL, NULL FROM folders)),
files AS (SELECT * FROM entries WHERE NOT is_dir)"""

# The direct children of each feed's local and remote folders.
FEED_FOLDERS_CTE = f"""{TREES_CTE},
local_entries AS (
    SELECT feed_id, direction, e.* FROM feeds JOIN entries e ON tree = 'store' AND folder = {normalize_path_sql("local_dir")}),
remote_entries AS (
    SELECT feed_id, direction, retention_days, e.*
    FROM feeds JOIN entries e ON tree = endpoint_id::VARCHAR AND folder = {normalize_path_sql("remote_dir")})"""
