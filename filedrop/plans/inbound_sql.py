"""DuckDB SQL for the expected results of checksum verification, which needs no decompression."""

from filedrop.plans.sandbox_sql import TREES_CTE

# Control files may not be valid text, so match the MD5 digest and its terminator on hex-encoded bytes.
_CHECKSUM_PATTERN = "^((?:3[0-9]|[46][1-6]){32})(20|09|0D|0A|$)"

CHECKSUM_RESULTS = f"""
WITH {TREES_CTE},
checked AS (
    SELECT c.tree::BIGINT AS endpoint_id, c.path,
           lower(decode(unhex(nullif(regexp_extract(hex(c.content), '{_CHECKSUM_PATTERN}', 1), '')))) AS claimed,
           md5(s.content) AS actual
    FROM files c LEFT JOIN files s ON s.tree = c.tree AND s.path || '.md5' = c.path
    WHERE c.tree != 'store' AND ends_with(c.name, '.md5'))
SELECT *, CASE WHEN claimed IS NULL THEN 'malformed' WHEN actual IS NULL THEN 'orphan'
               WHEN claimed = actual THEN 'match' ELSE 'mismatch' END AS verdict
FROM checked"""
