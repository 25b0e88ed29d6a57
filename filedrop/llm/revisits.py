"""Restore pages that a crawler did not download again because the server responded "not modified".

An as-of join matches each revisit to the latest earlier full response for its canonical URL.
Revisits and responses are merged into one sorted timeline rather than joined pairwise, and the
timeline is split into ranges, so a URL that was fetched every second does not cause skew. The as-of
join uses only ids and timestamps; payloads are joined once afterwards.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filedrop.functions.sql import sql_text
from filedrop.llm.frames import deduplicate_by_key, store
from filedrop.llm.warc import header
from filedrop.operators.running import with_next_event
from filedrop.operators.skew import skew_join

# Headers that a 304 response may update (RFC 9110, section 15.4.5).
UPDATABLE_HEADERS = (
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETERS = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"

# Characters that are equivalent with and without percent-encoding (RFC 3986, section 2.3).
_UNRESERVED = string.ascii_letters + string.digits + "-._~"
_URL = (
    r"(?is)^(?:([a-z][a-z0-9+.-]*+)://)?(?:[^/?#@]*+@)?([^/?#]*+)([^?#]*+)\??([^#]*+)"
)

_IS_FULL_RESPONSE = (
    "warc_type = 'response' AND status IN (200, 203) AND truncated IS NOT TRUE"
)
_IS_REVISIT = "warc_type IN ('response', 'revisit') AND (status = 304 OR endswith(profile, '/server-not-modified'))"


def resolve_revisits(
    captures_df: DataFrame, updatable_headers: Sequence[str] = UPDATABLE_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit in ``captures_df``, which has the ``parse_records`` schema.

    Columns: ``record_id``, ``url``, ``canonical_url``, ``captured_at``, ``outcome``, the ``original_id`` and
    ``original_at`` of the latest strictly earlier complete 200 or 203 response, and its ``status``, ``headers``
    and ``payload``. The revisit's ``updatable_headers`` override headers of the same name. The ``outcome`` is

    - ``validated`` if both have an ETag and they match weakly, or else both have the same Last-Modified;
    - ``assumed`` if the revisit has neither validator, so nothing contradicts the original;
    - ``mismatch`` otherwise, meaning the revisit refers to a version that is missing from the archive;
    - ``no_original`` if there is no such response, or the revisit's URL or timestamp is null.

    Status, headers and payload are populated only for the first two outcomes. Ties between responses with
    the same timestamp go to the lowest id. Rows are deduplicated by ``record_id``, keeping the one that sorts
    last; rows with a null ``record_id`` are dropped. Other columns are ignored.
    """
    relevant_df = captures_df.selectExpr(
        "record_id",
        "url",
        "captured_at",
        "status",
        "headers",
        "payload",
        f"explode(CASE WHEN {_IS_REVISIT} THEN array(true) WHEN {_IS_FULL_RESPONSE} THEN array(false) END) AS is_revisit",
    )
    metadata_df = store(relevant_df.drop("payload")).where("record_id IS NOT NULL")
    sort_key = F.struct(*metadata_df.columns)
    records_df = with_canonical_url(
        deduplicate_by_key(metadata_df, "record_id", sort_key)
    )
    # Negate the timestamps so that the next event is the latest earlier response.
    timeline_df = store(
        records_df.withColumn("at", F.expr("-unix_micros(timestamp(captured_at))"))
    )
    has_join_keys = "canonical_url IS NOT NULL AND at IS NOT NULL"
    responses_df = timeline_df.where(f"NOT is_revisit AND {has_join_keys}")
    responses_df = responses_df.selectExpr(
        "canonical_url", "at", "struct(at, record_id, captured_at) AS event"
    )
    joined_df = with_next_event(
        timeline_df.where("is_revisit").drop("status"),
        responses_df,
        ["canonical_url"],
        same_time=False,
    )
    original = F.when(F.expr(has_join_keys), F.col("event"))
    revisits_df = joined_df.withColumns(
        {"original_id": original["record_id"], "original_at": original["captured_at"]}
    )
    originals_df = deduplicate_by_key(
        relevant_df, "record_id", F.struct(sort_key, "payload"), keys=metadata_df
    ).where("NOT is_revisit")
    originals_df = originals_df.selectExpr(
        "record_id AS original_id", "status", "headers AS stored", "payload"
    )
    classified_df = skew_join(
        revisits_df, originals_df, ["original_id"], "left"
    ).withColumn("outcome", F.expr(_outcome_sql()))
    restored_exprs = {
        "status": "status",
        "headers": _merge_headers_sql(updatable_headers),
        "payload": "payload",
    }
    return classified_df.selectExpr(
        "record_id",
        "url",
        "canonical_url",
        "captured_at",
        "outcome",
        "original_id",
        "original_at",
        *(
            f"if(outcome IN ('validated', 'assumed'), {expr}, NULL) AS {name}"
            for name, expr in restored_exprs.items()
        ),
    )


def _outcome_sql() -> str:
    new_etag, old_etag = (
        f"regexp_replace({header(column, 'etag')}, '^W/', '')"
        for column in ("headers", "stored")
    )
    new_last_modified, old_last_modified = (
        header(column, "last-modified") for column in ("headers", "stored")
    )
    return f"""CASE
        WHEN original_id IS NULL THEN 'no_original'
        WHEN coalesce({new_etag} = {old_etag}, {new_last_modified} = {old_last_modified}) THEN 'validated'
        WHEN coalesce({new_etag}, {new_last_modified}) IS NULL THEN 'assumed'
        ELSE 'mismatch' END"""


def _merge_headers_sql(updatable_headers: Sequence[str]) -> str:
    header_names = (
        ", ".join(sql_text(name.lower()) for name in updatable_headers) or "NULL"
    )
    updates = f"filter(nvl(headers, array()), new -> new.name IN ({header_names}))"
    return f"concat(filter(nvl(stored, array()), old -> NOT array_contains({updates}.name, old.name)), {updates})"


def with_canonical_url(df: DataFrame) -> DataFrame:
    """Add a ``canonical_url`` column with the normalized ``url``, or null if the URL is null or blank.

    Normalization strips the ``http`` or ``https`` scheme, credentials, ``www.``, default port, fragment, empty and dot
    segments and tracking parameters. It also lowercases the host, sorts parameters and normalizes percent-encoding.
    """

    def url_part_sql(group: int) -> str:
        return f"regexp_extract(nullif(trim(url), ''), {sql_text(_URL)}, {group})"

    def normalize_escapes_sql(text: str) -> str:
        decoded_char = "char(bigint(conv(substr(piece, 2, 2), 16, 10)))"
        normalized_escape = f"if(contains('{_UNRESERVED}', {decoded_char}), {decoded_char}, upper(left(piece, 3)))"
        parts = f"split({text}, '(?=%[0-9A-Fa-f]{{2}})')"
        normalized_part = f"if(piece RLIKE '^%[0-9A-Fa-f]{{2}}', concat({normalized_escape}, substr(piece, 4)), piece)"
        return f"array_join(transform({parts}, piece -> {normalized_part}), '')"

    scheme = (
        f"regexp_replace(concat(lower({url_part_sql(1)}), '://'), '^(https?)?://', '')"
    )
    host = f"regexp_replace(lower({url_part_sql(2)}), '^www[.]|[.]?(:(80|443)?)?$', '')"
    path_segments = f"""aggregate(split({normalize_escapes_sql(url_part_sql(3))}, '/'), CAST(array() AS ARRAY<STRING>), (names, name) ->
        CASE WHEN name IN ('', '.') THEN names
        WHEN name = '..' THEN slice(names, 1, greatest(size(names) - 1, 0))
        ELSE array_append(names, name) END)"""
    keep_parameter = (
        f"parameter <> '' AND NOT parameter RLIKE {sql_text(TRACKING_PARAMETERS)}"
    )
    parameters = f"filter(split({normalize_escapes_sql(url_part_sql(4))}, '&'), parameter -> {keep_parameter})"
    query = (
        f"nvl(concat('?', nullif(array_join(sort_array({parameters}), '&'), '')), '')"
    )
    return df.withColumn(
        "canonical_url",
        F.expr(
            f"concat({scheme}, {host}, '/', array_join({path_segments}, '/'), {query})"
        ),
    )
