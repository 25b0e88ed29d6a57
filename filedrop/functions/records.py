"""Strict parsing and validation of inbound CSV and JSON member records.

Spark's built-in parsers are permissive: they pad short rows, repair stray quotes, coerce numbers to
strings and ignore trailing content after an object. Here, each of these cases makes a record invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ("member_code", "segment", "points", "updated_at")

# A CSV field either has no quotes or is fully quoted with inner quotes doubled. Separators are first
# replaced with line feeds, which cannot occur within a line, so one pattern works for every separator.
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^"\n]*+'
_POINTS_PATTERN = r"\A-?[0-9]{1,9}\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def split_on_separator(line: Column | str, sep: Column | str) -> Column:
    """Split a line on a literal separator, ignoring quoting."""
    return F.split(F.replace(line, sep, F.lit("\n")), "\n")


def parse_csv_fields(line: Column | str, sep: Column | str) -> Column:
    """Parse a CSV line into unquoted fields, or return null if its quoting is malformed."""
    normalized_line = F.concat(F.replace(line, sep, F.lit("\n")), F.lit("\n"))
    raw_fields = F.regexp_extract_all(
        normalized_line, F.lit(rf"\G({_CSV_FIELD_PATTERN})\n")
    )

    def unquote(field: Column) -> Column:
        inner = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit("\n"), sep)
        ).otherwise(field)

    has_valid_quoting = normalized_line.rlike(rf"\A(?:(?:{_CSV_FIELD_PATTERN})\n)++\z")
    return F.when(~F.contains(line, F.lit('"')), split_on_separator(line, sep)).when(
        has_valid_quoting, F.transform(raw_fields, unquote)
    )


def parse_json_fields(line: Column | str) -> Column:
    """Parse a JSON line into string fields, or return null unless it is one object with correctly typed values.

    The line is wrapped in an array and followed by a sentinel derived from the line's hash. The
    sentinel is parsed as the second element only if the line is exactly one JSON value.
    """
    sentinel = F.xxhash64(line).cast("string")
    wrapped = F.concat(F.lit("["), line, F.lit(',{"points":'), sentinel, F.lit("}]"))
    items = F.from_json(
        wrapped,
        f"ARRAY<STRUCT<{', '.join(f'{name} VARIANT' for name in FIELDS)}>>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_valid_fields(parsed: Column) -> Column:
        record = F.get(parsed, 0)
        is_valid = (
            (F.size(parsed) == 2)
            & record.isNotNull()
            & (F.get(parsed, 1)["points"].cast("string") == sentinel)
        )
        for name in FIELDS:
            actual_type = F.coalesce(F.schema_of_variant(record[name]), F.lit("VOID"))
            is_valid &= actual_type.isin(
                "VOID", "BIGINT" if name == "points" else "STRING"
            )
        return F.when(
            is_valid, F.array(*[record[name].cast("string") for name in FIELDS])
        )

    # Bind the parsed array to a lambda argument so the JSON is parsed once instead of once per reference.
    return F.transform(F.array(items), extract_valid_fields)[0]


def with_record_fields(lines: DataFrame) -> DataFrame:
    """Add ``is_good`` and the typed fields (null if invalid) to rows with ``line``, ``format`` and ``sep``."""
    raw_fields = F.when(
        F.col("format") == "csv", parse_csv_fields("line", "sep")
    ).otherwise(parse_json_fields("line"))
    # The explode stops the optimizer from inlining the whole parser expression into downstream filters.
    parsed = lines.select("*", F.explode(F.array(raw_fields)).alias("_texts"))
    parsed = parsed.withColumns(
        {
            name: F.expr(f"nullif(get(_texts, {index}), '')")
            for index, name in enumerate(FIELDS)
        }
    )
    updated_at = F.when(
        F.col("updated_at").rlike(_TIMESTAMP_PATTERN),
        F.col("updated_at").try_cast("timestamp_ntz"),
    )
    is_valid = F.expr(
        "size(_texts) = 4 AND member_code IS NOT NULL AND updated_at IS NOT NULL"
    ) & (F.col("points").isNull() | F.col("points").rlike(_POINTS_PATTERN))
    validated = parsed.withColumn("updated_at", updated_at).withColumn(
        "is_good", F.coalesce(is_valid, F.lit(False))
    )
    masked = validated.withColumns(
        {name: F.expr(f"IF(is_good, {name}, NULL)") for name in FIELDS}
    )
    return masked.withColumn("points", F.col("points").cast("int")).drop("_texts")
