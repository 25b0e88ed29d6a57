"""Export tables as single named files and read their contents back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filedrop.functions.dialects import (
    VERBATIM_TEXT_OPTIONS,
    LOSSLESS_CSV_OPTIONS,
    MICROSECOND_TIMESTAMP_OPTIONS,
)
from filedrop.functions.text import (
    sanitize_for_shift_jis,
    replace_line_breaks,
    shift_jis_length,
)
from filedrop.jobs.reports import publish_order_summary
from filedrop.operators.export import export
from filedrop.operators.listing import walk_tree
from filedrop.plans.sandbox import new_output_path, sandbox
from filedrop.scratch import new_working_tree
from filedrop.sources.exported import read_export, read_export_lines, read_exports
from filedrop.sources.tables import read_table, repartition_if_needed
from filedrop.trees import STORE

AMOUNT_COLUMNS = ("row_id", "feed_id", "amount")


def outbound_rows(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    return repartition_if_needed(
        read_table(spark, data_dir, "outbound_rows").select(*columns)
    )


def aggregate_amounts(records: DataFrame, *keys: Column | str) -> DataFrame:
    return records.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), F.sum("amount").alias("amount_sum")
    )


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flat columns of the outbound rows to ``rows.csv`` with Spark's default options.

    The defaults trim strings, truncate timestamps to milliseconds and do not distinguish empty
    strings from nulls.
    """
    rows = outbound_rows(spark, data_dir, "*").drop(
        "loaded_at", "tags", "device", "token"
    )
    return read_export(
        spark, export(rows, new_output_path(spark, "rows.csv")), rows.schema
    )


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all columns, including nested and binary ones, to ``rows.json`` and parse each line back."""
    path = export(
        outbound_rows(spark, data_dir, "*"), new_output_path(spark, "rows.json")
    )
    schema_ddl = """row_id BIGINT, note STRING, amount DECIMAL(12,2), event_time TIMESTAMP_NTZ, tags ARRAY<STRING>,
        device STRUCT<kind STRING>, token STRING"""
    records = spark.read.text(path).select(
        F.inline(F.array(F.from_json("value", schema_ddl, {"mode": "FAILFAST"}))),
        F.size(F.json_object_keys("value")).alias("n_keys"),
    )
    return records.selectExpr(
        "* EXCEPT (device, token, n_keys)",
        "device.kind AS device_kind",
        "token AS token_base64",
        "n_keys",
    )


def export_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all columns to ``rows.parquet``, preserving every type and value."""
    records = spark.read.parquet(
        export(
            outbound_rows(spark, data_dir, "*"), new_output_path(spark, "rows.parquet")
        )
    )
    return records.selectExpr(
        "* EXCEPT (device, token)",
        "device IS NOT NULL AS has_device",
        "device.kind AS device_kind",
        "device.app_version",
        "hex(token) AS token_hex",
    )


def export_gzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the same rows in each format with a ``.gz`` suffix and return totals by file and feed."""
    rows = outbound_rows(spark, data_dir, "row_id", "feed_id", "member_code", "amount")
    output_tree = new_working_tree(spark, "output")

    def export_and_read_back(name: str) -> DataFrame:
        path = export(rows, output_tree.locate(name))
        records = (
            spark.read.parquet(path)
            if ".parquet" in name
            else read_export(spark, path, rows.schema)
        )
        with output_tree.connect() as storage, storage.open(name) as file:
            return records.withColumns(
                {"file_name": F.lit(name), "magic": F.lit(file.read(2).hex().upper())}
            )

    exported_dfs = map(
        export_and_read_back, ("rows.csv.gz", "rows.json.gz", "rows.parquet.gz")
    )
    return aggregate_amounts(
        reduce(DataFrame.union, exported_dfs), "file_name", "feed_id", "magic"
    )


def export_csv_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip free text and microsecond timestamps losslessly through tab-separated CSV."""
    rows = outbound_rows(
        spark,
        data_dir,
        "row_id",
        "member_code",
        "segment",
        "note",
        "amount",
        "score",
        "event_time",
    )
    options = {**LOSSLESS_CSV_OPTIONS, "sep": "\t"}
    return read_export(
        spark,
        export(rows, new_output_path(spark, "rows.csv"), **options),
        rows.schema,
        **options,
    )


def export_csv_dialect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export CSV in a recipient's dialect (semicolons, all fields quoted, CRLF) and return the raw lines."""
    text_columns = [
        replace_line_breaks(name).alias(name) for name in ("member_code", "note")
    ]
    path = export(
        outbound_rows(
            spark,
            data_dir,
            "row_id",
            *text_columns,
            "amount",
            "joined_on",
            "event_time",
        ),
        new_output_path(spark, "rows.csv"),
        header=True,
        sep=";",
        quoteAll=True,
        lineSep="\r\n",
        dateFormat="yyyy/MM/dd",
        timestampNTZFormat="yyyy/MM/dd HH:mm:ss",
        **VERBATIM_TEXT_OPTIONS,
    )
    return read_export_lines(spark, path).selectExpr("line", "line_no = 1 AS is_first")


def export_shift_jis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export text as Shift_JIS, replacing each unencodable character with a question mark."""
    rows = outbound_rows(spark, data_dir, "row_id", "segment", "note")
    rows = rows.withColumns(
        {name: sanitize_for_shift_jis(name) for name in ("segment", "note")}
    )
    options = {"header": True, "encoding": "Shift_JIS", **VERBATIM_TEXT_OPTIONS}
    records = read_export(
        spark,
        export(rows, new_output_path(spark, "rows.csv"), **options),
        rows.schema,
        **options,
    )
    return records.withColumn("note_bytes", shift_jis_length("note"))


def export_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one gzip file globally sorted by event time and return each record with its position."""
    rows = read_table(spark, data_dir, "outbound_rows").select(
        "row_id", "event_time", "amount"
    )
    options = {"header": True, **MICROSECOND_TIMESTAMP_OPTIONS}
    path = export(
        rows,
        new_output_path(spark, "sorted.csv.gz"),
        order_by=[F.asc_nulls_last("event_time"), "row_id"],
        **options,
    )
    return read_export(spark, path, rows.schema, numbered=True, **options)


def export_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite one of two exports with a filtered subset and return totals for every file in the directory."""
    rows = outbound_rows(spark, data_dir, *AMOUNT_COLUMNS, "opted_in")
    all_rows = rows.drop("opted_in")
    opted_in_rows = rows.where("opted_in").drop("opted_in")
    trees = sandbox(spark, data_dir)
    for name, audience in (
        ("audience.csv", all_rows),
        ("audience.csv.gz", all_rows),
        ("audience.csv", opted_in_rows),
    ):
        export(audience, trees[STORE].locate(name), header=True)
    entries = walk_tree(spark, trees).withColumnRenamed("name", "file_name")
    records = read_exports(entries, trees, all_rows.schema, ["file_name"], header=True)
    return aggregate_amounts(records, "file_name", "feed_id").withColumn(
        "n_entries", F.lit(entries.count())
    )


def export_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the line items as one gzip CSV file and return monthly control totals for reconciliation."""
    items = repartition_if_needed(read_table(spark, data_dir, "lineitem"))
    records = read_export(
        spark, export(items, new_output_path(spark, "line_items.csv.gz")), items.schema
    )
    return records.groupBy(
        F.expr("trunc(date(l_shipdate), 'month') AS ship_month")
    ).agg(
        F.expr("count(*) AS n_items"),
        F.expr("sum(bigint(round(l_extendedprice * 100))) AS total_cents"),
    )


def export_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver orders and revenue by priority as ``order_summary.csv.gz``."""
    return publish_order_summary(
        spark, data_dir, new_output_path(spark, "order_summary.csv.gz")
    )
