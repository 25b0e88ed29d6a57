"""Command-line interface for running exports, manifests, scheduled feed jobs and sandboxed plans."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from filedrop.jobs.downloads import LANDING, fetch_new_or_changed_files
from filedrop.jobs.feed_exports import export_and_upload, export_feeds
from filedrop.jobs.housekeeping import archive_files
from filedrop.jobs.ingest import ingest_feeds, read_loaded_lines
from filedrop.jobs.mirroring import reconcile_outboxes
from filedrop.jobs.reports import publish_order_summary
from filedrop.operators.export import export
from filedrop.operators.listing import find_unreachable_trees, walk_tree
from filedrop.operators.transfers import copy_files, move_files
from filedrop.plans import (
    exchange,
    export_sets,
    exports,
    history,
    inbound,
    requests,
    streams,
    trees,
)
from filedrop.scratch import workspace
from filedrop.session import build_session
from filedrop.sources.tables import read_table
from filedrop.state import Journal, VersionedTable
from filedrop.storage import Tree
from filedrop.trees import STORE, Trees

Arguments = argparse.Namespace
Plan = Callable[[SparkSession, str], DataFrame]

OPTIONS = {
    "table": {"help": "a Parquet table"},
    "data_dir": {"help": "the folder that holds the Parquet tables"},
    "target": {"help": "the exact path of the file to publish"},
    "--order-by": {"nargs": "+", "default": (), "metavar": "COLUMN"},
    "--option": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "an option of Spark's writer",
    },
    "--store": {
        "required": True,
        "metavar": "URI",
        "help": "the root of the team's own files",
    },
    "--tree": {
        "action": "append",
        "default": [],
        "metavar": "NAME=URI",
        "help": "a tree that the manifest names",
    },
    "--stand-ins": {
        "metavar": "URI",
        "help": "use a subfolder of this in place of each endpoint",
    },
    "--skip-unreachable": {
        "action": "store_true",
        "help": "leave endpoints that are down for the next run",
    },
    "--journal": {
        "required": True,
        "metavar": "URI",
        "help": "where plans and receipts go; give it again to resume",
    },
    "--state": {
        "required": True,
        "metavar": "URI",
        "help": "where the job keeps its tables between runs",
    },
    "--columns": {"nargs": "+", "required": True, "metavar": "COLUMN"},
    "--day": {"required": True, "type": date.fromisoformat},
    "--before": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "a UTC time",
    },
}


def discover_plans() -> dict[str, Plan]:
    modules = (
        exports,
        export_sets,
        requests,
        exchange,
        inbound,
        trees,
        history,
        streams,
    )
    functions = [
        member
        for module in modules
        for member in inspect.getmembers(module, inspect.isfunction)
    ]
    return {
        name: function
        for name, function in functions
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
        and not name.startswith("_")
    }


def _parse_key_values(settings: Sequence[str]) -> dict[str, str]:
    return dict(setting.split("=", 1) for setting in settings)


def _tables(spark: SparkSession, args: Arguments, *names: str) -> list[DataFrame]:
    return [read_table(spark, args.data_dir, name) for name in names]


def _build_live_trees(spark: SparkSession, args: Arguments) -> Trees:
    store, (endpoints, feeds) = Tree(args.store), _tables(
        spark, args, "endpoints", "feeds"
    )
    endpoint_trees = Trees.of_endpoints(
        endpoints, args.stand_ins and Tree(args.stand_ins), used_by=feeds
    )
    unreachable = (
        find_unreachable_trees(spark, endpoint_trees)
        if getattr(args, "skip_unreachable", False)
        else {}
    )
    for endpoint_id, error in unreachable.items():
        print(f"skipping endpoint {endpoint_id}: {error}", file=sys.stderr)
    return (
        endpoint_trees.without(unreachable)
        .with_tree(STORE, store)
        .with_tree(LANDING, store.subtree(LANDING))
    )


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export a table to a single CSV, JSON or Parquet file at the exact target path."""
    print(
        export(
            spark.read.parquet(args.table),
            args.target,
            order_by=args.order_by,
            **_parse_key_values(args.option),
        )
    )


def _order_summary(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export a summary of orders and revenue by priority to a single file."""
    return publish_order_summary(spark, args.data_dir, args.target)


def _list(spark: SparkSession, args: Arguments) -> DataFrame:
    """Recursively list all entries in a tree."""
    return walk_tree(spark, Trees({STORE: args.store})).drop("tree")


def _move(spark: SparkSession, args: Arguments) -> DataFrame:
    """Move the files listed in a manifest table (src, dest) within the store."""
    return move_files(
        spark.read.parquet(args.table),
        Trees({STORE: args.store}),
        journal=Journal(spark, args.journal),
    )


def _copy(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy the files listed in a manifest table (src_tree, src, dest_tree, dest)."""
    named_trees = Trees({STORE: args.store, **_parse_key_values(args.tree)})
    return copy_files(
        spark.read.parquet(args.table),
        named_trees,
        journal=Journal(spark, args.journal),
    )


def _export_feeds(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write each outbound feed's file for the given day to the store."""
    feeds, rows = _tables(spark, args, "feeds", "outbound_rows")
    return export_feeds(feeds, rows, args.columns, args.day, Trees({STORE: args.store}))


def _send_feeds(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export each SFTP feed's daily files and upload them."""
    inputs = _tables(spark, args, "endpoints", "feeds", "outbound_rows")
    return export_and_upload(
        *inputs,
        args.columns,
        _build_live_trees(spark, args),
        Journal(spark, args.journal),
    )


def _fetch_feeds(spark: SparkSession, args: Arguments) -> DataFrame:
    """Download the inbound files that are new or have changed."""
    feeds, transfer_log = _tables(spark, args, "feeds", "transfer_log")
    return fetch_new_or_changed_files(
        feeds,
        transfer_log,
        _build_live_trees(spark, args),
        VersionedTable(spark, args.state),
    )


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Download and load the inbound files that have not been loaded yet."""
    state_table = VersionedTable(spark, args.state)
    ingest_feeds(
        *_tables(spark, args, "feeds"), _build_live_trees(spark, args), state_table
    )
    return read_loaded_lines(state_table).groupBy("status").count()


def _reconcile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reconcile local exports with the files on the recipients' endpoints."""
    return reconcile_outboxes(
        *_tables(spark, args, "feeds"), _build_live_trees(spark, args)
    )


def _archive(spark: SparkSession, args: Arguments) -> DataFrame:
    """Move older downloads from the store's landing folder into its archive."""
    store = Trees({STORE: args.store})
    return archive_files(
        spark, store, LANDING, "archive", args.before, Journal(spark, args.journal)
    )


def _run_plan(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run any job end to end on a sandbox copy of the trees."""
    return discover_plans()[args.name](spark, args.data_dir)


COMMANDS = {
    "export": (_export, "table target --order-by --option"),
    "order-summary": (_order_summary, "data_dir target"),
    "list": (_list, "--store"),
    "move": (_move, "table --store --journal"),
    "copy": (_copy, "table --store --tree --journal"),
    "export-feeds": (_export_feeds, "data_dir --store --day --columns"),
    "send-feeds": (_send_feeds, "data_dir --store --stand-ins --columns --journal"),
    "fetch-feeds": (
        _fetch_feeds,
        "data_dir --store --stand-ins --skip-unreachable --state",
    ),
    "ingest": (_ingest, "data_dir --store --stand-ins --skip-unreachable --state"),
    "reconcile": (_reconcile, "data_dir --store --stand-ins"),
    "archive": (_archive, "--store --before --journal"),
    "plan": (_run_plan, "name data_dir"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="filedrop", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    options = {
        **OPTIONS,
        "name": {
            "choices": sorted(discover_plans()),
            "metavar": "name",
            "help": "one of %(choices)s",
        },
    }
    for name, (handler, option_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in option_names.split():
            subparser.add_argument(option, **options[option])
        subparser.add_argument(
            "--report", metavar="FILE", help="publish the whole result as this file"
        )
        subparser.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with workspace(spark):
        result = args.run(spark, args)
        if result is not None and args.report:
            print(export(result, args.report, header=True))
        elif result is not None:
            result.show(truncate=60)
