"""Tests that each plan with a SQL equivalent returns the same schema and rows as its reference query."""

import pytest

from filedrop.plans import (
    exchange,
    exchange_sql,
    export_sets,
    export_sets_sql,
    exports,
    exports_sql,
    history,
    history_sql,
    inbound,
    inbound_sql,
    requests,
    requests_sql,
    streams,
    streams_sql,
    trees,
    trees_sql,
)
from tests.support import assert_matches_sql

PLANS_AND_SQL = [
    (exports.export_csv, exports_sql.ROWS_AFTER_DEFAULT_CSV),
    (exports.export_json, exports_sql.ROWS_AFTER_JSON),
    (exports.export_parquet, exports_sql.ROWS_AFTER_PARQUET),
    (exports.export_gzip, exports_sql.GZIP_FILE_TOTALS),
    (exports.export_csv_lossless, exports_sql.ROWS_AFTER_LOSSLESS_CSV),
    (exports.export_csv_dialect, exports_sql.DIALECT_LINES),
    (exports.export_sorted, exports_sql.RECORDS_IN_TIME_ORDER),
    (exports.export_overwrite, exports_sql.TOTALS_AFTER_OVERWRITE),
    (exports.export_line_items, exports_sql.LINE_ITEM_TOTALS),
    (exports.export_order_summary, exports_sql.ORDER_SUMMARY),
    (export_sets.export_feed_files, export_sets_sql.FEED_FILE_TOTALS),
    (export_sets.export_to_object_stores, export_sets_sql.BUCKET_OBJECT_TOTALS),
    (export_sets.export_and_deliver, export_sets_sql.DELIVERED_DAILY_TOTALS),
    (export_sets.export_split_files, export_sets_sql.NUMBERED_FILE_TOTALS),
    (export_sets.export_increments, export_sets_sql.INCREMENT_TOTALS),
    (export_sets.reexport_late_days, export_sets_sql.DAILY_FILE_STATES),
    (export_sets.estimate_export_sizes, export_sets_sql.JSON_EXPORT_SIZES),
    (requests.list_files, requests_sql.STORE_LISTINGS),
    (requests.paths_exist, requests_sql.PATH_EXISTENCE),
    (requests.delete_paths, requests_sql.DELETION_RECEIPTS),
    (requests.remote_list, requests_sql.REMOTE_LISTINGS),
    (requests.remote_delete, requests_sql.REMOTE_DELETION_RECEIPTS),
    (requests.move_files, requests_sql.MOVE_RECEIPTS),
    (requests.rotate_file_chains, requests_sql.ROTATION_WAVES),
    (requests.fetch_files, requests_sql.DOWNLOAD_RECEIPTS),
    (requests.deliver_files, requests_sql.UPLOAD_RECEIPTS),
    (requests.relay_files, requests_sql.RELAY_RECEIPTS),
    (requests.validate_transfer_manifest, requests_sql.MANIFEST_VALIDATION_RESULTS),
    (exchange.deliver_with_control_files, exchange_sql.CONTROL_FILES),
    (exchange.collect_inbound_files, exchange_sql.COLLECTED_FILES),
    (exchange.resume_delivery, exchange_sql.UPLOADED_OUTBOXES),
    (exchange.fetch_new_files, exchange_sql.UNSEEN_FILES),
    (exchange.mirror_inbound_folders, exchange_sql.MIRROR_OUTCOMES),
    (exchange.reconcile_deliveries, exchange_sql.DELIVERY_STATUSES),
    (inbound.verify_checksums, inbound_sql.CHECKSUM_RESULTS),
    (trees.archive_landed_files, trees_sql.ARCHIVE_OUTCOMES),
    (trees.purge_remote_by_retention, trees_sql.RETENTION_REPORT),
    (trees.purge_and_prune_store, trees_sql.PRUNED_PATHS),
    (trees.recover_staged_exports, trees_sql.RECOVERY_OUTCOMES),
    (trees.export_store_inventory, trees_sql.STORE_INVENTORY),
    (trees.walk_remote_trees, trees_sql.REMOTE_ENTRIES),
    (trees.back_up_endpoints, trees_sql.BACKUP_COPIES),
    (trees.consolidate_buckets, trees_sql.MIGRATED_OBJECTS),
    (trees.folder_usage, trees_sql.FOLDER_USAGE),
    (trees.find_duplicate_files, trees_sql.DUPLICATE_FILES),
    (trees.find_colliding_names, trees_sql.COLLIDING_NAMES),
    (history.check_feed_arrivals, history_sql.ARRIVAL_STATUSES),
    (history.listing_changes, history_sql.CHANGES_BETWEEN_SCANS),
    (history.merge_file_catalog, history_sql.FILE_CATALOG),
    (history.find_settled_files, history_sql.FILE_STATES),
    (history.flag_unusual_file_sizes, history_sql.SIZE_CHECK_RESULTS),
    (history.transfer_daily_report, history_sql.DAILY_TRANSFER_VOLUMES),
    (history.build_retry_manifest, history_sql.UNFINISHED_TRANSFERS),
    (history.peak_connections, history_sql.DAILY_PEAK_LOAD),
    (history.find_endpoint_outages, history_sql.OUTAGES),
    (history.find_staging_collisions, history_sql.STAGING_COLLISIONS),
    (history.trace_file_moves, history_sql.DOWNLOAD_LINEAGE),
    (history.fit_transfer_duration, history_sql.DURATION_REGRESSIONS),
    (streams.stream_export_batches, streams_sql.FEED_TOTALS),
    (streams.stream_deliver_requests, streams_sql.DEDUPLICATED_INBOX_FILES),
    (streams.stream_transfer_health, streams_sql.HOURLY_HEALTH),
    (streams.stream_confirm_deliveries, streams_sql.UPLOAD_STATUSES),
]


@pytest.mark.parametrize(
    "sql",
    [
        pytest.param(sql, marks=pytest.mark.plan(run=plan), id=plan.__name__)
        for plan, sql in PLANS_AND_SQL
    ],
)
def test_plan_matches_sql(result, sql, data_dir):
    assert len(result) > 0
    assert_matches_sql(result, sql, data_dir)
