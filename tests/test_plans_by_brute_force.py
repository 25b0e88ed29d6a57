"""Tests for plans with no SQL equivalent, checked against plain Python or their guaranteed bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from filedrop.plans import exchange, exports, history, inbound, streams, trees
from tests import brute_force
from tests.support import assert_same_rows, read_table_rows, to_tuples

plan = pytest.mark.plan


def read_distinct_attempts(data_dir: str) -> list[dict]:
    return list(
        {
            row["attempt_id"]: row for row in read_table_rows(data_dir, "transfer_log")
        }.values()
    )


@plan(run=exports.export_shift_jis)
def test_shift_jis_export_replaces_only_unencodable_characters(result, data_dir):
    def replace_unencodable(character: str) -> str:
        return (
            character
            if character.encode("shift_jis", "replace").decode("shift_jis") == character
            else "?"
        )

    expected = []
    for row in read_table_rows(data_dir, "outbound_rows"):
        segment, note = (
            "".join(map(replace_unencodable, row[name] or "")) or None
            for name in ("segment", "note")
        )
        expected.append(
            (row["row_id"], segment, note, note and len(note.encode("shift_jis")))
        )
    assert_same_rows(to_tuples(result), expected)


@pytest.mark.parametrize(
    "suffix",
    [
        pytest.param(".csv", marks=plan(run=inbound.ingest_csv_feeds)),
        pytest.param(".json", marks=plan(run=inbound.ingest_json_feeds)),
    ],
)
def test_ingest_assigns_status_to_every_line(result, data_dir, suffix):
    expected = [
        record
        for record in brute_force.records(data_dir)
        if record[1].removesuffix(".gz").endswith(suffix)
    ]
    assert {record[3] for record in expected} == {"good", "bad", "unreadable"}
    assert_same_rows(to_tuples(result), expected)


@plan(run=inbound.upsert_member_profiles)
def test_profile_upsert_keeps_latest_record(result, data_dir):
    existing = {
        row["member_code"]: tuple(row.values())
        for row in read_table_rows(data_dir, "member_profiles")
    }
    expected = {code: (*profile, "unchanged") for code, profile in existing.items()}
    for *_, code, segment, points, updated_at in sorted(
        brute_force.read_valid_records(data_dir), key=lambda r: (r[-1], *r[:3])
    ):
        if (
            code not in existing
            or existing[code][-1] is None
            or existing[code][-1] < updated_at
        ):
            expected[code] = (
                code,
                segment,
                points,
                updated_at,
                "updated" if code in existing else "inserted",
            )
    assert_same_rows(to_tuples(result), expected.values())


@plan(run=exchange.answer_inbound_files)
def test_replies_cover_every_record_in_order(result, data_dir):
    members = read_table_rows(data_dir, "member_profiles")
    profiles = {
        row["member_code"]: (row["segment"] or None, row["points"]) for row in members
    }
    endpoint_ids = {
        row["endpoint_id"] for row in read_table_rows(data_dir, "endpoints")
    }
    reachable_feed_ids = {
        row["feed_id"]
        for row in read_table_rows(data_dir, "feeds")
        if row["endpoint_id"] in endpoint_ids
    }
    expected, counts = [], Counter()
    for feed_id, name, line_no, status, code, *_ in brute_force.records(data_dir):
        if status != "unreadable" and feed_id in reachable_feed_ids:
            counts[feed_id, name] += 1
            reply_status = (
                "bad" if status == "bad" else "known" if code in profiles else "unknown"
            )
            profile = profiles.get(code, (None, None))
            expected.append(
                (
                    feed_id,
                    name,
                    counts[feed_id, name],
                    line_no,
                    reply_status,
                    code,
                    *profile,
                )
            )
    assert_same_rows(to_tuples(result), expected)


@plan(run=inbound.compact_feed_files)
def test_compaction_accounts_for_every_file_and_record(result, data_dir):
    records = list(brute_force.records(data_dir))
    expected = []
    for feed_id, n_files in Counter(
        feed["feed_id"] for feed, _, _ in brute_force.data_files(data_dir)
    ).items():
        status_counts = Counter(record[3] for record in records if record[0] == feed_id)
        valid_records = [
            record for record in records if record[0] == feed_id and record[3] == "good"
        ]
        members = {record[4] for record in valid_records}
        points = brute_force.sum_or_none(record[6] for record in valid_records)
        expected.append(
            (
                feed_id,
                n_files,
                status_counts["unreadable"],
                status_counts["bad"],
                len(valid_records),
                len(members),
                points,
            )
        )
    assert_same_rows(to_tuples(result), expected)


@plan(run=streams.stream_ingest_files)
def test_streamed_files_are_loaded_exactly_once(result, data_dir):
    records_by_feed_day = defaultdict(list)
    for feed_id, name, _, _, _, points, updated_at in brute_force.read_valid_records(
        data_dir
    ):
        records_by_feed_day[feed_id, updated_at.date()].append((name, points))
    expected = [
        (
            *key,
            len(records),
            len(dict(records)),
            brute_force.sum_or_none(points for _, points in records),
        )
        for key, records in records_by_feed_day.items()
    ]
    assert_same_rows(to_tuples(result), expected)


@plan(run=inbound.detect_header_drift)
def test_detects_header_drift(result, data_dir):
    expected_columns = brute_force.FIELDS
    expected = []
    for feed, name, lines in brute_force.data_files(data_dir):
        if feed["header"] and lines and name.removesuffix(".gz").endswith(".csv"):
            fields = lines[0].split(feed["sep"] or ",")
            columns = [
                (
                    field[1:-1]
                    if len(field) > 1 and field[0] == field[-1] == '"'
                    else field
                )
                for field in fields
            ]
            drift_status = (
                "same"
                if columns == expected_columns
                else (
                    "reordered"
                    if sorted(columns) == sorted(expected_columns)
                    else "changed"
                )
            )
            missing = [c for c in expected_columns if c not in columns]
            extra = [c for c in columns if c not in expected_columns]
            expected.append(
                (feed["feed_id"], name, len(columns), missing, extra, drift_status)
            )
    assert_same_rows(to_tuples(result), expected)


@plan(run=inbound.audit_file_formats)
def test_format_audit_compares_content_with_extension(result, data_dir):
    def detect_format(data: bytes) -> tuple[str, int | None]:
        if data.startswith(b"\x1f\x8b"):
            decompressed = brute_force.gunzip(data)
            return (
                ("broken_gzip", None)
                if decompressed is None
                else ("gzip", len(decompressed))
            )
        if data.startswith(b"PAR1"):
            return (
                "parquet"
                if len(data) >= 12 and data.endswith(b"PAR1")
                else "broken_parquet"
            ), None
        return (
            "bzip2" if data.startswith(b"BZh") else "plain" if data else "empty"
        ), None

    expected = []
    for file in read_table_rows(data_dir, "remote_files"):
        stem = file["path"].removesuffix(".gz")
        if not file["is_dir"] and stem.endswith((".csv", ".json", ".parquet")):
            declared_format = (
                "parquet"
                if stem.endswith(".parquet")
                else "plain" if stem == file["path"] else "gzip"
            )
            detected_format, size = detect_format(file["content"] or b"")
            is_match = detected_format == declared_format or (
                detected_format,
                declared_format,
            ) == ("empty", "plain")
            expected.append(
                (
                    file["endpoint_id"],
                    file["path"],
                    declared_format,
                    detected_format,
                    is_match,
                    size,
                )
            )
    assert_same_rows(to_tuples(result), expected)


@plan(run=streams.stream_new_files)
def test_each_file_version_is_emitted_once(result, data_dir):
    listing_times = defaultdict(set)
    for row in read_table_rows(data_dir, "remote_listings"):
        version = row["endpoint_id"], row["path"], row["size"], row["modified_time"]
        if not row["is_dir"] and None not in version:
            listing_times[version].add(row["listed_at"])
    assert_same_rows([row[:-1] for row in to_tuples(result)], listing_times)
    assert all(row[-1] in listing_times[row[:-1]] for row in to_tuples(result))


@plan(run=trees.balance_transfer_lanes)
def test_lane_load_exceeds_average_by_at_most_one_file(result, data_dir):
    limits = {
        row["endpoint_id"]: row["max_connections"]
        for row in read_table_rows(data_dir, "endpoints")
    }
    files = [
        row
        for row in read_table_rows(data_dir, "remote_files")
        if not row["is_dir"] and row["endpoint_id"] in limits
    ]
    expected = [
        (file["endpoint_id"], file["path"], len(file["content"] or b""))
        for file in files
    ]
    assert_same_rows([row[:-1] for row in to_tuples(result)], expected)
    for endpoint_id in {file["endpoint_id"] for file in files}:
        n_lanes = 4 if limits[endpoint_id] is None else max(limits[endpoint_id], 1)
        costs = [
            (lane, size + 1024)
            for row_endpoint_id, _, size, lane in to_tuples(result)
            if row_endpoint_id == endpoint_id
        ]
        loads = [
            sum(cost for lane, cost in costs if lane == lane_no)
            for lane_no in range(1, n_lanes + 1)
        ]
        assert sum(loads) == sum(cost for _, cost in costs)
        assert max(loads) <= sum(loads) / n_lanes + max(cost for _, cost in costs)


@plan(run=history.approx_distinct_files)
def test_distinct_file_estimates_are_within_five_percent(result, data_dir):
    paths = defaultdict(list)
    for row in read_table_rows(data_dir, "remote_listings"):
        week_start = row["listed_at"].date() - timedelta(
            days=row["listed_at"].weekday()
        )
        for period in () if row["is_dir"] else (week_start.isoformat(), "all"):
            paths[row["endpoint_id"], period].append(row["path"])
    assert_same_rows(
        [row[:-1] for row in to_tuples(result)],
        [(*key, len(listed_paths)) for key, listed_paths in paths.items()],
    )
    for endpoint_id, period, _, estimate in to_tuples(result):
        exact = len(set(paths[endpoint_id, period]))
        assert estimate >= 1 and abs(estimate - exact) <= max(0.05 * exact, 2)


@plan(run=history.approx_transfer_quantiles)
def test_quantiles_are_observed_durations_within_rank_error(result, data_dir):
    durations = defaultdict(list)
    for row in read_distinct_attempts(data_dir):
        if (
            row["status"] == "done"
            and row["endpoint_id"]
            and row["ended_at"]
            and row["ended_at"] >= row["started_at"]
        ):
            durations[row["endpoint_id"], row["op"]].append(
                (row["ended_at"] - row["started_at"]) // timedelta(milliseconds=1)
            )
    assert_same_rows(
        [row[:4] for row in to_tuples(result)],
        [(*key, len(ms), max(ms)) for key, ms in durations.items()],
    )
    for endpoint_id, op, n, _, *estimates in to_tuples(result):
        sorted_durations = sorted(durations[endpoint_id, op])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            assert estimate in sorted_durations
            assert bisect_right(sorted_durations, estimate) >= (quantile - 0.005) * n
            assert bisect_left(sorted_durations, estimate) <= (quantile + 0.005) * n


def compute_roc_auc(predictions: list[tuple[bool, float]]) -> float:
    success_scores = sorted(score for failed, score in predictions if not failed)
    concordant_counts = [
        (bisect_left(success_scores, score) + bisect_right(success_scores, score)) / 2
        for failed, score in predictions
        if failed
    ]
    return sum(concordant_counts) / len(concordant_counts) / len(success_scores)


@plan(run=history.predict_transfer_failure)
def test_failure_model_holdout_auc_is_comparable_to_baseline(result, data_dir):
    labeled_attempts = [
        row
        for row in read_distinct_attempts(data_dir)
        if row["endpoint_id"] and row["status"] in ("done", "failed")
    ]
    training_labels, holdout = defaultdict(list), []
    for row in labeled_attempts:
        if row["started_at"] >= history.TRAINING_CUTOFF:
            holdout.append(row)
            continue
        for group in ((row["endpoint_id"], row["attempt_no"]), "all"):
            training_labels[group].append(row["status"] == "failed")

    def compute_baseline_rate(row: dict) -> float:
        labels = training_labels.get(
            (row["endpoint_id"], row["attempt_no"]), training_labels["all"]
        )
        return sum(labels) / len(labels)

    assert_same_rows(
        [row[:2] for row in to_tuples(result)],
        [(row["attempt_id"], row["status"] == "failed") for row in holdout],
    )
    assert all(0 < risk < 1 for *_, risk in to_tuples(result))
    baseline_auc = compute_roc_auc(
        [(row["status"] == "failed", compute_baseline_rate(row)) for row in holdout]
    )
    assert (
        compute_roc_auc([row[1:] for row in to_tuples(result)]) >= baseline_auc - 0.05
    )


@plan(run=history.group_transfer_errors)
def test_error_causes_have_low_cardinality_and_cover_every_message(result, data_dir):
    causes = result.to_pylist()
    assert len({row["cause"] for row in causes}) <= 12
    error_counts = Counter(
        row["endpoint_id"]
        for row in read_distinct_attempts(data_dir)
        if row["error"] is not None
    )
    for endpoint_id, total in error_counts.items():
        endpoint_causes = [row for row in causes if row["endpoint_id"] == endpoint_id]
        assert sum(row["n_attempts"] for row in endpoint_causes) == total
        for row in endpoint_causes:
            assert row["rank"] == 1 + sum(
                other["n_attempts"] > row["n_attempts"] for other in endpoint_causes
            )
            assert row["share"] == pytest.approx(row["n_attempts"] / total)


@plan(run=inbound.infer_feed_schemas)
@pytest.mark.parametrize("data_dir", ["sample"], indirect=True)
def test_inferred_layouts_match_held_out_feeds_table(result, data_dir):
    layouts = defaultdict(list)
    for row in sorted(result.to_pylist(), key=lambda row: row["position"]):
        layouts[row["endpoint_id"], row["folder"], row["format"]].append(row)
    expected_types = {
        "member_code": "string",
        "segment": "string",
        "points": "bigint",
        "updated_at": "timestamp",
    }
    feeds_by_id_and_format = {
        (feed["feed_id"], name.removesuffix(".gz").rpartition(".")[2]): feed
        for feed, name, _ in brute_force.data_files(data_dir)
    }

    def is_layout_correct(feed: dict, file_format: str) -> bool:
        columns = layouts[
            feed["endpoint_id"], feed["remote_dir"].rstrip("/"), file_format
        ]
        types = {column["column_name"]: column["column_type"] for column in columns}
        if not columns or columns[0]["encoding"] != (feed["encoding"] or "UTF-8"):
            return False
        if file_format == "json":
            return expected_types.items() <= types.items()
        dialect_matches = (columns[0]["sep"], columns[0]["header"]) == (
            feed["sep"] or ",",
            bool(feed["header"]),
        )
        return dialect_matches and (
            types == expected_types
            if feed["header"]
            else list(types.values()) == list(expected_types.values())
        )

    n_correct = sum(
        is_layout_correct(feed, file_format)
        for (_, file_format), feed in feeds_by_id_and_format.items()
    )
    assert (
        n_correct >= 0.95 * len(feeds_by_id_and_format) > 0
    ), f"{n_correct} of {len(feeds_by_id_and_format)}"
