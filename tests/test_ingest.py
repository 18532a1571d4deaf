"""Tests for validating and archiving responses. The malformed bodies are synthetic."""

import csv
import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from epimart.errors import MissingInputError
from epimart.feeds import FEEDS, FLU, HOSPITAL
from epimart.ingest import extracts, landing, snapshots, steps
from epimart.ingest.envelopes import with_entry_fields
from epimart.sources.archive import Snapshot
from epimart.sources.tables import read_with_inferred_schema, read_table
from tests.support import (
    query_duckdb,
    assert_same_rows,
    make_flu_body,
    make_hospital_body,
    to_local_path,
    collect_sorted_rows,
    make_input_df,
)

VALID_BODY = '{"result": 1, "epidata": [{}]}'

EXPECTED_VERDICTS = {
    VALID_BODY: "ok",
    f" \n{VALID_BODY}\r\n": "ok",
    '{"epidata": [1], "result": -2, "result": 1e0}': "ok",
    VALID_BODY + VALID_BODY: "malformed",
    VALID_BODY + "}": "malformed",
    VALID_BODY + ",1": "malformed",
    VALID_BODY + ',"more":1': "malformed",
    VALID_BODY + '],"x":[1': "malformed",
    VALID_BODY + '],"end":true}': "malformed",
    VALID_BODY + '],"body":[{}': "malformed",
    VALID_BODY + "]}": "malformed",
    VALID_BODY[:-1]: "malformed",
    VALID_BODY.replace('"', "'"): "malformed",
    VALID_BODY.replace("{}", '{"ili": NaN}'): "malformed",
    VALID_BODY.replace("{}", '{"ili": tru}'): "malformed",
    VALID_BODY.replace("{}", "{},"): "malformed",
    json.dumps(VALID_BODY): "malformed",
    "null": "malformed",
    " ": "malformed",
    "{}": "bad_result",
    VALID_BODY.replace("1", '"1"'): "bad_result",
    VALID_BODY.replace("1", "[1]"): "bad_result",
    VALID_BODY.replace("[{}]", "{}"): "no_rows",
}


def get_file_mtimes(directory):
    files = (file for file in to_local_path(directory).rglob("*") if file.is_file())
    return {file: file.stat().st_mtime_ns for file in files}


def test_accepts_only_single_well_formed_successful_json_object(spark):
    payloads_df = make_input_df(
        spark, "cdc_payloads", [{"body": body} for body in EXPECTED_VERDICTS]
    )
    assert (
        dict(
            collect_sorted_rows(
                landing.validate_responses(payloads_df, FLU), "body", "verdict"
            )
        )
        == EXPECTED_VERDICTS
    )


def test_invalid_value_does_not_affect_other_fields_or_entries(spark):
    entries = [
        {"ili": {"a": [1]}, "region": " cA", "wili": "2.5"},
        7,
        None,
        {"region": ""},
    ]
    entries += [
        json.dumps({"region": "ny"}),
        [{"region": "ny"}],
        {"region": '{"wili": 1}'},
    ]
    body = json.dumps({"epidata": entries, "result": 1})
    raw_df = landing.extract_raw_rows(
        make_input_df(spark, "cdc_payloads", [{"body": body}]), FLU
    )
    assert collect_sorted_rows(raw_df, "entry_no", "region", "wili") == [
        (1, " cA", "2.5"),
        (2, None, None),
        (3, None, None),
        (4, "", None),
        (5, None, None),
        (6, None, None),
        (7, '{"wili": 1}', None),
    ]


def test_parsed_entries_match_stdlib_json(spark, data_dir):
    def normalize_value(value):
        try:
            return json.dumps(json.loads(value))
        except (TypeError, ValueError):
            return json.dumps(value)

    def normalize_fields(fields):
        return sorted((name, normalize_value(value)) for name, value in fields)

    expected = []
    accepted_sql = "SELECT payload_id, body FROM envelopes WHERE verdict = 'ok'"
    for payload_id, body in query_duckdb(data_dir, accepted_sql):
        for entry_no, entry in enumerate(json.loads(body)["epidata"], start=1):
            fields = entry if isinstance(entry, dict) else {}
            expected.append((payload_id, entry_no, normalize_fields(fields.items())))
    actual = with_entry_fields(steps.scan_json_envelope(spark, data_dir)).collect()
    assert_same_rows(
        [(*row[1:3], normalize_fields(row.fields)) for row in actual], expected
    )


def test_archive_preserves_unknown_json_fields(spark, lake):
    entry = """{"by_age": {"0-4": [1, 2]}, "Region": "x", "ili": 1, "ili": null, "wili": null,
        "wili": "1.50", "extra_columns": 1, "extra_columns": ""}"""
    payloads_df = make_input_df(
        spark, "cdc_payloads", [{"body": VALID_BODY.replace("{}", entry)}]
    )
    archived_df = landing.read_archived_rows(
        lake, FLU, landing.ingest(payloads_df, FLU, lake, "stamp")
    )
    assert dict(with_entry_fields(archived_df).first().fields) == {
        "by_age": '{"0-4":[1,2]}',
        "Region": "x",
        "ili": None,
        "wili": "1.50",
        "extra_columns": "",
    }


def test_parsed_records_match_stdlib_csv(spark, data_dir):
    expected = []
    downloads_sql = "SELECT download_id, body FROM hhs_downloads WHERE http_status < 400 AND body <> ''"
    for download_id, body in query_duckdb(data_dir, downloads_sql):
        lines = [
            line for line in csv.reader(body.removeprefix("\ufeff").split("\n")) if line
        ]
        for record_no, line in enumerate(lines[1:], start=1):
            fields = dict.fromkeys(lines[0]) | {
                k: v for k, v in zip(lines[0], line) if v
            }
            known_values = [fields.pop(name, None) for name in HOSPITAL.raw_columns]
            expected.append(
                (download_id, record_no, *known_values, list(fields.items()))
            )
    actual = steps.scan_raw_csv(spark, data_dir).collect()
    assert_same_rows(
        [(*row[1:-1], json.loads(row[-1] or "[]")) for row in actual], expected
    )


def test_ingest_archives_full_bodies_and_reports_rejections(spark, lake):
    valid_body = make_flu_body(("ca", 202501, 1.5))
    throttled_body = '{"result": -1, "message": "slow down"}'
    rows = [{"body": valid_body}, {"body": throttled_body}, {"http_status": 503}]
    new_snapshots = landing.ingest(
        make_input_df(spark, "cdc_payloads", rows), FLU, lake, "first"
    )
    assert new_snapshots == [Snapshot(date(2025, 6, 1), "first")]
    assert collect_sorted_rows(
        landing.read_accepted_responses(lake, FLU, new_snapshots), "body"
    ) == [(valid_body,)]
    assert collect_sorted_rows(
        landing.read_rejected_responses(lake, FLU, new_snapshots), "verdict", "message"
    ) == [
        ("bad_result", "slow down"),
        ("http_error", None),
    ]


def test_archive_preserves_extra_csv_columns(spark, lake):
    body = 'note,state,note,date\n"a, ""b""",CA,,2025-01-04,surplus\n'
    new_snapshots = landing.ingest(
        make_input_df(spark, "hhs_downloads", [{"body": body}]), HOSPITAL, lake, "s"
    )
    row = landing.read_archived_rows(lake, HOSPITAL, new_snapshots).first()
    assert (row.state, row.date, row.inpatient_beds) == ("CA", "2025-01-04", None)
    assert json.loads(row.extra_columns) == [["note", 'a, "b"'], ["note", None]]


def test_snapshots_are_append_only_and_immutable(spark, lake):
    def ingest(body, day, stamp):
        rows = [{"body": body, "fetched_at": datetime(2025, 6, day)}]
        return landing.ingest(
            make_input_df(spark, "hhs_downloads", rows), HOSPITAL, lake, stamp
        )

    archive = lake.archive(HOSPITAL)
    with pytest.raises(MissingInputError):
        archive.newest()
    first_snapshots = ingest(make_hospital_body("CA"), 1, "a")
    initial_mtimes = get_file_mtimes(archive.folder.path)

    assert ingest(make_hospital_body("NY"), 1, "a") == []
    assert get_file_mtimes(archive.folder.path) == initial_mtimes
    second_snapshots = ingest(make_hospital_body("TX"), 2, "a")
    ingest(make_hospital_body(), 3, "a")

    assert initial_mtimes.items() <= get_file_mtimes(archive.folder.path).items()
    assert [archive.newest()] == second_snapshots
    archived_df = landing.read_archived_rows(lake, HOSPITAL, first_snapshots)
    assert collect_sorted_rows(archived_df, "state") == [("CA",)]
    assert all(first_snapshots[0].folder in file for file in archived_df.inputFiles())


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.code)
def test_archive_snapshots_is_idempotent_and_preserves_raw_rows(
    spark, lake, data_dir, feed
):
    raw_df = read_with_inferred_schema(spark, data_dir, feed.raw_table)
    manifest_df = read_table(spark, data_dir, "raw_snapshots")
    latest_id = snapshots.get_latest_snapshot_ids(manifest_df, feed, 1)[0]
    snapshots.archive_snapshots(
        raw_df, manifest_df.filter(F.col("snapshot_id") != latest_id), feed, lake
    )
    snapshots.archive_snapshots(raw_df, manifest_df, feed, lake)
    archived_df = snapshots.archive_snapshots(raw_df, manifest_df, feed, lake)
    expected_df = raw_df.join(
        snapshots.list_csv_snapshots(manifest_df, feed), "snapshot_id", "left_semi"
    )
    assert_same_rows(
        collect_sorted_rows(archived_df, *raw_df.columns),
        collect_sorted_rows(expected_df, *raw_df.columns),
    )


def test_read_archive_handles_schema_drift_between_snapshots(spark, lake):
    archive = lake.archive(HOSPITAL)
    metadata_sql = "DATE '2025-06-01' AS run_date, 7 AS row_id"
    archive.add(
        spark.sql(
            f"SELECT 'a,\\n\"b' AS remark, 'CA' AS state, 1 AS snapshot, {metadata_sql}"
        )
    )
    archive.add(
        spark.sql(
            f"SELECT 'NY' AS state, '5' AS inpatient_beds, 2 AS snapshot, {metadata_sql}"
        )
    )
    archived_df = snapshots.read_archive(lake, HOSPITAL)
    assert collect_sorted_rows(
        archived_df, "snapshot_id", "row_id", "state", "inpatient_beds", "remark"
    ) == [
        (1, 7, "CA", None, 'a,\n"b'),
        (2, 7, "NY", "5", None),
    ]


def test_region_and_week_filters_are_configurable(spark):
    keys = [(" WA", "202553"), ("wa", "202554"), ("wa", "202552.5"), ("ca", "202553")]
    raw_df = make_input_df(
        spark, "raw_cdc", [{"region": region, "epiweek": week} for region, week in keys]
    )
    filtered_df = extracts.select_regions_and_weeks(raw_df, ["Wa"], 202552, 202553)
    assert collect_sorted_rows(filtered_df, "region", "epiweek") == [("wa", 202553)]


@pytest.mark.parametrize("limit", [1, 100, 250])
def test_select_latest_rows_applies_limit_and_accepts_padded_dates(
    spark, awkward_dir, limit
):
    expected_sql = f"""
        SELECT row_id FROM typed_hospital WHERE NOT landed AND report_date IS NOT NULL
        ORDER BY report_date DESC, row_id LIMIT {limit}"""
    latest_df = extracts.select_latest_rows(
        read_with_inferred_schema(spark, awkward_dir, "raw_hhs"), limit
    )
    assert_same_rows(
        collect_sorted_rows(latest_df, "row_id"),
        query_duckdb(awkward_dir, expected_sql),
    )
