"""Tests for the row log and worklists with extra columns. All file contents are synthetic."""

from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq

from caretally.plans.intake.row_log import ROW_LOG_FOLDER, ReportLog, download_row_log
from caretally.plans.reporting.extra_columns import worklist_extra_columns
from caretally.sinks.store import Store
from caretally.sources.layouts import LAYOUTS_BY_TABLE
from tests.support.comparing import assert_rows_equal
from tests.support.files import NumericCell, read_files, build_report_workbook
from tests.support.stopping import stopped_before
from tests.support.tables import HOME, append_table_file, write_tables


def build_expected_row_log(files):
    entries, latest_by_feed = {}, {}
    for file in sorted(files, key=lambda file: (file["loaded_at"], file["file_id"])):
        feed = (file["report"], file["source"])
        occurrences = Counter()
        if file["verdict"] == "ok":
            latest_by_feed[feed] = file
        for row_no, fields in (file["rows"] or {}).items():
            occurrences[values := tuple(fields.values())] += 1
            entries.setdefault((feed, values, occurrences[values]), []).append(
                (file, row_no)
            )
    for (feed, _, occurrence), locations in entries.items():
        (first_file, row_no), (last_file, _) = locations[0], locations[-1]
        load_times = first_file["loaded_at"], last_file["loaded_at"]
        yield *feed, first_file["file_id"], row_no, occurrence, *load_times, len(
            locations
        ), last_file is latest_by_feed[feed]


def test_row_log_matches_reference_after_late_files_and_crash(
    spark, tmp_path, sample_dir, settings
):
    input_dir = str(tmp_path / "input")
    tables = {
        table: pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
        for table in LAYOUTS_BY_TABLE
    }
    for table, files in tables.items():
        append_table_file(input_dir, table, files[::2])
    with stopped_before("newest/report_files_journal/_intent", skip=1):
        download_row_log(spark, input_dir, settings)
    for table, files in tables.items():
        append_table_file(input_dir, table, files[1::2] + files[:10:2])
    expected = build_expected_row_log(
        file for table in tables for file in read_files(sample_dir, table)
    )
    assert_rows_equal(
        download_row_log(spark, input_dir, settings, cutoffs=[]), expected
    )


def test_reappearing_row_reuses_entry_and_duplicate_gets_new_entry(
    spark, tmp_path, settings
):
    def make_snapshot(day, *doctors):
        content = (
            build_report_workbook(
                "doctor_schedule", [{"doctor": doctor} for doctor in doctors]
            )
            if doctors
            else b""
        )
        return {
            "report": "doctor_schedule",
            "loaded_at": datetime(2024, 1, day),
            "content": content,
        }

    files = [
        make_snapshot(1, "Ли", "Ли"),
        make_snapshot(2, "Ян"),
        make_snapshot(3, "Ян", "Ли"),
        make_snapshot(4),
    ]
    input_dir = write_tables(
        tmp_path / "input", further_report_files=files, report_files=files[:1]
    )
    log_df = download_row_log(spark, input_dir, settings)
    actual_df = log_df.selectExpr(
        "file_id", "place", "occurrence", "day(last_seen_at)", "files", "in_newest"
    )
    assert_rows_equal(
        actual_df,
        [(1, 3, 1, 3, 2, True), (1, 4, 2, 1, 1, False), (2, 3, 1, 3, 2, True)],
    )

    store = Store(spark, f"{settings.output_dir}/{ROW_LOG_FOLDER}")
    assert_rows_equal(
        ReportLog(store, "doctor_schedule").entries.read().select("doctor"),
        zip(["Ли", "Ли", "Ян"]),
    )
    for table, rejected in (
        ("further_report_files", (4, "empty")),
        ("report_files", (1, "unknown_report")),
    ):
        assert_rows_equal(
            store.read(f"quarantine/{table}/batch=0").select("file_id", "verdict"),
            [rejected],
        )


def make_download(report, extra_headers, *records):
    records = [{"org_id": HOME} | record for record in records]
    return {
        "report": report,
        "content": build_report_workbook(report, records, extra_headers),
    }


CALL_RECORD = {
    "sex": "Женский",
    "age": 30,
    "called_at": "16.01.2024 09:00:00",
    "diagnosis_match": "Да",
    "enrolled_on": 45000,
}
SLOTS_DOWNLOAD = make_download(
    "doctor_slots",
    ["#", " a.`b` ", "A.`b`", "a.`b`", " ", "Врач"],
    {
        "doctor": "Ли",
        "offered": 4,
        0: NumericCell("1.0"),
        1: " x ",
        2: "y",
        3: "second",
        4: "unnamed",
        5: "Ян",
    },
    {"doctor": "Ян", "specialty": "ЛОР"},
    {"doctor": "Ли", "booked": 0, 0: 3},
)
SCHEDULE_DOWNLOAD = make_download(
    "doctor_schedule", ["room"], {"doctor": "Ли", "unit": "ОСП 1 [А]", 0: "12"}
)
CALLS_DOWNLOAD = make_download(
    "ambulance_calls",
    ["#", "crew"],
    CALL_RECORD | {"surname": "Ли", 0: 1, 1: "7"},
    CALL_RECORD | {"surname": "Ян", 0: 2},
)
CARDS_DOWNLOAD = make_download(
    "care_cards",
    ["crew", "#"],
    {"patient_short": "Ли А.", "age": 30, "opened_on": 45000, 0: "own", 1: 1},
)


def test_worklists_include_undeclared_columns_from_slots_calls_and_cards(
    spark, tmp_path, settings, store
):
    input_dir = write_tables(
        tmp_path / "input",
        further_report_files=[SLOTS_DOWNLOAD, SCHEDULE_DOWNLOAD, CALLS_DOWNLOAD],
        report_files=[CARDS_DOWNLOAD],
    )
    doctors = "teleconsult_doctors"
    callers = "ambulance_followup"
    expected = [
        *(
            (doctors, 1, 3, 2, 3, "doctor_slots", *cell)
            for cell in [("#", "1.0"), ("a.`b`", " x "), ("A.`b`", "y")]
        ),
        (doctors, 1, 4, *[None] * 5),
        (callers, 3, 3, 1, 3, "ambulance_calls", "crew", "7"),
        (callers, 3, 3, 1, 3, "care_cards", "crew", "own"),
        (callers, 3, 4, *[None] * 5),
    ]
    assert_rows_equal(worklist_extra_columns(spark, input_dir, settings), expected)
    stored_df = store.read(f"lists_with_extra_columns/{doctors}")
    worklist_df = stored_df.selectExpr(
        "doctor", "specialty", "offered", "unit", "size(doctor_slots)"
    )
    assert_rows_equal(
        worklist_df, [("Ли", None, 4, "ОСП 1", 3), ("Ян", "ЛОР", None, None, 0)]
    )


def test_worklist_is_empty_when_source_report_is_stale_or_missing(
    spark, tmp_path, settings, store
):
    stale_download = SCHEDULE_DOWNLOAD | {"loaded_at": datetime(2024, 1, 21, 23)}
    input_dir = write_tables(
        tmp_path / "input",
        further_report_files=[SLOTS_DOWNLOAD, stale_download, CALLS_DOWNLOAD],
    )
    assert worklist_extra_columns(spark, input_dir, settings).isEmpty()
    expected = [
        ("doctor_schedule", "feed"),
        ("doctor_schedule", None),
        ("care_cards", None),
    ]
    assert_rows_equal(
        store.read("staged/2024-01-22/feeds_to_refetch/extra_columns"), expected
    )
