"""Tests for schema evolution across source extracts, staging, and invalid date monitoring."""

from dataclasses import replace
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from caretally.plans.checkups.attainment import checkup_weekday_matrix
from caretally.plans.identity.steps import stacked_patient_events
from caretally.plans.prescriptions.exceptions import unbooked_prescriptions
from caretally.plans.prescriptions.staging import reconcile_staged_days
from caretally.plans.teleconsults.closures import checkups_without_teleclosure
from caretally.run import Run
from caretally.sources.date_watch import InvalidDateObserver
from caretally.sources.loads import LoadLedger
from caretally.sources.tables import read_table, unreadable_dates
from caretally.vocabulary import ATTENDED, CANCELLED
from tests.support.comparing import assert_rows_equal
from tests.support.stopping import list_data_files, spoil
from tests.support.tables import (
    build_arrow_table,
    make_booking,
    checkup,
    append_table_file,
    make_prescription,
    write_tables,
)

# Synthetic patient name.
PATIENT_NAME = "Ли Ян Ю"


def test_columns_added_in_later_extracts_are_preserved_in_load_order(
    spark, tmp_path, plan_of
):
    prescriptions = [
        make_prescription(PATIENT_NAME, "16.01.2024", seq=seq) for seq in (1, 2, 3)
    ]
    append_table_file(tmp_path, "prescriptions", prescriptions[:1])
    append_table_file(
        tmp_path,
        "prescriptions",
        prescriptions[1:2],
        {"a.`b`": ["x"], "note": ["typed"]},
    )
    append_table_file(
        tmp_path,
        "prescriptions",
        prescriptions[2:],
        {"note": ["printed"], "Source": ["portal"]},
    )
    append_table_file(
        tmp_path,
        "bookings",
        [make_booking(PATIENT_NAME, "2024-01-16")],
        {"note": ["phoned"]},
    )
    append_table_file(
        tmp_path,
        "visits",
        [{"last_name": "Ли", "visit_date": "2024-01-16"}],
        {"note": [7]},
    )
    append_table_file(tmp_path, "teleclosures", [])

    events_df = stacked_patient_events(spark, str(tmp_path))
    actual_df = events_df.select(
        "source", "seq", "note", "`a.``b```", "Source_prescriptions", "note_visits"
    )
    assert actual_df.orderBy("source", "seq").collect() == [
        ("bookings", 1, "phoned", None, None, None),
        ("prescriptions", 1, None, None, None, None),
        ("prescriptions", 2, "typed", "x", None, None),
        ("prescriptions", 3, "printed", None, "portal", None),
        ("visits", 1, None, None, None, 7),
    ]
    assert plan_of(events_df).count("FileScan") == 4 and "Exchange" not in plan_of(
        events_df
    )


def test_declared_column_missing_from_first_extract_reads_as_null(spark, tmp_path):
    append_table_file(
        tmp_path, "doctor_schedule", [{"seq": 2, "unit": "ОСП 1"}], {"room": ["7"]}
    )
    earlier_extract = build_arrow_table("doctor_schedule", [{}]).drop_columns("unit")
    pq.write_table(earlier_extract, tmp_path / "doctor_schedule.parquet/early.parquet")
    assert_rows_equal(
        read_table(spark, str(tmp_path), "doctor_schedule").drop("org_id", "doctor"),
        [(1, None), (2, "ОСП 1")],
    )


def test_staged_tables_join_without_shuffle_or_sort_and_bookings_can_be_restaged(
    spark, tmp_path, settings, plan_of
):
    def write_inputs(status):
        prescriptions = [
            make_prescription(PATIENT_NAME, day)
            for day in ("16.01.2024", "2024-01-16", "17.01.2024")
        ]
        return write_tables(
            tmp_path / status,
            prescriptions=prescriptions,
            bookings=[make_booking(PATIENT_NAME, "2024-01-16", status)],
        )

    settings = replace(settings, output_dir=str(tmp_path / "it's [here]"))
    reconcile_staged_days(spark, write_inputs(CANCELLED), settings)
    reloaded_df = reconcile_staged_days(
        spark.newSession(), str(tmp_path / "no input"), settings
    )
    assert_rows_equal(
        reloaded_df.select("seq", "status", "backed"),
        [(1, CANCELLED, False), (3, None, False)],
    )
    plan = plan_of(reloaded_df)
    assert (
        plan.count("Bucketed: true") == 2
        and "Exchange" not in plan
        and "Sort [" not in plan
    )

    prescription_days_path = (
        f"{settings.output_dir}/staged/2024-01-22/prescription_days"
    )
    staged_files = list_data_files(prescription_days_path)
    corrected_df = reconcile_staged_days(
        spark, write_inputs(ATTENDED), settings, redo_bookings=True
    )
    assert_rows_equal(
        corrected_df.select("issued_on", "backed"),
        [(date(2024, 1, 16), True), (date(2024, 1, 17), False)],
    )
    assert (
        list_data_files(prescription_days_path) == staged_files
        and not spark.catalog.listTables()
    )


def test_clean_table_is_not_rescanned_for_quarantine(spark, tmp_path, settings, store):
    append_table_file(tmp_path, "checkups", [checkup("16.01.2024"), {}])
    store.write("quarantine/checkups_closed_at", spark.range(1))
    quarantine_context = Run(spark, str(tmp_path), settings).reporting_unreadable(
        checkups="closed_at"
    )
    with quarantine_context as (checkups_df,):
        assert checkups_df.where("seq = 1").count() == 1
        (tmp_path / "checkups.parquet/load-000.parquet").write_bytes(b"")
    assert store.read("quarantine/checkups_closed_at").isEmpty()


def test_rescan_is_limited_to_seq_range_with_invalid_dates(spark, tmp_path, plan_of):
    days = ["16.01.2024", "н/д", "16.01.2024", "31.02.2024", "16.01.2024"]
    checkups_df = read_table(
        spark, write_tables(tmp_path, checkups=map(checkup, days)), "checkups"
    )
    used_observer, unused_observer = (
        InvalidDateObserver(checkups_df, "checkups", "closed_at") for _ in range(2)
    )
    assert used_observer.rows.where("org_id = 0").count() == 0
    assert "GreaterThanOrEqual(seq,2), LessThanOrEqual(seq,4)" in plan_of(
        used_observer.unreadable()
    )
    for observer in (used_observer, unused_observer):
        assert_rows_equal(observer.unreadable().select("seq"), [(2,), (4,)])


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (checkup_weekday_matrix, "checkups", "closed_at"),
        (checkups_without_teleclosure, "teleclosures", "closed_at"),
        (unbooked_prescriptions, "prescriptions", "issued_on"),
    ],
)
def test_quarantine_includes_rows_filtered_out_by_job(
    spark, awkward_dir, settings, store, job, table, column
):
    job(spark, awkward_dir, settings)
    expected = unreadable_dates(
        read_table(spark, awkward_dir, table), table, column
    ).collect()
    assert expected
    assert_rows_equal(store.read(f"quarantine/{table}_{column}"), expected)


def test_table_optimized_out_of_plan_is_still_validated(
    spark, tmp_path, settings, store
):
    checkups_without_teleclosure(
        spark, write_tables(tmp_path, teleclosures=[{"closed_at": "н/д"}]), settings
    )
    assert_rows_equal(
        store.read("quarantine/teleclosures_closed_at").select("value"), [("н/д",)]
    )


def test_new_load_is_deduplicated_against_matching_ledger_partitions_only(
    tmp_path, store
):
    def get_pending_loads(last_merged_batch):
        loads = LoadLedger(store, "loads", str(tmp_path), "bookings").pending(
            last_merged_batch
        )
        return [
            (batch_id, sorted(row.seq for row in load_df.collect()))
            for batch_id, load_df in loads
        ]

    append_table_file(
        tmp_path,
        "bookings",
        [{"seq": 1, "loaded_at": datetime(2024, 1, 1)}, {"seq": 2}],
    )
    assert get_pending_loads(None) == [(0, [1, 2])]
    for overlapping_seqs in ([2, 3], [3, 4]):
        append_table_file(
            tmp_path, "bookings", [{"seq": seq} for seq in overlapping_seqs]
        )
    with spoil(store.folder.path("loads/rows/batch=0/part=2024-01-01")):
        assert get_pending_loads(0) == [(1, [3, 4])]
    assert get_pending_loads(1) == []
