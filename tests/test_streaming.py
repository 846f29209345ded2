"""Tests that streaming jobs match batch results with shuffled input, multiple micro-batches and a restart."""

import random
from dataclasses import replace
from datetime import date, datetime

import pytest

from caretally.sinks.store import Store
from caretally.streaming import ambulance, indicators, intake, worklists
from caretally.vocabulary import CANCELLED
from tests.support.comparing import assert_matches_sql, assert_rows_equal, get_job_sql
from tests.support.files import (
    get_valid_files_by_feed,
    read_files,
    build_report_workbook,
)
from tests.support.stopping import list_data_files, stopped_before
from tests.support.tables import (
    generate_edge_case_rows,
    make_booking,
    append_table_file,
    make_prescription,
    write_tables,
)

# Fictional patient name.
PATIENT_NAME = "Зуев Олег Львович"


@pytest.mark.parametrize(
    ("job", "streamed", "static", "stop_at"),
    [
        (indicators.stream_checkup_attainment, ["checkups"], [], "_applied"),
        (indicators.stream_first_prescriptions, ["prescriptions"], [], "_intent"),
        (
            indicators.stream_booking_compliance,
            ["prescriptions", "bookings"],
            [],
            "figures_journal/_intent",
        ),
        (worklists.stream_open_certificates, ["certificates"], [], "_applied"),
        (
            worklists.stream_palliative_overdue,
            ["visits"],
            ["palliative_register"],
            "_intent",
        ),
        (
            ambulance.stream_ambulance_alerts,
            ["ambulance_calls"],
            ["care_cards"],
            "alerts/batch",
        ),
        (ambulance.stream_ambulance_load_windows, ["ambulance_calls"], [], "_applied"),
    ],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, settings, job, streamed, static, stop_at
):
    tables = generate_edge_case_rows(seed=2)
    input_dir = str(tmp_path / "input")
    settings = replace(settings, files_per_batch=1)
    for name in static:
        append_table_file(input_dir, name, tables[name])
    for name in streamed:
        random.Random(0).shuffle(tables[name])
        append_table_file(input_dir, name, tables[name][0::3])
        append_table_file(input_dir, name, tables[name][1::3])
    with stopped_before(stop_at, skip=1):
        job(spark, input_dir, settings)

    for name in streamed:
        append_table_file(input_dir, name, tables[name][2::3])
    assert_matches_sql(job(spark, input_dir, settings), input_dir, get_job_sql(job))
    assert not spark.streams.active


def test_late_rows_with_lower_seq_reassign_facility_and_retract_match(
    spark, tmp_path, settings
):
    input_dir = str(tmp_path / "input")
    append_table_file(
        input_dir,
        "prescriptions",
        [
            make_prescription(PATIENT_NAME, "16.01.2024", seq=9),
            make_prescription(PATIENT_NAME, "22.01.2024", seq=8),
        ],
    )
    append_table_file(
        input_dir, "bookings", [make_booking(PATIENT_NAME, "2024-01-16 09:00", seq=9)]
    )
    compliance_df = indicators.stream_booking_compliance(spark, input_dir, settings)
    assert_rows_equal(compliance_df, [(date(2024, 1, 16), "ОСП 1", 1, 1, 100)])

    append_table_file(
        input_dir,
        "prescriptions",
        [make_prescription(PATIENT_NAME, "16.01.2024", "ОСП 2", seq=1)],
    )
    append_table_file(
        input_dir,
        "bookings",
        [make_booking(PATIENT_NAME, "2024-01-16 11:00", CANCELLED, seq=1)],
    )
    compliance_df = indicators.stream_booking_compliance(
        spark, input_dir, replace(settings, run_date=date(2024, 1, 23))
    )
    assert_rows_equal(
        compliance_df,
        [(date(2024, 1, 16), "ОСП 2", 0, 1, 0), (date(2024, 1, 22), "ОСП 1", 0, 1, 0)],
    )


def test_future_dated_visit_counts_once_run_date_reaches_it(spark, tmp_path, settings):
    visits = [{"last_name": "Ли", "visit_date": "2024-01-23"}]
    input_dir = write_tables(
        tmp_path / "input", palliative_register=[{"surname": "Ли"}], visits=visits
    )
    assert (
        worklists.stream_palliative_overdue(spark, input_dir, settings).first().band
        == "never"
    )
    next_day_settings = replace(settings, run_date=date(2024, 1, 23))
    assert worklists.stream_palliative_overdue(
        spark, input_dir, next_day_settings
    ).isEmpty()


def test_routes_invalid_and_too_late_rows_to_side_tables(
    spark, tmp_path, settings, store
):
    calls = [{"called_at": "20.01.2024 12:00:00"}, {"called_at": "20.01.2024 11:59:59"}]
    prescriptions = [
        make_prescription(PATIENT_NAME, "16.01.2024"),
        make_prescription(None, "16.01.2024"),
        make_prescription(PATIENT_NAME, ""),
    ]
    input_dir = write_tables(
        tmp_path / "input", ambulance_calls=calls, prescriptions=prescriptions
    )

    assert (
        ambulance.stream_ambulance_load_windows(spark, input_dir, settings).count() == 4
    )
    assert_rows_equal(
        spark.read.parquet(store.folder.path("live_ambulance_load/late_calls")).select(
            "seq"
        ),
        [(2,)],
    )
    assert (
        indicators.stream_first_prescriptions(spark, input_dir, settings).count() == 1
    )
    quarantined_df = spark.read.parquet(
        store.folder.path("live_first_prescriptions/quarantine")
    )
    assert_rows_equal(quarantined_df.select("seq"), [(2,), (3,)])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_only_newer_valid_file_replaces_staged_feed_rows(spark, tmp_path, settings):
    input_dir = str(tmp_path / "input")
    state = intake.IntakeState(
        Store(spark, f"{settings.output_dir}/{intake.INTAKE_FOLDER}")
    )

    def append_report_file(file_id, day, content=None):
        content = (
            build_report_workbook("bookings", [{"room": f"from {day}"}])
            if content is None
            else content
        )
        file = {
            "file_id": file_id,
            "report": "bookings",
            "loaded_at": datetime(2024, 1, day),
            "content": content,
        }
        append_table_file(input_dir, "report_files", [file])

    append_report_file(1, day=20)
    intake.stream_report_intake(spark, input_dir, settings)
    append_report_file(2, day=19)
    append_report_file(3, day=22, content=b"")
    assert_rows_equal(
        intake.stream_report_intake(spark, input_dir, settings),
        [("bookings", "feed", 3, 1, 1, 1)],
    )

    append_report_file(4, day=21)
    with stopped_before("feeds_journal"):
        intake.stream_report_intake(spark, input_dir, settings)
    assert_rows_equal(state.current_rows("bookings").select("room"), [("from 20",)])
    assert_rows_equal(
        intake.stream_report_intake(spark, input_dir, settings),
        [("bookings", "feed", 4, 1, 4, 1)],
    )
    assert_rows_equal(state.current_rows("bookings").select("room"), [("from 21",)])
    assert_rows_equal(
        state.rejected.read().select("file_id", "verdict"), [(3, "empty")]
    )


def test_intake_matches_reference_reader(spark, sample_dir):
    files_by_feed = {}
    for file in read_files(sample_dir):
        files_by_feed.setdefault((file["report"], file["source"]), []).append(file)
    expected = []
    for (report, source), files in files_by_feed.items():
        (valid_files,) = get_valid_files_by_feed(files, report) or [[]]
        current = (
            (valid_files[0]["file_id"], len(valid_files[0]["rows"]))
            if valid_files
            else (None, None)
        )
        expected.append(
            (report, source, len(files), len(files) - len(valid_files), *current)
        )
    assert_rows_equal(intake.stream_report_intake(spark, sample_dir), expected)


def test_restarted_long_stream_with_late_rows_does_not_rewrite_unaffected_partitions(
    spark, tmp_path, settings, store
):
    input_dir = str(tmp_path / "input")
    settings = replace(settings, files_per_batch=1)
    append_table_file(
        input_dir,
        "bookings",
        [
            make_booking(PATIENT_NAME, f"2024-01-{day} 09:00", seq=day)
            for day in (10, 16)
        ],
    )
    append_table_file(
        input_dir,
        "prescriptions",
        [make_prescription(PATIENT_NAME, "10.01.2024", seq=99)],
    )
    for seq in range(17, 0, -1):
        append_table_file(
            input_dir,
            "prescriptions",
            [make_prescription(PATIENT_NAME, "16.01.2024", f"ОСП {seq % 3}", seq=seq)],
        )
    with stopped_before("days/_applied", skip=1):
        indicators.stream_booking_compliance(spark, input_dir, settings)
    unaffected_partition = store.folder.path(
        "live_booking_compliance/days/part=2024-01-10"
    )
    files_before = list_data_files(unaffected_partition)
    compliance_df = indicators.stream_booking_compliance(spark, input_dir, settings)
    assert_matches_sql(
        compliance_df, input_dir, get_job_sql(indicators.stream_booking_compliance)
    )
    assert files_before and list_data_files(unaffected_partition) == files_before
