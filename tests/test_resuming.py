"""Tests for stateful jobs: reruns, interruptions and incremental loads must produce the same stored results."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from caretally.plans.bookings.history import booking_status_history
from caretally.plans.certificates.worklists import certificate_worklist_changes
from caretally.plans.checkups.attainment import checkup_attainment_backfill
from caretally.plans.checkups.incremental import (
    checkup_card_upsert,
    checkup_daily_counts_refresh,
)
from caretally.plans.prescriptions.steps import staged_prescriptions
from caretally.plans.reporting.daily import daily_report_run
from caretally.plans.reporting.sql import DAILY_RESULTS
from caretally.sinks.store import Store
from caretally.sinks.worklists import read_worklist
from caretally.sources.tables import MissingColumnsError
from caretally.vocabulary import ANNULLED, ATTENDED, NO_SHOW
from tests.support.comparing import assert_matches_sql, assert_rows_equal, get_job_sql
from tests.support.stopping import list_data_files, stopped_before
from tests.support.tables import (
    HOME,
    build_arrow_table,
    generate_edge_case_rows,
    make_booking,
    checkup,
    append_table_file,
    write_tables,
)


def test_interrupted_daily_run_recomputes_only_incomplete_outputs(
    spark, awkward_dir, settings
):
    run_dir = Path(settings.output_dir) / f"daily/2024-01-22/{HOME}"
    with stopped_before("visit_recency/_schema"):
        daily_report_run(spark, awkward_dir, settings)
    files_before = list_data_files(run_dir)

    assert_matches_sql(
        daily_report_run(spark, awkward_dir, settings),
        awkward_dir,
        get_job_sql(daily_report_run),
    )
    incomplete_outputs = {"visit_recency", "quarantine", "kpi_dashboard", "manifest"}
    assert {
        file.parts[0] for file in list_data_files(run_dir) - files_before
    } == incomplete_outputs

    store = Store(spark, str(run_dir))
    numbered_worklists = (
        "checkups_without_teleclosure",
        "missing_certificates",
        "visit_recency",
    )
    for name, sql in DAILY_RESULTS.items():
        location = (
            f"{name}/run_date=2024-01-22" if name == "unbooked_prescriptions" else name
        )
        stored_df = read_worklist(store, location, numbered=name in numbered_worklists)
        assert_matches_sql(
            stored_df.drop("period_start", "period_end"), awkward_dir, sql
        )


def test_daily_run_is_isolated_by_run_date_and_can_be_recomputed(
    spark, tmp_path, settings
):
    def run_and_count_worklist_rows(num_checkups, run_date, redo=False):
        input_dir = write_tables(
            tmp_path / f"input {num_checkups}",
            checkups=[checkup("16.01.2024")] * num_checkups,
        )
        manifest_df = daily_report_run(
            spark, input_dir, replace(settings, run_date=run_date), redo
        )
        return (
            manifest_df.where("output = 'checkups_without_teleclosure'")
            .first()
            .row_count
        )

    assert run_and_count_worklist_rows(1, date(2024, 1, 22)) == 1
    assert run_and_count_worklist_rows(1, date(2024, 1, 23)) == 0
    assert run_and_count_worklist_rows(2, date(2024, 1, 22), redo=True) == 2


def test_daily_run_writes_nothing_if_an_input_column_is_missing(
    spark, tmp_path, settings
):
    input_dir = write_tables(tmp_path / "input")
    pq.write_table(
        build_arrow_table("visits", []).drop_columns(["birth_year"]),
        Path(input_dir) / "visits.parquet",
    )
    with pytest.raises(MissingColumnsError, match="birth_year"):
        daily_report_run(spark, input_dir, settings)
    assert not Path(settings.output_dir).exists()


@pytest.mark.parametrize(
    ("job", "table"),
    [(checkup_card_upsert, "checkups"), (booking_status_history, "bookings")],
)
def test_incremental_merge_matches_full_merge(spark, tmp_path, settings, job, table):
    rows = generate_edge_case_rows(seed=1)[table]
    cutoff = datetime(2024, 1, 20)
    input_dir = str(tmp_path / "input")
    append_table_file(
        input_dir, table, [row for row in rows if row["loaded_at"] < cutoff]
    )
    with stopped_before("_intent", skip=1):
        job(spark, input_dir, settings, cutoffs=[date(2024, 1, 1), date(2024, 1, 14)])
    assert_matches_sql(
        job(spark, input_dir, settings, cutoffs=[date(2024, 1, 17)]),
        input_dir,
        get_job_sql(job),
    )

    append_table_file(
        input_dir, table, [row for row in rows if row["loaded_at"] >= cutoff]
    )
    assert_matches_sql(
        job(spark, input_dir, settings, cutoffs=[]), input_dir, get_job_sql(job)
    )
    files_after_merge = list_data_files(settings.output_dir)
    job(spark, input_dir, settings)
    assert list_data_files(settings.output_dir) == files_after_merge


def test_late_arriving_older_version_does_not_restore_annulled_card(
    spark, tmp_path, settings, store
):
    card = {"record_no": "1", "created_at": "01.01.2024 09:00:00"}
    rows = [
        card
        | {
            "status": ANNULLED,
            "status_at": "03.01.2024 09:00:00",
            "loaded_at": datetime(2024, 1, 3),
        },
        card
        | {
            "status": "Закрыта",
            "status_at": "02.01.2024 09:00:00",
            "loaded_at": datetime(2024, 1, 22),
        },
        card | {"created_at": "н/д"},
    ]
    assert checkup_card_upsert(
        spark, write_tables(tmp_path / "input", checkups=rows), settings
    ).isEmpty()
    assert_rows_equal(
        spark.read.parquet(
            store.folder.path("quarantine/checkups_without_card")
        ).select("seq"),
        [(3,)],
    )


@pytest.mark.parametrize(
    ("marker", "skip"),
    [("_applied", 0), ("_intent", 0), ("_intent", 1), ("_applied", 1)],
)
def test_interrupted_refresh_applies_increment_exactly_once(
    spark, tmp_path, settings, marker, skip
):
    rows = [
        checkup("10.01.2024", loaded_at=datetime(2024, 1, 10)),
        checkup("10.01.2024"),
    ]
    input_dir = write_tables(tmp_path / "input", checkups=rows)
    with stopped_before(marker, skip):
        checkup_daily_counts_refresh(spark, input_dir, settings)
    for _ in range(2):
        assert_rows_equal(
            checkup_daily_counts_refresh(spark, input_dir, settings).select(
                "completed", "added"
            ),
            [(2, 1)],
        )


def test_next_day_refresh_rewrites_only_affected_partitions(
    spark, tmp_path, settings, store
):
    input_dir = str(tmp_path / "input")
    table_path = store.folder.path("checkup_daily_counts")
    append_table_file(
        input_dir,
        "checkups",
        [checkup("10.01.2024", loaded_at=datetime(2024, 1, 10)), checkup("11.01.2024")],
    )
    checkup_daily_counts_refresh(spark, input_dir, settings)
    files_before = list_data_files(table_path)

    append_table_file(
        input_dir,
        "checkups",
        [checkup("10.01.2024", "ОСП 2", loaded_at=datetime(2024, 1, 23, 8))],
    )
    counts_df = checkup_daily_counts_refresh(
        spark, input_dir, replace(settings, run_date=date(2024, 1, 23))
    )
    jan_10 = date(2024, 1, 10)
    jan_11 = date(2024, 1, 11)
    expected = [
        (jan_10, "ОСП 1", 1, 0),
        (jan_10, "ОСП 2", 1, 1),
        (jan_11, "ОСП 1", 1, 0),
    ]
    assert_rows_equal(counts_df.drop("org_id"), expected)
    assert {file.parts[0] for file in list_data_files(table_path) ^ files_before} == {
        "closed_date=2024-01-10"
    }


def test_partial_backfill_preserves_other_run_date_partitions(
    spark, awkward_dir, settings, store
):
    table_path = store.folder.path("checkup_attainment_history")
    checkup_attainment_backfill(
        spark, awkward_dir, settings, first_run_date=date(2024, 1, 19)
    )
    files_before = list_data_files(table_path)
    checkup_attainment_backfill(
        spark, awkward_dir, settings, first_run_date=date(2024, 1, 22)
    )
    assert {file.parts[0] for file in list_data_files(table_path) ^ files_before} == {
        "run_date=2024-01-22"
    }
    assert (
        store.read("checkup_attainment_history").select("run_date").distinct().count()
        == 4
    )


def test_rerun_does_not_rewrite_stored_certificate_visits(
    spark, awkward_dir, settings, store
):
    certificate_worklist_changes(spark, awkward_dir, settings)
    files_before = list_data_files(store.folder.path("certificate_visits"))
    rerun_df = certificate_worklist_changes(spark, awkward_dir, settings)
    assert_matches_sql(rerun_df, awkward_dir, get_job_sql(certificate_worklist_changes))
    assert (
        files_before
        and list_data_files(store.folder.path("certificate_visits")) == files_before
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (checkup_card_upsert, "checkups"),
        (checkup_daily_counts_refresh, "checkups"),
        (booking_status_history, "bookings"),
        (certificate_worklist_changes, "certificates"),
    ],
)
def test_load_split_across_overlapping_files_matches_single_run(
    spark, tmp_path, settings, job, table
):
    rows = [
        row | {"loaded_at": datetime(2024, 1, 22, 9)}
        for row in generate_edge_case_rows(seed=3)[table]
    ]
    input_dir = str(tmp_path / "input")
    for file_rows in (rows[: len(rows) // 2], rows[len(rows) // 3 :]):
        append_table_file(input_dir, table, file_rows)
        merged_df = job(spark, input_dir, settings)
    assert_matches_sql(
        merged_df, write_tables(tmp_path / "whole", **{table: rows}), get_job_sql(job)
    )


def test_late_arriving_status_is_inserted_into_history_in_order(
    spark, tmp_path, settings
):
    bookings = [
        make_booking(
            "Ли Ян Ю",
            "2024-01-16 09:00",
            status,
            seq=day,
            loaded_at=datetime(2024, 1, day),
        )
        for day, status in ((1, NO_SHOW), (3, NO_SHOW), (2, ATTENDED))
    ]
    for input_rows in (bookings[:2], bookings):
        history_df = booking_status_history(
            spark, write_tables(tmp_path / "input", bookings=input_rows), settings
        )
    versions_df = history_df.selectExpr(
        "version", "status", "day(valid_from)", "day(valid_to)", "is_current"
    )
    assert_rows_equal(
        versions_df,
        [
            (1, NO_SHOW, 1, 2, False),
            (2, ATTENDED, 2, 3, False),
            (3, NO_SHOW, 3, None, True),
        ],
    )


def test_next_week_certificate_changes_read_only_new_files(spark, tmp_path, settings):
    input_dir = str(tmp_path / "input")
    append_table_file(input_dir, "certificates", [])
    append_table_file(
        input_dir,
        "certificates",
        [{"surname": name, "required": 1} for name in ("Ли", "Ян")],
    )
    assert_rows_equal(
        certificate_worklist_changes(spark, input_dir, settings).select("state"),
        [("new",), ("new",)],
    )

    (tmp_path / "input/certificates.parquet/load-001.parquet").unlink()
    issued_certificate = {
        "seq": 3,
        "surname": "Ли",
        "certificate_no": "7",
        "loaded_at": datetime(2024, 1, 29, 23),
    }
    append_table_file(input_dir, "certificates", [issued_certificate])
    changes_df = certificate_worklist_changes(
        spark, input_dir, replace(settings, run_date=date(2024, 1, 29))
    )
    assert_rows_equal(
        changes_df.select("surname", "state"),
        [("Ли", "resolved"), ("Ян", "still_open")],
    )


def test_staged_prescriptions_are_reused_only_for_the_same_run_date(
    spark, tmp_path, settings
):
    one_row_dir, two_row_dir = (
        write_tables(tmp_path / str(count), prescriptions=[{}] * count)
        for count in (1, 2)
    )
    assert [
        staged_prescriptions(spark, input_dir, settings).count()
        for input_dir in (one_row_dir, two_row_dir)
    ] == [1, 1]
    assert (
        staged_prescriptions(
            spark, two_row_dir, replace(settings, run_date=date(2024, 1, 23))
        ).count()
        == 2
    )
