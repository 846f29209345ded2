"""Tests for indicators on datasets small enough to verify by hand. All people are synthetic."""

from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from caretally.plans.bookings.cleaning import booking_cleaning_funnel, valid_bookings
from caretally.plans.certificates.completeness import certificate_completeness
from caretally.plans.certificates.worklists import missing_certificates
from caretally.plans.checkups import attainment
from caretally.plans.chronic_care.ambulance import (
    ambulance_call_episodes,
    ambulance_followup,
)
from caretally.plans.palliative.visits import visit_recency
from caretally.plans.prescriptions import compliance, exceptions
from caretally.plans.quality.audits import date_text_audit
from caretally.plans.reporting.dashboards import kpi_dashboard
from caretally.plans.teleconsults import closures, doctors
from caretally.sinks.store import MissingTableError
from caretally.sources.tables import MissingColumnsError
from caretally.vocabulary import (
    ATTENDED,
    CANCELLED,
    FEMALE,
    MAIN_SITE,
    MALE,
    NO_SHOW,
    PLANNED,
    YES,
)
from tests.support.comparing import assert_matches_sql, assert_rows_equal, get_job_sql
from tests.support.tables import (
    OTHER_ORG,
    build_arrow_table,
    make_booking,
    checkup,
    make_prescription,
    write_tables,
)


@pytest.fixture(scope="module")
def prescription_week(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("week"),
        bookings=[
            make_booking("Иванов Иван Иванович", "2024-01-15 09:00"),
            make_booking("Петров Пётр Петрович", "2024-01-15 09:00", CANCELLED),
            make_booking("Петров Пётр Петрович", "2024-01-15 11:00"),
            make_booking("Орлова Анна Ильинична", "2024-01-16 00:00", NO_SHOW),
            make_booking("Зуев Олег Львович", "2024-01-18 15:00", NO_SHOW),
            {"unit": "ИТОГО"},
            make_booking("Ли", "2024-01-15 09:00"),
        ],
        prescriptions=[
            make_prescription("Иванов Иван Иванович", "15.01.2024"),
            make_prescription("иванов иван иванович", "2024-01-15", "ОСП 2 Терапия"),
            make_prescription("Петров Пётр Петрович", "15.01.2024"),
            make_prescription("Орлова Анна Ильинична", "16.01.2024", "ОСП 2 Терапия"),
            make_prescription("Зуев Олег Львович", "18.01.2024", "ОСП 2 Терапия"),
            make_prescription("Иванов Иван Иванович", "18.01.2024"),
            make_prescription("Котов Юрий Ильич", "18.01.2024", "ОСП 2 Терапия"),
            make_prescription("Котов Юрий Ильич", "17.01.24"),
        ],
    )


@pytest.fixture
def thursday(settings):
    return replace(settings, run_date=date(2024, 1, 18))


def test_attended_booking_is_dropped_as_duplicate_of_earlier_cancelled_one(
    spark, prescription_week, thursday, store
):
    valid_df = valid_bookings(spark, prescription_week, thursday)
    assert_rows_equal(valid_df.select("seq", "status"), [(1, ATTENDED), (5, PLANNED)])
    assert_rows_equal(store.read("past_no_shows").select("seq"), [(4,)])
    assert_rows_equal(
        store.read("quarantine/bookings_without_name").select("seq"), [(7,)]
    )

    booking_cleaning_funnel(spark, prescription_week, thursday)
    expected_removed = [
        (2, "cancelled"),
        (3, "repeat"),
        (4, "past_no_show"),
        (6, "subtotal"),
        (7, "no_name"),
    ]
    assert_rows_equal(
        store.read("removed_bookings").select("seq", "outcome"), expected_removed
    )


def test_prescription_day_is_attributed_to_first_facility(
    spark, prescription_week, thursday, store
):
    expected = [
        ("ОСП 1", False, 1, 2, 50),
        ("ОСП 2", False, 0, 1, 0),
        ("Итого", True, 1, 3, 33),
    ]
    assert_rows_equal(
        compliance.booking_compliance(spark, prescription_week, thursday), expected
    )
    assert_rows_equal(store.read("booking_compliance"), expected)
    assert_rows_equal(
        store.read("quarantine/prescriptions_issued_on"),
        [("prescriptions", "issued_on", 8, "17.01.24")],
    )


def test_unbooked_prescriptions_excludes_patients_booked_on_any_day(
    spark, prescription_week, thursday, store
):
    assert_rows_equal(
        exceptions.unbooked_prescriptions(spark, prescription_week, thursday).select(
            "seq"
        ),
        [(7,)],
    )
    friday = replace(thursday, run_date=date(2024, 1, 19))
    assert exceptions.unbooked_prescriptions(spark, prescription_week, friday).isEmpty()
    assert store.read("unbooked_prescriptions/run_date=2024-01-18").count() == 1


def test_no_show_with_prescription_is_listed(spark, prescription_week, thursday):
    worklist_df = exceptions.no_show_prescriptions(spark, prescription_week, thursday)
    assert_rows_equal(
        worklist_df.select("booking_seq", "slot_label", "unit"),
        [(4, "2024-01-16 вне расписания", "ОСП 2")],
    )


def test_missing_column_error_names_table_and_column(spark, tmp_path):
    input_dir = write_tables(tmp_path)
    pq.write_table(
        build_arrow_table("bookings", []).drop_columns(["status"]),
        Path(input_dir) / "bookings.parquet",
    )
    with pytest.raises(MissingColumnsError, match="bookings .* status"):
        compliance.booking_compliance(spark, input_dir)


def test_both_mondays_share_a_column_and_weekly_plans_are_configurable(
    spark, tmp_path, settings, store
):
    rows = [checkup(f"{day}.01.2024") for day in (14, 15, 17, 22)] + [
        checkup("16.01.2024", "ОСП 9")
    ]
    input_dir = write_tables(
        tmp_path, checkups=[row | {"org_id": OTHER_ORG} for row in rows] + rows
    )
    settings = replace(
        settings, org_id=OTHER_ORG, weekly_plans={"ОСП 1": 8, MAIN_SITE: 8}
    )

    matrix_df = attainment.checkup_weekday_matrix(spark, input_dir, settings).select(
        "unit", "mon", "tue", "total", "plan"
    )
    assert_rows_equal(
        matrix_df,
        [
            ("ОСП 1", 2, None, 3, 8),
            ("ОСП 9", None, 1, 1, None),
            (MAIN_SITE, None, None, 0, 8),
        ],
    )
    period_df = (
        store.read("checkup_weekday_matrix")
        .select("period_start", "period_end")
        .distinct()
    )
    assert_rows_equal(period_df, [(date(2024, 1, 15), date(2024, 1, 22))])
    attainment_df = attainment.checkup_plan_attainment(
        spark, input_dir, settings
    ).select("unit", "pct")
    assert_rows_equal(
        attainment_df, [("ОСП 1", 38), ("ОСП 9", None), (MAIN_SITE, 0), ("Итого", 25)]
    )


def test_dashboard_error_names_missing_indicator_table(spark, empty_dir, settings):
    attainment.checkup_plan_attainment(spark, empty_dir, settings)
    with pytest.raises(MissingTableError, match="booking_compliance"):
        kpi_dashboard(spark, empty_dir, settings, from_stored=True)


def test_doctor_is_listed_once_per_schedule_row(spark, tmp_path):
    slots = [
        {"doctor": "А", "booked": 2},
        {"doctor": "Б", "booked": 0},
        {"doctor": "В"},
    ]
    input_dir = write_tables(
        tmp_path,
        doctor_slots=slots,
        doctor_schedule=[{"doctor": "А", "unit": "ОСП 1 [К]"}] * 2,
    )
    worklist_df = doctors.teleconsult_doctors(spark, input_dir).select(
        "doctor", "unit", "match"
    )
    assert_rows_equal(
        worklist_df,
        [("А", "ОСП 1", "both"), ("А", "ОСП 1", "both"), ("В", None, "left_only")],
    )


def test_duplicate_teleclosure_inflates_share_unless_counted_once(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        checkups=[checkup("16.01.2024", patient=name) for name in ("Зуев", "Котов")],
        teleclosures=[
            {"patient": name, "closed_at": "16.01.2024 10:00:00"}
            for name in ("Зуев О", "Зуев И", "Ли")
        ],
    )
    assert_rows_equal(
        closures.checkups_without_teleclosure(spark, input_dir).select("patient"),
        [("Котов",)],
    )
    assert closures.teleclosure_share(spark, input_dir).first().pct == 67
    assert (
        closures.teleclosure_share(spark, input_dir, count_once=True).first().pct == 50
    )


def test_working_age_bounds_are_inclusive(spark, tmp_path):
    people = [(FEMALE, age) for age in (17, 18, 55, 56)] + [
        (MALE, age) for age in (60, 61)
    ]
    base_call = {"called_at": "16.01.2024 10:00:00", "diagnosis_match": YES}
    calls = [base_call | {"sex": sex, "age": age} for sex, age in people]
    worklist_df = ambulance_followup(
        spark, write_tables(tmp_path, ambulance_calls=calls)
    )
    assert_rows_equal(worklist_df.select("age"), [(18,), (55,), (60,)])


def test_gap_of_exactly_three_days_does_not_end_episode(spark, tmp_path):
    times = [
        "08.03.2024 10:00:00",
        "8.3.2024 10:0:0",
        "11.03.2024 10:00:00",
        "14.03.2024 10:00:01",
    ]
    calls = [
        {"surname": "Зуев", "age": 50, "called_at": called_at} for called_at in times
    ]
    input_dir = write_tables(tmp_path, ambulance_calls=calls)
    assert [
        episode.calls
        for episode in sorted(ambulance_call_episodes(spark, input_dir).collect())
    ] == [2, 1]


def test_visit_with_null_birth_date_is_listed_but_not_counted(spark, tmp_path):
    base_row = {
        "surname": "Зуев",
        "birth_date": date(2000, 1, 1),
        "required": 1,
        "facility": "ОСП 1",
    }
    rows = [
        base_row | {"certificate_no": " "},
        base_row,
        base_row | {"birth_date": None},
        base_row | {"required": 0},
    ]
    input_dir = write_tables(tmp_path, certificates=rows)
    assert_rows_equal(
        missing_certificates(spark, input_dir).select("seq", "position"),
        [(2, 1), (3, 2)],
    )
    assert_rows_equal(
        certificate_completeness(spark, input_dir), [("ОСП 1", False, 1, 2, 50)]
    )
    assert (
        certificate_completeness(spark, input_dir, with_total=True)
        .where("is_total")
        .first()
        .pct
        == 50
    )


def test_worklists_can_be_written_as_csv(spark, awkward_dir, settings):
    worklist_df = visit_recency(
        spark, awkward_dir, replace(settings, worklist_format="csv")
    )
    assert_matches_sql(worklist_df, awkward_dir, get_job_sql(visit_recency))
    assert {
        file.suffix
        for file in Path(settings.output_dir).glob("visit_recency/unit=*/part-*")
    } == {".csv"}


def test_visit_recency_uses_first_listed_visit_and_matches_null_patronymics(
    spark, tmp_path, settings
):
    old_date, recent_date = (
        settings.run_date - timedelta(days=days) for days in (30, 1)
    )
    input_dir = write_tables(
        tmp_path,
        palliative_register=[{"surname": "Ли", "birth_year": 1950}],
        visits=[
            {"last_name": "Ли", "birth_year": 1950, "visit_date": str(day)}
            for day in (old_date, recent_date)
        ],
    )
    assert_rows_equal(
        visit_recency(spark, input_dir).select("last_visit", "band"),
        [(old_date, "red")],
    )


def test_audit_invalid_date_counts_match_quarantine(
    spark, awkward_dir, settings, store
):
    audit_df = date_text_audit(spark, awkward_dir, settings).select(
        "table_name", "column_name", "unreadable_rows"
    )
    assert_rows_equal(
        store.read("quarantine/unreadable_dates")
        .groupBy("table_name", "column_name")
        .count(),
        audit_df.collect(),
    )
