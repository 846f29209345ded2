"""Edge-case tests for the analytics jobs, with hand-computed expected results. All people are fictional."""

import csv
from datetime import date, datetime
from pathlib import Path

import pytest

from caretally.catalog import discover_jobs
from caretally.vocabulary import (
    ADMITTED,
    ATTENDED,
    CANCELLED,
    MAIN_SITE,
    RESCHEDULED,
    NO_DATA,
    NO_SHOW,
    NOT_STATED,
    TOTAL,
)
from tests.support.comparing import assert_rows_equal
from tests.support.tables import (
    HOME,
    OTHER_ORG,
    make_booking,
    checkup,
    make_prescription,
    write_tables,
)

NAME = "Зуев Олег Львович"
KEY = "ЗУЕВ ОЛЕГ ЛЬВОВИЧ"
UNIT = "ОСП 1"


@pytest.fixture
def run(spark, tmp_path, settings):
    """Return a function that runs a job by name with only the given rows as input."""

    def run_job(name, **tables):
        job = discover_jobs()[name]
        input_dir = write_tables(tmp_path / "input", **tables)
        return (
            job(spark, input_dir, settings)
            if "settings" in job.__annotations__
            else job(spark, input_dir)
        )

    return run_job


def january(day):
    return date(2024, 1, day)


def list_partitions(store, table):
    root = Path(store.folder.path(table))
    return {str(file.parent.relative_to(root)) for file in root.rglob("part-*")}


def make_backed_share_rows(day, backed_count, total_count, facility=UNIT):
    """Build `total_count` prescriptions on a January day and matching bookings for `backed_count` of them."""
    names = [f"{facility[-1]}Ли{n} Ян Ю" for n in range(total_count)]
    return (
        [make_prescription(name, f"{day}.01.2024", facility) for name in names],
        [
            make_booking(name, f"2024-01-{day:02} 09:00")
            for name in names[:backed_count]
        ],
    )


def combine_share_rows(*datasets):
    return dict(
        zip(
            ("prescriptions", "bookings"),
            (sum(row_lists, []) for row_lists in zip(*datasets)),
        )
    )


def make_visit(surname, **overrides):
    return {
        "surname": surname,
        "birth_date": january(1),
        "required": 1,
        "facility": UNIT,
        **overrides,
    }


def test_points_change_at_thresholds_and_pct_change_requires_previous_week(run):
    ratios = [(39, 100), (2, 5), (59, 100), (3, 5), (7, 10), (71, 100)]
    datasets = [
        make_backed_share_rows(16, *ratio, f"ОСП {n}") for n, ratio in enumerate(ratios)
    ]
    points_df = run(
        "booking_compliance_points",
        **combine_share_rows(
            *datasets,
            make_backed_share_rows(14, 1, 2),
            make_backed_share_rows(7, 1, 1, "ОСП 2"),
        ),
    )
    latest_week_df = points_df.where(
        "week_start = '2024-01-15' AND NOT is_total"
    ).select("pct", "points", "pct_change")
    assert_rows_equal(
        latest_week_df,
        [
            (39, 0, None),
            (40, 1, -10),
            (59, 1, None),
            (60, 3, None),
            (70, 3, None),
            (71, 5, None),
        ],
    )


def test_shortfall_is_minimum_count_that_rounds_up_to_next_threshold(run):
    datasets = (
        make_backed_share_rows(16, 0, 38),
        make_backed_share_rows(16, 7, 10, "ОСП 2"),
        make_backed_share_rows(16, 3, 4, "ОСП 3"),
    )
    shortfall_df = run(
        "booking_compliance_shortfall",
        **combine_share_rows(*datasets, make_backed_share_rows(14, 5, 5)),
    ).where("NOT is_total")
    assert_rows_equal(
        shortfall_df.select("pct", "next_points", "days_needed"),
        [(0, 1, 16), (70, 5, 1), (75, None, None)],
    )


def test_lenient_name_matching_tolerates_whitespace_and_homoglyphs_but_not_typos(run):
    raw_names = ["Ёж Ян Ю", "Coм  Ян Ю", "Лиx Ян Ю", "Ким Ян Ю"]
    bookings = [
        make_booking(f"{surname} Ян Ю", "2024-01-16 09:00")
        for surname in ("Еж", "Сом", "Ли", "Ким")
    ]
    prescriptions = [make_prescription(name, "16.01.2024") for name in raw_names]
    comparison_df = run(
        "booking_compliance_lenient_names",
        prescriptions=prescriptions,
        bookings=bookings,
    )
    assert_rows_equal(comparison_df.where("is_total"), [(TOTAL, True, 25, 75, 50)])


def test_cube_distinguishes_null_category_from_subtotal(run):
    prescriptions = [
        make_prescription(NAME, "14.01.2024", category="81"),
        make_prescription(NAME, "15.01.2024"),
    ]
    cube_df = run(
        "booking_compliance_cube",
        prescriptions=prescriptions,
        bookings=[make_booking(NAME, "2024-01-15 09:00")],
    )
    expected = [
        (5, None, None, None, 1, 1, 100),
        (5, None, "81", None, 0, 1, 0),
        (7, None, None, None, 1, 2, 50),
    ]
    expected += [
        (6, None, None, january(8), 0, 1, 0),
        (6, None, None, january(15), 1, 1, 100),
    ]
    assert_rows_equal(cube_df.where("level >= 5"), expected)


def test_preliminary_metric_deduplicates_among_rows_loaded_before_midnight(run):
    on_time = {"loaded_at": datetime(2024, 1, 16, 23, 59, 59)}
    late = {"loaded_at": datetime(2024, 1, 17)}
    restated_df = run(
        "booking_compliance_restatement",
        prescriptions=[
            make_prescription(NAME, "16.01.2024", None, **on_time),
            make_prescription(NAME, "15.01.2024", **late),
        ],
        bookings=[
            make_booking(NAME, "2024-01-16 08:00", CANCELLED, **late),
            make_booking(NAME, "2024-01-16 09:00", **on_time),
        ],
    )
    assert_rows_equal(
        restated_df,
        [(january(16), 1, 1, 100, 1, 0, 0), (january(15), 0, 0, None, 1, 0, 0)],
    )


def test_assigns_reason_to_each_unbacked_day_including_hidden_attendance(run, store):
    statuses = [
        (10, CANCELLED),
        (10, ATTENDED),
        (11, NO_SHOW),
        (12, CANCELLED),
        (13, RESCHEDULED),
        (14, None),
    ]
    statuses.append((15, ATTENDED))
    prescriptions = [
        make_prescription(NAME, f"{day}.01.2024")
        for day in (10, 11, 12, 13, 14, 15, 16, 22)
    ]
    reasons_df = run(
        "unbacked_prescription_reasons",
        prescriptions=[*prescriptions, make_prescription("Ли", "16.01.2024", None)],
        bookings=[
            make_booking(NAME, f"2024-01-{day} 09:00", status)
            for day, status in statuses
        ],
    )
    expected = [
        (1, 1, "hidden_attendance"),
        (2, 3, "no_show"),
        (3, 4, "cancelled"),
        (4, 5, "moved"),
    ]
    expected += [(5, 6, "no_status"), (7, None, "other_day"), (9, None, "never_booked")]
    assert_rows_equal(reasons_df.select("seq", "booking_seq", "reason"), expected)
    assert list_partitions(store, "unbacked_prescription_reasons") == {
        f"unit={UNIT}",
        f"unit={NOT_STATED}",
    }


def test_nearest_booking_is_within_three_days_and_ties_prefer_earlier_date(run):
    bookings = [make_booking(NAME, f"2024-01-{day} 09:00") for day in (14, 10)] + [
        make_booking(NAME, "2024-01-18", CANCELLED)
    ]
    prescriptions = [
        make_prescription(NAME, f"{day}.01.2024") for day in (12, 13, 7, 17, 18, 10)
    ]
    nearest_df = run(
        "nearest_booking_for_prescription",
        prescriptions=prescriptions,
        bookings=bookings,
    )
    expected = [(1, 2, -2), (2, 1, 1), (3, 2, 3), (4, 1, -3), (5, None, None)]
    assert_rows_equal(nearest_df.select("seq", "booking_seq", "offset_days"), expected)


def test_flags_cross_facility_repeat_prescriptions_within_seven_days(run):
    rows = [(1, "A"), (1, "B"), (1, "B"), (5, "B"), (8, "B"), (9, "B"), (17, "A")]
    common_fields = {"insurance_no": "1", "drug": "d"}
    prescriptions = [
        make_prescription(NAME, f"{day}.01.2024", facility, **common_fields)
        for day, facility in rows
    ]
    repeats_df = run("early_repeat_prescriptions", prescriptions=prescriptions)
    assert_rows_equal(
        repeats_df.select("seq", "previous_seq", "gap_days"),
        [(2, 1, 0), (4, 1, 4), (5, 1, 7)],
    )


def test_fuzzy_matches_same_day_names_within_edit_distance_two(run):
    spellings = [
        "Зуев Олег Львовна",
        "Зуев  Олег Львович",
        "Зуева Оле Львови",
        "Ли Ян Ю",
    ]
    prescriptions = [make_prescription(name, "16.01.2024") for name in spellings] + [
        make_prescription(spellings[1], "17.01.2024")
    ]
    bookings = [
        make_booking(name, "2024-01-16 09:00", CANCELLED)
        for name in (NAME, "Ли Ян Ю", "Ли Ян Я")
    ]
    matches_df = run(
        "misspelt_booking_matches", prescriptions=prescriptions, bookings=bookings
    )
    assert_rows_equal(
        matches_df.select("prescription_seq", "booking_seq", "distance"),
        [(1, 1, 2), (2, 1, 1)],
    )


def test_only_attendance_breaks_no_show_streak(run):
    statuses = [
        NO_SHOW,
        CANCELLED,
        NO_SHOW,
        ATTENDED,
        NO_SHOW,
        ATTENDED,
        NO_SHOW,
        NO_SHOW,
        NO_SHOW,
    ]
    bookings = [
        make_booking(NAME, f"2024-01-{day} 09:00", status)
        for day, status in enumerate(statuses, 14)
    ]
    expected = [
        (KEY, january(14), january(16), 2, False),
        (KEY, january(20), january(21), 2, True),
    ]
    assert_rows_equal(run("no_show_streaks", bookings=bookings), expected)


def test_weekdays_are_dense_ranked_and_first_minute_of_day_is_unscheduled(run):
    slots = [
        ("2024-01-14 00:00:59", NO_SHOW),
        ("2024-01-21 00:01", ATTENDED),
        ("2024-01-16 09:00", CANCELLED),
    ]
    profile_df = run(
        "booking_weekday_profile",
        bookings=[make_booking(NAME, *slot) for slot in [*slots, ("2024-01-22",)]],
    )
    assert_rows_equal(
        profile_df, [("1", "Вторник", 1, 1, 0, 0), ("1", "Воскресенье", 2, 2, 1, 1)]
    )


def test_facility_summary_is_labelled_with_covered_date_range(run, store):
    prescriptions = [
        make_prescription(NAME, day)
        for day in ("11.12.2023", "21.01.2024", "22.01.2024")
    ]
    assert (
        len(run("booking_compliance_by_facility", prescriptions=prescriptions).columns)
        == 4
    )
    stored_df = store.read("booking_compliance_by_facility").select(
        "denominator", "period_start", "period_end"
    )
    assert_rows_equal(stored_df, [(2, date(2023, 12, 11), january(21))])


def test_period_report_counts_only_completed_days_in_period(run, store):
    tables = combine_share_rows(
        make_backed_share_rows(14, 1, 1),
        make_backed_share_rows(15, 23, 39),
        make_backed_share_rows(21, 0, 1),
        make_backed_share_rows(22, 1, 1),
    )
    certificates = [
        make_visit("Ли", facility="ЦАОП", diagnosed_at="03.01.2024 09:00:00")
    ]
    report_df = run("period_kpi_report", **tables, certificates=certificates).drop(
        "period_start", "period_end"
    )
    expected = [
        ("facility", UNIT, UNIT, 23, 40, None, "58", None),
        ("unit", UNIT, None, 23, 40, "0", "57", NO_DATA),
        ("unit", "ЦАОП", None, 0, 0, NO_DATA, NO_DATA, "0"),
        ("total", TOTAL, None, 23, 40, "0", "57", NO_DATA),
    ]
    assert_rows_equal(report_df.where("denominator > 0 OR unit = 'ЦАОП'"), expected)
    expected_periods = {
        "booking_compliance": (15, 21),
        "checkup_plan_attainment": (15, 22),
        "certificate_completeness": (3, 3),
    }
    for name, period in expected_periods.items():
        assert store.read(f"period_report/2024-01-22/{HOME}/{name}").first()[
            -2:
        ] == tuple(map(january, period))


def test_reports_visit_gaps_of_at_least_thirty_days(run):
    visit_dates = {
        "Ли": ["2023-10-01", "2023-10-31", "2023-11-29", "2023-12-23", "2024-01-23"],
        "Ян": ["2023-12-24"],
    }
    visits = [
        {"last_name": name, "visit_date": day}
        for name, days in visit_dates.items()
        for day in days
    ]
    gaps_df = run(
        "palliative_visit_gaps",
        palliative_register=[{"surname": name} for name in [*visit_dates] * 2],
        visits=visits,
    )
    expected = [
        (1, date(2023, 10, 1), date(2023, 10, 31), 30),
        (1, date(2023, 12, 23), None, 30),
    ]
    assert_rows_equal(gaps_df.drop("unit"), expected)


def test_coverage_looks_back_twenty_nine_days_and_excludes_future_visits(run):
    visit_dates = {
        "А": "2023-12-23",
        "Б": "2023-12-24",
        "В": "2024-01-22",
        "Г": "2024-01-23",
        "Д": None,
    }
    register = [
        {"surname": name, "facility": facility}
        for facility in (UNIT, "ОСП 2")
        for name in visit_dates
    ]
    visits = [
        {"last_name": name, "visit_date": day} for name, day in visit_dates.items()
    ]
    coverage_df = run(
        "palliative_coverage", palliative_register=register, visits=visits
    )
    assert_rows_equal(
        coverage_df, [(HOME, UNIT, False, 2, 5, 40), (HOME, TOTAL, True, 2, 5, 40)]
    )


def test_last_visit_date_comparison_is_null_safe(run):
    reported_times = {
        "А": "10.01.2024 09:00:00",
        "Б": "10.01.2024 09:00:00",
        "В": "н/д",
        "Г": None,
    }
    register = [
        {"surname": name, "reported_visit_at": time}
        for name, time in reported_times.items()
    ]
    visits = [
        {"last_name": name, "visit_date": f"2024-01-{day}"}
        for name, day in zip("АББВ", (10, 10, 12, 10))
    ]
    mismatches_df = run(
        "last_visit_disagreements", palliative_register=register, visits=visits
    ).drop("org_id", "unit")
    assert_rows_equal(
        mismatches_df,
        [
            (2, january(10), january(10), january(12)),
            (3, None, january(10), january(10)),
        ],
    )


def test_card_gets_first_matching_action_and_is_not_overdue_at_exactly_two_years(
    run, store
):
    card = {"record_no": "1", "diagnosis": "I11", "opened_on": date(2020, 1, 1)}
    cards = [
        card | {"removed_on": january(1)},
        card | {"exam_dates": "н/д, 22.01.2022"},
        card | {"died_on": january(1)},
        card,
        card | {"diagnosis": None, "exam_dates": "21.01.2022, 23.01.2024"},
        card | {"diagnosis": None, "opened_on": date(2022, 1, 22)},
        {"org_id": OTHER_ORG},
    ]
    actions_df = run("care_cards_needing_action", care_cards=cards).select(
        "seq", "last_exam", "action"
    )
    expected_recalls = [(5, date(2022, 1, 21), "recall"), (7, None, "recall")]
    assert_rows_equal(
        actions_df, [(3, None, "close"), (4, None, "duplicate"), *expected_recalls]
    )
    assert list_partitions(store, "care_cards_needing_action") == {
        f"org_id={HOME}",
        f"org_id={OTHER_ORG}",
    }


def test_same_day_exam_precedes_call_and_follow_up_window_includes_day_seven(run):
    cards = [
        {"patient_short": "Ли А.Б.", "exam_dates": dates}
        for dates in ("02.01.2024, н/д", "2024-01-10")
    ]
    callers = [("Ли", 2), ("Ли", 3), ("Ян", 3)]
    calls = [
        {"surname": name, "called_at": f"{day}.01.2024 23:00:00"}
        for name, day in callers
    ]
    call_exams_df = run(
        "exams_around_ambulance_calls", ambulance_calls=calls, care_cards=cards
    ).drop("call_date")
    exam_dates = january(2), january(10)
    assert_rows_equal(
        call_exams_df,
        [
            (1, 2, *exam_dates, False),
            (2, 2, *exam_dates, True),
            (3, 0, None, None, False),
        ],
    )


def test_card_with_multiple_calls_counts_once_and_last_diagnosis_group_ends_at_k93(run):
    cards = [
        {"patient_short": "Ли А.", "diagnosis": code}
        for code in ("K93.1", "K94", "k20", "K9")
    ]
    calls = [
        {"surname": "Ли", "diagnosis_match": "Да"},
        {"surname": "Ли"},
        {"surname": "Ян", "outcome": ADMITTED},
    ]
    usage_df = run(
        "ambulance_use_by_diagnosis_group",
        care_cards=[*cards, {"diagnosis": "K00"}],
        ambulance_calls=calls,
    )
    assert_rows_equal(usage_df, [(HOME, "K", 2, 1, 1, 0)])


def test_flags_anomalies_at_three_standard_deviations_including_zero_volume_days(run):
    mondays = [
        "11.12.2023",
        "18.12.2023",
        "25.12.2023",
        "01.01.2024",
        "08.01.2024",
        "22.01.2024",
    ]
    days = mondays * 9 + ["16.01.2024"] * 3 + ["17.01.2024"] * 2 + ["23.01.2024"] * 5
    anomalies_df = run(
        "checkup_volume_anomalies", checkups=list(map(checkup, days))
    ).drop("org_id", "facility")
    assert_rows_equal(
        anomalies_df, [(january(15), 0, 9.0, -3.0), (january(16), 3, 0.0, 3.0)]
    )


def test_rolling_sum_skips_zero_volume_days_and_week_to_date_resets_on_monday(run):
    checkups = [checkup(f"{day}.01.2024") for day in (2, 13, 14, 14, 15)]
    rolling_df = run("checkups_rolling_three_days", checkups=checkups).select(
        "completed", "rolling_sum", "week_to_date"
    )
    assert_rows_equal(rolling_df, [(1, None, 1), (1, None, 1), (2, 4, 3), (1, 4, 1)])


def make_closures(*patients, day="16.01.2024", **overrides):
    return [
        {"patient": patient, "closed_at": f"{day} 10:00:00", **overrides}
        for patient in patients
    ]


def test_duplicate_join_keys_fan_out_in_match_counts_but_not_in_reconciliation(run):
    tables = {
        "checkups": [
            checkup("16.01.2024", patient=name) for name in ("Ли", "Ли", None, "Ян Ю")
        ],
        "teleclosures": make_closures("Ли А", "Ли Б", "Ли", None, "Ян Ю")
        + make_closures("Ким", org_id=OTHER_ORG),
    }
    expected_reconciliation = [
        ("Ли", 2, 3, "both"),
        (None, 1, 1, "both"),
        ("Ян Ю", 1, 0, "left_only"),
        ("Ян", 0, 1, "right_only"),
    ]
    assert_rows_equal(
        run("teleclosure_reconciliation", **tables).drop("closed_date"),
        expected_reconciliation,
    )
    expected_counts = [
        (UNIT, "both", 7, 8),
        (UNIT, "left_only", 1, 8),
        (UNIT, "right_only", 0, 8),
    ]
    expected_counts += [
        (NOT_STATED, "both", 0, 1),
        (NOT_STATED, "left_only", 0, 1),
        (NOT_STATED, "right_only", 1, 1),
    ]
    assert_rows_equal(run("teleclosure_match_counts", **tables), expected_counts)


def test_regional_teleclosure_matches_one_checkup_and_missing_kpis_show_no_data(
    run, store
):
    tables = {
        "checkups": [
            checkup("16.01.2024", patient=name) for name in ("ли Я", "Ли", "", None)
        ],
        "teleclosures": make_closures("ЛИ А", "", None)
        + make_closures("Ли", day="17.01.2024"),
        "certificates": [make_visit("Ли", org_id=OTHER_ORG, certificate_no="")],
        "palliative_register": [{"surname": "Ли"}],
    }
    assert_rows_equal(
        run("regional_teleclosure_share", **tables), [(HOME, january(15), 1, 4, 25)]
    )
    expected = [(HOME, "25", NO_DATA, "0", 2), (OTHER_ORG, NO_DATA, "100", NO_DATA, 1)]
    assert_rows_equal(run("regional_kpi_dashboard", **tables), expected)
    assert store.has("regional_kpi_dashboard")


def test_assigns_doctor_to_most_frequent_unit_and_breaks_ties_by_name(run):
    assignments = [
        ("А", "ОСП 2 [1]"),
        ("А", "ОСП 2"),
        ("А", UNIT),
        ("Б", "ОСП 3"),
        ("Б", "ОСП 2"),
        (None, UNIT),
    ]
    slot_counts = [("А", 2, 3), ("А", 2, None), ("Б", 0, 2), (None, 0, 1)]
    load_df = run(
        "teleconsult_load_by_unit",
        doctor_schedule=[dict(zip(("doctor", "unit"), row)) for row in assignments],
        doctor_slots=[
            dict(zip(("doctor", "offered", "booked"), row)) for row in slot_counts
        ],
    )
    assert_rows_equal(
        load_df, [(HOME, "ОСП 2", 2, 4, 5, 125), (HOME, NOT_STATED, 0, 0, 1, None)]
    )


def test_tied_units_share_rank_and_organisations_are_ranked_separately(run, store):
    visits = [
        make_visit("Ли", facility=f"ОСП {n}", certificate_no=number)
        for n, number in enumerate([" ", "7", None], 1)
    ]
    ranking_df = run(
        "regional_certificate_ranking",
        certificates=[*visits, make_visit(None), make_visit("Ли", org_id=OTHER_ORG)],
    )
    expected = [
        (UNIT, 100, 1),
        ("ОСП 2", 100, 1),
        ("ОСП 3", 0, 3),
        (TOTAL, 67, 1),
        (UNIT, 0, 1),
        (TOTAL, 0, 2),
    ]
    assert_rows_equal(ranking_df.select("unit", "pct", "place"), expected)
    assert list_partitions(store, "regional_certificate_ranking") == {
        f"org_id={HOME}",
        f"org_id={OTHER_ORG}",
    }


def test_issue_delay_is_measured_in_calendar_days_from_first_load(run):
    def make_certified_visit(surname, *datetime_parts):
        return make_visit(
            surname, certificate_no="7", loaded_at=datetime(2024, 1, *datetime_parts)
        )

    visits = [make_visit(name, loaded_at=datetime(2024, 1, 10, 23)) for name in "АБВГ"]
    visits += [
        make_certified_visit("А", 10, 23, 59),
        make_certified_visit("Б", 11),
        make_certified_visit("В", 14),
    ]
    assert_rows_equal(
        run("certificate_issue_delays", certificates=visits),
        [(HOME, UNIT, 1, 2, 1, 2.5, 4)],
    )


def test_published_worklists_are_sorted_and_stale_unit_partitions_are_removed(
    run, store
):
    run(
        "publish_certificate_worklists",
        certificates=[make_visit("Ян", facility="ОСП 2")],
    )
    visits = [
        make_visit('А,"'),
        make_visit("", doctor="Я"),
        make_visit(None, doctor="Б"),
        make_visit("Г", certificate_no=""),
    ]
    published_df = run(
        "publish_certificate_worklists",
        certificates=[*visits, make_visit("Д", org_id=None)],
    )
    assert_rows_equal(
        published_df.select("position", "seq", "surname"),
        [(1, 3, None), (2, 2, ""), (3, 1, 'А,"')],
    )
    assert list_partitions(store, "certificate_worklists") == {
        f"org_id={HOME}/unit={UNIT}"
    }


def test_unit_pack_uses_display_headers_and_rerun_drops_empty_worklists(
    spark, tmp_path, settings, store, run
):
    pack_path = f"unit_packs/{HOME}/2024-01-22"
    run(
        "publish_unit_packs",
        certificates=[make_visit("Ли", doctor="")],
        checkups=[checkup("16.01.2024")],
    )
    expected_partitions = {
        f"unit={UNIT}/worklist={name}"
        for name in ("missing_certificates", "checkups_without_teleclosure")
    }
    assert list_partitions(store, pack_path) == expected_partitions
    (file,) = Path(store.folder.path(pack_path)).glob(
        "*/worklist=missing_certificates/part-*"
    )
    assert (
        file.read_text("utf-8")
        == f'Фамилия,Дата рождения,Дата ТАП,Врач,Отделение\nЛи,2024-01-01,,"",{UNIT}\n'
    )

    headers = {"missing_certificates": {"doctor": "Dr.", "surname": 'Name, "last"'}}
    input_dir = write_tables(tmp_path / "later", certificates=[make_visit("Ян")])
    published_df = discover_jobs()["publish_unit_packs"](
        spark, input_dir, settings, headers
    )
    assert_rows_equal(
        published_df.select("unit", "position", "surname"), [(UNIT, 1, "Ян")]
    )
    (file,) = Path(store.folder.path(pack_path)).rglob("part-*")
    assert list(csv.reader(file.read_text("utf-8").splitlines())) == [
        ["Dr.", 'Name, "last"'],
        ["", "Ян"],
    ]


def test_unit_summary_totals_five_worklists_and_ranking_keeps_top_ten_doctors(run):
    tables = {
        "prescriptions": [
            make_prescription(NAME, day, doctor="Я")
            for day in ("16.01.2024", "22.01.2024")
        ],
        "bookings": [make_booking(NAME, "2024-01-16 09:00", NO_SHOW)],
        "checkups": [checkup("16.01.2024", doctor="Я"), checkup("16.01.2024")],
        "certificates": [make_visit("Ли", doctor=doctor) for doctor in "АБВГДЕЖЗИКЛ"],
        "palliative_register": [
            {"surname": name, "facility": UNIT} for name in ("Ли", "Ян")
        ],
        "visits": [
            {"last_name": "Ли", "visit_date": "2023-12-23"},
            {"last_name": "Ян", "visit_date": "2023-12-24"},
        ],
    }
    assert_rows_equal(
        run("unit_worklist_summary", **tables), [(UNIT, 1, 1, 2, 11, 1, 16)]
    )
    expected = [
        ("Я", 1, 1, 1, 0, 2),
        *((doctor, n, 0, 0, 1, 1) for n, doctor in enumerate("АБВГДЕЖЗИ", 2)),
    ]
    assert_rows_equal(run("doctor_exception_ranking", **tables).drop("unit"), expected)


def test_name_variants_cluster_transitively_by_single_edits_and_most_frequent_is_canonical(
    run, store
):
    slots, schedule = (
        [{"doctor": name} for name in names]
        for names in (["Зуев", "ЗУЕВ", "Зуева"], ["Зуевал", "Зуб"])
    )
    variants_df = run(
        "doctor_name_variants", doctor_slots=slots, doctor_schedule=schedule + slots[2:]
    )
    expected = [
        (name, 1 + (name == "Зуева"), "Зуева", 4)
        for name in ("Зуев", "ЗУЕВ", "Зуева", "Зуевал")
    ]
    assert_rows_equal(variants_df, [*expected, ("Зуб", 1, "Зуб", 1)])
    assert store.has("doctor_name_variants")


def test_patient_names_cluster_transitively_by_non_empty_insurance_numbers(run, store):
    edges = [
        ("в", "1-2"),
        ("Б", "1 2"),
        ("б", "3"),
        ("А", "3"),
        ("А", "-"),
        ("Г", "-"),
        (None, "3"),
    ]
    prescriptions = [
        {"patient": name, "insurance_no": number} for name, number in edges
    ]
    expected = [*((name, "А", 3, 2) for name in "АБВ"), ("Г", "Г", 1, 0)]
    assert_rows_equal(
        run("patient_identity_clusters", prescriptions=prescriptions), expected
    )
    assert store.has("patient_identity_clusters")


def test_timeline_orders_same_day_events_by_source_then_seq(run):
    timeline_df = run(
        "patient_timeline",
        visits=[
            {
                "last_name": "Зуев Олег",
                "middle_name": "Львович",
                "visit_date": "2024-01-10",
            }
        ],
        teleclosures=make_closures(NAME),
        prescriptions=[
            make_prescription(NAME, day) for day in ("16.01.2024", "2024-01-16", "н/д")
        ],
        bookings=[
            make_booking(NAME, "2024-01-16 23:00"),
            make_booking(NAME, "2024-01-01", unit="ИТОГО"),
        ],
    )
    expected = [
        ("visits", 1, 1, None),
        ("bookings", 1, 2, 6),
        ("prescriptions", 1, 3, 0),
        ("prescriptions", 2, 4, 0),
    ]
    assert_rows_equal(
        timeline_df.select("source", "seq", "position", "gap_days"),
        [*expected, ("teleclosures", 1, 5, 0)],
    )


def test_unit_mapping_rules_disagree_on_numero_sign_and_null_name(run):
    rows = [{"facility": name} for name in ("ОСП 12", "ОСП №3", None)]
    directory_df = run(
        "facility_unit_directory", checkups=rows, certificates=rows[:1] * 2
    )
    expected = [
        ("ОСП №3", MAIN_SITE, "ОСП №3", False, 1, 1),
        (None, MAIN_SITE, NOT_STATED, False, 1, 1),
    ]
    assert_rows_equal(directory_df, [("ОСП 12", UNIT, UNIT, True, 3, 2), *expected])


def test_legacy_rule_order_takes_precedence_over_match_position(run):
    units_df = run(
        "legacy_facility_units",
        checkups=[{"facility": name} for name in ("ЗГП, Лудовская РБ", "згп", None)],
    )
    assert_rows_equal(
        units_df.select("unit", "renamed"),
        [("ОСП 7", True), ("згп", False), (None, False)],
    )


def test_audit_flags_rows_at_least_two_days_late_and_duplicates_across_loads(run):
    rows = make_closures("Ли", day="20.01.2024") + make_closures("Ли", day="21.01.2024")
    rows += make_closures("Ли", day="21.01.2024", loaded_at=datetime(2024, 1, 20)) + [
        {"loaded_at": datetime(2024, 1, 1)}
    ]
    audit_df = run("repeated_and_late_row_audit", teleclosures=rows).drop("table_name")
    assert_rows_equal(
        audit_df,
        [
            (january(22), 2, 0, 1, 2),
            (january(20), 1, 1, 0, -1),
            (january(1), 1, 0, 0, None),
        ],
    )


def test_profile_treats_empty_strings_as_non_null_and_includes_empty_tables(run):
    profile_df = run(
        "source_column_profile",
        doctor_schedule=[{"unit": unit} for unit in ("", "", "а", "А", None)],
    )
    expected = [
        ("doctor_schedule", "unit", 5, 1, 3, 2),
        ("bookings", "unit", 0, 0, 0, 0),
    ]
    assert_rows_equal(profile_df.where("column_name = 'unit'"), expected)


def test_frequent_name_threshold_is_two_per_thousand(run):
    surnames = ["Ли"] * 4 + [f"Ян{n}" for n in range(1996)] + [None] * 50
    frequent_keys_df = run(
        "approx_frequent_name_keys",
        ambulance_calls=[{"surname": name} for name in surnames],
    )
    assert_rows_equal(frequent_keys_df, [("ambulance_calls", "Ли", 4, 2000)])
