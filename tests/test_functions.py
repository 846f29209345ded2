"""Tests for column expressions on hand-picked values. All names are synthetic."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from caretally.functions import dates, names, predicates, rates, units
from caretally.operators.frames import literal_table
from caretally.settings import Settings
from tests.support.tables import MALFORMED_TIMESTAMPS


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, configure):
    """Return a helper that asserts a function's output for each input, with Spark's ANSI mode on and off."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_outputs(function, expected, data_type="string"):
        inputs = [key if isinstance(key, tuple) else (key,) for key in expected]
        df = literal_table(
            spark, inputs, ", ".join(f"c{n} {data_type}" for n in range(len(inputs[0])))
        )
        results = [value for (value,) in df.select(function(*df.columns)).collect()]
        assert dict(zip(expected, results)) == expected

    return assert_outputs


def test_timestamp_parsing_requires_all_fields_but_not_zero_padding(check):
    valid_cases = {
        "31.01.2024 09:00:00": datetime(2024, 1, 31, 9),
        "1.2.2024 3:4:5": datetime(2024, 2, 1, 3, 4, 5),
        "29.02.2024 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    }
    invalid_cases = dict.fromkeys(
        [
            *MALFORMED_TIMESTAMPS,
            None,
            "31.01.2024",
            "31.01.2024 09:00",
            "01.01.0000 00:00:00",
        ]
    )
    check(dates.text_time, valid_cases | invalid_cases)
    check(
        dates.text_date,
        {text: timestamp.date() for text, timestamp in valid_cases.items()}
        | invalid_cases,
    )


def test_timestamp_in_dst_gap_is_not_shifted(check):
    check(dates.text_time, {"10.03.2024 02:30:00": datetime(2024, 3, 10, 2, 30)})
    check(
        dates.slot_label,
        {datetime(2024, 3, 10, 2, 30): "2024-03-10 02:30"},
        "timestamp_ntz",
    )
    check(
        dates.seconds_between,
        {(datetime(2024, 3, 10, 1), datetime(2024, 3, 10, 4)): 3 * 3600},
        "timestamp_ntz",
    )


def test_lenient_date_parsing_is_never_month_first(check):
    valid_cases = {
        "01.02.2024": datetime(2024, 2, 1),
        "1.2.2024 9:5": datetime(2024, 2, 1, 9, 5),
        "01.02.2024 09:05:07": datetime(2024, 2, 1, 9, 5, 7),
        "2024-2-1": datetime(2024, 2, 1),
    }
    invalid_cases = dict.fromkeys(
        [
            *MALFORMED_TIMESTAMPS,
            "01.13.2024",
            "2024-02-30",
            "2024-02",
            "01.02.2024 9",
            "45306",
        ]
    )
    check(dates.loose_time, valid_cases | invalid_cases)
    check(
        dates.loose_date, dict.fromkeys(valid_cases, date(2024, 2, 1)) | invalid_cases
    )


def test_excel_serials_round_to_nearest_second_and_reject_1900_leap_day(check):
    expected = {
        45306.4652777778: datetime(2024, 1, 15, 11, 10),
        45306.9999999: datetime(2024, 1, 16),
        59.0: datetime(1900, 2, 28),
        60.0: None,
        61.0: datetime(1900, 3, 1),
        2958465.0: datetime(9999, 12, 31),
    }
    check(
        dates.serial_time,
        expected | dict.fromkeys([0.5, -1.0, 1e300, float("inf"), None]),
        "double",
    )


def test_period_start_on_monday_is_previous_monday(check):
    expected = {date(2024, 1, 15): date(2024, 1, 8)} | {
        date(2024, 1, day): date(2024, 1, 15) for day in range(16, 23)
    }
    check(dates.period_start, expected, "date")
    assert {day: Settings(run_date=day).period_start for day in expected} == expected


def test_midnight_slots_are_labelled_unscheduled(check):
    expected = {
        datetime(2024, 1, 16, 0, 0, 59): "2024-01-16 вне расписания",
        datetime(2024, 1, 16, 10, 0, 0): "2024-01-16 10:00",
        None: None,
    }
    check(dates.slot_label, expected, "timestamp_ntz")


def test_recency_bands_start_at_twenty_and_thirty_days(check):
    today = date(2024, 1, 22)
    bands = {-1: "none", 19: "none", 20: "yellow", 29: "yellow", 30: "red"}
    expected = {today - timedelta(days=days): band for days, band in bands.items()} | {
        None: "none"
    }
    check(lambda day: dates.recency_band(day, today), expected, "date")


def test_booking_name_extracts_second_to_fourth_tokens(check):
    expected = {
        "1 а, б в,, x": "А, Б В",
        "1  a b c": " A B",
        "1 a b ": "A B ",
        "1 a b": None,
        "": None,
        None: None,
    }
    check(names.booking_name, expected)
    check(
        names.lacks_booking_name,
        {text: name is None for text, name in expected.items()},
    )
    check(
        names.booking_birth_year,
        {"1 a b c, 1950": 1950, "1 a b c": None, "1 a b c, 19500": None, None: None},
    )


def test_splitting_preserves_text_without_separator(check):
    check(names.surname, {"Зуев Олег": "Зуев", "Зуев": "Зуев", " Зуев": "", None: None})
    check(
        units.without_suffix,
        {"ОСП 1 [А] [Б]": "ОСП 1", "ОСП 1[А]": "ОСП 1[А]", None: None},
    )


def test_name_normalization_unifies_spelling_variants(check):
    decomposed = "Е\N{COMBINING DIAERESIS}лкин Андреи\N{COMBINING BREVE}"
    mixed_script = (
        "Елкин\N{NO-BREAK SPACE}\N{LATIN CAPITAL LETTER A}нд\N{LATIN SMALL LETTER P}ей"
    )
    spellings = [" ёлкин  Андрей ", mixed_script, decomposed]
    check(names.folded, dict.fromkeys(spellings, "ЕЛКИН АНДРЕЙ"))


def test_contains_any_is_case_insensitive_across_alphabets(check):
    expected = {
        "ПОДЫТОГ": True,
        "за день: ИтОг": True,
        "a.c": True,
        "abc": False,
        None: False,
    }
    check(lambda text: names.contains_any(text, ["тог", "A.C"]), expected)


def test_prefix_and_rule_based_unit_mappings_differ_as_expected(check):
    main_site = "Ленинградская 9"
    check(
        units.prefix_unit,
        {
            "ОСП 12 А": "ОСП 1",
            "А ОСП 3": main_site,
            "ОСП №3": main_site,
            "А\nОСП 3": main_site,
            None: main_site,
        },
    )
    expected = {
        "А ОСП №3": "ОСП №3",
        "ЦАОП\nОСП 2": "ОСП 2",
        "А ЦАОП": "ЦАОП",
        "осп 2": "осп 2",
        None: "Не указано",
    }
    check(units.rule_unit, expected)


def test_rule_order_takes_precedence_over_match_position(check):
    expected = {"ЗГП, бывшая Лудовская РБ": "ОСП 7", "згп": None}
    check(
        lambda facility: units.first_matching_unit(facility, units.LEGACY_RULES),
        expected,
    )


def test_percentages_round_half_to_even_with_per_indicator_operation_order(check):
    check(
        rates.percent,
        {
            (1, 8): 12,
            (3, 8): 38,
            (23, 40): 57,
            (3, 2): 150,
            (1, 0): None,
            (1, None): None,
        },
        "long",
    )
    check(rates.percent_scaled_first, {(23, 40): 58, (1, 0): None}, "long")
    fractions = [
        (numerator, denominator)
        for denominator in (8, 40, 200)
        for numerator in range(denominator + 1)
    ]
    check(
        rates.percent_not_missing,
        {(n, d): round(100 * (1 - (d - n) / d)) for n, d in fractions},
        "long",
    )


def test_points_follow_the_official_scale(check):
    check(
        rates.points,
        {0: 0, 39: 0, 40: 1, 59: 1, 60: 3, 70: 3, 71: 5, None: None},
        "long",
    )


def test_null_safe_not_in_returns_true_for_null(check):
    check(
        lambda column: predicates.null_safe_not_in(col(column), 0),
        {0: False, 1: True, None: True},
        "long",
    )
