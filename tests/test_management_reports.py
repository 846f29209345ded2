"""Tests for the organisation report pack, period-only daily runs and layout changes. All rows are synthetic."""

from dataclasses import replace
from datetime import date, datetime
from itertools import pairwise
from pathlib import Path

import pytest

from caretally.plans.intake.monitoring import report_layout_changes
from caretally.plans.reporting.daily import daily_report_run
from caretally.plans.reporting.organisation_pack import publish_organisation_pack
from caretally.sources.layouts import ALL_LAYOUTS, LAYOUTS_BY_TABLE
from caretally.vocabulary import NO_SHOW
from tests.support.comparing import assert_rows_equal
from tests.support.files import read_files, build_workbook
from tests.support.stopping import list_data_files
from tests.support.tables import (
    HOME,
    make_booking,
    append_table_file,
    make_prescription,
    write_tables,
)

PATIENT_NAME = "Ли Ян Ю"


def read_csv_lines(directory):
    return [
        line
        for file in sorted(directory.glob("*.csv"))
        for line in file.read_text(encoding="utf-8").splitlines()
    ]


def test_pack_writes_labelled_directories_with_extra_columns_and_rerun_overwrites_run_date(
    spark, tmp_path, settings
):
    input_dir = str(tmp_path / "input")
    caller = {"surname": "Ли", "age": 30, "sex": "Мужской", "diagnosis_match": "Да"}
    append_table_file(
        input_dir,
        "prescriptions",
        [make_prescription(PATIENT_NAME, "16.01.2024", address="", drug='a,"b"')],
    )
    append_table_file(
        input_dir,
        "bookings",
        [make_booking(PATIENT_NAME, "2024-01-16 09:30", NO_SHOW, seq=2)],
    )
    append_table_file(input_dir, "doctor_slots", [{"doctor": "Ян"}])
    append_table_file(
        input_dir,
        "doctor_slots",
        [{"seq": 2, "doctor": "Ли"}],
        {"Каб. №": [12], "unit": ["own"]},
    )
    append_table_file(
        input_dir,
        "ambulance_calls",
        [caller | {"called_at": "16.01.2024 09:00:00"}],
        {"crew": ["7"]},
    )
    append_table_file(
        input_dir,
        "care_cards",
        [{"patient_short": "Ли Я.", "age": 30}],
        {"crew": ["nurse"]},
    )
    for table in ("checkups", "certificates", "doctor_schedule"):
        append_table_file(input_dir, table, [])
    publish_organisation_pack(spark, input_dir, settings)

    pack_dir = Path(settings.output_dir) / f"organisation_pack/{HOME}/2024-01-22"
    assert read_csv_lines(pack_dir / "no_shows")[1:] == [
        'ОСП 1,1,ЛИ ЯН Ю,2024-01-16 09:30,,,,"","a,""b""",,ОСП 1'
    ]
    assert read_csv_lines(pack_dir / "facilities_2024-01-15_2024-01-21")[1:] == [
        "ОСП 1 Терапия,1,0,0"
    ]
    assert "ОСП 1,,,,,,,,0,2070" in read_csv_lines(
        pack_dir / "checkups_2024-01-15_2024-01-22"
    )
    doctors_df, callers_df = (
        spark.read.parquet(str(pack_dir / name))
        for name in ("teleconsult_doctors", "ambulance_followup")
    )
    assert_rows_equal(
        doctors_df.select("doctor", "`Каб. №`", "unit_doctor_slots"),
        [("Ян", None, None), ("Ли", 12, "own")],
    )
    assert_rows_equal(
        callers_df.select("patient_short", "crew", "crew_care_cards"),
        [("Ли Я.", "7", "nurse")],
    )

    other_date_file = pack_dir.with_name("2024-01-21") / "no_shows/part-0.csv"
    other_date_file.parent.mkdir(parents=True)
    other_date_file.touch()
    files_before = list_data_files(pack_dir)
    append_table_file(
        input_dir, "bookings", [make_booking(PATIENT_NAME, "2024-01-16 09:00", seq=1)]
    )
    rerun_df = publish_organisation_pack(
        spark, input_dir, settings, {"facilities": {"kpi_22": "%", "facility": "Where"}}
    )
    assert (
        len(read_csv_lines(pack_dir / "no_shows")) == 1
        and other_date_file.exists()
        and not files_before & list_data_files(pack_dir)
    )
    assert_rows_equal(
        rerun_df.where("report IN ('no_shows', 'facilities')").select(
            "headers", "kpi_22"
        ),
        [("%,Where", "100")],
    )


def test_rejects_ambiguous_headers_before_writing(spark, empty_dir, settings):
    with pytest.raises(ValueError, match="dashboard"):
        publish_organisation_pack(
            spark, empty_dir, settings, {"dashboard": {"kpi_7": "KPI", "kpi_22": "kpi"}}
        )
    assert not Path(settings.output_dir).exists()


def test_period_only_daily_run_excludes_prescriptions_outside_period(
    spark, tmp_path, settings, store
):
    prescriptions = [
        make_prescription(PATIENT_NAME, f"{day}.01.2024") for day in (14, 15, 16, 17)
    ]
    input_dir = write_tables(
        tmp_path / "input",
        prescriptions=prescriptions,
        bookings=[make_booking(PATIENT_NAME, "2024-01-15")],
    )
    daily_report_run(
        spark,
        input_dir,
        replace(settings, run_date=date(2024, 1, 17)),
        period_only=True,
    )
    assert (
        store.read(f"daily_period/2024-01-17/{HOME}/kpi_dashboard")
        .where("is_total")
        .first()
        .kpi_22
        == "50"
    )


def compute_expected_layout_changes(files):
    def to_column_number(column):
        return (
            column + 1
            if isinstance(column, int)
            else sum((ord(c) - 64) * 26**n for n, c in enumerate(column[::-1]))
        )

    feeds = {}
    for file in sorted(files, key=lambda file: (file["loaded_at"], file["file_id"])):
        if file.get("headers") and file["missing"] != len(
            ALL_LAYOUTS[file["report"]].fields
        ):
            columns = {
                text: to_column_number(column)
                for text, column in reversed(file["headers"])
                if text
            }
            feeds.setdefault((file["report"], file["source"]), []).append(
                (file["file_id"], columns)
            )
    for feed, downloads in feeds.items():
        layout_headers = [field.place for field in ALL_LAYOUTS[feed[0]].fields]
        for (old_id, old), (new_id, new) in pairwise(downloads):
            for header in {header for header, _ in old.items() ^ new.items()}:
                change = (
                    "added"
                    if header not in old
                    else "removed" if header not in new else "moved"
                )
                yield *feed, new_id, old_id, header, change, old.get(header), new.get(
                    header
                ), header in layout_headers


def test_layout_changes_match_reference_implementation(spark, sample_dir, empty_dir):
    expected = list(
        compute_expected_layout_changes(
            file for table in LAYOUTS_BY_TABLE for file in read_files(sample_dir, table)
        )
    )
    assert {row[5] for row in expected} == {"added", "removed", "moved"}
    assert_rows_equal(report_layout_changes(spark, sample_dir), expected)
    assert report_layout_changes(spark, empty_dir).isEmpty()


def test_layout_comparison_skips_failed_downloads_and_uses_leftmost_duplicate_header(
    spark, tmp_path
):
    def make_schedule_file(day, **headers):
        return {
            "report": "doctor_schedule",
            "loaded_at": datetime(2024, 1, day),
            "content": build_workbook({2: headers}),
        }

    schedule_files = [
        make_schedule_file(3, A=" ОГРН", B=" ", C="ФИО врача", D="ОГРН", AA="каб"),
        make_schedule_file(2, A="Ошибка"),
    ]
    schedule_files += [
        make_schedule_file(2) | {"content": b""},
        make_schedule_file(1, A="ОГРН", B="ФИО врача", C="Подразделение", AA="Каб"),
    ]
    visit_files = [
        {"report": "visits", "content": text.encode("utf-8-sig")}
        for text in ("tap_date,x", ',"tap_date "')
    ]
    changes_df = report_layout_changes(
        spark,
        write_tables(
            tmp_path, further_report_files=schedule_files, report_files=visit_files
        ),
    )
    expected = [
        (1, 4, "ФИО врача", "moved", 2, 3, True),
        (1, 4, "Подразделение", "removed", 3, None, True),
        (1, 4, "Каб", "removed", 27, None, False),
        (1, 4, "каб", "added", None, 27, False),
        (2, 1, "tap_date", "moved", 1, 2, True),
        (2, 1, "x", "removed", 2, None, False),
    ]
    assert_rows_equal(changes_df.drop("report", "source"), expected)
