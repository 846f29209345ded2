"""Tests for jobs that ingest landed report files. All file contents, including corrupt ones, are synthetic."""

import csv
import io
import os
import random
from dataclasses import replace
from datetime import date, datetime

import pytest

from caretally.plans.checkups.sql import CHECKUP_PLAN_ATTAINMENT
from caretally.plans.intake import loading, monitoring, steps
from caretally.plans.prescriptions.compliance import booking_compliance
from caretally.plans.prescriptions.sql import BOOKING_COMPLIANCE
from caretally.plans.reporting import from_files
from caretally.plans.reporting.sql import DAILY_REPORT_RUN
from caretally.sources.layouts import ALL_LAYOUTS, FURTHER_LAYOUTS, LAYOUTS
from caretally.sources.tables import read_table
from caretally.sources.unpack import unpack
from caretally.vocabulary import ATTENDED, CANCELLED, COUNTED_EXAM_TYPES, EXAM_PASSED
from tests.support.comparing import assert_matches_sql, assert_rows_equal
from tests.support.files import (
    NumericCell,
    get_valid_files_by_feed,
    read_files,
    build_report_workbook,
    build_workbook,
)
from tests.support.tables import (
    HOME,
    generate_edge_case_rows,
    make_prescription,
    write_tables,
)

VISIT_HEADER = "last_name,first_name,middle_name,birth_year,mkab_number,tap_date"
RUN_DAY = datetime(2024, 1, 22)


@pytest.fixture(scope="module")
def sample_files(sample_dir):
    return read_files(sample_dir)


def write_report_files(tmp_path, *files):
    further_files = [file for file in files if file["report"] in FURTHER_LAYOUTS]
    main_files = [file for file in files if file["report"] not in FURTHER_LAYOUTS]
    return write_tables(
        tmp_path / "input", report_files=main_files, further_report_files=further_files
    )


def make_report_file(report, records, **overrides):
    return {
        "report": report,
        "content": build_report_workbook(report, records),
        **overrides,
    }


def expected_rows(files, columns):
    for file in files:
        for row_no, fields in (file["rows"] or {}).items():
            row = (
                file
                | {
                    "facility": file["source"],
                    "sheet_row": row_no,
                    "record_index": row_no,
                }
                | fields
            )
            yield tuple(row[name] for name in columns)


@pytest.mark.parametrize(
    ("job", "report"),
    [
        (loading.load_checkup_workbooks, "checkups"),
        (loading.load_prescription_workbooks, "prescriptions"),
        (loading.load_booking_workbooks, "bookings"),
        (loading.load_visit_csv, "visits"),
        (steps.care_card_file_rows, "care_cards"),
        (steps.prescription_file_rows, "prescriptions"),
        (steps.booking_file_rows, "bookings"),
        (steps.visit_file_rows, "visits"),
    ],
)
def test_loaded_rows_match_reference_reader(
    spark, sample_dir, sample_files, empty_dir, job, report
):
    loaded_df = job(spark, sample_dir)
    expected = list(
        expected_rows(
            [file for file in sample_files if file["report"] == report],
            loaded_df.columns,
        )
    )
    assert expected
    assert_rows_equal(loaded_df, expected)
    assert job(spark, empty_dir).isEmpty()


def test_validation_results_match_reference_reader(
    spark, sample_dir, sample_files, settings, store
):
    expected = [
        (
            file["file_id"],
            file["report"],
            file["source"],
            file["verdict"],
            file["missing"],
        )
        + (None if file["rows"] is None else len(file["rows"]),)
        for file in sample_files
    ]
    assert_rows_equal(
        monitoring.report_file_validation(spark, sample_dir, settings), expected
    )
    assert_rows_equal(
        store.read("quarantine/report_files"),
        [row[:5] for row in expected if row[3] != "ok"],
    )


def test_validation_classifies_each_type_of_invalid_file(spark, tmp_path):
    valid_workbook = build_report_workbook("checkups", [{"patient": "Зуев"}])
    cases = [
        ("salaries", b"", "unknown_report", None, None),
        ("checkups", b"", "empty", None, None),
        ("checkups", valid_workbook[:-30], "undecodable", None, None),
        ("bookings", b"<html>session expired</html>", "undecodable", None, None),
        ("visits", VISIT_HEADER.encode("utf-16"), "undecodable", None, None),
        ("visits", b"<html>session expired</html>", "missing_header", 6, None),
        ("visits", "\N{BYTE ORDER MARK}".encode(), "missing_header", 6, None),
        ("care_cards", valid_workbook, "missing_header", 6, None),
        ("prescriptions", build_workbook({}), "ok", None, 0),
        ("checkups", valid_workbook, "ok", None, 1),
    ]
    input_dir = write_report_files(
        tmp_path,
        *({"report": report, "content": content} for report, content, *_ in cases),
    )
    validation_df = monitoring.report_file_validation(spark, input_dir).drop(
        "report", "source"
    )
    assert_rows_equal(
        validation_df, [(file_id, *case[2:]) for file_id, case in enumerate(cases, 1)]
    )


def test_unpack_does_not_raise_on_corrupt_workbooks():
    rng = random.Random(0)
    valid_workbook = build_report_workbook(
        "checkups", [{"patient": "Зуев", "org_id": HOME}]
    )
    for _ in range(3000):
        corrupt_workbook = bytearray(valid_workbook)
        for _ in range(rng.randint(1, 4)):
            corrupt_workbook[rng.randrange(len(corrupt_workbook))] = rng.randrange(256)
        assert next(unpack(bytes(corrupt_workbook), LAYOUTS["checkups"]))[
            "verdict"
        ] in ("ok", "undecodable")


@pytest.mark.parametrize(
    "inline", [False, True], ids=["shared strings", "inline strings"]
)
def test_columns_are_mapped_by_header_regardless_of_position(spark, tmp_path, inline):
    headers = dict(
        zip(
            ["AB", *"GFEDCB"],
            (f" {field.place} " for field in LAYOUTS["care_cards"].fields),
        )
    )
    rows = {
        1: {"A": "banner"},
        2: {"A": "extra", **dict(sorted(headers.items())), "AC": "Возраст"},
        3: {
            "AB": NumericCell("9.000000000017E+12"),
            "G": NumericCell("7.0"),
            "F": " Зуев\nО.Л. ",
            "E": 51,
            "D": 45147,
            "AC": 1,
        },
        4: {"A": "only an extra column"},
        6: {
            "AB": NumericCell("9007199254740993"),
            "G": "007",
            "F": "",
            "E": 51.5,
            "D": "1.2.2024",
            "B": "45147",
        },
        7: {"E": "н/д"},
    }
    input_dir = write_report_files(
        tmp_path, {"report": "care_cards", "content": build_workbook(rows, inline)}
    )
    expected = [
        (3, HOME, "7.0", " Зуев\nО.Л. ", 51, date(2023, 8, 9), None, None),
        (6, 9007199254740993, "007", None, None, date(2024, 2, 1), None, None),
        (7, *[None] * 7),
    ]
    assert_rows_equal(
        steps.care_card_file_rows(spark, input_dir).drop("source", "file_id"), expected
    )


def test_footer_is_counted_from_last_row_with_a_value_in_any_column(spark, tmp_path):
    rows = {
        3: {"A": "header"},
        4: {"K": 45361.1041666667},
        5: {"K": "02.01.2024"},
        6: {"A": "sum"},
        9: {"Z": "end"},
    }
    footer_only = {4: {"A": "sum"}, 7: {"A": "end"}}
    files = (
        {"report": "bookings", "content": build_workbook(sheet | {20: {"A": ""}})}
        for sheet in (rows, footer_only)
    )
    loaded_df = loading.load_booking_workbooks(
        spark, write_report_files(tmp_path, *files)
    ).select("sheet_row", "slot_ts")
    assert_rows_equal(
        loaded_df, [(4, datetime(2024, 3, 10, 2, 30)), (5, datetime(2024, 1, 2))]
    )


def test_malformed_csv_records_are_quarantined_with_their_index(
    spark, tmp_path, settings, store
):
    long_name = "я" * 200_000
    records = [
        f"{VISIT_HEADER}, note",
        '"Зуев\r\n""О""",,"",1950,007,2024-1-5,x',
        "",
        "a,b",
        ",,,,,,x",
    ]
    content = "\r\n".join([*records, f"{long_name},,,19500,,05.01.2024,"]).encode(
        "utf-8-sig"
    )
    loaded_df = loading.load_visit_csv(
        spark,
        write_report_files(tmp_path, {"report": "visits", "content": content}),
        settings,
    )
    first_row = (1, 1, 'Зуев\r\n"О"', None, None, 1950, "007", date(2024, 1, 5))
    assert_rows_equal(loaded_df, [first_row, (1, 4, long_name, *[None] * 5)])
    assert store.read("quarantine/visit_records").select(
        "record_index", "fields"
    ).collect() == [(2, ["a", "b"])]


def test_load_and_quarantine_are_idempotent(spark, tmp_path, settings, store):
    input_dir = write_report_files(
        tmp_path,
        make_report_file("checkups", [{"patient": "Зуев"}]),
        {"report": "checkups", "content": b""},
    )
    for _ in range(2):
        assert loading.load_checkup_workbooks(spark, input_dir, settings).count() == 1
        assert_rows_equal(
            store.read("quarantine/checkup_files").select("file_id", "verdict"),
            [(2, "empty")],
        )


def test_corrupt_download_falls_back_to_valid_file_within_max_age(
    spark, tmp_path, settings, store
):
    input_dir = write_report_files(
        tmp_path,
        make_report_file(
            "care_cards",
            [{"record_no": "14 days old"}],
            source="a",
            loaded_at=datetime(2024, 1, 8),
        ),
        {"report": "care_cards", "content": b"broken", "source": "a"},
        make_report_file(
            "care_cards",
            [{"record_no": "15 days old"}],
            source="b",
            loaded_at=datetime(2024, 1, 7, 23, 59),
        ),
        make_report_file("care_cards", [{"record_no": "lower id"}], source="c"),
        make_report_file("care_cards", [{"record_no": "higher id"}], source="c"),
    )
    current_df = loading.load_fresh_care_cards(spark, input_dir, settings)
    assert_rows_equal(
        current_df.select("source", "record_no"),
        [("a", "14 days old"), ("c", "higher id")],
    )
    assert_rows_equal(store.read("quarantine/care_card_feeds"), [("care_cards", "b")])


def test_fresh_care_cards_match_reference_reader(spark, sample_dir, sample_files):
    latest_files = [
        files[0]
        for files in get_valid_files_by_feed(
            sample_files, "care_cards", datetime(2024, 1, 8)
        )
    ]
    current_df = loading.load_fresh_care_cards(spark, sample_dir)
    assert_rows_equal(current_df, expected_rows(latest_files, current_df.columns))


def test_merging_snapshot_changes_reproduces_latest_snapshot(
    spark, sample_dir, sample_files, settings, store
):
    def index_cards_by_key(file):
        rows = expected_rows(
            [file], [*loading.SNAPSHOT_KEY_COLUMNS, *loading.SNAPSHOT_VALUE_COLUMNS]
        )
        return {row[:3]: row[3:] for row in reversed(list(rows)) if None not in row[:3]}

    new_cards, old_cards = {}, {}
    for files in get_valid_files_by_feed(sample_files, "care_cards"):
        if len(files) > 1:
            new_cards, old_cards = new_cards | index_cards_by_key(
                files[0]
            ), old_cards | index_cards_by_key(files[1])
    expected = [
        (
            *key,
            (
                "added"
                if key not in old_cards
                else "dropped" if key not in new_cards else "changed"
            ),
            *values,
        )
        for key, values in (old_cards | new_cards).items()
        if old_cards.get(key) != new_cards.get(key)
    ]
    assert {row[3] for row in expected} == {"added", "dropped", "changed"}
    assert_rows_equal(
        loading.care_card_snapshot_changes(spark, sample_dir, settings), expected
    )
    assert_rows_equal(
        store.read("care_card_snapshots/merged"),
        [key + values for key, values in new_cards.items()],
    )


def test_snapshot_lookup_skips_corrupt_files_without_decoding_all_history(
    spark, tmp_path, empty_dir
):
    def make_snapshot(source, *ages):
        cards = [{"record_no": "1", "diagnosis": "I11", "age": age} for age in ages]
        return make_report_file("care_cards", cards, source=source)

    corrupt_file = {"report": "care_cards", "source": "shaky", "content": b"broken"}
    healthy_feed_files = [make_snapshot("steady", age) for age in range(10)]
    flaky_feed_files = [
        make_snapshot("shaky", 1),
        make_snapshot("shaky", 2, 3),
        *[corrupt_file] * 6,
    ]
    input_dir = write_report_files(
        tmp_path, *flaky_feed_files, *healthy_feed_files, make_snapshot("new", 1)
    )
    changes_df = loading.care_card_snapshot_changes(spark, input_dir)
    assert_rows_equal(
        changes_df.select("source", "change", "age"),
        [("shaky", "changed", 2), ("steady", "changed", 9)],
    )

    decoded_df = loading.decode_latest_files(
        read_table(spark, input_dir, "report_files"), "care_cards", count=2
    )
    assert decoded_df.where("source = 'steady'").select(
        "file_id"
    ).distinct().count() < len(healthy_feed_files)
    assert loading.care_card_snapshot_changes(spark, empty_dir).isEmpty()


def build_source_rows(files, report, time_column):
    """Return the rows of each feed's latest valid file for the run date, in source table format."""
    latest_files = sorted(
        (files[0] for files in get_valid_files_by_feed(files, report, RUN_DAY)),
        key=lambda file: file["file_id"],
    )
    rows = [
        {"facility": file["source"]} | row
        for file in latest_files
        for row in file["rows"].values()
    ]
    return [
        row
        | {
            time_column: row.get(time_column)
            and f"{row[time_column]:%d.%m.%Y %H:%M:%S}"
        }
        for row in rows
    ]


def test_kpis_from_workbooks_match_kpis_from_tables(
    spark, tmp_path, sample_dir, sample_files
):
    time_columns = {
        "prescriptions": "issued_on",
        "bookings": None,
        "checkups": "closed_at",
    }
    tables_dir = write_tables(
        tmp_path,
        **{
            name: build_source_rows(sample_files, name, column)
            for name, column in time_columns.items()
        },
    )
    assert_matches_sql(
        from_files.booking_compliance_from_workbooks(spark, sample_dir),
        tables_dir,
        BOOKING_COMPLIANCE,
    )
    assert_matches_sql(
        from_files.checkup_attainment_from_workbooks(spark, sample_dir),
        tables_dir,
        CHECKUP_PLAN_ATTAINMENT,
    )


def test_earlier_file_takes_precedence_and_restart_reuses_staged_rows(
    spark, tmp_path, settings, store
):
    def make_booking_record(status):
        return {
            "patient": "1 Зуев Олег Львович, 1950",
            "slot_ts": "16.01.2024 09:00",
            "status": status,
        }

    input_dir = write_report_files(
        tmp_path,
        make_report_file(
            "bookings", [{"room": "1"}, make_booking_record(CANCELLED)], source="room 1"
        ),
        make_report_file("bookings", [make_booking_record(ATTENDED)], source="room 2"),
        make_report_file(
            "prescriptions",
            [{"patient": "Зуев Олег Львович", "issued_on": 45307}],
            source="ОСП 2 Терапия",
        ),
        make_report_file(
            "prescriptions",
            [{"patient": "Ли", "issued_on": 45307}],
            loaded_at=datetime(2024, 1, 21, 23),
        ),
    )
    expected = [("ОСП 2", False, 0, 1, 0), ("Итого", True, 0, 1, 0)]
    assert_rows_equal(
        from_files.booking_compliance_from_workbooks(spark, input_dir, settings),
        expected,
    )
    assert_rows_equal(
        store.read("staged/2024-01-22/feeds_to_refetch/booking_compliance"),
        [("prescriptions", "feed")],
    )
    output_tables = [
        "unbooked_prescriptions/run_date=2024-01-22",
        "no_show_prescriptions",
        "booking_compliance_by_facility",
    ]
    assert all(map(store.has, output_tables))
    assert_rows_equal(
        from_files.booking_compliance_from_workbooks(
            spark, str(tmp_path / "no input"), settings
        ),
        expected,
    )


def test_unparseable_closed_at_values_in_workbooks_are_quarantined(
    spark, tmp_path, settings, store
):
    passed_checkup = {
        "org_id": HOME,
        "close_reason": EXAM_PASSED,
        "exam_type": COUNTED_EXAM_TYPES[1],
    }
    records = [
        passed_checkup | {"closed_at": closed_at}
        for closed_at in (45307.5, "16.01.2024 09:00:00", "16.01.2024")
    ]
    input_dir = write_report_files(tmp_path, make_report_file("checkups", records))
    kpi_df = from_files.checkup_attainment_from_workbooks(spark, input_dir, settings)
    assert kpi_df.where("is_total").first().numerator == 2
    lineage_df = store.read("quarantine/checkups_closed_at").join(
        store.read("staged/2024-01-22/checkups.parquet"), "seq"
    )
    assert_rows_equal(
        lineage_df.select("file_id", "sheet_row", "value"), [(1, 5, "16.01.2024")]
    )


def test_daily_report_from_files_matches_report_from_tables(spark, tmp_path):
    def to_cell_value(value):
        if isinstance(value, datetime):
            return f"{value:%d.%m.%Y %H:%M:%S}"
        return (value - date(1899, 12, 30)).days if isinstance(value, date) else value

    tables, files = {}, []
    for report, rows in generate_edge_case_rows(size=150).items():
        field_names = [field.name for field in ALL_LAYOUTS[report].fields]
        records = [
            {name: row[name] for name in field_names if row[name] not in (None, "")}
            for row in rows
        ]
        tables[report] = [
            {"facility": "feed"} | dict.fromkeys(field_names) | record
            for record in records
        ]
        if report == "visits":
            csv_buffer = io.StringIO(f"{VISIT_HEADER}\n")
            csv_buffer.seek(0, io.SEEK_END)
            csv.DictWriter(csv_buffer, field_names).writerows(records)
            files.append({"report": report, "content": csv_buffer.getvalue().encode()})
        else:
            files.append(
                make_report_file(
                    report,
                    [
                        {name: to_cell_value(value) for name, value in row.items()}
                        for row in records
                    ],
                )
            )
    manifest_df = from_files.daily_report_from_files(
        spark, write_report_files(tmp_path, *files)
    )
    assert manifest_df.where("absent_reports IS NOT NULL").isEmpty()
    assert_matches_sql(
        manifest_df.drop("absent_reports"),
        write_tables(tmp_path / "tables", **tables),
        DAILY_REPORT_RUN,
    )


def test_landing_folder_is_read_as_table_regardless_of_file_names(spark, tmp_path):
    feed_dir = tmp_path / "report_files" / "bookings" / "room [1] 50%"
    feed_dir.mkdir(parents=True)
    file_names = ["export.xlsx", "_export 2%.xlsx", "export [draft].xlsx"]
    for name in file_names:
        (feed_dir / name).write_bytes(
            build_report_workbook("bookings", [{"room": name}])
        )
        os.utime(feed_dir / name, (1705924800, 1705924800))

    files_df = read_table(spark, str(tmp_path), "report_files").select(
        "report", "source", "file_name", "loaded_at"
    )
    assert_rows_equal(
        files_df,
        [
            ("bookings", feed_dir.name, name, datetime(2024, 1, 22, 4))
            for name in file_names
        ],
    )
    assert_rows_equal(
        loading.load_booking_workbooks(spark, str(tmp_path)).select("room"),
        zip(file_names),
    )


def test_empty_and_hidden_landing_files_are_validated_and_counted_per_feed(
    spark, tmp_path
):
    files = {
        "a/.export.xlsx": build_report_workbook("bookings", []),
        "a/_part": b"broken",
        "b/export.xlsx": b"",
    }
    for name, content in (files | {"b/.export.xlsx.crc": b"checksum"}).items():
        path = tmp_path / "report_files" / "bookings" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    validation_df = monitoring.report_file_validation(spark, str(tmp_path)).select(
        "source", "verdict"
    )
    assert_rows_equal(
        validation_df, [("a", "ok"), ("a", "undecodable"), ("b", "empty")]
    )
    assert_rows_equal(
        monitoring.report_freshness(spark, str(tmp_path)).select("source", "files"),
        [("a", 2), ("b", 1)],
    )


def test_workbook_kpi_does_not_reuse_results_from_other_run_dates_or_jobs(
    spark, tmp_path, settings, store
):
    tables_dir = write_tables(
        tmp_path / "tables",
        prescriptions=[make_prescription(name, "16.01.2024") for name in "АБВ"],
    )
    input_dir = write_report_files(
        tmp_path,
        make_report_file(
            "prescriptions", [{"patient": "Ли", "issued_on": "16.01.2024"}]
        ),
    )
    booking_compliance(spark, tables_dir, settings)
    for day, expected_count in ((22, 1), (23, 0)):
        run_settings = replace(settings, run_date=date(2024, 1, day))
        kpi_df = from_files.booking_compliance_from_workbooks(
            spark, input_dir, run_settings
        )
        assert kpi_df.where("is_total").first().denominator == expected_count
        assert store.read("booking_compliance_by_facility").count() == expected_count


def test_daily_report_skips_outputs_that_depend_on_missing_reports(
    spark, tmp_path, settings, store
):
    passed_checkup = {
        "org_id": HOME,
        "close_reason": EXAM_PASSED,
        "exam_type": COUNTED_EXAM_TYPES[0],
        "closed_at": 45307.5,
    }
    input_dir = write_report_files(
        tmp_path,
        make_report_file("checkups", [passed_checkup]),
        make_report_file("bookings", []),
    )
    os.remove(f"{input_dir}/further_report_files.parquet")
    manifest = {
        row.output: row[2:]
        for row in from_files.daily_report_from_files(
            spark, input_dir, settings
        ).collect()
    }

    assert (
        manifest["teleclosure_share"]
        == manifest["checkups_without_teleclosure"]
        == (None, "teleclosures")
    )
    assert manifest["visit_recency"] == (None, "palliative_register, visits")
    assert manifest["valid_bookings"] == (0, None)
    run_dir = f"daily_from_files/2024-01-22/{HOME}"
    assert all(
        store.folder.exists(f"{run_dir}/{name}") == (not missing)
        for name, (_, missing) in manifest.items()
    )
    total_row = store.read(f"{run_dir}/kpi_dashboard").where("is_total").first()
    assert (total_row.kpi_7, total_row.kpi_22, total_row.kpi_55) == (
        "0",
        "нет данных",
        "нет данных",
    )
    missing_reports = [
        (report, None)
        for report in ALL_LAYOUTS
        if report not in ("checkups", "bookings")
    ]
    assert_rows_equal(
        store.read("staged/2024-01-22/feeds_to_refetch/daily_report"), missing_reports
    )
