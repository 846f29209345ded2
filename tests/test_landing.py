"""Tests for reading landing directories through Spark's file source. All files are synthetic."""

import os
import uuid

from caretally.plans.intake import loading, monitoring
from caretally.sources.tables import read_table
from tests.support.comparing import assert_rows_equal
from tests.support.files import build_report_workbook

NOON_OF_RUN_DATE = 1705953600


def drop(landing_dir, files, age_days=0):
    for name, content in files.items():
        path = landing_dir / "report_files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (NOON_OF_RUN_DATE - 86_400 * age_days,) * 2)
    return str(landing_dir)


def test_loads_hadoop_only_path_including_empty_and_hidden_files(spark, tmp_path):
    valid_workbook = build_report_workbook("bookings", [{"room": "1"}])
    drop(
        tmp_path,
        {
            "bookings/a/export.xlsx": valid_workbook,
            "bookings/a/_export.xlsx": valid_workbook,
            "bookings/b/export.xlsx": b"",
        },
    )
    mount = uuid.uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount}.link./landed", tmp_path.as_uri()
    )

    validation_df = monitoring.report_file_validation(spark, f"viewfs://{mount}/landed")
    assert_rows_equal(
        validation_df.select("source", "verdict", "data_rows"),
        [("a", "ok", 1)] * 2 + [("b", "empty", None)],
    )


def test_reads_each_feed_file_once_and_ignores_other_directory_levels(spark, tmp_path):
    names = [
        "a+b/c%20d",
        "k=v/10:30.csv",
        "_feed/x",
        ".feed/.x",
        "ОСП 1/x._COPYING_",
        "{a,b}/*",
    ]
    ignored_paths = ["notes.txt", "visits/notes.txt", "visits/a+b/old/export.csv"]
    landing_files = {f"visits/{name}": name.encode() for name in names} | dict.fromkeys(
        ignored_paths, b"x"
    )
    input_dir = drop(tmp_path / "[in]", landing_files)
    files_df = read_table(spark, input_dir, "report_files").selectExpr(
        "source || '/' || file_name", "string(content)"
    )
    assert_rows_equal(files_df, zip(names, names))


def test_does_not_open_stale_files_or_other_reports(spark, tmp_path, configure):
    configure({"spark.sql.sources.binaryFile.maxLength": "10000"})
    oversized_content = bytes(10_001)
    drop(tmp_path, {"care_cards/a/old.xlsx": oversized_content}, age_days=15)
    files = {
        "care_cards/a/new.xlsx": build_report_workbook("care_cards", [{"age": 7}]),
        "bookings/a/x": oversized_content,
    }
    assert_rows_equal(
        loading.load_fresh_care_cards(spark, drop(tmp_path, files)).select("age"),
        [(7,)],
    )


def test_empty_directory_returns_empty_table(spark, tmp_path):
    (tmp_path / "report_files").mkdir()
    assert monitoring.report_file_validation(spark, str(tmp_path)).isEmpty()
