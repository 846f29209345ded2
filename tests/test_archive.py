"""Tests for the download archive and its partition pruning. All files are synthetic."""

import re
from dataclasses import replace
from datetime import datetime
from pathlib import Path

from caretally.plans.intake.archiving import ARCHIVE_FOLDER, archive_downloads
from caretally.plans.intake.loading import load_fresh_care_cards
from caretally.plans.intake.steps import fresh_files, newest_files
from caretally.sinks.store import Store
from caretally.sources.loads import LoadLedger
from caretally.streaming.intake import stream_report_intake
from tests.support.comparing import assert_rows_equal
from tests.support.files import build_report_workbook
from tests.support.stopping import list_data_files, spoil, stopped_before
from tests.support.tables import append_table_file, write_tables
from tests.test_landing import drop


def make_download(file_id, report, source, *datetime_parts):
    file = {
        "file_id": file_id,
        "report": report,
        "source": source,
        "loaded_at": datetime(2024, 1, *datetime_parts),
    }
    return file | {"content": build_report_workbook("care_cards", [{"age": file_id}])}


def get_partition_path(settings, report, day):
    table_path = Path(settings.output_dir) / ARCHIVE_FOLDER / "report_files.parquet"
    return table_path / f"report_folder={report}/snapshot_date=2024-01-{day:02}"


def test_freshness_limit_is_inclusive_and_older_partitions_are_pruned(
    spark, tmp_path, settings, plan_of
):
    files = [
        make_download(1, "care_cards", "a", 8),
        make_download(2, "care_cards", "b", 7, 23, 59, 59),
    ]
    files += [
        make_download(3, "bookings", "a", 22),
        make_download(4, "bookings", "b", 21, 23, 59, 59),
        make_download(5, "", "", 23),
    ]
    archive_downloads(
        spark, write_tables(tmp_path / "input", report_files=files), settings
    )

    archive_dir = f"{settings.output_dir}/{ARCHIVE_FOLDER}"
    reader_settings = replace(settings, output_dir=str(tmp_path / "other"))
    with spoil(
        get_partition_path(settings, "care_cards", 7),
        get_partition_path(settings, "bookings", 21),
    ):
        fresh_df = fresh_files(spark, archive_dir, reader_settings)
        assert_rows_equal(
            fresh_df.select("file_id", "report"),
            [(1, "care_cards"), (3, "bookings"), (5, "")],
        )
        assert re.search(
            r"PartitionFilters: \[[^\]]*snapshot_date#\d+ >= 2024-01-08",
            plan_of(fresh_df),
        )
        assert not Path(reader_settings.output_dir).exists()
        assert_rows_equal(
            load_fresh_care_cards(spark, archive_dir, reader_settings).select(
                "source", "age"
            ),
            [("a", 1)],
        )
    refetch_df = spark.read.parquet(
        f"{reader_settings.output_dir}/quarantine/care_card_feeds"
    )
    assert_rows_equal(refetch_df, [("care_cards", "b")])
    assert stream_report_intake(spark, archive_dir, reader_settings).count() == len(
        files
    )
    loads = LoadLedger(
        Store(spark, reader_settings.output_dir), "loads", archive_dir, "report_files"
    ).pending(None)
    assert [load_df.count() for _, load_df in loads] == [len(files)]


def test_newest_files_breaks_ties_by_highest_id_and_prunes_partitions(
    spark, tmp_path, settings, plan_of
):
    files = [
        make_download(1, "visits", "a", 20, 9),
        make_download(2, "visits", "a", 20, 9),
        make_download(3, "visits", "a", 20, 8),
    ]
    files += [
        make_download(4, "visits", "a", 5),
        make_download(5, "bookings", "a", 5),
        make_download(6, "bookings", "a", 4),
    ]
    latest_df = newest_files(
        spark, write_tables(tmp_path / "input", report_files=files), settings
    )
    assert "dynamicpruning" in plan_of(latest_df)
    with spoil(
        get_partition_path(settings, "visits", 5),
        get_partition_path(settings, "bookings", 4),
    ):
        assert_rows_equal(latest_df.select("file_id"), [(2,), (5,)])


def test_late_and_duplicate_files_are_archived_once_after_crash_without_rewrites(
    spark, tmp_path, settings
):
    input_dir = str(tmp_path / "input")
    first, late, newer = (
        make_download(file_id, "visits", "a", 9, hour)
        for file_id, hour in ((1, 12), (2, 8), (3, 15))
    )
    append_table_file(input_dir, "report_files", [first])
    archive_downloads(spark, input_dir, settings)
    initial_files = list_data_files(get_partition_path(settings, "visits", 9))

    append_table_file(input_dir, "report_files", [first, late])
    with stopped_before("_intent"):
        archive_downloads(spark, input_dir, settings)
    append_table_file(input_dir, "report_files", [late, newer])
    assert_rows_equal(
        archive_downloads(spark, input_dir, settings).select("files", "sources"),
        [(3, 1)],
    )
    assert_rows_equal(
        newest_files(spark, input_dir, settings).select("file_id"), [(3,)]
    )
    assert initial_files < list_data_files(get_partition_path(settings, "visits", 9))


def test_reads_only_new_downloads_from_landing_folder(
    spark, tmp_path, settings, configure
):
    archive_downloads(
        spark, drop(tmp_path, {"visits/a/old.csv": bytes(100)}, age_days=3), settings
    )
    configure({"spark.sql.sources.binaryFile.maxLength": "99"})
    summary_df = archive_downloads(
        spark,
        drop(tmp_path, {"visits/a/new.csv": b"x", "visits/a/failed.csv": b""}),
        settings,
    )
    assert_rows_equal(
        summary_df.selectExpr("day(snapshot_date)", "files"), [(19, 1), (22, 2)]
    )
