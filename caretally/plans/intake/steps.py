"""Intermediate steps that expose the landed files and their uncleaned rows."""

from pyspark.sql import DataFrame, SparkSession

from caretally.plans.intake.archiving import get_or_refresh_archive
from caretally.plans.intake.loading import parse_visit_rows
from caretally.settings import DEFAULTS, Settings
from caretally.sources import reports
from caretally.sources.tables import ARCHIVE_PARTITION_COLUMNS, read_table


def _read_decoded_report(spark: SparkSession, input_dir: str, report: str) -> DataFrame:
    return reports.decode_reports(read_table(spark, input_dir, "report_files"), report)


def care_card_file_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse all valid care-card workbooks, regardless of age, resolving columns by the headers below the banner."""
    return reports.parse_typed_rows(
        _read_decoded_report(spark, input_dir, "care_cards"), "care_cards"
    )


def booking_file_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse all valid booking workbooks, resolving columns by letter and skipping the preamble and footer."""
    return reports.parse_typed_rows(
        _read_decoded_report(spark, input_dir, "bookings"), "bookings"
    )


def prescription_file_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse all valid prescription workbooks, tagging each row with its source facility."""
    return reports.parse_typed_rows(
        _read_decoded_report(spark, input_dir, "prescriptions"), "prescriptions"
    )


def visit_file_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the records of all valid visit CSV files."""
    return parse_visit_rows(_read_decoded_report(spark, input_dir, "visits"))


def newest_files(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each feed's latest download, valid or not, reading only the archive partitions that contain one."""
    files = get_or_refresh_archive(spark, input_dir, settings).newest_files()
    return files.drop("content", *ARCHIVE_PARTITION_COLUMNS)


def fresh_files(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the downloads within their report's age limit, reading only the archive partitions for those dates."""
    files = get_or_refresh_archive(spark, input_dir, settings).files()
    return reports.filter_fresh_files(
        files, settings.run_date, settings.max_file_age_days
    ).drop("content", *ARCHIVE_PARTITION_COLUMNS)
