"""End-to-end pipelines that stage the day's landed files as source tables and compute indicators from them."""

from pyspark.sql import DataFrame, SparkSession

from caretally.plans.checkups.records import get_completed_checkups
from caretally.plans.intake.staging import stage_reports, get_staging_folder
from caretally.plans.prescriptions.records import build_slim_paired_days
from caretally.plans.reporting.daily import (
    publish_daily_results,
    publish_plan_results,
    publish_prescription_results,
)
from caretally.run import Run
from caretally.runtime import materialize
from caretally.settings import DEFAULTS, Settings
from caretally.sources.date_watch import InvalidDateObserver
from caretally.sources.tables import ROW_TABLES


def booking_compliance_from_workbooks(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    redo: bool = False,
) -> DataFrame:
    """Compute indicator 22 from the day's latest valid workbook for each facility and room.

    Both worklists and the facility summary are also rewritten on every run. A restart reuses the combined rows
    already staged for the run date; pass ``redo`` to ingest files that have landed since.
    """
    run = Run(spark, input_dir, settings)
    prescriptions, bookings = stage_reports(
        run, "booking_compliance", ("prescriptions", "bookings"), not redo
    ).tables
    days = materialize(
        build_slim_paired_days(prescriptions, bookings, settings.run_date)
    )
    return publish_prescription_results(run, prescriptions, days)


def checkup_attainment_from_workbooks(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute indicator 7 and write its weekday matrix from the day's latest valid workbook for each feed."""
    run = Run(spark, input_dir, settings)
    (checkups,) = stage_reports(run, "checkup_attainment", ("checkups",)).tables
    observer = InvalidDateObserver(checkups, "checkups", "closed_at")
    attainment = publish_plan_results(run, get_completed_checkups(observer.rows))
    run.quarantine("checkups_closed_at", observer.unreadable())
    return attainment


def daily_report_from_files(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    redo: bool = False,
) -> DataFrame:
    """Run the full daily pipeline from downloaded files only, for sites that have no source tables.

    A report with no usable file is listed for refetching, and outputs that depend on it are skipped. For each skipped
    output, the manifest has a null ``row_count`` and names the report in ``absent_reports``, and the dashboard shows
    no data. A second call resumes the previous run; pass ``redo`` to ingest files that have landed since.
    """
    intake_run = Run(spark, input_dir, settings)
    missing_reports = stage_reports(
        intake_run, "daily_report", ROW_TABLES, reuse=not redo
    ).absent_reports()
    folder = f"daily_from_files/{settings.run_date}/{settings.org_id}"
    run = Run(
        spark,
        intake_run.store.folder.path(get_staging_folder(settings)),
        settings,
        folder,
        resume=not redo,
    )
    return publish_daily_results(run, missing_reports)
