"""Stage the day's downloads as source tables, so that indicators can read them like any other source."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from caretally.operators.frames import literal_table, union_by_name
from caretally.operators.ordering import with_sequence
from caretally.plans.intake.loading import decode_fresh_files, feeds_to_refetch
from caretally.run import Run
from caretally.runtime import alongside, run_concurrently, materialize
from caretally.settings import Settings
from caretally.sources import reports
from caretally.sources.layouts import LAYOUTS_BY_TABLE
from caretally.sources.tables import list_file_tables


class StagingResult(NamedTuple):
    """Staged source tables and the feeds to refetch. A null source in ``refetch`` marks an entirely missing report."""

    tables: list[DataFrame]
    refetch: DataFrame

    def absent_reports(self) -> frozenset[str]:
        """Return the reports with no current file. Their tables are empty because the input is missing, not empty."""
        return frozenset(
            row.report for row in self.refetch.where(isnull("source")).collect()
        )


def get_staging_folder(settings: Settings) -> str:
    """Return the staging path for the run date's source tables, relative to the output folder."""
    return f"staged/{settings.run_date}"


def stage_reports(
    run: Run, label: str, report_names: tuple[str, ...], reuse: bool = False
) -> StagingResult:
    """Stage a source table per report from each feed's latest valid file within the age limit.

    Feeds and reports without such a file are listed under ``label``. With ``reuse``, decoding is skipped if an
    earlier call for the same run date already staged all outputs.
    """
    store = run.store
    folder = get_staging_folder(run.settings)
    table_paths = {name: f"{folder}/{name}.parquet" for name in report_names}
    refetch_path = f"{folder}/feeds_to_refetch/{label}"
    if reuse and all(map(store.has, [*table_paths.values(), refetch_path])):
        return StagingResult(
            [store.read(path) for path in table_paths.values()],
            store.read(refetch_path),
        )

    reports_by_table = _group_reports_by_table(run, report_names)
    files = union_by_name(
        reports.filter_files_by_report(run.table(table), *table_reports)
        for table, table_reports in reports_by_table.items()
    )
    decoded = decode_fresh_files(files, run.settings, *report_names)
    selected_files = with_sequence(
        materialize(reports.get_latest_valid_files(decoded)), ["report"], ["file_id"]
    )
    missing_reports = literal_table(run.spark, zip(report_names), "report string").join(
        selected_files, "report", "left_anti"
    )

    def stage_report(name: str) -> DataFrame:
        return store.write(
            table_paths[name], reports.build_source_table(decoded, name, selected_files)
        )

    stale_feeds = [
        feeds_to_refetch(run, table, table_reports, selected_files)
        for table, table_reports in reports_by_table.items()
    ]
    with alongside(
        run.spark,
        lambda: store.write(
            refetch_path, union_by_name([*stale_feeds, missing_reports])
        ),
    ):
        tables = run_concurrently(
            run.spark, *(partial(stage_report, name) for name in report_names)
        )
    return StagingResult(tables, store.read(refetch_path))


def _group_reports_by_table(
    run: Run, report_names: tuple[str, ...]
) -> dict[str, list[str]]:
    """Group the given reports by their landing table."""
    main_table, *other_tables = list_file_tables(run.spark, run.input_dir)
    reports_by_table = {
        table: [name for name in report_names if name in LAYOUTS_BY_TABLE[table]]
        for table in (main_table, *other_tables)
    }
    return {
        table: table_reports
        for table, table_reports in reports_by_table.items()
        if table_reports or table == main_table
    }
