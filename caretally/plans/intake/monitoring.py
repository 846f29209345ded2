"""Data quality checks on landed files, run before any indicator reads them. Files are never deleted."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    datediff,
    explode,
    lit,
    map_from_arrays,
    map_zip_with,
    size,
    struct,
    when,
)

from caretally.operators.frames import union_by_name
from caretally.operators.ordering import with_sequence
from caretally.run import Run
from caretally.runtime import materialize
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.outputs import Table
from caretally.sources import reports
from caretally.sources.layouts import ALL_LAYOUTS, LAYOUTS_BY_TABLE
from caretally.sources.tables import list_file_tables, read_table

FILE_VALIDATION_RESULTS = Table("report_file_verdicts")


def report_freshness(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each feed's latest download and flag whether it is fresh or must be refetched.

    Only file metadata is read, never the content.
    """
    latest_file = F.max(struct("loaded_at", "file_id", "file_name"))
    return (
        read_table(spark, input_dir, "report_files")
        .groupBy(*reports.FEED_KEY)
        .agg(count("*").alias("files"), latest_file.alias("newest"))
        .select(
            *reports.FEED_KEY,
            "files",
            "newest.file_id",
            "newest.file_name",
            "newest.loaded_at",
        )
        .withColumn(
            "age_days", datediff(lit(settings.run_date), col("loaded_at").cast("date"))
        )
        .withColumn(
            "fresh", reports.is_fresh(settings.run_date, settings.max_file_age_days)
        )
    )


def report_file_validation(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate every landed file against its report's layout, and quarantine those that fail.

    The ``verdict`` is ``unknown_report``, ``empty``, ``undecodable``, ``missing_header`` or ``ok``.
    """
    run = Run(spark, input_dir, settings)
    validation_results = reports.get_validation_results_with_counts(
        reports.decode(run.table("report_files"), with_rows=False)
    )
    published = run.publish(
        FILE_VALIDATION_RESULTS, validation_results.drop("loaded_at")
    )
    run.quarantine(
        "report_files", published.where(~reports.is_valid_file()).drop("data_rows")
    )
    return published


def report_layout_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect schema drift: headers ``added``, ``removed`` or ``moved`` between consecutive downloads of a feed.

    ``listed`` flags headers that the report's layout requires, whose removal breaks an indicator. Files that cannot
    be decoded or have none of the required headers are skipped as failed downloads, not treated as new layouts.
    Reports whose columns are addressed by letter have no headers to compare.
    """

    def read_header_positions(table: str) -> DataFrame:
        reports_with_headers = [
            report
            for report, layout in LAYOUTS_BY_TABLE[table].items()
            if layout.header_row is not None
        ]
        decoded = reports.decode_reports(
            read_table(spark, input_dir, table), *reports_with_headers, with_rows=False
        )
        return reports.get_header_positions(decoded)

    files = union_by_name(
        map(read_header_positions, list_file_tables(spark, input_dir))
    )
    files = materialize(
        files.where(
            reports.is_valid_file()
            | (col("missing_headers") < size(_required_headers()))
        )
    )
    files_with_previous = with_sequence(
        files, reports.FEED_KEY, ["loaded_at", "file_id"], carry=["file_id", "columns"]
    )
    positions = map_zip_with(
        "previous.columns", "columns", lambda _, old, new: array(old, new)
    )
    headers = files_with_previous.select(
        "*", explode(positions).alias("header", "places")
    )
    old_position = col("places")[0]
    new_position = col("places")[1]
    return headers.where(~old_position.eqNullSafe(new_position)).select(
        *reports.FEED_KEY,
        "file_id",
        col("previous.file_id").alias("previous_file_id"),
        "header",
        when(old_position.isNull(), "added")
        .when(new_position.isNull(), "removed")
        .otherwise("moved")
        .alias("change"),
        old_position.alias("old_column"),
        new_position.alias("new_column"),
        array_contains(_required_headers(), col("header")).alias("listed"),
    )


def _required_headers() -> Column:
    header_arrays = (
        lit([field.place for field in layout.fields]) for layout in ALL_LAYOUTS.values()
    )
    return map_from_arrays(lit(list(ALL_LAYOUTS)), array(*header_arrays))[col("report")]
