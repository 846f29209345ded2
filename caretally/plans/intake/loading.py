"""Load landed report files into typed tables. Invalid files are quarantined and never fail a job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from caretally.functions.predicates import all_not_null
from caretally.operators.changes import apply_changes, diff_snapshots
from caretally.operators.dedupe import first_per_key
from caretally.operators.joins import having_key_in
from caretally.run import Run
from caretally.runtime import materialize
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.outputs import Table
from caretally.sinks.store import Store
from caretally.sources import reports
from caretally.sources.archive import Archive

CHECKUP_ROWS = Table("checkup_workbook_rows")
PRESCRIPTION_ROWS = Table("prescription_workbook_rows")
BOOKING_ROWS = Table("booking_workbook_rows")
VISIT_ROWS = Table("visit_csv_rows")
CURRENT_CARE_CARDS = Table("current_care_cards")
PREVIOUS_SNAPSHOT_CARDS = Table("care_card_snapshots/previous")
SNAPSHOT_CHANGES = Table("care_card_snapshots/changes")
MERGED_SNAPSHOT_CARDS = Table("care_card_snapshots/merged")

SNAPSHOT_KEY_COLUMNS = ("source", "record_no", "diagnosis")
SNAPSHOT_VALUE_COLUMNS = ("org_id", "patient_short", "age", "opened_on", "removed_on")

# Number of invalid files tolerated among a feed's latest downloads before a second pass over older files is needed.
_FALLBACK_FILE_COUNT = 2


def decode_fresh_files(
    files: DataFrame, settings: Settings, *report_names: str
) -> DataFrame:
    """Decode and materialize the given reports' files that are within their age limit. Older ones are never decoded."""
    fresh_files = reports.filter_fresh_files(
        files, settings.run_date, settings.max_file_age_days
    )
    return materialize(
        reports.decode_reports(
            fresh_files, *report_names, with_extras=True, selected=True
        )
    )


def decode_latest_files(files: DataFrame, report: str, count: int) -> DataFrame:
    """Decode enough of a report's files to include each feed's latest ``count`` valid files, however old they are.

    The latest few are decoded first. Older files are decoded only for feeds that still have too few valid ones.
    """
    files = reports.filter_files_by_report(files, report)
    candidate_count = count + _FALLBACK_FILE_COUNT
    latest_files = materialize(
        reports.get_latest_files_per_feed(files.drop("content"), candidate_count)
    )
    candidate_files = having_key_in(files, latest_files, ["snapshot_date", "file_id"])
    decoded = materialize(
        reports.decode_reports(candidate_files, report, selected=True)
    )

    needs_older_files = (F.count("*") == candidate_count) & (
        count_if(reports.is_valid_file()) < count
    )
    incomplete_feeds = (
        reports.verdicts(decoded)
        .groupBy(*reports.FEED_KEY)
        .agg(needs_older_files.alias("is_short"))
        .where("is_short")
    )
    if incomplete_feeds.isEmpty():
        return decoded
    older_files = having_key_in(files, incomplete_feeds, reports.FEED_KEY).join(
        latest_files, "file_id", "left_anti"
    )
    return decoded.unionByName(materialize(reports.decode_reports(older_files, report)))


def feeds_to_refetch(
    run: Run, table: str, report_names: Sequence[str], selected_files: DataFrame
) -> DataFrame:
    """Return the given reports' feeds that have no selected file. An archive lists its feeds without a file scan."""
    archive = Archive(Store(run.spark, run.input_dir), table)
    feeds = (
        archive.feeds()
        if archive.exists()
        else run.table(table).select(*reports.FEED_KEY).distinct()
    )
    return feeds.where(col("report").isin(*report_names)).join(
        selected_files, list(reports.FEED_KEY), "left_anti"
    )


def parse_visit_rows(decoded: DataFrame) -> DataFrame:
    """Parse typed visit rows, with the ``record_index`` that determines which of a patient's visits is listed first."""
    return reports.parse_typed_rows(decoded, "visits").withColumnRenamed(
        "sheet_row", "record_index"
    )


def _decode_all(run: Run, report: str) -> DataFrame:
    return materialize(reports.decode_reports(run.table("report_files"), report))


def load_checkup_workbooks(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load all valid check-up workbooks into one table, resolving columns by header."""
    run = Run(spark, input_dir, settings)
    decoded = _decode_all(run, "checkups")
    with run.quarantining(checkup_files=reports.get_rejected_files(decoded)):
        return run.publish(
            CHECKUP_ROWS, reports.parse_typed_rows(decoded, "checkups").drop("source")
        )


def load_prescription_workbooks(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the data rows of all valid prescription workbooks into one table, tagging each row with its facility."""
    run = Run(spark, input_dir, settings)
    decoded = _decode_all(run, "prescriptions")
    with run.quarantining(prescription_files=reports.get_rejected_files(decoded)):
        return run.publish(
            PRESCRIPTION_ROWS,
            reports.parse_typed_rows(decoded, "prescriptions").drop("source"),
        )


def load_booking_workbooks(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the data rows of all valid booking workbooks into one table. Subtotal rows are left for later cleaning."""
    run = Run(spark, input_dir, settings)
    decoded = _decode_all(run, "bookings")
    with run.quarantining(booking_files=reports.get_rejected_files(decoded)):
        return run.publish(
            BOOKING_ROWS, reports.parse_typed_rows(decoded, "bookings").drop("source")
        )


def load_visit_csv(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load all valid visit CSV files into one table, preserving record order.

    Records with too many or too few fields are quarantined and keep their record index.
    """
    run = Run(spark, input_dir, settings)
    decoded = _decode_all(run, "visits")
    rejected = reports.get_rejected_files(decoded)
    malformed = reports.get_malformed_records(decoded)
    with run.quarantining(visit_files=rejected, visit_records=malformed):
        return run.publish(VISIT_ROWS, parse_visit_rows(decoded).drop("source"))


def load_fresh_care_cards(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the current care-card table from each feed's latest valid workbook within the age limit.

    The limit is configurable and defaults to two weeks. Feeds without such a file are listed for refetching.
    """
    run = Run(spark, input_dir, settings)
    decoded = decode_fresh_files(run.table("report_files"), settings, "care_cards")
    selected_files = reports.get_latest_valid_files(decoded)
    with run.quarantining(
        care_card_feeds=feeds_to_refetch(
            run, "report_files", ["care_cards"], selected_files
        )
    ):
        return run.publish(
            CURRENT_CARE_CARDS,
            reports.parse_typed_rows(decoded, "care_cards", selected_files),
        )


def get_last_two_snapshots(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the previous and latest care-card snapshots for feeds with at least two valid files.

    Duplicate cards within a file are resolved by keeping the first row.
    """
    files = reports.get_latest_valid_files(decoded, count=2)
    paired_files = files.withColumn(
        "files", F.count("*").over(Window.partitionBy(*reports.FEED_KEY))
    ).where("files = 2")
    rows = reports.parse_typed_rows(decoded, "care_cards").where(
        all_not_null(SNAPSHOT_KEY_COLUMNS)
    )
    snapshot_rows = rows.join(paired_files.select("file_id", "position"), "file_id")
    cards = materialize(
        first_per_key(
            snapshot_rows, ["position", *SNAPSHOT_KEY_COLUMNS], order="sheet_row"
        )
    )
    previous, latest = (
        cards.where(col("position") == rank).select(
            *SNAPSHOT_KEY_COLUMNS, *SNAPSHOT_VALUE_COLUMNS
        )
        for rank in (2, 1)
    )
    return previous, latest


def care_card_snapshot_changes(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a change log of cards ``added``, ``dropped`` and ``changed`` between each feed's two latest valid files.

    The previous snapshots are stored and the changes applied to them, so the merged table equals the latest snapshots.
    """
    run = Run(spark, input_dir, settings)
    previous, latest = get_last_two_snapshots(
        decode_latest_files(run.table("report_files"), "care_cards", count=2)
    )
    results = {
        PREVIOUS_SNAPSHOT_CARDS: previous,
        SNAPSHOT_CHANGES: diff_snapshots(previous, latest, SNAPSHOT_KEY_COLUMNS),
    }
    stored_snapshot, changes = run.publish_all(results).values()
    run.publish(
        MERGED_SNAPSHOT_CARDS,
        apply_changes(stored_snapshot, changes, SNAPSHOT_KEY_COLUMNS),
    )
    return changes
