"""Merge overlapping snapshots into deduplicated row tables.

An *entry* is keyed by feed, row values and occurrence number among identical rows in a file, in row order. A row that
is downloaded again therefore adds no entry, while duplicates within one file remain separate entries.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, struct
from pyspark.sql.types import StructType

from caretally.operators.aggregates import sum_aggs
from caretally.operators.frames import union_by_name
from caretally.operators.hot_keys import key_hash
from caretally.operators.joins import join_null_safe
from caretally.run import Run
from caretally.runtime import run_concurrently, materialize_as_table
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.batches import AppendTable, KeyedTable, bucket_partition
from caretally.sinks.store import Store
from caretally.sources import reports
from caretally.sources.layouts import ALL_LAYOUTS, KIND_TYPES, LAYOUTS_BY_TABLE
from caretally.sources.loads import LoadLedger

ROW_LOG_FOLDER = "download_row_log"

_FILE_SCHEMA = "report string, source string, loaded_at timestamp_ntz, file_id long"
_SEEN_STATS_SCHEMA = (
    "first_seen struct<loaded_at: timestamp_ntz, file_id: long, place: long>,"
    "last_seen struct<loaded_at: timestamp_ntz, file_id: long>, files long"
)


class ReportLog:
    """One report's entries with their typed values, first-seen and last-seen files, and file counts."""

    def __init__(self, store: Store, report: str):
        fields = ALL_LAYOUTS[report].fields
        self._report = report
        self._values = [field.name for field in fields]
        self._entry = ["source", *self._values, "occurrence"]
        values_ddl = ", ".join(
            f"{field.name} {KIND_TYPES[field.kind]}" for field in fields
        )
        schema = StructType.fromDDL(
            f"source string, {values_ddl}, occurrence long, {_SEEN_STATS_SCHEMA}"
        )
        self.entries = KeyedTable(
            store, f"entries/{report}", schema, self._entry, bucket_partition("source")
        )

    def merge(self, batch_id: int, decoded: DataFrame) -> None:
        """Upsert entries from files not in any earlier batch. Merging uses min, max and sum, so order is irrelevant."""
        occurrence_window = Window.partitionBy("file_id", *self._values).orderBy(
            "sheet_row"
        )
        updates = reports.parse_typed_rows(
            decoded, self._report, more=["loaded_at"]
        ).select(
            "source",
            *self._values,
            row_number().over(occurrence_window).cast("long").alias("occurrence"),
            struct("loaded_at", "file_id", col("sheet_row").alias("place")).alias(
                "first_seen"
            ),
            struct("loaded_at", "file_id").alias("last_seen"),
            lit(1).cast("long").alias("files"),
        )
        self.entries.merge(batch_id, updates, self._merged)

    def _merged(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        first_seen = F.min("first_seen").alias("first_seen")
        last_seen = F.max("last_seen").alias("last_seen")
        return (
            union_by_name([existing, updates])
            .groupBy(key_hash(self._entry), *self._entry)
            .agg(first_seen, last_seen, *sum_aggs("files"))
        )


def download_row_log(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    cutoffs: Sequence[date] | None = None,
) -> DataFrame:
    """Incrementally merge new downloads into one entry table per report, and return when each entry was seen.

    ``cutoffs`` are the batch boundaries; the default separates the backlog from the run date's files. Each file is
    counted once, however late it arrives, and invalid files are quarantined. Use ``ReportLog`` to read entry values.
    """
    run = Run(spark, input_dir, settings, ROW_LOG_FOLDER)
    cutoffs = (settings.run_date,) if cutoffs is None else cutoffs
    return union_by_name(
        run_concurrently(
            spark,
            *(
                partial(_build_row_log, run, table, cutoffs)
                for table in LAYOUTS_BY_TABLE
            ),
        )
    )


def _build_row_log(run: Run, table: str, cutoffs: Sequence[date]) -> DataFrame:
    store = run.store
    layouts = LAYOUTS_BY_TABLE[table]
    logs = {report: ReportLog(store, report) for report in layouts}
    latest_files_table = KeyedTable(
        store,
        f"newest/{table}",
        StructType.fromDDL(_FILE_SCHEMA),
        reports.FEED_KEY,
        col("report"),
    )
    quarantine_table = AppendTable(
        store,
        f"quarantine/{table}",
        StructType.fromDDL(f"{_FILE_SCHEMA}, verdict string"),
    )

    for batch_id, files in LoadLedger(
        store, f"loads/{table}", run.input_dir, table
    ).pending(latest_files_table.last_batch(), cutoffs):
        decoded = materialize_as_table(reports.decode(files, layouts, selected=True))
        merge_tasks = (partial(log.merge, batch_id, decoded) for log in logs.values())
        run_concurrently(
            run.spark,
            partial(
                quarantine_table.append, batch_id, reports.get_rejected_files(decoded)
            ),
            *merge_tasks,
        )
        latest_files_table.merge(
            batch_id, reports.get_latest_valid_files(decoded), reports.newest_of_both
        )

    common_columns = ("source", "occurrence", "first_seen", "last_seen", "files")
    entries = union_by_name(
        log.entries.read().select(lit(report).alias("report"), *common_columns)
        for report, log in logs.items()
    )
    latest_files = latest_files_table.read().select(
        *reports.FEED_KEY, col("file_id").alias("newest_file")
    )
    return join_null_safe(entries, latest_files, reports.FEED_KEY, "inner").select(
        *reports.FEED_KEY,
        "first_seen.file_id",
        "first_seen.place",
        "occurrence",
        "first_seen.loaded_at",
        col("last_seen.loaded_at").alias("last_seen_at"),
        "files",
        (col("last_seen.file_id") == col("newest_file")).alias("in_newest"),
    )
