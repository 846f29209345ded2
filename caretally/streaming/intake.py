"""Streaming ingestion of report files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from caretally.operators.aggregates import sum_aggs
from caretally.run import Run
from caretally.runtime import run_concurrently, materialize
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.batches import AppendTable, KeyedTable, bucket_partition
from caretally.sinks.store import Store
from caretally.sources import reports
from caretally.streaming.flows import Flow, run_available_now

INTAKE_FOLDER = "live_report_intake"

_FILE_SCHEMA = "file_id long, report string, source string, loaded_at timestamp_ntz"
_REJECTED_SCHEMA = f"{_FILE_SCHEMA}, verdict string, missing_headers int"
_LINES_SCHEMA = f"{_FILE_SCHEMA}, line string, row_no long, cells array<string>, numeric array<boolean>"
_FEEDS_SCHEMA = (
    "report string, source string, files long, rejected long,"
    "current struct<loaded_at: timestamp_ntz, file_id: long, data_rows: long, batch: long>"
)


class IntakeState:
    """Persisted ingestion state: each feed's counts and current file, staged rows and rejected files."""

    def __init__(self, store: Store):
        self._spark = store.spark
        self.feeds = KeyedTable(
            store,
            "feeds",
            StructType.fromDDL(_FEEDS_SCHEMA),
            reports.FEED_KEY,
            bucket_partition(*reports.FEED_KEY),
        )
        self.rejected = AppendTable(
            store, "quarantine", StructType.fromDDL(_REJECTED_SCHEMA)
        )
        self._lines = AppendTable(store, "staged", StructType.fromDDL(_LINES_SCHEMA))

    def take_in(self, batch_id: int, files: DataFrame) -> None:
        """Decode a batch of files once and stage the rows of those that become their feed's current file.

        Each feed's current-file pointer is updated last, so readers never see a mix of old and new rows.
        """
        if self.feeds.last_batch() == batch_id:
            return
        decoded = materialize(reports.decode(files))
        candidate_file = struct(
            "loaded_at",
            "file_id",
            "data_rows",
            lit(batch_id).cast("long").alias("batch"),
        )
        feed_updates = reports.get_validation_results_with_counts(decoded).select(
            *reports.FEED_KEY,
            lit(1).alias("files"),
            (~reports.is_valid_file()).cast("long").alias("rejected"),
            when(reports.is_valid_file(), candidate_file).alias("current"),
        )
        merged_feeds = (
            feed_updates.unionByName(self.feeds.read(beside=feed_updates))
            .groupBy(*reports.FEED_KEY)
            .agg(*sum_aggs("files", "rejected"), F.max("current").alias("current"))
        )
        run_concurrently(
            self._spark,
            partial(
                self._lines.append,
                batch_id,
                reports.get_raw_rows(decoded, merged_feeds.select("current.file_id")),
            ),
            partial(
                self.rejected.append, batch_id, reports.get_rejected_files(decoded)
            ),
        )
        self.feeds.upsert(batch_id, merged_feeds)

    def current_rows(self, report: str) -> DataFrame:
        """Return the typed rows from the current file of each of the report's feeds."""
        current_files = (
            self.feeds.read()
            .where(col("report") == report)
            .select("current.batch", "current.file_id")
        )
        return reports.parse_typed_rows(
            self._lines.read().join(current_files, ["batch", "file_id"], "left_semi"),
            report,
        )


def stream_report_intake(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate and decode each file on arrival, stage every feed's rows, and return the state of the feeds.

    A feed's current file is its latest valid one; neither an invalid file nor a late-arriving older file
    replaces it. Use ``IntakeState.current_rows`` to read the staged rows.
    """
    run = Run(spark, input_dir, settings, INTAKE_FOLDER)
    intake = IntakeState(run.store)
    run_available_now(run, Flow("files", run.stream("report_files"), intake.take_in))
    return intake.feeds.read().select(
        *reports.FEED_KEY,
        "files",
        "rejected",
        col("current.file_id").alias("current_file_id"),
        col("current.data_rows").alias("current_rows"),
    )
