"""Archive downloads partitioned by report and date, so that jobs can prune old partitions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from caretally.operators.frames import union_by_name
from caretally.run import Run
from caretally.runtime import run_concurrently
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.store import Store
from caretally.sources.archive import Archive
from caretally.sources.tables import ARCHIVE_PARTITION_COLUMNS, list_file_tables

ARCHIVE_FOLDER = "archive"


def get_or_refresh_archive(
    spark: SparkSession,
    source_dir: str,
    settings: Settings,
    table: str = "report_files",
) -> Archive:
    """Return the input if it is an archive; otherwise refresh the output folder's archive from it and return that."""
    archive = Archive(Store(spark, source_dir), table)
    if not archive.exists():
        archive = Archive(Run(spark, source_dir, settings, ARCHIVE_FOLDER).store, table)
        archive.take_in(source_dir)
    return archive


def archive_downloads(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Archive all new downloads by report and date, and return the file and source counts per partition.

    The archive is written to the ``archive`` folder in the output. Jobs that need fresh files can use it as their
    input to read only the most recent partitions.
    """

    def archive_and_summarize(table: str) -> DataFrame:
        files = get_or_refresh_archive(spark, input_dir, settings, table).files()
        counts = count("*").alias("files"), count_distinct("source").alias("sources")
        return files.groupBy(
            lit(table).alias("table_name"), *ARCHIVE_PARTITION_COLUMNS
        ).agg(*counts)

    return union_by_name(
        run_concurrently(
            spark,
            *(
                partial(archive_and_summarize, table)
                for table in list_file_tables(spark, input_dir)
            )
        )
    )
