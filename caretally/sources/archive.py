"""Download archive: a table of files partitioned by report and date.

Jobs need today's files or the latest file per feed, out of years of history. With this layout, an age limit is a
partition filter, and the latest files are found by dynamic partition pruning against a small table of feeds. The
archive directory can be used as the input of any job that reads files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, concat_ws, lit
from pyspark.sql.types import StructType

from caretally.sinks.batches import KeyedTable
from caretally.sinks.store import Store
from caretally.sources import reports
from caretally.sources.landing import SPLIT_URI
from caretally.sources.loads import LoadLedger
from caretally.sources.tables import ARCHIVE_PARTITION_COLUMNS, read_table

_FILE_SCHEMA = "report string, source string, file_id long, loaded_at timestamp_ntz, report_folder string, snapshot_date date"


class Archive:
    """A table of archived files, with a companion table that tracks the latest file per feed."""

    def __init__(self, store: Store, table: str):
        self._store = store
        self._table = table
        self._feeds = f"newest/{table}"
        self._newest = KeyedTable(
            store,
            self._feeds,
            StructType.fromDDL(_FILE_SCHEMA),
            reports.FEED_KEY,
            col("report_folder"),
        )

    def exists(self) -> bool:
        """Return whether this archive exists in the store."""
        return self._store.has(self._feeds) and self._store.has(
            f"{self._table}.parquet"
        )

    def take_in(self, input_dir: str) -> None:
        """Ingest downloads not yet archived, including late arrivals. Archived files are never rewritten.

        Each load has its own subpartition within each date, so retrying an interrupted load overwrites only those.
        """
        ledger = LoadLedger(self._store, f"loads/{self._table}", input_dir, self._table)
        for load_id, files in ledger.pending(self._newest.last_batch()):
            load_df = files.drop(SPLIT_URI).withColumn("load", lit(load_id))
            self._store.replace_partitions(
                f"{self._table}.parquet",
                load_df,
                [*ARCHIVE_PARTITION_COLUMNS, "load"],
                ["file_id"],
            )
            self._newest.merge(load_id, files.drop("content"), reports.newest_of_both)

    def files(self) -> DataFrame:
        """Return all archived downloads."""
        return read_table(self._store.spark, self._store.folder.root, self._table)

    def feeds(self) -> DataFrame:
        """Return every feed that has ever been archived."""
        return self._newest.read().select(*reports.FEED_KEY)

    def newest_files(self) -> DataFrame:
        """Return the latest download for each feed, scanning only the partitions that contain one."""
        latest = self._newest.read()
        # The broadcast is bounded by reports x days. Spark uses it for partition pruning only if it has its own filter.
        partitions = broadcast(
            latest.select(_partition_key().alias("wanted"))
            .where(col("wanted") != "")
            .distinct()
        )
        candidates = self.files().join(
            partitions, _partition_key() == col("wanted"), "left_semi"
        )
        return candidates.join(latest, ["file_id", "loaded_at"], "left_semi").select(
            *candidates.columns
        )


def _partition_key() -> Column:
    """Build a composite partition key. Pruning per column would scan every report on every feed's latest date."""
    return concat_ws("/", *ARCHIVE_PARTITION_COLUMNS)
