"""Split a table into the successive batches that an incremental job merges.

New rows are identified by a ledger rather than a watermark, as a row may land long after others with a later
``loaded_at``. The ledger tracks fully merged files, which need not be reopened, and the ids of merged rows, so a
rewritten or redelivered file adds only rows that have not been merged yet. The ids are partitioned by load date, so
checking a batch scans only the partitions for its own dates, however much history the ledger holds.
"""

from collections.abc import Iterator, Sequence
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_micros
from pyspark.sql.types import StructType

from caretally.filesystem import escape_glob
from caretally.functions.dates import timestamp_ntz_literal
from caretally.operators.joins import having_key_in
from caretally.runtime import materialize
from caretally.sinks.batches import AppendTable, by_day
from caretally.sinks.store import MissingTableError, Store
from caretally.sources.tables import SCHEMAS, is_landing_folder, read_table


class LoadLedger:
    """Tracks which files and rows of a source table have been merged. Its state is stored under ``name``."""

    def __init__(self, store: Store, name: str, input_dir: str, table: str):
        self._store = store
        self._input_dir = input_dir
        self._table = table
        self._files = f"{name}/files"
        id_schema = StructType.fromDDL(
            f"{next(iter(SCHEMAS[table]))} long, loaded_at timestamp_ntz"
        )
        self._row_id = id_schema.names
        self._rows = AppendTable(store, f"{name}/rows", id_schema, by_day("loaded_at"))

    def pending(
        self, last_merged_id: int | None, cutoffs: Sequence[date | datetime] = ()
    ) -> Iterator[tuple[int, DataFrame]]:
        """Yield ``(batch_id, rows)`` for the rows not in any batch up to and including ``last_merged_id``.

        There is one batch before each cutoff and one for the remainder. Empty batches are skipped, except that
        batch 0 always exists. The caller must commit each batch under its id before requesting the next.
        An uncommitted batch is replayed with the same rows.
        """
        next_batch_id = 0 if last_merged_id is None else last_merged_id + 1
        if next_batch_id and not self._rows.has(last_merged_id):
            raise MissingTableError(
                f"The ledger of merged {self._table} is incomplete; use a new output folder."
            )
        if is_landing_folder(self._store.spark, self._input_dir, self._table):
            yield from self._cut(
                read_table(self._store.spark, self._input_dir, self._table),
                next_batch_id,
                cutoffs,
            )
            return

        # List the files first, so that none is recorded in the ledger without being read.
        all_files = new_files = self._listing()
        if next_batch_id and self._store.has(self._files):
            new_files = all_files.join(
                self._store.read(self._files), all_files.columns, "left_anti"
            )
        file_count, min_modified, max_modified = new_files.agg(
            count("*"), F.min("modified"), F.max("modified")
        ).first()
        if file_count:
            is_new = _file_modification_time().between(min_modified, max_modified)
            rows = read_table(
                self._store.spark, self._input_dir, self._table, of_files=is_new
            )
            yield from self._cut(
                self._once_each(rows) if file_count > 1 else rows,
                next_batch_id,
                cutoffs,
            )
            self._store.write(self._files, all_files)

    def _cut(
        self, rows: DataFrame, next_batch_id: int, cutoffs: Sequence[date]
    ) -> Iterator[tuple[int, DataFrame]]:
        if self._rows.has(next_batch_id):
            replay_ids = self._rows.read(before=next_batch_id + 1).where(
                col("batch") == next_batch_id
            )
            yield next_batch_id, having_key_in(rows, replay_ids, self._row_id)
            next_batch_id += 1
        if next_batch_id:
            ids = rows.select(*self._row_id)
            unmerged_ids = materialize(
                ids.join(
                    self._rows.read(next_batch_id, beside=ids),
                    self._row_id,
                    "left_anti",
                )
            )
            rows = materialize(having_key_in(rows, unmerged_ids, self._row_id))

        batch_filters = [
            _loaded_between(*bounds)
            for bounds in pairwise([None, *sorted(cutoffs, key=str), None])
        ]
        row_counts = rows.agg(*map(count_if, batch_filters)).first()
        batch_filters = [
            batch_filter
            for index, batch_filter in enumerate(batch_filters)
            if row_counts[index] or index == next_batch_id == 0
        ]
        for batch_id, batch_filter in enumerate(batch_filters, next_batch_id):
            self._rows.append(batch_id, rows.where(batch_filter))
            yield batch_id, rows.where(batch_filter)

    def _once_each(self, rows: DataFrame) -> DataFrame:
        """Deduplicate by row id. Overlapping files are rare, so full rows are shuffled only if duplicate ids exist."""
        duplicate_ids = rows.groupBy(*self._row_id).count().where(col("count") > 1)
        return rows if duplicate_ids.isEmpty() else rows.dropDuplicates(self._row_id)

    def _listing(self) -> DataFrame:
        files = self._store.spark.read.load(
            escape_glob(f"{self._input_dir}/{self._table}.parquet"), "binaryFile"
        )
        return files.select(
            "_metadata.file_path",
            "_metadata.file_size",
            _file_modification_time().alias("modified"),
        )


def _file_modification_time() -> Column:
    return unix_micros("_metadata.file_modification_time")


def _loaded_between(start: date | None, end: date | None) -> Column:
    """Build the filter ``start <= loaded_at < end``. Both bounds are optional and are pushed down to the scan."""
    start_filter = (
        lit(True) if start is None else col("loaded_at") >= timestamp_ntz_literal(start)
    )
    return (
        start_filter
        if end is None
        else start_filter & (col("loaded_at") < timestamp_ntz_literal(end))
    )
