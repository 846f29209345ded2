"""Partitioned Parquet tables updated in numbered batches, for streaming and incremental loads.

Writes are idempotent: an interrupted job replays its last batch with the same rows, without data loss or duplicates.
Each table can be read by any Parquet reader.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod
from pyspark.sql.types import LongType, StringType, StructField, StructType

from caretally.filesystem import escape_glob
from caretally.functions.arguments import ColumnOrName, as_column
from caretally.operators.frames import empty_table, union_by_name
from caretally.operators.hot_keys import key_hash
from caretally.operators.joins import without_partner
from caretally.operators.sieve import Sieve
from caretally.runtime import materialize
from caretally.sinks.store import Store

_PART = StructField("part", StringType())


def by_day(timestamp: ColumnOrName) -> Column:
    """Return a daily partition value, or "none" for null dates. Works best when new rows have recent dates."""
    return coalesce(as_column(timestamp).cast("date").cast("string"), lit("none"))


def bucket_partition(*keys: str, buckets: int = 16) -> Column:
    """Return a hash partition value for keys without a date. An existing table's bucket count must not change."""
    return pmod(key_hash(keys), lit(buckets)).cast("string")


def _parts_of(rows: DataFrame, part: Column) -> list[str]:
    """Collect the distinct partition values. The result is bounded by the number of dates or buckets."""
    return [name for (name,) in rows.select(part).distinct().collect()]


class AppendTable:
    """An append-only table, partitioned by batch and optionally subpartitioned by ``part``."""

    def __init__(
        self, store: Store, name: str, schema: StructType, part: Column | None = None
    ):
        self._store = store
        self._name = name
        self._schema = schema
        self._part = part

    def has(self, batch: int) -> bool:
        """Return whether a batch is committed."""
        return self._store.has(f"{self._name}/batch={batch}")

    def append(self, batch: int, rows: DataFrame) -> None:
        """Write a batch, overwriting any earlier attempt."""
        name = f"{self._name}/batch={batch}"
        rows = rows.select(*self._schema.names)
        split_by = []
        if self._part is not None:
            rows = rows.withColumn(_PART.name, self._part).hint("rebalance", _PART.name)
            split_by = [_PART.name]
        self._store.write_files(name, rows, split_by, "parquet")
        self._store.finish(name, rows.schema, "parquet")

    def read(
        self, before: int | None = None, beside: DataFrame | None = None
    ) -> DataFrame:
        """Read the committed batches, or those numbered below ``before``, including the ``batch`` column.

        If ``beside`` is given, the scan is pruned to the partitions that its rows map to.
        """
        before = self._next_batch() if before is None else before
        schema = StructType([*self._schema, StructField("batch", LongType())])
        if not before:
            return empty_table(self._store.spark, schema)
        read_schema = StructType([*schema, _PART]) if self._part is not None else schema
        rows = self._store.spark.read.schema(read_schema).parquet(
            escape_glob(self._store.folder.path(self._name))
        )
        if beside is not None:
            rows = rows.where(col(_PART.name).isin(_parts_of(beside, self._part)))
        return rows.where(col("batch") < before).select(*schema.names)

    def _next_batch(self) -> int:
        batch_dirs = self._store.folder.glob(f"{escape_glob(self._name)}/batch=*")
        last_batch = max(
            (int(batch_dir.rpartition("=")[2]) for batch_dir in batch_dirs), default=0
        )
        return last_batch + self.has(last_batch)


class JournalledTable:
    """A table whose partitions are overwritten by numbered batches with exactly-once semantics.

    Spark's dynamic partition overwrite is not atomic, so a failure can leave some partitions old, some new and one
    missing. New data is therefore staged in a write-ahead journal, which is replayed after an interrupted overwrite.
    """

    def __init__(
        self, store: Store, name: str, split_by: str, spread_by: Sequence[str] = ()
    ):
        self._store = store
        self._name = name
        self._split_by = split_by
        self._spread_by = spread_by
        self._journal = f"{name}_journal"
        self._intent_file = f"{self._journal}/_intent.json"
        self._applied_file = f"{name}/_applied_batch"

    def recover(self) -> int | None:
        """Replay any interrupted batch and return the last batch number, or ``None`` if there is none yet."""
        intent, applied_batch = map(
            self._store.folder.read_text, (self._intent_file, self._applied_file)
        )
        try:
            batch, partitions = json.loads(intent)
        except json.JSONDecodeError:
            return int(applied_batch) if applied_batch else None
        if applied_batch != str(batch):
            self._apply(batch, partitions)
        return batch

    def replace(
        self,
        batch: int,
        rows: DataFrame,
        partitions: Sequence[str] = (),
        gathered: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``rows`` and truncate any others listed in ``partitions``.

        The rows may be derived from the table itself. Set ``gathered`` to skip the shuffle if they are already
        clustered by partition.
        """
        self._store.write(self._journal, rows)
        self._store.folder.write_text(
            self._intent_file, json.dumps([batch, list(partitions)])
        )
        self._apply(batch, partitions, gathered)

    def read(self) -> DataFrame:
        """Read the whole table."""
        return self._store.read(self._name)

    def _apply(
        self, batch: int, partitions: Sequence[str], gathered: bool = False
    ) -> None:
        rows = self._store.read(self._journal)
        self._store.replace_partitions(
            self._name, rows, [self._split_by], self._spread_by, gathered
        )
        written_partitions = _parts_of(rows, col(self._split_by)) if partitions else []
        for partition in set(partitions) - set(written_partitions):
            empty_df = rows.drop(self._split_by).limit(0)
            self._store.write_files(
                f"{self._name}/{self._split_by}={partition}", empty_df, [], "parquet"
            )
        self._store.folder.write_text(self._applied_file, str(batch))


class KeyedTable:
    """A table with one row per key, partitioned by a key-derived ``part``. Batches rewrite only affected partitions."""

    def __init__(
        self,
        store: Store,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        part: Column,
    ):
        self._store = store
        self._name = name
        self._schema = schema
        self._keys = keys
        self._part = part
        self._table = JournalledTable(store, name, _PART.name, keys)

    def last_batch(self) -> int | None:
        """Return the last batch number, first recovering that batch if it was interrupted."""
        return self._table.recover()

    def merge(
        self,
        batch: int,
        rows: DataFrame,
        merged: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions that ``rows`` map to with ``merged(existing_rows, rows)``.

        Batch numbers must increase. A replayed batch changes nothing, but its rows are still evaluated because a
        streaming query needs that to commit its state.
        """
        if prepared := self._open(batch, rows):
            existing_rows, rows, partitions = prepared
            self._table.replace(
                batch, self._filed(merged(existing_rows, rows)), partitions
            )

    def upsert(
        self,
        batch: int,
        rows: DataFrame,
        delete_where: Column | None = None,
        unaffected: DataFrame | None = None,
    ) -> None:
        """Upsert rows by key. An input row that matches ``delete_where`` deletes the existing row instead.

        Batch numbers work as in ``merge``. Existing rows that the key prefilter rules out are copied without a shuffle.
        A caller that derived the next batch from the existing rows can skip that lookup by passing ``unaffected``:
        all rows in the affected partitions that the batch does not replace. Deletes always require the lookup.
        """
        if (
            unaffected is not None
            and delete_where is None
            and self.last_batch() == batch - 1
        ):
            prepared = unaffected, rows, []
        elif not (prepared := self._open(batch, rows)):
            return
        existing_rows, changes, partitions = prepared
        to_shuffle = (
            changes
            if delete_where is None
            else changes.where(~delete_where.eqNullSafe(True))
        )
        if partitions:
            key_filter = Sieve(changes, self._keys)
            to_shuffle = union_by_name(
                [
                    without_partner(
                        key_filter.passing(existing_rows), changes, self._keys
                    ),
                    to_shuffle,
                ]
            )
            existing_rows = key_filter.held_back(existing_rows)
        output_rows = union_by_name(
            [
                self._filed(existing_rows),
                self._filed(to_shuffle).hint("rebalance", _PART.name),
            ]
        )
        self._table.replace(batch, output_rows, partitions, gathered=True)

    def read(self, beside: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or only the partitions that the rows of ``beside`` map to."""
        if not self._store.has(self._name):
            return empty_table(self._store.spark, self._schema)
        return (
            self._table.read().drop(_PART.name)
            if beside is None
            else self._read(_parts_of(beside, self._part))
        )

    def _open(
        self, batch: int, rows: DataFrame
    ) -> tuple[DataFrame, DataFrame, list[str]] | None:
        """Return (existing rows, batch rows, partitions) for the affected partitions, or ``None`` on a replay."""
        last_batch = self.last_batch()
        if last_batch is None:
            return empty_table(self._store.spark, self._schema), rows, []
        rows = materialize(rows)
        if batch <= last_batch:
            return None
        partitions = _parts_of(rows, self._part)
        return self._read(partitions), rows, partitions

    def _filed(self, rows: DataFrame) -> DataFrame:
        typed_rows = rows.select(
            *(
                col(field.name).cast(field.dataType.simpleString())
                for field in self._schema
            )
        )
        return typed_rows.withColumn(_PART.name, self._part)

    def _read(self, partitions: list[str]) -> DataFrame:
        return (
            self._table.read().where(col(_PART.name).isin(partitions)).drop(_PART.name)
        )
