"""Bucketed staging tables that can be joined to each other without a shuffle.

Spark reads bucketing metadata only from its catalog. Each table is registered as an external table just long enough
to write or open it, so later sessions need no metastore and no catalog entries are left behind.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from caretally.functions.arguments import quoted
from caretally.sinks.store import Store

_BUCKETS_FILE = "_buckets.json"
# Unless this option is disabled, Spark interprets brackets in a table location as a glob pattern.
_GLOBBING = "__globPaths__"


class BucketedTable:
    """A Parquet table bucketed and sorted by ``keys``, with one file per bucket. The keys should not be skewed."""

    def __init__(self, store: Store, name: str, keys: Sequence[str]):
        self._store = store
        self._name = name
        self._keys = list(keys)
        self._location = f"{store.folder.qualified_root()}/{name}"

    def buckets(self) -> int | None:
        """Return the table's bucket count, or ``None`` if the table is missing or incomplete."""
        is_complete = self._store.has(self._name)
        return (
            json.loads(self._store.folder.read_text(f"{self._name}/{_BUCKETS_FILE}"))
            if is_complete
            else None
        )

    def write(self, df: DataFrame, num_buckets: int) -> None:
        """Overwrite the table. Each task writes one bucket, since repartitioning and bucketing use the same hash."""
        writer = (
            df.repartition(num_buckets, *self._keys)
            .write.bucketBy(num_buckets, self._keys)
            .sortBy(self._keys)
        )
        with _temporary_table_name(self._store.spark) as temp_table:
            writer.option(_GLOBBING, False).saveAsTable(
                temp_table, "parquet", "overwrite", path=self._location
            )
        self._store.folder.write_text(
            f"{self._name}/{_BUCKETS_FILE}", json.dumps(num_buckets)
        )
        self._store.finish(self._name, df.schema, "parquet")

    def read(self) -> DataFrame:
        """Read the table with its bucketing and sort order visible to Spark."""
        spark, (_, schema) = self._store.spark, self._store.describe(self._name)
        keys = ", ".join(map(quoted, self._keys))
        path = json.dumps(self._location, ensure_ascii=False)
        with _temporary_table_name(spark) as temp_table:
            spark.sql(
                f"CREATE TABLE {temp_table} ({schema.toDDL()}) USING parquet OPTIONS ({_GLOBBING} false) LOCATION {path}"
                f" CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets()} BUCKETS"
            )
            return spark.table(temp_table)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Dropping an external table keeps its files."""
    name = f"caretally_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
