"""Read and write named tables under a single output directory."""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from caretally.filesystem import Folder, escape_glob
from caretally.functions.arguments import quoted
from caretally.runtime import task_count
from caretally.settings import FileFormat

# Holds a table's format and schema. It is written last, so it also serves as the commit marker.
SCHEMA_FILE = "_schema.json"

# Spreadsheet-compatible CSV that round-trips unchanged. Null is written as an empty field and an empty string
# as two quotes; the reader distinguishes them only if its nullValue sentinel never occurs in the data.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
_READ_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    },
}


class MissingTableError(LookupError):
    """Raised when a table expected from an upstream step is missing or incomplete."""


class Store:
    """Manages tables that Spark writes to subdirectories of ``root``, leaving other contents untouched."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    def has(self, name: str) -> bool:
        """Return whether the table exists and was written completely."""
        return bool(self.folder.read_text(f"{name}/{SCHEMA_FILE}"))

    def describe(self, name: str) -> tuple[FileFormat, StructType]:
        """Return the file format and schema that a table was written with."""
        metadata_json = self.folder.read_text(f"{name}/{SCHEMA_FILE}")
        if not metadata_json:
            raise MissingTableError(
                f"Table {name} is missing or unfinished in {self.folder.root}."
            )
        metadata = json.loads(metadata_json)
        return metadata["format"], StructType.fromJson(metadata["schema"])

    def read(self, name: str) -> DataFrame:
        """Read a table with its saved schema, even if it is empty."""
        file_format, schema = self.describe(name)
        path = escape_glob(self.folder.path(name))
        df = self.spark.read.load(
            path, file_format, schema, **_READ_OPTIONS[file_format]
        )
        return df.select(*map(quoted, schema.names))

    def read_csv_folders(
        self, name: str, pattern: str, schema: StructType
    ) -> DataFrame:
        """Read CSV files from the subdirectories matching ``pattern``. Headers that differ from the schema fail."""
        root = self.folder.path(name)
        reader = self.spark.read.options(
            basePath=root, enforceSchema="false", **_READ_OPTIONS["csv"]
        )
        return reader.load(f"{escape_glob(root)}/{pattern}", "csv", schema)

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: FileFormat = "parquet",
    ) -> DataFrame:
        """Overwrite a table and read it back.

        With ``partition_by``, each partition is written as a single file. This suits aggregate tables; use
        ``caretally.sinks.worklists`` for data that may have skewed partitions.
        """
        self.write_files(
            name, self._by_folder(df, partition_by), partition_by, file_format
        )
        self.finish(name, df.schema, file_format)
        return self.read(name)

    def write_files(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        file_format: FileFormat,
        replace: bool = True,
    ) -> None:
        """Overwrite or append data files without repartitioning or sorting. Call ``finish`` to commit the table."""
        writer = df.write.options(
            partitionOverwriteMode="static", **_WRITE_OPTIONS[file_format]
        )
        writer.save(
            self.folder.path(name),
            file_format,
            "overwrite" if replace else "append",
            list(partition_by),
        )

    def finish(self, name: str, schema: StructType, file_format: FileFormat) -> None:
        """Commit a table by writing its schema file."""
        metadata = {"format": file_format, "schema": schema.jsonValue()}
        self.folder.write_text(f"{name}/{SCHEMA_FILE}", json.dumps(metadata))

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        spread_by: Sequence[str] = (),
        pre_partitioned: bool = False,
    ) -> None:
        """Overwrite only the partitions present in ``df``.

        With ``spread_by``, large partitions are split across tasks by those columns, which scans the input twice.
        Set ``pre_partitioned`` to skip the shuffle if the rows are already clustered by partition.
        """
        if spread_by and not pre_partitioned:
            df = df.repartitionByRange(
                task_count(self.spark), *partition_by, xxhash64(*spread_by)
            )
        elif not pre_partitioned:
            df = self._by_folder(df, partition_by)
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.folder.path(name), "overwrite", list(partition_by))
        if not self.has(name):
            self.finish(name, df.schema, "parquet")

    def _by_folder(self, df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        """Distribute output partitions across tasks, since opening files dominates the cost of small partitions."""
        return (
            df.repartition(task_count(self.spark), *partition_by)
            if partition_by
            else df
        )
