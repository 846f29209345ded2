"""Worklists: one directory of sorted files per unit, for delivery to the head of that unit.

Rows are range-partitioned by unit and sort keys, so a large unit is written by many tasks and file name order
matches the sort order. A row's position is its row number across those files. It is computed at read time,
which avoids a second sort and never moves a whole unit into a single task.
"""

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_replace,
    row_number,
    sha2,
    substring,
    translate,
    when,
)

from caretally.filesystem import escape_glob
from caretally.operators.ordering import asc_nulls_last
from caretally.runtime import materialize, task_count
from caretally.settings import FileFormat
from caretally.sinks.store import Store

# A unit is a free-text facility name. File systems limit names to 255 bytes, and Spark escapes each of these
# characters as three bytes. A unit that is not a valid directory name is replaced by a prefix of its name plus a
# digest, and a mapping table inside the worklist restores the original.
_MAX_NAME_BYTES = 255 - len("unit=")
_ESCAPED_CHARS_PATTERN = r"""[\x00-\x1F"#%'*/:=?\\\x7F{\[\]^]"""
_READABLE_PREFIX_LENGTH = 50
_DIGEST_MARK, _DIGEST_CHARACTERS = "~", 32
_DIGEST_TABLE = "_folder_names/units"
# Approximate transliteration from the Russian alphabet to Latin letters.
_CYRILLIC = "абвгдеёжзийклмнопрстуфхцчшщъыьэюя"
_LATIN = "abvgdeejziyklmnoprstufhccss-y-eua"

# Maximum number of files for which the per-file row offsets are broadcast.
_MAX_BROADCAST_FILES = 100_000


def write_worklist(
    store: Store,
    name: str,
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    file_format: FileFormat = "parquet",
) -> None:
    """Overwrite a worklist. The ``partition_by`` columns, with ``unit`` last, are not stored in the data files."""
    materialized_df = materialize(df)
    store.write_files(
        name,
        sort_for_write(store, materialized_df, partition_by, order_by),
        partition_by,
        file_format,
    )
    write_folder_name_mapping(store, name, materialized_df, partition_by)
    store.finish(name, df.schema, file_format)


def read_worklist(store: Store, name: str, numbered: bool = False) -> DataFrame:
    """Read a worklist and restore its partition columns. If ``numbered``, add ``position`` after ``unit``."""
    df = store.read(name)
    columns = list(df.columns)
    if numbered:
        file_format, _ = store.describe(name)
        df = with_position(df, file_format, store.folder.count_files(name))
        columns.insert(columns.index("unit") + 1, "position")
    return restore_unit_names(store, name, df).select(*columns)


def sort_for_write(
    store: Store, df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition and sort rows, encoding a ``unit`` partition column as a directory name.

    Range partitioning samples the input, so materialise it first.
    """
    encoded_df = (
        df.withColumn("unit", _folder_name(store)) if "unit" in partition_by else df
    )
    sort_keys = [*partition_by, *asc_nulls_last(order_by)]
    return encoded_df.repartitionByRange(
        task_count(store.spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)


def write_folder_name_mapping(
    store: Store, name: str, df: DataFrame, partition_by: Sequence[str]
) -> None:
    """Write the mapping from hashed directory names to full unit names, if any were hashed."""
    parent_glob = "*/" * (len(partition_by) - 1)
    if store.folder.glob(f"{escape_glob(name)}/{parent_glob}unit=*{_DIGEST_MARK}*"):
        mapping_df = df.select(
            _folder_name(store).alias("unit"), col("unit").alias("full_name")
        ).distinct()
        store.write(
            f"{name}/{_DIGEST_TABLE}", mapping_df.where(col("unit") != col("full_name"))
        )


def restore_unit_names(store: Store, name: str, df: DataFrame) -> DataFrame:
    """Map the directory names in ``unit`` back to the original unit names."""
    if not store.has(f"{name}/{_DIGEST_TABLE}"):
        return df
    joined_df = df.join(store.read(f"{name}/{_DIGEST_TABLE}"), "unit", "left")
    return joined_df.withColumn("unit", coalesce("full_name", "unit")).select(
        *df.columns
    )


def _folder_name(store: Store) -> Column:
    """Return ``unit`` if it is a safe directory name, otherwise a readable prefix plus a digest.

    A leading underscore is unsafe because the name could collide with Spark's null partition name.
    """
    unit = readable_name = col("unit")
    escaped_size = octet_length(unit) + 2 * regexp_count(
        unit, lit(_ESCAPED_CHARS_PATTERN)
    )
    is_safe = escaped_size.between(1, _MAX_NAME_BYTES) & ~unit.rlike(
        rf"\A_|{_DIGEST_MARK}|\x00|\._COPYING_"
    )
    if not store.folder.allows_unicode_names():
        warnings.warn(
            "This JVM has no UTF-8 locale, so unit folders are named in Latin letters; set LC_ALL=C.UTF-8."
        )
        is_safe &= octet_length(unit) == length(unit)
        transliterated = translate(
            unit, _CYRILLIC + _CYRILLIC.upper(), _LATIN + _LATIN.upper()
        )
        readable_name = regexp_replace(transliterated, r"\P{ASCII}", "-")
    prefix = substring(
        regexp_replace(readable_name, f"{_ESCAPED_CHARS_PATTERN}|_", "-"),
        1,
        _READABLE_PREFIX_LENGTH,
    )
    digest = substring(sha2(unit, 256), 1, _DIGEST_CHARACTERS)
    return when(is_safe, unit).otherwise(concat(prefix, lit(_DIGEST_MARK), digest))


def with_position(df: DataFrame, file_format: FileFormat, file_count: int) -> DataFrame:
    """Add each row's 1-based ``position`` within its directory. ``df`` must be read directly from sorted files."""
    with_file_df = df.withColumn("_file", col("_metadata.file_path"))
    if file_format == "parquet":
        file_row_number = col("_metadata.row_index") + 1
    else:
        # A multi-line CSV file is read sequentially by a single task, so these IDs increase in row order.
        with_file_df = with_file_df.withColumn(
            "_read_order", monotonically_increasing_id()
        )
        file_row_number = row_number().over(
            Window.partitionBy("_file").orderBy("_read_order")
        )

    directory = regexp_replace("_file", "[^/]*$", "")
    file_window = Window.partitionBy(directory).orderBy(length("_file"), "_file")
    row_count = count("*")
    offsets = with_file_df.groupBy("_file").agg(
        (F.sum(row_count).over(file_window) - row_count).alias("_rows_before")
    )
    if file_count <= _MAX_BROADCAST_FILES:
        offsets = broadcast(offsets)
    numbered_df = with_file_df.withColumn("_place", file_row_number).join(
        offsets, "_file"
    )
    return numbered_df.withColumn("position", col("_rows_before") + col("_place"))
