"""Report packs: a directory of CSV exports for each unit or for management, with the headers familiar to staff."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from caretally.filesystem import escape_glob
from caretally.operators.frames import empty_table, union_by_name
from caretally.runtime import run_concurrently, materialize
from caretally.sinks.store import Store
from caretally.sinks.worklists import (
    sort_for_write,
    write_folder_name_mapping,
    with_position,
    restore_unit_names,
)

_PARTITION_COLUMNS = ("unit", "worklist")


class ListExport(NamedTuple):
    """A list to export: its rows, sort columns and column-to-header mapping, in output column order."""

    name: str
    rows: DataFrame
    order_by: Sequence[str]
    headers: Mapping[str, str]


def validate_headers(
    name: str, headers: Mapping[str, str], reserved: Sequence[str] = ()
) -> None:
    """Check before writing that headers and ``reserved`` names are all unique, ignoring case."""
    normalized = [header.lower() for header in (*headers.values(), *reserved)]
    if len(set(normalized)) < len(normalized):
        raise ValueError(
            f"The headers of {name}, and any folders above them, must all differ: {', '.join(normalized)}."
        )


def export_report(store: Store, name: str, report: ListExport) -> DataFrame:
    """Overwrite a report's sorted CSV files and read the rows back, validating the headers.

    Each row includes the ``report`` name, its ``position`` across the files in name order, and the CSV ``headers``.
    """
    required_columns = dict.fromkeys([*report.headers, *report.order_by])
    sorted_df = sort_for_write(
        store, materialize(report.rows.select(*required_columns)), [], report.order_by
    )
    renamed_df = sorted_df.select(*report.headers).toDF(*report.headers.values())
    store.write_files(name, renamed_df, [], "csv")
    store.finish(name, renamed_df.schema, "csv")

    stored_df = store.read_csv_folders(name, "", renamed_df.schema).select(
        "*", "_metadata"
    )
    numbered_df = with_position(
        stored_df.toDF(*report.headers, "_metadata"),
        "csv",
        store.folder.count_files(name),
    )
    headers = lit(",".join(report.headers.values())).alias("headers")
    return numbered_df.select(
        lit(report.name).alias("report"), "position", headers, *report.headers
    )


def export_packs(store: Store, name: str, exports: Sequence[ListExport]) -> DataFrame:
    """Overwrite the per-unit packs in directory ``name`` and read all rows back from the files.

    Each row includes its ``unit``, ``worklist``, ``position`` and CSV ``headers``. Columns that belong only
    to other lists are null.
    """
    for export in exports:
        validate_headers(export.name, export.headers, reserved=_PARTITION_COLUMNS)
    materialized_dfs = run_concurrently(
        store.spark, *(partial(materialize, export.rows) for export in exports)
    )
    # Writes to one directory share a staging area, so run them sequentially. The first clears any previous output.
    for index, (export, df) in enumerate(zip(exports, materialized_dfs)):
        sorted_df = sort_for_write(store, df, ["unit"], export.order_by).withColumn(
            "worklist", lit(export.name)
        )
        store.write_files(
            name,
            _rename_to_headers(sorted_df, export),
            _PARTITION_COLUMNS,
            "csv",
            replace=index == 0,
        )
    write_folder_name_mapping(
        store,
        name,
        union_by_name(df.select("unit") for df in materialized_dfs),
        ["unit"],
    )
    store.folder.write_text(
        f"{name}/_COMPLETE", "\n".join(export.name for export in exports)
    )
    return restore_unit_names(
        store,
        name,
        union_by_name(_read_exported_list(store, name, export) for export in exports),
    )


def _rename_to_headers(df: DataFrame, export: ListExport) -> DataFrame:
    return df.select(*export.headers, *_PARTITION_COLUMNS).toDF(
        *export.headers.values(), *_PARTITION_COLUMNS
    )


def _read_exported_list(store: Store, name: str, export: ListExport) -> DataFrame:
    export_df = export.rows.withColumn("worklist", lit(export.name))
    schema = StructType(list(_rename_to_headers(export_df, export).schema))
    partition_glob = f"unit=*/worklist={escape_glob(export.name)}"
    if store.folder.glob(f"{escape_glob(name)}/{partition_glob}"):
        df = store.read_csv_folders(name, partition_glob, schema).select(
            "*", "_metadata"
        )
        df = with_position(
            df.toDF(*export.headers, *_PARTITION_COLUMNS, "_metadata"),
            "csv",
            store.folder.count_files(name),
        )
    else:
        df = empty_table(store.spark, export_df.schema).withColumn(
            "position", lit(None).cast("long")
        )
    headers = lit(",".join(export.headers.values())).alias("headers")
    return df.select(*_PARTITION_COLUMNS, "position", headers, *export.headers)
