"""Parse landed report files into typed rows.

A *feed* is a (report, source) pair. Each of its files is a full snapshot, and the latest is the one loaded
last, with ties broken by the highest ``file_id``. A file is *valid* if its report is known, it can be decoded and it
has all required headers. CSV files are splittable; workbooks are not, so they are parallelised across files.
"""

from collections.abc import Callable, Container, Iterator, Mapping, Sequence
from datetime import date, timedelta
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_position,
    coalesce,
    col,
    desc,
    element_at,
    get,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    shiftleft,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from caretally.functions.dates import (
    format_timestamp,
    iso_date,
    loose_time,
    serial_time,
    text_time,
    timestamp_ntz_literal,
)
from caretally.operators.frames import spread, union_by_name
from caretally.operators.ordering import top_per_group
from caretally.runtime import task_count
from caretally.sources import layouts, unpack
from caretally.sources.csv_files import parse_csv_files
from caretally.sources.landing import SPLIT_URI
from caretally.sources.layouts import ALL_LAYOUTS, LAYOUTS, FieldType, Layout
from caretally.sources.tables import (
    ARCHIVE_PARTITION_COLUMNS,
    SCHEMAS,
    TEXT_DATE_PARSERS,
    get_report_folder,
)
from caretally.sources.unpack import FILE, MALFORMED, OK, ROW

# Pickle the two modules used by tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(layouts)
cloudpickle.register_pickle_by_value(unpack)

FEED_KEY = ("report", "source")

_FILE_COLUMNS = ["file_id", *FEED_KEY, "loaded_at"]
_LINE_SCHEMA = pa.schema(
    {
        "line": pa.string(),
        "verdict": pa.string(),
        "missing_headers": pa.int32(),
        "header_row": pa.map_(pa.int32(), pa.string()),
        "data_rows": pa.int64(),
        "row_no": pa.int64(),
        "cells": pa.list_(pa.string()),
        "numeric": pa.list_(pa.bool_()),
        "extras": pa.map_(pa.string(), pa.string()),
    }
)
_LINES_PER_BATCH = 10_000
_ROW_BITS = 32
_NUMBER_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d{1,3})?\z"


def decode(
    files: DataFrame,
    known: Mapping[str, Layout] = LAYOUTS,
    with_rows: bool = True,
    with_extras: bool = False,
    selected: bool = False,
    only_known: bool = False,
) -> DataFrame:
    """Decode files on the executors into the line records used by the rest of this module.

    An invalid file is reported in ``verdict`` and never raises. Materialise the result before reading it more than once.
    If ``with_rows`` is false, files are still validated and their rows counted, but cell values may be omitted.
    ``with_extras`` keeps the cells of undeclared columns. Set ``selected`` for workbooks filtered by load time: they
    occupy only a few splits of a large table, so they are first repartitioned across all tasks. With ``only_known``,
    files of other reports are skipped instead of rejected.
    """
    files = files.select(
        *_FILE_COLUMNS,
        "content",
        *ARCHIVE_PARTITION_COLUMNS,
        *{SPLIT_URI}.intersection(files.columns),
    )
    csv_reports = [
        report for report, layout in known.items() if layout.file_format == "csv"
    ]
    decoded_dfs = [
        parse_csv_files(
            filter_files_by_report(files, report).drop(*ARCHIVE_PARTITION_COLUMNS),
            known[report],
            with_extras,
        )
        for report in csv_reports
    ]
    if not only_known:
        decoded_dfs.append(
            _decode_workbooks(
                files.where(~_report_filter(csv_reports)),
                known,
                with_rows,
                with_extras,
                selected,
            )
        )
    elif workbook_reports := [report for report in known if report not in csv_reports]:
        decoded_dfs.append(
            _decode_workbooks(
                filter_files_by_report(files, *workbook_reports),
                known,
                with_rows,
                with_extras,
                selected,
            )
        )
    return union_by_name(decoded_dfs)


def decode_reports(files: DataFrame, *names: str, **options: bool) -> DataFrame:
    """Decode only the files of the named reports."""
    return decode(
        files, {name: ALL_LAYOUTS[name] for name in names}, only_known=True, **options
    )


def filter_files_by_report(files: DataFrame, *names: str) -> DataFrame:
    """Return the landed files of the named reports."""
    return files.where(_report_filter(names))


def _report_filter(names: Sequence[str]) -> Column:
    """Match the named reports. The first predicate prunes archive partitions, the second a plain table's row groups."""
    return col("report_folder").isin([get_report_folder(name) for name in names]) & col(
        "report"
    ).isin(*names)


def _decode_workbooks(
    files: DataFrame,
    known: Mapping[str, Layout],
    with_rows: bool,
    with_extras: bool,
    selected: bool,
) -> DataFrame:
    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = (
                (index, line)
                for index, (content, report) in enumerate(
                    zip(batch["content"], batch["report"])
                )
                for line in unpack.unpack(
                    content.as_py(), known.get(report.as_py()), with_rows, with_extras
                )
            )
            while chunk := list(islice(lines, _LINES_PER_BATCH)):
                file_metadata = batch.select(_FILE_COLUMNS).take(
                    [index for index, _ in chunk]
                )
                line_data = pa.RecordBatch.from_pylist(
                    [line for _, line in chunk], _LINE_SCHEMA
                )
                yield pa.record_batch(
                    file_metadata.columns + line_data.columns,
                    _FILE_COLUMNS + _LINE_SCHEMA.names,
                )

    schema = StructType(
        [*files.select(*_FILE_COLUMNS).schema, *from_arrow_schema(_LINE_SCHEMA)]
    )
    files = files.select(*_FILE_COLUMNS, "content")
    repartitioned = (
        files.repartition(task_count(files.sparkSession), "file_id")
        if selected
        else spread(files)
    )
    return repartitioned.mapInArrow(decode_batches, schema)


def verdicts(decoded: DataFrame) -> DataFrame:
    """Return each file's validation result: its ``verdict``, plus the ``missing_headers`` count if that is the error."""
    return decoded.where(col("line") == FILE).select(
        *_FILE_COLUMNS, "verdict", "missing_headers"
    )


def get_validation_results_with_counts(decoded: DataFrame) -> DataFrame:
    """Return validation results with each valid file's ``data_rows``, in one pass. CSV counts may span many tasks."""
    validation_aggs = (
        F.max(name).alias(name) for name in ("verdict", "missing_headers")
    )
    partial_counts = decoded.groupBy(*_FILE_COLUMNS, "verdict", "missing_headers").agg(
        F.sum("data_rows").alias("data_rows")
    )
    per_file = partial_counts.groupBy(*_FILE_COLUMNS).agg(
        *validation_aggs, F.sum("data_rows").alias("data_rows")
    )
    return per_file.withColumn(
        "data_rows", when(is_valid_file(), coalesce("data_rows", lit(0)))
    )


def get_header_positions(decoded: DataFrame) -> DataFrame:
    """Return validation results with ``columns``, a map from each header to its 1-based column position.

    Empty headers are ignored, and duplicate headers resolve to the leftmost column.
    """
    header_cells = map_values("header_row")
    positions = map_keys("header_row")
    headers = array_except(array_compact(header_cells), lit([""]))
    first_positions = transform(
        headers,
        lambda header: element_at(
            positions, array_position(header_cells, header).cast("int")
        ),
    )
    columns = map_from_arrays(headers, first_positions).alias("columns")
    return decoded.where(col("line") == FILE).select(
        *_FILE_COLUMNS, "verdict", "missing_headers", columns
    )


def is_valid_file() -> Column:
    """Return whether a row of ``verdicts`` represents a valid file."""
    return col("verdict") == OK


def get_rejected_files(decoded: DataFrame) -> DataFrame:
    """Return the files that failed validation, with the reason."""
    return verdicts(decoded).where(~is_valid_file())


def get_malformed_records(decoded: DataFrame) -> DataFrame:
    """Return the CSV records whose field count differs from the header's."""
    return decoded.where(col("line") == MALFORMED).select(
        "file_id",
        *FEED_KEY,
        col("row_no").alias("record_index"),
        col("cells").alias("fields"),
    )


def get_raw_rows(decoded: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Return the untyped data rows, optionally restricted to the given files."""
    lines = decoded.where(col("line") == ROW)
    return (
        lines
        if files is None
        else lines.join(files.select("file_id"), "file_id", "left_semi")
    )


def parse_typed_rows(
    decoded: DataFrame,
    report: str,
    files: DataFrame | None = None,
    more: Sequence[str] = (),
) -> DataFrame:
    """Parse a report's data rows into ``source``, ``file_id``, ``sheet_row`` and the fields of its layout.

    Cells that are empty or cannot be cast to the field type become null. ``files`` restricts the result to
    a subset of the decoded files, and ``more`` lists additional columns of ``decoded`` to keep.
    """
    fields = (expr.alias(name) for name, expr in _values(ALL_LAYOUTS[report]).items())
    lines = get_raw_rows(decoded, files).where(col("report") == report)
    return lines.select(
        "source", "file_id", col("row_no").alias("sheet_row"), *fields, *more
    )


def build_source_table(decoded: DataFrame, report: str, files: DataFrame) -> DataFrame:
    """Conform a report's rows to its source table's schema, followed by ``file_id``, ``sheet_row`` and ``extras``.

    ``seq`` increases with file ``position``, then row number. Columns missing from the layout are null. Dates that
    the table stores as strings keep their original text, so that unparseable ones are still reported.
    """
    exprs = _values(ALL_LAYOUTS[report], text_dates=TEXT_DATE_PARSERS.get(report, ()))
    exprs |= {
        "seq": shiftleft("position", _ROW_BITS) + col("row_no"),
        "loaded_at": col("loaded_at"),
    }
    columns = (
        exprs.get(name, lit(None)).cast(dtype).alias(name)
        for name, dtype in SCHEMAS[report].items()
    )
    # The two file tables assign ids independently, so the join key includes the report.
    file_positions = files.select("report", "file_id", "position")
    lines = (
        get_raw_rows(decoded)
        .where(col("report") == report)
        .join(file_positions, ["report", "file_id"])
    )
    return lines.select(*columns, "file_id", col("row_no").alias("sheet_row"), "extras")


def get_latest_files_per_feed(files: DataFrame, count: int = 1) -> DataFrame:
    """Return the latest ``count`` files per feed, with ``position`` 1 for the most recent."""
    return top_per_group(files, FEED_KEY, [desc("loaded_at"), desc("file_id")], count)


def newest_of_both(known: DataFrame, arrived: DataFrame) -> DataFrame:
    """Return the latest file per feed across previously known and newly arrived files."""
    return get_latest_files_per_feed(union_by_name([known, arrived]))


def get_latest_valid_files(decoded: DataFrame, count: int = 1) -> DataFrame:
    """Return the latest valid files per feed, falling back to older ones when a download is invalid."""
    return get_latest_files_per_feed(verdicts(decoded).where(is_valid_file()), count)


def is_fresh(run_date: date, max_age_days: Mapping[str, int]) -> Column:
    """Return whether a file was loaded within its report's maximum age, which defaults to 0 days."""
    cutoff = timestamp_ntz_literal(run_date)
    for report, days in max_age_days.items():
        report_cutoff = timestamp_ntz_literal(run_date - timedelta(days=days))
        cutoff = when(col("report") == report, report_cutoff).otherwise(cutoff)
    return col("loaded_at") >= cutoff


def filter_fresh_files(
    files: DataFrame, run_date: date, max_age_days: Mapping[str, int]
) -> DataFrame:
    """Return the fresh files. In an archive, older date partitions are pruned."""
    snapshot_date = col("snapshot_date")
    partition_filter = snapshot_date >= run_date
    for report, days in max_age_days.items():
        partition_filter |= (col("report_folder") == get_report_folder(report)) & (
            snapshot_date >= run_date - timedelta(days=days)
        )
    return files.where(partition_filter & is_fresh(run_date, max_age_days))


def _values(layout: Layout, text_dates: Container[str] = ()) -> dict[str, Column]:
    exprs = {layout.source_as: col("source")} if layout.source_as else {}
    for index, field in enumerate(layout.fields):
        exprs[field.name] = (
            _date_as_text(index)
            if field.name in text_dates
            else _cast_field(field.kind, index)
        )
    return exprs


def _date_as_text(index: int) -> Column:
    text = get("cells", index)
    return coalesce(
        when(
            get("numeric", index),
            format_timestamp(serial_time(text.try_cast("double"))),
        ),
        text,
    )


def _cast_field(field_type: FieldType, index: int) -> Column:
    text = get("cells", index)
    is_number = get("numeric", index)

    def parse_number(sql_type: str) -> Column:
        return when(text.rlike(_NUMBER_PATTERN), text.try_cast(sql_type))

    def parse_timestamp(text_parser: Callable[[Column], Column]) -> Column:
        return when(is_number, serial_time(text.try_cast("double"))).otherwise(
            text_parser(text)
        )

    match field_type:
        case "text":
            return text
        case "whole":
            decimal_value = parse_number("decimal(38, 18)")
            return when(decimal_value % 1 == 0, decimal_value.try_cast("long"))
        case "number":
            return parse_number("double")
        case "year":
            return when(text.rlike(r"\A\d{1,4}\z"), text.try_cast("long"))
        case "date":
            return parse_timestamp(loose_time).cast("date")
        case "iso_date":
            return iso_date(text)
        case "time":
            return parse_timestamp(loose_time)
        case "text_time":
            return parse_timestamp(text_time)
    raise ValueError(f"Unknown kind of field: {field_type}")
