"""Schemas and readers for the source tables, each a Parquet file or folder named ``<table>.parquet``.

``seq`` is a row's unique position in the load and determines which of several rows comes first. ``loaded_at``
is when the row landed. Values in any other column may be missing, duplicated or malformed. A folder holds one file per
extract, and their schemas may drift as exports change.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from caretally.filesystem import Folder, escape_glob
from caretally.functions.arguments import quoted
from caretally.functions.dates import iso_date, loose_date, text_date
from caretally.runtime import run_concurrently
from caretally.sinks.store import Store
from caretally.sources.landing import read_landing_folder
from caretally.sources.layouts import ALL_LAYOUTS, LAYOUTS_BY_TABLE


def _parse_columns(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(","))


# Column names and types by table.
SCHEMAS = {
    "bookings": _parse_columns(
        "seq bigint, unit string, room string, patient string, slot_ts timestamp_ntz, status string,"
        "loaded_at timestamp_ntz"
    ),
    "prescriptions": _parse_columns(
        "seq bigint, facility string, rx_number string, issued_on string, doctor string, insurance_no string,"
        "patient string, category string, address string, drug string, quantity double,"
        "loaded_at timestamp_ntz"
    ),
    "checkups": _parse_columns(
        "seq bigint, org_id bigint, facility string, record_no string, patient string, doctor string,"
        "created_at string, closed_at string, close_reason string, exam_type string, status string,"
        "status_at string, message string, loaded_at timestamp_ntz"
    ),
    "teleclosures": _parse_columns(
        "seq bigint, org_id bigint, patient string, birth_date date, closed_at string,"
        "loaded_at timestamp_ntz"
    ),
    "certificates": _parse_columns(
        "seq bigint, org_id bigint, facility string, surname string, birth_date date, doctor string,"
        "diagnosed_at string, certificate_no string, required bigint, formed_ok bigint,"
        "loaded_at timestamp_ntz"
    ),
    "ambulance_calls": _parse_columns(
        "seq bigint, org_id bigint, surname string, sex string, age bigint, enrolled_on date,"
        "called_at string, arrived_at string, call_type string, diagnosis string, diagnosis_match string,"
        "outcome string, loaded_at timestamp_ntz"
    ),
    "care_cards": _parse_columns(
        "seq bigint, org_id bigint, record_no string, patient_short string, age bigint, opened_on date,"
        "diagnosis string, exam_dates string, removed_on date, died_on date"
    ),
    "palliative_register": _parse_columns(
        "seq bigint, org_id bigint, facility string, surname string, given_name string, patronymic string,"
        "birth_year bigint, age bigint, reported_visit_at string"
    ),
    "visits": _parse_columns(
        "seq bigint, last_name string, first_name string, middle_name string, birth_year bigint,"
        "record_no string, visit_date string"
    ),
    "doctor_slots": _parse_columns(
        "seq bigint, org_id bigint, doctor string, specialty string, offered bigint, booked bigint"
    ),
    "doctor_schedule": _parse_columns(
        "seq bigint, org_id bigint, doctor string, unit string"
    ),
    **dict.fromkeys(
        LAYOUTS_BY_TABLE,
        _parse_columns(
            "file_id bigint, report string, source string, file_name string, loaded_at timestamp_ntz, content binary"
        ),
    ),
}

ROW_TABLES = tuple(name for name, columns in SCHEMAS.items() if "seq" in columns)

# Partition columns of an archive of downloaded files. Both are added to every file table on read.
ARCHIVE_PARTITION_COLUMNS = ("report_folder", "snapshot_date")
_OTHER_REPORTS = "other"

# String columns that hold dates, and the parser for each.
TEXT_DATE_PARSERS: dict[str, dict[str, Callable[[str], Column]]] = {
    "checkups": {
        "created_at": text_date,
        "closed_at": text_date,
        "status_at": text_date,
    },
    "teleclosures": {"closed_at": text_date},
    "certificates": {"diagnosed_at": text_date},
    "ambulance_calls": {"called_at": text_date, "arrived_at": text_date},
    "palliative_register": {"reported_visit_at": text_date},
    "prescriptions": {"issued_on": loose_date},
    "visits": {"visit_date": iso_date},
}


class MissingColumnsError(ValueError):
    """A source table lacks declared columns, which usually means that its export has changed."""


def get_schema_ddl(name: str) -> str:
    """Return a source table's declared schema as a DDL string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[name].items())


def is_landing_folder(spark: SparkSession, input_dir: str, name: str) -> bool:
    """Return whether a file table is stored as a folder of the same name containing raw downloads."""
    return name in LAYOUTS_BY_TABLE and Folder(spark, input_dir).exists(name)


def list_file_tables(spark: SparkSession, input_dir: str) -> list[str]:
    """List the file tables in the input directory. The second table is optional for a site."""
    (main_table, *optional_tables), folder = LAYOUTS_BY_TABLE, Folder(spark, input_dir)
    return [
        main_table,
        *(
            name
            for name in optional_tables
            if folder.exists(f"{name}.parquet") or folder.exists(name)
        ),
    ]


def get_report_folder(report: str) -> str:
    """Return a report's archive partition. Unknown reports share one, as their names can be arbitrary text."""
    return report if report in ALL_LAYOUTS else _OTHER_REPORTS


def read_table(
    spark: SparkSession,
    input_dir: str,
    name: str,
    with_undeclared: bool = False,
    of_files: Column | None = None,
) -> DataFrame:
    """Read a source table with exactly its declared columns and types.

    ``with_undeclared`` adds the undeclared columns found in any extract, null in extracts that lack them. This merges
    schemas by reading every file's footer, which is otherwise done only if the first file lacks a declared column.
    ``of_files`` is a predicate on ``_metadata``; Parquet files that do not match are not opened.
    """
    if is_landing_folder(spark, input_dir, name):
        return _filed(read_landing_folder(spark, f"{input_dir}/{name}"))
    df = _scan(spark, input_dir, name, merged=with_undeclared)
    if not with_undeclared and _find_missing_columns(df, name):
        df = _scan(spark, input_dir, name, merged=True)
    if missing := _find_missing_columns(df, name):
        raise MissingColumnsError(
            f"Table {name} in {input_dir} lacks the columns {', '.join(missing)}."
        )

    df = df if of_files is None else df.where(of_files)
    cast_exprs = (
        f"CAST({column} AS {dtype}) AS {column}"
        for column, dtype in SCHEMAS[name].items()
    )
    if name in LAYOUTS_BY_TABLE:
        return _filed(df).selectExpr(*cast_exprs, *ARCHIVE_PARTITION_COLUMNS)
    undeclared_columns = (
        column
        for column in df.columns
        if with_undeclared and column not in SCHEMAS[name]
    )
    return df.selectExpr(*cast_exprs, *map(quoted, undeclared_columns))


def _scan(spark: SparkSession, input_dir: str, name: str, merged: bool) -> DataFrame:
    if name in LAYOUTS_BY_TABLE and (archive := Store(spark, input_dir)).has(
        f"{name}.parquet"
    ):
        return archive.read(f"{name}.parquet")
    return spark.read.parquet(
        escape_glob(f"{input_dir}/{name}.parquet"), mergeSchema=merged
    )


def _find_missing_columns(df: DataFrame, name: str) -> list[str]:
    actual_columns = set(df.columns)
    return [column for column in SCHEMAS[name] if column not in actual_columns]


def _filed(files: DataFrame) -> DataFrame:
    if set(ARCHIVE_PARTITION_COLUMNS) <= set(files.columns):
        return files
    report_folder = when(col("report").isin(*ALL_LAYOUTS), col("report")).otherwise(
        _OTHER_REPORTS
    )
    return files.withColumns(
        dict(
            zip(
                ARCHIVE_PARTITION_COLUMNS,
                (report_folder, col("loaded_at").cast("date")),
            )
        )
    )


def read_tables(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    """Read several source tables, listing their files and validating their schemas concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, input_dir, name) for name in names)
    )


def read_stream(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a source table as a file stream with its declared schema."""
    folder = Folder(spark, input_dir)
    table = f"{name}.parquet"
    # A file stream source needs a directory or a glob, so a single-file table is given as a glob.
    source_path = f"{{{table}}}" if folder.is_file(table) else table
    reader = spark.readStream.schema(get_schema_ddl(name)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    stream_df = reader.parquet(f"{escape_glob(folder.root)}/{source_path}")
    return _filed(stream_df) if name in LAYOUTS_BY_TABLE else stream_df


def is_unparseable_date(table: str, column: str) -> Column:
    """Return whether a string date column's value is non-null but cannot be parsed as a date."""
    return isnotnull(column) & TEXT_DATE_PARSERS[table][column](column).isNull()


def unreadable_dates(df: DataFrame, table: str, column: str) -> DataFrame:
    """Return the unparseable date values, each with its table name, column name and ``seq``."""
    return df.where(is_unparseable_date(table, column)).select(
        lit(table).alias("table_name"),
        lit(column).alias("column_name"),
        "seq",
        col(column).alias("value"),
    )
