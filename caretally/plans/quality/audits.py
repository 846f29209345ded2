"""Data quality audits of the raw source rows across all organisations."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from caretally.operators.frames import literal_table, union_by_name
from caretally.operators.hot_keys import find_frequent_values
from caretally.plans.bookings.records import get_named_bookings
from caretally.run import Run
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.outputs import Table
from caretally.sources.tables import ROW_TABLES, SCHEMAS, TEXT_DATE_PARSERS, read_tables

DATE_TEXT_AUDIT = Table("date_text_audit")

# The event time column of each table.
EVENT_COLUMNS = {
    "bookings": "slot_ts",
    "prescriptions": "issued_on",
    "checkups": "closed_at",
    "teleclosures": "closed_at",
    "certificates": "diagnosed_at",
    "ambulance_calls": "called_at",
}

# A row loaded at least this many days after its event is late: it missed the next day's report.
LATE_THRESHOLD_DAYS = 2


def date_text_audit(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the null, unparseable, parseable and future values in every text date column.

    Unparseable values are excluded from the indicators, so each is also quarantined with its row's ``seq``.
    """
    run = Run(spark, input_dir, settings)

    def parse_date_columns(table: str, df: DataFrame) -> DataFrame:
        date_structs = [
            struct(
                lit(column).alias("column_name"),
                col(column).alias("value"),
                parse(column).alias("day"),
            )
            for column, parse in TEXT_DATE_PARSERS[table].items()
        ]
        return df.select(
            lit(table).alias("table_name"), "seq", inline(array(*date_structs))
        )

    values = union_by_name(
        map(parse_date_columns, TEXT_DATE_PARSERS, run.tables(*TEXT_DATE_PARSERS))
    )
    is_unparseable = isnotnull("value") & isnull("day")
    audit = values.groupBy("table_name", "column_name").agg(
        count_if(isnull("value")).alias("null_rows"),
        count_if(is_unparseable).alias("unreadable_rows"),
        count("day").alias("readable_rows"),
        count_if(col("day") > settings.run_date).alias("future_rows"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )
    unparseable_dates = values.where(is_unparseable).select(
        "table_name", "column_name", "seq", "value"
    )
    with run.quarantining(unreadable_dates=unparseable_dates):
        return run.publish(
            DATE_TEXT_AUDIT, _fill_missing_column_stats(audit, TEXT_DATE_PARSERS)
        )


def source_column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each source column's null count, cardinality and top value frequency to detect drift in an extract.

    Each table is scanned once, and all columns are counted in a single shuffle of their distinct values.
    """
    columns_by_table = {
        table: [column for column in SCHEMAS[table] if column != "seq"]
        for table in ROW_TABLES
    }

    def unpivot_columns(table: str, df: DataFrame) -> DataFrame:
        string_values = df.selectExpr(
            f"'{table}' AS table_name", *_as_text(table, columns_by_table[table])
        )
        return string_values.unpivot(
            "table_name", columns_by_table[table], "column_name", "value"
        )

    value_count = col("count")
    profile = (
        union_by_name(
            map(unpivot_columns, ROW_TABLES, read_tables(spark, input_dir, *ROW_TABLES))
        )
        .groupBy("table_name", "column_name", "value")
        .count()
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(value_count).alias("row_count"),
            F.sum(when(isnull("value"), value_count)).alias("null_count"),
            count("value").alias("distinct_count"),
            F.max(when(isnotnull("value"), value_count)).alias("top_count"),
        )
    )
    return _fill_missing_column_stats(profile, columns_by_table)


def repeated_and_late_row_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count duplicate and late-arriving rows per load date, as they inflate or change reported metrics.

    A row is a duplicate if an earlier row has the same content. Duplicates are combined map-side,
    and only the SHA-256 hash of the content is shuffled, not the content itself.
    """

    def select_load_metadata(table: str, df: DataFrame) -> DataFrame:
        content_exprs = _as_text(
            table, [name for name in SCHEMAS[table] if name not in ("seq", "loaded_at")]
        )
        load_date = col("loaded_at").cast("date")
        return df.select(
            lit(table).alias("table_name"),
            load_date.alias("load_date"),
            "seq",
            datediff(load_date, _event_date(table)).alias("delay_days"),
            unhex(sha2(to_json(struct(*map(F.expr, content_exprs))), 256)).alias(
                "content"
            ),
        )

    load_metadata = union_by_name(
        map(
            select_load_metadata,
            EVENT_COLUMNS,
            read_tables(spark, input_dir, *EVENT_COLUMNS),
        )
    )
    first_seen_counts = (
        load_metadata.groupBy("table_name", "content")
        .agg(min_by("load_date", "seq").alias("load_date"))
        .groupBy("table_name", "load_date")
        .agg(count("*").alias("original_rows"))
    )
    load_stats = load_metadata.groupBy("table_name", "load_date").agg(
        count("*").alias("row_count"),
        count_if(col("delay_days") >= LATE_THRESHOLD_DAYS).alias("late_rows"),
        F.max("delay_days").alias("max_delay_days"),
    )
    duplicate_count = col("row_count") - coalesce("original_rows", lit(0))
    return load_stats.join(
        first_seen_counts, ["table_name", "load_date"], "left"
    ).select(
        "table_name",
        "load_date",
        "row_count",
        duplicate_count.alias("repeated_rows"),
        "late_rows",
        "max_delay_days",
    )


def approx_frequent_name_keys(
    spark: SparkSession, input_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the placeholders and common surnames that dominate the join keys and cause false matches."""
    bookings, checkups, calls = read_tables(
        spark, input_dir, "bookings", "checkups", "ambulance_calls"
    )
    keys_by_source = {
        "bookings": (get_named_bookings(bookings), "patient"),
        "checkups": (checkups, "patient"),
        "ambulance_calls": (calls, "surname"),
    }

    def find_frequent_keys(source: str) -> DataFrame:
        frequent_keys = find_frequent_values(*keys_by_source[source], min_share).toDF(
            "name_key", "estimated_rows", "total_rows"
        )
        return frequent_keys.select(lit(source).alias("source"), "*")

    return union_by_name(map(find_frequent_keys, keys_by_source))


def _as_text(table: str, columns: Iterable[str]) -> list[str]:
    """Return SQL expressions that cast columns to strings, preserving equality. Adding zero normalises -0.0 to 0.0."""
    exprs = {
        name: f"{name} + 0" if SCHEMAS[table][name] == "double" else name
        for name in columns
    }
    return [f"CAST({expr} AS string) AS {name}" for name, expr in exprs.items()]


def _event_date(table: str) -> Column:
    column = EVENT_COLUMNS[table]
    return (
        TEXT_DATE_PARSERS[table][column](column)
        if table in TEXT_DATE_PARSERS
        else col(column).cast("date")
    )


def _fill_missing_column_stats(
    stats: DataFrame, columns: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Return the stats with one row per listed column, filling in zero counts for empty tables."""
    names = [(table, column) for table in columns for column in columns[table]]
    expected_columns = literal_table(
        stats.sparkSession, names, "table_name string, column_name string"
    )
    return expected_columns.join(stats, ["table_name", "column_name"], "left").fillna(0)
