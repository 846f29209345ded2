"""Clean the booking log and audit the removed rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from caretally.functions.names import booking_name, lacks_booking_name
from caretally.operators.aggregates import pivot_counts_by_source
from caretally.operators.dedupe import mark_first
from caretally.plans.bookings.records import (
    booking_days,
    is_past_no_show,
    is_subtotal,
    display_status,
    invalid_status_reason,
)
from caretally.run import Run
from caretally.runtime import materialize
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.outputs import Table

VALID_BOOKINGS = Table("valid_bookings")
PAST_NO_SHOWS = Table("past_no_shows")
REMOVED_BOOKINGS = Table("removed_bookings")

DAY_COLUMNS = ("seq", "unit", "room", "patient", "slot_ts", "status", "slot_date")


def get_valid_days(days: DataFrame) -> DataFrame:
    """Return the valid booking days, with upcoming ones labelled as planned."""
    return (
        days.where("valid").withColumn("status", display_status()).select(*DAY_COLUMNS)
    )


def get_unnamed_bookings(bookings: DataFrame) -> DataFrame:
    """Return non-subtotal rows with no parsable patient name, which cannot be matched to a prescription."""
    return bookings.where(lacks_booking_name("patient") & ~is_subtotal())


def valid_bookings(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean and deduplicate the booking log to one valid booking per patient and day.

    Past no-shows are written to a separate table, and rows without a usable name are quarantined.
    """
    run = Run(spark, input_dir, settings)
    bookings = run.table("bookings")
    with run.quarantining(bookings_without_name=get_unnamed_bookings(bookings)):
        days = materialize(
            booking_days(bookings, settings.run_date).select(*DAY_COLUMNS, "valid")
        )
        no_shows = days.where(is_past_no_show(settings.run_date)).select(*DAY_COLUMNS)
        return run.publish_all(
            {VALID_BOOKINGS: get_valid_days(days), PAST_NO_SHOWS: no_shows}
        )[VALID_BOOKINGS]


def get_removed_rows(bookings: DataFrame, run_date: date) -> DataFrame:
    """Return the raw rows removed by cleaning, with the first rule that rejects each one as ``outcome``."""
    parsed = bookings.withColumns(
        {
            "subtotal": is_subtotal(),
            "name": booking_name("patient"),
            "slot_date": col("slot_ts").cast("date"),
        }
    )
    # Only deduplication needs the name column. Referencing it here would compute and shuffle it for every raw row.
    outcome = (
        when(col("subtotal"), "subtotal")
        .when(lacks_booking_name("patient"), "no_name")
        .when(isnull("slot_date"), "no_time")
        .when(~col("is_first"), "repeat")
        .otherwise(invalid_status_reason(run_date))
    )
    labelled = mark_first(parsed, ["subtotal", "name", "slot_date"]).select(
        *bookings.columns, outcome.alias("outcome")
    )
    return labelled.where(isnotnull("outcome"))


def booking_cleaning_funnel(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile raw booking counts per room: rows removed by each cleaning rule and rows that remain valid.

    The removed rows are stored with their outcome so that each count can be audited.
    """
    run = Run(spark, input_dir, settings)
    bookings = run.table("bookings")
    removed = run.publish(
        REMOVED_BOOKINGS, get_removed_rows(bookings, settings.run_date)
    )
    raw = bookings.withColumn("outcome", lit("valid"))
    counts = pivot_counts_by_source(
        {"raw": raw, "removed": removed}, ["room", "outcome"]
    )
    valid_count = col("raw") - F.sum("removed").over(Window.partitionBy("room"))
    row_count = when(col("outcome") == "valid", valid_count).otherwise(col("removed"))
    return counts.select("room", "outcome", row_count.alias("row_count")).where(
        col("row_count") > 0
    )
