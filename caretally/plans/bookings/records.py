"""Parse the raw booking log and deduplicate it to one booking per patient and day.

A *booking day* is the first row for a name and date, regardless of status. By the indicator's definition, status
is validated after deduplication, so a cancelled first booking overrides an attended one later the same day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, isnotnull, when

from caretally.functions.names import booking_name, contains_any
from caretally.operators.dedupe import first_per_key
from caretally.operators.frames import with_computed
from caretally.vocabulary import (
    ATTENDED,
    CANCELLED,
    RESCHEDULED,
    NO_SHOW,
    PLANNED,
    SUBTOTAL_LABELS,
)

BOOKING_DAY_KEY = ("patient", "slot_date")


def is_subtotal() -> Column:
    """Check whether a row is one of the subtotal rows that the export includes among the bookings."""
    return contains_any("unit", SUBTOTAL_LABELS)


def is_past_no_show(run_date: date) -> Column:
    """Check for a no-show before ``run_date``. The source marks every slot as a no-show until its date has passed."""
    return (
        col("status").eqNullSafe(NO_SHOW)
        & isnotnull("slot_date")
        & (col("slot_date") < run_date)
    )


def invalid_status_reason(run_date: date) -> Column:
    """Return the reason a booking's status is invalid, or null if it is valid. Unrecognised statuses are valid."""
    status = col("status")
    return (
        when(is_past_no_show(run_date), "past_no_show")
        .when(status.isNull(), "no_status")
        .when(status == CANCELLED, "cancelled")
        .when(status == RESCHEDULED, "moved")
    )


def display_status() -> Column:
    """Return the status with no-shows relabelled as planned. Assumes past no-shows are already filtered out."""
    return when(col("status") == NO_SHOW, PLANNED).otherwise(col("status"))


def get_named_bookings(bookings: DataFrame) -> DataFrame:
    """Normalise ``patient`` to its name key, dropping subtotal rows and rows without a name."""
    normalised = with_computed(
        bookings.where(~is_subtotal()), patient=booking_name("patient")
    )
    return normalised.where(isnotnull("patient"))


def get_dated_bookings(bookings: DataFrame) -> DataFrame:
    """Return the named bookings that have a slot timestamp, adding ``slot_date``."""
    timestamped = get_named_bookings(bookings.where(isnotnull("slot_ts")))
    return timestamped.withColumn("slot_date", col("slot_ts").cast("date"))


def flag_valid_bookings(bookings: DataFrame, run_date: date) -> DataFrame:
    """Return the dated bookings with a ``valid`` flag based on their status."""
    return get_dated_bookings(bookings).withColumn(
        "valid", invalid_status_reason(run_date).isNull()
    )


def booking_days(bookings: DataFrame, run_date: date) -> DataFrame:
    """Return the first booking per name and date, with its ``valid`` flag and the day's ``any_attended`` flag."""
    any_attended = bool_or(col("status").eqNullSafe(ATTENDED)).alias("any_attended")
    return first_per_key(
        flag_valid_bookings(bookings, run_date), BOOKING_DAY_KEY, any_attended
    )


def get_resolved_days(bookings: DataFrame, run_date: date) -> DataFrame:
    """Return past booking days with an attended or no-show status, adding a ``no_show`` flag."""
    past_days = booking_days(bookings, run_date).where(col("slot_date") < run_date)
    return past_days.where(col("status").isin(NO_SHOW, ATTENDED)).withColumn(
        "no_show", col("status") == NO_SHOW
    )
