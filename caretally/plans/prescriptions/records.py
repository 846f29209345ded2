"""Deduplicate prescription rows into *prescription days*, the grain of indicator 22.

The first row per patient and day is kept, and the day is attributed to that row's facility. The day is
*backed* if the same patient name has a valid booking day on the same date, in any room.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from caretally.functions.dates import loose_date
from caretally.functions.names import name_key
from caretally.functions.predicates import all_not_null
from caretally.functions.units import rule_unit
from caretally.operators.dedupe import first_per_key
from caretally.operators.frames import with_computed
from caretally.plans.bookings.records import booking_days

INPUTS = ("prescriptions", "bookings")
PRESCRIPTION_DAY_KEY = ("patient", "issued_on")

# Booking-side aliases in paired days for the columns present on both sides of the join.
_BOOKING_COLUMNS = {
    "seq": "booking_seq",
    "unit": "booking_unit",
    "patient": "booking_name",
}


def dated_prescriptions(prescriptions: DataFrame) -> DataFrame:
    """Normalize ``patient`` to its name key, parse ``issued_on`` and drop rows where either is null."""
    normalized = with_computed(
        prescriptions, patient=name_key("patient"), issued_on=loose_date("issued_on")
    )
    return normalized.where(all_not_null(PRESCRIPTION_DAY_KEY))


def prescription_days(prescriptions: DataFrame) -> DataFrame:
    """Deduplicate prescriptions, keeping the first row per patient name and issue date."""
    return first_per_key(dated_prescriptions(prescriptions), PRESCRIPTION_DAY_KEY)


def paired_days(
    prescriptions: DataFrame, bookings: DataFrame, run_date: date
) -> DataFrame:
    """Return one row per name and date with its prescription day and booking day, either of which may be null.

    After deduplication, both sides are unique on and partitioned by name and date, so the sort-merge join needs
    no extra shuffle and has no key skew. If a caller filters on one side or does not use it, Catalyst simplifies
    or eliminates the outer join. Once stored, this table serves most of the indicator's results with a single scan.
    """
    return join_prescription_and_booking_days(
        prescription_days(prescriptions), booking_days(bookings, run_date)
    )


def join_prescription_and_booking_days(
    prescribed_days: DataFrame, booked_days: DataFrame
) -> DataFrame:
    """Build paired days with a full outer join of prescription days and booking days on name and date."""
    booked_days = booked_days.drop("loaded_at").withColumnsRenamed(_BOOKING_COLUMNS)
    join_condition = [
        col("patient") == col("booking_name"),
        col("issued_on") == col("slot_date"),
    ]
    return (
        prescribed_days.drop("loaded_at")
        .join(booked_days.hint("merge"), join_condition, "full")
        .withColumn("unit", rule_unit())
    )


def build_slim_paired_days(
    prescriptions: DataFrame, bookings: DataFrame, run_date: date
) -> DataFrame:
    """Build paired days for storage, omitting drug, address and other details that reports look up by ``seq``."""
    return paired_days(
        prescriptions.select("seq", "facility", *PRESCRIPTION_DAY_KEY),
        bookings,
        run_date,
    )


def select_booking_days(days: DataFrame) -> DataFrame:
    """Select the booking days from paired days and restore their original column names."""
    booked_days = days.where(isnotnull("booking_seq")).drop(*_BOOKING_COLUMNS)
    return booked_days.withColumnsRenamed(
        {alias: original for original, alias in _BOOKING_COLUMNS.items()}
    )


def select_measured_days(days: DataFrame, run_date: date) -> DataFrame:
    """Filter paired days to the prescription days in scope for the indicator and add the ``backed`` flag.

    The run date is excluded because its bookings can still be entered. Days without a facility are also excluded.
    """
    eligible_days = days.where((col("issued_on") < run_date) & isnotnull("facility"))
    return eligible_days.withColumn("backed", coalesce("valid", lit(False)))
