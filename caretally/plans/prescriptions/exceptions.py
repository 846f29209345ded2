"""Exception reports for prescriptions that need review, mostly due to missing or invalid bookings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    isnotnull,
    isnull,
    lag,
    last,
    least,
    lit,
    struct,
    when,
)

from caretally.functions.dates import loose_date, slot_label
from caretally.functions.predicates import all_not_null, null_safe_not_in
from caretally.functions.units import rule_unit
from caretally.operators.dedupe import first_per_key
from caretally.operators.frames import with_computed
from caretally.operators.joins import (
    having_key_in,
    with_surrounding_events,
    without_partner,
)
from caretally.plans.bookings.records import (
    BOOKING_DAY_KEY,
    booking_days,
    is_past_no_show,
    flag_valid_bookings,
    invalid_status_reason,
)
from caretally.plans.prescriptions.records import INPUTS, paired_days, prescription_days
from caretally.run import Run
from caretally.runtime import materialize
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.outputs import Table, Worklist
from caretally.sources.tables import read_table, read_tables

UNBOOKED = Worklist("unbooked_prescriptions", dated=True)
NO_SHOW_PRESCRIPTIONS = Table("no_show_prescriptions")
UNBACKED_REASONS = Worklist("unbacked_prescription_reasons")

_DETAIL_COLUMNS = ("category", "address", "drug", "quantity")


def unbooked(
    prescriptions: DataFrame, booked_days: DataFrame, run_date: date
) -> DataFrame:
    """Return prescription days on or after the run date whose patient has no valid booking day on any date."""
    return _filter_without_valid_booking(
        _get_current_prescription_days(prescriptions, run_date), booked_days
    )


def find_unbooked_from_log(
    prescriptions: DataFrame, bookings: DataFrame, run_date: date
) -> DataFrame:
    """Compute ``unbooked`` from the raw booking log.

    Only bookings of patients with a current prescription are shuffled, regardless of the size of the log.
    """
    current_days = materialize(_get_current_prescription_days(prescriptions, run_date))
    patient_bookings = having_key_in(
        flag_valid_bookings(bookings, run_date), current_days, ["patient"]
    )
    return _filter_without_valid_booking(
        current_days, first_per_key(patient_bookings, BOOKING_DAY_KEY)
    )


def _get_current_prescription_days(
    prescriptions: DataFrame, run_date: date
) -> DataFrame:
    return (
        prescription_days(prescriptions)
        .where(col("issued_on") >= run_date)
        .withColumn("unit", rule_unit())
    )


def _filter_without_valid_booking(
    current_days: DataFrame, booked_days: DataFrame
) -> DataFrame:
    return without_partner(
        current_days, booked_days.where("valid"), ["patient"]
    ).select(
        "seq",
        "unit",
        "facility",
        "rx_number",
        "issued_on",
        "doctor",
        "insurance_no",
        "patient",
        *_DETAIL_COLUMNS,
    )


def find_no_show_prescriptions(
    prescriptions: DataFrame, days: DataFrame, run_date: date
) -> DataFrame:
    """Return the past no-shows in paired days that have a same-day prescription, with its details.

    Few rows match, so detail columns are joined after filtering to keep them out of the sort over all days.
    """
    no_shows = days.where(is_past_no_show(run_date) & isnotnull("seq"))
    no_shows = materialize(
        no_shows.select(
            "seq", "booking_seq", "booking_unit", "room", "patient", "slot_ts", "unit"
        )
    )
    details = having_key_in(
        prescriptions.select("seq", "rx_number", "doctor", *_DETAIL_COLUMNS),
        no_shows,
        ["seq"],
    )
    return no_shows.join(details, "seq").select(
        "booking_seq",
        "booking_unit",
        "room",
        "patient",
        slot_label("slot_ts").alias("slot_label"),
        "rx_number",
        "doctor",
        *_DETAIL_COLUMNS,
        "unit",
    )


def unbooked_prescriptions(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish today's prescriptions per unit whose patient has no valid booking, while one can still be entered."""
    run = Run(spark, input_dir, settings)
    _, bookings = run.tables(*INPUTS)
    with run.reporting_unreadable(prescriptions="issued_on") as (prescriptions,):
        return run.publish(
            UNBOOKED, find_unbooked_from_log(prescriptions, bookings, settings.run_date)
        )


def no_show_prescriptions(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish no-shows with a same-day prescription, which most likely indicate unrecorded attendance."""
    run = Run(spark, input_dir, settings)
    prescriptions, bookings = run.tables(*INPUTS)
    days = paired_days(prescriptions, bookings, settings.run_date)
    return run.publish(
        NO_SHOW_PRESCRIPTIONS,
        find_no_show_prescriptions(prescriptions, days, settings.run_date),
    )


def unbacked_prescription_reasons(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each unit's past prescription days without a valid same-day booking, with a reason code.

    ``reason`` is ``hidden_attendance`` if deduplication kept the day's first booking over an attended one,
    otherwise why that booking is invalid. With no same-day booking, it is ``other_day`` or ``never_booked``.
    """
    run = Run(spark, input_dir, settings)
    run_date = settings.run_date
    # Paired days retain the patient's other booking days (at most one per date), so the window can count them.
    ever_booked = (
        count("booking_seq").over(
            Window.partitionBy(coalesce("patient", "booking_name"))
        )
        > 0
    )
    reason = (
        when(~col("ever_booked"), "never_booked")
        .when(isnull("booking_seq"), "other_day")
        .when(col("any_attended"), "hidden_attendance")
        .when(is_past_no_show(run_date), "no_show")
        .otherwise(invalid_status_reason(run_date))
    )
    unbacked_days = (
        paired_days(*run.tables(*INPUTS), run_date)
        .withColumn("ever_booked", ever_booked)
        .where((col("issued_on") < run_date) & null_safe_not_in("valid", True))
        .select(
            "seq", "unit", "patient", "issued_on", "booking_seq", reason.alias("reason")
        )
    )
    return run.publish(UNBACKED_REASONS, unbacked_days)


def nearest_booking_for_prescription(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    max_days: int = 3,
) -> DataFrame:
    """Find the nearest valid booking for each unbacked prescription day, as the booking may be misdated.

    Only bookings within ``max_days`` are considered. Ties go to the earlier booking.
    """
    prescriptions, bookings = read_tables(spark, input_dir, *INPUTS)
    valid_bookings = booking_days(bookings, settings.run_date).where("valid")
    booked_days = valid_bookings.select(
        "patient", col("slot_date").alias("day"), "seq", "room"
    )
    days = prescription_days(prescriptions).select(
        "seq", "patient", col("issued_on").alias("day")
    )

    out_of_range_days = lit(max_days + 1)
    days_before = coalesce(datediff("day", "before.day"), out_of_range_days)
    days_after = coalesce(datediff("after.day", "day"), out_of_range_days)
    nearest_booking = when(days_before <= days_after, col("before")).otherwise(
        col("after")
    )
    return (
        with_surrounding_events(days, booked_days, ["patient"], "day")
        .where(days_before > 0)
        .withColumn(
            "nearest", when(least(days_before, days_after) <= max_days, nearest_booking)
        )
        .select(
            "seq",
            "patient",
            col("day").alias("issued_on"),
            col("nearest.seq").alias("booking_seq"),
            "nearest.room",
            col("nearest.day").alias("slot_date"),
            datediff("nearest.day", "day").alias("offset_days"),
        )
    )


def early_repeat_prescriptions(
    spark: SparkSession, input_dir: str, max_days: int = 7
) -> DataFrame:
    """Find drugs that another facility prescribed again to the same insured person within ``max_days``.

    Rows are first deduplicated by person, drug, facility and day, which bounds the window partition size.
    """
    partition_cols = ["insurance_no", "drug"]
    complete_rows = read_table(spark, input_dir, "prescriptions").where(
        all_not_null([*partition_cols, "facility"])
    )
    daily_prescriptions = (
        with_computed(complete_rows, issued_on=loose_date("issued_on"))
        .where(isnotnull("issued_on"))
        .groupBy(*partition_cols, "facility", "issued_on")
        .agg(F.min("seq").alias("seq"))
    )

    # The latest prescription from another facility is the row preceding the most recent facility change.
    window = Window.partitionBy(*partition_cols).orderBy("issued_on", "seq")
    row_before_change = when(
        col("previous.facility") != col("facility"), col("previous")
    )
    return (
        daily_prescriptions.withColumn(
            "previous", lag(struct("seq", "facility", "issued_on")).over(window)
        )
        .withColumn("elsewhere", last(row_before_change, ignorenulls=True).over(window))
        .select(
            "seq",
            *partition_cols,
            "facility",
            "issued_on",
            col("elsewhere.seq").alias("previous_seq"),
            col("elsewhere.facility").alias("previous_facility"),
            datediff("issued_on", "elsewhere.issued_on").alias("gap_days"),
        )
        .where(col("gap_days") <= max_days)
    )
