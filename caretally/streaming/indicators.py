"""Streaming jobs that incrementally update indicators 7 and 22."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, min_by
from pyspark.sql.types import StructType

from caretally.functions.dates import loose_date, week_start
from caretally.functions.predicates import all_not_null, in_organisation
from caretally.functions.rates import percent
from caretally.functions.units import rule_unit
from caretally.operators.aggregates import ratio_aggs, sum_aggs, with_plan
from caretally.operators.dedupe import first_per_key
from caretally.operators.frames import union_by_name
from caretally.plans.bookings.records import flag_valid_bookings
from caretally.plans.checkups.records import get_completed_checkups
from caretally.plans.prescriptions.records import (
    PRESCRIPTION_DAY_KEY,
    dated_prescriptions,
)
from caretally.run import Run
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.batches import AppendTable, KeyedTable, by_day
from caretally.streaming.flows import Flow, run_available_now

_RECONCILED_DAYS_SCHEMA = "patient string, issued_on date, rx_seq long, facility string, booking_seq long, valid boolean"
_DAILY_METRICS_SCHEMA = (
    "issued_on date, unit string, numerator long, denominator long, pct long"
)


def stream_checkup_attainment(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update each unit's weekly check-up plan attainment. A late-arriving card updates the week it was closed in."""
    run = Run(spark, input_dir, settings, f"live_checkup_attainment/{settings.org_id}")
    weekly_counts = (
        get_completed_checkups(run.stream("checkups").where(in_organisation(settings)))
        .groupBy(week_start("closed_date").alias("week_start"), "unit")
        .agg(count("*").alias("numerator"))
    )
    attainment = (
        with_plan(weekly_counts, settings.weekly_plans, "left")
        .select("week_start", "unit", "numerator", col("plan").alias("denominator"))
        .withColumn("pct", percent())
    )
    weeks_table = KeyedTable(
        run.store,
        "weeks",
        attainment.schema,
        ["week_start", "unit"],
        by_day("week_start"),
    )
    run_available_now(run, Flow("weeks", attainment, weeks_table.upsert, "update"))
    return weeks_table.read()


def stream_first_prescriptions(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate prescriptions by patient and day, keeping the earliest row even if it arrives late.

    Rows without a patient or a parseable date are quarantined.
    """
    run = Run(spark, input_dir, settings, "live_first_prescriptions")
    prescriptions = run.stream("prescriptions")
    valid_df = dated_prescriptions(prescriptions).select(
        *PRESCRIPTION_DAY_KEY, "seq", "facility", "rx_number", "doctor"
    )
    deduped_df = first_per_key(
        valid_df, PRESCRIPTION_DAY_KEY, count("*").alias("row_count")
    )
    invalid_df = prescriptions.where(
        ~all_not_null(["patient", loose_date("issued_on")])
    )

    days_table = KeyedTable(
        run.store, "days", deduped_df.schema, PRESCRIPTION_DAY_KEY, by_day("issued_on")
    )
    quarantine_table = AppendTable(run.store, "quarantine", invalid_df.schema)
    run_available_now(
        run,
        Flow("days", deduped_df, days_table.upsert, "update"),
        Flow("quarantine", invalid_df, quarantine_table.append),
    )
    return days_table.read()


def build_day_events(prescriptions: DataFrame, bookings: DataFrame) -> DataFrame:
    """Union prescriptions and bookings into events keyed by patient and date, with the other source's columns null.

    Only past days are reported, so every no-show is treated as a past one and the stored state
    is valid for any run date.
    """
    prescription_events = dated_prescriptions(prescriptions).select(
        *PRESCRIPTION_DAY_KEY, col("seq").alias("rx_seq"), "facility"
    )
    booking_events = flag_valid_bookings(bookings, date.max).select(
        "patient",
        col("slot_date").alias("issued_on"),
        col("seq").alias("booking_seq"),
        "valid",
    )
    return union_by_name([prescription_events, booking_events])


def reconciled_days(known: DataFrame, events: DataFrame) -> DataFrame:
    """Return the first prescription and the first booking for each patient and date.

    Using a single aggregation instead of a join keeps one small row per key regardless of duplicates,
    and lets an earlier row from either source override an existing match.
    """
    return (
        union_by_name([known, events])
        .groupBy(*PRESCRIPTION_DAY_KEY)
        .agg(
            F.min("rx_seq").alias("rx_seq"),
            min_by("facility", "rx_seq").alias("facility"),
            F.min("booking_seq").alias("booking_seq"),
            min_by("valid", "booking_seq").alias("valid"),
        )
    )


def compute_daily_metrics(days: DataFrame) -> DataFrame:
    """Compute the percentage of reconciled prescription days that have a valid booking, per date and unit."""
    prescription_days = days.where(isnotnull("facility")).withColumn(
        "backed", col("valid").eqNullSafe(True)
    )
    return (
        prescription_days.groupBy("issued_on", "facility")
        .agg(*ratio_aggs("backed"))
        .groupBy("issued_on", rule_unit().alias("unit"))
        .agg(*sum_aggs("numerator", "denominator"))
        .withColumn("pct", percent())
    )


def stream_booking_compliance(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the prescription and booking streams and return the compliance rate per unit and past day.

    Each batch is merged with the stored state for its own dates only, and the metrics for those dates are recomputed.
    """
    run = Run(spark, input_dir, settings, "live_booking_compliance")
    date_partition = by_day("issued_on")
    days_table = KeyedTable(
        run.store,
        "days",
        StructType.fromDDL(_RECONCILED_DAYS_SCHEMA),
        PRESCRIPTION_DAY_KEY,
        date_partition,
    )
    metrics_table = KeyedTable(
        run.store,
        "figures",
        StructType.fromDDL(_DAILY_METRICS_SCHEMA),
        ["issued_on", "unit"],
        date_partition,
    )

    def merge_batch(batch_id: int, events: DataFrame) -> None:
        days_table.merge(batch_id, events, reconciled_days)
        metrics_table.merge(
            batch_id,
            events.select("issued_on").distinct(),
            lambda _, dates: compute_daily_metrics(days_table.read(dates)),
        )

    run_available_now(
        run,
        Flow(
            "days",
            build_day_events(run.stream("prescriptions"), run.stream("bookings")),
            merge_batch,
        ),
    )
    return metrics_table.read().where(col("issued_on") < settings.run_date)
