"""Intermediate results of indicator 22, for tracing a metric back to its prescription rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from caretally.functions.dates import loose_date, loose_time
from caretally.functions.names import name_key
from caretally.functions.predicates import all_not_null
from caretally.functions.rates import percent, percent_scaled_first, points
from caretally.functions.units import rule_unit
from caretally.operators.aggregates import ratio_aggs, sum_aggs
from caretally.operators.joins import without_partner
from caretally.plans.bookings.records import get_named_bookings
from caretally.plans.prescriptions.compliance import (
    compute_compliance_by_facility,
    build_measured_days,
)
from caretally.plans.prescriptions.records import (
    INPUTS,
    dated_prescriptions,
    paired_days,
    prescription_days,
)
from caretally.run import Run
from caretally.settings import DEFAULTS, Settings
from caretally.sources.tables import read_table, read_tables


def issue_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each row's raw issue date and its parsed timestamp."""
    prescriptions = read_table(spark, input_dir, "prescriptions")
    return prescriptions.select(
        "seq", "issued_on", loose_time("issued_on").alias("issued_at")
    )


def prescription_name_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each row's patient name and the join key derived from it."""
    return read_table(spark, input_dir, "prescriptions").select(
        "seq", "patient", name_key("patient").alias("name_key")
    )


def prescription_units(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each row's facility and the unit it maps to."""
    return read_table(spark, input_dir, "prescriptions").select(
        "seq", "facility", rule_unit().alias("unit")
    )


def staged_prescriptions(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all prescriptions with parsed dates, staged once per run date and reused by later calls."""
    run = Run(spark, input_dir, settings, resume=True)
    parsed = run.table("prescriptions").withColumn("issued_on", loose_date("issued_on"))
    return run.stage(f"staged/{settings.run_date}/dated_prescriptions", parsed)


def first_prescriptions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first prescription per patient and issue date, excluding rows where either is null."""
    days = prescription_days(read_table(spark, input_dir, "prescriptions"))
    return days.select("seq", "patient", "issued_on", "facility", "rx_number", "doctor")


def prescriptions_by_use(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each dated row with its destination: ``worklist`` on or after the run date, ``indicator`` before it."""
    destination = when(col("issued_on") >= settings.run_date, "worklist").otherwise(
        "indicator"
    )
    dated = dated_prescriptions(read_table(spark, input_dir, "prescriptions"))
    return dated.select("seq", "patient", "issued_on", destination.alias("used_in"))


def same_day_pairs(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the matched prescription days and booking days, including invalid bookings."""
    days = paired_days(*read_tables(spark, input_dir, *INPUTS), settings.run_date)
    matched_days = days.where(all_not_null(["seq", "booking_seq"]))
    return matched_days.select(
        "seq", "booking_seq", "patient", "issued_on", "room", "status", "valid"
    )


def never_booked_prescriptions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the dated prescriptions whose patient never appears in the booking log."""
    prescriptions, bookings = read_tables(spark, input_dir, *INPUTS)
    dated = dated_prescriptions(prescriptions).select(
        "seq", "patient", "issued_on", "facility"
    )
    return without_partner(dated, get_named_bookings(bookings), ["patient"])


def facility_backing_counts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count backed and total prescription days per facility in one pass."""
    days = build_measured_days(*read_tables(spark, input_dir, *INPUTS), settings)
    return days.groupBy("facility").agg(*ratio_aggs("backed"))


def unit_backing_counts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum facility counts per unit and add the number of facilities and the compliance rate."""
    by_unit = facility_backing_counts(spark, input_dir, settings).groupBy(
        rule_unit().alias("unit")
    )
    counts = by_unit.agg(
        count("*").alias("facilities"), *sum_aggs("numerator", "denominator")
    )
    return counts.withColumn("pct", percent())


def doctor_backing_shares(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each doctor's compliance rate with the rounding methods of both the unit and facility tables."""
    days = build_measured_days(*read_tables(spark, input_dir, *INPUTS), settings)
    counts = days.groupBy("doctor").agg(*ratio_aggs("backed"))
    return counts.withColumns(
        {"pct": percent(), "pct_scaled_first": percent_scaled_first()}
    )


def facility_points(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each facility's compliance rate on the official points scale."""
    rates = compute_compliance_by_facility(
        build_measured_days(*read_tables(spark, input_dir, *INPUTS), settings)
    )
    return rates.select("facility", "pct", points("pct").alias("points"))
