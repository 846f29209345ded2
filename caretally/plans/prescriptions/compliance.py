"""Indicator 22: the percentage of prescription days backed by a same-day prescription-room booking."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    col,
    count_if,
    floor,
    grouping_id,
    least,
    lit,
    min_by,
    sequence,
    unix_date,
    when,
    xxhash64,
)

from caretally.functions.dates import week_start
from caretally.functions.names import folded
from caretally.functions.rates import (
    next_band_start,
    percent,
    percent_scaled_first,
    points,
)
from caretally.functions.units import rule_unit
from caretally.operators.aggregates import (
    ratio_aggs,
    roll_up_units,
    pivot_values_by_source,
    sum_aggs,
)
from caretally.operators.ordering import top_per_group
from caretally.plans.bookings.records import flag_valid_bookings
from caretally.plans.prescriptions.records import (
    INPUTS,
    PRESCRIPTION_DAY_KEY,
    dated_prescriptions,
    select_measured_days,
    paired_days,
)
from caretally.run import Run
from caretally.runtime import materialize
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.outputs import PERIOD_COLUMNS, Table, Worklist
from caretally.sources.tables import read_tables

BY_FACILITY = Table("booking_compliance_by_facility", period_label=True)
BOOKING_COMPLIANCE = Table("booking_compliance")
AUDIT_SAMPLE = Worklist("compliance_audit_sample")


def build_measured_days(
    prescriptions: DataFrame, bookings: DataFrame, settings: Settings
) -> DataFrame:
    """Build the prescription days in scope for the indicator from the two source tables."""
    return select_measured_days(
        paired_days(prescriptions, bookings, settings.run_date), settings.run_date
    )


def compute_compliance_by_facility(days: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate measured days into a compliance rate per facility, along with any ``extra_aggs``."""
    return (
        days.groupBy("facility")
        .agg(*ratio_aggs("backed"), *extra_aggs)
        .withColumn("pct", percent_scaled_first())
    )


def build_facility_summary(days: DataFrame) -> DataFrame:
    """Build the facility compliance output, labelling each row with the first and last issue date it covers."""
    start_col, end_col = PERIOD_COLUMNS
    return compute_compliance_by_facility(
        days, F.min("issued_on").alias(start_col), F.max("issued_on").alias(end_col)
    )


def compute_compliance_by_unit(by_facility: DataFrame) -> DataFrame:
    """Roll up facility counts per unit and overall. Unit rules are evaluated once per facility, not per source row."""
    counts = by_facility.select(rule_unit().alias("unit"), "numerator", "denominator")
    return roll_up_units(counts).withColumn("pct", percent())


def booking_compliance_by_facility(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the compliance rate per facility, to show where the booking procedure is skipped."""
    run = Run(spark, input_dir, settings)
    _, bookings = run.tables(*INPUTS)
    with run.reporting_unreadable(prescriptions="issued_on") as (prescriptions,):
        return run.publish(
            BY_FACILITY,
            build_facility_summary(
                build_measured_days(prescriptions, bookings, settings)
            ),
        )


def booking_compliance(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the percentage of prescription days backed by a same-day booking, per unit and overall."""
    run = Run(spark, input_dir, settings)
    _, bookings = run.tables(*INPUTS)
    with run.reporting_unreadable(prescriptions="issued_on") as (prescriptions,):
        by_facility = compute_compliance_by_facility(
            build_measured_days(prescriptions, bookings, settings)
        )
        return run.publish(BOOKING_COMPLIANCE, compute_compliance_by_unit(by_facility))


def booking_compliance_points(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each unit's weekly compliance on the official points scale, with the week-over-week change in ``pct``."""
    weekly_counts = (
        build_measured_days(*read_tables(spark, input_dir, *INPUTS), settings)
        .groupBy(week_start("issued_on").alias("week_start"), "facility")
        .agg(*ratio_aggs("backed"))
        .withColumn("unit", rule_unit())
    )
    previous_week_window = (
        Window.partitionBy("unit", "is_total")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        roll_up_units(weekly_counts, within=["week_start"])
        .withColumn("pct", percent())
        .withColumns(
            {
                "points": points("pct"),
                "pct_change": col("pct") - F.max("pct").over(previous_week_window),
            }
        )
    )


def booking_compliance_shortfall(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute how many more backed prescription days each unit needs in the period to reach the next points band.

    Bookings can be entered retroactively, so this is the number of corrections needed to raise the rating.
    ``next_points`` and ``days_needed`` are null in the top band.
    """
    days = build_measured_days(*read_tables(spark, input_dir, *INPUTS), settings)
    by_unit = compute_compliance_by_unit(
        compute_compliance_by_facility(
            days.where(col("issued_on") >= settings.period_start)
        )
    )

    # The rate is rounded, so the minimum count that meets the target is at or just above (target - 0.5) percent.
    target_pct = next_band_start("pct")
    lower_bound = floor((target_pct - 0.5) * col("denominator") / 100)
    qualifying_counts = F.filter(
        sequence(lower_bound, lower_bound + 2),
        lambda count: percent(count) >= target_pct,
    )
    return by_unit.withColumns(
        {
            "points": points("pct"),
            "next_points": points(target_pct),
            "days_needed": array_min(qualifying_counts) - col("numerator"),
        }
    )


def booking_compliance_lenient_names(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each unit's compliance rate under standard and lenient name matching.

    Lenient matching normalizes whitespace, Ё to Е and Latin homoglyphs. The difference is the compliance lost
    to data entry errors rather than skipped bookings, which needs a different fix.
    """
    raw_tables = read_tables(spark, input_dir, *INPUTS)
    normalized_tables = [
        df.withColumn("patient", folded("patient")) for df in raw_tables
    ]
    rates = {
        "pct": compute_compliance_by_unit(
            compute_compliance_by_facility(build_measured_days(*raw_tables, settings))
        ),
        "lenient_pct": compute_compliance_by_unit(
            compute_compliance_by_facility(
                build_measured_days(*normalized_tables, settings)
            )
        ),
    }
    comparison = pivot_values_by_source(rates, ["unit", "is_total"])
    return comparison.withColumn("lost_to_typing", col("lenient_pct") - col("pct"))


def booking_compliance_cube(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the compliance rate for every combination of unit, benefit category and week.

    ``level`` is the grouping ID, a bitmask of the rolled-up dimensions (unit = 4, category = 2, week = 1). It
    distinguishes a category subtotal from a null category. Days are pre-aggregated because the cube expands
    each row into eight.
    """
    return (
        build_measured_days(*read_tables(spark, input_dir, *INPUTS), settings)
        .groupBy("facility", "category", week_start("issued_on").alias("week_start"))
        .agg(*ratio_aggs("backed"))
        .withColumn("unit", rule_unit())
        .cube("unit", "category", "week_start")
        .agg(
            grouping_id().cast("int").alias("level"),
            *sum_aggs("numerator", "denominator"),
        )
        .select(
            "level",
            "unit",
            "category",
            "week_start",
            "numerator",
            "denominator",
            percent().alias("pct"),
        )
    )


def booking_compliance_restatement(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each day's end-of-day and final compliance rates, to show the impact of late-arriving rows.

    Both are computed in one pass: a booking day's early status comes from its first row loaded by the slot date.
    """
    prescriptions, bookings = read_tables(spark, input_dir, *INPUTS)
    loaded_on = col("loaded_at").cast("date")
    prescribed_days = (
        dated_prescriptions(prescriptions)
        .where(col("issued_on") < settings.run_date)
        .groupBy(*PRESCRIPTION_DAY_KEY)
        .agg(bool_or(loaded_on <= col("issued_on")).alias("known_early"))
    )
    early_seq = when(loaded_on <= col("slot_date"), col("seq"))
    booked_days = (
        flag_valid_bookings(bookings, settings.run_date)
        .groupBy("patient", col("slot_date").alias("issued_on"))
        .agg(
            min_by("valid", early_seq).alias("valid_early"),
            min_by("valid", "seq").alias("valid"),
        )
    )
    early_aggs = _metric_columns(
        "early",
        count_if("known_early"),
        count_if(col("known_early") & col("valid_early")),
    )
    final_aggs = _metric_columns("final", F.count("*"), count_if("valid"))
    days = prescribed_days.join(
        booked_days.hint("merge"), list(PRESCRIPTION_DAY_KEY), "left"
    )
    return days.groupBy("issued_on").agg(*early_aggs, *final_aggs)


def _metric_columns(prefix: str, days: Column, backed: Column) -> list[Column]:
    return [
        days.alias(f"{prefix}_days"),
        backed.alias(f"{prefix}_backed"),
        percent(backed, days).alias(f"{prefix}_pct"),
    ]


def compliance_audit_sample(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    sample_size: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Sample prescription days for manual audit, stratified by unit; ``weight`` extrapolates findings to the unit.

    Rows with the lowest hash of seed and seq are selected, so sampling is uniform within a unit and
    deterministic for a given input and seed, regardless of partitioning or row order.
    """
    run = Run(spark, input_dir, settings)
    columns = ["seq", "unit", "patient", "issued_on", "backed"]
    days = materialize(
        build_measured_days(*run.tables(*INPUTS), settings).select(*columns)
    )
    populations = days.groupBy("unit").agg(F.count("*").alias("population"))
    sampled_days = top_per_group(
        days, ["unit"], [xxhash64(lit(seed), "seq"), col("seq")], sample_size
    )
    weight = col("population") / least("population", lit(sample_size))
    sample = sampled_days.join(populations, "unit").select(
        *columns, "population", weight.alias("weight")
    )
    return run.publish(AUDIT_SAMPLE, sample)
