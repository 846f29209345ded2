"""Prescription room usage and repeated no-show metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    lead,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    weekday,
)

from caretally.functions.dates import is_unscheduled, week_start, weekday_name
from caretally.plans.bookings.records import (
    booking_days,
    get_dated_bookings,
    get_resolved_days,
)
from caretally.run import Run
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.outputs import Table
from caretally.sources.tables import read_table
from caretally.vocabulary import NO_SHOW

PATIENT_SKETCHES = Table("patient_sketches")

# A sketch retains the 2 ** 14 lowest name hashes: exact up to that many patients, about 0.8% error above it.
SKETCH_BITS = 14


def booking_weekday_profile(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count past booking days, no-shows and walk-ins per room and weekday (Monday first) for staff planning."""
    days = booking_days(read_table(spark, input_dir, "bookings"), settings.run_date)
    room_window = Window.partitionBy("room").orderBy(F.min(weekday("slot_date")))
    return (
        days.where(col("slot_date") < settings.run_date)
        .groupBy("room", weekday_name("slot_date").alias("weekday"))
        .agg(
            row_number().over(room_window).alias("position"),
            count("*").alias("booking_days"),
            count_if(col("status") == NO_SHOW).alias("no_shows"),
            count_if(is_unscheduled("slot_ts")).alias("unscheduled"),
        )
    )


def no_show_streaks(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    min_length: int = 2,
) -> DataFrame:
    """Find streaks of consecutive no-shows per patient. A streak is ``ongoing`` until the patient next attends.

    The windows run over booking days, so even the walk-in placeholder has only one row per date.
    """
    days = get_resolved_days(
        read_table(spark, input_dir, "bookings"), settings.run_date
    )
    patient_window = Window.partitionBy("patient").orderBy("slot_date")
    streak_cols = {
        "visits_so_far": count_if(~col("no_show")).over(patient_window),
        "is_last": lead("slot_date").over(patient_window).isNull(),
    }
    return (
        days.withColumns(streak_cols)
        .where("no_show")
        .groupBy("patient", "visits_so_far")
        .agg(
            F.min("slot_date").alias("first_date"),
            F.max("slot_date").alias("last_date"),
            count("*").alias("no_shows"),
            bool_or("is_last").alias("ongoing"),
        )
        .where(col("no_shows") >= min_length)
        .drop("visits_so_far")
    )


def approx_distinct_patients(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct patients with bookings per unit and week. Null denotes all units or all weeks.

    One theta sketch is stored per unit and week, and the rollups are unions of the stored sketches, so
    names are never shuffled. Sketches are unaffected by input order and duplicates.
    """
    run = Run(spark, input_dir, settings)
    sketches = (
        get_dated_bookings(run.table("bookings").where(isnotnull("unit")))
        .groupBy("unit", week_start("slot_date").alias("week_start"))
        .agg(
            count("*").alias("row_count"),
            theta_sketch_agg("patient", SKETCH_BITS).alias("sketch"),
        )
    )
    patient_count = theta_sketch_estimate(theta_union_agg("sketch", SKETCH_BITS))
    stored = run.publish(PATIENT_SKETCHES, sketches)
    return stored.cube("unit", "week_start").agg(
        F.sum("row_count").alias("row_count"), patient_count.alias("patients")
    )
