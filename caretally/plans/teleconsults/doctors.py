"""Indicator 19: doctors who provide teleconsultations, mapped to units using the schedule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull

from caretally.functions.predicates import (
    all_not_null,
    null_safe_not_in,
    in_organisation,
)
from caretally.functions.rates import percent
from caretally.functions.units import without_suffix
from caretally.operators.aggregates import argmax, sum_aggs
from caretally.operators.joins import match_rows
from caretally.run import Run
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.outputs import Table
from caretally.sources.tables import read_tables
from caretally.vocabulary import NOT_STATED

TELECONSULT_DOCTORS = Table("teleconsult_doctors")

INPUTS = ("doctor_slots", "doctor_schedule")


def join_slots_with_schedule(slots: DataFrame, schedule: DataFrame) -> DataFrame:
    """Left join slot blocks to the schedule on doctor, keeping every matching schedule row."""
    slot_blocks = slots.select(
        col("seq").alias("slot_seq"), "doctor", "specialty", "offered", "booked"
    )
    doctor_units = schedule.select(
        col("seq").alias("schedule_seq"), "doctor", without_suffix("unit").alias("unit")
    )
    joined = match_rows(
        slot_blocks, doctor_units, ["doctor"], ids=("slot_seq", "schedule_seq")
    )
    return joined.select(
        "slot_seq",
        "schedule_seq",
        "doctor",
        "specialty",
        "offered",
        "booked",
        "unit",
        "match",
    )


def get_booked_doctors(
    slots: DataFrame, schedule: DataFrame, settings: Settings
) -> DataFrame:
    """Return the organisation's slot blocks with a non-zero or null booking count, joined to each doctor's units."""
    org_filter = in_organisation(settings)
    return join_slots_with_schedule(
        slots.where(org_filter & null_safe_not_in("booked", 0)),
        schedule.where(org_filter),
    )


def teleconsult_doctors(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the doctors with booked teleconsultation slots and their scheduled units.

    Each slot block appears once per matching schedule row. ``match`` flags doctors missing from the schedule.
    """
    run = Run(spark, input_dir, settings)
    return run.publish(
        TELECONSULT_DOCTORS, get_booked_doctors(*run.tables(*INPUTS), settings)
    )


def get_most_frequent_units(schedule: DataFrame) -> DataFrame:
    """Return the most frequently scheduled unit per organisation and doctor."""
    return (
        schedule.where(all_not_null(["org_id", "doctor", "unit"]))
        .groupBy("org_id", "doctor", without_suffix("unit").alias("unit"))
        .count()
        .groupBy("org_id", "doctor")
        .agg(argmax("unit", "count").alias("unit"))
    )


def teleconsult_load_by_unit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum offered and booked slots per organisation and unit, counting each doctor in one unit only."""
    slots, schedule = read_tables(spark, input_dir, *INPUTS)
    doctor_totals = (
        slots.where(isnotnull("org_id"))
        .groupBy("org_id", "doctor")
        .agg(*sum_aggs("offered", "booked"))
    )
    return (
        doctor_totals.join(
            get_most_frequent_units(schedule), ["org_id", "doctor"], "left"
        )
        .fillna({"unit": NOT_STATED, "offered": 0, "booked": 0})
        .groupBy("org_id", "unit")
        .agg(count("doctor").alias("doctors"), *sum_aggs("offered", "booked"))
        .withColumn("pct", percent("booked", "offered"))
    )
