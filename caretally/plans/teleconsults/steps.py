"""Intermediate transformations for indicators 19 and 24, used to trace a metric back to its source rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array_position, col, lit

from caretally.functions.names import surname
from caretally.functions.predicates import null_safe_not_in
from caretally.functions.units import without_suffix
from caretally.operators.aggregates import pivot_counts_by_source, trailing_sum
from caretally.operators.dedupe import first_per_key
from caretally.operators.frames import union_by_name
from caretally.operators.joins import join_null_safe, match_label, without_partner
from caretally.plans.teleconsults.closures import (
    INPUTS,
    MATCH_LABELS,
    JOIN_KEYS,
    count_matches_by_unit,
    get_reconciliation_inputs,
)
from caretally.plans.teleconsults.doctors import join_slots_with_schedule
from caretally.run import Run
from caretally.settings import DEFAULTS, Settings
from caretally.sources.tables import read_table, read_tables


def slots_not_empty(spark: SparkSession, input_dir: str) -> DataFrame:
    """Filter out slot blocks with zero bookings, keeping those with a null booking count."""
    return read_table(spark, input_dir, "doctor_slots").where(
        null_safe_not_in("booked", 0)
    )


def schedule_units(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the schedule with bracketed suffixes stripped from unit names."""
    return read_table(spark, input_dir, "doctor_schedule").withColumn(
        "unit", without_suffix("unit")
    )


def export_schedule_units(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the CSV export of the cleaned schedule for its maintainers, then read it back."""
    store = Run(spark, input_dir, settings).store
    return store.write(
        "schedule_units", schedule_units(spark, input_dir), file_format="csv"
    )


def slots_with_each_unit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each slot block to its doctor's distinct units across all organisations' schedules."""
    doctor_units = first_per_key(schedule_units(spark, input_dir), ["doctor", "unit"])
    return join_slots_with_schedule(
        read_table(spark, input_dir, "doctor_slots"), doctor_units
    )


def teleclosure_surnames(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each teleclosure's patient name and the surname used as its join key."""
    return read_table(spark, input_dir, "teleclosures").select(
        "seq", "patient", surname("patient").alias("surname")
    )


def teleclosures_without_checkup(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the period's uncredited teleclosures: those matching no completed check-up on surname and date."""
    checkups, teleclosures = get_reconciliation_inputs(
        *read_tables(spark, input_dir, *INPUTS), settings
    )
    return without_partner(teleclosures, checkups, JOIN_KEYS)


def closure_match_labels(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each check-up and teleclosure in the period by which sources contain its join key."""
    sources = dict(
        zip(
            INPUTS,
            get_reconciliation_inputs(
                *read_tables(spark, input_dir, *INPUTS), settings
            ),
        )
    )
    combined = union_by_name(
        df.select(lit(name).alias("source"), "seq", *JOIN_KEYS)
        for name, df in sources.items()
    )
    label = match_label(*(col(name) > 0 for name in sources))
    labels_by_key = pivot_counts_by_source(sources, JOIN_KEYS).select(
        *JOIN_KEYS, label.alias("match")
    )
    return join_null_safe(combined, labels_by_key, JOIN_KEYS, "inner")


def unit_match_outcomes(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one count per match label for each unit with check-ups, including zero counts."""
    counts = count_matches_by_unit(
        *get_reconciliation_inputs(*read_tables(spark, input_dir, *INPUTS), settings),
        "left"
    )
    return counts.unpivot("unit", MATCH_LABELS, "match", "row_count")


def unit_match_totals(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add a rolling sum of the three match counts. The window is full on ``both``, giving the unit's denominator."""
    label_window = Window.partitionBy("unit").orderBy(
        array_position(lit(list(MATCH_LABELS)), col("match"))
    )
    outcomes = unit_match_outcomes(spark, input_dir, settings)
    return outcomes.withColumn(
        "rolling_sum", trailing_sum("row_count", label_window, len(MATCH_LABELS))
    )
