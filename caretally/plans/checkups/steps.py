"""Intermediate steps of indicator 7, for tracing a result back to its source rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array_position, col, count, date_sub, lit, row_number

from caretally.functions.dates import period_start, text_date, weekday_name
from caretally.functions.predicates import in_period, in_organisation
from caretally.functions.units import prefix_unit
from caretally.operators.aggregates import row_total
from caretally.operators.frames import with_computed
from caretally.plans.checkups.attainment import (
    WEEKDAY_COLUMNS,
    build_period_matrix,
    compute_plan_attainment,
    count_by_weekday,
)
from caretally.plans.checkups.records import (
    get_completed_checkups,
    filter_eligible_checkups,
    is_passed_exam,
)
from caretally.settings import DEFAULTS, Settings
from caretally.sources.tables import read_table
from caretally.vocabulary import WEEKDAYS


def indicator_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read check-ups, dropping the workflow and free-text columns that no indicator uses."""
    return read_table(spark, input_dir, "checkups").drop(
        "created_at", "status", "status_at", "message", "loaded_at"
    )


def organisation_checkups(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the check-ups of the configured organisation."""
    return indicator_columns(spark, input_dir).where(in_organisation(settings))


def passed_exams(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return check-ups with an eligible close reason and exam type."""
    return indicator_columns(spark, input_dir).where(is_passed_exam())


def closing_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each row's raw ``closed_at`` and parsed ``closed_date``."""
    checkups = read_table(spark, input_dir, "checkups").select("seq", "closed_at")
    return with_computed(checkups, closed_date=text_date("closed_at"))


def closed_in_period(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return check-ups closed in the reporting period."""
    return closing_dates(spark, input_dir).where(in_period("closed_date", settings))


def closing_weekdays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each row's closing date and its weekday."""
    return closing_dates(spark, input_dir).select(
        "seq", "closed_date", weekday_name("closed_date").alias("weekday")
    )


def checkup_units(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each row's facility and the unit it maps to."""
    return read_table(spark, input_dir, "checkups").select(
        "seq", "facility", prefix_unit().alias("unit")
    )


def load_periods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the row count, reporting period start and previous day for each load date."""
    load_counts = (
        read_table(spark, input_dir, "checkups")
        .groupBy(col("loaded_at").cast("date").alias("run_date"))
        .count()
    )
    return load_counts.select(
        "run_date",
        period_start("run_date").alias("period_start"),
        date_sub("run_date", 1).alias("yesterday"),
        col("count").alias("row_count"),
    )


def _read_eligible_checkups(
    spark: SparkSession, input_dir: str, settings: Settings
) -> DataFrame:
    return filter_eligible_checkups(
        get_completed_checkups(read_table(spark, input_dir, "checkups")), settings
    )


def unit_weekday_counts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count eligible check-ups per unit and weekday, omitting combinations with no check-ups."""
    grouped = _read_eligible_checkups(spark, input_dir, settings).groupBy(
        "unit", weekday_name("closed_date").alias("weekday")
    )
    return grouped.agg(count("*").alias("completed"))


def unit_weekdays_in_order(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return counts per unit and weekday, numbered from Monday to Sunday rather than alphabetically."""
    weekday_window = Window.partitionBy("unit").orderBy(
        array_position(lit(list(WEEKDAYS)), col("weekday"))
    )
    return unit_weekday_counts(spark, input_dir, settings).withColumn(
        "position", row_number().over(weekday_window)
    )


def active_unit_weekdays(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count eligible check-ups per active unit, pivoted by weekday."""
    return count_by_weekday(_read_eligible_checkups(spark, input_dir, settings))


def active_unit_totals(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each active unit's weekday counts and their total."""
    return active_unit_weekdays(spark, input_dir, settings).withColumn(
        "total", row_total(WEEKDAY_COLUMNS)
    )


def totals_beside_plan(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each unit's total and plan, including units with no check-ups or no plan."""
    return build_period_matrix(
        read_table(spark, input_dir, "checkups"), settings
    ).select("unit", "total", "plan")


def totals_with_organisation(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each unit's total and plan, plus a grand total row."""
    return compute_plan_attainment(totals_beside_plan(spark, input_dir, settings)).drop(
        "pct"
    )
