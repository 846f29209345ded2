"""Intermediate transformations from indicator tables to the dashboard. No output is written."""

from pyspark.sql import DataFrame, SparkSession

from caretally.functions.rates import format_percent
from caretally.operators.aggregates import pivot_values_by_source
from caretally.plans.checkups.attainment import (
    build_period_matrix,
    compute_plan_attainment,
)
from caretally.plans.reporting.dashboards import (
    DASHBOARD_INPUTS,
    UNIT_KEY,
    compute_dashboard_indicators,
    with_dashboard_position,
)
from caretally.settings import DEFAULTS, Settings
from caretally.sources.tables import read_table, read_tables


def dashboard_numbers(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the numeric dashboard percentages, with null where an indicator has no value for a unit."""
    return pivot_values_by_source(
        compute_dashboard_indicators(
            *read_tables(spark, input_dir, *DASHBOARD_INPUTS), settings
        ),
        UNIT_KEY,
    )


def attainment_cells(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return plan attainment and its formatted dashboard text. Units without a plan have a null percentage."""
    attainment = compute_plan_attainment(
        build_period_matrix(read_table(spark, input_dir, "checkups"), settings)
    )
    return attainment.select(*UNIT_KEY, "pct", format_percent("pct").alias("cell"))


def attainment_in_dashboard_order(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Number the attainment rows in dashboard order, with the total row last."""
    return with_dashboard_position(attainment_cells(spark, input_dir, settings))
