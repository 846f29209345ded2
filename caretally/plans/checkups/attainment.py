"""Indicator 7: weekly check-up plan attainment per unit."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, explode, lit, when

from caretally.functions.dates import date_range, period_start, week_start
from caretally.functions.predicates import in_organisation
from caretally.functions.rates import percent
from caretally.operators.aggregates import (
    build_plan_table,
    roll_up_units,
    row_total,
    with_plan,
)
from caretally.plans.checkups.records import (
    get_completed_checkups,
    filter_eligible_checkups,
)
from caretally.run import Run
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.outputs import Table

WEEKDAY_MATRIX = Table("checkup_weekday_matrix", period_label=True)
PLAN_ATTAINMENT = Table("checkup_plan_attainment")
ATTAINMENT_HISTORY = "checkup_attainment_history"

WEEKDAY_COLUMNS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
BACKFILL_DAYS = 42


def count_by_weekday(eligible_checkups: DataFrame) -> DataFrame:
    """Count check-ups per unit, pivoted by weekday. Weekdays with no check-ups are null."""
    weekday = F.weekday("closed_date")
    weekday_aggs = (
        F.sum(when(weekday == index, 1)).alias(name)
        for index, name in enumerate(WEEKDAY_COLUMNS)
    )
    return eligible_checkups.groupBy("unit").agg(*weekday_aggs)


def build_weekday_matrix(
    eligible_checkups: DataFrame, plans: Mapping[str, int]
) -> DataFrame:
    """Return the weekday counts, ``total`` and ``plan`` for every unit that has a plan or any check-ups."""
    counts_with_plan = with_plan(count_by_weekday(eligible_checkups), plans)
    return counts_with_plan.select(
        "unit", *WEEKDAY_COLUMNS, row_total(WEEKDAY_COLUMNS).alias("total"), "plan"
    )


def compute_plan_attainment(matrix: DataFrame) -> DataFrame:
    """Compute each unit's percentage of plan. Units without a plan get null but count towards the total row."""
    counts = matrix.select(
        "unit", col("total").alias("numerator"), col("plan").alias("denominator")
    )
    return roll_up_units(counts).withColumn("pct", percent())


def build_period_matrix(checkups: DataFrame, settings: Settings) -> DataFrame:
    """Build the weekday matrix for the reporting period from the source table."""
    return build_weekday_matrix(
        filter_eligible_checkups(get_completed_checkups(checkups), settings),
        settings.weekly_plans,
    )


def checkup_weekday_matrix(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the period's completed check-ups by unit and weekday alongside the plan, to identify low-volume days.

    The reporting period of a Monday run includes two Mondays, which are summed into one column.
    """
    run = Run(spark, input_dir, settings)
    with run.reporting_unreadable(checkups="closed_at") as (checkups,):
        return run.publish(WEEKDAY_MATRIX, build_period_matrix(checkups, settings))


def checkup_plan_attainment(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the period's completed check-ups against the weekly plan, per unit and overall."""
    run = Run(spark, input_dir, settings)
    with run.reporting_unreadable(checkups="closed_at") as (checkups,):
        return run.publish(
            PLAN_ATTAINMENT,
            compute_plan_attainment(build_period_matrix(checkups, settings)),
        )


def checkup_attainment_backfill(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    first_run_date: date | None = None,
) -> DataFrame:
    """Backfill plan attainment for every run date from ``first_run_date`` onwards (default: the last six weeks).

    Each run date uses its own reporting period and includes late-arriving rows. The history table is partitioned
    by run date, and only the recomputed partitions are overwritten and returned.
    """
    end_date = settings.run_date
    start_date = first_run_date or end_date - timedelta(days=BACKFILL_DAYS - 1)
    if start_date > end_date:
        raise ValueError(
            f"The first run date, {start_date}, is after the last, {end_date}."
        )
    in_range = col("run_date").between(start_date, end_date)
    run = Run(spark, input_dir, settings)

    # A check-up counts in every run from its closing date to the next Monday. Aggregate by day first, so
    # only the daily counts are exploded and the table is scanned once for the whole range.
    reporting_run_dates = date_range(
        "closed_date", date_add(week_start("closed_date"), 7)
    )
    counts = (
        get_completed_checkups(run.table("checkups").where(in_organisation(settings)))
        .groupBy("unit", "closed_date")
        .count()
        .withColumn("run_date", explode(reporting_run_dates))
        .where(in_range)
        .groupBy("run_date", "unit")
        .agg(F.sum("count").alias("completed"))
    )
    run_dates = explode(date_range(lit(start_date), lit(end_date)))
    plans = build_plan_table(spark, settings.weekly_plans).withColumn(
        "run_date", run_dates
    )
    history = counts.join(plans, ["run_date", "unit"], "full").select(
        "run_date",
        period_start("run_date").alias("period_start"),
        "unit",
        coalesce("completed", lit(0)).alias("numerator"),
        col("plan").alias("denominator"),
    )
    run.store.replace_partitions(
        ATTAINMENT_HISTORY, history.withColumn("pct", percent()), ["run_date"]
    )
    return run.store.read(ATTAINMENT_HISTORY).where(in_range)
