"""Daily trends in completed check-up volume per facility.

Rows are pre-aggregated to one count per facility and day before any window function runs, so window
partition size is bounded by the number of days, regardless of facility volume.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    map_from_entries,
    median,
    sqrt,
    struct,
    try_element_at,
    weekday,
)

from caretally.functions.dates import date_range, week_start
from caretally.functions.predicates import all_not_null
from caretally.operators.aggregates import trailing_sum
from caretally.plans.checkups.records import get_completed_checkups
from caretally.settings import DEFAULTS, Settings
from caretally.sources.tables import read_table

_FACILITY_KEY = ("org_id", "facility")


def compute_daily_volume(checkups: DataFrame) -> DataFrame:
    """Count ``completed`` check-ups per organisation, facility and active day, excluding null keys."""
    completed_checkups = get_completed_checkups(
        checkups.where(all_not_null(_FACILITY_KEY))
    )
    return completed_checkups.groupBy(*_FACILITY_KEY, "closed_date").agg(
        count("*").alias("completed")
    )


def checkups_rolling_three_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each facility's rolling check-up count over three active days and its week-to-date total."""
    facility_window = Window.partitionBy(*_FACILITY_KEY).orderBy("closed_date")
    week_window = Window.partitionBy(*_FACILITY_KEY, week_start("closed_date")).orderBy(
        "closed_date"
    )
    return compute_daily_volume(read_table(spark, input_dir, "checkups")).withColumns(
        {
            "rolling_sum": trailing_sum("completed", facility_window, rows=3),
            "week_to_date": F.sum("completed").over(week_window),
        }
    )


def checkup_volume_anomalies(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    weeks: int = 6,
    threshold: float = 3.0,
) -> DataFrame:
    """Flag days with unusually high or low check-up volume, which may indicate bulk closing or a missing extract.

    The baseline is the facility's median for that weekday over the ``weeks`` up to the run date, including days
    with no check-ups. ``score`` is the z-score under a Poisson distribution with the baseline as its mean.
    """
    start_date = lit(settings.run_date - timedelta(weeks=weeks))
    end_date = lit(settings.run_date)
    zero_filled_counts = (
        compute_daily_volume(read_table(spark, input_dir, "checkups"))
        .where(col("closed_date").between(start_date, end_date))
        .groupBy(*_FACILITY_KEY)
        .agg(
            map_from_entries(collect_list(struct("closed_date", "completed"))).alias(
                "active_days"
            )
        )
        .withColumn("closed_date", explode(date_range(start_date, end_date)))
        .withColumn(
            "completed", coalesce(try_element_at("active_days", "closed_date"), lit(0))
        )
        .drop("active_days")
    )
    weekday_window = Window.partitionBy(*_FACILITY_KEY, weekday("closed_date"))
    score = (col("completed") - col("expected")) / sqrt(greatest("expected", lit(1.0)))
    return (
        zero_filled_counts.withColumn(
            "expected", median("completed").over(weekday_window)
        )
        .withColumn("score", score)
        .where(F.abs("score") >= threshold)
    )
