"""Forecast next week's check-up volume."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    map_from_entries,
    map_keys,
    percentile,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from caretally.functions.dates import date_range, week_start
from caretally.functions.predicates import in_organisation
from caretally.plans.checkups.records import get_completed_checkups
from caretally.run import Run
from caretally.runtime import materialize
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.outputs import Table

VOLUME_FORECAST = Table("checkup_volume_forecast")

# Historical daily counts are clipped to within this many Poisson standard deviations of the weekday median.
_OUTLIER_DEVIATIONS = 2
_WEIGHT_SCALE = 1_000_000


def forecast_week(
    daily_counts: DataFrame, start_date: date, half_life_weeks: float
) -> DataFrame:
    """Forecast daily volume per unit for the week beginning on ``start_date``, a Monday.

    ``daily_counts`` holds the ``count`` per ``unit`` and ``closed_date``, and is read twice.

    Each forecast is the unit's average daily volume times the organisation's day-of-week factor. Pooling the
    factor across units, after clipping outliers caused by bulk closures and outages, makes this more stable than
    repeating last week. All window functions run over one row per unit and day.
    """
    is_past = col("closed_date") < start_date
    weekday = F.weekday("closed_date")
    weekly_totals = (
        daily_counts.where(is_past)
        .groupBy(datediff(lit(start_date), week_start("closed_date")))
        .sum("count")
    )
    weights = _compute_week_weights(dict(weekly_totals.collect()), half_life_weeks) | {
        0: 0
    }
    weeks = arrays_zip(
        lit(list(weights)).alias("days_back"),
        lit(list(weights.values())).alias("weight"),
    )
    first_day = date_sub(lit(start_date), "days_back")

    def get_daily_count(day: Column) -> Column:
        return coalesce(try_element_at("by_day", day), lit(0))

    dense_counts = (
        daily_counts.groupBy("unit")
        .agg(
            map_from_entries(collect_list(struct("closed_date", "count"))).alias(
                "by_day"
            )
        )
        .where(array_min(map_keys("by_day")) < start_date)
        .select("*", inline(weeks))
        .withColumn(
            "closed_date", explode(date_range(first_day, date_add(first_day, 6)))
        )
        .withColumns(
            {
                "actual": get_daily_count(col("closed_date")),
                "baseline": get_daily_count(date_sub("closed_date", 7)),
            }
        )
        .drop("by_day")
    )
    median = percentile("seen", 0.5, col("weight")).over(
        Window.partitionBy("unit", weekday)
    )
    margin = _OUTLIER_DEVIATIONS * sqrt(greatest(median, lit(1.0)))
    clipped_count = when(
        isnotnull("seen"), least(greatest("seen", median - margin), median + margin)
    )

    def weighted_mean(*keys: Column | str) -> Column:
        window = Window.partitionBy(*keys)
        weighted_sum = F.sum(col("trimmed") * col("weight")).over(window)
        return try_divide(weighted_sum.cast("double"), F.sum("weight").over(window))

    forecast = coalesce(
        weighted_mean("unit") * try_divide(weighted_mean(weekday), weighted_mean()),
        lit(0.0),
    )
    return (
        dense_counts.withColumn("seen", when(is_past, col("actual")))
        .withColumn("trimmed", clipped_count.cast("decimal(24, 6)"))
        .select("unit", "closed_date", "actual", "baseline", forecast.alias("forecast"))
        .where(~is_past)
    )


def _compute_week_weights(
    totals: dict[int, int], half_life_weeks: float
) -> dict[int, int]:
    """Compute an integer weight for each past week from its total. Both are keyed by the week's age in days.

    Weights decay exponentially with age. A week with under half the reference volume is assumed to be mostly
    missing data and is down-weighted proportionally.
    """
    decay = {
        age_days: 0.5 ** ((age_days - min(totals)) / 7 / half_life_weeks)
        for age_days in totals
    }
    reference_volume = max(
        (total * decay[age_days] for age_days, total in totals.items()), default=0
    )
    return {
        age_days: math.ceil(
            _WEIGHT_SCALE * decay[age_days] * min(2 * total / reference_volume, 1)
        )
        for age_days, total in totals.items()
    }


def checkup_volume_forecast(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    half_life_weeks: float = 8.0,
) -> DataFrame:
    """Forecast each unit's completed check-ups for the reporting week, as an early warning of missed plan targets.

    Uses all earlier weeks, with weights that halve every ``half_life_weeks``. ``actual`` and ``baseline`` (the
    count one week earlier) are included for comparison.
    """
    run = Run(spark, input_dir, settings)
    completed = get_completed_checkups(
        run.table("checkups").where(in_organisation(settings))
    )
    daily_counts = materialize(completed.groupBy("unit", "closed_date").count())
    return run.publish(
        VOLUME_FORECAST,
        forecast_week(daily_counts, settings.period_start, half_life_weeks),
    )
