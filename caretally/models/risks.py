"""Risk models. Each is trained on data before the reporting period and evaluated on data from its start onwards."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    hour,
    isnotnull,
    least,
    lit,
    log2,
    substring,
    weekday,
    when,
)

from caretally.functions.names import booking_birth_year
from caretally.models.scorecard import fit_scorecard, quality, risk
from caretally.operators.joins import join_null_safe
from caretally.plans.bookings.records import get_resolved_days
from caretally.plans.chronic_care.records import (
    is_admitted,
    is_chronic,
    parse_call_times,
)
from caretally.run import Run
from caretally.runtime import materialize
from caretally.settings import DEFAULTS, Settings

NO_SHOW_FEATURES = (
    "missed_before",
    "attended_before",
    "room_rate",
    "birth_decade",
    "time_of_day",
    "weekday",
)
ADMISSION_FEATURES = (
    "call_type",
    "age_decade",
    "diagnosis_chapter",
    "chronic",
    "time_of_day",
    "sex",
)

# Minimum booking days for a room's no-show rate to be reliable, and the number of bins for that rate.
_MIN_ROOM_DAYS = 40
_ROOM_RATE_STEPS = 25

# Caps on the history counts. Higher counts are too sparse to distinguish, so they share one level.
_MANY_MISSED, _MANY_ATTENDED = 7, 15

_MAX_PLAUSIBLE_AGE = 110


def build_no_show_examples(
    bookings: DataFrame, cutoff_date: date, run_date: date
) -> DataFrame:
    """Return the resolved booking days with their features.

    History features use only outcomes from earlier days and from before ``cutoff_date``. This prevents target
    leakage from the row's own outcome and from the scoring period.
    """
    with_decade = bookings.withColumn(
        "birth_decade", floor(booking_birth_year("patient") / 10)
    )
    is_before_cutoff = col("slot_date") < cutoff_date
    booking_days = materialize(
        get_resolved_days(with_decade, run_date).select(
            "seq",
            "patient",
            "room",
            "slot_date",
            "birth_decade",
            floor(hour("slot_ts") / 4).alias("time_of_day"),
            weekday("slot_date").alias("weekday"),
            "no_show",
            (is_before_cutoff & col("no_show")).alias("missed"),
            (is_before_cutoff & ~col("no_show")).alias("attended"),
        )
    )
    history = {
        "missed_before": _log_bucket_count(
            count_if("missed").over(_prior_days_window("patient")), _MANY_MISSED
        ),
        "attended_before": _log_bucket_count(
            count_if("attended").over(_prior_days_window("patient")), _MANY_ATTENDED
        ),
    }
    return join_null_safe(
        booking_days.withColumns(history),
        _compute_room_rates(booking_days),
        ["room", "slot_date"],
    )


def _prior_days_window(key: str) -> WindowSpec:
    """Return a window over the key's preceding rows. Assumes one row per key and day."""
    return (
        Window.partitionBy(key)
        .orderBy("slot_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _log_bucket_count(count: Column, max_count: int) -> Column:
    """Bucket a capped count on a log scale, since a first no-show is more informative than a tenth."""
    return floor(2 * log2(1 + least(count, lit(max_count))))


def _compute_room_rates(booking_days: DataFrame) -> DataFrame:
    missed, attended = (
        F.sum(count_if(name)).over(_prior_days_window("room"))
        for name in ("missed", "attended")
    )
    rate = when(
        missed + attended >= _MIN_ROOM_DAYS,
        floor(_ROOM_RATE_STEPS * missed / (missed + attended)),
    )
    return booking_days.groupBy("room", "slot_date").agg(rate.alias("room_rate"))


def build_admission_examples(calls: DataFrame) -> DataFrame:
    """Return the calls that have a parseable timestamp and a non-null outcome, with their features."""
    age = col("age")
    return parse_call_times(calls.where(isnotnull("outcome"))).withColumns(
        {
            "admitted": is_admitted(),
            "age_decade": when(age.between(0, _MAX_PLAUSIBLE_AGE), floor(age / 10)),
            "diagnosis_chapter": substring("diagnosis", 1, 1),
            "chronic": is_chronic(),
            "time_of_day": floor(hour("called_at") / 3),
        }
    )


def _train_and_score(
    run: Run, examples: DataFrame, features: Sequence[str], date_col: str, label: str
) -> DataFrame:
    """Fit and save the model, score the period with the saved model, and save the scores and evaluation metrics."""
    in_scoring_period = col(date_col) >= run.settings.period_start
    model = run.store.write(
        "scorecard", fit_scorecard(examples.where(~in_scoring_period), features, label)
    )
    scores = run.store.write(
        "scores",
        examples.where(in_scoring_period).select(
            "seq", date_col, label, risk(model).alias("risk")
        ),
    )
    run.store.write("quality", quality(scores, label))
    return scores


def no_show_risk_model(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a no-show model and score the period's bookings, so that rooms can prioritise patient reminders."""
    run = Run(spark, input_dir, settings, "no_show_risk")
    examples = build_no_show_examples(
        run.table("bookings"), settings.period_start, settings.run_date
    )
    return _train_and_score(run, examples, NO_SHOW_FEATURES, "slot_date", "no_show")


def hospitalisation_risk_model(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train an admission model on ambulance calls and score the later calls, to rank patients for follow-up."""
    run = Run(spark, input_dir, settings, "hospitalisation_risk")
    examples = build_admission_examples(run.table("ambulance_calls"))
    return _train_and_score(run, examples, ADMISSION_FEATURES, "call_date", "admitted")
