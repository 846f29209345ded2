"""Maintenance worklist for the chronic-care register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    transform,
    when,
)

from caretally.functions.dates import loose_date
from caretally.functions.predicates import all_not_null
from caretally.operators.dedupe import mark_first
from caretally.plans.chronic_care.records import split_exam_dates
from caretally.run import Run
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.outputs import Worklist

CARDS_NEEDING_ACTION = Worklist("care_cards_needing_action", split_by=("org_id",))

RECALL_AFTER_MONTHS = 24


def care_cards_needing_action(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each organisation's worklist of open care cards that need action.

    The action is ``close`` if the patient has died, ``duplicate`` if an earlier open card has the same
    record number and diagnosis, or ``recall`` after two years without an exam.
    """
    run = Run(spark, input_dir, settings)
    run_date = lit(settings.run_date)
    dedupe_keys = ["org_id", "record_no", "diagnosis"]
    past_exams = F.filter(
        transform(split_exam_dates(), loose_date),
        lambda exam_date: exam_date <= run_date,
    )
    open_cards = (
        run.table("care_cards")
        .where(isnull("removed_on"))
        .withColumn("last_exam", array_max(past_exams))
    )

    last_seen = coalesce("last_exam", "opened_on")
    action = (
        when(isnotnull("died_on"), "close")
        .when(all_not_null(dedupe_keys) & ~col("is_first"), "duplicate")
        .when(
            last_seen.isNull()
            | (last_seen < add_months(run_date, -RECALL_AFTER_MONTHS)),
            "recall",
        )
    )
    classified_cards = mark_first(open_cards, dedupe_keys).select(
        "seq", *dedupe_keys, "last_exam", action.alias("action")
    )
    return run.publish(
        CARDS_NEEDING_ACTION, classified_cards.where(isnotnull("action"))
    )
