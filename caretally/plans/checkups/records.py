"""Filters that select completed check-ups from the check-up table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from caretally.functions.dates import text_date
from caretally.functions.predicates import in_period, in_organisation
from caretally.functions.units import prefix_unit
from caretally.operators.frames import with_computed
from caretally.settings import Settings
from caretally.vocabulary import COUNTED_EXAM_TYPES, EXAM_PASSED


def is_passed_exam() -> Column:
    """Return whether a card was closed because an exam of an eligible type was passed."""
    return (col("close_reason") == EXAM_PASSED) & col("exam_type").isin(
        *COUNTED_EXAM_TYPES
    )


def get_completed_checkups(checkups: DataFrame) -> DataFrame:
    """Return passed exams with a parseable ``closed_at``, adding ``closed_date`` and ``unit``.

    Rows are not filtered by status. Duplicates and rows without a patient name are kept.
    """
    parsed_checkups = with_computed(
        checkups.where(is_passed_exam()), closed_date=text_date("closed_at")
    )
    return parsed_checkups.where(isnotnull("closed_date")).withColumn(
        "unit", prefix_unit()
    )


def filter_eligible_checkups(
    completed_checkups: DataFrame, settings: Settings
) -> DataFrame:
    """Filter completed check-ups to the configured organisation and reporting period."""
    return completed_checkups.where(
        in_organisation(settings) & in_period("closed_date", settings)
    )
