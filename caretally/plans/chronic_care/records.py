"""Patient join key and shared helpers for ambulance calls and care cards.

Neither table has a foreign key to the other. A call matches a card on organisation, surname, age and
enrolment date, using null-safe equality.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, split

from caretally.functions.dates import text_time
from caretally.functions.names import surname
from caretally.functions.predicates import in_cohort
from caretally.operators.frames import with_computed
from caretally.vocabulary import ADMITTED, FEMALE, MALE, YES

INPUTS = ("ambulance_calls", "care_cards")
PATIENT_KEY = ("org_id", "surname", "age", "enrolled_on")

# Working-age range by sex (inclusive).
WORKING_AGE = {FEMALE: (18, 55), MALE: (18, 60)}


def is_working_age() -> Column:
    """Return whether the caller is of working age."""
    return in_cohort("sex", "age", WORKING_AGE)


def is_chronic() -> Column:
    """Return whether a call was for the patient's registered chronic illness."""
    return col("diagnosis_match").eqNullSafe(YES)


def is_admitted() -> Column:
    """Return whether a call resulted in a hospital admission."""
    return col("outcome").eqNullSafe(ADMITTED)


def parse_call_times(calls: DataFrame) -> DataFrame:
    """Parse ``called_at`` and add ``call_date``, dropping calls with a missing or unparseable timestamp."""
    parsed_calls = with_computed(calls, called_at=text_time("called_at")).where(
        isnotnull("called_at")
    )
    return parsed_calls.withColumn("call_date", col("called_at").cast("date"))


def with_patient_key(cards: DataFrame) -> DataFrame:
    """Add the patient key columns to care cards, named to match the calls table."""
    return cards.withColumns(
        {"surname": surname("patient_short"), "enrolled_on": col("opened_on")}
    )


def split_exam_dates() -> Column:
    """Split a card's ``exam_dates`` into an array of date strings."""
    return split("exam_dates", ", ")
