"""Patient join key and column mapping shared by the palliative register and the visit log.

The key consists of three name parts and the birth year. Many patients have no patronymic, so matching
is null-safe.
"""

from pyspark.sql import DataFrame

from caretally.functions.dates import iso_date
from caretally.operators.frames import with_computed

INPUTS = ("palliative_register", "visits")
PATIENT_KEY = ("surname", "given_name", "patronymic", "birth_year")

REGISTER_COLUMN_MAPPING = {
    "last_name": "surname",
    "first_name": "given_name",
    "middle_name": "patronymic",
}


def normalize_visits(visits: DataFrame) -> DataFrame:
    """Rename visit columns to match the register and parse ``visit_date``. Invalid dates become null."""
    return with_computed(
        visits.withColumnsRenamed(REGISTER_COLUMN_MAPPING),
        visit_date=iso_date("visit_date"),
    )
