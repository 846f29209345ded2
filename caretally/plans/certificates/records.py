"""Rules for when a certificate is required and when it counts as issued.

The indicator evaluates each row independently. The live worklists instead track a *visit*, whose row is
re-sent, often days later, once its certificate has a number.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull

from caretally.functions.dates import text_date
from caretally.functions.units import rule_unit

VISIT_KEY = ("org_id", "facility", "surname", "birth_date", "diagnosed_at")


def is_required() -> Column:
    """Check whether a row is flagged as requiring a certificate."""
    return col("required").eqNullSafe(1)


def is_issued() -> Column:
    """Check whether a row has a non-null certificate number. Blank strings count as issued."""
    return isnotnull("certificate_no")


def derive_worklist_columns() -> dict[str, Column]:
    """Return the derived visit columns shared by all worklists."""
    return {"unit": rule_unit(), "visit_date": text_date("diagnosed_at")}
