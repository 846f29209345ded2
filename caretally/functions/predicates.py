"""Filter predicates shared by several indicators."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull

from caretally.functions.arguments import ColumnOrName, as_column
from caretally.settings import Settings


def in_organisation(settings: Settings) -> Column:
    """Check whether a row belongs to the organisation being measured."""
    return col("org_id") == settings.org_id


def in_period(day: ColumnOrName, settings: Settings) -> Column:
    """Check whether a date is within the reporting period, inclusive."""
    return as_column(day).between(settings.period_start, settings.run_date)


def null_safe_not_in(value: ColumnOrName, *excluded: object) -> Column:
    """Check whether a value is not in ``excluded``. Unlike SQL's ``NOT IN``, this is true for a null value."""
    value = as_column(value)
    return value.isNull() | ~value.isin(*excluded)


def all_not_null(columns: Iterable[ColumnOrName]) -> Column:
    """Check whether all the columns are non-null."""
    return reduce(operator.and_, map(isnotnull, columns))


def in_cohort(
    category: ColumnOrName, value: ColumnOrName, ranges: Mapping[str, tuple[int, int]]
) -> Column:
    """Check whether a value is within the inclusive range for its category."""
    category, value = as_column(category), as_column(value)
    return reduce(
        operator.or_,
        ((category == name) & value.between(*ranges[name]) for name in ranges),
    )
