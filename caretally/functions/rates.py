"""Integer percentages and indicator scores.

Percentages are computed as doubles and rounded half to even, so the order of operations affects the
result: 23 of 40 is 57 when divided first and 58 when scaled first. Each indicator keeps its own order.
A zero or null denominator yields null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, least, lit, rint, try_divide, when

from caretally.functions.arguments import ColumnOrName, as_column
from caretally.vocabulary import NO_DATA

# Official scoring scale for indicator 22: (inclusive lower bound in percent, points) for each band.
POINTS_SCALE = ((0, 0), (40, 1), (60, 3), (71, 5))


def percent(
    part: ColumnOrName = "numerator", whole: ColumnOrName = "denominator"
) -> Column:
    """Compute ``part / whole * 100``, rounded to an integer and not capped at 100."""
    return rint(try_divide(part, whole) * 100).cast("long")


def percent_scaled_first(
    part: ColumnOrName = "numerator", whole: ColumnOrName = "denominator"
) -> Column:
    """Compute ``100 * part / whole``, rounded to an integer."""
    return rint(try_divide(100.0 * as_column(part), whole)).cast("long")


def percent_not_missing(
    part: ColumnOrName = "numerator", whole: ColumnOrName = "denominator"
) -> Column:
    """Compute ``100 * (1 - missing / whole)``, rounded to an integer, where ``missing = whole - part``."""
    missing = as_column(whole) - as_column(part)
    return rint(100 * (1 - try_divide(missing, whole))).cast("long")


def points(pct: ColumnOrName) -> Column:
    """Return the points for the highest band that an integer percentage reaches; null for null input."""
    pct = as_column(pct)
    return greatest(
        *(
            when(pct >= lower_bound, band_points)
            for lower_bound, band_points in POINTS_SCALE
        )
    )


def next_band_start(pct: ColumnOrName) -> Column:
    """Return the lower bound of the next scoring band; null if already in the top band."""
    pct = as_column(pct)
    return least(
        *(when(pct < lower_bound, lower_bound) for lower_bound, _ in POINTS_SCALE)
    )


def format_percent(pct: ColumnOrName) -> Column:
    """Format a percentage for the dashboard, using ``NO_DATA`` for null."""
    return coalesce(as_column(pct).cast("string"), lit(NO_DATA))
