"""Aggregation helpers for indicator tables: totals, plan targets, matrices and dashboards."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    grouping,
    lit,
    min_by,
    struct,
    when,
)

from caretally.functions.arguments import ColumnOrName
from caretally.operators.frames import literal_table, union_by_name
from caretally.vocabulary import TOTAL


def ratio_aggs(condition: ColumnOrName) -> list[Column]:
    """Return aggregates that count matching rows as ``numerator`` and all rows as ``denominator``."""
    return [count_if(condition).alias("numerator"), count("*").alias("denominator")]


def sum_aggs(*columns: str) -> list[Column]:
    """Return aggregates that sum each column and keep its name."""
    return [F.sum(name).alias(name) for name in columns]


def argmax(value_col: str, score_col: str) -> Column:
    """Return an aggregate for the value with the highest score. Ties go to the first value in code point order."""
    return min_by(value_col, struct(-col(score_col), value_col))


def row_total(columns: Sequence[str]) -> Column:
    """Sum the columns row-wise, treating nulls as 0."""
    return reduce(operator.add, (coalesce(name, lit(0)) for name in columns))


def trailing_sum(value_col: str, window: WindowSpec, rows: int) -> Column:
    """Return the rolling sum of the last ``rows`` rows, including the current one; null until the frame is full."""
    frame = window.rowsBetween(1 - rows, 0)
    return when(count("*").over(frame) == rows, F.sum(value_col).over(frame))


def roll_up_units(counts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Sum ``numerator`` and ``denominator`` per unit and add totals across units, flagged ``is_total``.

    Rates must be computed from these sums, never averaged. There is one total row per ``within`` group;
    without ``within``, the total row is returned even for empty input.
    """
    if not within:
        zero_row = literal_table(
            counts.sparkSession, [(0, 0)], "numerator long, denominator long"
        )
        counts = union_by_name([counts, zero_row])
    rollup_df = counts.groupingSets(
        [[*within, "unit"], list(within)], *within, "unit"
    ).agg(
        (grouping("unit") == 1).alias("is_total"), *sum_aggs("numerator", "denominator")
    )
    label = when(col("is_total"), TOTAL).otherwise(col("unit"))
    return rollup_df.withColumn("unit", label).dropna(subset=["unit"])


def build_plan_table(spark: SparkSession, plans: Mapping[str, int]) -> DataFrame:
    """Build a DataFrame of targets with ``unit`` and ``plan`` columns."""
    return literal_table(spark, plans.items(), "unit string, plan long")


def with_plan(
    unit_metrics: DataFrame, plans: Mapping[str, int], how: str = "full"
) -> DataFrame:
    """Join the ``plan`` targets on unit name. The default full join keeps units with no activity or no target."""
    return unit_metrics.join(
        build_plan_table(unit_metrics.sparkSession, plans), "unit", how
    )


def pivot_counts_by_source(
    sources: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return one row per key with a row count column for each source, or 0 where the source lacks the key.

    A single aggregation replaces a chain of outer joins, and null keys are grouped like any other value.
    """
    tagged = union_by_name(
        df.select(*keys, lit(name).alias("_frame")) for name, df in sources.items()
    )
    return tagged.groupBy(*keys).agg(
        *(count_if(col("_frame") == name).alias(name) for name in sources)
    )


def pivot_values_by_source(
    sources: Mapping[str, DataFrame], keys: Sequence[str], value_col: str = "pct"
) -> DataFrame:
    """Pivot ``value_col`` into one row per key and one column per source, null where the source lacks the key."""
    combined = union_by_name(
        df.select(*keys, col(value_col).alias(name)) for name, df in sources.items()
    )
    return combined.groupBy(*keys).agg(*(F.max(name).alias(name) for name in sources))
