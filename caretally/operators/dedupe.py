"""Deduplication by key. The "first" row is always the one with the lowest value of a unique order column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by


def first_per_key(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column, order: str = "seq"
) -> DataFrame:
    """Return the first row per key, including null keys, plus ``extra_aggs`` computed over all the key's rows.

    This is implemented as an aggregation, so each task shuffles at most one row per key, it supports
    streaming, and unused columns are pruned at the scan.
    """
    first_value_aggs = [
        (F.min(order) if name == order else min_by(name, order)).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*first_value_aggs, *extra_aggs)


def mark_first(df: DataFrame, keys: Sequence[str], order: str = "seq") -> DataFrame:
    """Add an ``is_first`` flag that is true for the first row of each key.

    The flags are joined back on the unique order column, so hot keys do not skew the join.
    """
    first_flags = (
        df.groupBy(*keys)
        .agg(F.min(order).alias(order))
        .select(order, lit(True).alias("is_first"))
    )
    return df.join(first_flags, order, "left").fillna({"is_first": False})
