"""Helpers for creating, unioning and extending DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from literal rows. Using Arrow embeds it in the query plan with an exact size estimate."""
    parsed_schema = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(parsed_schema.names)
    }
    return spark.createDataFrame(pa.table(columns), parsed_schema)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser can prune from any plan."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated once per row.

    Catalyst inlines a projected expression into every filter that references it, so a parsed date that is
    range-checked and joined on would be parsed four times. A generator blocks predicate pushdown on its output,
    while filters on the other columns are still pushed down to the scan.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *passthrough_cols, inline(array(struct(*columns)))
    )


def get_temporal_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the names in ``columns`` whose type is ``date`` or ``timestamp_ntz``."""
    return [
        name
        for name, dtype in df.dtypes
        if name in columns and dtype in ("date", "timestamp_ntz")
    ]


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small but compute-heavy input across all cores, unless it already has enough partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
