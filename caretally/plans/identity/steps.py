"""Intermediate step for the patient timeline."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from caretally.operators.frames import union_by_name
from caretally.plans.identity.patients import (
    EVENT_COLUMNS,
    EVENT_TABLES,
    patient_events,
)
from caretally.runtime import run_concurrently
from caretally.sources.tables import SCHEMAS, read_table
from caretally.sources.undeclared import alias_undeclared_columns


def stacked_patient_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union the extracts of the four event reports by column name, without deduplicating or sorting.

    Each report is read in one scan with schema merging, so a column present in only some extracts, declared or not,
    is kept and is null elsewhere. ``source`` and ``seq`` record the load order, and no shuffle is needed.
    """
    read_tasks = (
        partial(read_table, spark, input_dir, table, with_undeclared=True)
        for table in EVENT_TABLES
    )
    used_names = dict.fromkeys(EVENT_COLUMNS)

    def build_events(table: str, extracts: DataFrame) -> DataFrame:
        undeclared = struct(
            *alias_undeclared_columns(extracts, table, used_names)
        ).alias("undeclared")
        return patient_events(
            table, extracts.select(*SCHEMAS[table], undeclared), "undeclared.*"
        )

    return union_by_name(
        map(build_events, EVENT_TABLES, run_concurrently(spark, *read_tasks))
    )
