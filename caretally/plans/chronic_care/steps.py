"""Intermediate steps of indicator 53, for tracing why a call is included or excluded."""

from pyspark.sql import DataFrame, SparkSession

from caretally.operators.dedupe import first_per_key
from caretally.plans.chronic_care.records import is_working_age
from caretally.sources.tables import read_table


def working_age_calls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return calls from patients within the working-age range for their sex."""
    return read_table(spark, input_dir, "ambulance_calls").where(is_working_age())


def first_calls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first logged call per surname and age, treating null key values as equal."""
    calls = read_table(spark, input_dir, "ambulance_calls")
    return first_per_key(calls, ["surname", "age"]).select(*calls.columns)
