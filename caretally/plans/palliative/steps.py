"""Intermediate results of indicator 187, for tracing why a patient is or is not flagged."""

from pyspark.sql import DataFrame, SparkSession

from caretally.functions.dates import recency_band, text_date
from caretally.operators.ordering import with_sequence
from caretally.plans.palliative.records import INPUTS, REGISTER_COLUMN_MAPPING
from caretally.plans.palliative.visits import with_first_listed_visit
from caretally.settings import DEFAULTS, Settings
from caretally.sources.tables import read_table, read_tables


def visits_under_register_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the visit log and rename its name columns to match the register schema."""
    return read_table(spark, input_dir, "visits").withColumnsRenamed(
        REGISTER_COLUMN_MAPPING
    )


def register_with_listed_visit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join the register rows of all organisations to their first listed visit on name and birth year."""
    return with_first_listed_visit(*read_tables(spark, input_dir, *INPUTS))


def reported_visit_bands(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each patient's recency band from the last visit reported in the register, which is often stale."""
    register = read_table(spark, input_dir, "palliative_register")
    reported_visits = register.select(
        "seq", "org_id", text_date("reported_visit_at").alias("reported_date")
    )
    return reported_visits.withColumn(
        "band", recency_band("reported_date", settings.run_date)
    )


def reported_visits_oldest_first(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Number the patients in each organisation by reported visit date, ascending with nulls last."""
    return with_sequence(
        reported_visit_bands(spark, input_dir, settings),
        ["org_id"],
        ["reported_date", "seq"],
    )
