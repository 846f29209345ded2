"""Intermediate results for tracing indicator 55 back to its source visit rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from caretally.functions.rates import percent_not_missing
from caretally.functions.units import rule_unit
from caretally.operators.aggregates import ratio_aggs, sum_aggs
from caretally.operators.ordering import with_sequence
from caretally.plans.certificates.completeness import filter_eligible_visits
from caretally.plans.certificates.records import is_issued, is_required
from caretally.plans.certificates.worklists import WORKLIST_SORT_COLUMNS
from caretally.run import Run
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.outputs import Worklist
from caretally.sources.tables import read_table

UNIT_VISITS = Worklist("certificate_visits_by_unit", WORKLIST_SORT_COLUMNS)


def certificate_visits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the visit columns used by the indicator, in display order."""
    visits = read_table(spark, input_dir, "certificates")
    return visits.select(
        "seq",
        "org_id",
        "facility",
        "doctor",
        "surname",
        "birth_date",
        "required",
        "certificate_no",
    )


def flagged_visits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the visit rows with their unit and a ``missing`` flag for required certificates not issued."""
    derived_cols = {"unit": rule_unit(), "missing": is_required() & ~is_issued()}
    return certificate_visits(spark, input_dir).withColumns(derived_cols)


def visits_without_number(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the visit rows with no certificate number, whether or not one is required."""
    return (
        certificate_visits(spark, input_dir).where(~is_issued()).drop("certificate_no")
    )


def units_with_missing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distinct organisations and units that have missing certificates and need a worklist."""
    return (
        flagged_visits(spark, input_dir)
        .where("missing")
        .select("org_id", "unit")
        .distinct()
    )


def visits_in_worklist_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Number all visit rows within each unit, ordered by facility and doctor."""
    return with_sequence(
        flagged_visits(spark, input_dir), ["unit"], WORKLIST_SORT_COLUMNS
    )


def export_visits_by_unit(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write all visit rows, partitioned by unit and sorted, so that each unit can verify its metric."""
    return Run(spark, input_dir, settings).publish(
        UNIT_VISITS, flagged_visits(spark, input_dir)
    )


def people_and_visits_by_unit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate eligible visits by person, then by unit, to count distinct people alongside the visit totals."""
    return (
        filter_eligible_visits(read_table(spark, input_dir, "certificates"))
        .groupBy("org_id", rule_unit().alias("unit"), "surname", "birth_date")
        .agg(count("*").alias("required"), count_if(~is_issued()).alias("missing"))
        .groupBy("org_id", "unit")
        .agg(count("*").alias("people"), *sum_aggs("required", "missing"))
    )


def doctor_completeness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the percentage of required certificates issued per doctor."""
    by_doctor = filter_eligible_visits(
        read_table(spark, input_dir, "certificates")
    ).groupBy("org_id", "doctor")
    return by_doctor.agg(*ratio_aggs(is_issued())).withColumn(
        "pct", percent_not_missing()
    )
