"""Worklist row counts by unit and by doctor. The worklists themselves are not sorted or written."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, isnotnull

from caretally.operators.aggregates import pivot_counts_by_source, row_total
from caretally.operators.ordering import top_per_group
from caretally.plans.certificates.worklists import filter_missing_for_organisation
from caretally.plans.palliative.visits import classify_patients_by_recency
from caretally.plans.prescriptions.exceptions import (
    find_no_show_prescriptions,
    find_unbooked_from_log,
)
from caretally.plans.prescriptions.records import INPUTS, paired_days
from caretally.plans.teleconsults.closures import (
    not_teleclosed,
    get_reconciliation_inputs,
)
from caretally.settings import DEFAULTS, Settings
from caretally.sources.tables import read_tables


def _build_doctor_worklists(
    spark: SparkSession, input_dir: str, settings: Settings
) -> dict[str, DataFrame]:
    prescriptions, bookings, checkups, teleclosures, certificates = read_tables(
        spark,
        input_dir,
        "prescriptions",
        "bookings",
        "checkups",
        "teleclosures",
        "certificates",
    )
    days = paired_days(prescriptions, bookings, settings.run_date)
    return {
        "no_shows": find_no_show_prescriptions(prescriptions, days, settings.run_date),
        "not_teleclosed": not_teleclosed(
            *get_reconciliation_inputs(checkups, teleclosures, settings)
        ),
        "no_certificate": filter_missing_for_organisation(certificates, settings),
    }


def unit_worklist_summary(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per unit with the number of open items on each of the five worklists."""
    worklists = {
        "unbooked": find_unbooked_from_log(
            *read_tables(spark, input_dir, *INPUTS), settings.run_date
        )
    }
    worklists |= _build_doctor_worklists(spark, input_dir, settings)
    patients = classify_patients_by_recency(
        *read_tables(spark, input_dir, "palliative_register", "visits"), settings
    )
    worklists["overdue"] = patients.where(col("band") == "red")
    return pivot_counts_by_source(worklists, ["unit"]).withColumn(
        "total", row_total(list(worklists))
    )


def doctor_exception_ranking(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` doctors per unit by open exception count, so unit heads can prioritise follow-up.

    Unbooked prescriptions from the run date are excluded because they can still be corrected.
    """
    worklists = _build_doctor_worklists(spark, input_dir, settings)
    counts = pivot_counts_by_source(worklists, ["unit", "doctor"]).where(
        isnotnull("doctor")
    )
    totals = counts.withColumn("total", row_total(list(worklists)))
    top_doctors = top_per_group(totals, ["unit"], [desc("total"), asc("doctor")], top_n)
    return top_doctors.select("unit", "doctor", "position", *worklists, "total")
