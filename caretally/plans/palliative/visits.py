"""Indicator 187: every palliative patient must have a visit at least once a month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    equal_null,
    isnotnull,
    lead,
    lit,
    min_by,
)

from caretally.functions.dates import OVERDUE_DAYS, recency_band, text_date
from caretally.functions.predicates import in_organisation
from caretally.functions.rates import percent
from caretally.functions.units import rule_unit
from caretally.operators.aggregates import ratio_aggs, roll_up_units
from caretally.operators.dedupe import first_per_key
from caretally.operators.joins import join_null_safe
from caretally.plans.palliative.records import INPUTS, PATIENT_KEY, normalize_visits
from caretally.run import Run
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.outputs import Worklist
from caretally.sources.tables import read_tables

VISIT_RECENCY = Worklist("visit_recency", order_by=("last_visit", "seq"), numbered=True)


def with_first_listed_visit(register: DataFrame, visits: DataFrame) -> DataFrame:
    """Add ``record_no`` and ``last_visit`` from each patient's first listed visit.

    The log is exported newest first, so the indicator treats the first row as the latest visit, even when a
    late entry further down has a more recent date.
    """
    listed_visits = first_per_key(
        normalize_visits(visits), PATIENT_KEY
    ).withColumnRenamed("visit_date", "last_visit")
    return join_null_safe(
        register,
        listed_visits.select(*PATIENT_KEY, "record_no", "last_visit"),
        PATIENT_KEY,
    )


def classify_patients_by_recency(
    register: DataFrame, visits: DataFrame, settings: Settings
) -> DataFrame:
    """Return the organisation's register rows with their unit, first listed visit and recency ``band``."""
    return with_first_listed_visit(
        register.where(in_organisation(settings)), visits
    ).select(
        "seq",
        rule_unit().alias("unit"),
        "facility",
        "record_no",
        *PATIENT_KEY,
        "age",
        "last_visit",
        recency_band("last_visit", settings.run_date).alias("band"),
    )


def visit_recency(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each unit's palliative patient worklist, oldest last visit first, flagging due and overdue visits."""
    run = Run(spark, input_dir, settings)
    register, _ = run.tables(*INPUTS)
    with run.reporting_unreadable(visits="visit_date") as (visits,):
        return run.publish(
            VISIT_RECENCY, classify_patients_by_recency(register, visits, settings)
        )


def compute_coverage_by_organisation(
    register: DataFrame, visits: DataFrame, run_date: date
) -> DataFrame:
    """Compute the percentage of patients visited in the last month per organisation and unit, with subtotals."""
    days_ago = datediff(lit(run_date), "visit_date")
    recent_visits = normalize_visits(visits).where(
        days_ago.between(0, OVERDUE_DAYS - 1)
    )
    covered = (
        recent_visits.select(*PATIENT_KEY).distinct().withColumn("covered", lit(True))
    )
    patients = first_per_key(
        register.where(isnotnull("org_id")), ["org_id", *PATIENT_KEY]
    )
    by_facility = (
        join_null_safe(patients, covered, PATIENT_KEY)
        .groupBy("org_id", "facility")
        .agg(*ratio_aggs("covered"))
    )
    by_unit = roll_up_units(
        by_facility.withColumn("unit", rule_unit()), within=["org_id"]
    )
    return by_unit.withColumn("pct", percent())


def palliative_coverage(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the percentage of palliative patients visited in the last month, per organisation and unit."""
    return compute_coverage_by_organisation(
        *read_tables(spark, input_dir, *INPUTS), settings.run_date
    )


def palliative_visit_gaps(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find gaps of a month or more without a visit. Ongoing gaps have a null ``gap_end``."""
    register, visits = read_tables(spark, input_dir, *INPUTS)
    gaps = (
        normalize_visits(visits)
        .where(col("visit_date") <= settings.run_date)
        .select(*PATIENT_KEY, col("visit_date").alias("gap_start"))
        .distinct()
        .withColumn(
            "gap_end",
            lead("gap_start").over(
                Window.partitionBy(*PATIENT_KEY).orderBy("gap_start")
            ),
        )
        .withColumn(
            "gap_days",
            datediff(coalesce("gap_end", lit(settings.run_date)), "gap_start"),
        )
        .where(col("gap_days") >= OVERDUE_DAYS)
    )
    return join_null_safe(
        gaps, first_per_key(register, PATIENT_KEY), PATIENT_KEY, "inner"
    ).select(
        col("seq").alias("register_seq"),
        rule_unit().alias("unit"),
        "gap_start",
        "gap_end",
        "gap_days",
    )


def last_visit_disagreements(spark: SparkSession, input_dir: str) -> DataFrame:
    """List patients whose register-reported, first listed and latest logged visit dates do not all match.

    These rows may be false positives or false negatives in the recency worklist.
    """
    register, visits = read_tables(spark, input_dir, *INPUTS)
    logged_dates = (
        normalize_visits(visits)
        .groupBy(*PATIENT_KEY)
        .agg(
            min_by("visit_date", "seq").alias("listed_date"),
            F.max("visit_date").alias("latest_date"),
        )
    )
    joined = join_null_safe(
        register.withColumn("reported_date", text_date("reported_visit_at")),
        logged_dates,
        PATIENT_KEY,
    )
    dates_match = equal_null("reported_date", "listed_date") & equal_null(
        "listed_date", "latest_date"
    )
    return joined.where(~dates_match).select(
        "seq",
        "org_id",
        rule_unit().alias("unit"),
        "reported_date",
        "listed_date",
        "latest_date",
    )
