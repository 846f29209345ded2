"""Streaming jobs that maintain worklists, removing items as they are completed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    col,
    collect_set,
    datediff,
    greatest,
    lit,
    min_by,
    when,
)

from caretally.functions.dates import recency_band, text_date
from caretally.functions.units import rule_unit
from caretally.operators.joins import join_null_safe
from caretally.plans.certificates.records import (
    VISIT_KEY,
    is_issued,
    is_required,
    derive_worklist_columns,
)
from caretally.plans.palliative.records import PATIENT_KEY, normalize_visits
from caretally.run import Run
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.batches import KeyedTable, bucket_partition, by_day
from caretally.streaming.flows import Flow, run_available_now


def stream_open_certificates(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain the list of visits awaiting a certificate across all organisations.

    A certificate number permanently removes its visit, even if it arrives before the row requiring the certificate.
    """
    run = Run(spark, input_dir, settings, "live_open_certificates")
    visits = (
        run.stream("certificates")
        .groupBy(*VISIT_KEY)
        .agg(
            F.min("seq").alias("first_seq"),
            bool_or(is_required()).alias("needed"),
            bool_or(is_issued()).alias("issued"),
            min_by("doctor", "seq").alias("doctor"),
            F.min("loaded_at").alias("first_seen"),
        )
        .where("needed")
    )
    worklist_table = KeyedTable(
        run.store, "visits", visits.schema, VISIT_KEY, by_day(text_date("diagnosed_at"))
    )

    def upsert_worklist(batch_id: int, batch_df: DataFrame) -> None:
        worklist_table.upsert(batch_id, batch_df, delete_where=col("issued"))

    run_available_now(run, Flow("visits", visits, upsert_worklist, "update"))
    pending_visits = worklist_table.read().withColumns(derive_worklist_columns())
    return pending_visits.select(
        "first_seq",
        "org_id",
        "unit",
        "surname",
        "birth_date",
        "visit_date",
        "doctor",
        "first_seen",
    )


def stream_palliative_overdue(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track each patient's latest visit and return registered patients who are due, overdue or never visited.

    Visits dated after the run date are stored separately and counted once a later run reaches their date.
    """
    run = Run(spark, input_dir, settings, "live_palliative_visits")
    run_date = lit(settings.run_date)
    visit_date = col("visit_date")
    latest_visits = (
        normalize_visits(run.stream("visits"))
        .where(visit_date.isNotNull())
        .groupBy(*PATIENT_KEY)
        .agg(
            F.max(when(visit_date <= run_date, visit_date)).alias("last_visit"),
            collect_set(when(visit_date > run_date, visit_date)).alias("later_dates"),
        )
    )
    latest_visits_table = KeyedTable(
        run.store,
        "latest",
        latest_visits.schema,
        PATIENT_KEY,
        bucket_partition(*PATIENT_KEY),
    )
    run_available_now(
        run, Flow("latest", latest_visits, latest_visits_table.upsert, "update")
    )

    latest_deferred_visit = array_max(
        F.filter("later_dates", lambda day: day <= run_date)
    )
    visits_as_of_run = latest_visits_table.read().select(
        *PATIENT_KEY, greatest("last_visit", latest_deferred_visit).alias("last_visit")
    )
    patient_recency = join_null_safe(
        run.table("palliative_register"), visits_as_of_run, PATIENT_KEY
    ).select(
        "seq",
        "org_id",
        rule_unit().alias("unit"),
        "last_visit",
        datediff(run_date, "last_visit").alias("days_since"),
        recency_band("last_visit", settings.run_date, never="never").alias("band"),
    )
    return patient_recency.where(col("band") != "none")
