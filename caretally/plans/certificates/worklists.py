"""Worklists of visits with a missing sickness certificate."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.types import StructType

from caretally.functions.dates import text_date, timestamp_ntz_literal
from caretally.functions.predicates import in_organisation
from caretally.operators.frames import union_by_name
from caretally.plans.certificates.records import (
    VISIT_KEY,
    is_issued,
    is_required,
    derive_worklist_columns,
)
from caretally.run import Run
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.batches import KeyedTable, by_day
from caretally.sinks.outputs import Table, Worklist
from caretally.sources.loads import LoadLedger

WORKLIST_SORT_COLUMNS = ("facility", "doctor", "seq")

MISSING_CERTIFICATES = Worklist(
    "missing_certificates", WORKLIST_SORT_COLUMNS, numbered=True
)
PUBLISHED_WORKLISTS = Worklist(
    "certificate_worklists",
    WORKLIST_SORT_COLUMNS,
    split_by=("org_id", "unit"),
    numbered=True,
    file_format="csv",
)
WORKLIST_CHANGES = Table("certificate_worklist_changes")

_MILESTONES_SCHEMA = (
    StructType()
    .add("first_seq", "long")
    .add("needed_at", "timestamp_ntz")
    .add("issued_at", "timestamp_ntz")
)


def filter_missing_certificates(certificates: DataFrame) -> DataFrame:
    """Return rows that require a certificate but have no certificate number, adding ``unit`` and ``visit_date``."""
    return certificates.where(is_required() & ~is_issued()).withColumns(
        derive_worklist_columns()
    )


def filter_missing_for_organisation(
    certificates: DataFrame, settings: Settings
) -> DataFrame:
    """Return the worklist columns for the configured organisation's missing certificates."""
    missing = filter_missing_certificates(certificates.where(in_organisation(settings)))
    return missing.select(
        "seq", "unit", "facility", "surname", "birth_date", "visit_date", "doctor"
    )


def missing_certificates(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each unit's worklist of visits with a missing certificate, sorted by facility and doctor."""
    run = Run(spark, input_dir, settings)
    with run.reporting_unreadable(certificates="diagnosed_at") as (certificates,):
        return run.publish(
            MISSING_CERTIFICATES,
            filter_missing_for_organisation(certificates, settings),
        )


def publish_certificate_worklists(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write all missing certificates as sorted CSV files, partitioned by organisation and unit.

    Returns the rows read back from the files. A rerun overwrites the whole output, so a unit with no
    remaining missing certificates has no partition.
    """
    run = Run(spark, input_dir, settings)
    missing = filter_missing_certificates(
        run.table("certificates").where(isnotnull("org_id"))
    )
    columns = [
        "seq",
        "org_id",
        "unit",
        "surname",
        "birth_date",
        "visit_date",
        "doctor",
        "facility",
    ]
    return run.publish(PUBLISHED_WORKLISTS, missing.select(*columns))


def visit_milestones(known: DataFrame, certificates: DataFrame) -> DataFrame:
    """Return each visit's lowest ``seq`` and the earliest load times showing a certificate as required and as issued.

    ``known`` holds previously computed milestones for the same visits. Milestones are minima, so merging is
    order-independent. They also determine whether a visit was open at any point in time.
    """
    new_milestones = certificates.select(
        *VISIT_KEY,
        col("seq").alias("first_seq"),
        when(is_required(), col("loaded_at")).alias("needed_at"),
        when(is_issued(), col("loaded_at")).alias("issued_at"),
    )
    return (
        union_by_name([new_milestones, known])
        .groupBy(*VISIT_KEY)
        .agg(*(F.min(name).alias(name) for name in _MILESTONES_SCHEMA.names))
    )


def was_open_before(cutoff: date) -> Column:
    """Return whether a visit required a certificate and had none, based on rows loaded before ``cutoff``."""
    was_required, was_issued = (
        (col(name) < timestamp_ntz_literal(cutoff)).eqNullSafe(True)
        for name in ("needed_at", "issued_at")
    )
    return was_required & ~was_issued


def certificate_worklist_changes(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the visits open at the end of the run date with those open a week earlier.

    Each visit is classified as ``new``, ``still_open`` or ``resolved``. The state table retains resolved visits so
    that a redelivered row cannot reopen them. Each run merges only the rows loaded since the previous run.
    """
    run = Run(spark, input_dir, settings)
    cutoff = settings.run_date + timedelta(days=1)
    previous_cutoff = cutoff - timedelta(weeks=1)
    schema = StructType(
        [*run.table("certificates").select(*VISIT_KEY).schema, *_MILESTONES_SCHEMA]
    )
    visits_table = KeyedTable(
        run.store,
        "certificate_visits",
        schema,
        VISIT_KEY,
        by_day(text_date("diagnosed_at")),
    )
    ledger = LoadLedger(
        run.store, "certificate_visits_loads", input_dir, "certificates"
    )
    for batch_id, batch_df in ledger.pending(
        visits_table.last_batch(), [previous_cutoff]
    ):
        visits_table.merge(batch_id, batch_df, visit_milestones)

    was_open = was_open_before(previous_cutoff)
    is_open = was_open_before(cutoff)
    state = when(~was_open, "new").when(is_open, "still_open").otherwise("resolved")
    changes = (
        visits_table.read()
        .where(was_open | is_open)
        .withColumns(derive_worklist_columns())
        .select(
            "first_seq",
            "org_id",
            "unit",
            "surname",
            "birth_date",
            "visit_date",
            state.alias("state"),
        )
    )
    return run.publish(WORKLIST_CHANGES, changes)
