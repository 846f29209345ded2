"""Booking status history, maintained as a slowly changing dimension (SCD Type 2)."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StructType

from caretally.functions.predicates import all_not_null
from caretally.operators.joins import having_key_in, without_partner
from caretally.operators.ordering import filter_value_changes
from caretally.operators.sieve import Sieve
from caretally.plans.bookings.records import is_subtotal
from caretally.run import Run
from caretally.runtime import alongside, materialize
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.batches import AppendTable, KeyedTable, by_day
from caretally.sources.loads import LoadLedger

BOOKING = ("room", "patient", "slot_ts")
_HISTORY_SCHEMA = (
    "room string, patient string, slot_ts timestamp_ntz, version int, status string,"
    "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
)


def get_status_reports(bookings: DataFrame) -> DataFrame:
    """Return the status reports that have a complete booking key, excluding subtotal rows."""
    return bookings.where(all_not_null(BOOKING) & ~is_subtotal()).select(
        *BOOKING, "status", "loaded_at", "seq"
    )


def build_status_versions(reports: DataFrame) -> DataFrame:
    """Build one version per status change, valid until the next change. Consecutive duplicates add no version."""
    return filter_value_changes(
        reports, BOOKING, ["loaded_at", "seq"], "status"
    ).select(
        *BOOKING,
        col("position").cast("int").alias("version"),
        "status",
        col("loaded_at").alias("valid_from"),
        col("following.loaded_at").alias("valid_to"),
        isnull("following").alias("is_current"),
    )


def _with_load_date(reports: DataFrame) -> DataFrame:
    """Add ``loaded_on`` for Parquet data skipping, which Spark supports for dates but not ``timestamp_ntz``."""
    return reports.withColumn("loaded_on", col("loaded_at").cast("date"))


def _get_relevant_stored_reports(
    versions: DataFrame, reports: DataFrame, new_reports: DataFrame
) -> DataFrame:
    """Return the rows from the stored ``versions`` and ``reports`` that are needed to merge ``new_reports``.

    History before the earliest load date in ``new_reports`` cannot change, so up to that date each version's start
    represents all its reports. Stored reports are read from that date onwards, and from files without ``loaded_on``.
    """
    (min_load_date,) = new_reports.agg(
        F.min("loaded_at").cast("date").cast("string")
    ).first()
    cutoff = lit(min_load_date).cast("date")

    def is_before_cutoff(timestamp_col: str) -> Column:
        return (col(timestamp_col).cast("date") < cutoff).eqNullSafe(True)

    version_starts = versions.where(is_before_cutoff("valid_from")).select(
        *BOOKING,
        "status",
        col("valid_from").alias("loaded_at"),
        col("version").cast("long").alias("seq"),
    )
    recent = reports.where((col("loaded_on") >= cutoff) | isnull("loaded_on")).where(
        ~is_before_cutoff("loaded_at")
    )
    return version_starts.unionByName(recent.select(*version_starts.columns))


def booking_status_history(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    cutoffs: Sequence[date] | None = None,
) -> DataFrame:
    """Incrementally merge pending loads into the booking status history for point-in-time queries.

    ``cutoffs`` split the input into loads: by default the backlog, the period to date and the run date's load.
    Each load reads only the day partitions of its bookings and continues from their stored versions. All reports
    are also retained, so late-arriving rows are inserted at the correct point in the history.
    """
    run = Run(spark, input_dir, settings, "booking_statuses")
    report_schema = _with_load_date(get_status_reports(run.table("bookings"))).schema
    report_table = AppendTable(run.store, "reports", report_schema, by_day("slot_ts"))
    history_schema = StructType.fromDDL(_HISTORY_SCHEMA)
    history = KeyedTable(
        run.store, "versions", history_schema, [*BOOKING, "version"], by_day("slot_ts")
    )
    cutoffs = (settings.period_start, settings.run_date) if cutoffs is None else cutoffs

    for batch_id, load in LoadLedger(run.store, "loads", input_dir, "bookings").pending(
        history.last_batch(), cutoffs
    ):
        reports = materialize(get_status_reports(load))
        with alongside(
            spark, partial(report_table.append, batch_id, _with_load_date(reports))
        ):
            if batch_id:
                bloom_filter, versions = Sieve(reports, BOOKING), history.read(
                    beside=reports
                )
                candidates, unaffected = materialize(
                    bloom_filter.passing(versions)
                ), bloom_filter.held_back(versions)
                stored_reports = bloom_filter.passing(
                    report_table.read(before=batch_id, beside=candidates)
                )
                prior_reports = materialize(
                    having_key_in(
                        _get_relevant_stored_reports(
                            candidates, stored_reports, reports
                        ),
                        reports,
                        BOOKING,
                    )
                )
                false_positives = without_partner(candidates, prior_reports, BOOKING)
                updates = build_status_versions(
                    reports.unionByName(prior_reports)
                ).unionByName(false_positives)
            else:
                updates, unaffected = build_status_versions(reports), None
        history.upsert(batch_id, updates, unaffected=unaffected)
    return history.read()
