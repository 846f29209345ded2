"""Check-up tables that are updated incrementally with each load instead of being rebuilt."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, max_by, struct, when

from caretally.functions.dates import text_time, timestamp_ntz_literal
from caretally.functions.predicates import all_not_null, null_safe_not_in
from caretally.operators.aggregates import sum_aggs
from caretally.operators.frames import union_by_name, with_computed
from caretally.operators.joins import having_key_in
from caretally.plans.checkups.records import get_completed_checkups
from caretally.run import Run
from caretally.runtime import materialize
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.batches import AppendTable, JournalledTable, KeyedTable, by_day
from caretally.sources.loads import LoadLedger
from caretally.vocabulary import ANNULLED

CARD_KEY = ("org_id", "record_no", "created_at")
CARD_VALUE_COLUMNS = (
    "seq",
    "facility",
    "patient",
    "status",
    "status_at",
    "closed_at",
    "close_reason",
    "exam_type",
)
VERSION_ORDER = ("status_at", "seq")

_DAILY_COUNT_KEY = ("closed_date", "org_id", "unit")


def get_card_versions(checkups: DataFrame) -> DataFrame:
    """Return rows that have a complete card key, with their timestamps parsed."""
    valid_rows = with_computed(checkups, created_at=text_time("created_at")).where(
        all_not_null(CARD_KEY)
    )
    parsed_rows = valid_rows.withColumns(
        {name: text_time(name) for name in ("status_at", "closed_at")}
    )
    return parsed_rows.select(*CARD_KEY, *CARD_VALUE_COLUMNS)


def get_rows_missing_card_key(checkups: DataFrame) -> DataFrame:
    """Return rows with an incomplete card key, unchanged."""
    return checkups.where(
        ~all_not_null(["org_id", "record_no", text_time("created_at")])
    )


def current_versions(*versions: DataFrame) -> DataFrame:
    """Return each card's latest version by ``status_at`` (nulls are oldest), breaking ties by highest ``seq``."""
    latest = max_by(struct(*CARD_VALUE_COLUMNS), struct(*VERSION_ORDER))
    return (
        union_by_name(versions)
        .groupBy(*CARD_KEY)
        .agg(latest.alias("latest"))
        .select(*CARD_KEY, "latest.*")
    )


def checkup_card_upsert(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    cutoffs: Sequence[date] | None = None,
) -> DataFrame:
    """Upsert pending loads into the table of current check-up cards and return the cards that are not annulled.

    ``cutoffs`` split the input into batches: by default the backlog, the period to date and the run date's load.
    Each batch rewrites the creation-date partitions of its cards. Versions are ordered by event time, not arrival
    time, so a late-arriving older version is ignored. For the same reason, annulled cards are kept as tombstones.
    """
    run = Run(spark, input_dir, settings)
    checkups = run.table("checkups")
    cards_table = KeyedTable(
        run.store,
        "checkup_cards",
        get_card_versions(checkups).schema,
        CARD_KEY,
        by_day("created_at"),
    )
    quarantine_table = AppendTable(
        run.store, "quarantine/checkups_without_card", checkups.schema
    )
    cutoffs = (settings.period_start, settings.run_date) if cutoffs is None else cutoffs

    ledger = LoadLedger(run.store, "checkup_cards_loads", input_dir, "checkups")
    for batch_id, batch_df in ledger.pending(cards_table.last_batch(), cutoffs):
        quarantine_table.append(batch_id, get_rows_missing_card_key(batch_df))
        cards_table.merge(batch_id, get_card_versions(batch_df), current_versions)
    return cards_table.read().where(null_safe_not_in("status", ANNULLED))


def compute_daily_counts(batch_df: DataFrame, run_date: date) -> DataFrame:
    """Count a batch's ``completed`` check-ups per closing date, organisation and unit.

    ``added`` counts those loaded on or after the run date.
    """
    added = count_if(col("loaded_at") >= timestamp_ntz_literal(run_date)).alias("added")
    return (
        get_completed_checkups(batch_df)
        .groupBy(*_DAILY_COUNT_KEY)
        .agg(count("*").alias("completed"), added)
    )


def get_counts_as_of(stored_counts: DataFrame, run_date: date) -> DataFrame:
    """Return the stored counts, resetting ``added`` to zero for rows written for a different run date."""
    added = when(col("run_date") == run_date, col("added")).otherwise(0)
    return stored_counts.select(*_DAILY_COUNT_KEY, "completed", added.alias("added"))


def merge_incremental_counts(counts: DataFrame, increment: DataFrame) -> DataFrame:
    """Add an increment to the existing counts and return all rows for the affected dates."""
    affected_counts = having_key_in(
        counts, increment.select("closed_date").distinct(), ["closed_date"]
    )
    return (
        union_by_name([affected_counts, increment])
        .groupBy(*_DAILY_COUNT_KEY)
        .agg(*sum_aggs("completed", "added"))
    )


def checkup_daily_counts_refresh(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the latest load to the stored daily check-up counts, overwriting only the affected date partitions.

    The first run stores everything loaded before the run date as the baseline. ``added`` counts rows loaded on or
    after the run date, across any number of batches. An interrupted refresh is recovered by the next run, and no
    row is double-counted.
    """
    run = Run(spark, input_dir, settings)
    counts_table = JournalledTable(run.store, "checkup_daily_counts", "closed_date")
    ledger = LoadLedger(run.store, "checkup_daily_counts_loads", input_dir, "checkups")

    run_date = settings.run_date
    last_batch_id = counts_table.recover()
    for batch_id, batch_df in ledger.pending(
        last_batch_id, [run_date] if last_batch_id is None else []
    ):
        updated_counts = compute_daily_counts(batch_df, run_date)
        if batch_id:
            updated_counts = merge_incremental_counts(
                get_counts_as_of(counts_table.read(), run_date),
                materialize(updated_counts),
            )
        counts_table.replace(
            batch_id, updated_counts.withColumn("run_date", lit(run_date))
        )
    return get_counts_as_of(counts_table.read(), run_date)
