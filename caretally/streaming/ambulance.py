"""Streaming jobs that monitor ambulance calls to chronic-care patients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, window
from pyspark.sql.types import StructType

from caretally.functions.predicates import all_not_null
from caretally.operators.joins import having_key_in, join_null_safe, without_partner
from caretally.plans.chronic_care.records import (
    PATIENT_KEY,
    with_patient_key,
    is_admitted,
    is_chronic,
    is_working_age,
    parse_call_times,
)
from caretally.run import Run
from caretally.runtime import materialize
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.batches import AppendTable, KeyedTable, by_day
from caretally.streaming.flows import Flow, run_available_now

CALL_KEY = (*PATIENT_KEY, "called_at")
_ALERT_SCHEMA = "org_id long, surname string, age long, enrolled_on date, called_at timestamp_ntz, cards long, record_no string"

LOAD_WINDOW = "24 hours"
LOAD_WINDOW_STEP = "6 hours"
WATERMARK_DELAY = "48 hours"


def stream_ambulance_alerts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Emit one alert, enriched with care card data, per call by a working-age patient about their chronic illness.

    A duplicate call never triggers a second alert, however late it arrives. Calls are deduplicated against
    the stored alerts; unlike built-in streaming deduplication, this removes duplicates before the shuffle.
    """
    run = Run(spark, input_dir, settings, "live_ambulance_alerts")
    eligible_calls = run.stream("ambulance_calls").where(
        all_not_null(["org_id", "surname"]) & is_chronic() & is_working_age()
    )
    cards = with_patient_key(run.table("care_cards"))
    alerts_table = AppendTable(
        run.store, "alerts", StructType.fromDDL(_ALERT_SCHEMA), by_day("called_at")
    )

    def append_new_alerts(batch_id: int, batch_df: DataFrame) -> None:
        calls = materialize(batch_df.distinct())
        new_calls = without_partner(
            calls, alerts_table.read(before=batch_id, beside=calls), CALL_KEY
        )
        cards_per_patient = (
            having_key_in(cards, calls, PATIENT_KEY)
            .groupBy(*PATIENT_KEY)
            .agg(count("*").alias("cards"), F.min("record_no").alias("record_no"))
        )
        alerts_table.append(
            batch_id,
            join_null_safe(new_calls, cards_per_patient, PATIENT_KEY).fillna(
                {"cards": 0}
            ),
        )

    run_available_now(
        run,
        Flow(
            "alerts",
            parse_call_times(eligible_calls).select(*CALL_KEY),
            append_new_alerts,
        ),
    )
    return alerts_table.read().drop("batch")


def stream_ambulance_load_windows(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count calls per organisation in 24-hour windows that slide every six hours.

    Rows loaded more than two days after the call go to a late-data table. Lateness is computed from the row's
    own timestamps rather than a watermark, which would depend on arrival order.
    """
    run = Run(spark, input_dir, settings, "live_ambulance_load")
    calls = parse_call_times(run.stream("ambulance_calls").where(isnotnull("org_id")))
    is_late = col("loaded_at") > col("called_at") + expr(f"INTERVAL {WATERMARK_DELAY}")
    window_counts = (
        calls.where(~is_late)
        .groupBy("org_id", window("called_at", LOAD_WINDOW, LOAD_WINDOW_STEP))
        .agg(
            count("*").alias("calls"),
            count_if(is_chronic()).alias("chronic_calls"),
            count_if(is_admitted()).alias("admissions"),
        )
        .select(
            "org_id",
            col("window.start").alias("window_start"),
            "calls",
            "chronic_calls",
            "admissions",
        )
    )
    windows_table = KeyedTable(
        run.store,
        "windows",
        window_counts.schema,
        ["org_id", "window_start"],
        by_day("window_start"),
    )
    late_calls_table = AppendTable(run.store, "late_calls", calls.schema)
    run_available_now(
        run,
        Flow("windows", window_counts, windows_table.upsert, "update"),
        Flow("late_calls", calls.where(is_late), late_calls_table.append),
    )
    return windows_table.read()
