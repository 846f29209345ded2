"""Indicator 53: chronic-care patients who needed an ambulance, which regular care should prevent."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    isnotnull,
    lag,
    lit,
    percentile_approx,
    substring,
)

from caretally.functions.dates import loose_date, seconds_between, text_time
from caretally.functions.predicates import all_not_null, in_period, in_organisation
from caretally.operators.dedupe import first_per_key
from caretally.operators.frames import with_computed
from caretally.operators.joins import (
    join_null_safe,
    match_rows,
    with_surrounding_events,
)
from caretally.plans.chronic_care.records import (
    INPUTS,
    PATIENT_KEY,
    with_patient_key,
    is_admitted,
    is_chronic,
    is_working_age,
    split_exam_dates,
    parse_call_times,
)
from caretally.run import Run
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.outputs import Table
from caretally.sources.tables import read_table, read_tables

AMBULANCE_FOLLOWUP = Table("ambulance_followup")

# ICD-10 ranges covered by the indicator: E00-E99, I00-I99, J00-J99 and K00-K93.
CHRONIC_DIAGNOSIS_PATTERN = r"^(?:[EIJ][0-9][0-9]|K[0-8][0-9]|K9[0-3])"

EPISODE_GAP_SECONDS = 72 * 3_600
FOLLOW_UP_DAYS = 7

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def get_first_chronic_calls(calls: DataFrame, settings: Settings) -> DataFrame:
    """Return the period's first chronic-illness call per surname and age, for working-age patients."""
    eligible_calls = parse_call_times(
        calls.where(in_organisation(settings) & is_chronic() & is_working_age())
    )
    return first_per_key(
        eligible_calls.where(in_period("call_date", settings)), ["surname", "age"]
    )


def join_calls_to_cards(
    calls: DataFrame, cards: DataFrame, settings: Settings
) -> DataFrame:
    """Left join each first chronic-illness call to all of the patient's care cards."""
    join_keys = ["surname", "age", "enrolled_on"]
    first_calls = get_first_chronic_calls(calls, settings).select(
        col("seq").alias("call_seq"), *join_keys
    )
    org_cards = with_patient_key(cards.where(in_organisation(settings))).select(
        col("seq").alias("card_seq"), *join_keys, "patient_short", "opened_on"
    )
    joined = match_rows(first_calls, org_cards, join_keys, ids=("call_seq", "card_seq"))
    return joined.select(
        "call_seq", "card_seq", *join_keys, "patient_short", "opened_on"
    )


def ambulance_followup(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List working-age patients who called an ambulance for their chronic illness, with their care cards."""
    run = Run(spark, input_dir, settings)
    _, cards = run.tables(*INPUTS)
    with run.reporting_unreadable(ambulance_calls="called_at") as (calls,):
        return run.publish(
            AMBULANCE_FOLLOWUP, join_calls_to_cards(calls, cards, settings)
        )


def ambulance_call_episodes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sessionise each patient's calls into episodes using a 72-hour inactivity gap, to identify repeat callers.

    Calls on the same day always belong to one episode, so they are pre-aggregated by day. The window then
    processes one row per day regardless of how often a patient calls.
    """
    calls = read_table(spark, input_dir, "ambulance_calls").where(
        all_not_null(["org_id", "surname", "age"])
    )
    daily_calls = (
        parse_call_times(calls)
        .groupBy(*PATIENT_KEY, "call_date")
        .agg(
            F.min("called_at").alias("started_at"),
            F.max("called_at").alias("ended_at"),
            count_distinct("called_at").alias("calls"),
            bool_or(is_admitted()).alias("admitted"),
        )
    )
    patient_window = Window.partitionBy(*PATIENT_KEY).orderBy("call_date")
    gap_seconds = seconds_between(lag("ended_at").over(patient_window), "started_at")
    return (
        daily_calls.withColumn("after_pause", gap_seconds > EPISODE_GAP_SECONDS)
        .withColumn("episode", count_if("after_pause").over(patient_window))
        .groupBy(*PATIENT_KEY, "episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("calls").alias("calls"),
            bool_or("admitted").alias("admitted"),
        )
        .drop("episode")
    )


def ambulance_use_by_diagnosis_group(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count all cards and cards with a matching ambulance call, per organisation and chronic diagnosis group."""
    calls, cards = read_tables(spark, input_dir, *INPUTS)
    caller_flags = calls.groupBy(*PATIENT_KEY).agg(
        bool_or(is_chronic()).alias("chronic"), bool_or(is_admitted()).alias("admitted")
    )
    chronic_cards = with_patient_key(
        cards.where(
            isnotnull("org_id") & col("diagnosis").rlike(CHRONIC_DIAGNOSIS_PATTERN)
        )
    )
    return (
        join_null_safe(chronic_cards, caller_flags, PATIENT_KEY)
        .groupBy("org_id", substring("diagnosis", 1, 1).alias("diagnosis_group"))
        .agg(
            count("*").alias("cards"),
            count("chronic").alias("with_call"),
            count_if("chronic").alias("with_chronic_call"),
            count_if("admitted").alias("with_admission"),
        )
    )


def exams_around_ambulance_calls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the patient's last exam on or before each call date and whether another followed within a week.

    The as-of lookup runs on distinct call dates per patient, and the result is joined back to the calls.
    """
    calls, cards = read_tables(spark, input_dir, *INPUTS)
    calls = parse_call_times(calls).select(
        "seq", *PATIENT_KEY, col("call_date").alias("day")
    )
    cards = with_patient_key(cards)
    raw_exam_dates = cards.select(
        *PATIENT_KEY, explode(split_exam_dates()).alias("day")
    )
    exam_dates = (
        with_computed(raw_exam_dates, day=loose_date("day"))
        .where(isnotnull("day"))
        .distinct()
    )

    nearest_exams = with_surrounding_events(
        calls.drop("seq").distinct(), exam_dates, PATIENT_KEY, "day"
    )
    nearest_exams = join_null_safe(
        nearest_exams,
        cards.groupBy(*PATIENT_KEY).agg(count("*").alias("cards")),
        PATIENT_KEY,
    )
    return join_null_safe(calls, nearest_exams, [*PATIENT_KEY, "day"]).select(
        "seq",
        col("day").alias("call_date"),
        coalesce("cards", lit(0)).alias("cards"),
        col("before.day").alias("exam_before"),
        col("after.day").alias("exam_after"),
        coalesce(datediff("after.day", "day") <= FOLLOW_UP_DAYS, lit(False)).alias(
            "followed_up"
        ),
    )


def approx_ambulance_response_quantiles(
    spark: SparkSession, input_dir: str
) -> DataFrame:
    """Estimate response time quantiles, in seconds from call to arrival, per organisation and call type.

    Each task emits a bounded-size quantile sketch, which avoids a full sort even for the largest organisation.
    """
    calls = read_table(spark, input_dir, "ambulance_calls").where(isnotnull("org_id"))
    response_times = with_computed(
        calls, seconds=seconds_between(text_time("called_at"), text_time("arrived_at"))
    )
    approx_quantiles = percentile_approx(
        "seconds", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        response_times.where(col("seconds") >= 0)
        .groupBy("org_id", "call_type")
        .agg(
            count("*").alias("calls"),
            *(
                approx_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )
