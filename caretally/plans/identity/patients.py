"""Name-based patient matching and its failure modes: name variants and name collisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    when,
)

from caretally.functions.dates import iso_date, loose_date, text_date
from caretally.functions.names import (
    booking_name,
    full_name,
    normalize_insurance_number,
    name_key,
)
from caretally.functions.predicates import all_not_null
from caretally.operators.components import with_component
from caretally.operators.edit_distance import find_fuzzy_pairs
from caretally.operators.frames import union_by_name, with_computed
from caretally.operators.joins import join_null_safe
from caretally.operators.ordering import with_sequence
from caretally.plans.bookings.records import is_subtotal
from caretally.plans.prescriptions.records import INPUTS, paired_days
from caretally.run import Run
from caretally.runtime import materialize
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.outputs import Table
from caretally.sources.tables import read_table, read_tables

IDENTITY_CLUSTERS = Table("patient_identity_clusters")

EVENT_TABLES = ("bookings", "prescriptions", "teleclosures", "visits")
EVENT_COLUMNS = (
    "source",
    "seq",
    "patient",
    "event_date",
    "status",
    "drug",
    "record_no",
)


def patient_events(table: str, rows: DataFrame, *carried: str) -> DataFrame:
    """Return an event table's rows that have a patient name and a date, including its detail column, if any."""
    patient_name, event_date, detail_columns = _get_event_columns(table)
    rows = rows.where(~is_subtotal()) if table == "bookings" else rows
    events = with_computed(rows, patient=patient_name, event_date=event_date).where(
        all_not_null(["patient", "event_date"])
    )
    return events.select(
        lit(table).alias("source"),
        "seq",
        "patient",
        "event_date",
        *detail_columns,
        *carried,
    )


def _get_event_columns(table: str) -> tuple[Column, Column, list[str]]:
    match table:
        case "bookings":
            return booking_name("patient"), col("slot_ts").cast("date"), ["status"]
        case "prescriptions":
            return name_key("patient"), loose_date("issued_on"), ["drug"]
        case "teleclosures":
            return name_key("patient"), text_date("closed_at"), []
        case "visits":
            return (
                name_key(full_name("last_name", "first_name", "middle_name")),
                iso_date("visit_date"),
                ["record_no"],
            )
    raise ValueError(f"Table {table} holds no events of patients.")


def patient_timeline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Combine bookings, prescriptions, teleclosures and visits into one numbered timeline per patient name.

    ``gap_days`` is the number of days since the name's previous event. The walk-in placeholder is treated like any
    other name, which makes it a hot key, so its events are numbered in chunks.
    """
    events = materialize(
        union_by_name(
            map(
                patient_events,
                EVENT_TABLES,
                read_tables(spark, input_dir, *EVENT_TABLES),
            )
        )
    )
    ordered = with_sequence(
        events, ["patient"], ["event_date", "source", "seq"], carry=["event_date"]
    )
    gap_days = datediff("event_date", "previous.event_date")
    return ordered.select(*events.columns, "position", gap_days.alias("gap_days"))


def misspelt_booking_matches(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    max_distance: int = 2,
) -> DataFrame:
    """Fuzzy-match same-day prescriptions and bookings whose patient names differ only by a typo.

    Only patient-days without an exact match are considered. Every pair within ``max_distance`` edits is returned.
    """
    patient_days = paired_days(
        *read_tables(spark, input_dir, *INPUTS), settings.run_date
    )
    unmatched = materialize(
        patient_days.where(~all_not_null(["seq", "booking_seq"])).select(
            col("seq").alias("prescription_seq"),
            "booking_seq",
            coalesce("patient", "booking_name").alias("patient"),
            coalesce("issued_on", "slot_date").alias("issued_on"),
        )
    )
    prescriptions = unmatched.where(isnull("booking_seq")).drop("booking_seq")
    bookings = unmatched.where(isnull("prescription_seq")).drop("prescription_seq")
    return find_fuzzy_pairs(
        prescriptions, bookings, "patient", max_distance, within=["issued_on"]
    ).select(
        "prescription_seq",
        "booking_seq",
        "issued_on",
        col("left_text").alias("prescription_name"),
        col("right_text").alias("booking_name"),
        "distance",
    )


def normalize_insured_names(prescriptions: DataFrame) -> DataFrame:
    """Drop rows with a null ``patient``, normalize the name and add the normalized insurance ``number``, if any."""
    named = prescriptions.where(isnotnull("patient"))
    return with_computed(
        named,
        patient=name_key("patient"),
        number=normalize_insurance_number("insurance_no"),
    )


def namesake_collisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find names with multiple insurance numbers, for which matching by name merges different people.

    ``merged_days`` counts the dates on which at least two of them had a prescription, so one was lost to deduplication.
    """
    insured = normalize_insured_names(
        read_table(spark, input_dir, "prescriptions")
    ).where(isnotnull("number"))
    grouping_set_counts = (
        insured.groupBy("patient", "number", loose_date("issued_on").alias("day"))
        .count()
        .groupingSets(
            [["patient", "number"], ["patient", "day"]], "patient", "number", "day"
        )
        .agg(F.sum("count").alias("rows"), count("*").alias("members"))
    )
    counts_by_name = grouping_set_counts.groupBy("patient").agg(
        count("number").alias("numbers"),
        F.sum(when(isnotnull("number"), col("rows"))).alias("row_count"),
        count_if(isnotnull("day") & (col("members") > 1)).alias("merged_days"),
    )
    return counts_by_name.where(col("numbers") > 1)


def patient_identity_clusters(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster a patient's name variants and former surnames transitively through shared insurance numbers.

    Names that share a number are linked to the minimum name, which needs one edge per name instead of one per pair.
    Each ``cluster`` is labelled with its minimum name in code point order.
    """
    run = Run(spark, input_dir, settings)
    name_number_pairs = materialize(
        normalize_insured_names(run.table("prescriptions"))
        .select("patient", "number")
        .distinct()
    )
    insured = name_number_pairs.where(isnotnull("number"))
    holders = insured.groupBy("number").agg(F.min("patient").alias("holder"))
    edges = (
        join_null_safe(insured, holders, ["number"], "inner")
        .select("patient", "holder")
        .toDF("a", "b")
    )

    holder_numbers = holders.select(col("holder").alias("patient"), "number")
    names = (
        union_by_name([name_number_pairs.select("patient"), holder_numbers])
        .groupBy("patient")
        .agg(count("number").alias("numbers"))
    )
    labelled = materialize(with_component(names, "patient", edges))
    clusters = labelled.groupBy("component").agg(
        F.min("patient").alias("cluster"),
        count("*").alias("cluster_names"),
        F.sum("numbers").alias("cluster_numbers"),
    )
    members = join_null_safe(labelled, clusters, ["component"], "inner")
    return run.publish(
        IDENTITY_CLUSTERS,
        members.select("patient", "cluster", "cluster_names", "cluster_numbers"),
    )
