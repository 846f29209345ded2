"""Intermediate results of each booking cleaning rule, for tracing individual rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caretally.functions.dates import slot_label
from caretally.functions.names import booking_name
from caretally.plans.bookings.records import (
    is_past_no_show,
    is_subtotal,
    display_status,
)
from caretally.settings import DEFAULTS, Settings
from caretally.sources.tables import read_table


def bookings_without_subtotals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the booking log without subtotal rows."""
    return read_table(spark, input_dir, "bookings").where(~is_subtotal())


def booking_name_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each row's raw patient string and the normalised name used as its join key."""
    return read_table(spark, input_dir, "bookings").select(
        "seq", "patient", booking_name("patient").alias("name_key")
    )


def slot_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each row's slot, formatted for the no-show worklist."""
    return read_table(spark, input_dir, "bookings").select(
        "seq", "slot_ts", slot_label("slot_ts").alias("slot_label")
    )


def absences_marked(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return bookings with a ``past_no_show`` flag that distinguishes actual no-shows from upcoming slots."""
    bookings = bookings_without_subtotals(spark, input_dir).withColumn(
        "slot_date", col("slot_ts").cast("date")
    )
    return bookings.select(
        "seq",
        "slot_date",
        "status",
        is_past_no_show(settings.run_date).alias("past_no_show"),
    )


def shown_statuses(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter out past no-shows and relabel the remaining no-shows as planned."""
    bookings = absences_marked(spark, input_dir, settings).where(~col("past_no_show"))
    return bookings.select("seq", "slot_date", display_status().alias("status"))
