"""Stage both inputs of indicator 22 as bucketed tables, so that repeated reconciliation only costs a scan."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull, lit

from caretally.plans.bookings.records import BOOKING_DAY_KEY, booking_days
from caretally.plans.prescriptions.records import (
    PRESCRIPTION_DAY_KEY,
    join_prescription_and_booking_days,
    prescription_days,
)
from caretally.run import Run
from caretally.runtime import run_concurrently, task_count
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.buckets import BucketedTable


def load_or_stage_days(
    run: Run, refresh_flags: tuple[bool, bool] = (False, False)
) -> list[DataFrame]:
    """Load the prescription days and booking days staged for the run date, bucketed and sorted by name and day.

    Both tables use the same bucket count. A table is written if it is missing, flagged for refresh or has a
    different count. Each is deduplicated by key first, so the walk-in placeholder cannot skew a bucket.
    """
    run_date = run.settings.run_date
    prescription_table = BucketedTable(
        run.store, f"staged/{run_date}/prescription_days", PRESCRIPTION_DAY_KEY
    )
    booking_table = BucketedTable(
        run.store, f"staged/{run_date}/booking_days", BOOKING_DAY_KEY
    )
    builders = {
        prescription_table: lambda: prescription_days(run.table("prescriptions")),
        booking_table: lambda: booking_days(run.table("bookings"), run_date),
    }
    existing_buckets = {
        table: None if refresh else table.buckets()
        for table, refresh in zip(builders, refresh_flags)
    }
    num_buckets = (
        existing_buckets[prescription_table]
        or existing_buckets[booking_table]
        or task_count(run.spark)
    )

    def load_or_stage(table: BucketedTable) -> DataFrame:
        if existing_buckets[table] != num_buckets:
            table.write(builders[table](), num_buckets)
        return table.read()

    return run_concurrently(
        run.spark, *(partial(load_or_stage, table) for table in builders)
    )


def reconcile_staged_days(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    redo_prescriptions: bool = False,
    redo_bookings: bool = False,
) -> DataFrame:
    """Join each prescription day to its booking day, using tables that are staged once per run date and reused.

    The join needs no shuffle. After staff have entered missing bookings, pass ``redo_bookings`` to restage only
    the booking table.
    """
    days = join_prescription_and_booking_days(
        *load_or_stage_days(
            Run(spark, input_dir, settings), (redo_prescriptions, redo_bookings)
        )
    )
    backed = coalesce("valid", lit(False)).alias("backed")
    return days.where(isnotnull("seq")).select(
        "seq", *PRESCRIPTION_DAY_KEY, "unit", "booking_seq", "status", backed
    )
