"""Check that a small incremental load does not shuffle unchanged rows. All patients are synthetic."""

from datetime import datetime

from pyspark.sql import DataFrameWriter

from caretally.plans.bookings import history
from caretally.sinks import batches
from caretally.vocabulary import ATTENDED, NO_SHOW
from tests.support.comparing import assert_matches_sql, get_job_sql
from tests.support.tables import make_booking, write_tables


def test_late_status_update_shuffles_only_affected_booking(
    spark, tmp_path, settings, monkeypatch, plan_of
):
    join_input_counts, write_plans = [], []

    def spy_on(target, name, callback):
        original = getattr(target, name)

        def wrapper(first_arg, *args):
            callback(first_arg)
            return original(first_arg, *args)

        monkeypatch.setattr(target, name, wrapper)

    spy_on(
        history,
        "having_key_in",
        lambda stored_df: join_input_counts.append(stored_df.count()),
    )
    spy_on(
        batches,
        "without_partner",
        lambda stored_df: join_input_counts.append(stored_df.count()),
    )
    spy_on(
        DataFrameWriter,
        "parquet",
        lambda writer: write_plans.append(plan_of(writer._df)),
    )

    rows = [
        make_booking(
            f"Ли Ян {n}", "2024-01-16 09:00", NO_SHOW, loaded_at=datetime(2024, 1, 1)
        )
        for n in range(300)
    ]
    rows.append(
        make_booking(
            "Ли Ян 7", "2024-01-16 09:00", ATTENDED, loaded_at=datetime(2024, 1, 22, 9)
        )
    )
    input_dir = write_tables(tmp_path / "input", bookings=rows)
    job = history.booking_status_history
    assert_matches_sql(job(spark, input_dir, settings), input_dir, get_job_sql(job))
    assert 0 < sum(join_input_counts) < 10
    assert write_plans and not any("Exchange" in plan for plan in write_plans)
