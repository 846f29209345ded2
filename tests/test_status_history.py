"""Tests for incremental reads and out-of-order loads of booking status history. All patients are fictional."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from caretally.operators.sieve import Sieve
from caretally.plans.bookings import history
from caretally.plans.bookings.history import booking_status_history
from caretally.sinks import batches
from caretally.vocabulary import ATTENDED, NO_SHOW
from tests.support.comparing import assert_matches_sql, assert_rows_equal, get_job_sql
from tests.support.tables import make_booking, append_table_file


def merge(spark, tmp_path, settings, rows):
    input_dir = str(tmp_path / "input")
    append_table_file(input_dir, "bookings", rows)
    versions_df = booking_status_history(spark, input_dir, settings, cutoffs=[])
    assert_matches_sql(versions_df, input_dir, get_job_sql(booking_status_history))
    return versions_df


def report(day, status):
    return make_booking(
        "Ли Ян Ю",
        "2024-01-16 09:00",
        status,
        seq=day,
        loaded_at=datetime(2024, 1, day, 23),
    )


def report_files(settings):
    return list(
        Path(settings.output_dir, "booking_statuses/reports").rglob("*.parquet")
    )


def test_incremental_load_skips_earlier_reports_and_scans_versions_once(
    spark, tmp_path, settings, monkeypatch
):
    merge(spark, tmp_path, settings, [report(1, NO_SHOW)])
    (file,) = report_files(settings)
    # Zero out everything except the Parquet footer, which is all that data skipping needs.
    content = file.read_bytes()
    footer_size = pq.read_metadata(file).serialized_size + 8
    file.write_bytes(bytes(len(content) - footer_size) + content[-footer_size:])
    file.with_name(f".{file.name}.crc").unlink()

    sieve_calls = []
    scanned_files = []
    original_parts_of = batches._parts_of
    for module in (history, batches):
        monkeypatch.setattr(
            module,
            "Sieve",
            lambda df, keys: sieve_calls.append(keys) or Sieve(df, keys),
        )
    monkeypatch.setattr(
        batches,
        "_parts_of",
        lambda df, by: scanned_files.extend(df.inputFiles())
        or original_parts_of(df, by),
    )
    assert merge(spark, tmp_path, settings, [report(2, ATTENDED)]).count() == 2
    assert len(sieve_calls) == 1
    assert not any("versions_journal" in path for path in scanned_files)


@pytest.mark.parametrize("overfull", [False, True], ids=["sieve", "overfull sieve"])
def test_history_of_edge_case_rows_is_independent_of_arrival_order(
    spark, tmp_path, settings, monkeypatch, overfull
):
    if overfull:
        monkeypatch.setattr(
            Sieve, "mark", lambda _, df, name: df.withColumn(name, lit(True))
        )
    rng = random.Random(5)
    seqs = iter(rng.sample(range(1000), 1000))

    def generate_batch(*days):
        return [
            {
                "seq": next(seqs),
                "room": rng.choice([None, "", "1", "2"]),
                "patient": rng.choice([None, "", "Ли", "Ян"]),
                "slot_ts": rng.choice(
                    [None, datetime(2024, 1, 16), datetime(2024, 1, 17, 9)]
                ),
                "status": rng.choice([None, "", NO_SHOW, NO_SHOW]),
                "loaded_at": datetime(2024, 1, rng.choice(days), rng.choice([0, 23])),
            }
            for _ in range(200)
        ]

    null_key_rows = [{"seq": -1}]
    for rows in (
        generate_batch(1, 3, 4),
        null_key_rows,
        generate_batch(4, 5),
        generate_batch(2, 3)[:30],
    ):
        merge(spark, tmp_path, settings, rows)


def test_report_with_null_load_time_sorts_last(spark, tmp_path, settings):
    for rows in (
        [report(1, ATTENDED), report(2, ATTENDED) | {"loaded_at": None}],
        [report(3, NO_SHOW) | {"seq": 1}],
    ):
        append_table_file(tmp_path, "bookings", rows)
        versions_df = booking_status_history(spark, str(tmp_path), settings, cutoffs=[])
    intervals_df = versions_df.selectExpr(
        "version", "status", "day(valid_from)", "day(valid_to)", "is_current"
    )
    assert_rows_equal(
        intervals_df,
        [
            (1, ATTENDED, 1, 3, False),
            (2, NO_SHOW, 3, None, False),
            (3, ATTENDED, None, None, True),
        ],
    )


def test_includes_reports_stored_without_load_date_column(spark, tmp_path, settings):
    merge(
        spark,
        tmp_path,
        settings,
        [report(1, ATTENDED), report(2, NO_SHOW), report(4, NO_SHOW)],
    )
    (file,) = report_files(settings)
    pq.write_table(
        pq.ParquetFile(file).read([*history.BOOKING, "status", "loaded_at", "seq"]),
        file,
    )
    file.with_name(f".{file.name}.crc").unlink()
    assert merge(spark, tmp_path, settings, [report(3, ATTENDED)]).count() == 4
