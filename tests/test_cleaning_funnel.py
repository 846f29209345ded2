"""Tests for the cleaning funnel's query plans and edge-case counts. All patients are synthetic."""

import re

from caretally.plans.bookings.cleaning import booking_cleaning_funnel, get_removed_rows
from caretally.settings import DEFAULTS
from caretally.sources.tables import read_table
from caretally.vocabulary import CANCELLED
from tests.support.comparing import assert_rows_equal
from tests.support.tables import make_booking, write_tables


def test_raw_rows_are_shuffled_without_name_key(spark, sample_dir, plan_of):
    plan = plan_of(
        get_removed_rows(read_table(spark, sample_dir, "bookings"), DEFAULTS.run_date)
    )
    assert len(re.findall(r"AS name#", plan)) == 1


def test_removed_rows_are_counted_in_single_scan(spark, sample_dir, settings, plan_of):
    plan = plan_of(booking_cleaning_funnel(spark, sample_dir, settings))
    assert len(re.findall(r"FileScan .*/removed_bookings", plan)) == 1


def test_counts_nulls_malformed_text_and_duplicate_ids(
    spark, tmp_path, settings, store
):
    slot = "2024-01-16 09:00"
    base_row = make_booking("Ли Ян Ю", slot)
    rows = [
        *(
            base_row | {"room": None, "patient": text}
            for text in (None, "", "1 Ли Ян", "1\nЛи Ян Ю", "   ", "    ")
        ),
        base_row | {"room": "", "slot_ts": None},
        base_row | {"room": "", "unit": "Итого", "patient": None},
        make_booking("Ян Ли Ю", slot, CANCELLED, room=""),
        base_row | {"seq": 20},
        base_row | {"seq": 20},
        make_booking("ЛИ ЯН Ю", slot, room="2", seq=21),
    ]
    counts_df = booking_cleaning_funnel(
        spark, write_tables(tmp_path / "input", bookings=rows), settings
    )
    null_room_counts = [(None, "no_name", 4), (None, "valid", 1), (None, "repeat", 1)]
    removed_counts = [
        ("", "no_time", 1),
        ("", "subtotal", 1),
        ("", "cancelled", 1),
        ("2", "repeat", 1),
    ]
    assert_rows_equal(
        counts_df, [*null_room_counts, *removed_counts, ("1", "valid", 2)]
    )
    assert_rows_equal(
        store.read("removed_bookings").select("seq"),
        [(seq,) for seq in (1, 2, 3, 4, 6, 7, 8, 9, 21)],
    )
