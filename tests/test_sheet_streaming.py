"""Tests for streaming worksheet parsing. All workbooks, including corrupt ones, are synthetic."""

import io
import tracemalloc
import zipfile

import pytest
from hypothesis import given, settings, strategies

from caretally.sources import unpack as unpacking
from caretally.sources.layouts import LAYOUTS
from caretally.sources.unpack import unpack
from tests.support.files import build_workbook

BOOKINGS_LAYOUT = LAYOUTS["bookings"]


def build_large_workbook(num_rows):
    return build_workbook(
        {row_no: {"C": f"room {row_no}"} for row_no in range(1, num_rows + 1)},
        inline=True,
    )


@settings(deadline=None)
@given(
    strategies.dictionaries(strategies.integers(1, 30), strategies.sampled_from("CZ")),
    strategies.integers(0, 9),
)
def test_ring_buffer_drops_exactly_the_footer_regardless_of_blank_rows(
    column_by_row, footer_rows
):
    content = build_workbook(
        {row_no: {column: "x"} for row_no, column in sorted(column_by_row.items())}
    )
    file_record, *rows = unpack(
        content, BOOKINGS_LAYOUT._replace(footer_rows=footer_rows)
    )
    expected = [
        n
        for n in sorted(column_by_row)
        if column_by_row[n] == "C" and 4 <= n <= max(column_by_row) - footer_rows
    ]
    assert [row["row_no"] for row in rows] == expected and file_record[
        "data_rows"
    ] == len(expected)


def test_peak_memory_does_not_scale_with_row_count(monkeypatch):
    def measure_peak_bytes(num_rows):
        content = build_large_workbook(num_rows)
        tracemalloc.start()
        row_no_sum = sum(
            record.get("row_no", 0) for record in unpack(content, BOOKINGS_LAYOUT)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert row_no_sum == sum(range(4, num_rows - 3))
        return peak_bytes

    monkeypatch.setattr(unpacking, "HELD_ROWS", 100)
    assert measure_peak_bytes(10_000) < 2 * measure_peak_bytes(1_000)


@pytest.mark.parametrize(
    "damage",
    [(b"</sheetData>", b""), (b'<row r="300">', b'<row r="7">')],
    ids=["cut", "order"],
)
def test_large_sheet_corrupted_at_the_end_yields_no_rows(monkeypatch, damage):
    monkeypatch.setattr(unpacking, "HELD_ROWS", 100)
    corrupt_workbook = io.BytesIO()
    with zipfile.ZipFile(
        io.BytesIO(build_large_workbook(300))
    ) as source, zipfile.ZipFile(corrupt_workbook, "w") as target:
        for name in source.namelist():
            target.writestr(name, source.read(name).replace(*damage))
    assert list(unpack(corrupt_workbook.getvalue(), BOOKINGS_LAYOUT)) == [
        {"line": "file", "verdict": "undecodable"}
    ]
