"""Tests that estimates and samples stay within their documented error bounds. Generated rows are synthetic."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime, timedelta

import pytest

from caretally.plans.bookings.attendance import approx_distinct_patients
from caretally.plans.bookings.sql import EXACT_DISTINCT_PATIENTS
from caretally.plans.chronic_care.ambulance import approx_ambulance_response_quantiles
from caretally.plans.chronic_care.sql import SORTED_RESPONSE_TIMES
from caretally.plans.prescriptions.compliance import compliance_audit_sample
from caretally.plans.prescriptions.sql import MEASURED_DAYS
from tests.support.comparing import assert_rows_equal, fetch_sql_rows
from tests.support.tables import (
    generate_edge_case_rows,
    make_booking,
    append_table_file,
)

INPUT_DIR_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]


def assert_patients_within_bounds(spark, input_dir):
    estimates = approx_distinct_patients(spark, input_dir).collect()
    exact_counts = {
        row[:3]: row[3] for row in fetch_sql_rows(input_dir, EXACT_DISTINCT_PATIENTS)
    }
    assert Counter(row[:3] for row in estimates) == Counter(exact_counts.keys())
    for row in estimates:
        assert abs(row.patients - exact_counts[row[:3]]) <= max(
            2, 0.05 * exact_counts[row[:3]]
        )
    return estimates


@pytest.mark.parametrize("tables", INPUT_DIR_FIXTURES)
def test_patient_estimates(spark, request, tables):
    assert_patients_within_bounds(spark, request.getfixturevalue(tables))


def test_duplicates_do_not_change_estimates_when_cardinality_exceeds_sketch_size(
    spark, tmp_path
):
    rows = [
        make_booking(f"Пациент Номер {n}", "2024-01-16 09:00", unit=f"ОСП {n % 2}")
        for n in range(90_000)
    ]
    append_table_file(tmp_path, "bookings", rows)
    estimates = assert_patients_within_bounds(spark, str(tmp_path))
    append_table_file(tmp_path, "bookings", rows[::-2])
    recomputed_df = approx_distinct_patients(spark, str(tmp_path)).drop("row_count")
    assert_rows_equal(
        recomputed_df, [(row.unit, row.week_start, row.patients) for row in estimates]
    )


def assert_quantiles_within_bounds(spark, input_dir):
    exact_times = {
        row[:2]: row[2] for row in fetch_sql_rows(input_dir, SORTED_RESPONSE_TIMES)
    }
    estimates = approx_ambulance_response_quantiles(spark, input_dir).collect()
    assert {row[:2]: row.calls for row in estimates} == {
        key: len(times) for key, times in exact_times.items()
    }
    for row in estimates:
        times, rank_tolerance = exact_times[row[:2]], 0.005 * row.calls + 1
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = range(bisect_left(times, value) + 1, bisect_right(times, value) + 1)
            assert any(
                abs(rank - quantile * row.calls) <= rank_tolerance for rank in ranks
            )


@pytest.mark.parametrize("tables", INPUT_DIR_FIXTURES)
def test_response_quantiles(spark, request, tables):
    assert_quantiles_within_bounds(spark, request.getfixturevalue(tables))


def test_response_quantiles_for_group_spanning_multiple_partitions(spark, tmp_path):
    rng = random.Random(0)
    called_at = datetime(2024, 1, 16)
    time_format = "%d.%m.%Y %H:%M:%S"
    for load in range(4):
        arrivals = (
            called_at + timedelta(seconds=rng.lognormvariate(7 + load / 4, 1))
            for _ in range(20_000)
        )
        calls = [
            {
                "called_at": called_at.strftime(time_format),
                "arrived_at": arrived_at.strftime(time_format),
            }
            for arrived_at in arrivals
        ]
        append_table_file(tmp_path, "ambulance_calls", calls)
    assert_quantiles_within_bounds(spark, str(tmp_path))


@pytest.mark.parametrize("tables", INPUT_DIR_FIXTURES)
def test_audit_sample_is_representative_of_each_unit(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    days = fetch_sql_rows(
        input_dir,
        f"SELECT seq, unit, patient, issued_on, backed FROM ({MEASURED_DAYS})",
    )
    sample = compliance_audit_sample(spark, input_dir).collect()
    assert {row[:5] for row in sample} <= set(days)
    for unit, population in Counter(day[1] for day in days).items():
        unit_sample = [row for row in sample if row.unit == unit]
        assert (
            len(unit_sample)
            == len({row.seq for row in unit_sample})
            == min(population, 100)
        )
        assert {(row.population, row.weight) for row in unit_sample} == {
            (population, population / len(unit_sample))
        }
        backed_share = sum(day[4] for day in days if day[1] == unit) / population
        assert (
            abs(
                sum(row.backed for row in unit_sample) / len(unit_sample) - backed_share
            )
            <= 0.25
        )


def test_sample_depends_on_seed_but_not_input_partitioning(
    spark, tmp_path, awkward_dir
):
    for table in ("prescriptions", "bookings"):
        for start in range(3):
            append_table_file(
                tmp_path, table, generate_edge_case_rows()[table][start::3][::-1]
            )

    def collect_sample(input_dir, seed):
        return set(
            compliance_audit_sample(
                spark, input_dir, sample_size=3, seed=seed
            ).collect()
        )

    assert (
        collect_sample(str(tmp_path), 1)
        == collect_sample(awkward_dir, 1)
        != collect_sample(awkward_dir, 2)
    )
