"""Check unit inference and next-day matching against brute force. All people are synthetic."""

import random
from collections import Counter

import pytest

from caretally.plans.identity.doctors import doctor_unit_inference
from caretally.plans.teleconsults.closures import teleclosure_next_day_pairing
from tests.support.brute_force import max_matching_size
from tests.support.comparing import assert_rows_equal, fetch_sql_rows
from tests.support.tables import checkup, write_tables


def brute_force_assignments(input_dir):
    patients_by_doctor = {}
    for doctor, insurance_no in fetch_sql_rows(
        input_dir, "SELECT doctor, insurance_no FROM prescriptions WHERE doctor NOTNULL"
    ):
        patients_by_doctor.setdefault(doctor, set()).update({insurance_no} - {None})
    scheduled_units = dict(
        fetch_sql_rows(
            input_dir,
            "SELECT doctor, unit FROM doctor_schedule WHERE unit NOTNULL ORDER BY seq DESC",
        )
    )
    assignments = {
        doctor: (scheduled_units[doctor].split(" [")[0], 0)
        for doctor in patients_by_doctor
        if doctor in scheduled_units
    }
    previous_assignments, iteration = {}, 0
    while previous_assignments != assignments:
        previous_assignments = dict(assignments)
        iteration = iteration + 1
        for doctor in patients_by_doctor.keys() - previous_assignments.keys():
            weights = Counter()
            for colleague, (unit, _) in previous_assignments.items():
                weights[unit] += len(
                    patients_by_doctor[doctor] & patients_by_doctor[colleague]
                )
            if weights.total():
                assignments[doctor] = (max(sorted(weights), key=weights.get), iteration)
    return [
        (doctor, *assignments.get(doctor, (None, None)))
        for doctor in patients_by_doctor
    ]


@pytest.fixture
def chained_dir(tmp_path):
    """Write a long chain of doctors sparsely linked by shared patients, with only a few at one end in the schedule."""
    rng = random.Random(3)
    prescriptions = [
        {
            "doctor": f"Врач {n}",
            "insurance_no": rng.choice([None, *map(str, range(n, n + 9))]),
        }
        for n in [*range(36), 90, 91]
        for _ in range(5)
    ]
    units = [
        (0, None),
        (0, "ОСП 2 [А]"),
        (0, "ОСП 5"),
        (1, "ОСП 1"),
        (2, "ОСП 3"),
        (50, "ОСП 4"),
    ]
    schedule = [{"doctor": f"Врач {n}", "unit": unit} for n, unit in units]
    return write_tables(tmp_path, prescriptions=prescriptions, doctor_schedule=schedule)


@pytest.mark.parametrize(
    "tables", ["sample_dir", "chained_dir", "awkward_dir", "empty_dir"]
)
def test_unit_label_propagation_matches_brute_force(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    assert_rows_equal(
        doctor_unit_inference(spark, input_dir), brute_force_assignments(input_dir)
    )


def test_next_day_pairs_are_a_maximum_matching(spark, tmp_path):
    rng = random.Random(4)
    days = {
        f"Ф{n}": [rng.choices(range(1, 9), k=rng.randint(1, 12)) for _ in "ct"]
        for n in range(80)
    }
    input_dir = write_tables(
        tmp_path,
        checkups=[
            checkup(f"{day}.01.2024", patient=name)
            for name in days
            for day in days[name][0]
        ],
        teleclosures=[
            {"patient": name, "closed_at": f"{day}.1.2024 8:0:0"}
            for name in days
            for day in days[name][1]
        ],
    )
    expected = [
        (name, max_matching_size(*sides, lambda a, b: b - a in (0, 1)))
        for name, sides in days.items()
    ]
    assert_rows_equal(
        teleclosure_next_day_pairing(spark, input_dir).select("surname", "best_pairs"),
        expected,
    )
