"""Evaluate the models on held-out rows and attributes."""

import random
import shutil
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pytest

from caretally.models.forecast import checkup_volume_forecast
from caretally.models.linkage.candidates import (
    DETAILS,
    generate_candidate_pairs,
    generate_fallback_pairs,
)
from caretally.models.linkage.persons import learned_patient_linkage
from caretally.models.linkage.profiles import PERSON_TABLES
from caretally.models.risks import hospitalisation_risk_model, no_show_risk_model
from caretally.models.scorecard import fit_scorecard, risk
from caretally.models.segments import doctor_practice_segments
from caretally.operators.frames import literal_table
from caretally.plans.bookings.sql import BOOKINGS_WITHOUT_SUBTOTALS, RESOLVED_DAYS
from caretally.plans.checkups.sql import COMPLETED_CHECKUPS
from caretally.plans.chronic_care.sql import PARSED_CALLS
from caretally.plans.sql_terms import HOME_ORG_FILTER, text_date
from tests.support.comparing import assert_rows_equal, fetch_sql_rows
from tests.support.tables import checkup, write_tables

SCORED_ROWS = {
    no_show_risk_model: f"SELECT seq, slot_date, no_show FROM ({RESOLVED_DAYS}) WHERE slot_date >= '2024-01-15'",
    hospitalisation_risk_model: f"""
        SELECT seq, called_at::DATE, outcome = 'Госпитализирован' FROM ({PARSED_CALLS})
        WHERE outcome IS NOT NULL AND called_at >= '2024-01-15'""",
}


def copy_with_replaced_columns(input_dir, output_dir, **replacements):
    """Copy the patient tables, replacing the given columns with SQL expressions."""
    for name in PERSON_TABLES:
        source, target = (
            Path(directory) / f"{name}.parquet" for directory in (input_dir, output_dir)
        )
        if name in replacements:
            duckdb.sql(
                f"COPY (SELECT * REPLACE ({replacements[name]}) FROM '{source}') TO '{target}'"
            )
        else:
            shutil.copyfile(source, target)
    return str(output_dir)


def compute_roc_auc(labels, risks):
    positive = risks[labels, None]
    negative = risks[None, ~labels]
    return (positive > negative).mean() + (positive == negative).mean() / 2


@pytest.mark.parametrize(
    ("job", "least_area"),
    [(no_show_risk_model, 0.66), (hospitalisation_risk_model, 0.7)],
)
def test_risk_scores_meet_auc_and_calibration_thresholds_on_holdout_week(
    spark, data_dir, settings, job, least_area
):
    scores = job(spark, str(data_dir / "sf0.1"), settings).collect()
    labels, risks = (np.array([row[column] for row in scores]) for column in (2, 3))
    assert compute_roc_auc(labels, risks) >= least_area
    assert abs(risks.mean() - labels.mean()) <= 0.02

    (report,) = duckdb.sql(
        f"SELECT scored_rows, auc FROM '{settings.output_dir}/*/quality/*.parquet'"
    ).fetchall()
    assert report == (
        len(scores),
        pytest.approx(compute_roc_auc(labels, risks), abs=1e-4),
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", SCORED_ROWS)
def test_scores_every_row_in_period(spark, request, job, tables):
    input_dir = request.getfixturevalue(tables)
    scores_df = job(spark, input_dir)
    assert_rows_equal(
        scores_df.where("risk BETWEEN 0 AND 1").drop("risk"),
        fetch_sql_rows(input_dir, SCORED_ROWS[job]),
    )


def test_holdout_week_does_not_leak_into_predictions(spark, tmp_path, sample_dir):
    swapped_status_sql = "CASE status WHEN 'Неявка' THEN 'Прием состоялся' WHEN 'Прием состоялся' THEN 'Неявка' END"
    perturbed_dir = copy_with_replaced_columns(
        sample_dir,
        tmp_path,
        bookings=f"if(slot_ts >= '2024-01-15', {swapped_status_sql}, status) AS status",
        ambulance_calls=f"if({text_date('called_at')} >= '2024-01-15', outcome || '?', outcome) AS outcome",
        checkups=f"if({text_date('closed_at')} >= '2024-01-15', 'ОСП 2', facility) AS facility",
    )
    for job in (
        no_show_risk_model,
        hospitalisation_risk_model,
        checkup_volume_forecast,
    ):
        original_rows, perturbed_rows = (
            job(spark, input_dir).collect() for input_dir in (sample_dir, perturbed_dir)
        )
        assert set(original_rows) != set(perturbed_rows)
        assert {row[:2]: row[-1] for row in original_rows} == {
            row[:2]: row[-1] for row in perturbed_rows
        }


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    rows = checkup_volume_forecast(spark, str(data_dir / "sf0.1")).collect()
    errors = [
        sum(abs(row[column] - row.actual) for row in rows)
        for column in ("forecast", "baseline")
    ]
    assert errors[0] < 0.8 * errors[1]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_forecasts_every_day_for_each_unit_with_history(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected_sql = f"""
        SELECT unit, day, count(*) FILTER (closed_date = day), count(*) FILTER (closed_date = day - 7)
        FROM (SELECT *, DATE '2024-01-15' + unnest(range(7))::INT AS day FROM ({COMPLETED_CHECKUPS}) WHERE {HOME_ORG_FILTER})
        GROUP BY unit, day HAVING min(closed_date) < '2024-01-15'"""
    forecast_df = checkup_volume_forecast(spark, input_dir).where(
        "forecast BETWEEN 0 AND 1e9"
    )
    assert_rows_equal(
        forecast_df.drop("forecast"), fetch_sql_rows(input_dir, expected_sql)
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_assigns_doctors_to_nearest_segment_centroid(
    spark, request, settings, store, tables
):
    input_dir = request.getfixturevalue(tables)
    doctors_df = doctor_practice_segments(spark, input_dir, settings)
    shares_sql = """
        SELECT org_id, doctor, count(*) FILTER (required = 1) / count(*),
            avg((certificate_no IS NULL)::INT) FILTER (required = 1)
        FROM certificates WHERE org_id NOTNULL AND doctor NOTNULL GROUP BY ALL HAVING count_if(required = 1) >= 5"""
    assert_rows_equal(doctors_df.drop("segment"), fetch_sql_rows(input_dir, shares_sql))

    summary = sorted(store.read("doctor_practice_segments/segments").collect())
    assert [
        row.segment for row in sorted(summary, key=lambda row: row.missing_share)
    ] == [1, 2, 3]
    centroids = np.array([row[2:] for row in summary])
    for doctor in doctors_df.collect():
        assert (
            np.linalg.norm(centroids - doctor[2:4], axis=1).argmin() + 1
            == doctor.segment
        )


@pytest.mark.parametrize(
    ("missing", "segments"),
    [([], []), ([4, 4], [1, 1]), ([9, 0, 9], [2, 1, 2]), ([2, 0, 1, 1], [3, 1, 2, 2])],
)
def test_segment_count_is_limited_by_distinct_feature_vectors(
    spark, tmp_path, missing, segments
):
    visits = [
        {
            "doctor": str(doctor),
            "required": 1,
            "certificate_no": None if visit < count else "1",
        }
        for doctor, count in enumerate(missing)
        for visit in range(1000)
    ]
    doctors = doctor_practice_segments(
        spark, write_tables(tmp_path, certificates=visits)
    ).collect()
    assert [doctor.segment for doctor in sorted(doctors)] == segments


def test_linkage_recovers_identities_with_masked_record_numbers(
    spark, tmp_path, sample_dir
):
    mask_sql = "NULL::VARCHAR AS record_no"
    linked_df = learned_patient_linkage(
        spark,
        copy_with_replaced_columns(
            sample_dir, tmp_path, visits=mask_sql, care_cards=mask_sql
        ),
    )
    person_id_by_record = {
        (row.source, row.seq): row.person_id for row in linked_df.collect()
    }
    ground_truth_sql = """
        SELECT * FROM (
            SELECT 'visits', seq, record_no FROM visits UNION ALL SELECT 'care_cards', seq, record_no FROM care_cards
            UNION ALL SELECT 'bookings', seq, regexp_extract(patient, '^[0-9]{8}') FROM bookings)
        WHERE record_no <> ''"""
    records = [
        (source, record_no, person_id_by_record[source, seq])
        for source, seq, record_no in fetch_sql_rows(sample_dir, ground_truth_sql)
    ]

    def count_cross_source_pairs(key):
        group_sizes = Counter(map(key, records)), Counter(
            (record[0], key(record)) for record in records
        )
        total_pairs, same_source_pairs = (
            sum(size * size for size in counter.values()) for counter in group_sizes
        )
        return total_pairs - same_source_pairs

    true_positives = count_cross_source_pairs(lambda record: record[1:])
    assert true_positives / count_cross_source_pairs(lambda record: record[2]) >= 0.99
    assert true_positives / count_cross_source_pairs(lambda record: record[1]) >= 0.9

    walk_ins = fetch_sql_rows(
        sample_dir,
        "SELECT 'bookings', seq FROM bookings WHERE patient = '0 Пациент Без Карты, 1900'",
    )
    assert len({person_id_by_record[record] for record in walk_ins}) == len(walk_ins)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_assigns_exactly_one_person_id_per_record(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    sources = {name: name for name in PERSON_TABLES} | {
        "bookings": f"({BOOKINGS_WITHOUT_SUBTOTALS})"
    }
    records_sql = " UNION ALL ".join(
        f"SELECT '{name}', seq FROM {source}" for name, source in sources.items()
    )
    linked_df = learned_patient_linkage(spark, input_dir).where("person_id IS NOT NULL")
    assert_rows_equal(
        linked_df.select("source", "seq"), fetch_sql_rows(input_dir, records_sql)
    )


@pytest.mark.parametrize("strangers", [1, 200], ids=["small block", "crowded block"])
def test_fallback_pairs_profiles_whose_only_block_has_unrelated_anchor(
    spark, strangers
):
    def make_profile(profile_id, initial):
        attributes = {"surname": "ЛИ", "birth_year": "1950", "given_initial": initial}
        return (profile_id, profile_id, *map(attributes.get, DETAILS))

    rows = [
        make_profile(0, "Я"),
        make_profile(1, "Я"),
        *(make_profile(2 + n, chr(0x4E00 + n)) for n in range(strangers)),
    ]
    profiles_df = literal_table(
        spark,
        rows,
        "profile long, rank long, " + ", ".join(f"{name} string" for name in DETAILS),
    )
    assert (
        generate_candidate_pairs(profiles_df, len(rows)).where("anchor = 1").isEmpty()
    )
    pairs = generate_fallback_pairs(profiles_df, profiles_df.limit(0)).collect()
    assert (0, 1) in pairs and len(pairs) <= len(rows)


def test_linkage_precision_and_recall_on_tables_without_record_numbers(spark, tmp_path):
    # Synthetic people: on average, eight share each surname and one name in twelve has a typo.
    rng = random.Random(5)
    surnames, given_names, patronymics = (
        ["".join(rng.choices("бвгдклмнрстаиоу", k=8)).title() for _ in range(count)]
        for count in (100, 40, 40)
    )

    def maybe_add_typo(name):
        return name[:3] + "ы" + name[4:] if rng.random() < 1 / 12 else name

    tables = {name: [] for name in PERSON_TABLES}
    for index in range(800):
        surname, given_name, patronymic = map(
            rng.choice, (surnames, given_names, patronymics)
        )
        birth_date, enrolled_on = (
            date(year, 1, 1) + timedelta(rng.randrange(365 * 20))
            for year in (1950, 2000)
        )
        person = {
            "birth_year": birth_date.year,
            "birth_date": birth_date,
            "age": 2023 - birth_date.year,
            "record_no": f"{index + 1}",
        }
        person |= {
            "enrolled_on": enrolled_on,
            "opened_on": enrolled_on,
            "insurance_no": f"{index + 1:011}",
        }
        attributes_by_table = {
            "bookings": {
                "patient": f"{index + 1} {surname} {given_name} {patronymic}, {birth_date.year}"
            },
            "care_cards": {
                "patient_short": f"{surname} {given_name[0]}.{patronymic[0]}."
            },
            "prescriptions": {
                "patient": f"{surname} {given_name} {maybe_add_typo(patronymic)}"
            },
            "teleclosures": {
                "patient": f"{maybe_add_typo(surname)} {given_name} {patronymic}"
            },
            "palliative_register": {
                "surname": surname,
                "given_name": maybe_add_typo(given_name),
                "patronymic": patronymic,
            },
            "certificates": {"surname": maybe_add_typo(surname)},
            "ambulance_calls": {"surname": maybe_add_typo(surname)},
        }
        for name, attributes in attributes_by_table.items():
            tables[name].append(person | attributes)

    linked_rows = learned_patient_linkage(
        spark, write_tables(tmp_path, **tables)
    ).collect()
    booking_seq_by_person = {
        row.person_id: row.seq for row in linked_rows if row.source == "bookings"
    }
    for source in (
        "prescriptions",
        "teleclosures",
        "palliative_register",
        "certificates",
        "ambulance_calls",
    ):
        link_is_correct = [
            booking_seq_by_person[row.person_id] == row.seq
            for row in linked_rows
            if row.source == source and row.person_id in booking_seq_by_person
        ]
        assert (
            sum(link_is_correct) >= 0.98 * len(link_is_correct)
            and sum(link_is_correct) >= 0.9 * 800
        ), (source, sum(link_is_correct), len(link_is_correct))


def test_forecast_uses_sixth_week_of_history_and_is_robust_to_outlier_date(
    spark, tmp_path
):
    def forecast_monday(name, *extra_checkups):
        recent_checkups = [
            checkup(f"{date(2024, 1, 15) - timedelta(weeks=weeks_ago):%d.%m.%Y}")
            for weeks_ago in range(1, 6)
        ] * 20
        input_dir = write_tables(
            tmp_path / name, checkups=[*recent_checkups, *extra_checkups]
        )
        return (
            checkup_volume_forecast(spark, input_dir)
            .orderBy("closed_date")
            .first()
            .forecast
        )

    assert forecast_monday("five weeks", checkup("01.01.1900")) == pytest.approx(
        20, abs=1e-3
    )
    assert 20.5 < forecast_monday("six weeks", *[checkup("04.12.2023")] * 26) < 21


@pytest.mark.parametrize("named_levels", [500, 1], ids=["own weight", "shared weight"])
def test_rare_category_weight_grows_with_row_count(spark, named_levels):
    category_sql = "CASE WHEN id < 200 THEN 'rare' WHEN id = 200 THEN 'once' ELSE 'usual' END AS kind"
    training_df = spark.range(1_000_000).selectExpr(
        category_sql, "id <= 200 OR id % 10 = 0 AS label"
    )
    scorecard = fit_scorecard(training_df, ["kind"], "label", named_levels)
    categories_df = literal_table(
        spark, zip(["usual", "rare", "once", "unseen"]), "kind string"
    )
    common_risk, rare_risk, singleton_risk, unseen_risk = (
        row[0] for row in categories_df.select(risk(scorecard)).collect()
    )
    assert (
        common_risk == pytest.approx(0.1, abs=0.001)
        and rare_risk > 0.95
        and unseen_risk < singleton_risk < unseen_risk + 0.05 < 0.8
    )
