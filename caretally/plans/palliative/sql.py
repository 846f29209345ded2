"""DuckDB SQL queries for the palliative care results."""

from caretally.plans.sql_terms import (
    HOME_ORG_FILTER,
    RULE_UNIT,
    RUN_DATE,
    iso_date,
    percent,
    same,
    text_date,
)

PATIENT_KEY = "surname, given_name, patronymic, birth_year"
PATIENT_JOIN_CONDITION = same("r", "v", PATIENT_KEY)

VISITS_UNDER_REGISTER_NAMES = """
SELECT seq, last_name AS surname, first_name AS given_name, middle_name AS patronymic, birth_year, record_no, visit_date
FROM visits"""

REGISTER_AND_VISITS_CTE = f"""
WITH r AS (SELECT *, {RULE_UNIT} AS unit FROM palliative_register),
v AS (SELECT * REPLACE ({iso_date("visit_date")} AS visit_date) FROM ({VISITS_UNDER_REGISTER_NAMES})),
listed AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY {PATIENT_KEY} ORDER BY seq) = 1)"""


def _recency_band(day: str) -> str:
    return f"CASE WHEN {day} <= {RUN_DATE} - 30 THEN 'red' WHEN {day} <= {RUN_DATE} - 20 THEN 'yellow' ELSE 'none' END"


REGISTER_WITH_LISTED_VISIT = f"""{REGISTER_AND_VISITS_CTE}
SELECT r.* EXCLUDE (unit), record_no, visit_date AS last_visit FROM r LEFT JOIN listed v ON {PATIENT_JOIN_CONDITION}"""

VISIT_RECENCY = f"""
SELECT seq, {RULE_UNIT} AS unit, row_number() OVER (PARTITION BY unit ORDER BY last_visit, seq) AS position,
    facility, record_no, {PATIENT_KEY}, age, last_visit, {_recency_band("last_visit")} AS band
FROM ({REGISTER_WITH_LISTED_VISIT}) WHERE {HOME_ORG_FILTER}"""

PALLIATIVE_COVERAGE = f"""{REGISTER_AND_VISITS_CTE},
patients AS (
    SELECT *, EXISTS (FROM v WHERE {PATIENT_JOIN_CONDITION} AND {RUN_DATE} - visit_date BETWEEN 0 AND 29) AS covered
    FROM r WHERE org_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY org_id, {PATIENT_KEY} ORDER BY seq) = 1)
SELECT org_id, coalesce(unit, 'Итого') AS unit, unit IS NULL AS is_total, numerator, denominator, {percent()} AS pct
FROM (
    SELECT org_id, unit, count(*) FILTER (covered) AS numerator, count(*) AS denominator
    FROM patients GROUP BY org_id, ROLLUP (unit))"""

PALLIATIVE_VISIT_GAPS = f"""{REGISTER_AND_VISITS_CTE},
patients AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY {PATIENT_KEY} ORDER BY seq) = 1),
days AS (
    SELECT DISTINCT r.seq AS register_seq, unit, visit_date AS gap_start
    FROM patients r JOIN v ON {PATIENT_JOIN_CONDITION} WHERE visit_date <= {RUN_DATE})
SELECT *, (coalesce(gap_end, {RUN_DATE}) - gap_start)::INT AS gap_days
FROM (SELECT *, lead(gap_start) OVER (PARTITION BY register_seq ORDER BY gap_start) AS gap_end FROM days)
WHERE gap_days >= 30"""

LAST_VISIT_DISAGREEMENTS = f"""{REGISTER_AND_VISITS_CTE}
SELECT * FROM (
    SELECT seq, org_id, unit, {text_date("reported_visit_at")} AS reported_date,
        (SELECT visit_date FROM listed v WHERE {PATIENT_JOIN_CONDITION}) AS listed_date,
        (SELECT max(visit_date) FROM v WHERE {PATIENT_JOIN_CONDITION}) AS latest_date
    FROM r)
WHERE reported_date IS DISTINCT FROM listed_date OR reported_date IS DISTINCT FROM latest_date"""

REPORTED_VISIT_BANDS = f"""
SELECT seq, org_id, {text_date("reported_visit_at")} AS reported_date, {_recency_band("reported_date")} AS band
FROM palliative_register"""

REPORTED_VISITS_OLDEST_FIRST = f"""
SELECT *, row_number() OVER (PARTITION BY org_id ORDER BY reported_date, seq) AS position
FROM ({REPORTED_VISIT_BANDS})"""
