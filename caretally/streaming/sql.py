"""DuckDB reference queries for the expected results of the streaming jobs once all rows have arrived."""

from caretally.plans.certificates.sql import PARSED_CERTIFICATES, VISIT_KEY
from caretally.plans.checkups.sql import COMPLETED_CHECKUPS, PLANS
from caretally.plans.chronic_care.sql import (
    IS_WORKING_AGE,
    KEYED_CARDS,
    PATIENT_KEY,
    PARSED_CALLS,
)
from caretally.plans.palliative.sql import (
    REGISTER_AND_VISITS_CTE,
    PATIENT_JOIN_CONDITION,
)
from caretally.plans.prescriptions.sql import DATED_PRESCRIPTIONS, MEASURED_DAYS
from caretally.plans.sql_terms import (
    HOME_ORG_FILTER,
    RUN_DATE,
    start_of_week,
    percent,
    same,
)

STREAM_CHECKUP_ATTAINMENT = f"""
SELECT week_start, unit, numerator, plan AS denominator, {percent()} AS pct
FROM (
    SELECT {start_of_week("closed_date")} AS week_start, unit, count(*) AS numerator
    FROM ({COMPLETED_CHECKUPS}) WHERE {HOME_ORG_FILTER} GROUP BY ALL)
LEFT JOIN ({PLANS}) USING (unit)"""

STREAM_FIRST_PRESCRIPTIONS = f"""
SELECT patient, issued_on, seq, facility, rx_number, doctor, count(*) OVER same_day AS row_count
FROM ({DATED_PRESCRIPTIONS}) WINDOW same_day AS (PARTITION BY patient, issued_on)
QUALIFY seq = min(seq) OVER same_day"""

STREAM_BOOKING_COMPLIANCE = f"""
SELECT issued_on, unit, count(*) FILTER (backed) AS numerator, count(*) AS denominator, {percent()} AS pct
FROM ({MEASURED_DAYS}) GROUP BY issued_on, unit"""

STREAM_OPEN_CERTIFICATES = f"""
SELECT min(seq) AS first_seq, org_id, unit, surname, birth_date, visit_date, first(doctor ORDER BY seq) AS doctor,
    min(loaded_at) AS first_seen
FROM ({PARSED_CERTIFICATES}) GROUP BY {VISIT_KEY}, unit, visit_date
HAVING bool_or(required = 1) AND count(certificate_no) = 0"""

STREAM_PALLIATIVE_OVERDUE = f"""{REGISTER_AND_VISITS_CTE}
SELECT seq, org_id, unit, last_visit, ({RUN_DATE} - last_visit)::INT AS days_since,
    CASE WHEN days_since IS NULL THEN 'never' WHEN days_since >= 30 THEN 'red' ELSE 'yellow' END AS band
FROM (SELECT *, (SELECT max(visit_date) FROM v WHERE {PATIENT_JOIN_CONDITION} AND visit_date <= {RUN_DATE}) AS last_visit FROM r)
WHERE days_since IS NULL OR days_since >= 20"""

STREAM_AMBULANCE_ALERTS = f"""
WITH a AS (
    SELECT DISTINCT {PATIENT_KEY}, called_at FROM ({PARSED_CALLS})
    WHERE org_id IS NOT NULL AND surname IS NOT NULL AND diagnosis_match = 'Да' AND {IS_WORKING_AGE})
SELECT a.*, count(c.seq) AS cards, min(record_no) AS record_no
FROM a LEFT JOIN ({KEYED_CARDS}) c ON {same("a", "c", PATIENT_KEY)} GROUP BY ALL"""

STREAM_AMBULANCE_LOAD_WINDOWS = f"""
SELECT org_id, time_bucket(INTERVAL 6 HOURS, called_at) - to_hours(hours_back) AS window_start, count(*) AS calls,
    count(*) FILTER (diagnosis_match = 'Да') AS chronic_calls,
    count(*) FILTER (outcome = 'Госпитализирован') AS admissions
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM ({PARSED_CALLS}))
WHERE org_id IS NOT NULL AND loaded_at <= called_at + INTERVAL 48 HOURS GROUP BY ALL"""
