"""DuckDB reference queries for the teleconsultation reports."""

from caretally.plans.checkups.sql import COMPLETED_CHECKUPS
from caretally.plans.sql_terms import (
    HOME_ORG_FILTER,
    IN_PERIOD,
    start_of_week,
    percent,
    same,
    text_date,
)

SLOTS_NOT_EMPTY = "SELECT * FROM doctor_slots WHERE booked IS DISTINCT FROM 0"

SCHEDULE_UNITS = (
    "SELECT * REPLACE (string_split(unit, ' [')[1] AS unit) FROM doctor_schedule"
)

EXPORT_SCHEDULE_UNITS = SCHEDULE_UNITS

_SLOTS_WITH_PLACES = f"""
SELECT s.seq AS slot_seq, p.seq AS schedule_seq, s.doctor, specialty, offered, booked, unit,
    CASE WHEN p.seq IS NULL THEN 'left_only' ELSE 'both' END AS match
FROM s LEFT JOIN p ON {same("s", "p", "doctor")}"""

TELECONSULT_DOCTORS = f"""
WITH s AS ({SLOTS_NOT_EMPTY} AND {HOME_ORG_FILTER}), p AS ({SCHEDULE_UNITS} WHERE {HOME_ORG_FILTER}) {_SLOTS_WITH_PLACES}"""

SLOTS_WITH_EACH_UNIT = f"""
WITH s AS (FROM doctor_slots), p AS (SELECT doctor, unit, min(seq) AS seq FROM ({SCHEDULE_UNITS}) GROUP BY ALL)
{_SLOTS_WITH_PLACES}"""

TELECONSULT_LOAD_BY_UNIT = f"""
WITH usual AS (
    SELECT org_id, doctor, unit FROM ({SCHEDULE_UNITS}) WHERE unit IS NOT NULL GROUP BY org_id, doctor, unit
    QUALIFY row_number() OVER (PARTITION BY org_id, doctor ORDER BY count(*) DESC, unit) = 1)
SELECT *, {percent("booked", "offered")} AS pct
FROM (
    SELECT org_id, coalesce(unit, 'Не указано') AS unit, count(DISTINCT doctor) AS doctors,
        sum(coalesce(offered, 0))::BIGINT AS offered, sum(coalesce(booked, 0))::BIGINT AS booked
    FROM doctor_slots LEFT JOIN usual USING (org_id, doctor) WHERE org_id IS NOT NULL GROUP BY ALL)"""

TELECLOSURE_SURNAMES = (
    "SELECT seq, patient, string_split(patient, ' ')[1] AS surname FROM teleclosures"
)

_DATED_TELECLOSURES = f"""
SELECT seq, org_id, string_split(patient, ' ')[1] AS patient, {text_date("closed_at")} AS closed_date
FROM teleclosures WHERE closed_date IS NOT NULL"""

_RECONCILIATION_CTE = f"""
WITH c AS (SELECT * FROM ({COMPLETED_CHECKUPS}) WHERE closed_date {IN_PERIOD}),
t AS (SELECT * FROM ({_DATED_TELECLOSURES}) WHERE {HOME_ORG_FILTER} AND closed_date {IN_PERIOD})"""
_JOIN_CONDITION = same("c", "t", "patient, closed_date")

CHECKUPS_WITHOUT_TELECLOSURE = f"""{_RECONCILIATION_CTE}
SELECT seq, unit, row_number() OVER (PARTITION BY unit ORDER BY facility, doctor, seq) AS position,
    facility, record_no, patient, doctor, closed_date
FROM c ANTI JOIN t ON {_JOIN_CONDITION}"""

TELECLOSURES_WITHOUT_CHECKUP = f"{_RECONCILIATION_CTE} SELECT seq, patient, closed_date FROM t ANTI JOIN c ON {_JOIN_CONDITION}"

TELECLOSURE_SHARE = f"""{_RECONCILIATION_CTE}
SELECT coalesce(unit, 'Итого') AS unit, unit IS NULL AS is_total, numerator, denominator, {percent()} AS pct
FROM (
    SELECT unit, count(t.seq) AS numerator, count(*) AS denominator
    FROM c LEFT JOIN t ON {_JOIN_CONDITION} GROUP BY ROLLUP (unit))"""

_PAIRS = f"""{_RECONCILIATION_CTE}
SELECT coalesce(c.patient, t.patient) AS patient, coalesce(c.closed_date, t.closed_date) AS closed_date,
    coalesce(unit, 'Не указано') AS unit, c.seq AS checkup_seq, t.seq AS remote_seq,
    CASE WHEN t.seq IS NULL THEN 'left_only' WHEN c.seq IS NULL THEN 'right_only' ELSE 'both' END AS match
FROM c FULL JOIN t ON {_JOIN_CONDITION}"""

TELECLOSURE_RECONCILIATION = f"""
SELECT patient, closed_date, count(DISTINCT checkup_seq) AS checkup_rows, count(DISTINCT remote_seq) AS remote_rows,
    match
FROM ({_PAIRS}) GROUP BY ALL"""

CLOSURE_MATCH_LABELS = f"""
SELECT DISTINCT * FROM (
    SELECT unnest(['checkups', 'teleclosures']) AS source, unnest([checkup_seq, remote_seq]) AS seq,
        patient, closed_date, match
    FROM ({_PAIRS}))
WHERE seq IS NOT NULL"""

TELECLOSURE_MATCH_COUNTS = f"""
WITH counts AS (SELECT unit, match, count(*) AS pairs FROM ({_PAIRS}) GROUP BY ALL),
labels AS (
    SELECT unit, sum(pairs)::BIGINT AS unit_total, unnest(['left_only', 'right_only', 'both']) AS match
    FROM counts GROUP BY unit)
SELECT unit, match, coalesce(pairs, 0) AS row_count, unit_total FROM labels LEFT JOIN counts USING (unit, match)"""

UNIT_MATCH_TOTALS = f"""
SELECT unit, match, row_count, CASE WHEN match = 'both' THEN unit_total END AS rolling_sum
FROM ({TELECLOSURE_MATCH_COUNTS}) WHERE unit <> 'Не указано'"""

UNIT_MATCH_OUTCOMES = f"SELECT unit, match, row_count FROM ({UNIT_MATCH_TOTALS})"

SURNAME_DAY_COUNTS = f"""
SELECT org_id, upper(string_split(patient, ' ')[1]) AS surname, closed_date,
    count(*) FILTER (is_checkup) AS checkup_rows, count(*) FILTER (NOT is_checkup) AS remote_rows
FROM (
    SELECT org_id, patient, closed_date, true AS is_checkup FROM ({COMPLETED_CHECKUPS})
    UNION ALL SELECT org_id, patient, closed_date, false FROM ({_DATED_TELECLOSURES}))
WHERE org_id IS NOT NULL GROUP BY ALL"""

REGIONAL_TELECLOSURE_SHARE = f"""
SELECT *, {percent()} AS pct
FROM (
    SELECT org_id, {start_of_week("closed_date")} AS week_start,
        sum(CASE WHEN surname <> '' THEN least(checkup_rows, remote_rows) ELSE 0 END)::BIGINT AS numerator,
        sum(checkup_rows)::BIGINT AS denominator
    FROM ({SURNAME_DAY_COUNTS}) GROUP BY ALL)
WHERE denominator > 0"""

TELECLOSURE_NEXT_DAY_PAIRING = f"""
WITH RECURSIVE days AS (
    SELECT *, row_number() OVER (PARTITION BY org_id, surname ORDER BY closed_date DESC) AS step
    FROM ({SURNAME_DAY_COUNTS}) WHERE surname <> ''),
backwards AS (
    SELECT *, 0::BIGINT AS closed_next_day, least(checkup_rows, remote_rows) AS closed_same_day FROM days WHERE step = 1
    UNION ALL
    SELECT d.*, CASE WHEN b.closed_date = d.closed_date + 1
            THEN least(d.checkup_rows, b.remote_rows - b.closed_same_day) ELSE 0 END AS by_next_day,
        least(d.checkup_rows - by_next_day, d.remote_rows)
    FROM backwards b JOIN days d ON d.org_id = b.org_id AND d.surname = b.surname AND d.step = b.step + 1)
SELECT org_id, surname, sum(checkup_rows)::BIGINT AS checkup_rows, sum(remote_rows)::BIGINT AS remote_rows,
    sum(least(checkup_rows, remote_rows))::BIGINT AS same_day_pairs,
    sum(closed_next_day + closed_same_day)::BIGINT AS best_pairs
FROM backwards GROUP BY org_id, surname HAVING sum(checkup_rows) > 0"""
