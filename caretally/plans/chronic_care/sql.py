"""DuckDB SQL equivalents of the chronic-care queries."""

from caretally.plans.sql_terms import (
    HOME_ORG_FILTER,
    IN_PERIOD,
    RUN_DATE,
    loose_date,
    same,
    text_time,
)

IS_WORKING_AGE = "((sex = 'Женский' AND age BETWEEN 18 AND 55) OR (sex = 'Мужской' AND age BETWEEN 18 AND 60))"
PATIENT_KEY = "org_id, surname, age, enrolled_on"

PARSED_CALLS = f"""
SELECT * FROM (SELECT * REPLACE ({text_time("called_at")} AS called_at) FROM ambulance_calls)
WHERE called_at IS NOT NULL"""

KEYED_CARDS = "SELECT *, string_split(patient_short, ' ')[1] AS surname, opened_on AS enrolled_on FROM care_cards"

_EXAMS = f"""
SELECT seq, {PATIENT_KEY}, {loose_date("item")} AS exam
FROM (SELECT *, unnest(string_split(exam_dates, ', ')) AS item FROM ({KEYED_CARDS}))"""

WORKING_AGE_CALLS = f"SELECT * FROM ambulance_calls WHERE {IS_WORKING_AGE}"

FIRST_CALLS = "SELECT * FROM ambulance_calls QUALIFY row_number() OVER (PARTITION BY surname, age ORDER BY seq) = 1"

AMBULANCE_FOLLOWUP = f"""
WITH a AS (
    {PARSED_CALLS} AND {HOME_ORG_FILTER} AND called_at::DATE {IN_PERIOD} AND diagnosis_match = 'Да' AND {IS_WORKING_AGE}
    QUALIFY row_number() OVER (PARTITION BY surname, age ORDER BY seq) = 1)
SELECT a.seq AS call_seq, c.seq AS card_seq, a.surname, a.age, a.enrolled_on, patient_short, opened_on
FROM a LEFT JOIN ({KEYED_CARDS}) c ON {same("a", "c", PATIENT_KEY)}"""

AMBULANCE_CALL_EPISODES = f"""
WITH calls AS (
    SELECT {PATIENT_KEY}, called_at, coalesce(bool_or(outcome = 'Госпитализирован'), false) AS admitted,
        called_at > lag(called_at) OVER (PARTITION BY {PATIENT_KEY} ORDER BY called_at) + INTERVAL 72 HOURS AS starts
    FROM ({PARSED_CALLS}) WHERE org_id IS NOT NULL AND surname IS NOT NULL AND age IS NOT NULL
    GROUP BY {PATIENT_KEY}, called_at)
SELECT {PATIENT_KEY}, min(called_at) AS started_at, max(called_at) AS ended_at, count(*) AS calls,
    bool_or(admitted) AS admitted
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY {PATIENT_KEY} ORDER BY called_at) AS episode FROM calls)
GROUP BY {PATIENT_KEY}, episode"""

_HAS_CALL = f"FROM ambulance_calls a WHERE {same('a', 'c', PATIENT_KEY)}"

AMBULANCE_USE_BY_DIAGNOSIS_GROUP = f"""
SELECT org_id, diagnosis[1] AS diagnosis_group, count(*) AS cards,
    count(*) FILTER (EXISTS ({_HAS_CALL})) AS with_call,
    count(*) FILTER (EXISTS ({_HAS_CALL} AND diagnosis_match = 'Да')) AS with_chronic_call,
    count(*) FILTER (EXISTS ({_HAS_CALL} AND outcome = 'Госпитализирован')) AS with_admission
FROM ({KEYED_CARDS}) c
WHERE org_id IS NOT NULL AND regexp_matches(diagnosis, '^[EIJK][0-9][0-9]') AND diagnosis[:3] <= 'K93'
GROUP BY org_id, diagnosis_group"""

_PATIENTS_EXAMS = f"FROM exams e WHERE {same('a', 'e', PATIENT_KEY)}"

EXAMS_AROUND_AMBULANCE_CALLS = f"""
WITH exams AS ({_EXAMS})
SELECT *, coalesce(exam_after <= call_date + 7, false) AS followed_up
FROM (
    SELECT seq, called_at::DATE AS call_date,
        (SELECT count(*) FROM ({KEYED_CARDS}) c WHERE {same("a", "c", PATIENT_KEY)}) AS cards,
        (SELECT max(exam) {_PATIENTS_EXAMS} AND exam <= called_at::DATE) AS exam_before,
        (SELECT min(exam) {_PATIENTS_EXAMS} AND exam > called_at::DATE) AS exam_after
    FROM ({PARSED_CALLS}) a)"""

CARE_CARDS_NEEDING_ACTION = f"""
WITH open_cards AS (
    SELECT *, min(seq) OVER (PARTITION BY org_id, record_no, diagnosis) AS first_seq
    FROM care_cards LEFT JOIN (
        SELECT seq, max(exam) AS last_exam FROM ({_EXAMS}) WHERE exam <= {RUN_DATE} GROUP BY seq) USING (seq)
    WHERE removed_on IS NULL)
SELECT seq, org_id, record_no, diagnosis, last_exam, CASE
    WHEN died_on IS NOT NULL THEN 'close'
    WHEN first_seq < seq AND org_id IS NOT NULL AND record_no IS NOT NULL AND diagnosis IS NOT NULL THEN 'duplicate'
    WHEN coalesce(coalesce(last_exam, opened_on) < DATE '2022-01-22', true) THEN 'recall' END AS action
FROM open_cards WHERE action IS NOT NULL"""

SORTED_RESPONSE_TIMES = f"""
SELECT org_id, call_type, list(response ORDER BY response) AS responses
FROM (SELECT *, date_diff('second', called_at, {text_time("arrived_at")}) AS response FROM ({PARSED_CALLS}))
WHERE org_id IS NOT NULL AND response >= 0 GROUP BY ALL"""
