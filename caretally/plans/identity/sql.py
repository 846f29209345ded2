"""DuckDB SQL equivalents of the identity resolution queries."""

from caretally.plans.bookings.sql import BOOKING_DAYS, DATED_BOOKINGS
from caretally.plans.prescriptions.sql import DATED_PRESCRIPTIONS, PRESCRIPTION_DAYS
from caretally.plans.sql_terms import iso_date, loose_date, text_date

STACKED_PATIENT_EVENTS = f"""
SELECT * FROM (
    SELECT 'bookings' AS source, seq, patient, slot_date AS event_date, status FROM ({DATED_BOOKINGS})
    UNION ALL BY NAME
    SELECT 'prescriptions' AS source, seq, patient, issued_on AS event_date, drug FROM ({DATED_PRESCRIPTIONS})
    UNION ALL BY NAME
    SELECT 'teleclosures' AS source, seq, upper(patient) AS patient, {text_date("closed_at")} AS event_date
    FROM teleclosures
    UNION ALL BY NAME
    SELECT 'visits' AS source, seq, upper(concat_ws(' ', last_name, first_name, middle_name)) AS patient,
        {iso_date("visit_date")} AS event_date, record_no
    FROM visits WHERE coalesce(last_name, first_name, middle_name) IS NOT NULL)
WHERE patient IS NOT NULL AND event_date IS NOT NULL"""

PATIENT_TIMELINE = f"""
SELECT *, row_number() OVER history AS position, (event_date - lag(event_date) OVER history)::INT AS gap_days
FROM ({STACKED_PATIENT_EVENTS}) WINDOW history AS (PARTITION BY patient ORDER BY event_date, source, seq)"""

_INSURED = f"""
SELECT upper(patient) AS patient, nullif(replace(replace(insurance_no, '-', ''), ' ', ''), '') AS number,
    {loose_date("issued_on")} AS day
FROM prescriptions WHERE patient IS NOT NULL"""

NAMESAKE_COLLISIONS = f"""
SELECT patient, count(DISTINCT number) AS numbers, count(*) AS row_count,
    count(DISTINCT day) FILTER (numbers_that_day > 1) AS merged_days
FROM (
    SELECT *, count(DISTINCT number) OVER (PARTITION BY patient, day) AS numbers_that_day
    FROM ({_INSURED}) WHERE number IS NOT NULL)
GROUP BY patient HAVING numbers > 1"""

PATIENT_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE links AS (SELECT DISTINCT patient, number FROM ({_INSURED})),
reached AS (
    SELECT patient, patient AS other FROM links
    UNION SELECT r.patient, b.patient FROM reached r JOIN links a ON a.patient = r.other JOIN links b USING (number))
SELECT r.patient, min(other) AS cluster, count(DISTINCT other) AS cluster_names,
    count(DISTINCT number) AS cluster_numbers
FROM reached r JOIN links ON links.patient = r.other GROUP BY r.patient"""

# DuckDB computes edit distance over bytes, so names are first re-encoded with one byte per character.
_ALPHABET = """
SELECT string_agg(letter, '' ORDER BY letter) AS letters, string_agg(chr(code::INT), '' ORDER BY letter) AS codes
FROM (
    SELECT letter, row_number() OVER (ORDER BY letter) AS code
    FROM (SELECT DISTINCT unnest(regexp_extract_all(name, '(?s).')) AS letter FROM names))"""
_SINGLE_BYTE_NAME = (
    "translate(name, (SELECT letters FROM alphabet), (SELECT codes FROM alphabet))"
)

MISSPELT_BOOKING_MATCHES = f"""
WITH names AS (
    SELECT * FROM (
        SELECT seq, patient AS name, issued_on AS day, true AS prescribed FROM ({PRESCRIPTION_DAYS})
        UNION ALL SELECT seq, patient, slot_date, false FROM ({BOOKING_DAYS}))
    QUALIFY count(*) OVER (PARTITION BY name, day) = 1),
alphabet AS ({_ALPHABET}),
coded AS (SELECT *, {_SINGLE_BYTE_NAME} AS code FROM names)
SELECT p.seq AS prescription_seq, b.seq AS booking_seq, day AS issued_on, p.name AS prescription_name,
    b.name AS booking_name, levenshtein(p.code, b.code)::INT AS distance
FROM coded p JOIN coded b USING (day) WHERE p.prescribed AND NOT b.prescribed AND distance <= 2"""

DOCTOR_NAME_VARIANTS = f"""
WITH RECURSIVE names AS (
    SELECT doctor, upper(doctor) AS name, count(*) AS row_count
    FROM (
        SELECT doctor FROM doctor_slots UNION ALL SELECT doctor FROM doctor_schedule
        UNION ALL SELECT doctor FROM prescriptions UNION ALL SELECT doctor FROM checkups
        UNION ALL SELECT doctor FROM certificates)
    WHERE doctor IS NOT NULL GROUP BY doctor),
alphabet AS ({_ALPHABET}),
coded AS (SELECT doctor, {_SINGLE_BYTE_NAME} AS code, unnest([length(name), length(name) + 1]) AS size FROM names),
links AS (
    SELECT DISTINCT a.doctor, b.doctor AS other FROM coded a JOIN coded b USING (size)
    WHERE levenshtein(a.code, b.code) <= 1),
reached AS (
    SELECT doctor, doctor AS other FROM names
    UNION SELECT r.doctor, links.other FROM reached r JOIN links ON links.doctor = r.other)
SELECT r.doctor, own.row_count, first(other ORDER BY others.row_count DESC, other) AS canonical, count(*) AS variants
FROM reached r JOIN names own ON own.doctor = r.doctor JOIN names others ON others.doctor = r.other
GROUP BY r.doctor, own.row_count"""
