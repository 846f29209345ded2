"""DuckDB reference queries for the booking jobs."""

from caretally.plans.sql_terms import RUN_DATE, start_of_week, weekday_name

IS_SUBTOTAL = (
    "coalesce(regexp_matches(lower(unit), 'максимум|итог|среднее|количество'), false)"
)

BOOKING_NAME = """upper(string_split(patient, ' ')[2] || ' ' || string_split(patient, ' ')[3] || ' '
    || replace(string_split(patient, ' ')[4], ',', ''))"""

BOOKINGS_WITHOUT_SUBTOTALS = f"SELECT * FROM bookings WHERE NOT {IS_SUBTOTAL}"

DATED_BOOKINGS = f"""
SELECT * REPLACE ({BOOKING_NAME} AS patient), slot_ts::DATE AS slot_date,
    coalesce(status NOT IN ('Запись отменена', 'Запись перенесена')
        AND NOT (status = 'Неявка' AND slot_ts < {RUN_DATE}), false) AS valid
FROM ({BOOKINGS_WITHOUT_SUBTOTALS}) WHERE {BOOKING_NAME} IS NOT NULL AND slot_ts IS NOT NULL"""

BOOKING_DAYS = f"""
SELECT * FROM ({DATED_BOOKINGS}) QUALIFY row_number() OVER (PARTITION BY patient, slot_date ORDER BY seq) = 1"""

DISPLAY_STATUS = "CASE WHEN status = 'Неявка' THEN 'Запланирован' ELSE status END"

VALID_BOOKINGS = f"""
SELECT seq, unit, room, patient, slot_ts, {DISPLAY_STATUS} AS status, slot_date FROM ({BOOKING_DAYS}) WHERE valid"""

BOOKING_CLEANING_FUNNEL = f"""
SELECT room, outcome, count(*) AS row_count
FROM (
    SELECT room, CASE
        WHEN {IS_SUBTOTAL} THEN 'subtotal'
        WHEN {BOOKING_NAME} IS NULL THEN 'no_name'
        WHEN slot_ts IS NULL THEN 'no_time'
        WHEN seq NOT IN (SELECT seq FROM ({BOOKING_DAYS})) THEN 'repeat'
        WHEN status = 'Неявка' AND slot_ts < {RUN_DATE} THEN 'past_no_show'
        WHEN status IS NULL THEN 'no_status'
        WHEN status = 'Запись отменена' THEN 'cancelled'
        WHEN status = 'Запись перенесена' THEN 'moved'
        ELSE 'valid' END AS outcome
    FROM bookings)
GROUP BY ALL"""

BOOKING_WEEKDAY_PROFILE = f"""
SELECT room, {weekday_name("slot_date")} AS weekday,
    row_number() OVER (PARTITION BY room ORDER BY isodow(slot_date))::INT AS position,
    count(*) AS booking_days, count(*) FILTER (status = 'Неявка') AS no_shows,
    count(*) FILTER (strftime(slot_ts, '%H:%M') = '00:00') AS unscheduled
FROM ({BOOKING_DAYS}) WHERE slot_date < {RUN_DATE} GROUP BY room, isodow(slot_date)"""

RESOLVED_DAYS = f"""
SELECT *, status = 'Неявка' AS no_show FROM ({BOOKING_DAYS})
WHERE slot_date < {RUN_DATE} AND status IN ('Неявка', 'Прием состоялся')"""

NO_SHOW_STREAKS = f"""
SELECT patient, min(slot_date) AS first_date, max(slot_date) AS last_date, count(*) AS no_shows,
    max(slot_date) = max(final_date) AS ongoing
FROM (
    SELECT *, max(slot_date) OVER (PARTITION BY patient) AS final_date,
        row_number() OVER (PARTITION BY patient ORDER BY slot_date)
            - row_number() OVER (PARTITION BY patient, no_show ORDER BY slot_date) AS island
    FROM ({RESOLVED_DAYS}))
WHERE no_show GROUP BY patient, island HAVING count(*) >= 2"""

BOOKING_STATUS_HISTORY = f"""
WITH starts AS (
    SELECT * FROM ({BOOKINGS_WITHOUT_SUBTOTALS}) WHERE room IS NOT NULL AND patient IS NOT NULL AND slot_ts IS NOT NULL
    WINDOW booking AS (PARTITION BY room, patient, slot_ts ORDER BY loaded_at, seq)
    QUALIFY row_number() OVER booking = 1 OR status IS DISTINCT FROM lag(status) OVER booking)
SELECT room, patient, slot_ts, (row_number() OVER booking)::INT AS version, status, loaded_at AS valid_from,
    lead(loaded_at) OVER booking AS valid_to, lead(loaded_at) OVER booking IS NULL AS is_current
FROM starts WINDOW booking AS (PARTITION BY room, patient, slot_ts ORDER BY loaded_at, seq)"""

EXACT_DISTINCT_PATIENTS = f"""
SELECT unit, week_start, count(*) AS row_count, count(DISTINCT patient) AS patients
FROM (SELECT *, {start_of_week("slot_date")} AS week_start FROM ({DATED_BOOKINGS}) WHERE unit IS NOT NULL)
GROUP BY CUBE (unit, week_start) HAVING count(*) > 0"""

BOOKING_NAME_KEYS = f"SELECT seq, patient, {BOOKING_NAME} AS name_key FROM bookings"

SLOT_LABEL = "replace(strftime(slot_ts, '%Y-%m-%d %H:%M'), '00:00', 'вне расписания')"

SLOT_LABELS = f"SELECT seq, slot_ts, {SLOT_LABEL} AS slot_label FROM bookings"

ABSENCES_MARKED = f"""
SELECT seq, slot_ts::DATE AS slot_date, status,
    coalesce(status = 'Неявка' AND slot_ts < {RUN_DATE}, false) AS past_no_show
FROM ({BOOKINGS_WITHOUT_SUBTOTALS})"""

SHOWN_STATUSES = f"SELECT seq, slot_date, {DISPLAY_STATUS} AS status FROM ({ABSENCES_MARKED}) WHERE NOT past_no_show"
