"""DuckDB SQL implementations of the data quality audits."""

from caretally.plans.bookings.sql import BOOKING_NAME, BOOKINGS_WITHOUT_SUBTOTALS
from caretally.plans.sql_terms import (
    PREFIX_UNIT,
    RULE_UNIT,
    RUN_DATE,
    iso_date,
    loose_date,
    text_date,
)
from caretally.sources.tables import ROW_TABLES, SCHEMAS

_TEXT_DATES = [
    ("checkups", "created_at", text_date),
    ("checkups", "closed_at", text_date),
    ("checkups", "status_at", text_date),
    ("teleclosures", "closed_at", text_date),
    ("certificates", "diagnosed_at", text_date),
    ("ambulance_calls", "called_at", text_date),
    ("ambulance_calls", "arrived_at", text_date),
    ("palliative_register", "reported_visit_at", text_date),
    ("prescriptions", "issued_on", loose_date),
    ("visits", "visit_date", iso_date),
]

DATE_TEXT_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) - count(written) AS null_rows,
        count(written) - count(day) AS unreadable_rows, count(day) AS readable_rows,
        count(*) FILTER (day > {RUN_DATE}) AS future_rows, min(day) AS first_date, max(day) AS last_date
    FROM (SELECT {column} AS written, {parse(column)} AS day FROM {table})"""
    for table, column, parse in _TEXT_DATES
)

SOURCE_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
        coalesce(max(n) FILTER (v IS NULL), 0) AS null_count, count(v) AS distinct_count,
        coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
    FROM (SELECT {column} AS v, count(*) AS n FROM {table} GROUP BY v)"""
    for table in ROW_TABLES
    for column in SCHEMAS[table]
    if column != "seq"
)

_EVENT_DATES = {
    "bookings": "slot_ts::DATE",
    "prescriptions": loose_date("issued_on"),
    "checkups": text_date("closed_at"),
    "teleclosures": text_date("closed_at"),
    "certificates": text_date("diagnosed_at"),
    "ambulance_calls": text_date("called_at"),
}

REPEATED_AND_LATE_ROW_AUDIT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, load_date, count(*) AS row_count, count(*) FILTER (nth > 1) AS repeated_rows,
        count(*) FILTER (delay >= 2) AS late_rows, max(delay)::INT AS max_delay_days
    FROM (
        SELECT loaded_at::DATE AS load_date, load_date - {event_date} AS delay,
            row_number() OVER (PARTITION BY {", ".join(list(SCHEMAS[table])[1:-1])} ORDER BY seq) AS nth
        FROM {table})
    GROUP BY load_date""" for table, event_date in _EVENT_DATES.items())

EXACT_NAME_KEY_COUNTS = f"""
SELECT source, name_key, count(*) AS row_count, sum(count(*)) OVER (PARTITION BY source)::BIGINT AS total_rows
FROM (
    SELECT 'bookings' AS source, {BOOKING_NAME} AS name_key FROM ({BOOKINGS_WITHOUT_SUBTOTALS})
    UNION ALL SELECT 'checkups', patient FROM checkups
    UNION ALL SELECT 'ambulance_calls', surname FROM ambulance_calls)
WHERE name_key IS NOT NULL GROUP BY source, name_key"""

APPROX_FREQUENT_NAME_KEYS = f"""
SELECT source, name_key, row_count AS estimated_rows, total_rows
FROM ({EXACT_NAME_KEY_COUNTS}) WHERE row_count * 500 >= total_rows"""

FACILITY_UNIT_DIRECTORY = f"""
SELECT facility, {PREFIX_UNIT} AS prefix_unit, {RULE_UNIT} AS rule_unit, prefix_unit = rule_unit AS agree,
    count(*) AS row_count, count(DISTINCT origin)::INT AS table_count
FROM (
    SELECT facility, 1 AS origin FROM checkups UNION ALL SELECT facility, 2 FROM prescriptions
    UNION ALL SELECT facility, 3 FROM certificates UNION ALL SELECT facility, 4 FROM palliative_register)
GROUP BY facility"""

_SUCCESSOR_UNIT = """CASE
    WHEN regexp_matches(facility, 'Филиал Озёрный|Тарминская ЦГБ') THEN 'ОСП 6'
    WHEN regexp_matches(facility, 'Зорненская РБ') THEN 'ОСП 4'
    WHEN regexp_matches(facility, 'Зорненская больница №2') THEN 'ОСП 2'
    WHEN regexp_matches(facility, 'Лудовская РБ') THEN 'ОСП 7'
    WHEN regexp_matches(facility, 'Зорненская ГКБ|ЗГКБ') THEN 'ОСП 3'
    WHEN regexp_matches(facility, 'Зорненская ГП|ЗГП|Зорненская поликлиника') THEN 'ОСП 1'
    WHEN regexp_matches(facility, 'Тарминская ГБ') THEN 'ОСП 5' END"""

LEGACY_FACILITY_UNITS = f"""
SELECT seq, facility, coalesce({_SUCCESSOR_UNIT}, facility) AS unit, {_SUCCESSOR_UNIT} IS NOT NULL AS renamed FROM checkups"""

LEGACY_NAMES_IN_USE = f"""
SELECT facility, {_SUCCESSOR_UNIT} AS unit, row_count FROM ({FACILITY_UNIT_DIRECTORY}) WHERE unit IS NOT NULL"""
