"""DuckDB SQL equivalents of the queries on landed files. Queries on workbook content cannot be expressed in SQL."""

from caretally.plans.sql_terms import RUN_DATE, iso_date

_AGE_DAYS = f"({RUN_DATE} - loaded_at::DATE)::INT"
_IS_FRESH = f"{_AGE_DAYS} <= CASE WHEN report = 'care_cards' THEN 14 ELSE 0 END"

FRESH_FILES = f"SELECT * EXCLUDE (content) FROM report_files WHERE {_IS_FRESH}"

NEWEST_FILES = """
SELECT * EXCLUDE (content) FROM report_files
QUALIFY row_number() OVER (PARTITION BY report, source ORDER BY loaded_at DESC, file_id DESC) = 1"""

REPORT_FRESHNESS = f"""
SELECT report, source, files, file_id, file_name, loaded_at, {_AGE_DAYS} AS age_days, {_IS_FRESH} AS fresh
FROM ({NEWEST_FILES})
JOIN (SELECT report, source, count(*) AS files FROM report_files GROUP BY ALL) USING (report, source)"""

ARCHIVE_DOWNLOADS = """
SELECT table_name, if(report IN ('checkups', 'care_cards', 'prescriptions', 'bookings', 'visits', 'teleclosures',
        'certificates', 'ambulance_calls', 'palliative_register', 'doctor_slots', 'doctor_schedule'), report, 'other')
    AS report_folder, loaded_at::DATE AS snapshot_date, count(*) AS files, count(DISTINCT source) AS sources
FROM (
    SELECT 'report_files' AS table_name, * FROM report_files
    UNION ALL SELECT 'further_report_files', * FROM further_report_files)
GROUP BY ALL"""

_VISIT_HEADERS = [
    "last_name",
    "first_name",
    "middle_name",
    "birth_year",
    "mkab_number",
    "tap_date",
]
_CSV_FIELD = r'(?:"(?:[^"]|"")*"|[^,\r\n]*)'

VISIT_FILE_ROWS = f"""
WITH files AS (
    SELECT source, file_id, regexp_replace(try(decode(content)), '^' || chr(65279), '') AS text
    FROM report_files WHERE report = 'visits'
), split AS (
    SELECT source, file_id, [
        [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(',' || record, ',({_CSV_FIELD})', 1)]
        FOR record IN regexp_extract_all(text, '{_CSV_FIELD}(?:,{_CSV_FIELD})*') IF record <> ''] AS records
    FROM files
), numbered AS (
    SELECT source, file_id, [trim(header, ' ') FOR header IN records[1]] AS headers,
        unnest(records[2:]) AS fields, generate_subscripts(records[2:], 1) AS record_index
    FROM split
), bound AS (
    SELECT source, file_id, record_index,
        {", ".join(f"fields[list_position(headers, '{header}')] AS {header}" for header in _VISIT_HEADERS)}
    FROM numbered WHERE len(fields) = len(headers) AND list_has_all(headers, {_VISIT_HEADERS})
)
SELECT source, file_id, record_index, last_name, first_name, middle_name,
    if(regexp_full_match(birth_year, '[0-9]{{1,4}}'), birth_year::BIGINT, NULL) AS birth_year,
    mkab_number AS record_no, {iso_date("tap_date")} AS visit_date
FROM bound WHERE coalesce({", ".join(_VISIT_HEADERS)}) IS NOT NULL"""

LOAD_VISIT_CSV = f"SELECT * EXCLUDE (source) FROM ({VISIT_FILE_ROWS})"
