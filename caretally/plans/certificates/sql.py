"""DuckDB reference queries for the certificate jobs."""

from caretally.plans.sql_terms import HOME_ORG_FILTER, RULE_UNIT, text_date

VISIT_KEY = "org_id, facility, surname, birth_date, diagnosed_at"

PARSED_CERTIFICATES = f"SELECT *, {RULE_UNIT} AS unit, {text_date('diagnosed_at')} AS visit_date FROM certificates"

_MISSING = f"SELECT * FROM ({PARSED_CERTIFICATES}) WHERE required = 1 AND certificate_no IS NULL"
_ELIGIBLE_VISITS = f"""
SELECT * FROM ({PARSED_CERTIFICATES})
WHERE required = 1 AND org_id IS NOT NULL AND surname IS NOT NULL AND birth_date IS NOT NULL"""
_COMPLETENESS_METRICS = """count(certificate_no) AS numerator, count(*) AS denominator,
    round_even(100 * (1 - (denominator - numerator)::DOUBLE / denominator), 0)::BIGINT AS pct"""

MISSING_CERTIFICATES = f"""
SELECT seq, unit, row_number() OVER (PARTITION BY unit ORDER BY facility, doctor, seq) AS position,
    facility, surname, birth_date, visit_date, doctor
FROM ({_MISSING}) WHERE {HOME_ORG_FILTER}"""

PUBLISH_CERTIFICATE_WORKLISTS = f"""
SELECT seq, org_id, unit, row_number() OVER (PARTITION BY org_id, unit ORDER BY facility, doctor, seq) AS position,
    surname, birth_date, visit_date, doctor, facility
FROM ({_MISSING}) WHERE org_id IS NOT NULL"""

CERTIFICATE_COMPLETENESS = f"SELECT unit, false AS is_total, {_COMPLETENESS_METRICS} FROM ({_ELIGIBLE_VISITS}) WHERE {HOME_ORG_FILTER} GROUP BY unit"

REGIONAL_CERTIFICATE_RANKING = f"""
SELECT *, rank() OVER (PARTITION BY org_id ORDER BY pct DESC)::INT AS place
FROM (SELECT org_id, unit, false AS is_total, {_COMPLETENESS_METRICS} FROM ({_ELIGIBLE_VISITS}) GROUP BY org_id, unit)
UNION ALL
SELECT *, rank() OVER (ORDER BY pct DESC)::INT
FROM (SELECT org_id, 'Итого', true, {_COMPLETENESS_METRICS} FROM ({_ELIGIBLE_VISITS}) GROUP BY org_id)"""

CERTIFICATE_ISSUE_DELAYS = f"""
SELECT org_id, unit, count(*) FILTER (wait = 0) AS same_day, count(*) FILTER (wait > 0) AS later,
    count(*) - count(wait) AS still_open, avg(nullif(wait, 0)) AS mean_wait_days, max(wait)::INT AS max_wait_days
FROM (
    SELECT org_id, unit, min(loaded_at::DATE) FILTER (certificate_no IS NOT NULL) - min(loaded_at::DATE) AS wait
    FROM ({PARSED_CERTIFICATES}) GROUP BY {VISIT_KEY}, unit HAVING bool_or(required = 1))
GROUP BY org_id, unit"""


def _is_open_at(cutoff: str) -> str:
    before_cutoff = f"loaded_at < TIMESTAMP '{cutoff}'"
    return f"count(*) FILTER ({before_cutoff} AND required = 1) > 0 AND count(certificate_no) FILTER ({before_cutoff}) = 0"


CERTIFICATE_WORKLIST_CHANGES = f"""
SELECT first_seq, org_id, unit, surname, birth_date, visit_date,
    CASE WHEN was_open AND is_open THEN 'still_open' WHEN was_open THEN 'resolved' ELSE 'new' END AS state
FROM (
    SELECT {VISIT_KEY}, unit, visit_date, min(seq) AS first_seq,
        {_is_open_at("2024-01-16")} AS was_open, {_is_open_at("2024-01-23")} AS is_open
    FROM ({PARSED_CERTIFICATES}) GROUP BY {VISIT_KEY}, unit, visit_date)
WHERE was_open OR is_open"""

CERTIFICATE_VISITS = """
SELECT seq, org_id, facility, doctor, surname, birth_date, required, certificate_no FROM certificates"""

FLAGGED_VISITS = f"""
SELECT *, {RULE_UNIT} AS unit, coalesce(required = 1, false) AND certificate_no IS NULL AS missing
FROM ({CERTIFICATE_VISITS})"""

EXPORT_VISITS_BY_UNIT = FLAGGED_VISITS

VISITS_WITHOUT_NUMBER = f"SELECT * EXCLUDE (certificate_no) FROM ({CERTIFICATE_VISITS}) WHERE certificate_no IS NULL"

UNITS_WITH_MISSING = f"SELECT DISTINCT org_id, unit FROM ({_MISSING})"

VISITS_IN_WORKLIST_ORDER = f"""
SELECT *, row_number() OVER (PARTITION BY unit ORDER BY facility, doctor, seq) AS position FROM ({FLAGGED_VISITS})"""

PEOPLE_AND_VISITS_BY_UNIT = f"""
SELECT org_id, unit, count(DISTINCT (surname, birth_date)) AS people, count(*) AS required,
    count(*) - count(certificate_no) AS missing
FROM ({_ELIGIBLE_VISITS}) GROUP BY org_id, unit"""

DOCTOR_COMPLETENESS = f"SELECT org_id, doctor, {_COMPLETENESS_METRICS} FROM ({_ELIGIBLE_VISITS}) GROUP BY org_id, doctor"
