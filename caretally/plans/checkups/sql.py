"""DuckDB SQL equivalents of the check-up queries."""

from caretally.plans.sql_terms import (
    HOME_ORG_FILTER,
    IN_PERIOD,
    PREFIX_UNIT,
    RUN_DATE,
    start_of_week,
    percent,
    text_date,
    text_time,
    weekday_name,
)

PLANS = """
SELECT unit, plan::BIGINT AS plan FROM (VALUES ('Ленинградская 9', 630), ('ОСП 1', 2070), ('ОСП 2', 450),
    ('ОСП 3', 1020), ('ОСП 4', 1000), ('ОСП 5', 560), ('ОСП 6', 650), ('ОСП 7', 530)) AS plans(unit, plan)"""

_IS_PASSED = """close_reason = 'Обследование пройдено'
    AND exam_type IN ('404н Диспансеризация', '404н Профилактические медицинские осмотры')"""

COMPLETED_CHECKUPS = f"""
SELECT *, {text_date("closed_at")} AS closed_date, {PREFIX_UNIT} AS unit
FROM checkups WHERE {_IS_PASSED} AND closed_date IS NOT NULL"""

_ELIGIBLE_CHECKUPS = f"SELECT * FROM ({COMPLETED_CHECKUPS}) WHERE {HOME_ORG_FILTER} AND closed_date {IN_PERIOD}"
_WEEKDAY_AGGS = ", ".join(
    f"nullif(count(*) FILTER (isodow(closed_date) = {number}), 0) AS {name}"
    for number, name in enumerate("mon tue wed thu fri sat sun".split(), 1)
)

ACTIVE_UNIT_WEEKDAYS = (
    f"SELECT unit, {_WEEKDAY_AGGS} FROM ({_ELIGIBLE_CHECKUPS}) GROUP BY unit"
)

ACTIVE_UNIT_TOTALS = f"SELECT unit, {_WEEKDAY_AGGS}, count(*) AS total FROM ({_ELIGIBLE_CHECKUPS}) GROUP BY unit"

CHECKUP_WEEKDAY_MATRIX = f"""
SELECT * REPLACE (coalesce(total, 0) AS total) FROM ({ACTIVE_UNIT_TOTALS}) FULL JOIN ({PLANS}) USING (unit)"""

TOTALS_BESIDE_PLAN = f"SELECT unit, total, plan FROM ({CHECKUP_WEEKDAY_MATRIX})"

TOTALS_WITH_ORGANISATION = f"""
SELECT unit, false AS is_total, total AS numerator, plan AS denominator FROM ({TOTALS_BESIDE_PLAN})
UNION ALL SELECT 'Итого', true, count(*), 6910 FROM ({_ELIGIBLE_CHECKUPS})"""

CHECKUP_PLAN_ATTAINMENT = (
    f"SELECT *, {percent()} AS pct FROM ({TOTALS_WITH_ORGANISATION})"
)

CHECKUP_ATTAINMENT_BACKFILL = f"""
WITH runs AS (
    SELECT DATE '2023-12-12' + range::INT AS run_date, {start_of_week("run_date - 1")} AS period_start FROM range(42)),
counts AS (
    SELECT run_date, period_start, unit, count(*) AS completed
    FROM runs JOIN ({COMPLETED_CHECKUPS}) ON closed_date BETWEEN period_start AND run_date WHERE {HOME_ORG_FILTER} GROUP BY ALL),
planned AS (SELECT *, unnest((SELECT list(p) FROM ({PLANS}) p), recursive := true) FROM runs)
SELECT run_date, period_start, unit, coalesce(completed, 0) AS numerator, plan AS denominator, {percent()} AS pct
FROM counts FULL JOIN planned USING (run_date, period_start, unit)"""

_DAILY_VOLUME = f"""
SELECT org_id, facility, closed_date, count(*) AS completed FROM ({COMPLETED_CHECKUPS})
WHERE org_id IS NOT NULL AND facility IS NOT NULL GROUP BY ALL"""

CHECKUPS_ROLLING_THREE_DAYS = f"""
SELECT *, completed + lag(completed) OVER days + lag(completed, 2) OVER days AS rolling_sum,
    sum(completed) OVER (PARTITION BY org_id, facility, {start_of_week("closed_date")} ORDER BY closed_date)::BIGINT
        AS week_to_date
FROM ({_DAILY_VOLUME}) WINDOW days AS (PARTITION BY org_id, facility ORDER BY closed_date)"""

CHECKUP_VOLUME_ANOMALIES = f"""
WITH active AS (SELECT * FROM ({_DAILY_VOLUME}) WHERE closed_date BETWEEN DATE '2023-12-11' AND {RUN_DATE}),
calendar AS (
    SELECT *, DATE '2023-12-11' + unnest(range(43))::INT AS closed_date
    FROM (SELECT DISTINCT org_id, facility FROM active)),
every_day AS (
    SELECT org_id, facility, closed_date, coalesce(completed, 0) AS completed
    FROM calendar LEFT JOIN active USING (org_id, facility, closed_date))
SELECT *, (completed - expected) / sqrt(greatest(expected, 1)) AS score
FROM (SELECT *, median(completed) OVER (PARTITION BY org_id, facility, isodow(closed_date)) AS expected FROM every_day)
WHERE abs(score) >= 3"""

CHECKUP_CARD_UPSERT = f"""
SELECT * FROM (
    SELECT org_id, record_no, {text_time("created_at")} AS created_at, seq, facility, patient, status,
        {text_time("status_at")} AS status_at, {text_time("closed_at")} AS closed_at, close_reason, exam_type
    FROM checkups)
WHERE org_id IS NOT NULL AND record_no IS NOT NULL AND created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY org_id, record_no, created_at ORDER BY status_at DESC NULLS LAST, seq DESC) = 1
    AND status IS DISTINCT FROM 'Аннулирована'"""

CHECKUP_DAILY_COUNTS_REFRESH = f"""
SELECT closed_date, org_id, unit, count(*) AS completed, count(*) FILTER (loaded_at >= {RUN_DATE}) AS added
FROM ({COMPLETED_CHECKUPS}) GROUP BY ALL"""

INDICATOR_COLUMNS = """
SELECT seq, org_id, facility, record_no, patient, doctor, closed_at, close_reason, exam_type FROM checkups"""

ORGANISATION_CHECKUPS = f"{INDICATOR_COLUMNS} WHERE {HOME_ORG_FILTER}"

PASSED_EXAMS = f"{INDICATOR_COLUMNS} WHERE {_IS_PASSED}"

CLOSING_DATES = (
    f"SELECT seq, closed_at, {text_date('closed_at')} AS closed_date FROM checkups"
)

CLOSED_IN_PERIOD = f"{CLOSING_DATES} WHERE closed_date {IN_PERIOD}"

CLOSING_WEEKDAYS = f"SELECT seq, closed_date, {weekday_name('closed_date')} AS weekday FROM ({CLOSING_DATES})"

CHECKUP_UNITS = f"SELECT seq, facility, {PREFIX_UNIT} AS unit FROM checkups"

LOAD_PERIODS = f"""
SELECT run_date, CASE WHEN isodow(run_date) = 1 THEN run_date - 7 ELSE {start_of_week("run_date")} END AS period_start,
    run_date - 1 AS yesterday, row_count
FROM (SELECT loaded_at::DATE AS run_date, count(*) AS row_count FROM checkups GROUP BY ALL)"""

UNIT_WEEKDAYS_IN_ORDER = f"""
SELECT unit, {weekday_name("closed_date")} AS weekday, count(*) AS completed,
    row_number() OVER (PARTITION BY unit ORDER BY isodow(closed_date))::INT AS position
FROM ({_ELIGIBLE_CHECKUPS}) GROUP BY unit, isodow(closed_date)"""

UNIT_WEEKDAY_COUNTS = f"SELECT unit, weekday, completed FROM ({UNIT_WEEKDAYS_IN_ORDER})"
