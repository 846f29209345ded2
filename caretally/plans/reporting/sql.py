"""DuckDB reference queries for the combined reports."""

from caretally.plans.bookings.sql import VALID_BOOKINGS
from caretally.plans.certificates import sql as certificates
from caretally.plans.checkups import sql as checkups
from caretally.plans.chronic_care.sql import AMBULANCE_FOLLOWUP
from caretally.plans.palliative import sql as palliative
from caretally.plans.prescriptions import sql as prescriptions
from caretally.plans.sql_terms import RULE_UNIT, RUN_DATE, cell, loose_date
from caretally.plans.teleconsults import sql as teleconsults

_POSITION = "row_number() OVER (ORDER BY is_total, unit) AS position"

DASHBOARD_NUMBERS = f"""
SELECT unit, is_total, a.pct AS kpi_7, b.pct AS kpi_22, c.pct AS kpi_55
FROM ({checkups.CHECKUP_PLAN_ATTAINMENT}) a
FULL JOIN ({prescriptions.BOOKING_COMPLIANCE}) b USING (unit, is_total)
FULL JOIN ({certificates.CERTIFICATE_COMPLETENESS}) c USING (unit, is_total)"""

KPI_DASHBOARD = f"""
SELECT {_POSITION}, unit, is_total, {cell("kpi_7")} AS kpi_7, {cell("kpi_22")} AS kpi_22, {cell("kpi_55")} AS kpi_55
FROM ({DASHBOARD_NUMBERS})"""

ATTAINMENT_CELLS = f"SELECT unit, is_total, pct, {cell('pct')} AS cell FROM ({checkups.CHECKUP_PLAN_ATTAINMENT})"

ATTAINMENT_IN_DASHBOARD_ORDER = f"SELECT {_POSITION}, * FROM ({ATTAINMENT_CELLS})"

REGIONAL_KPI_DASHBOARD = f"""
SELECT org_id, {cell("a.pct")} AS kpi_24, {cell("b.pct")} AS kpi_55, {cell("c.pct")} AS kpi_187,
    list_count([a.pct, b.pct, c.pct])::INT AS reported
FROM (FROM ({teleconsults.REGIONAL_TELECLOSURE_SHARE}) WHERE week_start = DATE '2024-01-15') a
FULL JOIN (FROM ({certificates.REGIONAL_CERTIFICATE_RANKING}) WHERE is_total) b USING (org_id)
FULL JOIN (FROM ({palliative.PALLIATIVE_COVERAGE}) WHERE is_total) c USING (org_id)"""

_DOCTORS_WORKLISTS = {
    "no_shows": prescriptions.NO_SHOW_PRESCRIPTIONS,
    "not_teleclosed": teleconsults.CHECKUPS_WITHOUT_TELECLOSURE,
    "no_certificate": certificates.MISSING_CERTIFICATES,
}
_ALL_WORKLISTS = {
    "unbooked": prescriptions.UNBOOKED_PRESCRIPTIONS,
    **_DOCTORS_WORKLISTS,
    "overdue": f"FROM ({palliative.VISIT_RECENCY}) WHERE band = 'red'",
}


def _sizes(worklists: dict[str, str], group_keys: str) -> str:
    union_sql = " UNION ALL ".join(
        f"SELECT {group_keys}, '{name}' AS worklist FROM ({sql})"
        for name, sql in worklists.items()
    )
    count_exprs = ", ".join(
        f"count(*) FILTER (worklist = '{name}') AS {name}" for name in worklists
    )
    return f"SELECT {group_keys}, {count_exprs}, count(*) AS total FROM ({union_sql}) GROUP BY {group_keys}"


UNIT_WORKLIST_SUMMARY = _sizes(_ALL_WORKLISTS, "unit")

DOCTOR_EXCEPTION_RANKING = f"""
SELECT unit, doctor, row_number() OVER (PARTITION BY unit ORDER BY total DESC, doctor)::INT AS position,
    no_shows, not_teleclosed, no_certificate, total
FROM ({_sizes(_DOCTORS_WORKLISTS, "unit, doctor")}) WHERE doctor IS NOT NULL QUALIFY position <= 10"""

DAILY_RESULTS = {
    "checkup_weekday_matrix": checkups.CHECKUP_WEEKDAY_MATRIX,
    "checkup_plan_attainment": checkups.CHECKUP_PLAN_ATTAINMENT,
    "teleconsult_doctors": teleconsults.TELECONSULT_DOCTORS,
    "valid_bookings": VALID_BOOKINGS,
    "unbooked_prescriptions": prescriptions.UNBOOKED_PRESCRIPTIONS,
    "no_show_prescriptions": prescriptions.NO_SHOW_PRESCRIPTIONS,
    "booking_compliance_by_facility": prescriptions.BOOKING_COMPLIANCE_BY_FACILITY,
    "booking_compliance": prescriptions.BOOKING_COMPLIANCE,
    "checkups_without_teleclosure": teleconsults.CHECKUPS_WITHOUT_TELECLOSURE,
    "teleclosure_share": teleconsults.TELECLOSURE_SHARE,
    "ambulance_followup": AMBULANCE_FOLLOWUP,
    "missing_certificates": certificates.MISSING_CERTIFICATES,
    "certificate_completeness": certificates.CERTIFICATE_COMPLETENESS,
    "visit_recency": palliative.VISIT_RECENCY,
    "kpi_dashboard": KPI_DASHBOARD,
}

DAILY_REPORT_RUN = " UNION ALL ".join(
    f"SELECT '{name}' AS output, {RUN_DATE} AS run_date, count(*) AS row_count FROM ({sql})"
    for name, sql in DAILY_RESULTS.items()
)

_PERIOD = "DATE '2024-01-15' AS period_start, DATE '2024-01-21' AS period_end"

PERIOD_KPI_REPORT = f"""
WITH prescriptions AS (FROM main.prescriptions WHERE {loose_date("issued_on")} >= DATE '2024-01-15')
SELECT 'facility' AS level, {RULE_UNIT} AS unit, facility, {_PERIOD}, numerator, denominator,
    NULL AS kpi_7, pct::VARCHAR AS kpi_22, NULL AS kpi_55
FROM ({prescriptions.BOOKING_COMPLIANCE_BY_FACILITY})
UNION ALL
SELECT if(is_total, 'total', 'unit'), unit, NULL, {_PERIOD}, coalesce(numerator, 0), coalesce(denominator, 0),
    kpi_7, kpi_22, kpi_55
FROM ({KPI_DASHBOARD}) LEFT JOIN ({prescriptions.BOOKING_COMPLIANCE}) USING (unit, is_total)"""

PUBLISH_UNIT_PACKS = f"""
SELECT unit, 'unbooked_prescriptions' AS worklist, row_number() OVER (PARTITION BY unit ORDER BY seq) AS position,
    'Отделение,Серия и номер,Дата выписки,ФИО врача,СНИЛС,ФИО пациента,Код категории,Адрес,Препарат,Количество'
    AS headers, * EXCLUDE (seq, unit)
FROM ({prescriptions.UNBOOKED_PRESCRIPTIONS})
UNION ALL BY NAME
SELECT 'checkups_without_teleclosure' AS worklist,
    'Отделение,Номер МКАБ,ФИО пациента,Врач,Дата закрытия' AS headers, * EXCLUDE (seq)
FROM ({teleconsults.CHECKUPS_WITHOUT_TELECLOSURE})
UNION ALL BY NAME
SELECT 'missing_certificates' AS worklist, 'Фамилия,Дата рождения,Дата ТАП,Врач,Отделение' AS headers, * EXCLUDE (seq)
FROM ({certificates.MISSING_CERTIFICATES})
UNION ALL BY NAME
SELECT 'visit_recency' AS worklist,
    'Отделение,Номер МКАБ,Фамилия,Имя,Отчество,Год рождения,Возраст,Дата последнего ТАПа,Отметка' AS headers,
    * EXCLUDE (seq)
FROM ({palliative.VISIT_RECENCY})"""

PUBLISH_ORGANISATION_PACK = f"""
SELECT * EXCLUDE (kpi_7, kpi_22, kpi_55), kpi_7, kpi_22, kpi_55 FROM (
    SELECT 'no_shows' AS report, row_number() OVER (ORDER BY booking_seq) AS position,
        'Подразделение_x,Кабинет,ФИО пациента,Время приема по записи,Серия и номер,ФИО врача,Код категории,Адрес,'
        || 'Препарат,Количество,Подразделение_y' AS headers, unit, * EXCLUDE (booking_seq, unit)
    FROM ({prescriptions.NO_SHOW_PRESCRIPTIONS})
    UNION ALL BY NAME
    SELECT 'checkups' AS report, row_number() OVER (ORDER BY unit) AS position,
        'Подразделение,Понедельник,Вторник,Среда,Четверг,Пятница,Суббота,Воскресенье,Итого,План' AS headers, *
    FROM ({checkups.CHECKUP_WEEKDAY_MATRIX})
    UNION ALL BY NAME
    SELECT 'facilities' AS report, row_number() OVER (ORDER BY facility) AS position,
        'Отделение,Всего рецептов,Из них по регламенту,% по регламенту' AS headers,
        facility, denominator, numerator, kpi_22
    FROM ({PERIOD_KPI_REPORT}) WHERE level = 'facility'
    UNION ALL BY NAME
    SELECT 'dashboard' AS report, row_number() OVER (ORDER BY level = 'total', unit) AS position,
        'Подразделение,% по показателю 7,% по показателю 22,% по показателю 55' AS headers, unit, kpi_7, kpi_22, kpi_55
    FROM ({PERIOD_KPI_REPORT}) WHERE level <> 'facility')"""
