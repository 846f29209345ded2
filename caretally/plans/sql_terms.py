"""The shared terms of the ``sql`` modules, in DuckDB SQL.

The SQL states each result in the most direct way, with no regard for scale, and spells out its own constants
for the default settings. It shares nothing with the jobs, so that comparing the two tests both.
"""

RUN_DATE = "DATE '2024-01-22'"
IN_PERIOD = f"BETWEEN DATE '2024-01-15' AND {RUN_DATE}"
HOME_ORG_FILTER = "org_id = 9000000000017"

_DAY_FIRST_PATTERN = r"\d\d?\.\d\d?\.\d{4}"


def _read(text: str, form: str, time_format: str) -> str:
    readable = f"regexp_full_match({text}, '{form}') AND {text} NOT LIKE '%0000%'"
    return f"(CASE WHEN {readable} THEN try_strptime({text}, '{time_format}') END)"


def text_time(text: str) -> str:
    return _read(text, rf"{_DAY_FIRST_PATTERN} \d\d?:\d\d?:\d\d?", "%d.%m.%Y %H:%M:%S")


def text_date(text: str) -> str:
    return f"{text_time(text)}::DATE"


def iso_date(text: str) -> str:
    return _read(text, r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d") + "::DATE"


def lenient_timestamp(text: str) -> str:
    to_the_minute = _read(text, rf"{_DAY_FIRST_PATTERN} \d\d?:\d\d?", "%d.%m.%Y %H:%M")
    return f"coalesce({_read(text, _DAY_FIRST_PATTERN, '%d.%m.%Y')}, {to_the_minute}, {text_time(text)}, {iso_date(text)})"


def loose_date(text: str) -> str:
    return f"{lenient_timestamp(text)}::DATE"


def start_of_week(day: str) -> str:
    return f"date_trunc('week', {day})::DATE"


def weekday_name(day: str) -> str:
    return f"['Понедельник', 'Вторник', 'Среда', 'Четверг', 'Пятница', 'Суббота', 'Воскресенье'][isodow({day})]"


def percent(part: str = "numerator", whole: str = "denominator") -> str:
    return f"round_even({part}::DOUBLE / nullif({whole}, 0) * 100, 0)::BIGINT"


def cell(pct: str) -> str:
    return f"coalesce({pct}::VARCHAR, 'нет данных')"


def same(left: str, right: str, columns: str) -> str:
    """A join condition on columns of the same names, in which null equals null."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
        for name in columns.split(", ")
    )


PREFIX_UNIT = "CASE WHEN regexp_matches(facility, '^ОСП [0-9]') THEN left(facility, 5) ELSE 'Ленинградская 9' END"

RULE_UNIT = """CASE
    WHEN regexp_matches(facility, 'ОСП №?[0-9]') THEN regexp_extract(facility, 'ОСП №?[0-9]')
    WHEN contains(facility, 'ЦАОП') THEN 'ЦАОП'
    WHEN contains(facility, 'Ленинградская') THEN 'Ленинградская 9'
    ELSE coalesce(facility, 'Не указано') END"""
