"""Report layouts: the data range, column locations and field types of each report."""

from typing import Literal, NamedTuple

FieldType = Literal[
    "text", "whole", "number", "year", "date", "iso_date", "time", "text_time"
]
KIND_TYPES: dict[FieldType, str] = {
    "text": "string",
    "whole": "long",
    "number": "double",
    "year": "long",
    "date": "date",
    "iso_date": "date",
    "time": "timestamp_ntz",
    "text_time": "timestamp_ntz",
}


class Field(NamedTuple):
    """A report column, located by ``place``: its header, or its column letter if the layout has no headers."""

    name: str
    place: str
    kind: FieldType = "text"


class Layout(NamedTuple):
    """The structure of a report's files. Row numbers are 1-based, and a CSV header is row 0.

    The footer ends at the last non-empty row; blank rows above that count towards it. ``source_as``
    names a derived column, absent from the files, that is filled with the source they were fetched from.
    """

    fields: tuple[Field, ...]
    first_data_row: int
    header_row: int | None = None
    footer_rows: int = 0
    file_format: Literal["xlsx", "csv"] = "xlsx"
    source_as: str | None = None


# The reports that arrive as files, with headers and column letters as the source systems export them.
LAYOUTS = {
    "checkups": Layout(
        header_row=2,
        first_data_row=3,
        fields=(
            Field("org_id", "ОГРН", "whole"),
            Field("facility", "Структурное подразделение"),
            Field("record_no", "Номер МКАБ"),
            Field("patient", "ФИО пациента"),
            Field("doctor", "Врач подписывающий заключение диспансеризации"),
            Field("closed_at", "Дата закрытия карты диспансеризации", "text_time"),
            Field("close_reason", "Причина закрытия"),
            Field("exam_type", "Вид обследования"),
        ),
    ),
    "care_cards": Layout(
        header_row=2,
        first_data_row=3,
        fields=(
            Field("org_id", "ОГРН", "whole"),
            Field("record_no", "mkabid"),
            Field("patient_short", "Фамилия И.О. Больного (И.О. кратко)"),
            Field("age", "Возраст", "whole"),
            Field("opened_on", "Дата открытия карты ДН", "date"),
            Field("diagnosis", "Шифр д-за по МКБ-Х"),
            Field("removed_on", "Дата снятия с учета", "date"),
        ),
    ),
    "prescriptions": Layout(
        first_data_row=13,
        footer_rows=18,
        source_as="facility",
        fields=(
            Field("rx_number", "C"),
            Field("issued_on", "D", "date"),
            Field("doctor", "E"),
            Field("insurance_no", "I"),
            Field("patient", "L"),
            Field("category", "N"),
            Field("address", "P"),
            Field("drug", "S"),
            Field("quantity", "X", "number"),
        ),
    ),
    "bookings": Layout(
        first_data_row=4,
        footer_rows=4,
        fields=(
            Field("unit", "A"),
            Field("room", "C"),
            Field("patient", "H"),
            Field("slot_ts", "K", "time"),
            Field("status", "O"),
        ),
    ),
    "visits": Layout(
        file_format="csv",
        header_row=0,
        first_data_row=1,
        fields=(
            Field("last_name", "last_name"),
            Field("first_name", "first_name"),
            Field("middle_name", "middle_name"),
            Field("birth_year", "birth_year", "year"),
            Field("record_no", "mkab_number"),
            Field("visit_date", "tap_date", "iso_date"),
        ),
    ),
}


def _layout_with_title_row(*fields: Field) -> Layout:
    return Layout(fields, header_row=2, first_data_row=3)


# Additional reports that feed the indicators. They land in a separate table.
FURTHER_LAYOUTS = {
    "teleclosures": _layout_with_title_row(
        Field("org_id", "ОГРН медицинской организации", "whole"),
        Field("patient", "ФИО пациента"),
        Field("birth_date", "Дата рождения пациента", "date"),
        Field(
            "closed_at",
            "Закрытие диспансеризации через телемедицинские консультации",
            "text_time",
        ),
    ),
    "certificates": _layout_with_title_row(
        Field("org_id", "ОГРН", "whole"),
        Field("facility", "Подразделение"),
        Field("surname", "Фамилия"),
        Field("birth_date", "Дата рождения", "date"),
        Field("doctor", "Врач"),
        Field("diagnosed_at", "Дата постановки диагноза", "text_time"),
        Field("certificate_no", "Номер справки"),
        Field(
            "required",
            'Признак "необходимо сформировать справку по форме 095/у" для ТАП',
            "whole",
        ),
        Field("formed_ok", 'Признак "справка сформирована корректно"', "whole"),
    ),
    "ambulance_calls": _layout_with_title_row(
        Field("org_id", "ОГРН", "whole"),
        Field("surname", "Фамилия"),
        Field("sex", "Пол"),
        Field("age", "Возраст", "whole"),
        Field("enrolled_on", "Дата постановки на д-учет", "date"),
        Field("called_at", "Дата и время приема вызова", "text_time"),
        Field("arrived_at", "Дата и время прибытия на выезд", "text_time"),
        Field("call_type", "Тип вызова по поводу"),
        Field("diagnosis", "Диагноз, поставленный СМП"),
        Field("diagnosis_match", "Сопоставление диагноза СМП и и диагноза ДН"),
        Field("outcome", "Результат выезда"),
    ),
    "palliative_register": _layout_with_title_row(
        Field("org_id", "ОГРН", "whole"),
        Field("facility", "Подразделение"),
        Field("surname", "Фамилия пациента"),
        Field("given_name", "Имя пациента"),
        Field("patronymic", "Отчество пациента"),
        Field("birth_year", "Год рождения пациента", "whole"),
        Field("age", "Возраст пациента", "whole"),
        Field("reported_visit_at", "Дата последнего ТАПа", "text_time"),
    ),
    "doctor_slots": _layout_with_title_row(
        Field("org_id", "ОГРН", "whole"),
        Field("doctor", "Врач"),
        Field("specialty", "Специальность"),
        Field("offered", "Всего ячеек", "whole"),
        Field("booked", "Занято", "whole"),
    ),
    "doctor_schedule": _layout_with_title_row(
        Field("org_id", "ОГРН", "whole"),
        Field("doctor", "ФИО врача"),
        Field("unit", "Подразделение"),
    ),
}

ALL_LAYOUTS = LAYOUTS | FURTHER_LAYOUTS
LAYOUTS_BY_TABLE = {"report_files": LAYOUTS, "further_report_files": FURTHER_LAYOUTS}
