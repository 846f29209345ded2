"""Export each unit's worklists to a single folder for the unit head."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from caretally.plans.certificates.worklists import (
    MISSING_CERTIFICATES,
    filter_missing_for_organisation,
)
from caretally.plans.palliative.visits import (
    VISIT_RECENCY,
    classify_patients_by_recency,
)
from caretally.plans.prescriptions.exceptions import UNBOOKED, find_unbooked_from_log
from caretally.plans.teleconsults.closures import (
    NOT_TELECLOSED,
    not_teleclosed,
    get_reconciliation_inputs,
)
from caretally.run import Run
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.packs import ListExport, export_packs

# The exported columns of each worklist, in order, mapped to the display headers familiar to staff.
STAFF_HEADERS = {
    UNBOOKED.name: {
        "facility": "Отделение",
        "rx_number": "Серия и номер",
        "issued_on": "Дата выписки",
        "doctor": "ФИО врача",
        "insurance_no": "СНИЛС",
        "patient": "ФИО пациента",
        "category": "Код категории",
        "address": "Адрес",
        "drug": "Препарат",
        "quantity": "Количество",
    },
    NOT_TELECLOSED.name: {
        "facility": "Отделение",
        "record_no": "Номер МКАБ",
        "patient": "ФИО пациента",
        "doctor": "Врач",
        "closed_date": "Дата закрытия",
    },
    MISSING_CERTIFICATES.name: {
        "surname": "Фамилия",
        "birth_date": "Дата рождения",
        "visit_date": "Дата ТАП",
        "doctor": "Врач",
        "facility": "Отделение",
    },
    VISIT_RECENCY.name: {
        "facility": "Отделение",
        "record_no": "Номер МКАБ",
        "surname": "Фамилия",
        "given_name": "Имя",
        "patronymic": "Отчество",
        "birth_year": "Год рождения",
        "age": "Возраст",
        "last_visit": "Дата последнего ТАПа",
        "band": "Отметка",
    },
}


def publish_unit_packs(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    headers: Mapping[str, Mapping[str, str]] | None = None,
) -> DataFrame:
    """Write one folder per unit under the run date, containing its four worklists as CSV files for staff.

    ``headers`` overrides the columns and headers per worklist, in the same format as ``STAFF_HEADERS``. The rows are
    read back and returned. A rerun overwrites that date's folders, removing any worklist that is now empty.
    """
    run = Run(spark, input_dir, settings)
    prescriptions, bookings, checkups, teleclosures, certificates, register, visits = (
        run.tables(
            "prescriptions",
            "bookings",
            "checkups",
            "teleclosures",
            "certificates",
            "palliative_register",
            "visits",
        )
    )
    worklists = {
        UNBOOKED: find_unbooked_from_log(prescriptions, bookings, settings.run_date),
        NOT_TELECLOSED: not_teleclosed(
            *get_reconciliation_inputs(checkups, teleclosures, settings)
        ),
        MISSING_CERTIFICATES: filter_missing_for_organisation(certificates, settings),
        VISIT_RECENCY: classify_patients_by_recency(register, visits, settings),
    }
    headers_by_worklist = STAFF_HEADERS | dict(headers or {})
    exports = [
        ListExport(output.name, df, output.order_by, headers_by_worklist[output.name])
        for output, df in worklists.items()
    ]
    return export_packs(
        run.store, f"unit_packs/{settings.org_id}/{settings.run_date}", exports
    )
