"""Export organisation-wide worklists and summaries for management."""

from collections.abc import Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caretally.operators.frames import union_by_name
from caretally.plans.checkups.attainment import WEEKDAY_COLUMNS, build_period_matrix
from caretally.plans.chronic_care.ambulance import (
    AMBULANCE_FOLLOWUP,
    join_calls_to_cards,
)
from caretally.plans.prescriptions.exceptions import find_no_show_prescriptions
from caretally.plans.prescriptions.records import paired_days
from caretally.plans.reporting.period import period_kpi_report
from caretally.plans.teleconsults.doctors import TELECONSULT_DOCTORS, get_booked_doctors
from caretally.run import Run
from caretally.runtime import alongside, run_concurrently
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.packs import ListExport, validate_headers, export_report
from caretally.sources.tables import read_table
from caretally.sources.undeclared import with_undeclared_columns
from caretally.vocabulary import WEEKDAYS

# The exported columns of each report, in order, mapped to the display headers familiar to staff.
MANAGEMENT_HEADERS = {
    "no_shows": {
        "booking_unit": "Подразделение_x",
        "room": "Кабинет",
        "patient": "ФИО пациента",
        "slot_label": "Время приема по записи",
        "rx_number": "Серия и номер",
        "doctor": "ФИО врача",
        "category": "Код категории",
        "address": "Адрес",
        "drug": "Препарат",
        "quantity": "Количество",
        "unit": "Подразделение_y",
    },
    "checkups": {
        "unit": "Подразделение",
        **dict(zip(WEEKDAY_COLUMNS, WEEKDAYS)),
        "total": "Итого",
        "plan": "План",
    },
    "facilities": {
        "facility": "Отделение",
        "denominator": "Всего рецептов",
        "numerator": "Из них по регламенту",
        "kpi_22": "% по регламенту",
    },
    "dashboard": {
        "unit": "Подразделение",
        "kpi_7": "% по показателю 7",
        "kpi_22": "% по показателю 22",
        "kpi_55": "% по показателю 55",
    },
}
_LIST_INPUTS = ("doctor_slots", "doctor_schedule", "ambulance_calls", "care_cards")


def publish_organisation_pack(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    headers: Mapping[str, Mapping[str, str]] | None = None,
) -> DataFrame:
    """Write the management reports that are not in any unit pack to a single folder for the run date.

    No-show prescriptions and the period's check-ups by weekday, prescriptions by facility and dashboard are written
    as sorted CSV files, then read back and returned. ``headers`` overrides the columns and headers per report,
    in the same format as ``MANAGEMENT_HEADERS``. The worklists for indicators 19 and 53 are written as Parquet, with
    any extra columns from the extracts. A rerun overwrites all six outputs and does not affect other dates.
    """
    headers_by_report = MANAGEMENT_HEADERS | dict(headers or {})
    for name, report_headers in headers_by_report.items():
        validate_headers(name, report_headers)
    run = Run(
        spark,
        input_dir,
        settings,
        f"organisation_pack/{settings.org_id}/{settings.run_date}",
    )
    prescriptions, bookings, checkups, *_ = run.tables(
        "prescriptions", "bookings", "checkups", "certificates", *_LIST_INPUTS
    )
    period_start = settings.period_start
    run_date = settings.run_date

    def export_csv(
        name: str, df: DataFrame, *order_by: str, suffix: str = ""
    ) -> DataFrame:
        return export_report(
            run.store,
            name + suffix,
            ListExport(name, df, order_by, headers_by_report[name]),
        )

    def export_no_shows() -> DataFrame:
        days = paired_days(prescriptions, bookings, run_date)
        return export_csv(
            "no_shows",
            find_no_show_prescriptions(prescriptions, days, run_date),
            "booking_seq",
        )

    def export_weekday_matrix() -> DataFrame:
        return export_csv(
            "checkups",
            build_period_matrix(checkups, settings),
            "unit",
            suffix=f"_{period_start}_{run_date}",
        )

    def export_period_kpis() -> DataFrame:
        report = period_kpi_report(spark, input_dir, settings)
        level = col("level")
        facilities = report.where(level == "facility")
        suffix = f"_{period_start}_{run_date - timedelta(days=1)}"
        units = report.where(level != "facility").withColumn(
            "is_total", level == "total"
        )
        export_facilities = partial(
            export_csv, "facilities", facilities, "facility", suffix=suffix
        )
        return union_by_name(
            run_concurrently(
                spark,
                export_facilities,
                partial(export_csv, "dashboard", units, "is_total", "unit"),
            )
        )

    with alongside(
        spark, partial(_publish_doctors, run), partial(_publish_callers, run)
    ):
        exported = union_by_name(
            run_concurrently(
                spark, export_no_shows, export_weekday_matrix, export_period_kpis
            )
        )
    leading = ("report", "position", "headers", "unit")
    trailing = ("kpi_7", "kpi_22", "kpi_55")
    column_order = [
        *leading,
        *(name for name in exported.columns if name not in leading + trailing),
        *trailing,
    ]
    return exported.select(*(name for name in column_order if name in exported.columns))


def _publish_doctors(run: Run) -> None:
    doctors = get_booked_doctors(
        *run.tables("doctor_slots", "doctor_schedule"), run.settings
    )
    run.publish(
        TELECONSULT_DOCTORS,
        _with_passthrough_columns(run, doctors, slot_seq="doctor_slots"),
    )


def _publish_callers(run: Run) -> None:
    with run.reporting_unreadable(ambulance_calls="called_at") as (calls,):
        callers = join_calls_to_cards(calls, run.table("care_cards"), run.settings)
        run.publish(
            AMBULANCE_FOLLOWUP,
            _with_passthrough_columns(
                run, callers, call_seq="ambulance_calls", card_seq="care_cards"
            ),
        )


def _with_passthrough_columns(
    run: Run, worklist: DataFrame, **tables: str
) -> DataFrame:
    for seq_column, table in tables.items():
        extracts = read_table(run.spark, run.input_dir, table, with_undeclared=True)
        worklist = with_undeclared_columns(worklist, seq_column, extracts, table)
    return worklist
