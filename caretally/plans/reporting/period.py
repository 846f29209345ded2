"""KPI report for the reporting period only, unlike the daily outputs, where indicator 22 covers the full history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from caretally.functions.dates import text_date, timestamp_ntz_literal
from caretally.functions.predicates import in_organisation
from caretally.functions.rates import format_percent
from caretally.functions.units import rule_unit
from caretally.operators.frames import union_by_name, with_computed
from caretally.plans.certificates.completeness import completeness_by_unit
from caretally.plans.certificates.records import is_required
from caretally.plans.checkups.attainment import (
    build_period_matrix,
    compute_plan_attainment,
)
from caretally.plans.prescriptions import compliance
from caretally.plans.reporting.dashboards import (
    DASHBOARD_INDICATORS,
    DASHBOARD_INPUTS,
    KPI_DASHBOARD,
    UNIT_KEY,
    build_dashboard_from_store,
)
from caretally.run import Run
from caretally.runtime import alongside
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.outputs import PERIOD_COLUMNS, with_period


def period_kpi_report(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute indicator 22 over the period's completed days, by facility and on the dashboard with 7 and 55.

    ``level`` is ``facility``, ``unit`` or ``total``. Every table is recomputed and written to a folder for this run
    date and organisation, along with the date range it covers: indicator 7 also includes the run date, and indicator
    55 covers the full visit history.
    """
    run = Run(
        spark,
        input_dir,
        settings,
        f"period_report/{settings.run_date}/{settings.org_id}",
    )
    checkups, _, bookings, certificates = run.tables(*DASHBOARD_INPUTS)
    period = settings.period_start, settings.run_date - timedelta(days=1)

    def write_table(
        name: str, df: DataFrame, date_range: tuple[date | None, date | None]
    ) -> DataFrame:
        return run.store.write(name, with_period(df, *date_range))

    def write_attainment() -> None:
        attainment = compute_plan_attainment(build_period_matrix(checkups, settings))
        write_table(
            DASHBOARD_INDICATORS["kpi_7"].name,
            attainment,
            (settings.period_start, settings.run_date),
        )

    def write_completeness() -> None:
        completeness = completeness_by_unit(certificates, settings)
        write_table(
            DASHBOARD_INDICATORS["kpi_55"].name,
            completeness,
            _get_visit_date_range(certificates, settings),
        )

    with (
        alongside(spark, write_attainment, write_completeness),
        run.reporting_unreadable(prescriptions="issued_on") as (prescriptions,),
    ):
        by_facility = compliance.compute_compliance_by_facility(
            _get_period_days(prescriptions, bookings, settings)
        )
        by_facility = write_table(compliance.BY_FACILITY.name, by_facility, period)
        by_unit = write_table(
            DASHBOARD_INDICATORS["kpi_22"].name,
            compliance.compute_compliance_by_unit(by_facility),
            period,
        )
    dashboard = run.publish(KPI_DASHBOARD, build_dashboard_from_store(run.store))

    facilities = by_facility.withColumns(
        {"level": lit("facility"), "unit": rule_unit(), "kpi_22": format_percent("pct")}
    )
    units = dashboard.join(by_unit, list(UNIT_KEY), "left").fillna(
        {"numerator": 0, "denominator": 0}
    )
    units = units.withColumn("level", when(col("is_total"), "total").otherwise("unit"))
    return with_period(union_by_name([facilities, units]), *period).select(
        "level",
        "unit",
        "facility",
        *PERIOD_COLUMNS,
        "numerator",
        "denominator",
        *DASHBOARD_INDICATORS,
    )


def _get_period_days(
    prescriptions: DataFrame, bookings: DataFrame, settings: Settings
) -> DataFrame:
    """Return the period's measured days, filtering by date before any shuffle (with predicate pushdown for bookings)."""
    slot_ts = col("slot_ts")
    period_bookings = bookings.where(
        (slot_ts >= timestamp_ntz_literal(settings.period_start))
        & (slot_ts < timestamp_ntz_literal(settings.run_date))
    )
    return compliance.build_measured_days(
        prescriptions, period_bookings, settings
    ).where(col("issued_on") >= settings.period_start)


def _get_visit_date_range(
    certificates: DataFrame, settings: Settings
) -> tuple[date | None, date | None]:
    visits = with_computed(
        certificates.where(in_organisation(settings) & is_required()),
        day=text_date("diagnosed_at"),
    )
    return tuple(visits.agg(F.min("day"), F.max("day")).first())
