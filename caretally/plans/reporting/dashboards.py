"""KPI dashboards. Indicator tables have one row per unit or organisation, so data volumes are small."""

from collections.abc import Container, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array, array_compact, col, row_number, size

from caretally.functions.rates import format_percent
from caretally.operators.aggregates import pivot_values_by_source
from caretally.operators.frames import literal_table
from caretally.plans.certificates import completeness
from caretally.plans.checkups import attainment
from caretally.plans.palliative.visits import compute_coverage_by_organisation
from caretally.plans.prescriptions import compliance
from caretally.plans.teleconsults.closures import compute_weekly_share_by_organisation
from caretally.run import Run
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.outputs import Table
from caretally.sinks.store import Store

KPI_DASHBOARD = Table("kpi_dashboard")
REGIONAL_DASHBOARD = Table("regional_kpi_dashboard")

# Maps each dashboard column to the stored indicator table that populates it.
DASHBOARD_INDICATORS = {
    "kpi_7": attainment.PLAN_ATTAINMENT,
    "kpi_22": compliance.BOOKING_COMPLIANCE,
    "kpi_55": completeness.CERTIFICATE_COMPLETENESS,
}
DASHBOARD_INPUTS = ("checkups", "prescriptions", "bookings", "certificates")
UNIT_KEY = ("unit", "is_total")


def build_dashboard_cells(
    indicators: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Pivot indicator tables into one formatted column each; ``reported`` counts the non-null values per row."""
    reported_count = size(array_compact(array(*indicators)))
    formatted_columns = (format_percent(name).alias(name) for name in indicators)
    return pivot_values_by_source(indicators, keys).select(
        *keys, *formatted_columns, reported_count.alias("reported")
    )


def with_dashboard_position(per_unit: DataFrame) -> DataFrame:
    """Prepend a ``position`` row number to a per-unit table, ordered by unit name with the total last."""
    position = row_number().over(Window.orderBy("is_total", "unit")).cast("long")
    return per_unit.select(position.alias("position"), "*")


def build_dashboard_from_store(
    store: Store, without: Container[Table] = ()
) -> DataFrame:
    """Build the dashboard from the stored indicator tables. Raises ``MissingTableError`` if one is missing.

    Indicators listed in ``without`` are known to have no input, so they are not read and show no data.
    """
    empty_indicator = (
        literal_table(store.spark, [], "unit string, is_total boolean, pct long")
        if without
        else None
    )
    indicators = {
        column: empty_indicator if table in without else store.read(table.name)
        for column, table in DASHBOARD_INDICATORS.items()
    }
    return with_dashboard_position(
        build_dashboard_cells(indicators, UNIT_KEY).drop("reported")
    )


def compute_dashboard_indicators(
    checkups: DataFrame,
    prescriptions: DataFrame,
    bookings: DataFrame,
    certificates: DataFrame,
    settings: Settings,
) -> dict[str, DataFrame]:
    """Compute the three indicator tables, keyed by dashboard column."""
    by_facility = compliance.compute_compliance_by_facility(
        compliance.build_measured_days(prescriptions, bookings, settings)
    )
    return {
        "kpi_7": attainment.compute_plan_attainment(
            attainment.build_period_matrix(checkups, settings)
        ),
        "kpi_22": compliance.compute_compliance_by_unit(by_facility),
        "kpi_55": completeness.completeness_by_unit(certificates, settings),
    }


def kpi_dashboard(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    from_stored: bool = False,
) -> DataFrame:
    """Publish indicators 7, 22 and 55 and a dashboard that combines them per unit, with the total last.

    With ``from_stored``, read the tables last written by each indicator's own job instead; a missing one is an error.
    """
    run = Run(spark, input_dir, settings)
    if not from_stored:
        indicators = compute_dashboard_indicators(
            *run.tables(*DASHBOARD_INPUTS), settings
        )
        run.publish_all(
            {
                table: indicators[column]
                for column, table in DASHBOARD_INDICATORS.items()
            }
        )
    return run.publish(KPI_DASHBOARD, build_dashboard_from_store(run.store))


def regional_kpi_dashboard(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish a dashboard of indicators 24, 55 and 187 per organisation; 24 covers the reporting period's week."""
    run = Run(spark, input_dir, settings)
    checkups, teleclosures, certificates, register, visits = run.tables(
        "checkups", "teleclosures", "certificates", "palliative_register", "visits"
    )
    weekly_share = compute_weekly_share_by_organisation(checkups, teleclosures)
    indicators = {
        "kpi_24": weekly_share.where(col("week_start") == settings.period_start),
        "kpi_55": completeness.completeness_by_organisation(certificates).where(
            "is_total"
        ),
        "kpi_187": compute_coverage_by_organisation(
            register, visits, settings.run_date
        ).where("is_total"),
    }
    return run.publish(
        REGIONAL_DASHBOARD, build_dashboard_cells(indicators, ["org_id"])
    )
