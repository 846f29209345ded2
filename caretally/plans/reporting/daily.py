"""Daily pipeline that publishes all indicators, all worklists and the dashboard."""

from collections.abc import Callable, Mapping, Set
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from caretally.operators.aggregates import pivot_counts_by_source
from caretally.operators.frames import union_by_name
from caretally.plans.bookings.cleaning import VALID_BOOKINGS, get_valid_days
from caretally.plans.certificates.completeness import (
    CERTIFICATE_COMPLETENESS,
    completeness_by_unit,
)
from caretally.plans.certificates.worklists import (
    MISSING_CERTIFICATES,
    filter_missing_for_organisation,
)
from caretally.plans.checkups import attainment
from caretally.plans.checkups.records import filter_eligible_checkups
from caretally.plans.chronic_care.ambulance import (
    AMBULANCE_FOLLOWUP,
    join_calls_to_cards,
)
from caretally.plans.palliative.visits import (
    VISIT_RECENCY,
    classify_patients_by_recency,
)
from caretally.plans.prescriptions import compliance, exceptions
from caretally.plans.prescriptions.records import (
    select_booking_days,
    select_measured_days,
    build_slim_paired_days,
)
from caretally.plans.reporting.dashboards import (
    KPI_DASHBOARD,
    build_dashboard_from_store,
)
from caretally.plans.teleconsults import closures
from caretally.plans.teleconsults.doctors import TELECONSULT_DOCTORS, get_booked_doctors
from caretally.run import Run
from caretally.runtime import alongside, run_concurrently
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.outputs import Output, Table
from caretally.sources.tables import ROW_TABLES

# Maps each daily output to the source reports it requires.
DAILY_OUTPUTS = {
    attainment.WEEKDAY_MATRIX: {"checkups"},
    attainment.PLAN_ATTAINMENT: {"checkups"},
    TELECONSULT_DOCTORS: {"doctor_slots", "doctor_schedule"},
    VALID_BOOKINGS: {"bookings"},
    exceptions.UNBOOKED: {"prescriptions", "bookings"},
    exceptions.NO_SHOW_PRESCRIPTIONS: {"prescriptions", "bookings"},
    compliance.BY_FACILITY: {"prescriptions", "bookings"},
    compliance.BOOKING_COMPLIANCE: {"prescriptions", "bookings"},
    closures.NOT_TELECLOSED: {"checkups", "teleclosures"},
    closures.TELECLOSURE_SHARE: {"checkups", "teleclosures"},
    AMBULANCE_FOLLOWUP: {"ambulance_calls", "care_cards"},
    MISSING_CERTIFICATES: {"certificates"},
    CERTIFICATE_COMPLETENESS: {"certificates"},
    VISIT_RECENCY: {"palliative_register", "visits"},
    KPI_DASHBOARD: set(),
}
MANIFEST = Table("manifest")

# The text date column in each table that the outputs depend on.
MONITORED_DATE_COLUMNS = {
    "prescriptions": "issued_on",
    "checkups": "closed_at",
    "teleclosures": "closed_at",
    "ambulance_calls": "called_at",
    "certificates": "diagnosed_at",
    "visits": "visit_date",
}


def publish_prescription_results(
    run: Run, prescriptions: DataFrame, days: DataFrame, period_only: bool = False
) -> DataFrame:
    """Publish both worklists and both tables for indicator 22 from materialized paired days; return the indicator."""
    run_date = run.settings.run_date
    worklist_builders = {
        exceptions.UNBOOKED: lambda: exceptions.unbooked(
            prescriptions, select_booking_days(days), run_date
        ),
        exceptions.NO_SHOW_PRESCRIPTIONS: lambda: exceptions.find_no_show_prescriptions(
            prescriptions, days, run_date
        ),
    }
    with alongside(run.spark, *_build_publish_actions(run, worklist_builders)):
        days_in_scope = (
            days.where(col("issued_on") >= run.settings.period_start)
            if period_only
            else days
        )
        by_facility = compliance.build_facility_summary(
            select_measured_days(days_in_scope, run_date)
        )
        published_summary = run.publish(compliance.BY_FACILITY, by_facility)
        return run.publish(
            compliance.BOOKING_COMPLIANCE,
            compliance.compute_compliance_by_unit(published_summary),
        )


def publish_plan_results(run: Run, completed_checkups: DataFrame) -> DataFrame:
    """Publish both tables for indicator 7 from completed check-ups and return the indicator."""
    matrix = attainment.build_weekday_matrix(
        filter_eligible_checkups(completed_checkups, run.settings),
        run.settings.weekly_plans,
    )
    published_matrix = run.publish(attainment.WEEKDAY_MATRIX, matrix)
    return run.publish(
        attainment.PLAN_ATTAINMENT, attainment.compute_plan_attainment(published_matrix)
    )


def daily_report_run(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    redo: bool = False,
    period_only: bool = False,
) -> DataFrame:
    """Publish the fifteen daily outputs for one organisation and return their row counts.

    The columns of every input are validated before anything is written. Outputs are written to
    ``daily/<run date>/<organisation>`` to keep run dates isolated, and a restarted run only computes
    the unfinished outputs. Cleaned rows shared by several outputs are staged once, and
    unparseable dates are quarantined.

    After correcting the input, pass ``redo`` to recompute everything. Restart an interrupted redo with ``redo``
    as well, because resuming would keep the stale outputs that it had not yet overwritten.

    Indicator 22 covers the full history by default. With ``period_only`` it covers only the reporting period, like
    the other indicators, and the outputs are written to ``daily_period``.
    """
    folder = f"{'daily_period' if period_only else 'daily'}/{settings.run_date}/{settings.org_id}"
    run = Run(spark, input_dir, settings, folder, resume=not redo)
    return publish_daily_results(run, period_only=period_only).drop("absent_reports")


def publish_daily_results(
    run: Run, missing_reports: Set[str] = frozenset(), period_only: bool = False
) -> DataFrame:
    """Publish the daily outputs, skipping those that depend on ``missing_reports``, and return the manifest."""
    settings = run.settings
    skipped = {
        output
        for output, required in DAILY_OUTPUTS.items()
        if required & missing_reports
    }
    run.tables(*ROW_TABLES)
    observers = run.date_watches(**MONITORED_DATE_COLUMNS)
    observed = {table: observer.rows for table, observer in observers.items()}
    slots, schedule, cards = run.tables("doctor_slots", "doctor_schedule", "care_cards")
    certificates, register = run.tables("certificates", "palliative_register")
    builders = {
        TELECONSULT_DOCTORS: lambda: get_booked_doctors(slots, schedule, settings),
        AMBULANCE_FOLLOWUP: lambda: join_calls_to_cards(
            observed["ambulance_calls"], cards, settings
        ),
        MISSING_CERTIFICATES: lambda: filter_missing_for_organisation(
            observed["certificates"], settings
        ),
        CERTIFICATE_COMPLETENESS: lambda: completeness_by_unit(certificates, settings),
        VISIT_RECENCY: lambda: classify_patients_by_recency(
            register, observed["visits"], settings
        ),
    }
    run_concurrently(
        run.spark,
        lambda: _publish_prescriptions(
            run, observed["prescriptions"], skipped, period_only
        ),
        lambda: _publish_checkups(
            run, observed["checkups"], observed["teleclosures"], skipped
        ),
        *_build_publish_actions(run, builders, skipped),
    )

    def quarantine_unparseable_dates() -> None:
        run.stage(
            "quarantine/unreadable_dates",
            union_by_name(observer.unreadable() for observer in observers.values()),
        )

    with alongside(run.spark, quarantine_unparseable_dates):
        run.publish(
            KPI_DASHBOARD, build_dashboard_from_store(run.store, without=skipped)
        )
        manifest = _build_manifest(run, missing_reports)
    return MANIFEST.write(run.store, settings, manifest)


def _build_publish_actions(
    run: Run,
    builders: Mapping[Output, Callable[[], DataFrame]],
    skipped: Set[Output] = frozenset(),
) -> list[Callable[[], DataFrame]]:
    """Return a publish action per pending output. Building a plan can trigger Spark jobs, so it is deferred too."""

    def publish_output(output: Output) -> DataFrame:
        return run.publish(output, builders[output]())

    enabled = (output for output in builders if output not in skipped)
    return [
        partial(publish_output, output)
        for output in enabled
        if not run.keeps(output.location(run.settings))
    ]


def _publish_prescriptions(
    run: Run, observed_prescriptions: DataFrame, skipped: Set[Output], period_only: bool
) -> None:
    prescriptions, bookings = run.tables("prescriptions", "bookings")
    days = run.stage(
        "staged/paired_days",
        build_slim_paired_days(observed_prescriptions, bookings, run.settings.run_date),
    )
    with alongside(
        run.spark,
        *_build_publish_actions(
            run,
            {VALID_BOOKINGS: lambda: get_valid_days(select_booking_days(days))},
            skipped,
        ),
    ):
        if compliance.BOOKING_COMPLIANCE not in skipped:
            publish_prescription_results(run, prescriptions, days, period_only)


def _publish_checkups(
    run: Run, checkups: DataFrame, teleclosures: DataFrame, skipped: Set[Output]
) -> None:
    period_checkups, remote_closures = closures.get_reconciliation_inputs(
        checkups, teleclosures, run.settings
    )
    completed_checkups = run.stage("staged/period_checkups", period_checkups)
    builders = {
        closures.NOT_TELECLOSED: lambda: closures.not_teleclosed(
            completed_checkups, remote_closures
        ),
        closures.TELECLOSURE_SHARE: lambda: closures.compute_teleclosure_share(
            completed_checkups, remote_closures
        ),
    }
    with alongside(run.spark, *_build_publish_actions(run, builders, skipped)):
        if attainment.PLAN_ATTAINMENT not in skipped:
            publish_plan_results(run, completed_checkups)


def _build_manifest(run: Run, missing_reports: Set[str]) -> DataFrame:
    missing_by_output = {
        output: ", ".join(sorted(required & missing_reports)) or None
        for output, required in DAILY_OUTPUTS.items()
    }
    published = {
        output.name: run.store.read(output.location(run.settings))
        for output in missing_by_output
        if not missing_by_output[output]
    }
    entries = (
        struct(
            lit(output.name).alias("output"),
            lit(run.settings.run_date).alias("run_date"),
            (lit(None) if missing else col(output.name))
            .cast("long")
            .alias("row_count"),
            lit(missing).cast("string").alias("absent_reports"),
        )
        for output, missing in missing_by_output.items()
    )
    counts = pivot_counts_by_source(published, keys=[])
    return counts.select(inline(array(*entries)))
