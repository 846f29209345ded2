"""Worklists that pass through any extra columns a source system exports, since staff often rely on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline_outer, lit, map_filter

from caretally.operators.frames import union_by_name
from caretally.plans.chronic_care.ambulance import join_calls_to_cards
from caretally.plans.intake.staging import stage_reports
from caretally.plans.teleconsults.doctors import get_booked_doctors
from caretally.run import Run
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.outputs import Table

DOCTOR_LIST = Table("lists_with_extra_columns/teleconsult_doctors")
CALLER_LIST = Table("lists_with_extra_columns/ambulance_followup")

# Header of the row number column in source exports.
_ROW_NUMBER = "#"


def worklist_extra_columns(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the worklists for indicators 19 and 53 from the day's downloads, including undeclared columns.

    These columns vary by feed, so each stored worklist holds them in one header-to-value map per report.
    The result has one row per map entry, or a single row for a worklist row with no entries, plus the source file
    and row of both sides of the join. A worklist is empty if either of its reports has no current file.
    """
    run = Run(spark, input_dir, settings)
    staged = stage_reports(
        run,
        "extra_columns",
        ("doctor_slots", "doctor_schedule", "ambulance_calls", "care_cards"),
    )
    slots, schedule, calls, cards = staged.tables
    missing_reports = staged.absent_reports()

    doctors = get_booked_doctors(
        slots.where(lit("doctor_schedule" not in missing_reports)), schedule, settings
    )
    doctors = _with_lineage(doctors, "slot_seq", slots, "").withColumnRenamed(
        "extras", "doctor_slots"
    )
    doctors = _with_lineage(doctors, "schedule_seq", schedule, "partner_").drop(
        "extras"
    )

    filtered_extras = map_filter("extras", lambda header, _: header != _ROW_NUMBER)
    callers = join_calls_to_cards(
        calls.where(lit("care_cards" not in missing_reports)), cards, settings
    )
    callers = (
        _with_lineage(callers, "call_seq", calls, "")
        .withColumn("ambulance_calls", filtered_extras)
        .drop("extras")
    )
    callers = (
        _with_lineage(callers, "card_seq", cards, "partner_")
        .withColumn("care_cards", filtered_extras)
        .drop("extras")
    )

    published = run.publish_all({DOCTOR_LIST: doctors, CALLER_LIST: callers})
    return union_by_name(
        [
            _explode_cells(
                "teleconsult_doctors", published[DOCTOR_LIST], "doctor_slots"
            ),
            _explode_cells(
                "ambulance_followup",
                published[CALLER_LIST],
                "ambulance_calls",
                "care_cards",
            ),
        ]
    )


def _with_lineage(
    worklist: DataFrame, seq_column: str, staged: DataFrame, prefix: str
) -> DataFrame:
    """Add the source file, sheet row and ``extras`` of the staged row referenced by ``seq_column``."""
    lineage = staged.select("seq", "file_id", "sheet_row", "extras")
    return worklist.join(
        lineage.toDF(seq_column, f"{prefix}file_id", f"{prefix}sheet_row", "extras"),
        seq_column,
        "left",
    )


def _explode_cells(worklist_name: str, worklist: DataFrame, *reports: str) -> DataFrame:
    cells_sql = ", ".join(
        f"transform(coalesce(map_entries({report}), array()),"
        f" cell -> named_struct('report', '{report}', 'header', cell.key, 'value', cell.value))"
        for report in reports
    )
    lineage_columns = ("file_id", "sheet_row", "partner_file_id", "partner_sheet_row")
    return worklist.select(
        lit(worklist_name).alias("worklist"),
        *lineage_columns,
        inline_outer(expr(f"concat({cells_sql})")),
    )
