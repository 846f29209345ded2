"""Indicator 24: completed check-ups that were closed by teleconsultation.

The only join keys the two systems share are surname and date, so common surnames match many-to-many. To avoid
join fan-out, these jobs pre-aggregate each side by key and derive their results from the counts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from caretally.functions.dates import text_date, week_start
from caretally.functions.names import name_key, surname
from caretally.functions.predicates import all_not_null, in_period, in_organisation
from caretally.functions.rates import percent
from caretally.operators.aggregates import (
    pivot_counts_by_source,
    roll_up_units,
    row_total,
    sum_aggs,
)
from caretally.operators.frames import with_computed
from caretally.operators.joins import (
    BOTH,
    LEFT_ONLY,
    RIGHT_ONLY,
    join_null_safe,
    match_label,
    without_partner,
)
from caretally.plans.checkups.records import get_completed_checkups
from caretally.run import Run
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.outputs import Table, Worklist
from caretally.sources.tables import read_tables
from caretally.vocabulary import NOT_STATED

NOT_TELECLOSED = Worklist(
    "checkups_without_teleclosure",
    order_by=("facility", "doctor", "seq"),
    numbered=True,
)
TELECLOSURE_SHARE = Table("teleclosure_share")

INPUTS = ("checkups", "teleclosures")
JOIN_KEYS = ("patient", "closed_date")
MATCH_LABELS = (LEFT_ONLY, RIGHT_ONLY, BOTH)


def period_checkups(checkups: DataFrame, settings: Settings) -> DataFrame:
    """Return check-ups completed in the period. The indicator uses all organisations and unnormalised names."""
    completed = get_completed_checkups(checkups).where(
        in_period("closed_date", settings)
    )
    return completed.select(
        "seq",
        "org_id",
        "unit",
        "facility",
        "record_no",
        "patient",
        "doctor",
        "closed_date",
    )


def get_period_teleclosures(teleclosures: DataFrame, settings: Settings) -> DataFrame:
    """Return the organisation's teleclosures in the period, keeping only surnames to match check-up records."""
    parsed = with_computed(
        teleclosures.where(in_organisation(settings)),
        closed_date=text_date("closed_at"),
    )
    period_closures = parsed.where(in_period("closed_date", settings))
    return period_closures.select(
        "seq", surname("patient").alias("patient"), "closed_date"
    )


def get_reconciliation_inputs(
    checkups: DataFrame, teleclosures: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return the period's completed check-ups and teleclosures for reconciliation."""
    return period_checkups(checkups, settings), get_period_teleclosures(
        teleclosures, settings
    )


def not_teleclosed(checkups: DataFrame, teleclosures: DataFrame) -> DataFrame:
    """Return check-ups with no teleclosure matching on patient name and date."""
    return without_partner(checkups.drop("org_id"), teleclosures, JOIN_KEYS)


def count_matches_by_unit(
    checkups: DataFrame, teleclosures: DataFrame, how: str
) -> DataFrame:
    """Count the rows a ``how`` join would produce per unit, with one column per match label.

    Unmatched teleclosures have a null unit.
    """
    checkup_counts = checkups.groupBy(*JOIN_KEYS, "unit").agg(
        count("*").alias("checkup_rows")
    )
    teleclosure_counts = teleclosures.groupBy(*JOIN_KEYS).agg(
        count("*").alias("remote_rows")
    )
    checkup_rows = col("checkup_rows")
    remote_rows = col("remote_rows")
    counts_by_label = {
        LEFT_ONLY: when(remote_rows.isNull(), checkup_rows),
        RIGHT_ONLY: when(checkup_rows.isNull(), remote_rows),
        BOTH: checkup_rows * remote_rows,
    }
    agg_exprs = (
        coalesce(F.sum(row_count), lit(0)).alias(label)
        for label, row_count in counts_by_label.items()
    )
    return (
        join_null_safe(checkup_counts, teleclosure_counts, JOIN_KEYS, how)
        .groupBy("unit")
        .agg(*agg_exprs)
    )


def compute_teleclosure_share(
    checkups: DataFrame, teleclosures: DataFrame
) -> DataFrame:
    """Compute matches as a percentage of matches plus unmatched check-ups, per unit and overall."""
    counts = count_matches_by_unit(checkups, teleclosures, "left").select(
        "unit",
        col(BOTH).alias("numerator"),
        row_total([BOTH, LEFT_ONLY]).alias("denominator"),
    )
    return roll_up_units(counts).withColumn("pct", percent())


def checkups_without_teleclosure(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish a per-unit worklist of completed check-ups with no teleclosure, ordered by facility and doctor."""
    run = Run(spark, input_dir, settings)
    with run.reporting_unreadable(
        checkups="closed_at", teleclosures="closed_at"
    ) as tables:
        return run.publish(
            NOT_TELECLOSED,
            not_teleclosed(*get_reconciliation_inputs(*tables, settings)),
        )


def teleclosure_share(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    count_once: bool = False,
) -> DataFrame:
    """Publish the share of completed check-ups that were closed by teleconsultation, per unit and overall.

    The official metric counts a check-up once per matching teleclosure, in both numerator and denominator.
    With ``count_once``, teleclosures are deduplicated on the join keys so each check-up counts only once.
    """
    run = Run(spark, input_dir, settings)
    with run.reporting_unreadable(
        checkups="closed_at", teleclosures="closed_at"
    ) as tables:
        checkups, teleclosures = get_reconciliation_inputs(*tables, settings)
        if count_once:
            teleclosures = teleclosures.select(*JOIN_KEYS).distinct()
        return run.publish(
            TELECLOSURE_SHARE, compute_teleclosure_share(checkups, teleclosures)
        )


def teleclosure_reconciliation(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each source's rows per patient name and date in the period, labelling keys found in only one source."""
    checkups, teleclosures = get_reconciliation_inputs(
        *read_tables(spark, input_dir, *INPUTS), settings
    )
    counts = pivot_counts_by_source(
        {"checkup_rows": checkups, "remote_rows": teleclosures}, JOIN_KEYS
    )
    return counts.withColumn(
        "match", match_label(col("checkup_rows") > 0, col("remote_rows") > 0)
    )


def teleclosure_match_counts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count matched and unmatched rows per unit, including zero counts for match labels with no rows."""
    return (
        count_matches_by_unit(
            *get_reconciliation_inputs(
                *read_tables(spark, input_dir, *INPUTS), settings
            ),
            "full",
        )
        .fillna({"unit": NOT_STATED})
        .withColumn("unit_total", row_total(MATCH_LABELS))
        .unpivot(["unit", "unit_total"], MATCH_LABELS, "match", "row_count")
        .select("unit", "match", "row_count", "unit_total")
    )


def count_by_surname_and_day(checkups: DataFrame, teleclosures: DataFrame) -> DataFrame:
    """Count each source's rows per organisation, upper-cased surname and day, over the full history."""

    def prepare_keys(df: DataFrame) -> DataFrame:
        valid_df = df.where(all_not_null(["org_id", "closed_date"]))
        return with_computed(valid_df, surname=name_key(surname("patient")))

    parsed_closures = with_computed(teleclosures, closed_date=text_date("closed_at"))
    sources = {
        "checkup_rows": prepare_keys(get_completed_checkups(checkups)),
        "remote_rows": prepare_keys(parsed_closures),
    }
    return pivot_counts_by_source(sources, ["org_id", "surname", "closed_date"])


def compute_weekly_share_by_organisation(
    checkups: DataFrame, teleclosures: DataFrame
) -> DataFrame:
    """Compute the teleclosure share per organisation and week. Each teleclosure matches at most one check-up."""
    closed_remotely = when(
        col("surname") != "", least("checkup_rows", "remote_rows")
    ).otherwise(0)
    return (
        count_by_surname_and_day(checkups, teleclosures)
        .where(col("checkup_rows") > 0)
        .groupBy("org_id", week_start("closed_date").alias("week_start"))
        .agg(
            F.sum(closed_remotely).alias("numerator"),
            F.sum("checkup_rows").alias("denominator"),
        )
        .withColumn("pct", percent())
    )


def regional_teleclosure_share(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute indicator 24 per organisation and week, matching one-to-one so duplicate keys do not inflate it."""
    return compute_weekly_share_by_organisation(*read_tables(spark, input_dir, *INPUTS))


def _greedy_match_step(so_far: Column, today: Column) -> Column:
    """Process one day of greedy matching. The previous day's open check-ups expire today, so they match first."""
    carried_over = when(
        datediff(today["closed_date"], so_far["day"]) == 1, so_far["open"]
    ).otherwise(0)
    matched = least(carried_over + today["checkup_rows"], today["remote_rows"])
    unmatched = least(
        today["checkup_rows"], carried_over + today["checkup_rows"] - matched
    )
    return struct(
        (so_far["pairs"] + matched).alias("pairs"),
        unmatched.alias("open"),
        today["closed_date"].alias("day"),
    )


def teleclosure_next_day_pairing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare same-day match counts with the counts obtained when teleclosures may be one day late.

    ``best_pairs`` is the size of a maximum matching per organisation and surname. Earliest-deadline-first
    matching is optimal here, and it processes one entry per calendar day regardless of surname frequency.
    """
    daily_counts = sort_array(
        collect_list(struct("closed_date", "checkup_rows", "remote_rows"))
    )
    zero = lit(0).cast("long")
    initial_state = struct(
        zero.alias("pairs"), zero.alias("open"), lit(None).cast("date").alias("day")
    )
    return (
        count_by_surname_and_day(*read_tables(spark, input_dir, *INPUTS))
        .where(col("surname") != "")
        .groupBy("org_id", "surname")
        .agg(
            *sum_aggs("checkup_rows", "remote_rows"),
            F.sum(least("checkup_rows", "remote_rows")).alias("same_day_pairs"),
            aggregate(daily_counts, initial_state, _greedy_match_step)["pairs"].alias(
                "best_pairs"
            ),
        )
        .where(col("checkup_rows") > 0)
    )
