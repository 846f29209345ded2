"""Indicator 55: the percentage of required sickness certificates that were issued."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_if,
    datediff,
    desc,
    rank,
    when,
)

from caretally.functions.predicates import all_not_null, in_organisation
from caretally.functions.rates import percent_not_missing
from caretally.functions.units import rule_unit
from caretally.operators.aggregates import ratio_aggs, roll_up_units
from caretally.plans.certificates.records import VISIT_KEY, is_issued, is_required
from caretally.run import Run
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.outputs import Table
from caretally.sources.tables import read_table

CERTIFICATE_COMPLETENESS = Table("certificate_completeness")
REGIONAL_RANKING = Table("regional_certificate_ranking", split_by=("org_id",))


def filter_eligible_visits(certificates: DataFrame) -> DataFrame:
    """Keep rows that require a certificate and have a non-null organisation, surname and birth date."""
    return certificates.where(
        is_required() & all_not_null(["org_id", "surname", "birth_date"])
    )


def completeness_by_organisation(certificates: DataFrame) -> DataFrame:
    """Compute the issuance rate per organisation and unit, with a total row for each organisation."""
    by_facility = (
        filter_eligible_visits(certificates)
        .groupBy("org_id", "facility")
        .agg(*ratio_aggs(is_issued()))
    )
    by_unit = roll_up_units(
        by_facility.withColumn("unit", rule_unit()), within=["org_id"]
    )
    return by_unit.withColumn("pct", percent_not_missing())


def completeness_by_unit(
    certificates: DataFrame, settings: Settings, with_total: bool = False
) -> DataFrame:
    """Compute the issuance rate per unit for the configured organisation."""
    metrics = completeness_by_organisation(
        certificates.where(in_organisation(settings))
    ).drop("org_id")
    return metrics if with_total else metrics.where(~col("is_total"))


def certificate_completeness(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    with_total: bool = False,
) -> DataFrame:
    """Publish the percentage of required certificates issued per unit, across all dates.

    The organisation's total row is included only if ``with_total`` is set.
    """
    run = Run(spark, input_dir, settings)
    return run.publish(
        CERTIFICATE_COMPLETENESS,
        completeness_by_unit(run.table("certificates"), settings, with_total),
    )


def regional_certificate_ranking(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank organisations, and the units within each, by issuance rate. Ties get the same rank."""
    run = Run(spark, input_dir, settings)
    rank_window = Window.partitionBy(when(~col("is_total"), col("org_id"))).orderBy(
        desc("pct")
    )
    ranked = completeness_by_organisation(run.table("certificates")).withColumn(
        "place", rank().over(rank_window)
    )
    return run.publish(REGIONAL_RANKING, ranked)


def certificate_issue_delays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each unit's required certificates issued the same day, issued later or still open, with delay statistics.

    The indicator counts a visit's initial row as missing even after its certificate number arrives. This job separates
    slow units from those that never issue. The delay runs from a visit's first load to its first load with a number.
    """
    visits = (
        read_table(spark, input_dir, "certificates")
        .groupBy(*VISIT_KEY)
        .agg(
            bool_or(is_required()).alias("needed"),
            F.min("loaded_at").alias("first_seen"),
            F.min(when(is_issued(), col("loaded_at"))).alias("issued_at"),
        )
    )
    wait_days = datediff(col("issued_at").cast("date"), col("first_seen").cast("date"))
    return (
        visits.where("needed")
        .groupBy("org_id", rule_unit().alias("unit"))
        .agg(
            count_if(wait_days == 0).alias("same_day"),
            count_if(wait_days > 0).alias("later"),
            count_if(wait_days.isNull()).alias("still_open"),
            avg(when(wait_days > 0, wait_days)).alias("mean_wait_days"),
            F.max(wait_days).alias("max_wait_days"),
        )
    )
